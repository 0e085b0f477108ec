"""Hard negatives: rows of another label that score nearly as high as a positive does.

Vectors lie in blocks, a column per dimension. Each anchor reads a block's columns
in order of the size of its own components, largest first. After every few columns
the least and greatest values of the columns not yet read bound each candidate's
whole score, and candidates that can't matter leave the bitmap. What remains in the
end has exact scores. A first scan finds the best rows of the anchor's own label, a
second one the rows of other labels in the window below each positive's score.

Blocks are dealt into ``strides``, and a task keeps the best rows of its stride
for each anchor, so that results don't grow with the number of blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.session import materialize

ANCHOR_BLOCK, CANDIDATE_BLOCK = 256, 4_096
STEP = 8  # columns read between two looks at the bounds


def mine_negatives(
    anchors: DataFrame,
    vectors: DataFrame,
    positives: int = 5,
    negatives: int = 5,
    least_percent: int = 80,
    strides: int = 16,
) -> DataFrame:
    """The best ``negatives`` for each of the ``positives`` best positives of every anchor.

    Both tables have vec_id (long), label (int) and vector (array of whole numbers
    small enough that 100 times a score stays below 2**53). Scores are inner products;
    higher ones come first, ties by smaller vec_id. A positive is another row of the
    anchor's label; a negative has another label and a score from ``least_percent`` %
    of the positive's up to the positive's own.

    Equal rows count once. Rows that share an id but differ are rows of their own,
    none of them a match of an anchor with that id. Rows with a null column, or a null
    in the vector, take no part; shorter vectors count as filled up with zeros. An
    anchor without positives, or a positive without negatives, has no rows.

    More ``strides`` make more, smaller tasks, and more partial results.
    """
    columns = ["vec_id", "label", "vector"]
    usable = "vec_id is not null and label is not null and vector is not null and not exists(vector, x -> x is null)"
    vectors = materialize(vectors.select(columns).where(usable).distinct())
    anchors = materialize(anchors.select(columns).where(usable).distinct())
    size = vectors.agg(F.count("*"), F.max(F.size("vector"))).first()
    asked = anchors.agg(F.count("*"), F.max(F.size("vector"))).first()
    width = max(size[1] or 0, asked[1] or 0, 1)

    # Shuffled evenly into as many partitions as there are to be blocks.
    per_stride = -(-size[0] // (strides * CANDIDATE_BLOCK)) or 1
    blocks = _pack(vectors.repartition(strides * per_stride), width, "c").withColumn("stride", F.col("c_block") % strides)
    blocks = materialize(blocks)
    asked_blocks = materialize(_pack(anchors.repartition(-(-asked[0] // ANCHOR_BLOCK) or 1), width, "a"))

    own = Window.partitionBy("block", "slot").orderBy(F.desc("score"), "vec_id")
    best = (
        _meet(asked_blocks, blocks, strides)
        .mapInPandas(_scan_positives(positives), "block long, slot int, vec_id long, score long")
        .withColumn("nth", F.row_number().over(own))
        .where(F.col("nth") <= positives)
    )
    found = materialize(
        best.groupBy("block").agg(F.sort_array(F.collect_list(F.struct("slot", "nth", "vec_id", "score"))).alias("positives"))
    )
    with_positives = asked_blocks.join(found, asked_blocks["a_block"] == found["block"]).drop("block")

    schema = "block long, slot int, nth int, anchor_id long, positive_id long, negative_id long, positive_score long, negative_score long"
    order = Window.partitionBy("block", "slot", "nth").orderBy(F.desc("negative_score"), "negative_id")
    return (
        _meet(with_positives, blocks, strides)
        .mapInPandas(_scan_windows(negatives, least_percent), schema)
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= negatives)
        .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
    )


def _pack(vectors: DataFrame, width: int, name: str) -> DataFrame:
    """One block per partition: its number, ids, labels, and the vectors column by column."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        ids, labels, parts = [], [], []
        for frame in frames:
            matrix = np.zeros((width, len(frame)))
            for i, vector in enumerate(frame["vector"]):
                matrix[: len(vector), i] = vector
            ids.append(frame["vec_id"].to_numpy(np.int64))
            labels.append(frame["label"].to_numpy(np.int64))
            parts.append(matrix)
        if ids and sum(map(len, ids)):
            columns = np.ascontiguousarray(np.concatenate(parts, axis=1))
            yield pd.DataFrame(
                {
                    "block": [TaskContext.get().partitionId()],
                    "ids": [np.concatenate(ids)],
                    "labels": [np.concatenate(labels)],
                    "columns": [columns.tobytes()],
                }
            )

    packed = vectors.mapInPandas(pack, "block long, ids array<long>, labels array<long>, columns binary")
    return packed.toDF(*[f"{name}_{column}" for column in packed.columns])


def _meet(anchors: DataFrame, blocks: DataFrame, strides: int) -> DataFrame:
    """Every block of anchors beside every block of vectors, dealt by stride and group of anchors.

    The groups give each core a task where there are more cores than strides.
    """
    groups = -(-int(anchors.sparkSession.conf.get("spark.sql.shuffle.partitions")) // strides)
    each_stride, each_group = (F.explode(F.sequence(F.lit(0), F.lit(n - 1))) for n in (strides, groups))
    asked = anchors.withColumn("group", F.col("a_block") % groups).withColumn("stride", each_stride)
    return asked.join(blocks.withColumn("group", each_group), ["stride", "group"]).drop("stride", "group")


class _Block:
    """A block of vectors, with the range of each column."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, columns: bytes) -> None:
        self.ids, self.labels = np.asarray(ids), np.asarray(labels)
        self.columns = np.frombuffer(columns).reshape(-1, len(self.ids))
        self.least, self.greatest = self.columns.min(axis=1), self.columns.max(axis=1)


def scan(
    anchor: np.ndarray, block: _Block, alive: np.ndarray, keep: Callable[[np.ndarray, np.ndarray], np.ndarray]
) -> tuple[np.ndarray, np.ndarray]:
    """The candidates that stay, and their exact scores.

    ``alive`` is a bitmap of the block's rows; ``keep`` tells from the least and
    greatest scores that candidates can still have which of them matter.
    """
    order = np.argsort(-np.abs(anchor), kind="stable")
    ends = np.stack([anchor * block.least, anchor * block.greatest])[:, order]
    # What the columns from each place on can still add.
    rest = np.zeros((2, len(order) + 1))
    rest[:, :-1] = np.stack([ends.min(axis=0), ends.max(axis=0)])[:, ::-1].cumsum(axis=1)[:, ::-1]
    rows = np.flatnonzero(alive)
    scores = np.zeros(len(rows))
    for at in range(0, len(order), STEP):
        some = order[at : at + STEP]
        scores += anchor[some] @ block.columns[some[:, None], rows]
        low, high = rest[:, min(at + STEP, len(order))]
        stay = keep(scores + low, scores + high)
        if not stay.all():
            rows, scores = rows[stay], scores[stay]
        if not len(rows):
            break
    return rows, scores


def _best(scores: np.ndarray, ids: np.ndarray, count: int) -> tuple[np.ndarray, np.ndarray]:
    order = np.lexsort((ids, -scores))[:count]
    return scores[order], ids[order]


NONE = np.empty(0), np.empty(0, np.int64)


def _scan_positives(count: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def scan_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[int, int], tuple[np.ndarray, np.ndarray]] = {}
        for row in (row for frame in frames for row in frame.itertuples()):
            asked, block = _Block(row.a_ids, row.a_labels, row.a_columns), _Block(row.c_ids, row.c_labels, row.c_columns)
            for slot, (own_id, label) in enumerate(zip(asked.ids, asked.labels)):
                best = found.get((row.a_block, slot), NONE)

                def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    cutoff = best[0][-1] if len(best[0]) == count else -np.inf
                    if len(low) > count:
                        cutoff = max(cutoff, np.partition(low, -count)[-count])
                    return high >= cutoff

                alive = (block.labels == label) & (block.ids != own_id)
                rows, scores = scan(asked.columns[:, slot], block, alive, keep)
                if len(rows):
                    merged = np.concatenate([best[0], scores]), np.concatenate([best[1], block.ids[rows]])
                    found[row.a_block, slot] = _best(*merged, count)
        for (number, slot), (scores, ids) in found.items():
            yield pd.DataFrame({"block": number, "slot": slot, "vec_id": ids, "score": scores.astype(np.int64)})

    return scan_blocks


def _scan_windows(count: int, percent: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    def scan_blocks(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found: dict[tuple[int, int, int], tuple] = {}
        for row in (row for frame in frames for row in frame.itertuples()):
            asked, block = _Block(row.a_ids, row.a_labels, row.a_columns), _Block(row.c_ids, row.c_labels, row.c_columns)
            windows: dict[int, list] = {}
            for positive in row.positives:
                windows.setdefault(positive["slot"], []).append(positive)
            for slot, wanted in windows.items():
                keys = [(row.a_block, slot, positive["nth"]) for positive in wanted]
                top = np.array([positive["score"] for positive in wanted], np.int64)
                least = -(-top * percent // 100)
                for i, key in enumerate(keys):
                    if key in found and len(found[key][0]) == count:
                        least[i] = max(least[i], found[key][0][-1])

                def keep(low: np.ndarray, high: np.ndarray) -> np.ndarray:
                    return ((low <= top[:, None]) & (high >= least[:, None])).any(axis=0)

                rows, scores = scan(asked.columns[:, slot], block, block.labels != asked.labels[slot], keep)
                for key, positive, high, low in zip(keys, wanted, top, least):
                    inside = (scores >= low) & (scores <= high)
                    if inside.any():
                        best = found.get(key, NONE)
                        merged = np.concatenate([best[0], scores[inside]]), np.concatenate([best[1], block.ids[rows[inside]]])
                        found[key] = *_best(*merged, count), asked.ids[slot], positive["vec_id"], positive["score"]
        for (number, slot, nth), (scores, ids, anchor, positive, positive_score) in found.items():
            yield pd.DataFrame(
                {
                    "block": number,
                    "slot": slot,
                    "nth": nth,
                    "anchor_id": anchor,
                    "positive_id": positive,
                    "negative_id": ids,
                    "positive_score": positive_score,
                    "negative_score": scores.astype(np.int64),
                }
            )

    return scan_blocks
