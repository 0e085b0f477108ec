"""Exact nearest vectors by inner product, with a uniform threshold in three phases.

The dimensions are split over ``PARTS`` lists, each of which knows only its part
of a score. First, each list names its best candidates for every query; their
whole scores give a cutoff that the true results reach. A candidate can reach it
only if some list alone gives it at least cutoff / PARTS, so, second, every list
names all such candidates. Third, their whole scores are worked out, and the best
are the result.

Queries meet candidates in blocks of bounded size. Equal vectors are searched for
once, and of each only as many ids are kept as one result can hold.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.session import materialize

PARTS = 2
QUERY_BLOCK, CANDIDATE_BLOCK = 512, 8_192
PAIR = np.dtype([("query", "<i4"), ("candidate", "<i4")])


def top_matches(queries: DataFrame, vectors: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` highest inner products of each query: query_id, rank, vec_id, score.

    Both tables have vec_id (long) and vector (array of whole numbers small enough
    that scores stay below 2**53); every query is one of ``vectors``. A query is not
    its own match, whatever rows repeat its id. Ties go to the smaller vec_id.
    Shorter vectors count as filled up with zeros; rows with a null take no part.
    Without other vectors a query has no rows. Equal rows count once.
    """
    vectors = vectors.select("vec_id", "vector").where("vec_id is not null and vector is not null")
    first = Window.partitionBy("vector").orderBy("vec_id")
    distinct = materialize(
        vectors.distinct()
        .withColumn("nth", F.row_number().over(first))
        .where(F.col("nth") <= k + 1)
        .groupBy("vector")
        .agg(F.sort_array(F.collect_list("vec_id")).alias("ids"))
        .withColumn("key", F.monotonically_increasing_id())
    )
    asked = materialize(queries.select("vec_id", "vector").distinct().join(distinct.select("vector", "key"), "vector"))
    wanted = distinct.join(asked.select("key").distinct(), "key", "left_semi")

    size = distinct.agg(F.max(F.size("vector"))).first()[0] or 0
    width = -(-size // PARTS)
    query_blocks = materialize(_blocks(wanted, QUERY_BLOCK, width, "q"))
    blocks = materialize(_blocks(distinct, CANDIDATE_BLOCK, width, "c"))

    named = _name_pairs(query_blocks, blocks, None, k + 1)
    rank = Window.partitionBy("query").orderBy(F.desc("score"), "first_id")
    scored = _whole_scores(named, query_blocks, blocks, k + 1)
    cutoffs = (
        scored.withColumn("rank", F.row_number().over(rank)).where(F.col("rank") == k + 1).select("query", "score")
    )
    named = _name_pairs(query_blocks, blocks, cutoffs, k + 1)
    best = (
        _whole_scores(named, query_blocks, blocks, k + 1)
        .withColumn("rank", F.row_number().over(rank))
        .where(F.col("rank") <= k + 1)
        .join(distinct.select(F.col("key").alias("candidate"), "ids"), "candidate")
        .select(F.col("query").alias("key"), F.explode("ids").alias("vec_id"), "score")
    )
    order = Window.partitionBy("query_id", "key").orderBy(F.desc("score"), "vec_id")
    return (
        asked.select(F.col("vec_id").alias("query_id"), "key")
        .join(best, "key")
        .where("vec_id <> query_id")
        .withColumn("rank", F.row_number().over(order))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def _blocks(vectors: DataFrame, rows: int, width: int, name: str) -> DataFrame:
    """Vectors in blocks: block, part, keys, first ids and matrix, a row for each part of the dimensions."""

    def pack(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        number = TaskContext.get().partitionId() << 32
        for frame in frames:
            for at in range(0, len(frame), rows):
                some = frame.iloc[at : at + rows]
                matrix = np.zeros((len(some), width * PARTS), np.int64)
                for i, vector in enumerate(some["vector"]):
                    matrix[i, : len(vector)] = vector
                yield pd.DataFrame(
                    {
                        "block": number,
                        "part": range(PARTS),
                        "keys": [some["key"].to_numpy(np.int64)] * PARTS,
                        "first_ids": [some["first_id"].to_numpy(np.int64)] * PARTS,
                        "matrix": [np.ascontiguousarray(part).tobytes() for part in np.split(matrix, PARTS, axis=1)],
                    }
                )
                number += 1

    packed = vectors.select("key", "vector", F.col("ids")[0].alias("first_id")).mapInPandas(
        pack, "block long, part int, keys array<long>, first_ids array<long>, matrix binary"
    )
    return packed.toDF(*[f"{name}_{column}" for column in packed.columns])


def _matrix(data: bytes, keys: np.ndarray) -> np.ndarray:
    return np.frombuffer(data, np.int64).reshape(len(keys), -1).astype(np.float64)


def _name_pairs(queries: DataFrame, blocks: DataFrame, cutoffs: DataFrame | None, most: int) -> DataFrame:
    """The pairs that each list names: its ``most`` best of a block, or all that reach its share of the cutoff."""
    if cutoffs is not None:
        values = (
            queries.where("q_part = 0")
            .select("q_block", F.posexplode("q_keys").alias("at", "query"))
            .join(cutoffs, "query", "left")
            .groupBy("q_block")
            .agg(F.sort_array(F.collect_list(F.struct("at", F.col("score").cast("double").alias("score")))).alias("cutoffs"))
            .select("q_block", F.col("cutoffs.score").alias("cutoffs"))
        )
        queries = queries.join(values, "q_block")
    else:
        queries = queries.withColumn("cutoffs", F.lit(None).cast("array<double>"))

    def name(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                scores = _matrix(row.q_matrix, row.q_keys) @ _matrix(row.c_matrix, row.c_keys).T
                if row.cutoffs is not None:
                    # Without a cutoff there are too few candidates to leave any out.
                    cutoff = np.nan_to_num(np.array(row.cutoffs, np.float64), nan=-np.inf)
                    query, candidate = np.nonzero(scores >= cutoff[:, None] / PARTS)
                else:
                    count = min(most, scores.shape[1])
                    candidate = np.argpartition(-scores, count - 1, axis=1)[:, :count].ravel()
                    query = np.repeat(np.arange(len(scores)), count)
                pairs = np.empty(len(query), PAIR)
                pairs["query"], pairs["candidate"] = query, candidate
                yield pd.DataFrame({"q_block": [row.q_block], "c_block": [row.c_block], "pairs": [pairs.tobytes()]})

    # A bounded block of queries meets each block of candidates.
    met = queries.crossJoin(blocks).where("q_part = c_part")
    columns = ["q_block", "q_keys", "q_matrix", "cutoffs", "c_block", "c_keys", "c_matrix"]
    return met.select(*columns).mapInPandas(name, "q_block long, c_block long, pairs binary")


def _whole_scores(named: DataFrame, queries: DataFrame, blocks: DataFrame, most: int) -> DataFrame:
    """(query, candidate, first_id, score) of the named pairs: of each query the ``most`` best in each block."""

    def score(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for row in frame.itertuples():
                pairs = np.unique(np.concatenate([np.frombuffer(p, PAIR) for p in row.pairs]))
                query, candidate = pairs["query"], pairs["candidate"]
                total = np.zeros(len(pairs))
                for q, c in zip(row.q_matrices, row.c_matrices):
                    left, right = _matrix(q, row.q_keys), _matrix(c, row.c_keys)
                    for at in range(0, len(pairs), 1 << 16):
                        some = slice(at, at + (1 << 16))
                        total[some] += np.einsum("ij,ij->i", left[query[some]], right[candidate[some]])
                first_ids = np.asarray(row.c_first_ids)[candidate]
                order = np.lexsort((first_ids, -total, query))
                query = query[order]
                starts = np.searchsorted(query, query)
                best = order[np.arange(len(order)) - starts < most]
                yield pd.DataFrame(
                    {
                        "query": np.asarray(row.q_keys)[pairs["query"][best]],
                        "candidate": np.asarray(row.c_keys)[candidate[best]],
                        "first_id": first_ids[best],
                        "score": total[best].astype(np.int64),
                    }
                )

    def whole(table: DataFrame, name: str) -> DataFrame:
        parts = F.sort_array(F.collect_list(F.struct(f"{name}_part", f"{name}_matrix")))
        firsts = [F.first(f"{name}_{c}").alias(f"{name}_{c}") for c in ("keys", "first_ids")]
        grouped = table.groupBy(f"{name}_block").agg(parts.alias("_parts"), *firsts)
        return grouped.withColumn(f"{name}_matrices", F.col(f"_parts.{name}_matrix")).drop("_parts")

    joined = (
        named.groupBy("q_block", "c_block")
        .agg(F.collect_list("pairs").alias("pairs"))
        .join(whole(queries, "q").drop("q_first_ids"), "q_block")
        .join(whole(blocks, "c"), "c_block")
    )
    return joined.mapInPandas(score, "query long, candidate long, first_id long, score long")
