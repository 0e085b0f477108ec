"""A small convolutional network over bytes that scores how good a text is.

Learned filters slide over every byte of a document. Their responses are
max-pooled over chunks of two cells, each chunk overlapping the next by one
cell, and the mean, least and largest of the chunks' values go through a small
dense layer to one probability. Everything is numpy: training runs on a bounded
sample, scoring runs in parallel over all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

CELL = 256  # bytes; a chunk is two cells
WIDTH = 6  # bytes that a filter sees
FILTERS = 24
HIDDEN = 16
#: Training reads at most so many documents of each label, and of each a passage of so many characters.
SAMPLE_PER_LABEL = 2_000
PASSAGE = 4_096
#: Cells of which the responses are held at once (about 3 MB).
STEP = 128


@dataclass
class Network:
    """``tables``: a filter's weight for each byte at each place; then the dense layers."""

    tables: np.ndarray  # (WIDTH, 256, FILTERS)
    w1: np.ndarray  # (3 * FILTERS, HIDDEN)
    b1: np.ndarray
    w2: np.ndarray  # (HIDDEN,)
    b2: np.ndarray  # (1,)

    def parameters(self) -> list[np.ndarray]:
        return [self.tables, self.w1, self.b1, self.w2, self.b2]


def fit(docs: DataFrame, labels: DataFrame, steps: int = 1_000, seed: int = 7) -> Network:
    """Train on the texts of ``docs`` (doc_id, text) that ``labels`` (doc_id, label 0 or 1) marks.

    A sample with equally many documents of each label is drawn by a hash of the
    doc_id, so that reruns agree; the loss weighs the labels back to their true
    shares. Rows with a null doc_id or another label are ignored; of several rows with
    one doc_id, one counts. With labels of one kind only, or none, the scores lean to
    that label, or stay near one half.
    """
    known = labels.where("label in (0, 1) and doc_id is not null").groupBy("doc_id").agg(F.min("label").alias("label"))
    shares = dict(known.groupBy("label").count().collect())
    draw = F.xxhash64("doc_id", F.lit(seed))
    # Half as many again as are wanted, so that few rows are left to sort.
    within = [F.lit(False)] + [
        (F.col("label") == label) & (F.pmod("draw", F.lit(1 << 30)) <= (1 << 30) * min(1, 1.5 * SAMPLE_PER_LABEL / count))
        for label, count in shares.items()
    ]
    drawn = known.withColumn("draw", draw).where(reduce(Column.__or__, within))
    first = Window.partitionBy("label").orderBy("draw", "doc_id")
    chosen = drawn.withColumn("nth", F.row_number().over(first)).where(F.col("nth") <= SAMPLE_PER_LABEL)

    text = F.coalesce("text", F.lit(""))
    start = F.pmod(F.xxhash64(text), F.greatest(F.length(text) - PASSAGE + 1, F.lit(1))) + 1
    sample = (
        docs.select("doc_id", F.substring(text, start, F.lit(PASSAGE)).alias("passage"))
        .join(F.broadcast(chosen), "doc_id")  # at most SAMPLE_PER_LABEL rows of each label
        .groupBy("label", "draw", "doc_id")
        .agg(F.min("passage").alias("passage"))
    )
    sample = sorted(sample.collect(), key=lambda row: (row.label, row.draw, row.doc_id))
    passages, labels = [row.passage.encode() for row in sample], [row.label for row in sample]
    shares = {label: count for label, count in shares.items() if label in labels}
    rng = np.random.default_rng(seed)
    network = Network(
        rng.normal(0, 0.3, (WIDTH, 256, FILTERS)).astype(np.float32),
        rng.normal(0, 0.2, (3 * FILTERS, HIDDEN)).astype(np.float32),
        np.zeros(HIDDEN, np.float32),
        rng.normal(0, 0.2, HIDDEN).astype(np.float32),
        np.zeros(1, np.float32),
    )
    if labels:
        target = np.array(labels, np.float32)
        total = sum(shares.values())
        weight = np.array([shares[y] / total / labels.count(y) for y in (0, 1) if y in shares], np.float32)
        weight = weight[target.astype(int) if len(shares) == 2 else np.zeros(len(labels), int)] * len(labels)
        _train(network, passages, target, weight, steps, rng)
    return network


def score(docs: DataFrame, network: Network) -> DataFrame:
    """(doc_id, score): the probability, 0 to 1, that each whole text is good.

    One row per input row; a null text is scored as an empty one, which has a
    score like any other. Only the text is looked at.
    """

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = (text.as_py() or b"" for text in part.column(1))
            scores = pa.array(score_texts(network, texts), pa.float64())
            yield pa.RecordBatch.from_arrays([part.column(0), scores], ["doc_id", "score"])

    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(batches, f"doc_id {id_type}, score double")


def keep_good(docs: DataFrame, network: Network, least: float = 0.7) -> DataFrame:
    """The documents that score ``least`` or more, columns unchanged."""
    at = docs.columns.index("text")

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            texts = (text.as_py() or b"" for text in part.column(at).cast(pa.binary()))
            yield part.filter(pa.array(score_texts(network, texts) >= least))

    return docs.mapInArrow(batches, docs.schema)


def score_texts(network: Network, texts: Iterator[bytes]) -> np.ndarray:
    """Scores of texts of any length, with memory bounded by the longest one."""
    scores, group, held = [np.empty(0)], [], 0
    space = np.empty((2, STEP * CELL, FILTERS), np.float32)
    for text in texts:
        group.append(text)
        held += len(text) // CELL + 1
        if held >= 8 * STEP:
            scores.append(_forward(network, group, space))
            group, held = [], 0
    if group:
        scores.append(_forward(network, group, space))
    return np.concatenate(scores)


def _forward(network: Network, texts: list[bytes], space: np.ndarray) -> np.ndarray:
    data, firsts = _cells(texts)
    pooled = np.concatenate(
        [
            _responses(network.tables, data, at, min(at + STEP, firsts[-1]), space).max(axis=1)
            for at in range(0, firsts[-1], STEP)
        ]
    )
    features = _combine(pooled, firsts)[0]
    hidden = np.maximum(features @ network.w1 + network.b1, 0)
    return 1 / (1 + np.exp(-np.clip(hidden @ network.w2 + network.b2, -30, 30).astype(np.float64)))


def _cells(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """The texts' bytes, each filled up with zeros to whole cells, and each text's first cell.

    WIDTH - 1 zeros come before a text, so no filter sees two texts at once.
    """
    counts = np.array([(len(t) + WIDTH - 2) // CELL + 1 for t in texts])
    firsts = np.concatenate([[0], np.cumsum(counts)])
    data = np.zeros(firsts[-1] * CELL + WIDTH - 1, np.uint8)
    for text, first in zip(texts, firsts):
        start = first * CELL + WIDTH - 1
        data[start : start + len(text)] = np.frombuffer(text, np.uint8)
    return data, firsts


def _responses(tables: np.ndarray, data: np.ndarray, first: int, last: int, space: np.ndarray | None = None) -> np.ndarray:
    """Filter responses at every byte of the cells from first to last: (cells, CELL, FILTERS).

    They lie in ``space``, if it is given: two arrays of a row per byte.
    """
    a, b = first * CELL, last * CELL
    total, one = np.empty((2, b - a, FILTERS), np.float32) if space is None else space[:, : b - a]
    tables[0].take(data[a:b], axis=0, out=total, mode="clip")
    for place in range(1, WIDTH):
        total += tables[place].take(data[a + place : b + place], axis=0, out=one, mode="clip")
    return total.reshape(-1, CELL, FILTERS)


def _combine(pooled: np.ndarray, firsts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per text the mean, least and largest value of its chunks; the chunks; the cell each took its value from."""
    following = np.arange(1, len(pooled) + 1)
    following[firsts[1:] - 1] -= 1  # a text's last cell is a chunk alone
    second = pooled[following] > pooled
    chunks = np.where(second, pooled[following], pooled)
    source = np.where(second, following[:, None], np.arange(len(pooled))[:, None])
    starts, counts = firsts[:-1], np.diff(firsts)[:, None]
    parts = np.add.reduceat(chunks, starts) / counts, np.minimum.reduceat(chunks, starts), np.maximum.reduceat(chunks, starts)
    return np.tanh(np.concatenate(parts, axis=1) / 2).astype(np.float32), chunks, source


def _train(
    network: Network, passages: list[bytes], target: np.ndarray, weight: np.ndarray, steps: int, rng, rate: float = 0.01
) -> None:
    """Adam on the weighted log loss; each batch sees other parts of its passages."""
    parameters = network.parameters()
    first = [np.zeros_like(p) for p in parameters]
    second = [np.zeros_like(p) for p in parameters]
    for step in range(1, steps + 1):
        batch = rng.integers(0, len(passages), 64)
        crops = []
        for i in batch:
            start = int(rng.integers(0, max(1, len(passages[i]) - 4 * CELL)))
            crops.append(passages[i][start : start + int(rng.integers(2, 6)) * CELL])
        gradients = _gradients(network, crops, target[batch], weight[batch])
        now = rate * (1 - step / steps) + 1e-4
        for p, g, m, v in zip(parameters, gradients, first, second):
            m += 0.1 * (g - m)
            v += 0.001 * (g * g - v)
            p -= now * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.999**step)) + 1e-7)


def _gradients(network: Network, texts: list[bytes], target: np.ndarray, weight: np.ndarray) -> list[np.ndarray]:
    data, firsts = _cells(texts)
    responses = _responses(network.tables, data, 0, firsts[-1])
    peak = responses.argmax(axis=1)
    pooled = np.take_along_axis(responses, peak[:, None, :], axis=1)[:, 0]
    features, chunks, source = _combine(pooled, firsts)
    hidden = np.maximum(features @ network.w1 + network.b1, 0)
    predicted = 1 / (1 + np.exp(-np.clip(hidden @ network.w2 + network.b2, -30, 30)))

    error = ((predicted - target) * weight / len(texts)).astype(np.float32)
    to_hidden = np.outer(error, network.w2) * (hidden > 0)
    to_features = (to_hidden @ network.w1.T) * (1 - features**2) / 2
    # Back through mean, least and largest to the chunks, then to the byte where the filter peaked.
    counts = np.diff(firsts)
    owner = np.repeat(np.arange(len(texts)), counts)
    mean, least, largest = (to_features[owner, k * FILTERS : (k + 1) * FILTERS] for k in range(3))
    starts = firsts[:-1]
    to_chunks = mean / counts[owner, None]
    to_chunks += least * (chunks == np.minimum.reduceat(chunks, starts)[owner])
    to_chunks += largest * (chunks == np.maximum.reduceat(chunks, starts)[owner])
    column = np.broadcast_to(np.arange(FILTERS), source.shape)
    where = source * CELL + peak[source, column]
    tables = np.zeros_like(network.tables)
    for place in range(WIDTH):
        np.add.at(tables[place], (data[where + place], column), to_chunks)
    return [tables, features.T @ to_hidden, to_hidden.sum(axis=0), hidden.T @ error, error.sum(keepdims=True)]
