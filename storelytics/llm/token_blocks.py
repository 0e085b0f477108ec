"""Token ids of a corpus in compact binary files (patched frame of reference).

A file is a row of segments, each followed by a line feed, so that Spark's text
writer can write them to any store. All numbers are little-endian. A segment:

    4s magic, u32 part, u64 ids of the part before it, u32 documents, u32 ids, u32 blocks, u32 bytes of blocks
    u8 per document: 1 if it has an id        i64 per document: its id, or 0
    u32 per document: its number of token ids
    u32 per block: where it starts            then the blocks

A block holds 256 token ids less their minimum, packed at a width that fits nine
in ten of them. The high bits of the others follow as a list of exceptions:

    u32 minimum, u8 width, u8 unused, u16 exceptions
    32 * width bytes: the low bits            u8 per exception: its place
    u32 per exception: its high bits
"""

from __future__ import annotations

import os
import struct
from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from storelytics.session import materialize

MAGIC = b"PFR1"
HEADER = "<4sIQIIII"
BLOCK_HEADER = np.dtype([("minimum", "<u4"), ("width", "u1"), ("unused", "u1"), ("exceptions", "<u2")])
BLOCK = 256
#: The share of a block's values that its width must fit.
FITTING = 0.9
#: A segment ends with the document that brings it to so many ids; a file holds so many segments.
SEGMENT_IDS, FILE_SEGMENTS = 1 << 18, 64
#: A worker remembers the ids of so many different words.
CACHED_WORDS = 1_000_000


def write_tokens(docs: DataFrame, tokenizer_file: str, end_id: int, path: str) -> None:
    """Encode every whole text, add ``end_id``, and write the ids to ``path`` in doc_id order.

    Null and empty texts have the end id only. A null doc_id comes first; rows
    with the same doc_id are ordered by a hash of the text. An empty table writes
    no segments. ``tokenizer_file`` is read once, by the driver.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        # A worker keeps its copy from task to task, and in it the words that it has seen.
        shared = docs.sparkSession.sparkContext.broadcast({"tokenizer": file.read(), "known": {}})
    parts = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    keys = ["doc_id", "_tie"]
    ordered = (
        docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
        .withColumn("_tie", F.xxhash64("text"))
        .repartitionByRange(parts, *keys)
        .sortWithinPartitions(*keys)
        .select("doc_id", "text")
    )

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = _encoder(shared.value["tokenizer"], shared.value["known"], end_id)
        part, before, held, doc_ids, ids = TaskContext.get().partitionId(), 0, 0, [], []
        for batch in batches:
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                doc_ids.append(doc_id)
                ids.append(encode(text.as_py()))
                held += len(ids[-1])
                if held >= SEGMENT_IDS:
                    yield _one(pack_segment(part, before, doc_ids, ids))
                    before, held, doc_ids, ids = before + held, 0, [], []
        if doc_ids:
            yield _one(pack_segment(part, before, doc_ids, ids))

    # A string column here is a row of bytes: the writer copies them as they are.
    ordered.mapInArrow(segments, "segment binary").select(F.col("segment").cast("string")).write.option(
        "maxRecordsPerFile", FILE_SEGMENTS
    ).text(path)


def read_tokens(spark: SparkSession, path: str) -> DataFrame:
    """(doc_id, part, before, ids) of each document; ``ids`` are unsigned 32-bit little-endian.

    ``before`` counts the ids of the same part that stand before the document's.
    """

    def documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                data, at = memoryview(content.as_buffer()), 0
                while at < len(data):
                    part, before, doc_ids, ids, at = unpack_segment(data, at)
                    counts = np.array([len(x) for x in ids])
                    starts = before + np.cumsum(counts) - counts
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array(doc_ids, pa.int64()),
                            pa.array(np.full(len(ids), part, np.int32)),
                            pa.array(starts.astype(np.int64)),
                            pa.array([x.tobytes() for x in ids], pa.binary()),
                        ],
                        ["doc_id", "part", "before", "ids"],
                    )

    files = spark.read.format("binaryFile").load(path).select("content")
    return files.mapInArrow(documents, "doc_id long, part int, before long, ids binary")


def token_index(spark: SparkSession, path: str) -> DataFrame:
    """Where each document lies in the corpus: (doc_id, start, n_tokens, ids_crc32)."""
    rows = materialize(
        read_tokens(spark, path).select(
            "doc_id",
            "part",
            "before",
            (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
            F.crc32("ids").alias("ids_crc32"),
        )
    )
    # One row for each part that was written, so a single window and a broadcast will do.
    ended = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (
        rows.groupBy("part")
        .agg(F.max(F.col("before") + F.col("n_tokens")).alias("total"))
        .select("part", F.coalesce(F.sum("total").over(ended), F.lit(0)).alias("offset"))
    )
    return rows.join(F.broadcast(offsets), "part").select(
        "doc_id", (F.col("offset") + F.col("before")).alias("start"), "n_tokens", "ids_crc32"
    )


def _one(segment: bytes) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array([segment], pa.binary())], ["segment"])


def _encoder(tokenizer_json: str, known: dict[str, bytes], end_id: int):
    """A function from a text to its ids and the end id.

    No token holds white space, so the words between blanks are encoded each on
    their own, and the ids of words seen before are taken from ``known``.
    """
    from tokenizers import Tokenizer

    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark runs a worker on each core
    tokenizer = Tokenizer.from_str(tokenizer_json)
    end = np.uint32(end_id).tobytes()

    def encode(text: str) -> np.ndarray:
        words = text.replace("\n", " ").split(" ")
        new = [w for w in set(words).difference(known) if w]
        fresh = {"": b""}
        if new:
            encoded = tokenizer.encode_batch_fast(new, add_special_tokens=False)
            fresh |= {w: array("I", e.ids).tobytes() for w, e in zip(new, encoded)}
            if len(known) < CACHED_WORDS:
                known.update(fresh)
        return np.frombuffer(b"".join([known[w] if w in known else fresh[w] for w in words]) + end, np.uint32)

    return encode


def pack_segment(part: int, before: int, doc_ids: list[int | None], ids: list[np.ndarray]) -> bytes:
    """One segment with the token ids of ``doc_ids``, in that order."""
    values = np.concatenate(ids)
    blocks = pack_blocks(values)
    starts = np.cumsum([0, *map(len, blocks)], dtype="<u4")
    return b"".join(
        [
            struct.pack(HEADER, MAGIC, part, before, len(ids), len(values), len(blocks), int(starts[-1])),
            np.array([i is not None for i in doc_ids], np.uint8).tobytes(),
            np.array([i or 0 for i in doc_ids], "<i8").tobytes(),
            np.array([len(x) for x in ids], "<u4").tobytes(),
            starts[:-1].tobytes(),
            *blocks,
        ]
    )


def unpack_segment(data: memoryview, at: int) -> tuple[int, int, list[int | None], list[np.ndarray], int]:
    """The segment at byte ``at``: part, ids before it, doc ids, their token ids, and where the next one starts."""
    magic, part, before, n_docs, n_ids, n_blocks, size = struct.unpack_from(HEADER, data, at)
    if magic != MAGIC:
        raise ValueError(f"no segment at byte {at}")
    at += struct.calcsize(HEADER)

    def take(kind: str, count: int) -> np.ndarray:
        nonlocal at
        array = np.frombuffer(data, kind, count, at)
        at += array.nbytes
        return array

    valid, doc_ids, counts, starts = take("u1", n_docs), take("<i8", n_docs), take("<u4", n_docs), take("<u4", n_blocks)
    values = unpack_blocks(take("u1", size), starts)[:n_ids]
    named = [i if ok else None for i, ok in zip(doc_ids.tolist(), valid.tolist())]
    return part, before, named, np.split(values, np.cumsum(counts)[:-1]), at + 1


def pack_blocks(values: np.ndarray) -> list[bytes]:
    """Blocks of 256 values; the last one is filled up with its last value."""
    rows = np.pad(values, (0, -len(values) % BLOCK), mode="edge").reshape(-1, BLOCK)
    minimum = rows.min(axis=1)
    rest = rows - minimum[:, None]
    bits = np.frexp(rest.astype(np.float64))[1].astype(np.uint8)  # of a whole number its bit length
    widths = np.sort(bits, axis=1)[:, int(np.ceil(FITTING * BLOCK)) - 1]
    packed: list[bytes] = [b""] * len(rows)
    for width in np.unique(widths).tolist():
        of = np.nonzero(widths == width)[0]
        low = (rest[of][:, :, None] >> np.arange(width, dtype=np.uint32)).astype(np.uint8) & 1
        lows = np.packbits(low.reshape(len(of), -1), axis=1, bitorder="little")
        over = bits[of] > width
        counts = over.sum(axis=1)
        row, place = np.nonzero(over)
        high = (rest[of][row, place].astype(np.uint64) >> np.uint64(width)).astype("<u4")
        ends = np.cumsum(counts)
        for k, (i, end, count) in enumerate(zip(of.tolist(), ends.tolist(), counts.tolist())):
            head = np.array((minimum[i], width, 0, count), BLOCK_HEADER).tobytes()
            some = slice(end - count, end)
            packed[i] = head + lows[k].tobytes() + place[some].astype(np.uint8).tobytes() + high[some].tobytes()
    return packed


def unpack_blocks(data: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """The values of the blocks that start at ``starts``."""
    starts = starts.astype(np.int64)
    heads = data[starts[:, None] + np.arange(BLOCK_HEADER.itemsize)].copy().view(BLOCK_HEADER)[:, 0]
    values = np.empty((len(starts), BLOCK), np.uint32)
    for width in np.unique(heads["width"]).tolist():
        of = np.nonzero(heads["width"] == width)[0]
        size = BLOCK // 8 * width
        body = starts[of] + BLOCK_HEADER.itemsize
        bits = np.unpackbits(data[body[:, None] + np.arange(size)], axis=1, bitorder="little")
        places = np.uint32(1) << np.arange(width, dtype=np.uint32)
        low = (bits.reshape(len(of), BLOCK, width) * places).sum(axis=2, dtype=np.uint32)
        counts = heads["exceptions"][of].astype(np.int64)
        row = np.repeat(np.arange(len(of)), counts)
        nth = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
        place = data[(body + size)[row] + nth]
        high = data[((body + size + counts)[row] + 4 * nth)[:, None] + np.arange(4)].copy().view("<u4")[:, 0]
        low[row, place] |= (high.astype(np.uint64) << np.uint64(width)).astype(np.uint32)
        values[of] = low + heads["minimum"][of][:, None]
    return values.reshape(-1)
