"""Near duplicates by SimHash fingerprints and multi-index hashing.

A fingerprint is cut into segments. If two fingerprints differ in few bits, one
segment differs in very few, so it is enough to look up the small Hamming ball
around each segment's value and to check the whole distance of what is found.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.graph import connected_components
from storelytics.session import materialize

SEED = 42
BITS = 64


def near_duplicate_groups(docs: DataFrame, shingle: int = 4, max_distance: int = 4, segments: int = 3) -> DataFrame:
    """The group of near duplicates that each document belongs to.

    Documents link if their fingerprints differ in at most ``max_distance`` bits;
    groups are what links connect. More documents need fewer, longer ``segments``
    to keep the lists of matches short; the result is the same. Returns a row per
    input row: doc_id, fingerprint (long), component_id (smallest doc_id of the
    group). Texts without words, null ones included, have fingerprint 0 and form
    one group. An empty table gives an empty result; other columns are ignored.
    """
    prints = materialize(fingerprints(docs, shingle))
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_doc"))
    groups = connected_components(links(distinct, max_distance, segments))
    labelled = materialize(
        distinct.join(groups, distinct["fingerprint"] == groups["node"], "left").select(
            "fingerprint", F.coalesce("component", "fingerprint").alias("component"), "first_doc"
        )
    )
    first = labelled.groupBy("component").agg(F.min("first_doc").alias("component_id"))
    ids = labelled.join(first, "component").select("fingerprint", "component_id")
    return prints.join(ids, "fingerprint").select("doc_id", "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, **options) -> DataFrame:
    """Of each group of near duplicates the document with the smallest doc_id; columns unchanged.

    A null doc_id comes last. Where several texts of a group have that doc_id, the
    one with the smallest hash stays. Groups are kept apart even if their documents
    share a doc_id or have none.
    """
    # The id alone may stand for several texts; with the text's hash it stands for one.
    key = F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", F.xxhash64("text").alias("text_hash"))
    groups = near_duplicate_groups(docs.select(key.alias("doc_id"), "text"), **options)
    firsts = groups.where("doc_id = component_id").select(
        F.col("doc_id.doc_id").alias("_first_doc"), F.col("doc_id.text_hash").alias("_first_text")
    )
    kept = materialize(firsts.groupBy("_first_doc", "_first_text").agg(F.count("*").alias("_rows")))
    same = docs["doc_id"].eqNullSafe(kept["_first_doc"]) & (F.xxhash64(docs["text"]) == kept["_first_text"])
    stay = docs.join(kept, same, "left_semi")
    # Only repeated documents need the whole rows grouped.
    return stay.dropDuplicates(["doc_id", "text"]) if kept.where("_rows > 1").take(1) else stay


def links(prints: DataFrame, max_distance: int, segments: int) -> DataFrame:
    """Pairs (a, b) of different fingerprints at most ``max_distance`` bits apart."""
    table, probes = _keys(max_distance, segments)
    value = F.col("fingerprint")
    stored = prints.select(
        value.alias("b"),
        F.posexplode(F.array(*[value.bitwiseAND(F.lit(mask)) for mask in table])).alias("segment", "key"),
    )
    around = F.transform(
        F.array(*[F.struct(F.lit(s).alias("segment"), F.lit(m).alias("mask"), F.lit(f).alias("flip")) for s, m, f in probes]),
        lambda p: F.struct(p["segment"].alias("segment"), value.bitwiseAND(p["mask"]).bitwiseXOR(p["flip"]).alias("key")),
    )
    asked = prints.select(value.alias("a"), F.explode(around).alias("p")).select("a", "p.segment", "p.key")
    near = F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_distance
    same_key = (asked["segment"] == stored["segment"]) & (asked["key"] == stored["key"])
    return asked.join(stored, same_key & (F.col("a") < F.col("b")) & near).select("a", "b").distinct()


def _keys(max_distance: int, segments: int) -> tuple[list[int], list[tuple[int, int, int]]]:
    """Each segment's mask, and (segment, mask, flipped bits) of every value to look up.

    With distance = radius * segments + rest, one of the first rest + 1 segments
    differs in at most radius bits, or one of the others in fewer than radius.
    """

    def signed(bits) -> int:
        return int(np.uint64(sum(1 << b for b in bits)).astype(np.int64))

    parts = [list(map(int, part)) for part in np.array_split(np.arange(BITS), segments)]
    radius, rest = divmod(max_distance, segments)
    probes = [
        (i, signed(part), signed(flip))
        for i, part in enumerate(parts)
        for size in range((radius if i <= rest else radius - 1) + 1)
        for flip in combinations(part, size)
    ]
    return [signed(part) for part in parts], probes


def fingerprints(docs: DataFrame, shingle: int = 4) -> DataFrame:
    """(doc_id, fingerprint): a bit is set if over half of the shingles' hashes have it."""
    texts = docs.select("doc_id", F.col("text").cast("binary").alias("text"))

    def batches(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in parts:
            values = np.fromiter(
                (simhash(text.as_py() or b"", shingle) for text in part.column(1)), np.int64, part.num_rows
            )
            yield pa.RecordBatch.from_arrays([part.column(0), pa.array(values)], ["doc_id", "fingerprint"])

    return texts.mapInArrow(batches, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint long")


def simhash(text: bytes, shingle: int) -> int:
    """The fingerprint of a UTF-8 text as a signed 64-bit number; 0 without words."""
    words = text.lower().split()  # of bytes: only A-Z change, only ASCII white space separates
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum([len(w) + 1 for w in words]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    width = min(shingle, len(words))
    spans = zip(starts[: len(words) - width + 1].tolist(), ends[width - 1 :].tolist())
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(joined[a:b], SEED) for a, b in spans), np.uint64, len(words) - width + 1)
    counts = np.zeros(BITS, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        octets = hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(octets, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = np.packbits(counts * 2 > len(hashes), bitorder="little")
    return int(bits.view(np.int64)[0])
