"""Mix sources to target weights by thresholds on a hash of each document.

Every document has a fixed pseudo-random point. A source that should give a
share of its words gives the documents below a threshold, so no sort is needed
and a larger budget always takes a superset of what a smaller one takes. The
threshold comes from a histogram of words by source and leading bits of the
point; only the bucket in which the budget ends is split further.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from storelytics.functions.ids import with_sequential_ids
from storelytics.llm.words import text_of, word_count
from storelytics.session import materialize

#: Points have 60 bits, split into digits of 12 bits: 4,096 buckets a level.
POINT_BITS, DIGIT_BITS = 60, 12
#: A table of sources up to this many rows (a few MB) is broadcast.
BROADCAST_SOURCES = 50_000


def mix_sources(
    docs: DataFrame,
    weights: Sequence[float] = (3.0, 1.0, 2.0),
    budget: float = 1.5,
    max_repeats: int = 2,
) -> DataFrame:
    """How often the mix takes each document, so that sources meet their targets.

    ``weights`` are given to the sources in code-point order, repeating, a null
    source last. They share ``budget`` times all words; a source gets at most
    ``max_repeats`` times its own words, and what it leaves over goes to the
    others by weight. ``budget`` may not exceed ``max_repeats``.

    Returns a row per input row: doc_id, source, point, size (words), source_size,
    target (words wanted from the source), copies. Null and empty texts have size
    0. Rows with the same doc_id and text share a point and are taken together.
    An empty table gives an empty result. Other columns are ignored.
    """
    if not 0 <= budget <= max_repeats:
        raise ValueError("budget must lie between 0 and max_repeats")
    sized = materialize(
        docs.select(
            F.col("doc_id"),
            F.col("source"),
            word_count(text_of()).alias("size"),
            F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POINT_BITS).alias("point"),
        )
    )
    sources = materialize(_targets(sized, weights, budget, max_repeats))
    small = sources.count() <= BROADCAST_SOURCES
    cuts = _thresholds(sized, sources, small)
    return (
        _with_source(sized, cuts, small)
        .withColumn("copies", F.col("full") + (F.col("point") < F.col("cut")).cast("int"))
        .select("doc_id", "source", "point", "size", "source_size", "target", "copies")
    )


def take_mix(docs: DataFrame, **options) -> DataFrame:
    """The documents of the mix, each as often as the mix takes it, columns unchanged."""
    copies = (
        mix_sources(docs, **options)
        .groupBy(F.col("doc_id").alias("_mix_doc"), F.col("point").alias("_mix_point"))
        .agg(F.max("copies").alias("_mix_copies"))
        .where("_mix_copies > 0")
    )
    point = F.shiftrightunsigned(F.xxhash64("doc_id", "text"), 64 - POINT_BITS)
    keyed = docs.withColumn("_mix_key", point)
    return (
        keyed.join(
            copies,
            keyed["doc_id"].eqNullSafe(copies["_mix_doc"]) & (keyed["_mix_key"] == copies["_mix_point"]),
        )
        .withColumn("_mix_copy", F.explode(F.sequence(F.lit(1), F.col("_mix_copies"))))
        .select(*[docs[c] for c in docs.columns])
    )


def _targets(sized: DataFrame, weights: Sequence[float], budget: float, max_repeats: int) -> DataFrame:
    """Per source: its size, target, the full passes taken and the words still needed."""
    by_source = sized.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = with_sequential_ids(by_source, [F.col("source").isNull(), F.col("source")], "position", start=-1)
    weight = F.element_at(
        F.array(*[F.lit(float(w)) for w in weights]), (F.col("position") % len(weights) + 1).cast("int")
    )
    ranked = materialize(ranked.withColumn("weight", weight))
    most = F.col("source_size") * max_repeats

    total = ranked.agg(F.sum("source_size")).first()[0] or 0
    level, before = 0.0, -1.0
    while level != before:  # a source once at its most stays there, so this ends
        before = level
        full = F.col("weight") * F.lit(level) >= most
        used, free = ranked.agg(
            F.sum(F.when(full, most).otherwise(0)), F.sum(F.when(full, 0.0).otherwise(F.col("weight")))
        ).first()
        if not free:
            break
        level = (budget * total - used) / free
    return (
        ranked.withColumn("target", F.least(F.col("weight") * F.lit(level), most.cast("double")))
        .withColumn(
            "full",
            F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0).cast("int"),
        )
        .withColumn("need", F.col("target") - F.col("full") * F.col("source_size"))
        .select("source", "source_size", "target", "full", "need")
    )


def _thresholds(sized: DataFrame, sources: DataFrame, small: bool) -> DataFrame:
    """Add to each source ``cut``: documents with a lower point are taken once more."""
    # `low` is the smallest point of the bucket that is still open.
    cuts = sources.withColumn("low", F.lit(0).cast("long")).withColumn("cut", F.lit(0).cast("long"))
    cuts = cuts.withColumn("open", F.col("need") > 0)
    for shift in range(POINT_BITS - DIGIT_BITS, -1, -DIGIT_BITS):
        inside = F.shiftright(F.col("point"), shift + DIGIT_BITS) == F.shiftright(F.col("low"), shift + DIGIT_BITS)
        buckets = (
            _with_source(sized, cuts.where("open").select("source", "low"), small)
            .where(inside & (F.col("size") > 0))
            .groupBy("source", F.shiftright("point", shift).alias("bucket"))
            .agg(F.sum("size").alias("words"), F.min("point").alias("first"), F.max("point").alias("last"))
        )
        # At most 4,096 rows a source.
        so_far = Window.partitionBy("source").orderBy("bucket")
        reached = buckets.withColumn("upto", F.sum("words").over(so_far))
        boundary = (
            reached.join(cuts.select(F.col("source").alias("_s"), "need"), F.col("source").eqNullSafe(F.col("_s")))
            .where("upto > need and upto - words <= need")
            .select("_s", "first", "last", (F.col("need") - F.col("upto") + F.col("words")).alias("rest"), "words")
        )
        nearer = F.col("rest") * 2 >= F.col("words")
        single = F.col("first") == F.col("last")
        cuts = materialize(
            cuts.join(boundary, F.col("source").eqNullSafe(F.col("_s")), "left")
            .withColumn(
                "cut",
                F.when(F.col("_s").isNull(), F.col("cut"))
                .when(single & nearer, F.col("first") + 1)
                .otherwise(F.col("first")),
            )
            .withColumn("low", F.coalesce("first", "low"))
            .withColumn("need", F.coalesce("rest", "need"))
            .withColumn("open", F.col("_s").isNotNull() & ~single)
            .select(*cuts.columns)
        )
        if not cuts.where("open").take(1):
            break
    return cuts


def _with_source(rows: DataFrame, sources: DataFrame, small: bool) -> DataFrame:
    """Join rows to their source's row; the null source is a source like any other."""
    other = sources.withColumnRenamed("source", "_source")
    on: Column = F.col("source").eqNullSafe(F.col("_source"))
    return rows.join(F.broadcast(other) if small else other, on).drop("_source")
