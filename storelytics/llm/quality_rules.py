"""Rule-based quality filter: base rules per document, and lines that many documents share.

Lines that occur in many different documents of one host are boilerplate. They
are counted over the whole corpus by a hash of the normalised line, removed
where their count exceeds the limit, and documents that consist mostly of such
lines are rejected.

Copies of one document are a matter for de-duplication, not for this filter:
without care, a page copied fifty times would lose every line. So documents of
one host with the same words in the same lines count once. Documents that differ
in any word are different, however much they share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.llm.words import WORD, text_of, word_count
from storelytics.session import materialize

SYMBOLS = r"[#*$%&|<>]"
MIN_WORDS = 20
#: Largest share of words that may stand in repeated windows of WINDOW words.
MAX_REPEATED_SHARE = 0.3
WINDOW = 8
#: A line in more different documents of one host than this is removed.
MAX_LINE_DOCUMENTS = 30
#: A document that keeps less than this share of its words is rejected.
MIN_KEPT_SHARE = 0.3


def judge_documents(
    docs: DataFrame,
    host: str = "source",
    max_line_documents: int = MAX_LINE_DOCUMENTS,
    min_kept_share: float = MIN_KEPT_SHARE,
) -> DataFrame:
    """Measures and verdict of every document.

    ``host`` names the column that tells where a document comes from; null is a
    host of its own. Returns a row per input row: doc_id, text_hash, n_words,
    word_chars, n_symbols, n_dup_lines, n_repeat_words, removed_words (words in
    removed lines), removed_lines (their distinct hashes, null if none),
    base_failed, kept. Null and empty texts have no words and fail. Repeated rows
    get the same verdict. An empty table gives an empty result.
    """
    measured = materialize(_measures(docs, host))
    lines = measured.select("row_id", "host", F.explode("lines").alias("line")).select(
        "row_id", "host", "line.hash", "line.words"
    )
    different = measured.select("host", "words_hash", F.array_distinct("lines.hash").alias("hashes")).distinct()
    frequent = (
        different.select("host", F.explode("hashes").alias("hash"))
        .groupBy("host", "hash")
        .agg(F.count(F.lit(1)).alias("documents"))
        .where(F.col("documents") > max_line_documents)
        .select(F.col("host").alias("_host"), F.col("hash").alias("_hash"))
    )
    removed = (
        lines.join(frequent, (F.col("hash") == F.col("_hash")) & F.col("host").eqNullSafe(F.col("_host")))
        .groupBy("row_id")
        .agg(F.sum("words").alias("removed_words"), F.collect_set("hash").alias("removed_lines"))
    )
    judged = measured.join(removed, "row_id", "left").withColumn(
        "removed_words", F.coalesce("removed_words", F.lit(0)).cast("long")
    )
    base_failed = (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") * 100 > F.col("n_words") * round(100 * MAX_REPEATED_SHARE)
    )
    depleted = F.col("n_words") - F.col("removed_words") < F.col("n_words") * min_kept_share
    return judged.withColumn("base_failed", base_failed).select(
        "doc_id",
        "text_hash",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "removed_words",
        "removed_lines",
        "base_failed",
        (~F.col("base_failed") & ~depleted).alias("kept"),
    )


def apply_rules(docs: DataFrame, **options) -> DataFrame:
    """The documents that the rules keep, without the lines they remove; columns unchanged."""
    verdicts = (
        judge_documents(docs, **options)
        .where("kept")
        .groupBy(F.col("doc_id").alias("_rule_doc"), F.col("text_hash").alias("_rule_text"))
        .agg(F.first("removed_lines").alias("_rule_lines"))
    )
    rest = F.filter(
        F.split("text", "\n"), lambda line: ~F.array_contains(F.col("_rule_lines"), _line_hash(line))
    )
    text = F.when(F.col("_rule_lines").isNull(), F.col("text")).otherwise(F.array_join(rest, "\n"))
    return docs.join(
        verdicts,
        F.col("doc_id").eqNullSafe(F.col("_rule_doc")) & (F.xxhash64("text") == F.col("_rule_text")),
    ).select(*[text.alias(c) if c == "text" else docs[c] for c in docs.columns])


def _measures(docs: DataFrame, host: str) -> DataFrame:
    """Per row, all that the rules need of its text: counts, and hashes of its lines."""
    text = F.col("_text")
    read = docs.select(
        "doc_id", F.col(host).alias("host"), F.xxhash64("text").alias("text_hash"), text_of().alias("_text")
    )
    split = read.select(
        "doc_id",
        "host",
        "text_hash",
        F.transform(F.regexp_extract_all(text, F.lit(WORD), F.lit(0)), lambda w: F.xxhash64(w)).alias("_words"),
        (F.length(text) - F.regexp_count(text, F.lit(r"[\x20\x09-\x0D]"))).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit(SYMBOLS)).cast("long").alias("n_symbols"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD)).alias("_lines"),
    )
    counted = split.select(
        "doc_id",
        "host",
        "text_hash",
        F.xxhash64("_words").alias("words_hash"),
        F.size("_words").cast("long").alias("n_words"),
        "word_chars",
        "n_symbols",
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        _joined_hashes("_words", 1).alias("_windows"),
        F.transform(
            "_lines", lambda line: F.struct(_line_hash(line).alias("hash"), word_count(line).alias("words"))
        ).alias("lines"),
    )
    # From hashes of pairs of words to those of pairs of pairs, and again: windows of WINDOW words.
    # Each step is a column of its own, so that Spark works it out once.
    for step in (2, 4):
        counted = counted.withColumn("_windows", _joined_hashes("_windows", step))
    return _with_repeated_words(counted).select(
        F.monotonically_increasing_id().alias("row_id"),
        "doc_id",
        "host",
        "text_hash",
        "words_hash",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "lines",
    )


def _line_hash(line: Column) -> Column:
    """Lines are equal if they differ only in case, digits and white space."""
    plain = F.regexp_replace(F.lower(line), r"[0-9]+", "0")
    return F.xxhash64(F.regexp_replace(F.btrim(plain, F.lit(" \t\r\f\x0b")), r"[\x20\x09-\x0D]+", " "))


def _joined_hashes(hashes: str, step: int) -> Column:
    """From an array a, the hashes of a[i] and a[i + step], as far as both exist."""
    count = F.greatest(F.size(hashes) - step, F.lit(0))
    return F.zip_with(
        F.slice(hashes, F.lit(1), count), F.slice(hashes, F.lit(step + 1), count), lambda a, b: F.xxhash64(a, b)
    )


def _with_repeated_words(df: DataFrame) -> DataFrame:
    """Replace _windows by n_repeat_words: the words in windows that occur twice or more."""
    # Most texts have no repeated window; only the others are sorted.
    repeats = F.size(F.array_distinct("_windows")) < F.size("_windows")
    ordered = F.when(
        repeats, F.sort_array(F.transform("_windows", lambda h, i: F.struct(h.alias("hash"), i.alias("at"))))
    )
    df = df.withColumn("_ordered", ordered).drop("_windows")
    before = F.concat(F.array(F.lit(None).cast("bigint")), F.col("_ordered.hash"))
    after = F.slice(F.col("_ordered.hash"), F.lit(2), F.size("_ordered"))
    same = F.zip_with(
        F.zip_with("_ordered", before, lambda x, b: F.struct(x["hash"].alias("hash"), x["at"].alias("at"), b.alias("b"))),
        after,
        lambda x, a: F.when((x["hash"] == x["b"]) | (x["hash"] == a), x["at"]),
    )
    df = df.withColumn("_at", F.sort_array(F.filter(same, lambda at: at.isNotNull()))).drop("_ordered")
    # A window covers WINDOW words, less what the next repeated window covers again.
    covered = F.aggregate(
        F.zip_with(
            "_at",
            F.slice("_at", F.lit(2), F.size("_at")),
            lambda at, following: F.when(following.isNull(), WINDOW).otherwise(F.least(F.lit(WINDOW), following - at)),
        ),
        F.lit(0).cast("long"),
        lambda total, n: total + n,
    )
    return df.withColumn("n_repeat_words", F.coalesce(covered, F.lit(0).cast("long"))).drop("_at")
