"""Jobs of (spark, root): each reads its table below ``root``, applies one operator and returns a row per input."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.llm import (
    byte_bpe,
    filter_audit,
    hard_negatives,
    katz,
    mixing,
    quality_network,
    quality_rules,
    simhash,
    token_blocks,
    url_templates,
    vector_topk,
    web_archive,
)
from storelytics.session import new_run_dir


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def tokenizer_path(name: str, folder: str | None = None) -> str:
    """A tokenizer file in ``folder``, or in the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def document_tokens(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Write the token ids of all documents to block files, and say where each document's ids lie."""
    path = new_run_dir(spark, "document_tokens")
    docs = read_table(spark, root, "documents")
    token_blocks.write_tokens(docs, tokenizer_path("word_bpe_49k.json", tokenizers), end_id=2, path=path)
    return token_blocks.token_index(spark, path)


def document_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    groups = simhash.near_duplicate_groups(read_table(spark, root, "documents"), shingle=4, max_distance=4)
    digits = F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    return groups.select("doc_id", digits.alias("fingerprint"), "component_id")


def document_rules(spark: SparkSession, root: str) -> DataFrame:
    """Measures and verdict of the quality rules for every document."""
    return quality_rules.judge_documents(read_table(spark, root, "documents")).select(
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
        "removed_words",
    )


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """The 20 nearest vectors of every twentieth embedding, by inner product of rounded components."""
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * 64))
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    vectors = read_table(spark, root, "embeddings").where(~unusable).select("vec_id", rounded.alias("vector"))
    return vector_topk.top_matches(vectors.where("vec_id % 20 = 0"), vectors, k=20)


def _held_out(remainder: int, modulus: int) -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % modulus == remainder, F.lit(False))


def train_quality_network(spark: SparkSession, root: str) -> quality_network.Network:
    """The quality network, trained on labelled documents that are not held out."""
    labels = read_table(spark, root, "labels").where(~_held_out(2, 4))
    return quality_network.fit(read_table(spark, root, "documents"), labels.select("doc_id", F.col("quality").alias("label")))


def document_quality(spark: SparkSession, root: str) -> DataFrame:
    """The probability that each document is good, and the verdict at 0.7."""
    scores = quality_network.score(read_table(spark, root, "documents"), train_quality_network(spark, root))
    predicted = (F.col("score") >= 0.7).cast("int")
    return scores.select("doc_id", _held_out(2, 4).alias("held_out"), "score", predicted.alias("predicted"))


def document_bpe(spark: SparkSession, root: str, tokenizers: str | None = None) -> DataFrame:
    """Encode every document with byte-level BPE, decode it again, and return digests of both."""
    return bpe_digests(read_table(spark, root, "documents"), tokenizers)


def bpe_digests(docs: DataFrame, tokenizers: str | None = None) -> DataFrame:
    """(doc_id, n_tokens, ids_sha256, decoded_sha256) of each text's token ids."""
    tokens = byte_bpe.read_ranks(tokenizer_path("byte_bpe_multi_50k.tiktoken", tokenizers))
    written = F.array_join(F.col("ids").cast("array<string>"), ",")
    return byte_bpe.decode(byte_bpe.encode(docs, tokens), tokens).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(written.cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def document_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words the mix takes of every document."""
    mix = mixing.mix_sources(read_table(spark, root, "documents"), weights=(3, 1, 2), budget=1.5, max_repeats=2)
    return mix.select("doc_id", "size", "source_size", "target", (F.col("size") * F.col("copies")).alias("taken"))


def page_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Whether the url of every page is allowed."""
    judged = url_templates.judge_urls(read_table(spark, root, "pages"))
    return judged.select("page_id", "host", "path", "rule", "verdict", "template", "purity")


def page_captures(spark: SparkSession, root: str) -> DataFrame:
    """Write all pages to a web archive, read it back, and describe each capture."""
    path = new_run_dir(spark, "page_captures")
    web_archive.write_captures(read_table(spark, root, "pages"), path)
    captures = web_archive.assemble_captures(web_archive.read_records(spark, path, payloads=False))
    headers = F.col("response.headers")

    def number(text: Column, pattern: str) -> Column:
        return F.regexp_extract(text, pattern, 1).try_cast("long")

    return captures.select(
        number(F.col("metadata.payload").cast("string"), r"^page-id: (-?\d+)").alias("page_id"),
        F.col("response.payload_bytes").alias("payload_bytes"),
        F.regexp_extract(F.try_element_at(headers, F.lit("warc-payload-digest")), "^sha256:(.*)", 1).alias("payload_digest"),
        F.col("response.type").alias("record_type"),
        number(F.try_element_at(headers, F.lit("warc-refers-to")), r"^<urn:capture:(-?\d+)>").alias("refers_to"),
    )


def document_likelihood(spark: SparkSession, root: str) -> DataFrame:
    """The log10 probability of every document in a model of nine tenths of them."""
    docs = read_table(spark, root, "documents")
    model = katz.KatzModel(docs.where(~_held_out(0, 10)), new_run_dir(spark, "document_likelihood"))
    return model.score(docs).select(
        "doc_id",
        _held_out(0, 10).alias("held_out"),
        "n_tokens",
        "n_known",
        F.lit(model.tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
    )


def filter_interactions(spark: SparkSession, root: str) -> DataFrame:
    """What five document filters remove from each source, for all orders they could run in.

    A: under 50 words. B: under 65 % of the words are different. C: over 5 % of the
    characters are capitals. D: holds one of ``#$%&*|``. E: a copy of an earlier text.
    """
    marks = read_table(spark, root, "labels").groupBy("doc_id").agg(
        F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic")
    )
    docs = filter_audit.measure_documents(read_table(spark, root, "documents")).join(marks, "doc_id", "left")
    failures = {
        "A": F.col("n_words") < 50,
        "B": F.col("n_distinct_words") * 100 < F.col("n_words") * 65,
        "C": F.col("n_capitals") * 100 > F.col("n_chars") * 5,
        "D": F.col("symbols"),
        "E": F.col("copy"),
    }
    return filter_audit.audit_filters(docs, F.col("source"), failures, {"good": F.col("good"), "toxic": F.col("toxic")})


def hard_negative_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Up to five hard negatives for each of five positives of every hundredth embedding.

    Every seventh label is moved on by one first, so that near rows of other labels exist.
    """
    rounded = F.transform("embedding", lambda x: F.floor(x.cast("double") * 256))
    unusable = F.exists("embedding", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    moved = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    vectors = read_table(spark, root, "embeddings").where(~unusable)
    vectors = vectors.select("vec_id", moved.alias("label"), rounded.alias("vector"))
    return hard_negatives.mine_negatives(vectors.where("vec_id % 100 = 0"), vectors)
