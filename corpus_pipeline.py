"""Turn raw documents into training tokens: filter, de-duplicate, mix and encode.

Each stage takes the documents that the one before it kept, as a table with the
columns of ``documents``; the last returns token digests.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.llm import jobs, mixing, quality_network, quality_rules, simhash
from storelytics.session import new_run_dir


def quality_classifier(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the network, trained on the labelled ones, finds poor."""
    return quality_network.keep_good(docs, jobs.train_quality_network(spark, sf_dir))


def apply_quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the rules, and lines that many documents share."""
    return quality_rules.apply_rules(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.drop_near_duplicates(docs, shingle=4, max_distance=4)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take documents, some of them twice, so that the sources meet their shares."""
    return mixing.take_mix(docs, weights=(3, 1, 2), budget=1.5, max_repeats=2)


def byte_pair_encoding(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token counts and digests of what remains."""
    return jobs.bpe_digests(docs)


STAGES = [
    ("quality classifier", quality_classifier),
    ("quality rules", apply_quality_rules),
    ("near duplicates", near_duplicates),
    ("source mixing", mix),
    ("byte-level BPE", byte_pair_encoding),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents below ``sf_dir``, writing each result before the next."""
    docs = jobs.read_table(spark, sf_dir, "documents")
    folder = new_run_dir(spark, "corpus_pipeline")
    for number, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{number}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
