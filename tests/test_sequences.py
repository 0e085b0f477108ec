"""Sequences cut into chunks: against plain windows per key, with keys that go on over many chunks."""

import re

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from storelytics.functions.sequences import in_chunks, running, with_next, with_previous
from storelytics.operators.statistics_history import product_history
from tests.compare import spark_rows
from tests.test_plans import plan_text


@pytest.fixture
def many_chunks(spark):
    """Small partitions aren't merged, so that few rows make several chunks."""
    name = "spark.sql.adaptive.coalescePartitions.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    yield
    spark.conf.set(name, before)


def test_chunks_equal_windows_per_key(spark, many_chunks):
    # Most rows have one key, and many have none.
    key = F.when(F.col("id") % 3 == 0, None).when(F.col("id") % 50 == 1, F.col("id").cast("string")).otherwise("hot")
    amount = F.when(F.col("id") % 7 > 0, F.col("id") % 11)
    rows = spark.range(2000).select(key.alias("k"), (F.col("id") * 7 % 2000).alias("at"), amount.alias("amount"))
    chunks = in_chunks(rows, ["k"], ["at"])
    assert chunks.where("k = 'hot'").select("_chunk").distinct().count() > 2

    found = with_next(with_previous(chunks, ["k"], ["at"], ["at", "amount"]), ["k"], ["at"], ["amount"])
    found = running(found, ["k"], ["at"], {"sum": F.col("amount"), "rows": F.lit(1).cast("long")}, F.sum)
    found = running(found, ["k"], ["at"], {"most": F.col("amount")}, F.max)
    per_key = Window.partitionBy("k").orderBy("at")
    earlier = per_key.rowsBetween(Window.unboundedPreceding, -1)
    expected = rows.select(
        "*", F.lag("at").over(per_key).alias("prev_at"), F.lag("amount").over(per_key).alias("prev_amount"),
        F.lead("amount").over(per_key).alias("next_amount"), F.sum("amount").over(earlier).alias("sum"),
        F.sum(F.lit(1)).over(earlier).alias("rows"), F.max("amount").over(earlier).alias("most"),
    )
    assert spark_rows(found, expected.columns) == spark_rows(expected)


def test_rows_alike_are_added_up(spark, many_chunks):
    rows = spark.range(900).select(F.when(F.col("id") % 2 == 0, "a").alias("k"), (F.col("id") % 90).alias("at"), "id")
    added = in_chunks(rows, ["k"], ["at"], ["id"])
    assert spark_rows(added, ["k", "at", "id"]) == spark_rows(rows.groupBy("k", "at").agg(F.sum("id").alias("id")))


def test_product_history_moves_its_rows_once_for_all_figures(spark):
    products = spark.createDataFrame([(1, "tea"), (2, "tea"), (3, None)], "product_id long, name string")
    lines = spark.range(60).selectExpr("id AS order_id", "id % 3 + 1 AS product_id", "1L AS quantity")
    spans = spark.range(60).selectExpr(
        "id AS order_id", "timestamp_ntz'2026-01-01' + make_interval(0, 0, 0, int(id)) AS created_at",
        "CAST(NULL AS timestamp_ntz) AS delivered_at",
    )
    history = product_history(products, lines, spans)
    # Shuffles by chunk and name carry all rows; the others hold a row or two per chunk.
    assert len(re.findall(r"Arguments: hashpartitioning\(_chunk#\d+, name#\d+,", plan_text(history))) == 1
    last = history.where("valid_to is null").select("name", "sold", "waiting")
    assert sorted(map(tuple, last.collect()), key=str) == [("tea", 0, 40), (None, 0, 20)]
