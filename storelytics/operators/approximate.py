"""Approximate aggregates for large tables.

Distinct counts use HyperLogLog sketches that keep small sets as they are, so
one pass serves groups of every size, and quantiles
the Greenwald-Khanna summary (``percentile_approx``); both merge partial
sketches per map task, so a group's size never matters for memory. Heavy
hitters are exact: a partial sum per product is as cheap as a sketch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Log2 of a sketch's registers: a relative standard deviation under 1%, and
# next to no error up to about two thousand values.
SKETCH_SIZE = 14
# Quantile accuracy: the rank error is at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 100_000


def distinct_estimate(df: DataFrame, keys: list, value: str, alias: str) -> DataFrame:
    """Estimated distinct non-null ``value`` per group of ``keys``."""
    sketch = F.hll_sketch_agg(value, SKETCH_SIZE)
    return df.groupBy(*keys).agg(F.coalesce(F.hll_sketch_estimate(sketch), F.lit(0)).cast("double").alias(alias))


def approx_distinct_buyers_per_product(order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Estimated distinct customer emails per ordered product."""
    lines = order_lines.select("order_id", "product_id").join(
        store_orders.select("order_id", "customer_email"), "order_id"
    )
    return distinct_estimate(lines, ["product_id"], "customer_email", "approx_buyers")


def approx_order_total_quantiles(store_orders: DataFrame) -> DataFrame:
    """Per creation month: exact order count and approximate p50, p90, p99 totals."""
    q = F.percentile_approx("total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    return (
        store_orders.groupBy(F.trunc(F.to_date("created_at"), "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("orders"), q.alias("_q"))
        .select(
            "month", "orders",
            F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"),
        )
    )


def approx_daily_active_customers(order_requests: DataFrame) -> DataFrame:
    """Estimated distinct customer emails sending order requests per day."""
    days = order_requests.select(F.to_date("ts").alias("day"), "customer_email")
    return distinct_estimate(days, ["day"], "customer_email", "approx_customers")


def approx_top_products(order_lines: DataFrame, max_rows: int = 20, min_share: float = 0.005) -> DataFrame:
    """Products holding a large share of all ordered quantity, at most ``max_rows``.

    Quantities are exact per product; products under ``min_share`` of the
    total are never listed, and the largest ``max_rows`` of the rest are.
    """
    per_product = order_lines.groupBy("product_id").agg(F.sum("quantity").alias("q"))
    grand_total = order_lines.agg(F.sum("quantity")).first()[0] or 0
    shares = per_product.withColumn("_grand_total", F.lit(grand_total).cast("long"))
    listed = (
        shares.filter(F.col("q") >= F.col("_grand_total") * F.lit(min_share))
        .orderBy(F.desc("q"), F.asc("product_id"))
        .limit(max_rows)
    )
    return listed.select(
        "product_id",
        F.col("q").cast("double").alias("approx_quantity"),
        (F.col("q") / F.col("_grand_total")).alias("share"),
    )

