"""Products bought together.

Exact pair counts need every co-occurrence, but only pairs whose both items
are frequent can reach the top. Items are pruned by support (orders holding
them): with threshold t, a pair with a member below t occurs in fewer than t
orders, so if at least k enumerated pairs reach t, the top k is exact. The
threshold starts at the support of the m-th most frequent product and is
lowered until that holds (or every product is kept). Pairs come from a join of
the frequent items with themselves, a row each, so no order is gathered whole.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.session import materialize

INITIAL_FREQUENT = 2000


def basket_pairs(order_lines: DataFrame, k: int = 100, initial_frequent: int = INITIAL_FREQUENT) -> DataFrame:
    """The k unordered product pairs held by the most orders, ranked."""
    baskets = order_lines.select("order_id", "product_id").distinct()
    support = baskets.groupBy("product_id").agg(F.count(F.lit(1)).alias("support")).cache()
    products = support.count()
    m = initial_frequent
    while True:
        # With every product included no pair is missing, so none may be dropped.
        threshold = 1
        if m < products:
            threshold = support.orderBy(F.desc("support")).limit(m).agg(F.min("support")).first()[0]
        frequent = support.filter(F.col("support") >= threshold).select("product_id")
        held = baskets.join(frequent, "product_id")
        first = held.select("order_id", F.col("product_id").alias("product_a"))
        second = held.select("order_id", F.col("product_id").alias("product_b"))
        counts = (
            first.join(second, "order_id")
            .where("product_a < product_b")
            .groupBy("product_a", "product_b")
            .agg(F.count(F.lit(1)).alias("orders"))
        )
        top = materialize(
            counts.filter(F.col("orders") >= threshold)
            .orderBy(F.desc("orders"), F.asc("product_a"), F.asc("product_b"))
            .limit(k)
        )
        if threshold <= 1 or top.count() >= k:
            break
        m *= 4
    support.unpersist()
    w = Window.orderBy(F.desc("orders"), F.asc("product_a"), F.asc("product_b"))
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "product_a", "product_b", "orders")
