"""Product and category sales statistics.

Both reports join order lines to their orders and aggregate. Lines are first
reduced to one row per product (a partial aggregate per map task, so a best
seller never lands whole in one task) before the small per-product result
meets the catalog tables.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.ids import with_sequential_ids
from storelytics.functions.money import left_to_right_sum, truncate_to_units
from storelytics.schema import STATUS_DELIVERED


def _quantities_by_product(order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Per product: quantity on delivered orders and on all other orders."""
    orders = store_orders.select("order_id", "status")
    lines = order_lines.select("order_id", "product_id", "quantity")
    delivered = F.col("status") == F.lit(STATUS_DELIVERED)
    return (
        lines.join(orders, "order_id")
        .groupBy("product_id")
        .agg(
            F.sum(F.when(delivered, F.col("quantity")).otherwise(F.lit(0))).alias("sold"),
            F.sum(F.when(delivered, F.lit(0)).otherwise(F.col("quantity"))).alias("waiting"),
        )
    )


def product_statistics(products: DataFrame, order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Per product name: quantity sold (status 2) and waiting (any other status).

    Only lines whose order and product exist count; products with the same
    name share a row; never-ordered products are absent.
    """
    per_product = _quantities_by_product(order_lines, store_orders)
    return (
        per_product.join(products.select("product_id", "name"), "product_id")
        .groupBy("name")
        .agg(F.sum("sold").cast("long").alias("sold"), F.sum("waiting").cast("long").alias("waiting"))
    )


def category_quantities(
    categories: DataFrame,
    product_categories: DataFrame,
    order_lines: DataFrame,
    store_orders: DataFrame,
) -> DataFrame:
    """The delivered quantity of every category, 0 included.

    A product counts in full in each linked category, twice if linked twice.
    """
    delivered = store_orders.filter(F.col("status") == F.lit(STATUS_DELIVERED)).select("order_id")
    sold_by_product = (
        order_lines.select("order_id", "product_id", "quantity")
        .join(delivered, "order_id")
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("sold"))
    )
    sold_by_category = (
        product_categories.select("product_id", "category_id")
        .join(sold_by_product, "product_id")
        .groupBy("category_id")
        .agg(F.sum("sold").alias("sold"))
    )
    sold = F.coalesce(F.col("sold"), F.lit(0)).cast("long")
    return categories.select("category_id", "name").join(sold_by_category, "category_id", "left").withColumn("sold", sold)


def category_statistics(
    categories: DataFrame,
    product_categories: DataFrame,
    order_lines: DataFrame,
    store_orders: DataFrame,
) -> DataFrame:
    """Every category ranked by delivered quantity.

    Ties break by name (binary order), then category id.
    """
    quantities = category_quantities(categories, product_categories, order_lines, store_orders)
    ranked = with_sequential_ids(quantities, [F.desc("sold"), F.asc("name"), F.asc("category_id")], "rank", 0)
    return ranked.select(F.col("rank").cast("int").alias("rank"), "category_id", "name", "sold")


def order_totals(priced_lines: DataFrame, item_order: list[str]) -> DataFrame:
    """Per order: line count, exact left-to-right total and truncated escrow amount.

    ``priced_lines`` holds ``order_id``, ``price``, ``quantity`` and the
    columns of ``item_order``, which orders an order's lines. Floating-point
    addition is not associative, so lines are gathered per order, sorted and
    folded in that order; the gathered array is one order's lines.
    """
    amount = F.struct(*[F.col(c) for c in item_order], (F.col("price") * F.col("quantity")).alias("_amount"))
    per_order = priced_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"), F.array_sort(F.collect_list(amount)).alias("_lines")
    )
    total = left_to_right_sum(F.transform("_lines", lambda s: s["_amount"]))
    return per_order.select("order_id", "items", total.alias("total"), truncate_to_units(total).alias("held"))
