"""Reports over products, categories and order lines."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.schema import STATUS_DELIVERED
from storelytics.session import spread


def unsold_products(products: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Products on no order line at all."""
    return products.select("product_id", "name", "price").join(
        order_lines.select("product_id"), "product_id", "left_anti"
    )


def category_names_by_product(product_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """Per linked product, its category names, one per link, in link order.

    Grouped by product, so the array size is that product's link count.
    """
    links = product_categories.select("link_id", "product_id", "category_id").join(
        categories.select("category_id", F.col("name").alias("category")), "category_id"
    )
    return links.groupBy("product_id").agg(
        F.transform(
            F.array_sort(F.collect_list(F.struct("link_id", "category"))), lambda s: s["category"]
        ).alias("categories")
    )


def category_price_stats(categories: DataFrame, product_categories: DataFrame, products: DataFrame) -> DataFrame:
    """Count and price spread of each category's distinct products."""
    members = (
        product_categories.select("category_id", "product_id")
        .distinct()
        .join(products.select("product_id", "price"), "product_id")
    )
    stats = members.groupBy("category_id").agg(
        F.count(F.lit(1)).alias("products"),
        F.min("price").alias("min_price"),
        F.max("price").alias("max_price"),
        F.avg("price").alias("avg_price"),
    )
    return categories.select("category_id", "name").join(stats, "category_id")


def _delivered_lines(order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    delivered = store_orders.filter(F.col("status") == F.lit(STATUS_DELIVERED)).select("order_id")
    return order_lines.select("order_id", "product_id", "quantity").join(delivered, "order_id")


def category_revenue(
    categories: DataFrame,
    product_categories: DataFrame,
    products: DataFrame,
    order_lines: DataFrame,
    store_orders: DataFrame,
) -> DataFrame:
    """Delivered revenue (current prices) and distinct delivered orders per category.

    Quantity is aggregated per product before it fans out over links;
    distinct orders need (category, order) pairs. These are spread
    before they are de-duplicated, so no task holds those of a whole file.
    """
    revenue_by_product = _delivered_quantity_by_product(order_lines, store_orders).join(
        products.select("product_id", "price"), "product_id"
    ).select("product_id", (F.col("price") * F.col("quantity")).alias("revenue"))
    lines = _delivered_lines(order_lines, store_orders).join(products.select("product_id"), "product_id")
    links = product_categories.select("product_id", "category_id")
    revenue = (
        links.join(revenue_by_product, "product_id")
        .groupBy("category_id")
        .agg(F.sum("revenue").alias("revenue"))
    )
    pairs = links.distinct().join(lines.select("product_id", "order_id"), "product_id").select("category_id", "order_id")
    orders = (
        spread(pairs, "category_id", "order_id")
        .distinct()
        .groupBy("category_id")
        .agg(F.count(F.lit(1)).alias("orders"))
    )
    return (
        categories.select("category_id", "name")
        .join(revenue, "category_id", "left")
        .join(orders, "category_id", "left")
        .select(
            "category_id", "name",
            F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
            F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        )
    )


def _delivered_quantity_by_product(order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Delivered quantity per product, aggregated before any catalog join."""
    return (
        _delivered_lines(order_lines, store_orders)
        .groupBy("product_id")
        .agg(F.sum("quantity").alias("quantity"))
    )


def top_products_by_revenue(
    products: DataFrame, order_lines: DataFrame, store_orders: DataFrame, k: int = 10
) -> DataFrame:
    """The k products with the highest delivered revenue at current prices.

    Revenue is price times the delivered quantity, aggregated per product
    first; the top k is taken per partition and merged (no global sort).
    """
    priced = _delivered_quantity_by_product(order_lines, store_orders).join(
        products.select("product_id", "name", "price"), "product_id"
    )
    revenue = priced.withColumn("revenue", F.col("price") * F.col("quantity"))
    top = revenue.orderBy(F.desc("revenue"), F.asc("product_id")).limit(k)
    w = Window.orderBy(F.desc("revenue"), F.asc("product_id"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"), "product_id", "name", "revenue",
        F.col("quantity").cast("long").alias("quantity"),
    )


def daily_product_demand(order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Per product and order day: ordered, delivered and distinct orders.

    Lines are spread by product and order before they are grouped, so no task holds the
    groups of a whole file.
    """
    lines = order_lines.select("order_id", "product_id", "quantity").join(
        store_orders.select("order_id", "status", F.to_date("created_at").alias("day")), "order_id"
    )
    per_order = spread(lines, "product_id", "order_id").groupBy("product_id", "day", "order_id").agg(
        F.sum("quantity").alias("q"),
        F.sum(F.when(F.col("status") == F.lit(STATUS_DELIVERED), F.col("quantity")).otherwise(0)).alias("d"),
    )
    return per_order.groupBy("product_id", "day").agg(
        F.sum("q").cast("long").alias("ordered"),
        F.sum("d").cast("long").alias("delivered"),
        F.count(F.lit(1)).alias("orders"),
    )


def repeat_purchase_products(order_lines: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Per product: distinct buyers and buyers with it in two or more orders.

    Purchases are spread by product and customer before they are grouped, so no
    task holds the groups of a whole file.
    """
    bought = order_lines.select("order_id", "product_id").join(store_orders.select("order_id", "customer_email"), "order_id")
    pairs = spread(bought, "product_id", "customer_email").distinct()
    per_buyer = pairs.groupBy("product_id", "customer_email").agg(F.count(F.lit(1)).alias("orders"))
    return (
        per_buyer.groupBy("product_id")
        .agg(
            F.count(F.lit(1)).alias("buyers"),
            F.count(F.when(F.col("orders") >= 2, F.lit(1))).alias("repeat_buyers"),
        )
        .withColumn("repeat_rate", F.col("repeat_buyers") / F.col("buyers"))
    )


def order_line_facts(
    order_lines: DataFrame,
    store_orders: DataFrame,
    products: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
    escrows: DataFrame,
) -> DataFrame:
    """One wide row per order line with order, product, escrow and categories."""
    cats = category_names_by_product(product_categories, categories)
    return (
        order_lines.select("item_id", "order_id", "product_id", "quantity")
        .join(store_orders.select("order_id", "status", "created_at", "customer_email", "escrow_id"), "order_id")
        .join(products.select("product_id", "name", "price"), "product_id")
        .join(escrows.select("escrow_id", "held"), "escrow_id", "left")
        .join(cats, "product_id", "left")
        .select(
            "item_id", "order_id", "product_id", "quantity", "name", "price",
            (F.col("price") * F.col("quantity")).alias("amount"),
            "status", "created_at", "customer_email", "held",
            F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
        )
    )
