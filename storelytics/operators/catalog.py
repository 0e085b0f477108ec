"""Catalog views: products with their categories, search, order history."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.operators.product_reports import category_names_by_product


def product_catalog(products: DataFrame, product_categories: DataFrame, categories: DataFrame) -> DataFrame:
    """Every product with all its category names in link order; none give an empty array."""
    cats = category_names_by_product(product_categories, categories)
    return products.select("product_id", "name", "price").join(cats, "product_id", "left").withColumn(
        "categories", F.coalesce("categories", F.array().cast("array<string>"))
    )


def like_pattern(term: str) -> str:
    """``%term%`` as a LIKE pattern: ``%`` and ``_`` in the term stay
    wildcards, a backslash is taken literally."""
    return "%" + term.replace("\\", "\\\\") + "%"


def _ilike(col: Column, term: str) -> Column:
    if term == "":
        return F.lit(True)
    return col.ilike(like_pattern(term))


def search_products(
    products: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
    name: str = "",
    category: str = "",
) -> DataFrame:
    """Products whose name matches %name% and that have some category matching
    %category% (both ignoring case), each with all its categories."""
    matching_links = (
        product_categories.select("product_id", "category_id")
        .join(categories.select("category_id", "name").filter(_ilike(F.col("name"), category)), "category_id")
        .select("product_id")
    )
    hits = products.select("product_id", "name", "price").filter(_ilike(F.col("name"), name))
    hits = hits.join(matching_links, "product_id", "left_semi")
    cats = category_names_by_product(product_categories, categories)
    return hits.join(cats, "product_id")


def search_categories(matches: DataFrame) -> DataFrame:
    """Distinct category names of the matched products."""
    return matches.select(F.explode("categories").alias("name")).distinct()


def status_label(status: Column) -> Column:
    return (
        F.when(status == 0, "CREATED").when(status == 1, "PENDING").when(status == 2, "COMPLETE").otherwise("")
    )


def iso_seconds(ts: Column) -> Column:
    """Zone-less time written like 2026-03-05T14:07:09Z, fraction dropped.

    Built from the zone-less text form, so no session time zone (and no
    daylight-saving gap) can shift it.
    """
    text = ts.cast("timestamp_ntz").cast("string")
    return F.concat(F.regexp_replace(F.substring(text, 1, 19), " ", "T"), F.lit("Z"))


def customer_order_history(
    store_orders: DataFrame,
    order_lines: DataFrame,
    products: DataFrame,
    product_categories: DataFrame,
    categories: DataFrame,
    email: str | None = None,
) -> DataFrame:
    """Every order with its line items (product, categories, quantity),
    stored total, status label and creation time as text."""
    orders = store_orders
    if email is not None:
        orders = orders.filter(F.col("customer_email") == F.lit(email))
    cats = category_names_by_product(product_categories, categories)
    items = (
        order_lines.select("item_id", "order_id", "product_id", "quantity")
        .join(orders.select("order_id"), "order_id", "left_semi")
        .join(products.select("product_id", "name", "price"), "product_id")
        .join(cats, "product_id", "left")
        .select(
            "order_id", "item_id",
            F.struct(
                F.coalesce("categories", F.array().cast("array<string>")).alias("categories"),
                F.col("name").alias("name"),
                F.col("price").alias("price"),
                F.col("quantity").alias("quantity"),
            ).alias("item"),
        )
    )
    per_order = items.groupBy("order_id").agg(
        F.transform(F.array_sort(F.collect_list(F.struct("item_id", "item"))), lambda s: s["item"]).alias(
            "products"
        )
    )
    empty = F.array().cast(
        "array<struct<categories:array<string>,name:string,price:double,quantity:bigint>>"
    )
    return orders.select("order_id", "customer_email", "total", "status", "created_at").join(
        per_order, "order_id", "left"
    ).select(
        "order_id", "customer_email",
        F.coalesce("products", empty).alias("products"),
        F.col("total").alias("price"),
        status_label(F.col("status")).alias("status"),
        iso_seconds(F.col("created_at")).alias("timestamp"),
    )
