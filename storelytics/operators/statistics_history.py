"""The sales statistics as of any time, from one pass over the orders.

An order changes the figures at most twice: when it is placed, and when it is
delivered. The changes are added up per name and moment, and a running sum over
them gives every state that the report has ever had.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.functions.sequences import in_chunks, running, with_next
from storelytics.schema import STATUS_DELIVERED


def order_spans(store_orders: DataFrame, deliveries: DataFrame) -> DataFrame:
    """(order_id, created_at, delivered_at) of every order.

    ``deliveries`` (order_id, ts) are accepted later than the statuses in
    ``store_orders``. Orders that are stored as delivered count as such from the
    start, and no order is delivered before it is placed. Others have no delivered_at.
    """
    later = deliveries.groupBy("order_id").agg(F.min("ts").alias("ts"))
    delivered = F.when(F.col("status") == STATUS_DELIVERED, F.col("created_at")).when(
        F.col("ts").isNotNull(), F.greatest("ts", "created_at")
    )
    return store_orders.join(later, "order_id", "left").select("order_id", "created_at", delivered.alias("delivered_at"))


def product_history(products: DataFrame, order_lines: DataFrame, spans: DataFrame) -> DataFrame:
    """(name, valid_from, valid_to, sold, waiting): a row per stretch of time in which both stay the same.

    ``valid_to`` is the first moment after the stretch, null for the last one.
    """
    quantity = F.col("quantity")
    placed = F.struct(F.col("created_at").alias("at"), F.lit(0).cast("long").alias("sold"), quantity.alias("waiting"))
    delivered = F.struct(F.col("delivered_at").alias("at"), quantity.alias("sold"), (-quantity).alias("waiting"))
    totals = F.sum("sold").alias("sold_change"), F.sum("waiting").alias("waiting_change")
    changes = (
        order_lines.select("order_id", "product_id", "quantity")
        .join(spans, "order_id")
        .select("product_id", F.inline(F.array(placed, delivered)))
        .where("at is not null")
        .groupBy("product_id", "at")
        .agg(*totals)
        .join(products.select("product_id", "name"), "product_id")
        .select("name", "at", "sold_change", "waiting_change")
    )
    keys, order = ["name"], ["at"]
    rows = in_chunks(changes, keys, order, ["sold_change", "waiting_change"]).where("sold_change <> 0 or waiting_change <> 0")
    before = {"sold": F.col("sold_change"), "waiting": F.col("waiting_change")}
    rows = running(with_next(rows, keys, order, ["at"]), keys, order, before, F.sum).fillna(0, ["sold", "waiting"])
    return rows.select(
        "name", F.col("at").alias("valid_from"), F.col("next_at").alias("valid_to"),
        (F.col("sold") + F.col("sold_change")).alias("sold"), (F.col("waiting") + F.col("waiting_change")).alias("waiting"),
    )


def category_history(
    categories: DataFrame, product_categories: DataFrame, order_lines: DataFrame, spans: DataFrame
) -> DataFrame:
    """(midnight, rank, category_id, name, sold): the category ranking of every midnight between the first and last change."""
    # The first midnight at which a delivery counts.
    day = F.date_trunc("day", "delivered_at").cast("timestamp_ntz")
    midnight = F.when(day == F.col("delivered_at"), day).otherwise(day + F.expr("interval 1 day"))
    sold = (
        order_lines.select("order_id", "product_id", "quantity")
        .join(spans.where("delivered_at is not null").select("order_id", midnight.alias("midnight")), "order_id")
        .groupBy("product_id", "midnight")
        .agg(F.sum("quantity").alias("sold"))
        .join(product_categories.select("product_id", "category_id"), "product_id")
        .groupBy("category_id", "midnight")
        .agg(F.sum("sold").alias("sold"))
    )
    ends = spans.agg(
        F.to_date(F.min("created_at") - F.expr("interval 1 microsecond")).alias("before"),
        F.to_date(F.greatest(F.max("created_at"), F.max("delivered_at"))).alias("last"),
    ).where("before < last")
    days = F.explode(F.sequence(F.date_add("before", 1), "last")).alias("midnight")
    each_day = categories.crossJoin(ends).select("category_id", "name", days)  # ends is one row
    # A row per category and day: neither grows with the orders.
    so_far = Window.partitionBy("category_id").orderBy("midnight")
    ranking = Window.partitionBy("midnight").orderBy(F.desc("sold"), "name", "category_id")
    return (
        each_day.withColumn("midnight", F.col("midnight").cast("timestamp_ntz"))
        .join(sold, ["category_id", "midnight"], "left")
        .withColumn("sold", F.coalesce(F.sum("sold").over(so_far), F.lit(0)))
        .select("midnight", F.row_number().over(ranking).alias("rank"), "category_id", "name", "sold")
    )
