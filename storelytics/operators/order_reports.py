"""Reports over the order and escrow snapshot.

All are single-pass aggregates or joins: filters and projections reach the
Parquet scans, and group-bys aggregate partially per map task before the
shuffle, so a hot customer, owner or day never concentrates in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions.money import payout_columns, truncate_to_units
from storelytics.functions.times import ntz_literal, whole_days_between


def delivery_queue(store_orders: DataFrame) -> DataFrame:
    """Orders a courier can still be sent for: status 0, funded or not, by id."""
    return (
        store_orders.filter(F.col("status") == 0)
        .select("order_id", F.col("customer_email").alias("email"))
        .orderBy("order_id")
    )


def daily_order_status(store_orders: DataFrame) -> DataFrame:
    """Orders and their value per creation day and current status."""
    return store_orders.groupBy(F.to_date("created_at").alias("day"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("value")
    )


def value_band(total: Column) -> Column:
    """Fixed bands of order value."""
    return (
        F.when(total < 0, "<0")
        .when(total == 0, "0")
        .when(total < 1, "(0,1)")
        .when(total < 10, "[1,10)")
        .when(total < 100, "[10,100)")
        .when(total < 1000, "[100,1000)")
        .otherwise("[1000,+)")
    )


def order_value_histogram(store_orders: DataFrame) -> DataFrame:
    """Orders and value per value band and status."""
    return store_orders.groupBy(value_band(F.col("total")).alias("band"), "status").agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("value")
    )


def _orders_with_escrow(store_orders: DataFrame, escrows: DataFrame, how: str = "inner") -> DataFrame:
    return store_orders.join(escrows, "escrow_id", how)


def order_stage(status: Column, held: Column, has_escrow: Column) -> Column:
    return (
        F.when(~has_escrow, "no escrow")
        .when(status == 0, F.when(held > 0, "paid").otherwise("created"))
        .when(status == 1, "in transit")
        .when(status == 2, F.when(held > 0, "delivered, paid again").otherwise("delivered"))
        .otherwise("unknown")
    )


def order_stage_funnel(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders and value at each lifecycle stage."""
    e = escrows.select("escrow_id", "held", F.lit(True).alias("_has_escrow"))
    joined = store_orders.select("escrow_id", "status", "total").join(e, "escrow_id", "left")
    stage = order_stage(F.col("status"), F.col("held"), F.col("_has_escrow").isNotNull())
    return joined.groupBy(stage.alias("stage")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("value")
    )


def stranded_orders(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders whose money cannot move: too small to fund, or paid after delivery."""
    joined = _orders_with_escrow(
        store_orders.select("order_id", "customer_email", "total", "status", "escrow_id"),
        escrows.select("escrow_id", "held"),
    )
    reason = F.when(
        (F.col("status") == 0) & (truncate_to_units(F.col("total")) == 0), "under one unit"
    ).when((F.col("status") == 2) & (F.col("held") > 0), "paid after delivery")
    return joined.select(
        "order_id", "customer_email", "total", "status", "held", reason.alias("reason")
    ).filter(F.col("reason").isNotNull())


def pending_payouts(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """What each picked-up, funded order will release on delivery."""
    joined = _orders_with_escrow(
        store_orders.filter(F.col("status") == 1).select("order_id", "escrow_id"),
        escrows.filter(F.col("held") > 0).select("escrow_id", "owner_address", "courier_address", "held"),
    )
    pay = payout_columns(F.col("held"))
    return joined.select(
        "order_id", "owner_address", "courier_address", "held",
        pay["owner_amount"].alias("owner_amount"),
        pay["courier_amount"].alias("courier_amount"),
        pay["remainder"].alias("remainder"),
    )


def escrow_holdings(escrows: DataFrame, store_orders: DataFrame) -> DataFrame:
    """Escrows, funded escrows and held money per owner address and order status."""
    joined = escrows.select("escrow_id", "owner_address", "held").join(
        store_orders.select("escrow_id", "status"), "escrow_id", "left"
    )
    return joined.groupBy("owner_address", "status").agg(
        F.count(F.lit(1)).alias("escrows"),
        F.count(F.when(F.col("held") > 0, F.lit(1))).alias("funded"),
        F.sum("held").alias("held"),
    )


def escrow_reconciliation(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Orders and escrows whose state breaks the lifecycle's invariants.

    One full outer join on escrow id; each row gets the first problem found.
    """
    o = store_orders.select(
        "order_id", F.col("escrow_id").alias("_o_escrow"), "status", "total", F.lit(True).alias("_has_order")
    )
    e = escrows.select(
        F.col("escrow_id").alias("_e_escrow"), "courier_address", "held", F.lit(True).alias("_has_escrow")
    )
    j = o.join(e, o["_o_escrow"] == e["_e_escrow"], "full_outer")
    status, held, courier = F.col("status"), F.col("held"), F.col("courier_address")
    t = truncate_to_units(F.col("total"))
    problem = (
        F.when(F.col("_has_escrow").isNull(), "no escrow")
        .when(F.col("_has_order").isNull(), "no order")
        .when(~status.isin(0, 1, 2) | status.isNull(), "unknown status")
        .when((held != 0) & (held != t), "held mismatch")
        .when((status == 0) & courier.isNotNull(), "courier before pickup")
        .when(status.isin(1, 2) & courier.isNull(), "courier missing")
        .when((status == 1) & (held == 0), "in transit unpaid")
        .when((status == 2) & (held > 0), "paid after delivery")
    )
    return j.select(
        "order_id", F.coalesce("_o_escrow", "_e_escrow").alias("escrow_id"), problem.alias("problem")
    ).filter(F.col("problem").isNotNull())


def shared_payment_addresses(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Payment addresses bound to orders of more than one customer email."""
    joined = _orders_with_escrow(
        store_orders.select("order_id", "customer_email", "escrow_id"),
        escrows.select("escrow_id", F.lower("customer_address").alias("address")),
    )
    per_email = joined.groupBy("address", "customer_email").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_email.groupBy("address")
        .agg(F.count(F.lit(1)).alias("customers"), F.sum("n").alias("orders"))
        .filter(F.col("customers") >= 2)
    )


def unpaid_order_aging(store_orders: DataFrame, escrows: DataFrame, as_of) -> DataFrame:
    """Created, never-funded orders by age bucket; all four buckets present."""
    joined = _orders_with_escrow(
        store_orders.filter(F.col("status") == 0).select("escrow_id", "created_at", "total"),
        escrows.filter(F.col("held") == 0).select("escrow_id"),
    )
    age_days = whole_days_between(F.col("created_at"), ntz_literal(as_of))
    bucket = (
        F.when(age_days <= 1, "0-1").when(age_days <= 7, "2-7").when(age_days <= 30, "8-30").otherwise("31+")
    )
    counted = joined.groupBy(bucket.alias("bucket")).agg(
        F.count(F.lit(1)).alias("orders"), F.sum("total").alias("value")
    )
    spark = store_orders.sparkSession
    buckets = spark.createDataFrame([("0-1",), ("2-7",), ("8-30",), ("31+",)], "bucket string")
    return buckets.join(counted, "bucket", "left").select(
        "bucket",
        F.coalesce("orders", F.lit(0)).cast("long").alias("orders"),
        F.coalesce("value", F.lit(0.0)).cast("double").alias("value"),
    )

