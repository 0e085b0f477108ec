"""Reports per customer: spend, ordering rhythm, cohorts and inactivity."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.sequences import in_chunks, with_previous
from storelytics.functions.times import days_between, ntz_literal
from storelytics.schema import ROLE_CUSTOMER, STATUS_DELIVERED


def customer_spend_summary(store_orders: DataFrame, users: DataFrame) -> DataFrame:
    """Per ordering customer: counts, values, first and last order, and whether
    an account with that email (ignoring case) still exists."""
    delivered = F.col("status") == F.lit(STATUS_DELIVERED)
    per_customer = store_orders.groupBy("customer_email").agg(
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(delivered, F.lit(1))).alias("delivered"),
        F.sum("total").alias("ordered_value"),
        F.coalesce(F.sum(F.when(delivered, F.col("total"))), F.lit(0.0)).alias("delivered_value"),
        F.min("created_at").alias("first_order"),
        F.max("created_at").alias("last_order"),
    )
    accounts = users.select(F.lower("email").alias("_key")).distinct().withColumn("registered", F.lit(True))
    return (
        per_customer.join(accounts, F.lower(per_customer["customer_email"]) == accounts["_key"], "left")
        .withColumn("registered", F.coalesce("registered", F.lit(False)))
        .drop("_key")
    )


def customer_order_gaps(store_orders: DataFrame) -> DataFrame:
    """Mean and longest gap in days between consecutive orders of repeat customers.

    The mean of consecutive gaps is (last - first) / (orders - 1); the longest
    needs each order's predecessor, found without a per-customer window.
    """
    keys, order = ["customer_email"], ["created_at", "order_id"]
    orders = in_chunks(store_orders.select(*keys, *order), keys, order)
    with_prev = with_previous(orders, keys, order, ["created_at"])
    gaps = with_prev.select(
        "customer_email", "created_at", days_between(F.col("prev_created_at"), F.col("created_at")).alias("gap")
    )
    return (
        gaps.groupBy("customer_email")
        .agg(
            F.count(F.lit(1)).alias("orders"),
            F.min("created_at").alias("_first"),
            F.max("created_at").alias("_last"),
            F.max("gap").alias("max_gap_days"),
        )
        .filter(F.col("orders") >= 2)
        .select(
            "customer_email", "orders",
            (days_between(F.col("_first"), F.col("_last")) / (F.col("orders") - 1)).alias("mean_gap_days"),
            "max_gap_days",
        )
    )


def customer_cohort_retention(store_orders: DataFrame) -> DataFrame:
    """Monthly cohorts by first order and the share ordering in each later month."""
    months = store_orders.select(
        "customer_email", F.trunc(F.to_date("created_at"), "month").alias("month")
    ).distinct()
    cohorts = months.groupBy("customer_email").agg(F.min("month").alias("cohort"))
    sizes = cohorts.groupBy("cohort").agg(F.count(F.lit(1)).alias("cohort_size"))
    active = months.join(cohorts, "customer_email").withColumn(
        "offset", F.months_between("month", "cohort").cast("int")
    )
    return (
        active.groupBy("cohort", "offset")
        .agg(F.count(F.lit(1)).alias("customers"))
        .join(sizes, "cohort")
        .withColumn("share", F.col("customers") / F.col("cohort_size"))
        .select("cohort", "offset", "customers", "cohort_size", "share")
    )


def latest_order_time(store_orders: DataFrame):
    """The latest created_at, as a scalar."""
    return store_orders.agg(F.max("created_at")).first()[0]


def inactive_customers(users: DataFrame, store_orders: DataFrame, as_of=None) -> DataFrame:
    """Customers (role 1) with no order in (as_of - 90 days, as_of]."""
    as_of = as_of if as_of is not None else latest_order_time(store_orders)
    cutoff = ntz_literal(as_of)
    window_start = cutoff - F.expr("INTERVAL 90 DAYS")
    orders = store_orders.filter(F.col("created_at") <= cutoff).select(
        F.lower("customer_email").alias("_key"), "created_at"
    )
    per_key = orders.groupBy("_key").agg(
        F.max("created_at").alias("last_order"),
        F.count(F.lit(1)).alias("orders"),
        F.count(F.when(F.col("created_at") > window_start, F.lit(1))).alias("_recent"),
    )
    customers = users.filter(F.col("role") == F.lit(ROLE_CUSTOMER)).select(
        "user_id", "email", F.lower("email").alias("_key")
    )
    return (
        customers.join(per_key, "_key", "left")
        .filter(F.coalesce(F.col("_recent"), F.lit(0)) == 0)
        .select("user_id", "email", "last_order", F.coalesce("orders", F.lit(0)).cast("long").alias("orders"))
    )
