"""The money that moved through escrows, as a ledger with running balances."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from storelytics.session import materialize


def money_ledger(verdicts: DataFrame, settlements: DataFrame, payers: DataFrame) -> DataFrame:
    """One entry per accepted payment and two per accepted delivery, with each account's balance.

    ``verdicts`` and ``settlements`` come from a replay of order events;
    ``payers`` holds each order's (order_id, customer_address). A payment is
    booked with a negative amount. Accounts are in lower case, and null is an
    account of its own.
    """
    payments = (
        verdicts.filter(F.col("error").isNull() & (F.col("kind") == "pay"))
        .join(payers, "order_id")
        .select(
            "request_id", F.lit("payment").alias("entry"), "ts", "order_id",
            F.lower("customer_address").alias("account"), (-F.col("held_after")).alias("amount"),
        )
    )
    shares = settlements.select(
        "request_id", "ts", "order_id",
        F.inline(
            F.array(
                F.struct(
                    F.lit("courier share").alias("entry"), F.lower("courier_address").alias("account"),
                    F.col("courier_amount").alias("amount"),
                ),
                F.struct(
                    F.lit("owner share").alias("entry"), F.lower("owner_address").alias("account"),
                    F.col("owner_amount").alias("amount"),
                ),
            )
        ),
    )
    return with_balances(payments.unionByName(shares))


def with_balances(entries: DataFrame) -> DataFrame:
    """Add ``balance``: the account's amounts up to each entry, by request id and entry.

    One account, such as the owner's, can hold a third of all entries. Entries are
    therefore split into ranges of (account, request_id, entry); each range is
    summed on its own and starts from the sum of the account's earlier ranges.
    """
    keys = ["account", "request_id", "entry"]
    parts = int(entries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ranged = materialize(entries.repartitionByRange(parts, *keys).withColumn("_range", F.spark_partition_id()))
    amount = F.col("amount").cast("decimal(28,0)")
    # A row for each account and range, so one account has no more rows than there are ranges.
    earlier = Window.partitionBy("account").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        ranged.groupBy("account", "_range")
        .agg(F.sum(amount).alias("_sum"))
        .select(F.col("account").alias("_account"), F.col("_range").alias("_of"), F.sum("_sum").over(earlier).alias("_start"))
    )
    within = Window.partitionBy("_range", "account").orderBy("request_id", "entry")
    summed = ranged.withColumn("_within", F.sum(amount).over(within.rowsBetween(Window.unboundedPreceding, 0)))
    same = (F.col("_range") == F.col("_of")) & F.col("account").eqNullSafe(F.col("_account"))
    return summed.join(starts, same).select(
        *entries.columns, (F.coalesce("_start", F.lit(0)) + F.col("_within")).cast("decimal(38,0)").alias("balance")
    )
