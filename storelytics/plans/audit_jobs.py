"""Audit jobs: rejection counts, store integrity with quarantine, wallet rings."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.operators import integrity, wallet_graph
from storelytics.operators.accounts import audit_access
from storelytics.operators.lifecycle import replay_order_events
from storelytics.operators.order_intake import judge_order_requests
from storelytics.plans.account_jobs import account_verdicts
from storelytics.schema import SNAPSHOT_TABLES
from storelytics.session import materialize, new_run_dir
from storelytics.sources.requests import distinct_requests, read_log
from storelytics.sources.store import read_table, write_tables


def all_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """(log, request_id, ts, error) for every request of the four logs."""
    order_requests = distinct_requests(read_log(spark, root, "order_requests"))
    intake = judge_order_requests(order_requests, read_table(spark, root, "products"))
    events = distinct_requests(read_log(spark, root, "order_events"))
    lifecycle = replay_order_events(
        events, read_table(spark, root, "store_orders"), read_table(spark, root, "escrows")
    ).verdicts
    access = audit_access(distinct_requests(read_log(spark, root, "access_log")))
    account = account_verdicts(spark, root)
    cols = ["request_id", "ts", "error"]
    return (
        intake.select(F.lit("order_requests").alias("log"), *cols)
        .unionByName(lifecycle.select(F.lit("order_events").alias("log"), *cols))
        .unionByName(account.select(F.lit("account_requests").alias("log"), *cols))
        .unionByName(access.select(F.lit("access_log").alias("log"), *cols))
    )


def rejection_reason_counts(spark: SparkSession, root: str) -> DataFrame:
    """Requests per log, day and verdict message (null for accepted). Each request has one verdict."""
    return all_verdicts(spark, root).groupBy("log", F.to_date("ts").alias("day"), "error").agg(
        F.count(F.lit(1)).alias("requests")
    )


def store_integrity_check(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Report every rule a snapshot row breaks; write quarantine and clean snapshot."""
    tables = {name: read_table(spark, root, name) for name in SNAPSHOT_TABLES}
    flagged = {name: materialize(integrity.flag_table(name, df, tables)) for name, df in tables.items()}
    path = out or new_run_dir(spark, "store_integrity_check")
    clean, quarantine = {}, {}
    for name, df in flagged.items():
        clean[name], quarantine[name] = integrity.split_clean(df)
    write_tables(clean, f"{path}/snapshot")
    write_tables(quarantine, f"{path}/quarantine")
    report = integrity.integrity_report(flagged)
    write_tables({"report": report}, f"{path}/report")
    return spark.read.parquet(f"{path}/report/report.parquet")


def linked_customer_groups(spark: SparkSession, root: str) -> DataFrame:
    """Customer emails connected through shared payment addresses."""
    return wallet_graph.linked_customer_groups(
        read_table(spark, root, "store_orders"), read_table(spark, root, "escrows")
    )
