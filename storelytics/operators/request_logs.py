"""Reports over the raw request logs: redeliveries and hourly volume."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions.times import hour_start


def request_kind(log_name: str) -> Column:
    """What a request asks for: the order log has one kind, the access log's
    kind is the endpoint, the other logs carry a kind column."""
    if log_name == "order_requests":
        return F.lit("order")
    if log_name == "access_log":
        return F.col("endpoint")
    return F.col("kind")


def duplicate_deliveries(logs: Mapping[str, DataFrame]) -> DataFrame:
    """Request ids occurring on more than one row, and whether all copies agree.

    Rows are first counted per distinct whole row, then per request id: two
    partial aggregates, no per-id collection of rows.
    """
    parts = []
    for name, log in logs.items():
        variants = log.groupBy(*log.columns).agg(F.count(F.lit(1)).alias("_n"))
        per_id = variants.groupBy("request_id").agg(
            F.sum("_n").alias("copies"), F.count(F.lit(1)).alias("_variants")
        )
        parts.append(
            per_id.filter(F.col("copies") > 1).select(
                F.lit(name).alias("log"), "request_id", F.col("copies").cast("long").alias("copies"),
                (F.col("_variants") == 1).alias("identical"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def hourly_request_volume(logs: Mapping[str, DataFrame], time_col: str = "hour") -> DataFrame:
    """Distinct requests per log, hour of the client timestamp, and kind."""
    parts = []
    for name, log in logs.items():
        parts.append(
            log.select(
                F.lit(name).alias("log"),
                hour_start(F.col("ts")).alias(time_col),
                request_kind(name).alias("kind"),
                "request_id",
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    return rows.groupBy("log", time_col, "kind").agg(F.count_distinct("request_id").alias("requests"))
