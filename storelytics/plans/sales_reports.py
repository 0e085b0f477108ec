"""Sales report jobs: product and category statistics, written and read back.

Each job reads the store snapshot with its declared schemas, computes the
report, writes it to a caller-given folder (a fresh folder below the shared
checkpoint folder by default) and returns the report as read back from disk,
typed with the report schema.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from storelytics.operators.lifecycle import replay_order_events
from storelytics.operators.statistics import category_statistics, product_statistics
from storelytics.operators.statistics_history import category_history, order_spans, product_history
from storelytics.session import materialize, new_run_dir
from storelytics.sources.reports import read_report, write_report
from storelytics.sources.requests import distinct_requests, read_log
from storelytics.sources.store import read_store, table_path, write_tables

PRODUCT_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("name", T.StringType()),
        T.StructField("sold", T.LongType()),
        T.StructField("waiting", T.LongType()),
    ]
)
CATEGORY_REPORT_SCHEMA = T.StructType(
    [
        T.StructField("rank", T.IntegerType()),
        T.StructField("category_id", T.LongType()),
        T.StructField("name", T.StringType()),
        T.StructField("sold", T.LongType()),
    ]
)


def product_statistics_report(spark: SparkSession, root: str, out: str | None = None, fmt: str = "text") -> DataFrame:
    """Per product name, quantity sold (delivered) and waiting; written and read back."""
    store = read_store(spark, root)
    report = product_statistics(store.products, store.order_lines, store.store_orders)
    path = out or new_run_dir(spark, "product_statistics_report")
    write_report(report, path, fmt)
    return read_report(spark, path, PRODUCT_REPORT_SCHEMA, fmt)


def category_statistics_report(spark: SparkSession, root: str, out: str | None = None, fmt: str = "text") -> DataFrame:
    """Every category ranked by delivered quantity; written in rank order and read back."""
    store = read_store(spark, root)
    report = category_statistics(
        store.categories, store.product_categories, store.order_lines, store.store_orders
    )
    path = out or new_run_dir(spark, "category_statistics_report")
    write_report(report, path, fmt, order_by=["rank"])
    return read_report(spark, path, CATEGORY_REPORT_SCHEMA, fmt)


def run_statistics_history(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write the product statistics of all times, and the category ranking of every midnight."""
    store = read_store(spark, root)
    events = distinct_requests(read_log(spark, root, "order_events"))
    accepted = replay_order_events(events, store.store_orders, store.escrows).verdicts.where("error is null")
    spans = materialize(order_spans(store.store_orders, accepted.where("kind = 'deliver'")))
    return write_tables(
        {
            "products": product_history(store.products, store.order_lines, spans),
            "categories": category_history(store.categories, store.product_categories, store.order_lines, spans),
        },
        out or new_run_dir(spark, "statistics_history"),
    )


def statistics_over_time(spark: SparkSession, root: str) -> DataFrame:
    """The product statistics as of any moment: a row per name and stretch of time without change."""
    return spark.read.parquet(table_path(run_statistics_history(spark, root), "products"))
