"""Order intake job: judge, price and place order requests, write the snapshot."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.operators.order_intake import take_orders
from storelytics.session import new_run_dir
from storelytics.sources.requests import distinct_requests, read_log
from storelytics.sources.store import read_store, write_tables


def run_order_intake(
    spark: SparkSession, root: str, out: str | None = None, owner_address: str | None = None
) -> str:
    """Place accepted requests; write the verdicts and the whole new store snapshot.

    New escrows are bound to ``owner_address``, by default the owner of the
    newest order. A store without orders has none, so name its owner.
    """
    store = read_store(spark, root)
    result = take_orders(
        distinct_requests(read_log(spark, root, "order_requests")),
        store.products, store.store_orders, store.order_lines, store.escrows, owner_address,
    )
    path = out or new_run_dir(spark, "order_intake")
    write_tables(
        store.tables()
        | {
            "verdicts": result.verdicts.drop("lines"),
            "store_orders": store.store_orders.unionByName(result.new_orders),
            "order_lines": store.order_lines.unionByName(result.new_lines),
            "escrows": store.escrows.unionByName(result.new_escrows),
        },
        path,
    )
    return path


def order_intake(spark: SparkSession, root: str) -> DataFrame:
    """One verdict per order request, with total and item count when accepted."""
    path = run_order_intake(spark, root)
    return spark.read.parquet(f"{path}/verdicts.parquet").select("request_id", "error", "total", "item_count")
