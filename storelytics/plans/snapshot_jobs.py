"""Jobs on whole store snapshots: bring one up to date from the request logs, or from another snapshot."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from storelytics.functions.ids import max_id
from storelytics.operators import changes
from storelytics.operators.account_log import apply_account_requests
from storelytics.operators.catalog_upload import upload_catalog
from storelytics.operators.lifecycle import replay_order_events
from storelytics.operators.order_intake import take_orders
from storelytics.session import new_run_dir
from storelytics.sources.requests import distinct_requests, read_log
from storelytics.sources.store import Store, read_last_id, read_store, table_path, write_tables


def run_store_update(
    spark: SparkSession, root: str, logs: str | None = None, out: str | None = None, owner_address: str | None = None
) -> str:
    """Apply all four request logs to the store below ``root``, and write the whole new snapshot.

    The logs are read from ``logs``, by default ``root``. They apply one after another:
    catalog files, orders, lifecycle requests, account requests. A request can't know ids
    that this run assigns, so it is judged without the rows that have them. New escrows
    are bound to ``owner_address``, by default the owner of the newest order.

    The returned folder can be the ``root`` of the next run. Beside the store it holds
    the verdicts of every log, the settlements, and the last user id ever given, so that
    the id of a deleted account isn't given again.
    """
    store = read_store(spark, root)
    logs = logs or root

    def requests(name: str) -> DataFrame:
        return distinct_requests(read_log(spark, logs, name))

    lines = read_log(spark, logs, "catalog_lines").dropDuplicates(["file", "line_no"])
    catalog = upload_catalog(lines, store.products, store.categories, store.product_categories)
    placed = take_orders(
        requests("order_requests"), store.products, store.store_orders, store.order_lines, store.escrows, owner_address
    )
    replayed = replay_order_events(requests("order_events"), store.store_orders, store.escrows)
    last_user = max(read_last_id(spark, root, "users"), max_id(store.users, "user_id"))
    accounts = apply_account_requests(requests("account_requests"), store.users, last_user)
    updated = Store(
        categories=catalog.categories,
        products=catalog.products,
        product_categories=catalog.product_categories,
        store_orders=replayed.store_orders.unionByName(placed.new_orders),
        order_lines=store.order_lines.unionByName(placed.new_lines),
        escrows=replayed.escrows.unionByName(placed.new_escrows),
        users=accounts.users,
    )
    path = out or new_run_dir(spark, "store_update")
    write_tables(
        updated.tables()
        | {
            "catalog_verdicts": catalog.file_verdicts,
            "order_verdicts": placed.verdicts.drop("lines"),
            "lifecycle_verdicts": replayed.verdicts,
            "settlements": replayed.settlements,
            "account_verdicts": accounts.verdicts,
            "last_ids": spark.createDataFrame([("users", accounts.last_user_id)], "table_name string, last_id long"),
        },
        path,
    )
    return path


def store_update_run(spark: SparkSession, root: str, **options: str) -> DataFrame:
    """Update the store from its logs; per table, how many rows were added, removed and changed."""
    before, after = read_store(spark, root), read_store(spark, run_store_update(spark, root, **options))
    counted = [
        changes.count_changes(old, after.tables()[name]).select(F.lit(name).alias("table_name"), "*")
        for name, old in before.tables().items()
    ]
    return reduce(DataFrame.unionByName, counted)


def write_changes(old: dict[str, DataFrame], new: dict[str, DataFrame], path: str) -> dict[str, dict]:
    """Write, per table, every row that differs between two snapshots, with its new values.

    Returns the checksums of the new tables, taken as their rows are compared.
    """
    sums = {name: Observation() for name in old}
    found = {}
    for name, table in old.items():
        compared = new[name].select(table.columns)
        found[name] = changes.row_changes(table, compared.observe(sums[name], *changes.checksum_columns(compared)))
    write_tables(found, path)
    return {name: observed.get for name, observed in sums.items()}


def read_changes(spark: SparkSession, names: list[str], path: str) -> DataFrame:
    """(table_name, row_key, change, changed_columns) of all changes written to ``path``."""
    listed = [
        spark.read.parquet(table_path(path, name)).select(
            F.lit(name).alias("table_name"), F.col("key").cast("string").alias("row_key"), "change", "changed_columns"
        )
        for name in names
    ]
    return reduce(DataFrame.unionByName, listed)


def update_copy(spark: SparkSession, old: dict[str, DataFrame], path: str, copy: str) -> None:
    """Write ``old`` with the changes below ``path`` applied as the snapshot ``copy``."""
    write_tables(
        {name: changes.apply_changes(table, spark.read.parquet(table_path(path, name))) for name, table in old.items()}, copy
    )


def sync_snapshot(spark: SparkSession, old: dict[str, DataFrame], new: dict[str, DataFrame], out: str | None = None) -> DataFrame:
    """Bring a copy of ``old`` up to date by its written changes alone; return what ``read_changes`` lists.

    Raises an error if the copy isn't the same as ``new`` afterwards.
    """
    path = out or new_run_dir(spark, "store_changes")
    sums = write_changes(old, new, f"{path}/changes")
    update_copy(spark, old, f"{path}/changes", f"{path}/copy")
    for name, table in new.items():
        copy = spark.read.parquet(table_path(f"{path}/copy", name))
        if not changes.same_rows(copy, table, sums[name]):
            raise ValueError(f"The updated copy of {name} differs from the new snapshot.")
    return read_changes(spark, list(old), f"{path}/changes")
