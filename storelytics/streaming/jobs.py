"""Streaming jobs over the request logs.

Every job takes the session, the snapshot root (static tables) and an
optional ``source`` folder for the stream (default: the log in the snapshot
root) and ``out`` folder holding its sink and checkpoint. Run twice on the
same ``out``, a job resumes from its checkpoint and processes only new input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.functions.ids import max_id
from storelytics.operators.account_log import apply_account_requests
from storelytics.operators.accounts import audit_access
from storelytics.operators.catalog_upload import upload_catalog
from storelytics.operators.lifecycle import parse_request_body
from storelytics.operators.order_intake import current_owner_address, judge_order_requests, place_orders
from storelytics.operators.order_reports import delivery_queue
from storelytics.operators.request_logs import request_kind
from storelytics.operators.statistics import product_statistics
from storelytics.schema import REQUEST_LOGS
from storelytics.session import materialize, new_run_dir
from storelytics.sources.requests import read_log_stream
from storelytics.sources.store import read_table
from storelytics.sources.uploads import read_json_stream
from storelytics.streaming import common
from storelytics.streaming.lifecycle_stream import order_states, read_verdicts, replay_stream

VERDICT_COLUMNS = ["request_id", "kind", "order_id", "error", "status_after", "held_after"]


def order_lifecycle_stream(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Replay ``order_events`` as a stream; return all verdicts written so far."""
    out = out or new_run_dir(spark, "order_lifecycle_stream")
    replay_stream(spark, read_log_stream(spark, source or root, "order_events", max_files_per_trigger), root, out)
    return read_verdicts(spark, out).select(*VERDICT_COLUMNS)


def raw_lifecycle_stream(
    spark: SparkSession, root: str, source: str, out: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Replay lifecycle requests that arrive as JSON Lines below ``source``, their ids and addresses in JSON bodies."""
    out = out or new_run_dir(spark, "raw_lifecycle_stream")
    requests = read_json_stream(spark, source, "lifecycle_requests", max_files_per_trigger)
    replay_stream(spark, requests, root, out, parse_request_body)
    return read_verdicts(spark, out).select("id_state", *VERDICT_COLUMNS)


def order_state_from_checkpoint(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Run the lifecycle stream over what has arrived, and read each order's state from its checkpoint."""
    out = out or new_run_dir(spark, "order_states")
    order_lifecycle_stream(spark, root, source, out, max_files_per_trigger)
    return order_states(spark, f"{out}/checkpoint")


def live_product_statistics(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Product statistics kept current while deliveries stream in.

    After each micro-batch, orders that became delivered move their line
    quantities from waiting to sold, and a new version of the table is
    written.
    """
    out = out or new_run_dir(spark, "live_product_statistics")
    folder = f"{out}/statistics"
    products = read_table(spark, root, "products")
    lines = read_table(spark, root, "order_lines")
    orders = read_table(spark, root, "store_orders")

    def update(changes: DataFrame, batch_id: int) -> None:
        prev_id = common.latest_before(spark, folder, batch_id)
        prev = (
            common.read_version(spark, folder, prev_id) if prev_id is not None
            else product_statistics(products, lines, orders)
        )
        delivered = changes.filter(F.col("after") == 2).select("order_id")
        delta = (
            lines.select("order_id", "product_id", "quantity")
            .join(delivered, "order_id")
            .join(products.select("product_id", "name"), "product_id")
            .groupBy("name")
            .agg(F.sum("quantity").alias("_moved"))
        )
        moved = F.coalesce(F.col("_moved"), F.lit(0))
        current = prev.join(delta, "name", "left").select(
            "name", (F.col("sold") + moved).cast("long").alias("sold"),
            (F.col("waiting") - moved).cast("long").alias("waiting"),
        )
        common.write_version(current, folder, batch_id)

    events = read_log_stream(spark, source or root, "order_events", max_files_per_trigger)
    replay_stream(spark, events, root, out, on_changes=update)
    if not common.completed_versions(spark, folder):
        return product_statistics(products, lines, orders)
    return common.read_latest(spark, folder)


def live_delivery_queue(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """The courier queue of status-0 orders, kept current as pick-ups stream in."""
    out = out or new_run_dir(spark, "live_delivery_queue")
    folder = f"{out}/queue"
    orders = read_table(spark, root, "store_orders")

    def update(changes: DataFrame, batch_id: int) -> None:
        prev_id = common.latest_before(spark, folder, batch_id)
        prev = common.read_version(spark, folder, prev_id) if prev_id is not None else delivery_queue(orders)
        left = changes.filter(F.col("before") == 0).select("order_id")
        common.write_version(prev.join(left, "order_id", "left_anti"), folder, batch_id)

    events = read_log_stream(spark, source or root, "order_events", max_files_per_trigger)
    replay_stream(spark, events, root, out, on_changes=update)
    if not common.completed_versions(spark, folder):
        return delivery_queue(orders)
    return common.read_latest(spark, folder).select("order_id", "email").orderBy("order_id")


def access_audit_stream(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Audit the access log as a stream, each request id once."""
    out = out or new_run_dir(spark, "access_audit_stream")
    log = read_log_stream(spark, source or root, "access_log", max_files_per_trigger)
    verdicts = audit_access(log.dropDuplicates(["request_id"])).select("request_id", "endpoint", "identity", "error")
    writer = verdicts.writeStream.format("parquet").option("path", f"{out}/verdicts").outputMode("append")
    common.run_until_caught_up(writer, f"{out}/checkpoint")
    return common.read_sink(spark, f"{out}/verdicts", verdicts.schema)


def request_rate_windows(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Distinct requests per log, one-hour event-time window and kind, over
    the four logs read as streams; no row is dropped as late.

    There is no watermark: window counts stay open, so a request arriving
    any time later still counts in its own window. The complete counts are
    written as a new version after every micro-batch.
    """
    out = out or new_run_dir(spark, "request_rate_windows")
    folder = f"{out}/windows"
    parts = []
    for name in REQUEST_LOGS:
        log = read_log_stream(spark, source or root, name, max_files_per_trigger)
        parts.append(
            log.select(
                F.lit(name).alias("log"), F.window("ts", "1 hour").start.alias("window_start"),
                request_kind(name).alias("kind"), "request_id",
            )
        )
    rows = parts[0]
    for p in parts[1:]:
        rows = rows.unionByName(p)
    counts = rows.dropDuplicates(["log", "request_id"]).groupBy("log", "window_start", "kind").agg(
        F.count(F.lit(1)).alias("requests")
    )

    def emit(batch: DataFrame, batch_id: int) -> None:
        common.write_version(batch, folder, batch_id)

    common.run_until_caught_up(counts.writeStream.outputMode("complete").foreachBatch(emit), f"{out}/checkpoint")
    written = common.completed_versions(spark, folder)
    latest = common.read_version(spark, folder, written[-1]) if written else spark.createDataFrame([], counts.schema)
    return latest.select(
        "log", F.col("window_start").cast("timestamp_ntz").alias("window_start"), "kind", "requests"
    )


def order_intake_stream(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Judge, price and place order requests arriving as a stream.

    Each micro-batch writes its verdicts, new orders, lines and escrows and
    the id counters after it, as one version; the next batch numbers its
    orders and lines after those counters, so ids stay unique across batches
    and a retried batch numbers them the same way.
    """
    out = out or new_run_dir(spark, "order_intake_stream")
    folder = f"{out}/batches"
    products = read_table(spark, root, "products")
    orders = read_table(spark, root, "store_orders")
    lines = read_table(spark, root, "order_lines")
    escrows = read_table(spark, root, "escrows")
    owner = current_owner_address(orders, escrows)

    def place(batch: DataFrame, batch_id: int) -> None:
        prev = common.latest_before(spark, folder, batch_id)
        if prev is None:
            order_start, item_start = max_id(orders, "order_id"), max_id(lines, "item_id")
        else:
            c = common.read_version_part(spark, folder, prev, "counters").first()
            order_start, item_start = c["order_id"], c["item_id"]
        verdicts = materialize(judge_order_requests(batch, products))
        placed = place_orders(verdicts, owner, order_start, item_start)
        new_orders = materialize(placed.new_orders)
        new_lines = materialize(placed.new_lines)
        counters = spark.createDataFrame(
            [(max(order_start, max_id(new_orders, "order_id")), max(item_start, max_id(new_lines, "item_id")))],
            "order_id long, item_id long",
        )
        common.write_version_parts(
            {
                "verdicts": verdicts.drop("lines"),
                "store_orders": new_orders,
                "order_lines": new_lines,
                "escrows": placed.new_escrows,
                "counters": counters,
            },
            folder, batch_id,
        )

    requests = read_log_stream(spark, source or root, "order_requests", max_files_per_trigger)
    common.run_until_caught_up(requests.dropDuplicates(["request_id"]).writeStream.foreachBatch(place), f"{out}/checkpoint")
    verdicts = common.read_all_versions(spark, folder, "verdicts")
    if verdicts is None:
        return spark.createDataFrame([], "request_id long, error string, total double, item_count int")
    return verdicts.select("request_id", "error", "total", "item_count")


def account_requests_stream(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Registrations, logins and deletions from a stream, in request order per
    email, against the user table as the stream changes it.

    Each micro-batch applies its requests to the user table left by the previous
    one, and writes its verdicts and the new table as the next version.
    """
    out = out or new_run_dir(spark, "account_requests_stream")
    folder = f"{out}/batches"
    first_users = read_table(spark, root, "users")

    def judge(batch: DataFrame, batch_id: int) -> None:
        prev = common.latest_before(spark, folder, batch_id)
        if prev is None:
            users, last_user = first_users, max_id(first_users, "user_id")
        else:
            users = common.read_version_part(spark, folder, prev, "users")
            last_user = common.read_version_part(spark, folder, prev, "counters").first()["user_id"]
        result = apply_account_requests(common.new_requests(spark, batch, folder, batch_id), users, last_user)
        counters = spark.createDataFrame([(result.last_user_id,)], "user_id long")
        common.write_version_parts({"verdicts": result.verdicts, "users": result.users, "counters": counters}, folder, batch_id)

    requests = read_log_stream(spark, source or root, "account_requests", max_files_per_trigger)
    common.run_until_caught_up(requests.writeStream.foreachBatch(judge), f"{out}/checkpoint")
    verdicts = common.read_all_versions(spark, folder, "verdicts")
    if verdicts is None:
        return spark.createDataFrame([], "request_id long, kind string, email string, error string")
    return verdicts.select("request_id", "kind", "email", "error")


def users_after_stream(spark: SparkSession, root: str, out: str) -> DataFrame:
    """The user table as left by an account stream that wrote to ``out``."""
    written = common.completed_versions(spark, f"{out}/batches")
    return common.read_version_part(spark, f"{out}/batches", written[-1], "users") if written else read_table(spark, root, "users")


def catalog_upload_stream(
    spark: SparkSession, root: str, source: str | None = None, out: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Apply catalog files arriving whole in a stream, in upload order.

    Each micro-batch applies its files against the catalog version left by
    the previous batch (the snapshot at first) and writes the verdicts and the
    new catalog as the next version. Files already judged are skipped, so a
    redelivered file is applied once.
    """
    out = out or new_run_dir(spark, "catalog_upload_stream")
    folder = f"{out}/catalog"
    base = {name: read_table(spark, root, name) for name in ("products", "categories", "product_categories")}

    def apply(batch: DataFrame, batch_id: int) -> None:
        prev = common.latest_before(spark, folder, batch_id)
        if prev is None:
            tables = dict(base)
            judged = None
        else:
            tables = {n: common.read_version_part(spark, folder, prev, n) for n in base}
            judged = common.read_all_versions_before(spark, folder, batch_id, "verdicts")
        lines = batch.dropDuplicates(["file", "line_no"])
        if judged is not None:
            lines = lines.join(judged.select("file"), "file", "left_anti")
        result = upload_catalog(lines, tables["products"], tables["categories"], tables["product_categories"])
        common.write_version_parts(
            {
                "verdicts": result.file_verdicts.select("file", "error", "products_added"),
                "products": result.products,
                "categories": result.categories,
                "product_categories": result.product_categories,
            },
            folder, batch_id,
        )

    lines = read_log_stream(spark, source or root, "catalog_lines", max_files_per_trigger)
    common.run_until_caught_up(lines.writeStream.foreachBatch(apply), f"{out}/checkpoint")
    verdicts = common.read_all_versions(spark, folder, "verdicts")
    if verdicts is None:
        return spark.createDataFrame([], "file string, error string, products_added long")
    return verdicts
