"""Streams equal their batch counterparts for any split into micro-batches and
across a stop and restart from the checkpoint."""

import os
import tempfile

import pyarrow.parquet as pq

from storelytics.operators.lifecycle import replay_order_events
from storelytics.operators.order_reports import delivery_queue
from storelytics.operators.statistics import product_statistics
from storelytics.sources.requests import distinct_requests, read_log
from storelytics.sources.store import read_table
from storelytics.streaming import jobs
from tests.compare import assert_same_rows, spark_rows


def split_log(src_root, name, parts, order_col="request_id"):
    """Copy a log into ``parts`` files by ranges of ``order_col`` (test input only)."""
    table = pq.read_table(os.path.join(src_root, f"{name}.parquet"))
    df = table.to_pandas().sort_values(order_col, kind="stable")
    folder = tempfile.mkdtemp(prefix=f"stream-{name}-")
    bounds = [round(i * len(df) / parts) for i in range(parts + 1)]
    files = []
    for i in range(parts):
        chunk = df.iloc[bounds[i]:bounds[i + 1]]
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        files.append((path, chunk))
    return folder, files, table.schema


def write_files(files, schema, upto):
    import pyarrow as pa

    for path, chunk in files[:upto]:
        if not os.path.exists(path):
            pq.write_table(pa.Table.from_pandas(chunk, schema=schema, preserve_index=False), path)


def _final_orders(spark, root):
    result = replay_order_events(
        distinct_requests(read_log(spark, root, "order_events")),
        read_table(spark, root, "store_orders"), read_table(spark, root, "escrows"),
    )
    return result.store_orders


def test_live_statistics_and_queue_equal_batch(spark, sf01, scratch):
    src, files, schema = split_log(sf01, "order_events", 3)
    folder = os.path.join(src, "order_events")
    os.makedirs(folder)
    files = [(os.path.join(folder, os.path.basename(p)), c) for p, c in files]
    write_files(files, schema, 3)
    final_orders = _final_orders(spark, sf01)
    stats = jobs.live_product_statistics(
        spark, sf01, source=folder, out=tempfile.mkdtemp(dir=scratch), max_files_per_trigger=1
    )
    expected = product_statistics(read_table(spark, sf01, "products"), read_table(spark, sf01, "order_lines"), final_orders)
    assert_same_rows(spark_rows(stats, ["name", "sold", "waiting"]), spark_rows(expected, ["name", "sold", "waiting"]))
    queue = jobs.live_delivery_queue(
        spark, sf01, source=folder, out=tempfile.mkdtemp(dir=scratch), max_files_per_trigger=1
    )
    assert_same_rows(spark_rows(queue, ["order_id", "email"]), spark_rows(delivery_queue(final_orders)))


def _stream_folder(root, name, parts, upto=None):
    src, files, schema = split_log(root, name, parts)
    folder = os.path.join(src, name)
    os.makedirs(folder)
    files = [(os.path.join(folder, os.path.basename(p)), c) for p, c in files]
    write_files(files, schema, upto or parts)
    return folder, files, schema


def test_access_audit_stream_equals_batch(spark, sf01, scratch):
    from storelytics.plans.account_jobs import access_audit

    folder, files, schema = _stream_folder(sf01, "access_log", 4, upto=2)
    out = tempfile.mkdtemp(dir=scratch)
    jobs.access_audit_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=1)
    write_files(files, schema, 4)
    got = jobs.access_audit_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=1)
    cols = ["request_id", "endpoint", "identity", "error"]
    assert_same_rows(spark_rows(got, cols), spark_rows(access_audit(spark, sf01), cols))


def test_request_rate_windows_equal_hourly_volume(spark, sf01, scratch):
    from storelytics.plans.store_reports import hourly_request_volume

    src = tempfile.mkdtemp(dir=scratch)
    for name in ("order_requests", "order_events", "account_requests", "access_log"):
        s, files, schema = split_log(sf01, name, 2)
        folder = os.path.join(src, name)
        os.makedirs(folder)
        write_files([(os.path.join(folder, os.path.basename(p)), c) for p, c in files], schema, 2)
    got = jobs.request_rate_windows(spark, sf01, source=src, out=tempfile.mkdtemp(dir=scratch), max_files_per_trigger=1)
    expected = hourly_request_volume(spark, sf01).withColumnRenamed("hour", "window_start")
    cols = ["log", "window_start", "kind", "requests"]
    assert_same_rows(spark_rows(got, cols), spark_rows(expected, cols))


def test_order_intake_stream_equals_batch(spark, sf01, scratch):
    from storelytics.plans.order_jobs import order_intake

    folder, files, schema = _stream_folder(sf01, "order_requests", 3, upto=1)
    out = tempfile.mkdtemp(dir=scratch)
    jobs.order_intake_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=1)
    write_files(files, schema, 3)
    got = jobs.order_intake_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=1)
    cols = ["request_id", "error", "total", "item_count"]
    assert_same_rows(spark_rows(got, cols), spark_rows(order_intake(spark, sf01), cols), rel=0)
    ids = spark.read.parquet(*[p for p in _parts(spark, out, "store_orders")]).select("order_id")
    assert ids.count() == ids.distinct().count()


def _parts(spark, out, part):
    from storelytics.streaming import common

    folder = f"{out}/batches"
    return [
        f"{common._complete_attempt(spark, common.version_path(folder, b))}/{part}"
        for b in common.completed_versions(spark, folder)
    ]


def test_account_stream_matches_evolving_model(spark, sf01, scratch):
    from tests import account_model
    import pandas as pd

    folder, files, schema = _stream_folder(sf01, "account_requests", 3, upto=2)
    out = tempfile.mkdtemp(dir=scratch)
    jobs.account_requests_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=1)
    write_files(files, schema, 3)
    got = jobs.account_requests_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=1)

    def records(name):
        df = pq.read_table(os.path.join(sf01, f"{name}.parquet")).to_pandas()
        return df.astype(object).where(pd.notna(df), None).to_dict("records")

    reqs = list({r["request_id"]: r for r in records("account_requests")}.values())
    expected = account_model.evolving(reqs, records("users"))
    from tests.compare import rows_of

    assert_same_rows(spark_rows(got, ["request_id", "kind", "email", "error"]), rows_of(list(expected.values())))


def test_catalog_upload_stream_equals_batch(spark, sf01, scratch):
    from storelytics.plans.catalog_jobs import catalog_upload

    df = pq.read_table(os.path.join(sf01, "catalog_lines.parquet"))
    pdf = df.to_pandas()
    order = pdf.groupby("file")["uploaded_at"].min().reset_index().sort_values(["uploaded_at", "file"])["file"].tolist()
    folder = os.path.join(tempfile.mkdtemp(dir=scratch), "catalog_lines")
    os.makedirs(folder)
    thirds = [order[: len(order) // 3], order[len(order) // 3: 2 * len(order) // 3], order[2 * len(order) // 3:]]
    paths = []
    for i, names in enumerate(thirds):
        path = os.path.join(folder, f"part-{i:04d}.parquet")
        paths.append((path, pdf[pdf["file"].isin(names)]))
    write_files(paths, df.schema, 2)
    out = tempfile.mkdtemp(dir=scratch)
    jobs.catalog_upload_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=1)
    write_files(paths, df.schema, 3)
    got = jobs.catalog_upload_stream(spark, sf01, source=folder, out=out, max_files_per_trigger=1)
    cols = ["file", "error", "products_added"]
    assert_same_rows(spark_rows(got, cols), spark_rows(catalog_upload(spark, sf01), cols))


def test_account_stream_matches_sql(spark, sf01):
    from storelytics.plans.sql import reference_sql
    from tests.compare import assert_matches_sql

    assert_matches_sql(jobs.account_requests_stream(spark, sf01), reference_sql("account_requests_stream"), sf01)
