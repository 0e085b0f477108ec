"""Sources and sinks round-trip: snapshots, reports, raw CSV and JSON Lines."""

import os
import tempfile

from pyspark.sql import functions as F

from storelytics.plans.sales_reports import PRODUCT_REPORT_SCHEMA
from storelytics.sources.reports import read_report, write_report
from storelytics.sources.store import read_store, write_store
from storelytics.sources.uploads import read_catalog_files, read_json_requests
from storelytics.sources.requests import read_log
from tests.compare import spark_rows


def test_snapshot_round_trip(spark, sf001, scratch):
    store = read_store(spark, sf001)
    target = os.path.join(tempfile.mkdtemp(dir=scratch), "snap")
    write_store(store, target)
    again = read_store(spark, target)
    for name, df in store.tables().items():
        assert spark_rows(getattr(again, name)) == spark_rows(df), name
    assert os.path.exists(os.path.join(target, "_SNAPSHOT_COMPLETE"))


def test_text_report_keeps_odd_names(spark, scratch):
    # Made-up names with spaces, commas, quotes, trailing blanks, line breaks and backslashes.
    rows = [("a b", 1, 2), ("c, d", 3, 4), ('q"x', 5, 6), ("", 7, 8), (" pad ", 9, 0), ("Café", 1, 1)]
    rows += [("two\nlines", 1, 1), ("\r\n", 2, 2), ("a\\nb\\", 3, 3), ("\\\n", 4, 4)]
    df = spark.createDataFrame(rows, PRODUCT_REPORT_SCHEMA)
    for fmt in ("text", "json"):
        path = os.path.join(tempfile.mkdtemp(dir=scratch), "r")
        write_report(df, path, fmt)
        assert spark_rows(read_report(spark, path, PRODUCT_REPORT_SCHEMA, fmt)) == spark_rows(df)


def test_catalog_files_round_trip(spark, sf01, scratch):
    lines = read_log(spark, sf01, "catalog_lines").dropDuplicates(["file", "line_no"])
    folder = tempfile.mkdtemp(dir=scratch)
    expected = {}
    for r in lines.select("file", "line_no", "line").collect():
        expected.setdefault(r.file, {})[r.line_no] = r.line
    for i, (name, body) in enumerate(sorted(expected.items())[:12]):
        text = "\n".join(body[n] for n in sorted(body)) + "\n"
        with open(os.path.join(folder, f"f{i:03d}.csv"), "wb") as fh:
            fh.write(text.encode("latin-1", errors="replace"))
    # A made-up file with Latin-1 bytes, a blank line and Windows line ends.
    with open(os.path.join(folder, "z.csv"), "wb") as fh:
        fh.write("Caf\xe9,Cr\xe8me,1.5\r\n\r\nx,y,2\r\n".encode("latin-1"))
    got = read_catalog_files(spark, folder)
    z = {r.line_no: r.line for r in got.filter(F.col("file").endswith("z.csv")).collect()}
    assert z == {0: "Café,Crème,1.5", 1: "", 2: "x,y,2"}
    for i, (name, body) in enumerate(sorted(expected.items())[:12]):
        mine = {r.line_no: r.line for r in got.filter(F.col("file").endswith(f"f{i:03d}.csv")).collect()}
        want = {n: t.encode("latin-1", errors="replace").decode("latin-1") for n, t in body.items()}
        assert mine == want


def test_json_lines_log_round_trip(spark, sf001, scratch):
    log = read_log(spark, sf001, "order_events")
    path = os.path.join(tempfile.mkdtemp(dir=scratch), "events")
    log.write.option("timestampNTZFormat", "yyyy-MM-dd'T'HH:mm:ss.SSSSSS").json(path)
    assert spark_rows(read_json_requests(spark, path, "order_events")) == spark_rows(log)
