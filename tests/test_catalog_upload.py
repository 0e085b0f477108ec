"""Catalog upload and line audit against a sequential model."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from storelytics.operators.catalog_upload import upload_catalog
from storelytics.plans import catalog_jobs as jobs
from storelytics.schema import CATALOG_LINES, CATEGORIES, PRODUCT_CATEGORIES, PRODUCTS
from tests import catalog_model as model
from tests.compare import assert_same_rows, rows_of, spark_rows

SCALES = ["sf0.01", "odd"]


def _records(root, name):
    df = pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()
    return df.astype(object).where(pd.notna(df), None).to_dict("records")


def _distinct_lines(root):
    return list({(r["file"], r["line_no"]): r for r in _records(root, "catalog_lines")}.values())


@pytest.mark.parametrize("scale", SCALES)
def test_upload_matches_model(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    verdicts, _ = model.upload(_distinct_lines(root), _records(root, "products"))
    got = jobs.catalog_upload(spark, root)
    assert_same_rows(spark_rows(got, ["file", "error", "products_added"]), rows_of(list(verdicts.values())))


@pytest.mark.parametrize("scale", SCALES)
def test_line_audit_matches_model(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    expected = model.audit(_distinct_lines(root), _records(root, "products"))
    got = jobs.catalog_line_audit(spark, root)
    assert_same_rows(spark_rows(got, ["file", "line_no", "error"]), rows_of(expected))


@pytest.mark.parametrize("scale", SCALES)
def test_line_audit_matches_sql(spark, scale):
    from storelytics.plans.sql import reference_sql
    from tests.compare import assert_matches_sql

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(jobs.catalog_line_audit(spark, root), reference_sql("catalog_line_audit"), root)


def _lines(spark, files):
    rows = []
    for i, (name, body) in enumerate(files):
        for n, line in enumerate(body):
            rows.append((name, n, line, dt.datetime(2026, 1, 1 + i), "owner@example.com"))
    return spark.createDataFrame(rows, CATALOG_LINES)


def test_chained_conflicts_and_catalog_growth(spark):
    products = spark.createDataFrame([(1, "Mug", 3.0)], PRODUCTS)
    categories = spark.createDataFrame([(1, "Kitchen")], CATEGORIES)
    links = spark.createDataFrame([(1, 1, 1)], PRODUCT_CATEGORIES)
    files = [
        ("a.csv", ["kitchen|Garden,Pan,2.5", "Garden,Pot,1e2", "|x,Jar, 4.25 "]),
        ("b.csv", ["Garden,pan,1"]),                       # clashes with a.csv (accepted)
        ("c.csv", ["Tools,Saw,1", "Tools,Saw,2"]),         # repeated in the file
        ("d.csv", ["Tools,Saw,1", "Tools,Axe,-1"]),        # bad price
        ("e.csv", ["Tools,Saw,1", "Tools,Axe,3,extra"]),   # accepted
        ("f.csv", ["Tools,AXE,9"]),                        # clashes with e.csv
        ("g.csv", ["", "x,y,1"]),                          # blank line
        ("h.csv", ['"Tools,Hammer,4"']),                   # one quoted field
        ("i.csv", ["Tools,MUG ,1", 'Tools,"Nail, steel",0.5', "Tools,Rope,nan"]),
        ("j.csv", ["a,b,"]),
    ]
    result = upload_catalog(_lines(spark, files), products, categories, links)
    got = {r.file: (r.error, r.products_added) for r in result.file_verdicts.collect()}
    assert got == {
        "a.csv": (None, 3),
        "b.csv": ("Product pan already exists.", 0),
        "c.csv": ("Product Saw already exists.", 0),
        "d.csv": ("Incorrect price on line 1.", 0),
        "e.csv": (None, 2),
        "f.csv": ("Product AXE already exists.", 0),
        "g.csv": ("Incorrect number of values on line 0.", 0),
        "h.csv": ("Incorrect number of values on line 0.", 0),
        "i.csv": ("Incorrect price on line 2.", 0),
        "j.csv": ("Incorrect price on line 0.", 0),
    }
    new = {r.name: (r.product_id, r.price) for r in result.products.collect()}
    assert new["Pan"] == (2, 2.5) and new["Pot"] == (3, 100.0) and new["Jar"] == (4, 4.25)
    assert new["Saw"][0] == 5 and new["Axe"][0] == 6
    cats = {r.name: r.category_id for r in result.categories.collect()}
    assert cats == {"Kitchen": 1, "Garden": 2, "": 3, "x": 4, "Tools": 5}
    pan_links = sorted(r.category_id for r in result.product_categories.collect() if r.product_id == 2)
    assert pan_links == [1, 2]
    link_ids = sorted(r.link_id for r in result.product_categories.collect())
    assert link_ids == list(range(1, len(link_ids) + 1))
