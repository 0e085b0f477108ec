"""Order intake against a plain model, on generated tables and made-up bodies."""

import datetime as dt
import json
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from storelytics.operators.order_intake import judge_order_requests, take_orders
from storelytics.plans import order_jobs
from storelytics.schema import ESCROWS, ORDER_LINES, ORDER_REQUESTS, PRODUCTS, STORE_ORDERS
from tests import intake_model as model
from tests.compare import assert_same_rows, rows_of, spark_rows


def _records(root, name):
    df = pq.read_table(os.path.join(root, f"{name}.parquet")).to_pandas()
    return df.astype(object).where(pd.notna(df), None).to_dict("records")


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_matches_model(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    prices = {p["product_id"]: p["price"] for p in _records(root, "products")}
    reqs = {r["request_id"]: r for r in _records(root, "order_requests")}
    expected = [(rid, *model.judge(r["body"], prices)) for rid, r in reqs.items()]
    got = order_jobs.order_intake(spark, root)
    assert_same_rows(spark_rows(got, ["request_id", "error", "total", "item_count"]), rows_of(expected), rel=0)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_intake_matches_sql(spark, scale):
    from storelytics.plans.sql import reference_sql
    from tests.compare import assert_matches_sql

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(order_jobs.order_intake(spark, root), reference_sql("order_intake"), root, rel=0)


ADDR = "0x" + "aB" * 20  # made-up address


def test_intake_rules_and_placement(spark):
    t = dt.datetime(2026, 6, 1)
    products = spark.createDataFrame([(1, "P0", 27.34), (2, "P1", 41.44), (3, "Cheap", 0.29)], PRODUCTS)
    bodies = [
        {"address": ADDR},
        {"requests": [{}], "address": ADDR},
        {"requests": [{"id": 1, "quantity": 2}, {"id": 2}], "address": ADDR},
        {"requests": [{"id": "x", "quantity": 1}], "address": ADDR},
        {"requests": [{"id": 1, "quantity": -1}], "address": ADDR},
        {"requests": [{"id": 10000000000, "quantity": 1}], "address": ADDR},
        {"requests": [{"id": 1, "quantity": 1}]},
        {"requests": [{"id": 1, "quantity": 1}], "address": ""},
        {"requests": [{"id": 1, "quantity": 1}], "address": "asdasd"},
        {"requests": [{"id": 1, "quantity": 2}, {"id": 2, "quantity": 3}], "address": ADDR},
        {"requests": [], "address": ADDR.upper().replace("0X", "0X")},
        {"requests": [{"id": None, "quantity": 1}], "address": ADDR},
        {"requests": [{"id": 1.0, "quantity": 1}], "address": ADDR},
        {"requests": [{"id": True, "quantity": 1}], "address": ADDR},
        {"requests": [{"id": 3, "quantity": 100}, {"id": 3, "quantity": 1}], "address": ADDR},
        None,
    ]
    rows = [(i + 1, t, "c@example.com", json.dumps(b) if b is not None else '{"requests": [') for i, b in enumerate(bodies)]
    reqs = spark.createDataFrame(rows, ORDER_REQUESTS)
    got = {r.request_id: (r.error, r.total, r.item_count) for r in judge_order_requests(reqs, products).collect()}
    assert got[1][0] == "Field requests is missing."
    assert got[2][0] == "Product id is missing for request number 0."
    assert got[3][0] == "Product quantity is missing for request number 1."
    assert got[4][0] == "Invalid product id for request number 0."
    assert got[5][0] == "Invalid product quantity for request number 0."
    assert got[6][0] == "Invalid product for request number 0."
    assert got[7][0] == got[8][0] == "Field address is missing."
    assert got[9][0] == "Invalid address."
    assert got[10] == (None, 179.0, 2)
    assert got[11] == (None, 0.0, 0)
    assert got[12][0] == got[13][0] == got[14][0] == "Invalid product id for request number 0."
    assert got[15] == (None, 0.29 * 100 + 0.29, 2) and int(got[15][1]) == 29
    assert got[16][0] == "Field requests is missing."

    orders = spark.createDataFrame([(7, 1.0, 2, t, "o@example.com", "0x" + "0" * 39 + "7")], STORE_ORDERS)
    lines = spark.createDataFrame([(70, 7, 1, 1)], ORDER_LINES)
    escrows = spark.createDataFrame([("0x" + "0" * 39 + "7", "0x" + "1" * 40, ADDR, None, 0)], ESCROWS)
    placed = take_orders(reqs, products, orders, lines, escrows)
    new_orders = {r.order_id: (r.total, r.status) for r in placed.new_orders.collect()}
    assert new_orders == {8: (179.0, 0), 9: (0.0, 0), 10: (0.29 * 100 + 0.29, 0)}
    new_lines = sorted((r.item_id, r.order_id, r.product_id, r.quantity) for r in placed.new_lines.collect())
    assert new_lines == [(71, 8, 1, 2), (72, 8, 2, 3), (73, 10, 3, 100), (74, 10, 3, 1)]
    esc = {r.escrow_id: (r.owner_address, r.customer_address, r.held) for r in placed.new_escrows.collect()}
    assert len(esc) == 3 and all(v == ("0x" + "1" * 40, ADDR.lower(), 0) for v in esc.values())
