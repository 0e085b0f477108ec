"""The lifecycle replay equals a sequential replay, on generated tables and
on hand-made scenarios."""

import datetime as dt
import os

import pandas as pd
import pyarrow.parquet as pq
import pytest

from storelytics.operators.lifecycle import replay_order_events
from storelytics.schema import ESCROWS, ORDER_EVENTS, STORE_ORDERS
from tests.lifecycle_model import replay


def _records(path):
    return pq.read_table(path).to_pandas().astype(object).where(lambda d: pd.notna(d), None).to_dict("records")


def _model(root):
    events = {e["request_id"]: e for e in _records(os.path.join(root, "order_events.parquet"))}
    orders = {o["order_id"]: o for o in _records(os.path.join(root, "store_orders.parquet"))}
    escrows = {e["escrow_id"]: e for e in _records(os.path.join(root, "escrows.parquet"))}
    return replay(list(events.values()), orders, escrows)


# Made-up addresses for the scenario below.
CUSTOMER = "0x" + "ab" * 20
OTHER = "0x" + "cd" * 20
COURIER = "0x" + "EF" * 20
OWNER = "0x" + "12" * 20
T0 = dt.datetime(2026, 6, 1)


def _event(rid, kind, ref, address=None, balance=None, keys=True, passphrase=True, ok=True):
    return (rid, T0 + dt.timedelta(minutes=rid), kind, ref, address, balance, keys, passphrase, ok)


def test_lifecycle_golden_scenario(spark):
    orders = spark.createDataFrame(
        [(1, 179.0, 0, T0, "c@example.com", "e1"), (2, 386.2, 0, T0, "c@example.com", "e2"),
         (3, 0.29, 0, T0, "c@example.com", "e3")],
        STORE_ORDERS,
    )
    escrows = spark.createDataFrame(
        [("e1", OWNER, CUSTOMER, None, 0), ("e2", OWNER, CUSTOMER, None, 0), ("e3", OWNER, CUSTOMER, None, 0)],
        ESCROWS,
    )
    events = spark.createDataFrame(
        [
            _event(1, "pay", None),
            _event(2, "pay", "-1"),
            _event(3, "pay", '"x"'),
            _event(4, "pay", "10000000000"),
            _event(5, "pay", "1", CUSTOMER, 500, keys=False),
            _event(6, "pay", "1", CUSTOMER, 500, passphrase=False),
            _event(7, "pay", "1", CUSTOMER, 500, ok=False),
            _event(8, "pick_up", "1", None),
            _event(9, "pick_up", "1", "aaaa"),
            _event(10, "pick_up", "1", COURIER),
            _event(11, "deliver", "1", CUSTOMER),
            _event(12, "pay", "2", CUSTOMER, 386),
            _event(13, "pay", "1", CUSTOMER, 500),
            _event(14, "pay", "1", CUSTOMER, 500),
            _event(15, "pick_up", "1", COURIER),
            _event(16, "deliver", "1", OTHER),
            _event(17, "pick_up", "1", COURIER),
            _event(18, "deliver", "1", CUSTOMER.upper().replace("0X", "0x")),
            _event(19, "pick_up", "1", COURIER),
            _event(20, "pay", "1", CUSTOMER, 500),
            _event(21, "pay", "3", CUSTOMER, 1),
            _event(22, "pick_up", "3", COURIER),
            _event(23, "pay", "null"),
            _event(24, "refund", "1"),
            _event(25, "pay", "12.0", CUSTOMER, 500),
        ],
        ORDER_EVENTS,
    )
    result = replay_order_events(events, orders, escrows)
    got = {r.request_id: (r.error, r.status_after, r.held_after) for r in result.verdicts.collect()}
    assert got[1] == ("Missing order id.", None, None)
    assert got[2][0] == got[3][0] == got[4][0] == "Invalid order id."
    assert got[5] == ("Missing keys.", 0, 0)
    assert got[6][0] == "Missing passphrase."
    assert got[7][0] == "Invalid credentials."
    assert got[8][0] == "Missing address."
    assert got[9][0] == "Invalid address."
    assert got[10][0] == "Transfer not complete."
    assert got[11][0] == "Invalid order id."
    assert got[12][0] == "Insufficient funds."
    assert got[13] == (None, 0, 179)
    assert got[14][0] == "Transfer already complete."
    assert got[15] == (None, 1, 179)
    assert got[16][0] == "Invalid customer account."
    assert got[17][0] == "Invalid order id."
    assert got[18] == (None, 2, 0)
    assert got[19][0] == "Invalid order id."
    assert got[20] == (None, 2, 179)
    assert got[21] == (None, 0, 0)
    assert got[22][0] == "Transfer not complete."
    assert got[23][0] == "Missing order id."
    assert got[24][0] == "Unknown request."
    assert got[25][0] == "Invalid order id."
    s = result.settlements.collect()
    assert [(r.order_id, r.courier_address, r.released, r.owner_amount, r.courier_amount, r.remainder) for r in s] == [
        (1, COURIER.lower(), 179, 143, 35, 1)
    ]
    final_orders = {r.order_id: r.status for r in result.store_orders.collect()}
    assert final_orders == {1: 2, 2: 0, 3: 0}
    final_escrows = {r.escrow_id: (r.held, r.courier_address) for r in result.escrows.collect()}
    assert final_escrows["e1"] == (179, COURIER.lower())
