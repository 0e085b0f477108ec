"""Hot keys: one order, customer or email holding most rows (made-up data)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from storelytics.operators.accounts import audit_logins, failed_login_streaks
from storelytics.operators.customer_reports import customer_order_gaps
from storelytics.operators.lifecycle import replay_order_events
from storelytics.schema import ACCOUNT_REQUESTS, ESCROWS, ORDER_EVENTS, STORE_ORDERS, USERS
from tests import account_model
from tests.compare import assert_same_rows, rows_of, spark_rows
from tests.lifecycle_model import replay

T0 = dt.datetime(2026, 5, 1)
CUSTOMER = "0x" + "ab" * 20  # made-up wallet addresses
OTHER = "0x" + "cd" * 20
COURIER = "0x" + "ef" * 20


def test_hot_order_replay_matches_sequential_model(spark):
    rng = random.Random(5)
    orders = [(i, 10.0 + i, 0, T0, f"c{i}@example.com", f"e{i}") for i in range(1, 41)]
    escrows = [(f"e{i}", "0x" + "12" * 20, CUSTOMER, None, 0) for i in range(1, 41)]
    events = []
    for rid in range(1, 4001):
        oid = 1 if rng.random() < 0.75 else rng.randint(2, 40)
        kind = rng.choice(["pay", "pay", "pick_up", "deliver"])
        addr = rng.choice([CUSTOMER, OTHER, COURIER, None, "aaaa"])
        events.append((rid, T0 + dt.timedelta(seconds=rid), kind, str(oid), addr, rng.choice([5, 500, None]),
                       rng.random() < 0.9, rng.random() < 0.9, rng.random() < 0.9))
    result = replay_order_events(
        spark.createDataFrame(events, ORDER_EVENTS).repartition(7),
        spark.createDataFrame(orders, STORE_ORDERS), spark.createDataFrame(escrows, ESCROWS),
    )
    names = [f.name for f in ORDER_EVENTS.fields]
    expected, _, _ = replay([dict(zip(names, e)) for e in events],
                            {o[0]: {"total": o[1], "status": o[2], "escrow_id": o[5]} for o in orders},
                            {e[0]: dict(zip([f.name for f in ESCROWS.fields], e)) for e in escrows})
    cols = ["request_id", "kind", "order_id", "error", "status_after", "held_after"]
    assert_same_rows(spark_rows(result.verdicts, cols), rows_of(list(expected.values())))


def test_hot_customer_gaps_match_plain_computation(spark):
    rng = random.Random(9)
    rows = []
    for oid in range(1, 6001):
        email = "hot@example.com" if oid <= 4000 else f"c{oid % 50}@example.com"
        rows.append((oid, 1.0, 2, T0 + dt.timedelta(minutes=rng.randint(0, 10_000_000)), email, f"e{oid}"))
    df = spark.createDataFrame(rows, STORE_ORDERS)
    got = {r.customer_email: (r.orders, r.mean_gap_days, r.max_gap_days) for r in customer_order_gaps(df).collect()}
    per = {}
    for r in rows:
        per.setdefault(r[4], []).append((r[3], r[0]))
    for email, orders in per.items():
        times = [t for t, _ in sorted(orders)]
        gaps = [(b - a).total_seconds() / 86400 for a, b in zip(times, times[1:])]
        n, mean, longest = got[email]
        assert n == len(times)
        assert abs(mean - sum(gaps) / len(gaps)) < 1e-6 and abs(longest - max(gaps)) < 1e-9
    ranged = df.repartitionByRange(8, "customer_email", "created_at", "order_id")
    spread = ranged.filter(F.col("customer_email") == "hot@example.com").select(F.spark_partition_id()).distinct()
    assert spread.count() > 1


def test_hot_email_streaks_match_model(spark):
    rng = random.Random(3)
    users = [(1, "hot@example.com", account_model.sha("rightpass"), "H", "O", 1)]
    reqs = []
    for rid in range(1, 3001):
        email = "hot@example.com" if rid % 4 else f"u{rid % 7}@example.com"
        password = "rightpass" if rng.random() < 0.2 else "wrongpass"
        reqs.append((rid, T0 + dt.timedelta(seconds=rid), "login", email, password, None, None))
    verdicts = audit_logins(spark.createDataFrame(reqs, ACCOUNT_REQUESTS), spark.createDataFrame(users, USERS))
    got = failed_login_streaks(verdicts)
    names = [f.name for f in ACCOUNT_REQUESTS.fields]
    expected = account_model.streaks([dict(zip(names, r)) for r in reqs],
                                     [dict(zip([f.name for f in USERS.fields], u)) for u in users])
    cols = ["email_key", "attempts", "failures", "longest_streak", "last_failure_ts"]
    assert_same_rows(spark_rows(got, cols), rows_of(list(expected.values())))
