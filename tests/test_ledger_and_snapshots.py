"""The money ledger, the product catalog, snapshots of new stores, and streams to which nothing has arrived."""

import os
import tempfile
from collections import defaultdict

import pytest

from storelytics import schema
from storelytics.operators.ledger import with_balances
from storelytics.plans import order_jobs, store_reports
from storelytics.plans.sql import reference_sql
from storelytics.sources.store import read_store, read_table, write_tables
from storelytics.streaming import jobs as streams
from tests.compare import assert_matches_sql


def test_balances_add_up_for_a_large_account_and_for_none(spark):
    # Made-up entries: one account holds most of them, some name no account.
    rows = [(i, e, [None, "0xa", "0xa", "0xa", f"0x{i}"][i % 5], i * 7 % 11 - 5) for i in range(400) for e in ("x", "y")]
    entries = spark.createDataFrame(rows, "request_id long, entry string, account string, amount long")
    expected, sums = {}, defaultdict(int)
    for i, entry, account, amount in rows:
        sums[account] += amount
        expected[i, entry] = sums[account]
    assert {(r.request_id, r.entry): int(r.balance) for r in with_balances(entries).collect()} == expected


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_product_catalog(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(store_reports.product_catalog(spark, root), reference_sql("product_catalog"), root)


def test_first_orders_of_a_new_store(spark, sf001, scratch):
    root = os.path.join(tempfile.mkdtemp(dir=scratch), "store")
    tables = read_store(spark, sf001).tables()
    tables |= {name: tables[name].limit(0) for name in ("store_orders", "order_lines", "escrows")}
    write_tables(tables | {"order_requests": read_table(spark, sf001, "order_requests")}, root)
    owner = "0x" + "5" * 40
    store = read_store(spark, order_jobs.run_order_intake(spark, root, owner_address=owner))
    assert {r.owner_address for r in store.escrows.select("owner_address").distinct().collect()} == {owner}
    assert store.products.count() == tables["products"].count()


@pytest.mark.parametrize(
    "log, job",
    [
        ("order_events", streams.order_lifecycle_stream),
        ("access_log", streams.access_audit_stream),
        ("account_requests", streams.account_requests_stream),
        (None, streams.request_rate_windows),
    ],
)
def test_nothing_has_arrived(spark, sf001, scratch, log, job):
    source = tempfile.mkdtemp(dir=scratch)
    for name in [log] if log else schema.REQUEST_LOGS:
        os.makedirs(os.path.join(source, name))
    assert job(spark, sf001, source=source).count() == 0
