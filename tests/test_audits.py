"""Audit jobs: integrity check against SQL, wallet rings against union-find,
rejection counts against the per-log verdicts."""

import os

import pyarrow.parquet as pq
import pytest

from storelytics.plans import audit_jobs
from storelytics.plans.sql import reference_sql
from tests.compare import assert_matches_sql, assert_same_rows, rows_of, spark_rows

SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
def test_integrity_matches_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(audit_jobs.store_integrity_check(spark, root), reference_sql("store_integrity_check"), root)


def _groups_model(root):
    orders = pq.read_table(os.path.join(root, "store_orders.parquet")).to_pandas()
    escrows = pq.read_table(os.path.join(root, "escrows.parquet")).to_pandas()
    j = orders.merge(escrows, on="escrow_id")
    j = j[j["customer_email"].notna() & j["customer_address"].notna()]
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    for email, addr in zip(j["customer_email"], j["customer_address"].str.lower()):
        a, b = find(("e", email)), find(("a", addr))
        if a != b:
            parent[max(a, b)] = min(a, b)
    comps = {}
    for email, addr in zip(j["customer_email"], j["customer_address"].str.lower()):
        root_ = find(("e", email))
        c = comps.setdefault(root_, (set(), set()))
        c[0].add(email)
        c[1].add(addr)
    out = []
    for emails, addrs in comps.values():
        if len(emails) >= 2:
            gid = min(emails)
            out.extend((e, gid, len(emails), len(addrs)) for e in emails)
    return out


@pytest.mark.parametrize("scale", SCALES)
def test_linked_groups_match_union_find(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    got = audit_jobs.linked_customer_groups(spark, root)
    assert_same_rows(
        spark_rows(got, ["customer_email", "group_id", "group_size", "addresses"]), rows_of(_groups_model(root))
    )


def test_rejection_counts_cover_every_request(spark, sf01):
    got = audit_jobs.rejection_reason_counts(spark, sf01)
    totals = {r["log"]: r["n"] for r in got.groupBy("log").agg({"requests": "sum"}).withColumnRenamed(
        "sum(requests)", "n").collect()}
    for log in ("order_requests", "order_events", "account_requests", "access_log"):
        ids = pq.read_table(os.path.join(sf01, f"{log}.parquet"), columns=["request_id"]).to_pandas()
        assert totals[log] == ids["request_id"].nunique()


@pytest.mark.parametrize("scale", SCALES)
def test_linked_groups_match_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(audit_jobs.linked_customer_groups(spark, root), reference_sql("linked_customer_groups"), root)


@pytest.mark.parametrize("scale", SCALES)
def test_rejection_counts_match_sql(spark, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(audit_jobs.rejection_reason_counts(spark, root), reference_sql("rejection_reason_counts"), root)
