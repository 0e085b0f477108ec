"""Approximate aggregates stay within their stated error of the exact answer."""

import math

from pyspark.sql import functions as F

from storelytics.operators import approximate
from storelytics.sources.requests import read_log
from storelytics.sources.store import read_table


def test_distinct_buyers_within_five_percent(spark, sf01):
    lines, orders = read_table(spark, sf01, "order_lines"), read_table(spark, sf01, "store_orders")
    approx = approximate.approx_distinct_buyers_per_product(lines, orders)
    exact = (
        lines.join(orders, "order_id").groupBy("product_id").agg(F.count_distinct("customer_email").alias("exact"))
    )
    rows = approx.join(exact, "product_id", "full_outer").collect()
    assert rows and all(r.approx_buyers is not None and r.exact is not None for r in rows)
    for r in rows:
        assert abs(r.approx_buyers - r.exact) <= 0.05 * r.exact, r
        if r.exact == 1:
            assert r.approx_buyers == 1


def test_daily_active_customers_within_five_percent(spark, sf01):
    log = read_log(spark, sf01, "order_requests")
    approx = approximate.approx_daily_active_customers(log)
    exact = log.groupBy(F.to_date("ts").alias("day")).agg(F.count_distinct("customer_email").alias("exact"))
    for r in approx.join(exact, "day").collect():
        assert abs(r.approx_customers - r.exact) <= 0.05 * r.exact


def test_quantiles_within_one_percent_of_nearest_rank(spark, sf01):
    orders = read_table(spark, sf01, "store_orders")
    got = {r.month: r for r in approximate.approx_order_total_quantiles(orders).collect()}
    by_month = {}
    for r in orders.select(F.trunc(F.to_date("created_at"), "month").alias("m"), "total").collect():
        by_month.setdefault(r.m, []).append(r.total)
    assert set(got) == set(by_month)
    for month, totals in by_month.items():
        totals.sort()
        assert got[month].orders == len(totals)
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            exact = totals[math.ceil(q * len(totals)) - 1]
            assert abs(getattr(got[month], col) - exact) <= 0.01 * abs(exact), (month, q)


def test_top_products_meet_share_bounds(spark, sf01):
    lines = read_table(spark, sf01, "order_lines")
    got = approximate.approx_top_products(lines).collect()
    per = {r.product_id: r.q for r in lines.groupBy("product_id").agg(F.sum("quantity").alias("q")).collect()}
    total = sum(per.values())
    listed = {r.product_id for r in got}
    assert len(got) <= 20
    for pid, q in per.items():
        if q >= 0.02 * total:
            assert pid in listed
        if q < 0.005 * total:
            assert pid not in listed
    for r in got:
        assert abs(r.approx_quantity - per[r.product_id]) <= 0.001 * total
        assert abs(r.share - r.approx_quantity / total) < 1e-12
