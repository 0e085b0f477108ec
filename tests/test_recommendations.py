"""Recommendations: complete, new to each customer, and about as good as the most popular products or better."""

import datetime as dt

import pytest
from storelytics.plans import model_jobs
from storelytics.sources.store import read_store, table_path


def test_suggestions_are_new_ranked_and_hold_up(spark, sf01):
    path = model_jobs.run_recommendations(spark, sf01)
    suggested = spark.read.parquet(table_path(path, "suggested"))
    store = read_store(spark, sf01)
    bought = store.order_lines.join(store.store_orders, "order_id").select("customer_email", "product_id").distinct()
    assert suggested.join(bought, ["customer_email", "product_id"]).count() == 0
    assert suggested.join(store.products, "product_id").count() == 10 * bought.select("customer_email").distinct().count()
    by_customer = {}
    for row in suggested.orderBy("customer_email", "rank").collect():
        by_customer.setdefault(row.customer_email, []).append(row)
    for rows in by_customer.values():
        assert [row["rank"] for row in rows] == list(range(1, 11))
        assert len({row.product_id for row in rows}) == 10
        order = [(-row.score, row.product_id) for row in rows]
        assert order == sorted(order)
    held_out = spark.read.parquet(table_path(path, "held_out")).first()
    assert held_out.hits >= 0.9 * held_out.popular_hits > 0


@pytest.fixture(scope="module")
def tables(spark):
    # Made up: customers of even number buy the first products, the others the last ones, in the same order.
    start = dt.datetime(2026, 1, 1)
    orders, lines = [], []
    for customer in range(40):
        for nth in range(12):
            order = customer * 100 + nth
            orders.append((order, 1.0, 0, start + dt.timedelta(days=nth * 10, hours=customer), f"c{customer}", "e"))
            lines.append((order, order, (nth + customer // 2) % 30 + 30 * (customer % 2), 1))
    return (
        spark.createDataFrame(orders, "order_id long, total double, status int, created_at timestamp_ntz, customer_email string, escrow_id string"),
        spark.createDataFrame(lines, "item_id long, order_id long, product_id long, quantity long"),
        spark.createDataFrame([(i, f"p{i}", 1.0) for i in range(60)], "product_id long, name string, price double"),
    )
