"""Each snapshot report equals its reference SQL, on regular and odd tables."""

import os

import pytest

from storelytics.plans import store_reports as r
from storelytics.plans.sql import reference_sql
from tests.compare import assert_matches_sql

JOBS = {
    "delivery_queue": r.delivery_queue,
    "daily_order_status": r.daily_order_status,
    "order_value_histogram": r.order_value_histogram,
    "order_stage_funnel": r.order_stage_funnel,
    "stranded_orders": r.stranded_orders,
    "pending_payouts": r.pending_payouts,
    "escrow_holdings": r.escrow_holdings,
    "escrow_reconciliation": r.escrow_reconciliation,
    "shared_payment_addresses": r.shared_payment_addresses,
    "unpaid_order_aging": r.unpaid_order_aging,
    "unsold_products": r.unsold_products,
    "category_price_stats": r.category_price_stats,
    "category_revenue": r.category_revenue,
    "top_products_by_revenue": r.top_products_by_revenue,
    "daily_product_demand": r.daily_product_demand,
    "repeat_purchase_products": r.repeat_purchase_products,
    "basket_pairs": r.basket_pairs,
    "order_line_facts": r.order_line_facts,
    "catalog_search": r.catalog_search,
    "catalog_search_categories": r.catalog_search_categories,
    "customer_order_history": r.customer_order_history,
    "customer_spend_summary": r.customer_spend_summary,
    "customer_order_gaps": r.customer_order_gaps,
    "customer_cohort_retention": r.customer_cohort_retention,
    "inactive_customers": r.inactive_customers,
    "user_directory": r.user_directory,
    "email_collisions": r.email_collisions,
    "duplicate_deliveries": r.duplicate_deliveries,
    "hourly_request_volume": r.hourly_request_volume,
}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_report_matches_sql(spark, name, scale):
    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    assert_matches_sql(JOBS[name](spark, root), reference_sql(name), root)


def _name_key(name):
    import unicodedata

    decomposed = unicodedata.normalize("NFD", name.strip())
    return "".join(c for c in decomposed if not unicodedata.combining(c)).lower()


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_product_name_collisions_match_model(spark, scale):
    import pyarrow.parquet as pq

    from tests.compare import assert_same_rows, rows_of, spark_rows

    root = os.path.join(os.environ["TEST_DATA_DIR"], scale)
    products = pq.read_table(os.path.join(root, "products.parquet")).to_pylist()
    groups = {}
    for p in products:
        groups.setdefault(_name_key(p["name"]), []).append(p)
    expected = [
        (p["product_id"], p["name"], k, len(ps)) for k, ps in groups.items() if len(ps) >= 2 for p in ps
    ]
    got = r.product_name_collisions(spark, root)
    assert_same_rows(spark_rows(got, ["product_id", "name", "name_key", "group_size"]), rows_of(expected))


def test_name_key_ignores_case_accents_and_outer_space(spark):
    from storelytics.functions.text import name_key

    # Made-up product names.
    df = spark.createDataFrame([("  Café Crème ",), ("CAFE CREME",), ("café crème",)], "name string")
    keys = {row.k for row in df.select(name_key("name").alias("k")).collect()}
    assert keys == {"cafe creme"}
