"""Physical plans: filters reach the scans, only used columns are read,
aggregates are partial before their shuffles, and the replay gathers nothing
per order."""

import contextlib
import io

from storelytics.operators.lifecycle import replay_thresholds
from storelytics.operators.statistics import category_quantities, product_statistics
from storelytics.plans import store_reports
from storelytics.sources.store import read_store


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_filters_and_columns_reach_the_scan(spark, sf01):
    text = plan_text(store_reports.delivery_queue(spark, sf01))
    assert "PushedFilters: [IsNotNull(status), EqualTo(status,0)]" in text
    assert "ReadSchema: struct<order_id:bigint,status:int,customer_email:string>" in text


def test_statistics_aggregate_partially_before_shuffles(spark, sf01):
    store = read_store(spark, sf01)
    products = plan_text(product_statistics(store.products, store.order_lines, store.store_orders))
    categories = plan_text(
        category_quantities(store.categories, store.product_categories, store.order_lines, store.store_orders)
    )
    for text in (products, categories):
        assert "partial_sum" in text
        assert "collect_list" not in text
        assert "ReadSchema: struct<order_id:bigint,product_id:bigint,quantity:bigint>" in text
    assert "EqualTo(status,2)" in categories


def test_replay_thresholds_gather_no_lists(spark, sf01):
    from pyspark.sql import functions as F

    from storelytics.operators.lifecycle import _static_flags, order_start_state, parse_order_ref
    from storelytics.sources.requests import distinct_requests, read_log

    store = read_store(spark, sf01)
    parsed = parse_order_ref(distinct_requests(read_log(spark, sf01, "order_events")))
    candidates = _static_flags(
        parsed.filter(F.col("order_id").isNotNull()).join(order_start_state(store.store_orders, store.escrows), "order_id")
    )
    text = plan_text(replay_thresholds(candidates))
    assert "collect_list" not in text and "collect_set" not in text
    assert "partial_min" in text


def test_order_bodies_are_parsed_once_per_use(spark, sf01):
    from storelytics.operators.order_intake import judge_order_requests
    from storelytics.sources.requests import read_log

    plan = judge_order_requests(read_log(spark, sf01, "order_requests"), read_store(spark, sf01).products)
    # Two columns of the request share one, and the list of items has its own.
    assert plan._jdf.queryExecution().optimizedPlan().toString().count("parseJson") <= 3


def test_only_a_list_of_items_counts_as_requests(spark):
    from storelytics.operators.order_intake import parse_order_bodies

    # Made-up bodies.
    lists = ['{"requests": []}', '{"requests": [null, 1, "a", {"id": 1}, [2]]}']
    others = ['{"requests": null}', '{"requests": {"a": 1}}', '{"requests": "[1]"}', '{"requests": 5}', "[]", "{}", "no JSON", "", None]
    parsed = parse_order_bodies(spark.createDataFrame([(b,) for b in lists + others], "body string"))
    assert {row.body for row in parsed.where("requests_ok").collect()} == set(lists)
    assert parsed.where("requests_ok is null or requests_ok <> (items is not null)").isEmpty()
