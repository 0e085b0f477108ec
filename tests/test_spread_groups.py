"""Rows that need far more memory or time than their bytes suggest are dealt to all tasks, however small they are."""

import tempfile

import pytest

from storelytics.operators import search_index
from storelytics.plans import store_reports
from storelytics.sources.store import read_table


def deals_evenly(df):
    return "REPARTITION_BY_NUM" in df._jdf.queryExecution().executedPlan().toString()


def test_names_are_compared_in_all_tasks(spark, sf001, scratch):
    path = f"{tempfile.mkdtemp(dir=scratch)}/index"
    search_index.write_index(*(read_table(spark, sf001, name) for name in ("products", "product_categories", "categories")), path)
    assert deals_evenly(search_index.search(spark, path, spark.createDataFrame([("anvil",)], "term string")))


REPORTS = [
    store_reports.category_revenue,
    store_reports.daily_product_demand,
    store_reports.repeat_purchase_products,
]


@pytest.mark.parametrize("report", REPORTS, ids=lambda report: report.__name__)
def test_reports_group_in_all_tasks(spark, sf001, report):
    assert deals_evenly(report(spark, sf001))
