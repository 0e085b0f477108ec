from storelytics.plans.sales_reports import category_statistics_report, product_statistics_report
from storelytics.plans.sql import reference_sql
from tests.compare import assert_matches_sql


def test_product_statistics_matches_sql(spark, sf01):
    assert_matches_sql(product_statistics_report(spark, sf01), reference_sql("product_statistics"), sf01)


def test_category_statistics_matches_sql(spark, sf01):
    assert_matches_sql(category_statistics_report(spark, sf01), reference_sql("category_statistics"), sf01)


def test_reports_round_trip_json(spark, sf001):
    df = product_statistics_report(spark, sf001, fmt="json")
    assert_matches_sql(df, reference_sql("product_statistics"), sf001)
