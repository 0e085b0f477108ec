"""Properties that hold whatever the data or the partitioning."""

from pyspark.sql import functions as F

from storelytics.functions.ids import with_sequential_ids
from storelytics.operators.statistics import product_statistics
from storelytics.sources.store import read_table
from tests.compare import spark_rows


def test_sequential_ids_do_not_depend_on_partitioning(spark, sf01):
    lines = read_table(spark, sf01, "order_lines").select("item_id", "order_id")
    results = []
    for parts in (1, 3, 13):
        numbered = with_sequential_ids(lines, ["order_id", "item_id"], "seq", 100, partitions=parts)
        results.append(spark_rows(numbered, ["item_id", "seq"]))
    assert results[0] == results[1] == results[2]
    seqs = sorted(r[1] for r in results[0])
    assert seqs == list(range(101, 101 + len(seqs)))


def test_sold_plus_waiting_is_the_ordered_quantity(spark, sf01):
    products, lines, orders = (read_table(spark, sf01, n) for n in ("products", "order_lines", "store_orders"))
    stats = product_statistics(products, lines, orders)
    ordered = (
        lines.join(orders.select("order_id"), "order_id")
        .join(products.select("product_id", "name"), "product_id")
        .groupBy("name")
        .agg(F.sum("quantity").alias("q"))
    )
    bad = stats.join(ordered, "name", "full_outer").filter(
        F.col("q").isNull() | F.col("sold").isNull() | (F.col("sold") + F.col("waiting") != F.col("q"))
    )
    assert bad.count() == 0


def test_time_reports_ignore_the_session_time_zone(spark, sf01):
    from storelytics.plans import store_reports
    from storelytics.plans.sql import reference_sql
    from tests.compare import assert_matches_sql

    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/New_York")
        for name in ("customer_order_history", "hourly_request_volume", "daily_order_status", "customer_order_gaps"):
            assert_matches_sql(getattr(store_reports, name)(spark, sf01), reference_sql(name), sf01)
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
