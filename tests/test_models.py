"""Models are judged on held-out data."""

import datetime as dt

from pyspark.sql import functions as F

from storelytics.operators import models
from storelytics.sources.store import read_table


def test_completion_scores_match_how_many_comparable_orders_were_delivered(spark, sf01):
    scores, auc = models.order_completion_model(
        read_table(spark, sf01, "store_orders"), read_table(spark, sf01, "order_lines")
    )
    assert auc > 0.5
    rows = scores.collect()
    assert rows and all(0.0 <= r.p_delivered <= 1.0 and r.status in (0, 1) for r in rows)
    open_orders = read_table(spark, sf01, "store_orders").filter(F.col("status").isin(0, 1)).count()
    assert len(rows) == open_orders
    # Orders under one unit are never delivered; of the others that are old enough, most are.
    orders = read_table(spark, sf01, "store_orders")
    past = orders.filter((F.col("created_at") < "2026-06-01") & (F.col("total") >= 1))
    delivered = past.agg(F.avg((F.col("status") == 2).cast("double"))).first()[0]
    payable = scores.join(orders.filter("total >= 1").select("order_id"), "order_id")
    assert abs(payable.agg(F.avg("p_delivered")).first()[0] - delivered) < 0.1


def test_completion_features_do_not_change_with_the_delivery(spark, sf01):
    orders, lines = read_table(spark, sf01, "store_orders"), read_table(spark, sf01, "order_lines")
    one = orders.filter("status = 2").orderBy("order_id").first().order_id
    undone = orders.withColumn("status", F.when(F.col("order_id") == one, 0).otherwise(F.col("status")).cast("int"))
    features = [models.order_features(t, lines).filter(f"order_id = {one}").select(models.FEATURES).first() for t in (orders, undone)]
    assert features[0] == features[1]


def test_forecast_beats_zero_on_the_held_out_week(spark, sf01):
    lines, orders, products = (read_table(spark, sf01, n) for n in ("order_lines", "store_orders", "products"))
    daily = models.daily_quantities(lines, orders, products)
    last = daily.agg(F.max("day")).first()[0]
    cut = last - dt.timedelta(days=7)
    forecast = models.product_demand_forecast(lines, orders, products, as_of=cut)
    actual = daily.filter((F.col("day") > F.lit(cut)) & (F.col("day") <= F.lit(last)))
    joined = forecast.join(actual, ["product_id", "day"], "full_outer").fillna(0.0, ["forecast_quantity"]).fillna(
        0, ["quantity"]
    )
    err = joined.agg(
        F.avg(F.abs(F.col("forecast_quantity") - F.col("quantity"))).alias("mae"),
        F.avg(F.abs(F.col("quantity"))).alias("zero_mae"),
    ).first()
    assert err.mae < err.zero_mae
    assert forecast.filter(F.col("forecast_quantity") < 0).count() == 0
