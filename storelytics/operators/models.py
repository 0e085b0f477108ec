"""Predictive reports: order completion and product demand.

Both learn only from columns known when an order is placed, with Spark's own
distributed algorithms, so training and scoring scale with the tables.
"""

from __future__ import annotations

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.sequences import in_chunks, running
from storelytics.functions.times import ntz_literal, whole_days_between
from storelytics.session import materialize

FEATURES = [
    "log_total", "items", "log_quantity", "products", "under_one_unit",
    "prior_orders", "prior_value", "created_hour",
]


def order_features(store_orders: DataFrame, order_lines: DataFrame) -> DataFrame:
    """Per order: basket size, value and the customer's earlier record.

    All of it is known when the order is placed. The state of an order's escrow
    is left out, because a delivery changes it and so gives the answer away. Of
    earlier orders only the number and the value count: the store doesn't say when
    they were delivered.
    """
    baskets = order_lines.groupBy("order_id").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("quantity").alias("quantity"),
        F.count_distinct("product_id").alias("products"),
    )
    keys, order = ["customer_email"], ["created_at", "order_id"]
    o = in_chunks(store_orders.select("order_id", "customer_email", "status", "total", "created_at"), keys, order)
    o = materialize(running(o, keys, order, {"prior_orders": F.lit(1).cast("long")}, F.sum))
    o = materialize(running(o, keys, order, {"prior_value": F.coalesce("total", F.lit(0.0)).cast("long")}, F.sum))
    o = o.fillna(0, ["prior_orders", "prior_value"]).join(baskets, "order_id", "left")
    return o.select(
        "order_id", "status", "created_at",
        F.log1p(F.greatest(F.col("total"), F.lit(0.0))).alias("log_total"),
        F.coalesce("items", F.lit(0)).cast("double").alias("items"),
        F.log1p(F.coalesce("quantity", F.lit(0))).alias("log_quantity"),
        F.coalesce("products", F.lit(0)).cast("double").alias("products"),
        (F.abs("total") < 1).cast("double").alias("under_one_unit"),
        F.col("prior_orders").cast("double").alias("prior_orders"),
        F.log1p(F.greatest(F.col("prior_value"), F.lit(0))).alias("prior_value"),
        F.hour("created_at").cast("double").alias("created_hour"),
        (F.col("status") == 2).cast("double").alias("label"),
    )


def order_completion_model(
    store_orders: DataFrame, order_lines: DataFrame, maturity_days: int = 14
) -> tuple[DataFrame, float]:
    """Train on settled orders, score open ones; return (scores, held-out AUC).

    Settled orders are those created at least ``maturity_days`` before the
    latest order. The last fifth of them is held out, so the model is judged on a
    later time than it learned from. Open orders (status 0 or 1) get ``p_delivered``.
    """
    feats = order_features(store_orders, order_lines).cache()
    latest = store_orders.agg(F.max("created_at")).first()[0]
    age = whole_days_between(F.col("created_at"), ntz_literal(latest))
    settled = feats.filter(age >= maturity_days)
    placed = F.unix_micros(F.col("created_at").cast("timestamp"))
    split = settled.agg(F.percentile_approx(placed, 0.8)).first()[0] or 0
    train, held_out = settled.filter(placed <= split), settled.filter(placed > split)
    assembler = VectorAssembler(inputCols=FEATURES, outputCol="raw")
    scaler = StandardScaler(inputCol="raw", outputCol="features", withMean=True, withStd=True).fit(
        assembler.transform(train)
    )
    model = LogisticRegression(featuresCol="features", labelCol="label", maxIter=50, regParam=0.01).fit(
        scaler.transform(assembler.transform(train))
    )

    def score(df: DataFrame) -> DataFrame:
        return model.transform(scaler.transform(assembler.transform(df)))

    evaluator = BinaryClassificationEvaluator(labelCol="label", rawPredictionCol="rawPrediction")
    auc = evaluator.evaluate(score(held_out)) if not held_out.isEmpty() else float("nan")
    open_orders = feats.filter(F.col("status").isin(0, 1))
    scored = materialize(
        score(open_orders).select("order_id", "status", vector_to_array("probability")[1].alias("p_delivered"))
    )
    feats.unpersist()
    return scored, auc


def daily_quantities(order_lines: DataFrame, store_orders: DataFrame, products: DataFrame) -> DataFrame:
    """Ordered quantity per existing product and order day."""
    return (
        order_lines.select("order_id", "product_id", "quantity")
        .join(store_orders.select("order_id", F.to_date("created_at").alias("day")), "order_id")
        .join(products.select("product_id"), "product_id")
        .groupBy("product_id", "day")
        .agg(F.sum("quantity").alias("quantity"))
    )


def product_demand_forecast(
    order_lines: DataFrame,
    store_orders: DataFrame,
    products: DataFrame,
    as_of=None,
    weeks: int = 4,
    horizon_days: int = 7,
) -> DataFrame:
    """Forecast each product's ordered quantity for the days after ``as_of``.

    Seasonal average: the forecast for a future day is the mean quantity on
    the same weekday over the last ``weeks`` weeks up to ``as_of`` (days
    without orders count as zero). Products ordered in that span are
    forecast; ``as_of`` defaults to the last order day.
    """
    daily = daily_quantities(order_lines, store_orders, products)
    if as_of is None:
        as_of = daily.agg(F.max("day")).first()[0]
    end = F.lit(as_of).cast("date")
    start = F.date_sub(end, 7 * weeks - 1)
    recent = daily.filter((F.col("day") >= start) & (F.col("day") <= end))
    by_weekday = recent.groupBy("product_id", F.dayofweek("day").alias("weekday")).agg(
        (F.sum("quantity") / F.lit(float(weeks))).alias("forecast_quantity")
    )
    future = (
        recent.select("product_id")
        .distinct()
        .select("product_id", F.explode(F.sequence(F.lit(1), F.lit(horizon_days))).alias("_ahead"))
        .select("product_id", F.date_add(end, F.col("_ahead")).alias("day"))
        .withColumn("weekday", F.dayofweek("day"))
    )
    return future.join(by_weekday, ["product_id", "weekday"], "left").select(
        "product_id", "day", F.coalesce("forecast_quantity", F.lit(0.0)).alias("forecast_quantity")
    )
