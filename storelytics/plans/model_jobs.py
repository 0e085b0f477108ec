"""Model jobs: order completion scores, product demand forecasts and recommendations."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from storelytics.operators import models
from storelytics.operators.recommendations import recommend
from storelytics.session import new_run_dir
from storelytics.sources.store import read_store, read_table, table_path, write_tables


def order_completion_model(spark: SparkSession, root: str) -> DataFrame:
    """Probability that each open order (status 0 or 1) is delivered."""
    scores, _ = models.order_completion_model(
        read_table(spark, root, "store_orders"), read_table(spark, root, "order_lines")
    )
    return scores


def product_demand_forecast(spark: SparkSession, root: str) -> DataFrame:
    """Next week's ordered quantity per product and day."""
    return models.product_demand_forecast(
        read_table(spark, root, "order_lines"), read_table(spark, root, "store_orders"), read_table(spark, root, "products")
    )


def run_recommendations(spark: SparkSession, root: str, out: str | None = None) -> str:
    """Write each customer's suggested products, and how suggestions did in the last 28 days."""
    store = read_store(spark, root)
    found = recommend(store.store_orders, store.order_lines, store.products)
    held_out = spark.createDataFrame([(found.hits, found.popular_hits)], "hits long, popular_hits long")
    return write_tables({"suggested": found.suggested, "held_out": held_out}, out or new_run_dir(spark, "recommendations"))


def customer_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Ten products per customer, likeliest first, that they have never ordered."""
    return spark.read.parquet(table_path(run_recommendations(spark, root), "suggested"))
