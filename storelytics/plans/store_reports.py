"""Report jobs over the store snapshot and the request logs.

Each job takes the session and the folder holding the tables, declares the
scans with their schemas and returns the report as a lazy DataFrame.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from storelytics.operators import (
    accounts,
    approximate,
    baskets,
    catalog,
    customer_reports,
    order_reports,
    product_reports,
    request_logs,
)
from storelytics.schema import REQUEST_LOGS
from storelytics.session import new_run_dir
from storelytics.sources.requests import read_log
from storelytics.sources.store import read_table


def _t(spark: SparkSession, root: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, root, n) for n in names]


# Orders and escrows.
def delivery_queue(spark: SparkSession, root: str) -> DataFrame:
    """Orders in status 0, funded or not, in order id order."""
    (orders,) = _t(spark, root, "store_orders")
    return order_reports.delivery_queue(orders)


def daily_order_status(spark: SparkSession, root: str) -> DataFrame:
    """Orders and order value per creation day and current status."""
    (orders,) = _t(spark, root, "store_orders")
    return order_reports.daily_order_status(orders)


def order_value_histogram(spark: SparkSession, root: str) -> DataFrame:
    """Orders and order value per fixed value band and status."""
    (orders,) = _t(spark, root, "store_orders")
    return order_reports.order_value_histogram(orders)


def order_stage_funnel(spark: SparkSession, root: str) -> DataFrame:
    """Orders and value at each lifecycle stage of the snapshot."""
    return order_reports.order_stage_funnel(*_t(spark, root, "store_orders", "escrows"))


def stranded_orders(spark: SparkSession, root: str) -> DataFrame:
    """Orders whose money cannot move: under one unit, or paid after delivery."""
    return order_reports.stranded_orders(*_t(spark, root, "store_orders", "escrows"))


def pending_payouts(spark: SparkSession, root: str) -> DataFrame:
    """What picked-up, funded orders will release to owner and courier."""
    return order_reports.pending_payouts(*_t(spark, root, "store_orders", "escrows"))


def escrow_holdings(spark: SparkSession, root: str) -> DataFrame:
    """Escrows, funded escrows and held money per owner address and order status."""
    orders, escrows = _t(spark, root, "store_orders", "escrows")
    return order_reports.escrow_holdings(escrows, orders)


def escrow_reconciliation(spark: SparkSession, root: str) -> DataFrame:
    """Orders and escrows whose state breaks the lifecycle's invariants."""
    return order_reports.escrow_reconciliation(*_t(spark, root, "store_orders", "escrows"))


def shared_payment_addresses(spark: SparkSession, root: str) -> DataFrame:
    """Payment addresses bound to orders of two or more customer emails."""
    return order_reports.shared_payment_addresses(*_t(spark, root, "store_orders", "escrows"))


def unpaid_order_aging(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Age buckets of created orders whose escrow was never funded."""
    orders, escrows = _t(spark, root, "store_orders", "escrows")
    as_of = as_of if as_of is not None else customer_reports.latest_order_time(orders)
    return order_reports.unpaid_order_aging(orders, escrows, as_of)


# Products and categories.
def unsold_products(spark: SparkSession, root: str) -> DataFrame:
    """Products that appear on no order line."""
    return product_reports.unsold_products(*_t(spark, root, "products", "order_lines"))


def category_price_stats(spark: SparkSession, root: str) -> DataFrame:
    """Count and price spread of each category's products."""
    return product_reports.category_price_stats(*_t(spark, root, "categories", "product_categories", "products"))


def category_revenue(spark: SparkSession, root: str) -> DataFrame:
    """Delivered revenue and delivered orders per category, every category included."""
    return product_reports.category_revenue(
        *_t(spark, root, "categories", "product_categories", "products", "order_lines", "store_orders")
    )


def top_products_by_revenue(spark: SparkSession, root: str) -> DataFrame:
    """The ten products with the highest delivered revenue at current prices."""
    return product_reports.top_products_by_revenue(*_t(spark, root, "products", "order_lines", "store_orders"))


def daily_product_demand(spark: SparkSession, root: str) -> DataFrame:
    """Ordered and delivered quantity and orders per product and order day."""
    return product_reports.daily_product_demand(*_t(spark, root, "order_lines", "store_orders"))


def repeat_purchase_products(spark: SparkSession, root: str) -> DataFrame:
    """Buyers and repeat buyers per product."""
    return product_reports.repeat_purchase_products(*_t(spark, root, "order_lines", "store_orders"))


def basket_pairs(spark: SparkSession, root: str) -> DataFrame:
    """The hundred product pairs held together by the most orders."""
    (lines,) = _t(spark, root, "order_lines")
    return baskets.basket_pairs(lines)


def order_line_facts(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """The wide line export, written partitioned by order day and read back."""
    facts = product_reports.order_line_facts(
        *_t(spark, root, "order_lines", "store_orders", "products", "product_categories", "categories", "escrows")
    )
    path = out or new_run_dir(spark, "order_line_facts")
    # Range partitioning on (day, line) gives each task a contiguous span of
    # days, so it writes a few day folders instead of one file for every day.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    dated = facts.withColumn("order_day", F.to_date("created_at"))
    dated.repartitionByRange(n, "order_day", "item_id").write.partitionBy("order_day").parquet(path)
    return spark.read.parquet(path).select(*facts.columns)


def product_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Every product with its price and all its categories, also those without one."""
    return catalog.product_catalog(*_t(spark, root, "products", "product_categories", "categories"))


def catalog_search(spark: SparkSession, root: str, name: str = "", category: str = "") -> DataFrame:
    """Products matching both search terms, each with all its categories."""
    return catalog.search_products(*_t(spark, root, "products", "product_categories", "categories"), name, category)


def catalog_search_categories(spark: SparkSession, root: str, name: str = "", category: str = "") -> DataFrame:
    """The distinct category names of the products a search matches."""
    return catalog.search_categories(catalog_search(spark, root, name, category))


def customer_order_history(spark: SparkSession, root: str, email: str | None = None) -> DataFrame:
    """Every order (or one customer's) with its items, status label and time."""
    return catalog.customer_order_history(
        *_t(spark, root, "store_orders", "order_lines", "products", "product_categories", "categories"), email
    )


# Customers and accounts.
def customer_spend_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per ordering customer: counts, values, first and last order, account present."""
    return customer_reports.customer_spend_summary(*_t(spark, root, "store_orders", "users"))


def customer_order_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Mean and longest gap in days between consecutive orders of repeat customers."""
    (orders,) = _t(spark, root, "store_orders")
    return customer_reports.customer_order_gaps(orders)


def customer_cohort_retention(spark: SparkSession, root: str) -> DataFrame:
    """Monthly first-order cohorts and the share ordering in each later month."""
    (orders,) = _t(spark, root, "store_orders")
    return customer_reports.customer_cohort_retention(orders)


def inactive_customers(spark: SparkSession, root: str, as_of=None) -> DataFrame:
    """Customers with no order in the 90 days up to ``as_of``."""
    return customer_reports.inactive_customers(*_t(spark, root, "users", "store_orders"), as_of)


def user_directory(spark: SparkSession, root: str) -> DataFrame:
    """Every account with its role label; no credentials."""
    (users,) = _t(spark, root, "users")
    return accounts.user_directory(users)


def email_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Accounts whose emails are equal ignoring case."""
    (users,) = _t(spark, root, "users")
    return accounts.email_collisions(users)


def product_name_collisions(spark: SparkSession, root: str) -> DataFrame:
    """Products whose names clash ignoring case, accents and outer white space."""
    (products,) = _t(spark, root, "products")
    return accounts.product_name_collisions(products)


# Request logs.
def _logs(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    return {name: read_log(spark, root, name) for name in REQUEST_LOGS}


def duplicate_deliveries(spark: SparkSession, root: str) -> DataFrame:
    """Request ids delivered more than once per log, and whether the copies agree."""
    return request_logs.duplicate_deliveries(_logs(spark, root))


def hourly_request_volume(spark: SparkSession, root: str) -> DataFrame:
    """Distinct requests per log, hour of client time and kind."""
    return request_logs.hourly_request_volume(_logs(spark, root))


# Approximate aggregates.
def approx_distinct_buyers_per_product(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct buyers per product (within 5%)."""
    return approximate.approx_distinct_buyers_per_product(*_t(spark, root, "order_lines", "store_orders"))


def approx_order_total_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 order totals per creation month."""
    (orders,) = _t(spark, root, "store_orders")
    return approximate.approx_order_total_quantiles(orders)


def approx_top_products(spark: SparkSession, root: str) -> DataFrame:
    """Products holding a large share of all ordered quantity."""
    (lines,) = _t(spark, root, "order_lines")
    return approximate.approx_top_products(lines)


def approx_daily_active_customers(spark: SparkSession, root: str) -> DataFrame:
    """Estimated distinct customers sending order requests per day."""
    return approximate.approx_daily_active_customers(read_log(spark, root, "order_requests"))
