"""Order intake: validate and price order requests, then place them.

A body is ``{"requests": [{"id": long, "quantity": long}, ...], "address":
"0x.."}`` as untrusted JSON text. It is parsed into a VARIANT so absent, null
and mistyped fields stay apart. Items are checked one after another; the
first failing item (and its first failing rule) rejects the request, then the
address is checked. Accepted totals are price x quantity summed left to right
in item order, as doubles from 0.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from storelytics.functions import json as J
from storelytics.functions.addresses import is_address
from storelytics.functions.ids import max_id, with_sequential_ids
from storelytics.functions.money import left_to_right_sum
from storelytics.functions.rules import first_failure
from storelytics.session import materialize

LINES_TYPE = "array<struct<pos:int,product_id:bigint,quantity:bigint>>"
REQUESTS_MISSING = "Field requests is missing."
ADDRESS_MISSING = "Field address is missing."
INVALID_ADDRESS = "Invalid address."


def _item_id_ok(v: Column) -> Column:
    """A JSON integer above zero (huge integers included: they match no product)."""
    big = F.try_variant_get(v, "$", "decimal(38,0)")
    return J.is_integer(v) & F.coalesce(big > 0, F.lit(False))


def parse_order_bodies(requests: DataFrame) -> DataFrame:
    """Add ``items`` (array of VARIANT or null), ``requests_ok`` and ``address``."""
    v = J.parse(F.col("body"))
    items = F.try_variant_get(v, "$.requests", "array<variant>")  # null for anything but an array
    return requests.select(
        "*",
        items.alias("items"),
        items.isNotNull().alias("requests_ok"),
        F.try_variant_get(v, "$.address", "string").alias("address"),
    )


def judge_items(parsed: DataFrame, products: DataFrame) -> DataFrame:
    """Per request with an item list: the first failing item's message, the
    item count and the left-to-right total of the items."""
    # The outer form: Spark puts filters on the list before the inner one, and each parses the body again.
    items = parsed.select("request_id", F.posexplode_outer("items").alias("pos", "item")).where("pos is not null")
    id_v, qty_v = J.field(F.col("item"), "$.id"), J.field(F.col("item"), "$.quantity")
    items = items.select(
        "request_id", "pos",
        id_v.isNull().alias("no_id"), qty_v.isNull().alias("no_qty"),
        _item_id_ok(id_v).alias("id_ok"),
        (J.is_integer(qty_v) & F.coalesce(J.as_long(qty_v) > 0, F.lit(False))).alias("qty_ok"),
        J.as_long(id_v).alias("product_id"),
        J.as_long(qty_v).alias("quantity"),
    )
    priced = items.join(
        products.select("product_id", "price", F.lit(True).alias("_known")), "product_id", "left"
    )
    i = F.col("pos")
    error = first_failure([
        (F.col("no_id"), F.format_string("Product id is missing for request number %d.", i)),
        (F.col("no_qty"), F.format_string("Product quantity is missing for request number %d.", i)),
        (~F.col("id_ok"), F.format_string("Invalid product id for request number %d.", i)),
        (~F.col("qty_ok"), F.format_string("Invalid product quantity for request number %d.", i)),
        (F.col("_known").isNull(), F.format_string("Invalid product for request number %d.", i)),
    ])
    judged = priced.withColumn("item_error", error)
    return judged.groupBy("request_id").agg(
        F.min_by(F.col("item_error"), F.when(F.col("item_error").isNotNull(), F.col("pos"))).alias("item_error"),
        F.count(F.lit(1)).alias("item_count"),
        left_to_right_sum(
            F.transform(
                F.array_sort(F.collect_list(F.struct("pos", (F.col("price") * F.col("quantity")).alias("amount")))),
                lambda s: s["amount"],
            )
        ).alias("total"),
        F.collect_list(F.struct("pos", "product_id", "quantity")).alias("lines"),
    )


def judge_order_requests(requests: DataFrame, products: DataFrame) -> DataFrame:
    """One verdict per request: error, total and item count (null when refused),
    plus the accepted request's lines and address."""
    parsed = parse_order_bodies(requests)
    items = judge_items(parsed, products)
    joined = parsed.join(items, "request_id", "left")
    address = F.col("address")
    error = first_failure([
        (~F.col("requests_ok"), REQUESTS_MISSING),
        (F.col("item_error").isNotNull(), F.col("item_error")),
        (address.isNull() | (address == ""), ADDRESS_MISSING),
        (~F.coalesce(is_address(address), F.lit(False)), INVALID_ADDRESS),
    ])
    judged = joined.withColumn("error", error)
    ok = F.col("error").isNull()
    return judged.select(
        "request_id", "ts", "customer_email", "error",
        F.when(ok, F.coalesce(F.col("total"), F.lit(0.0))).alias("total"),
        F.when(ok, F.coalesce(F.col("item_count"), F.lit(0))).cast("int").alias("item_count"),
        F.when(ok, F.coalesce(F.col("lines"), F.array().cast(LINES_TYPE))).alias("lines"),
        F.when(ok, F.lower(address)).alias("customer_address"),
    )


@dataclass(frozen=True)
class IntakeResult:
    verdicts: DataFrame
    new_orders: DataFrame
    new_lines: DataFrame
    new_escrows: DataFrame


def escrow_id_for(order_id: Column) -> Column:
    """A contract address derived from the order id."""
    return F.concat(F.lit("0x"), F.lpad(F.lower(F.hex(order_id)), 40, "0"))


def place_orders(
    verdicts: DataFrame,
    owner_address: str,
    order_id_start: int,
    item_id_start: int,
) -> IntakeResult:
    """New orders (status 0), their lines and unfunded escrows for accepted requests.

    Order ids follow request-id order after ``order_id_start``; line ids follow
    (request id, item position) after ``item_id_start``. Repeated products stay
    separate lines.
    """
    accepted = verdicts.filter(F.col("error").isNull())
    orders = with_sequential_ids(
        accepted.select("request_id", "ts", "customer_email", "total", "customer_address", "lines"),
        ["request_id"], "order_id", order_id_start,
    )
    new_orders = orders.select(
        "order_id", "total", F.lit(0).cast("int").alias("status"), F.col("ts").alias("created_at"),
        "customer_email", escrow_id_for(F.col("order_id")).alias("escrow_id"),
    )
    lines = orders.select("request_id", "order_id", F.explode("lines").alias("l")).select(
        "request_id", "order_id", F.col("l.pos").alias("pos"), F.col("l.product_id").alias("product_id"),
        F.col("l.quantity").alias("quantity"),
    )
    new_lines = with_sequential_ids(lines, ["request_id", "pos"], "item_id", item_id_start).select(
        "item_id", "order_id", "product_id", "quantity"
    )
    new_escrows = orders.select(
        escrow_id_for(F.col("order_id")).alias("escrow_id"),
        F.lit(owner_address).alias("owner_address"),
        "customer_address",
        F.lit(None).cast("string").alias("courier_address"),
        F.lit(0).cast("long").alias("held"),
    )
    return IntakeResult(verdicts, new_orders, new_lines, new_escrows)


def current_owner_address(store_orders: DataFrame, escrows: DataFrame) -> str | None:
    """The owner address of the most recently created order's escrow. Orders without an escrow don't count."""
    age = F.struct("created_at", "order_id")
    newest = store_orders.where("escrow_id is not null").agg(F.max_by("escrow_id", age)).first()[0]
    found = escrows.where(F.col("escrow_id") == newest).select("owner_address").take(1)
    if found or newest is None:
        return found[0][0] if found else None
    # The newest order's escrow is missing, so look for the newest one that has its escrow.
    row = (
        store_orders.select("escrow_id", "created_at", "order_id")
        .join(escrows.select("escrow_id", "owner_address"), "escrow_id")
        .agg(F.max_by("owner_address", age))
        .first()
    )
    return row[0] if row else None


def take_orders(
    requests: DataFrame, products: DataFrame, store_orders: DataFrame, order_lines: DataFrame, escrows: DataFrame,
    owner_address: str | None = None,
) -> IntakeResult:
    """Judge, price and place order requests (one row per request id).

    New escrows belong to ``owner_address``, or else to the owner of the newest order.
    """
    verdicts = materialize(judge_order_requests(requests, products))
    return place_orders(
        verdicts,
        owner_address or current_owner_address(store_orders, escrows),
        max_id(store_orders, "order_id"),
        max_id(order_lines, "item_id"),
    )
