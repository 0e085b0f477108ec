"""Declared schemas of the store snapshot and the request logs.

Tables are read with these schemas, never inferred, so a job fails early on a
column whose type drifted instead of computing with a wrong type.
"""

from __future__ import annotations

from pyspark.sql import types as T

L, S, I, D, B = T.LongType(), T.StringType(), T.IntegerType(), T.DoubleType(), T.BooleanType()
TS = T.TimestampNTZType()


def _struct(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


# Store snapshot.
CATEGORIES = _struct(("category_id", L), ("name", S))
PRODUCTS = _struct(("product_id", L), ("name", S), ("price", D))
PRODUCT_CATEGORIES = _struct(("link_id", L), ("product_id", L), ("category_id", L))
STORE_ORDERS = _struct(
    ("order_id", L), ("total", D), ("status", I), ("created_at", TS),
    ("customer_email", S), ("escrow_id", S),
)
ORDER_LINES = _struct(("item_id", L), ("order_id", L), ("product_id", L), ("quantity", L))
ESCROWS = _struct(
    ("escrow_id", S), ("owner_address", S), ("customer_address", S),
    ("courier_address", S), ("held", L),
)
USERS = _struct(
    ("user_id", L), ("email", S), ("credential", S), ("forename", S), ("surname", S), ("role", I),
)

# Raw request logs.
ORDER_REQUESTS = _struct(("request_id", L), ("ts", TS), ("customer_email", S), ("body", S))
ORDER_EVENTS = _struct(
    ("request_id", L), ("ts", TS), ("kind", S), ("order_ref", S), ("address", S),
    ("balance", L), ("has_keys", B), ("has_passphrase", B), ("credentials_ok", B),
)
# Lifecycle requests as sent: a JSON body holds the order id and the address.
LIFECYCLE_REQUESTS = _struct(
    ("request_id", L), ("ts", TS), ("kind", S), ("body", S), ("balance", L),
    ("has_keys", B), ("has_passphrase", B), ("credentials_ok", B),
)
CATALOG_LINES = _struct(
    ("file", S), ("line_no", L), ("line", S), ("uploaded_at", TS), ("uploaded_by", S),
)
ACCOUNT_REQUESTS = _struct(
    ("request_id", L), ("ts", TS), ("kind", S), ("email", S), ("password", S),
    ("forename", S), ("surname", S),
)
ACCESS_LOG = _struct(
    ("request_id", L), ("ts", TS), ("endpoint", S), ("identity", S), ("roles", T.ArrayType(S)),
)

# Shared warehouse tables used by the stand-in store.
PART = _struct(
    ("p_partkey", L), ("p_name", S), ("p_brand", S), ("p_type", S), ("p_size", I), ("p_retailprice", D),
)
ORDERS = _struct(
    ("o_orderkey", L), ("o_custkey", L), ("o_orderstatus", S), ("o_totalprice", D),
    ("o_orderdate", TS), ("o_orderpriority", S),
)
LINEITEM = _struct(
    ("l_orderkey", L), ("l_partkey", L), ("l_suppkey", L), ("l_linenumber", I), ("l_quantity", D),
    ("l_extendedprice", D), ("l_discount", D), ("l_tax", D), ("l_returnflag", S),
    ("l_linestatus", S), ("l_shipdate", TS),
)

TABLES: dict[str, T.StructType] = {
    "categories": CATEGORIES,
    "products": PRODUCTS,
    "product_categories": PRODUCT_CATEGORIES,
    "store_orders": STORE_ORDERS,
    "order_lines": ORDER_LINES,
    "escrows": ESCROWS,
    "users": USERS,
    "order_requests": ORDER_REQUESTS,
    "order_events": ORDER_EVENTS,
    "lifecycle_requests": LIFECYCLE_REQUESTS,
    "catalog_lines": CATALOG_LINES,
    "account_requests": ACCOUNT_REQUESTS,
    "access_log": ACCESS_LOG,
    "part": PART,
    "orders": ORDERS,
    "lineitem": LINEITEM,
}

SNAPSHOT_TABLES = (
    "categories", "products", "product_categories", "store_orders", "order_lines", "escrows", "users",
)
REQUEST_LOGS = ("order_requests", "order_events", "account_requests", "access_log")

# Status and role codes.
STATUS_CREATED, STATUS_PICKED_UP, STATUS_DELIVERED = 0, 1, 2
ROLE_OWNER, ROLE_CUSTOMER, ROLE_COURIER = 0, 1, 2
