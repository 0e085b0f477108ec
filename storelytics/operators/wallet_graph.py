"""Customers linked through shared payment addresses.

The graph is bipartite: customer emails on one side, lower-cased escrow
customer addresses on the other. Tying each email to the smallest email of each
of its addresses keeps the same components with one edge per pair, so an address
shared by a huge number of orders never gathers them in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from storelytics.functions.graph import connected_components


def customer_address_edges(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Distinct (email, address) pairs of orders that have an escrow."""
    return (
        store_orders.select("customer_email", "escrow_id")
        .join(escrows.select("escrow_id", F.lower("customer_address").alias("address")), "escrow_id")
        .select(F.col("customer_email").alias("email"), "address")
        .distinct()
    )


def connected_emails(edges: DataFrame) -> DataFrame:
    """(email, label): label is the smallest email of the component."""
    smallest = edges.groupBy("address").agg(F.min("email").alias("b"))
    components = connected_components(edges.join(smallest, "address").select(F.col("email").alias("a"), "b"))
    emails = edges.select("email").distinct()
    return emails.join(components, emails["email"] == components["node"], "left").select(
        "email", F.coalesce("component", "email").alias("label")
    )


def linked_customer_groups(store_orders: DataFrame, escrows: DataFrame) -> DataFrame:
    """Emails in components of two or more emails, with the component's smallest
    email, its size and its number of distinct addresses."""
    edges = customer_address_edges(store_orders, escrows)
    labels = connected_emails(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("group_size")).filter(F.col("group_size") >= 2)
    addresses = (
        edges.join(labels, "email")
        .select("label", "address")
        .distinct()
        .groupBy("label")
        .agg(F.count(F.lit(1)).alias("addresses"))
    )
    return labels.join(sizes, "label").join(addresses, "label").select(
        F.col("email").alias("customer_email"), F.col("label").alias("group_id"), "group_size", "addresses"
    )
