"""Store integrity: key, reference and value rules per snapshot table.

Every rule is a column flag computed with joins to grouped or distinct keys
(never a per-key window), gathered into one array of broken rules per row.
Rows with no broken rule form the clean snapshot; the others go to
quarantine, and the report lists one row per broken rule.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Allowed nulls: only the courier of an escrow that was never picked up.
NULLABLE = {("escrows", "courier_address")}
# References checked: (table, column, referenced table, referenced key, rule).
REFERENCES = [
    ("product_categories", "product_id", "products", "product_id", "missing product"),
    ("product_categories", "category_id", "categories", "category_id", "missing category"),
    ("order_lines", "order_id", "store_orders", "order_id", "missing order"),
    ("order_lines", "product_id", "products", "product_id", "missing product"),
]
STORE_ADDRESS = r"^0x[0-9a-f]{40}\z"


def _value_rules(table: str) -> list[tuple[Column, str]]:
    c = F.col
    if table == "products":
        return [((c("price") <= 0) | F.isnan("price") | c("price").isin(float("inf"), float("-inf")), "bad price")]
    if table == "order_lines":
        return [(c("quantity") < 1, "bad quantity")]
    if table == "store_orders":
        return [(~c("status").isin(0, 1, 2), "bad status")]
    if table == "users":
        return [(~c("role").isin(0, 1, 2), "bad role")]
    if table == "escrows":
        bad = None
        for col in ("owner_address", "customer_address", "courier_address"):
            cond = ~c(col).rlike(STORE_ADDRESS)
            bad = cond if bad is None else bad | cond
        return [(bad, "bad address")]
    return []


def flag_table(name: str, df: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """``df`` with ``_rules``: the array of rules each row breaks."""
    key = df.columns[0]
    counts = df.groupBy(key).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1)
    flagged = df.join(counts, key, "left")
    rules: list[tuple[Column, str]] = [(F.col("_copies").isNotNull(), "duplicate key")]
    nullable = [col for col in df.columns if (name, col) not in NULLABLE]
    any_null = None
    for col in nullable:
        cond = F.col(col).isNull()
        any_null = cond if any_null is None else any_null | cond
    rules.append((any_null, "null field"))
    for i, (table, col, ref_table, ref_key, rule) in enumerate(REFERENCES):
        if table != name:
            continue
        known = tables[ref_table].select(F.col(ref_key).alias(f"_ref{i}")).distinct().withColumn(f"_hit{i}", F.lit(True))
        flagged = flagged.join(known, flagged[col] == known[f"_ref{i}"], "left").drop(f"_ref{i}")
        rules.append((F.col(f"_hit{i}").isNull(), rule))
    rules.extend(_value_rules(name))
    broken = F.filter(
        F.array(*[F.when(F.coalesce(cond, F.lit(False)), F.lit(rule)) for cond, rule in rules]),
        lambda r: r.isNotNull(),
    )
    return flagged.select(*df.columns, broken.alias("_rules"))


def integrity_report(flagged: dict[str, DataFrame]) -> DataFrame:
    """One row per offending row and broken rule."""
    parts = []
    for name, df in flagged.items():
        key = df.columns[0]
        parts.append(
            df.filter(F.size("_rules") > 0).select(
                F.lit(name).alias("table_name"), F.col(key).cast("string").alias("row_key"),
                F.explode("_rules").alias("rule"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def split_clean(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(clean rows, quarantined rows with their rules) of a flagged table."""
    cols = [c for c in df.columns if c != "_rules"]
    return df.filter(F.size("_rules") == 0).select(*cols), df.filter(F.size("_rules") > 0)
