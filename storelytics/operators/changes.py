"""The rows by which two versions of a table differ, and bringing the older one up to date.

A table's first column is its key: never null, and no value twice.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType


def _side_by_side(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row per key: ``key``, and the other columns as the structs ``old`` and ``new``, null where it is missing."""
    key, *others = old.columns

    def side(table: DataFrame, name: str) -> DataFrame:
        return table.select(F.col(key).alias("key"), F.struct(*others).alias(name))

    return side(old, "old").join(side(new, "new"), "key", "full")


def _differs(column: str):
    return ~F.col(f"old.{column}").eqNullSafe(F.col(f"new.{column}"))


def row_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """(key, change, changed_columns, new) for each row that isn't the same in both.

    ``change`` is 'inserted', 'deleted' or 'changed'; the last also names its changed
    columns, in ascending order. ``new`` holds the new values, and is null for a
    deleted row. Null equals null and differs from every value.
    """
    changed = F.array_compact(F.array(*[F.when(_differs(c), F.lit(c)) for c in sorted(old.columns[1:])]))
    both = F.col("old").isNotNull() & F.col("new").isNotNull()
    change = F.when(F.col("old").isNull(), "inserted").when(F.col("new").isNull(), "deleted").when(F.size("changed") > 0, "changed")
    return (
        _side_by_side(old, new)
        .withColumn("changed", changed)
        .select("key", change.alias("change"), F.when(both, F.col("changed")).alias("changed_columns"), "new")
        .where("change is not null")
    )


def apply_changes(old: DataFrame, changes: DataFrame) -> DataFrame:
    """``old`` with the ``changes`` that ``row_changes`` found."""
    key, *others = old.columns
    kept = old.join(changes.select(F.col("key").alias(key)), key, "left_anti").select(old.columns)
    return kept.unionByName(changes.where("change <> 'deleted'").select(F.col("key").alias(key), *[f"new.{c}" for c in others]))


def checksum_columns(table: DataFrame) -> list[Column]:
    """Aggregates that are the same for equal tables, in any order of rows: the number of rows, and two sums of their 64-bit hashes."""
    # A hash passes over nulls, so it is also told where they are.
    values = [value for name in table.columns for value in (F.col(name).isNull(), F.col(name))]
    sums = [F.sum(F.xxhash64(F.lit(seed), *values).cast("decimal(20,0)")).alias(f"sum_{seed}") for seed in (1, 2)]
    return [F.count(F.lit(1)).alias("rows"), *sums]


def checksum(table: DataFrame) -> dict:
    """The ``checksum_columns`` of ``table``. No row is moved for it."""
    return table.agg(*checksum_columns(table)).first().asDict()


def same_rows(one: DataFrame, other: DataFrame, other_sum: dict | None = None) -> bool:
    """Whether no row differs. Rows are compared one by one only if the checksums differ.

    ``other_sum`` is the checksum of ``other`` in the column order of ``one``, if it is known already.
    """
    return checksum(one) == (other_sum or checksum(other.select(one.columns))) or row_changes(one, other).isEmpty()


def _without_texts(table: DataFrame) -> DataFrame:
    """``key``, the other columns that are no texts, and 128 bits of hashes in place of all texts.

    The texts of a table take most of the room in a shuffle. Equal rows stay equal, and
    a null key stays null.
    """
    key, *others = table.columns
    texts = [f.name for f in table.schema.fields if isinstance(f.dataType, StringType)]

    def digest(columns: list[str]) -> Column:
        # A hash passes over nulls, so it is also told where they are.
        values = [value for name in columns for value in (F.col(name).isNull(), F.col(name))]
        return F.struct(*[F.xxhash64(F.lit(seed), *values).alias(f"hash_{seed}") for seed in (1, 2)])

    columns = [F.when(F.col(key).isNotNull(), digest([key])).alias(key) if key in texts else F.col(key)]
    columns += [F.col(name) for name in others if name not in texts]
    hashed = [name for name in others if name in texts]
    return table.select(*columns, *([digest(hashed).alias("_texts")] if hashed else []))


def count_changes(old: DataFrame, new: DataFrame) -> DataFrame:
    """One row: rows_before, added, removed, changed, rows_after."""
    old, new = _without_texts(old), _without_texts(new.select(old.columns))
    before, after = F.col("old").isNotNull(), F.col("new").isNotNull()
    differs = F.lit(False)
    for column in old.columns[1:]:
        differs = differs | _differs(column)
    return _side_by_side(old, new).agg(
        F.count_if(before).alias("rows_before"),
        F.count_if(~before).alias("added"),
        F.count_if(~after).alias("removed"),
        F.count_if(before & after & differs).alias("changed"),
        F.count_if(after).alias("rows_after"),
    )
