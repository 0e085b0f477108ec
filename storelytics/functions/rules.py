"""Ordered validation rules.

A rule list is ``[(failed, message), ...]``; the first rule whose condition
holds gives the verdict. Conditions that are null count as not failed, so each
rule must state its own null handling.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def first_failure(rules: Sequence[tuple[Column, Column | str]]) -> Column:
    """The message of the first failed rule, or null when all pass."""
    verdict = None
    for failed, message in rules:
        msg = F.lit(message) if isinstance(message, str) else message
        cond = F.coalesce(failed, F.lit(False))
        verdict = F.when(cond, msg) if verdict is None else verdict.when(cond, msg)
    return verdict.otherwise(F.lit(None).cast("string")) if verdict is not None else F.lit(None).cast("string")


def is_empty(col: Column) -> Column:
    """Absent or the empty string; a single space is present."""
    return col.isNull() | (col == F.lit(""))
