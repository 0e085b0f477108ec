"""Writing reports and reading them back typed.

Two formats: ``text`` writes one line per row with space-separated fields,
every field quoted so names with spaces, commas or quotes survive, and line
breaks written as ``\\n`` and ``\\r`` (a backslash as ``\\b``) so that a row stays
on one line; ``json`` writes JSON Lines. Either reads back with the declared schema.

In ``text`` a null and an empty string are both written as ``""`` and read
back as the empty string, so it suits reports whose text columns are never
null; ``json`` keeps the two apart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

_TEXT_OPTIONS = {
    "sep": " ",
    "quote": '"',
    "escape": '"',
    "quoteAll": "true",
    "header": "false",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}
_TEXT_WRITE = {"emptyValue": '""', "nullValue": ""}
# No field text equals NUL, so no quoted field is read back as null.
_TEXT_READ = {"nullValue": "\u0000"}
# The backslash comes first in writing and last in reading.
_ESCAPES = {"\\": "\\b", "\n": "\\n", "\r": "\\r"}


def _replace_in_texts(df: DataFrame, pairs: list[tuple[str, str]]) -> DataFrame:
    """Apply the replacements, one after the other, to every string column."""
    texts = {}
    for field in df.schema.fields:
        if isinstance(field.dataType, T.StringType):
            texts[field.name] = df[field.name]
            for old, new in pairs:
                texts[field.name] = F.replace(texts[field.name], F.lit(old), F.lit(new))
    return df.withColumns(texts) if texts else df


def write_report(df: DataFrame, path: str, fmt: str = "text", order_by: list[str] | None = None) -> str:
    """Write ``df`` to a new folder ``path``.

    With ``order_by`` the rows are range-partitioned and sorted so the part
    files, taken in name order, hold the rows in that order.
    """
    out = df.orderBy(*order_by) if order_by else df
    if fmt == "text":
        lines = _replace_in_texts(out, list(_ESCAPES.items()))
        lines.write.mode("errorifexists").options(**_TEXT_OPTIONS, **_TEXT_WRITE).csv(path)
    elif fmt == "json":
        out.write.mode("errorifexists").json(path)
    else:
        raise ValueError(f"unknown report format: {fmt}")
    return path


def read_report(spark: SparkSession, path: str, schema: T.StructType, fmt: str = "text") -> DataFrame:
    """Read a report written by :func:`write_report` with its schema."""
    if fmt == "text":
        lines = spark.read.schema(schema).options(**_TEXT_OPTIONS, **_TEXT_READ).csv(path)
        return _replace_in_texts(lines, [(new, old) for old, new in reversed(_ESCAPES.items())])
    if fmt == "json":
        return spark.read.schema(schema).json(path)
    raise ValueError(f"unknown report format: {fmt}")
