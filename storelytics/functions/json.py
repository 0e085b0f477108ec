"""Typed access to untrusted JSON text.

Request bodies are parsed into VARIANT values so that an absent field, a JSON
null, a string and a number stay distinguishable: ``try_parse_json`` yields
SQL null for text that is not JSON, ``variant_get`` yields SQL null for an
absent path, and ``schema_of_variant`` names the JSON type that is present.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse(text: Column) -> Column:
    return F.try_parse_json(text)


def field(v: Column, path: str) -> Column:
    """The value at ``path`` as VARIANT; SQL null when absent."""
    return F.try_variant_get(v, path, "variant")


def json_type(v: Column) -> Column:
    return F.schema_of_variant(v)


def is_json_null(v: Column) -> Column:
    return F.coalesce(F.is_variant_null(v), F.lit(False))


def is_object(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("OBJECT"), F.lit(False))


def is_array(v: Column) -> Column:
    return F.coalesce(json_type(v).startswith("ARRAY"), F.lit(False))


def is_integer(v: Column) -> Column:
    """A JSON integer literal.

    Integers that fit a long parse as BIGINT; larger ones as a DECIMAL with
    scale 0 and more than 18 digits. Numbers with a fraction or exponent
    (``3.0``, ``1e3``) parse as short decimals or doubles and are refused, as
    are booleans and strings.
    """
    t = json_type(v)
    big = t.rlike(r"^DECIMAL\((19|[2-9][0-9]),0\)$")
    return F.coalesce((t == F.lit("BIGINT")) | big, F.lit(False))


def as_long(v: Column) -> Column:
    """The value as a long when it is an integer that fits, else null."""
    return F.when(json_type(v) == F.lit("BIGINT"), F.try_variant_get(v, "$", "bigint"))


def positive_integer(v: Column) -> Column:
    """A JSON integer greater than zero as a long; null otherwise.

    Integers beyond the long range are positive or negative but never match
    a stored id, so they also yield null.
    """
    n = as_long(v)
    return F.when(n > 0, n)
