"""Text keys and patterns used by the account and catalog rules."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Email rule: word characters, dots and hyphens, '@', the same, a dot, then a
# top-level part of at least three word characters; word characters are
# Unicode letters, decimal digits and underscore. The whole value must match.
EMAIL_PATTERN = r"^[\p{L}\p{Nd}_.-]+@[\p{L}\p{Nd}_.-]+\.[\p{L}\p{Nd}_]{3,}\z"


def is_valid_email(col: Column) -> Column:
    return col.rlike(EMAIL_PATTERN)


def email_key(col: Column) -> Column:
    """Emails compare ignoring case."""
    return F.lower(col)


def _name_key(name: str | None) -> str | None:
    if name is None:
        return None
    decomposed = unicodedata.normalize("NFD", name.strip())
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch)).lower()


@F.pandas_udf(T.StringType())
def name_key(names: pd.Series) -> pd.Series:
    """Outer white space trimmed, canonical decomposition, marks dropped, lower case.

    Spark has no Unicode decomposition function, so this small helper runs
    vectorised over Arrow batches.
    """
    return names.map(_name_key, na_action="ignore")
