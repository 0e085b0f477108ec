"""What counts as a word, for every operator that measures texts in words."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

#: A word is a run of characters other than ASCII white space.
WORD = r"[^\x20\x09-\x0D]+"


def text_of(col: str = "text") -> Column:
    """The text, where a missing one counts as empty."""
    return F.coalesce(F.col(col), F.lit(""))


def word_count(text: Column) -> Column:
    """The number of words in ``text``."""
    return F.regexp_count(text, F.lit(WORD)).cast("long")
