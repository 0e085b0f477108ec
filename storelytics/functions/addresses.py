"""Wallet addresses.

An address is 40 hexadecimal digits with an optional ``0x``/``0X`` prefix.
Two addresses are the same account when their digits agree ignoring case.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Valid address: optional 0x or 0X, then exactly 40 hex digits.
ADDRESS_PATTERN = r"^(0[xX])?[0-9a-fA-F]{40}\z"


def is_address(col: Column) -> Column:
    return col.rlike(ADDRESS_PATTERN)


def address_digits(col: Column) -> Column:
    """The 40 digits of a valid address in lower case, else null."""
    return F.when(is_address(col), F.lower(F.substring(col, -40, 40)))


def canonical_address(col: Column) -> Column:
    """``0x`` plus the lower-case digits of a valid address, else null."""
    return F.concat(F.lit("0x"), address_digits(col))


def same_account(a: Column, b: Column) -> Column:
    """True when both are addresses with equal digits; false otherwise."""
    return F.coalesce(address_digits(a) == address_digits(b), F.lit(False))
