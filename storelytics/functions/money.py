"""Money arithmetic.

Order totals are plain doubles summed left to right in item order, and escrow
amounts are those totals truncated toward zero. Settlement splits an escrow
80/20 with integer division, which can leave one unit behind.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def left_to_right_sum(amounts: Column) -> Column:
    """Sum an array of doubles strictly left to right, starting from 0.0.

    Floating-point addition is not associative, so the order is part of the
    result; ``aggregate`` folds in array order inside one expression.
    """
    return F.aggregate(amounts, F.lit(0.0).cast("double"), lambda acc, x: acc + x)


def truncate_to_units(total: Column) -> Column:
    """Truncate toward zero to a whole number of units.

    A total beyond 64 bits becomes the largest number, which no balance covers.
    """
    return F.when(total >= 2.0**63, F.lit(2**63 - 1)).otherwise(total.try_cast("long"))


def percentage(held: Column, percent: int) -> Column:
    """floor(held * percent / 100) in whole numbers, for every amount of 64 bits."""

    def hundredths(amount: Column) -> Column:
        return F.call_function("div", amount, F.lit(100))

    return hundredths(held) * percent + hundredths(held % 100 * percent)


def owner_share(held: Column) -> Column:
    """floor(held * 80 / 100)."""
    return percentage(held, 80)


def courier_share(held: Column) -> Column:
    """floor(held * 20 / 100)."""
    return percentage(held, 20)


def payout_columns(held: Column) -> dict[str, Column]:
    owner, courier = owner_share(held), courier_share(held)
    return {"owner_amount": owner, "courier_amount": courier, "remainder": held - owner - courier}
