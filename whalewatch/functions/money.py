"""Represent money as integer cents, so that sums are exact regardless of row order."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from whalewatch.functions.literals import quoted


def cents(column: str) -> Column:
    """Convert an amount to integer cents, rounding half away from zero. Null and NaN yield null.

    Only amounts near a half-cent boundary need the slower decimal cast to round correctly.
    """
    amount = quoted(column)
    return F.expr(
        f"if(abs({amount} * 100D - rint({amount} * 100D)) < 0.49D,"
        f" bigint(rint({amount} * 100D)),"
        f" bigint(cast({amount} AS decimal(20, 2)) * 100))"
    )


def sum_cents(column: str) -> Column:
    """Return the exact sum of an amount column in cents, treating null as 0."""
    return F.coalesce(F.sum(cents(column)), F.lit(0))


def cents_to_euros(amount_cents: Column | str) -> Column:
    """Convert cents to euros, as the nearest double."""
    return (
        F.col(amount_cents) if isinstance(amount_cents, str) else amount_cents
    ) / 100
