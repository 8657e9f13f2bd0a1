"""Exact integer division, zero-safe ratios, and bucketing by sorted boundaries."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from whalewatch.functions.literals import quoted


def floor_div(dividend: Column, divisor: Column | int) -> Column:
    """Divide integers, rounding towards negative infinity. The divisor must be positive."""
    divisor = F.lit(divisor)
    return F.call_function("div", dividend - F.pmod(dividend, divisor), divisor)


def half_even_div(dividend: Column, divisor: Column) -> Column:
    """Divide integers exactly, rounding half to even. A zero divisor yields null.

    Floating-point division could push ties such as 1000 / 2000 in either direction.
    """
    divisor = F.when(divisor != 0, divisor)
    quotient = floor_div(dividend, divisor)
    rounds_up = F.pmod(dividend, divisor) * 2 + F.pmod(quotient, 2) > divisor
    return quotient + rounds_up.cast("long")


def ratio_or_zero(numerator: Column, denominator: Column) -> Column:
    """Return `numerator / denominator`, or 0 if the denominator is 0."""
    return F.coalesce(F.try_divide(numerator, denominator), F.lit(0.0))


def percentage(part: str, total: Column | str) -> Column:
    """Return `part` as a percentage of `total`, or null if `total` is 0."""
    return F.try_divide(F.col(part) * 100.0, total)


def zero_if_missing(value: str) -> str:
    """Return SQL that encodes a number for tree models, reserving 0 for null and NaN.

    Non-negative values are shifted up by 1. This preserves ordering, distinguishes a real zero
    from a missing value, and keeps vectors of mostly missing values sparse.
    """
    return f"nanvl(coalesce(double({value}) + int(double({value}) >= 0), 0D), 0D)"


def bucket_index(column: str, boundaries: Sequence[float]) -> Column:
    """Return the number of ascending `boundaries` strictly below a non-null value.

    The expression is an unrolled binary search, with about log2(len(boundaries)) comparisons per row.
    """

    def build_search_sql(low: int, high: int) -> str:
        if low == high:
            return str(low)
        mid = (low + high) // 2
        is_above = f"{quoted(column)} > {sql_number(boundaries[mid])}"
        return f"if({is_above}, {build_search_sql(mid + 1, high)}, {build_search_sql(low, mid)})"

    return F.expr(build_search_sql(0, len(boundaries)))


def sql_number(number: float) -> str:
    """Format a Python number as an equal SQL literal: bigint or double, never decimal."""
    return f"{number}L" if isinstance(number, int) else f"{float(number)!r}D"
