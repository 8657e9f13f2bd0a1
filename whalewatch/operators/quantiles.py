"""Exact, linearly interpolated quantiles of integer columns of any size.

Spark's `percentile` holds every distinct value in one buffer, which does not scale to one value
per client. These functions compute the same results using only counts.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.functions.literals import quoted
from whalewatch.operators.ordered import with_running_aggregates
from whalewatch.operators.skew import join_lookup
from whalewatch.storage import materialize

# Buckets per power of two in the initial log-scale histogram: about 4,000 over the bigint range.
_BUCKETS_PER_DOUBLING = 32
# Each refinement pass splits a bucket containing a target rank into this many sub-buckets.
_SUB_BUCKET_COUNT = 4096


class _Bucket(NamedTuple):
    """A histogram bucket covering values `low` to `high` and ranks `first` to `last`, inclusive."""

    low: int
    high: int
    first: int
    last: int


def as_fraction(proportion: float | Fraction) -> Fraction:
    """Convert a proportion in [0, 1] to an exact fraction, e.g. 0.95 to 19/20."""
    fraction = Fraction(str(proportion))
    if not 0 <= fraction <= 1:
        raise ValueError(f"a share must lie between 0 and 1, not {proportion}")
    return fraction


def exact_quantiles(
    df: DataFrame, column: str, quantiles: Sequence[float | Fraction]
) -> list[Fraction | None]:
    """Return the value at position `q * (n - 1)` of the sorted non-null values, for each quantile.

    Each pass counts rows per bucket without shuffling the raw rows, and the next pass refines only
    the buckets containing a target rank. Monetary amounts take two or three passes, and any bigint
    column at most six. Only the fixed-size histograms are collected to the driver. Returns None for
    each quantile if the input is empty.
    """
    quoted_column = quoted(column)
    log_bucket_sql = f"signum({quoted_column}) * floor({_BUCKETS_PER_DOUBLING} * log2(abs(double({quoted_column})) + 1))"
    buckets = _build_ranked_buckets(
        _count_buckets(df, column, F.expr(log_bucket_sql)), first_rank=0
    )
    if not buckets:
        return [None] * len(quantiles)

    positions = [as_fraction(quantile) * buckets[-1].last for quantile in quantiles]
    target_ranks = {
        round_fn(position)
        for position in positions
        for round_fn in (math.floor, math.ceil)
    }
    values_by_rank: dict[int, int] = {}
    while True:
        buckets_to_split = set()
        for rank in target_ranks - values_by_rank.keys():
            bucket = next(b for b in buckets if b.first <= rank <= b.last)
            if rank == bucket.first or bucket.low == bucket.high:
                values_by_rank[rank] = bucket.low
            elif rank == bucket.last:
                values_by_rank[rank] = bucket.high
            else:
                buckets_to_split.add(bucket)
        if not buckets_to_split:
            break
        buckets = _split(df, column, sorted(buckets_to_split))

    interpolation_terms = [
        (values_by_rank[math.floor(pos)], values_by_rank[math.ceil(pos)], pos % 1)
        for pos in positions
    ]
    return [
        lower + (upper - lower) * weight for lower, upper, weight in interpolation_terms
    ]


def group_quantile_floors(
    df: DataFrame, keys: Sequence[str], column: str, quantile: float
) -> DataFrame:
    """Compute `quantile_floor` per group: the largest value at or below the group's quantile.

    A value in the group exceeds the interpolated quantile if and only if it exceeds this floor.
    """
    fraction = as_fraction(quantile)
    value_counts_df = materialize(
        df.groupBy(*keys, column).agg(F.count("*").alias("members"))
    )
    group_sizes_df = value_counts_df.groupBy(*keys).agg(
        F.sum("members").alias("group_size")
    )
    ranked_df = with_running_aggregates(
        join_lookup(value_counts_df, group_sizes_df, keys),
        keys,
        [F.asc(column)],
        sums={"up_to": "members"},
    )
    count_below = F.col("up_to") - F.col("members")
    at_or_below_quantile = (
        count_below * fraction.denominator
        <= (F.col("group_size") - 1) * fraction.numerator
    )
    return (
        ranked_df.filter(at_or_below_quantile)
        .groupBy(*keys)
        .agg(F.max(column).alias("quantile_floor"))
    )


def _count_buckets(
    df: DataFrame, column: str, bucket_expr: Column
) -> list[tuple[int, int, int]]:
    """Collect `(min, max, count)` for each non-null bucket, in ascending order."""
    bucket_stats_df = (
        df.select(bucket_expr.alias("_bucket"), column)
        .filter("_bucket IS NOT NULL")
        .groupBy("_bucket")
        .agg(F.min(column), F.max(column), F.count("*"))
    )
    return sorted(tuple(row) for row in bucket_stats_df.drop("_bucket").collect())


def _build_ranked_buckets(
    bucket_stats: Sequence[tuple[int, int, int]], first_rank: int
) -> list[_Bucket]:
    buckets = []
    for low, high, row_count in bucket_stats:
        buckets.append(_Bucket(low, high, first_rank, first_rank + row_count - 1))
        first_rank += row_count
    return buckets


def _split(df: DataFrame, column: str, parents: Sequence[_Bucket]) -> list[_Bucket]:
    quoted_column = quoted(column)
    when_clauses = " ".join(
        f"WHEN {quoted_column} >= {low}L AND {quoted_column} <= {high}L"
        f" THEN {index * _SUB_BUCKET_COUNT} + ({quoted_column} - ({low}L)) div {(high - low) // _SUB_BUCKET_COUNT + 1}L"
        for index, (low, high, _, _) in enumerate(parents)
    )
    bucket_stats = _count_buckets(df, column, F.expr(f"CASE {when_clauses} END"))
    return [
        child
        for parent in parents
        for child in _build_ranked_buckets(
            [s for s in bucket_stats if parent.low <= s[0] <= parent.high], parent.first
        )
    ]
