"""Histograms with explicit or equal-width bins, and percentile bands."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import pairwise

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.functions.literals import literal_table, quoted
from whalewatch.functions.money import cents_to_euros
from whalewatch.functions.numbers import bucket_index, sql_number
from whalewatch.operators.quantiles import exact_quantiles


def powers_of_two(max_exponent: int) -> list[int]:
    """Return the bin edges 1, 2, 4, ..., `2 ** max_exponent`."""
    return [2**exponent for exponent in range(max_exponent + 1)]


def histogram(
    df: DataFrame,
    edges_by_column: Mapping[str, Sequence[float]],
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute histograms for several columns in a single aggregation.

    `edges_by_column` maps each column to its ascending bin edges. Bins are `[lo, hi)`, except that
    the last includes its upper edge. Returns one row per group, column (`series`) and bin,
    including empty bins, with:

    - `count`, the number of values in the bin, and `cumulative`, the running count up to and
      including it;
    - `binned`, the total count across all bins of the series;
    - `sample_count`, the group's row count, including null and out-of-range values.
    """
    count_exprs = {}
    for column, edges in edges_by_column.items():
        if len(edges) < 2 or any(lo >= hi for lo, hi in pairwise(edges)):
            raise ValueError(f"the edges of {column} must be at least two and ascend")
        predicates = [f"{quoted(column)} < {sql_number(edge)}" for edge in edges[:-1]]
        predicates.append(f"{quoted(column)} <= {sql_number(edges[-1])}")
        count_exprs[column] = F.struct(
            F.lit(column).alias("series"),
            F.expr(f"array({', '.join(map(sql_number, edges))})").alias("edges"),
            F.expr(
                f"array({', '.join(f'count_if({predicate})' for predicate in predicates)})"
            ).alias("below"),
        )
    return (
        df.groupBy(*by)
        .agg(
            F.count("*").alias("sample_count"),
            F.array(*count_exprs.values()).alias("counters"),
        )
        .select(*by, "sample_count", F.inline("counters"))
        .selectExpr("*", "explode(sequence(0, size(edges) - 2)) AS bin")
        .selectExpr(
            *map(quoted, by),
            "series",
            "edges[bin] AS lo",
            "edges[bin + 1] AS hi",
            "below[bin + 1] - below[bin] AS count",
            "below[bin + 1] - below[0] AS cumulative",
            "element_at(below, -1) - below[0] AS binned",
            "sample_count",
        )
    )


def equal_width_histogram(
    frequencies_df: DataFrame,
    column: str,
    weight_column: str,
    num_bins: int,
    by: Sequence[str],
) -> DataFrame:
    """Count each group's integer values in `num_bins` equal-width bins from `low` to `high`.

    `frequencies_df` has one row per group and distinct value, with its frequency in
    `weight_column`. If all of a group's values are equal, they are assigned to the middle bin.
    """
    group_window = Window.partitionBy(*by)
    bounds = {
        "low": F.min(column).over(group_window),
        "high": F.max(column).over(group_window),
    }
    bin_index = F.expr(
        f"int(if(high = low, {num_bins // 2},"
        f" least({num_bins} * ({quoted(column)} - low) div (high - low), {num_bins - 1})))"
    )
    return (
        frequencies_df.withColumns(bounds)
        .groupBy(*by, "low", "high", bin_index.alias("bin_no"))
        .agg(F.sum(weight_column).alias("count"))
        .groupBy(*by, "low", "high")
        .agg(
            F.expr("map_from_entries(collect_list((bin_no, count)))").alias(
                "filled_bins"
            )
        )
        .selectExpr("*", f"explode(sequence(0, {num_bins - 1})) AS bin_no")
        .select(
            *by,
            "bin_no",
            "low",
            "high",
            F.expr("coalesce(filled_bins[bin_no], 0) AS count"),
        )
    )


def percentile_bands(
    totals_df: DataFrame, column: str, num_bands: int = 20, include_lowest: bool = False
) -> DataFrame:
    """Count and sum amounts in cents within `(lo, hi]` bands bounded by evenly spaced quantiles.

    Unlike with `ntile`, equal amounts always fall in the same band. Amounts equal to the minimum
    are excluded unless `include_lowest` is set. `totals_df` is scanned more than once.
    """
    edges = exact_quantiles(
        totals_df, column, [Fraction(i, num_bands) for i in range(num_bands + 1)]
    )
    band = bucket_index(
        column, [math.floor(edge) for edge in edges if edge is not None]
    )
    if include_lowest:
        band = F.greatest(band, F.lit(1))
    band_totals_df = totals_df.groupBy(band.alias("band")).agg(
        F.count(column).alias("members"), F.sum(column).alias("band_cents")
    )
    edges_eur = [None if edge is None else float(edge / 100) for edge in edges]
    band_bounds = [
        (index, lo, hi) for index, (lo, hi) in enumerate(pairwise(edges_eur), start=1)
    ]
    return (
        literal_table(
            totals_df.sparkSession, band_bounds, band="int", lo="double", hi="double"
        )
        .join(band_totals_df, "band", "left")
        .select(
            "band",
            "lo",
            "hi",
            F.zeroifnull("members").alias("client_count"),
            cents_to_euros(F.zeroifnull("band_cents")).alias("band_total"),
        )
    )


def approximate_percentiles(
    totals_df: DataFrame,
    column: str,
    percentiles: Sequence[int],
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate percentiles of amounts in cents in one pass, with relative rank error `1 / accuracy`."""
    estimates = F.percentile_approx(
        column, [percentile / 100 for percentile in percentiles], accuracy
    )
    return (
        totals_df.agg(
            F.count(column).alias("client_count"), estimates.alias("estimates")
        )
        .select("*", F.posexplode(F.lit(list(percentiles))).alias("place", "pct"))
        .select(
            "pct",
            "client_count",
            cents_to_euros(F.expr("estimates[place]")).alias("estimate"),
        )
    )
