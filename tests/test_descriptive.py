"""Tests for histograms, encodings and the error bounds of approximate queries."""

from __future__ import annotations

import math

import pytest

from tests.helpers import collect_sorted_rows, run_sql, table
from whalewatch.operators.histograms import (
    approximate_percentiles,
    equal_width_histogram,
    histogram,
    percentile_bands,
)
from whalewatch.queries import distributions
from whalewatch.queries.shared_sql import WITH_FINANCE


def test_only_the_last_bin_includes_its_upper_edge(spark):
    df = table(spark, "x double", *zip([0, 1, 2, 4, 5, None]))
    assert collect_sorted_rows(histogram(df, {"x": [1, 2, 4]})) == [
        ("x", 1, 2, 1, 1, 3, 6),
        ("x", 2, 4, 2, 3, 3, 6),
    ]
    with pytest.raises(ValueError, match="ascend"):
        histogram(df, {"x": [1, 1]})


def test_constant_values_fall_in_the_middle_bin(spark):
    df = table(
        spark,
        "g string, x bigint, n bigint",
        ("same", 7, 3),
        ("apart", 1, 1),
        ("apart", 9, 2),
    )
    bins = equal_width_histogram(df, "x", "n", 4, by=["g"])
    assert [n for *_, n in collect_sorted_rows(bins, "g", "bin_no", "count")] == [
        1,
        0,
        0,
        2,
        0,
        0,
        3,
        0,
    ]


@pytest.mark.parametrize("include_lowest, first_band", [(False, 1), (True, 3)])
def test_percentile_bands_exclude_minimum_unless_include_lowest(
    spark, include_lowest, first_band
):
    totals = table(spark, "c bigint", *zip([100, 100, 200, 300, 900]))
    bands = percentile_bands(totals, "c", 2, include_lowest)
    assert collect_sorted_rows(bands, "lo", "hi", "client_count") == [
        (1.0, 2.0, first_band),
        (2.0, 9.0, 2),
    ]


@pytest.mark.parametrize(
    "query", [distributions.period_client_amounts, distributions.period_distribution]
)
def test_rejects_unknown_time_scale(spark, tiny, query):
    with pytest.raises(ValueError, match="unknown time scale"):
        query(spark, tiny, ["Decade"])


def test_approximate_percentiles_are_within_rank_error_bound(spark, empty):
    num_rows = 300_000
    totals = spark.range(1, num_rows + 1, 1, 8).selectExpr("id * id * 100 AS cents")
    for pct, count, estimate in collect_sorted_rows(
        approximate_percentiles(totals, "cents", range(5, 100, 5))
    ):
        assert count == num_rows
        assert abs(math.sqrt(estimate) - num_rows * pct / 100) <= num_rows * 0.001
    empty_input_result = distributions.approx_total_percentiles(spark, empty)
    assert collect_sorted_rows(empty_input_result) == [
        (pct, 0, None) for pct in range(5, 100, 5)
    ]


def test_approx_total_percentiles_are_within_rank_error_bound(spark, medium):
    totals = run_sql(
        f"{WITH_FINANCE} SELECT total::DOUBLE FROM totals ORDER BY 1", medium
    )[0]
    estimates = collect_sorted_rows(
        distributions.approx_total_percentiles(spark, medium)
    )
    assert [row[:2] for row in estimates] == [
        (pct, len(totals)) for pct in range(5, 100, 5)
    ]
    for pct, count, estimate in estimates:
        min_rank = math.floor((pct / 100 - 0.001) * count)
        max_rank = math.ceil((pct / 100 + 0.001) * count)
        assert totals[min_rank - 1].as_py() <= estimate <= totals[max_rank].as_py()
