"""Tests for monetary, numeric and timestamp column expressions."""

from __future__ import annotations

import random
from bisect import bisect_left
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from fractions import Fraction

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.helpers import sort_rows, collect_sorted_rows, table
from whalewatch.functions import times
from whalewatch.functions.literals import literal_table
from whalewatch.functions.money import cents, cents_to_euros, sum_cents
from whalewatch.functions.numbers import bucket_index, floor_div, half_even_div
from whalewatch.functions.times import utc


def test_cents_rounds_half_away_from_zero(spark):
    rng = random.Random(1)
    amounts = [1.005, -1.005, 2.675, 0.004999, 12345678901.235]
    amounts += [rng.randrange(-(10**9), 10**9) / 1000 for _ in range(2000)]
    df = table(spark, "amount double", *zip(amounts))
    expected = [
        (a, int((Decimal(str(a)) * 100).quantize(1, ROUND_HALF_UP))) for a in amounts
    ]
    assert collect_sorted_rows(df.select("amount", cents("amount"))) == sorted(expected)


def test_sum_cents_is_exact_and_skips_null_and_nan(spark):
    df = table(spark, "amount double", *[(0.1,)] * 1000, (None,), (float("nan"),))
    assert collect_sorted_rows(df.select(cents_to_euros(sum_cents("amount")))) == [
        (100.0,)
    ]


def test_integer_division(spark):
    pairs = [(a, b) for a in range(-12, 13) for b in range(1, 7)]
    df = table(spark, "a bigint, b bigint", *pairs)
    result = df.select("a", "b", floor_div(df.a, df.b), half_even_div(df.a, df.b))
    assert collect_sorted_rows(result) == [
        (a, b, a // b, round(Fraction(a, b))) for a, b in pairs
    ]
    assert collect_sorted_rows(
        spark.range(1).select(half_even_div(F.lit(1), F.col("id")))
    ) == [(None,)]


def test_bucket_index_matches_bisect_left(spark):
    edges = [-2.0, 1e-05, 0.07, 0.07, 0.29, 3.0]
    values = sorted({*edges, -9.0, 0.1, 0.29000000000000004, 9.0})
    result = table(spark, "x double", *zip(values)).select(
        "x", bucket_index("x", edges)
    )
    assert collect_sorted_rows(result) == [
        (value, bisect_left(edges, value)) for value in values
    ]


def test_literal_table_preserves_special_characters_and_nulls(spark):
    rows = [('it\'s "odd" \\ é', 0.1), (None, None)]
    assert (
        collect_sorted_rows(literal_table(spark, rows, text="string", number="double"))
        == rows
    )


def test_parse_timestamp_handles_valid_and_invalid_formats(spark):
    valid_cases = {
        "2021-03-14": "2021-03-14 00:00",
        "  2021-03-14 02:30:00 ": "2021-03-14 02:30",
        "01/02/2023 23:59:59": "2023-01-02 23:59:59",
        "2020-02-29T10:00:00.5Z": "2020-02-29 10:00:00.5",
        "2020-02-29 10:00:00.000001 UTC": "2020-02-29 10:00:00.000001",
        "2021-01-01T02:00:00+05:30": "2020-12-31 20:30",
        "2021-01-01 22:00:00-03:00": "2021-01-02 01:00",
    }
    invalid_cases = [
        *(
            "",
            "n/a",
            "2021",
            "2021-1-1",
            "2021-02-29",
            "0000-01-01",
            "13/01/2021 00:00:00",
        ),
        *(
            "01/02/2023",
            "2021-01-01 24:00:00",
            "2021-01-01 10:00",
            "2021-01-01 10:00:60",
        ),
        *(
            "2021-01-01 10:00:00.1234567",
            "2021-01-01 10:00:00 CET",
            "2021-01-01\n",
            None,
        ),
    ]
    df = table(spark, "text string", *zip([*valid_cases, *invalid_cases]))
    expected = [
        *((text, utc(timestamp)) for text, timestamp in valid_cases.items()),
        *((t, None) for t in invalid_cases),
    ]
    assert collect_sorted_rows(
        df.select("text", times.parse_timestamp("text"))
    ) == sort_rows(expected)


def test_strict_parsing_raises_on_invalid_text_but_allows_null(spark):
    parsed_col = times.parse_timestamp("text", strict=True)
    assert (
        len(
            collect_sorted_rows(
                table(spark, "text string", ("2021-01-01",), (None,)).select(parsed_col)
            )
        )
        == 2
    )
    with pytest.raises(PySparkException, match="unreadable time text: n/a"):
        table(spark, "text string", ("n/a",)).select(parsed_col).collect()


def test_days_are_24_hours_across_dst_transition(spark):
    df = table(
        spark, "a timestamp, b timestamp", ("2021-03-10 12:00", "2021-03-10 11:00")
    )
    result = df.select(
        times.add_duration("a", timedelta(days=7)), times.whole_days_between("a", "b")
    )
    assert collect_sorted_rows(result) == [(utc("2021-03-17 12:00"), -1)]


def test_period_labels_use_utc_calendar(spark):
    df = table(spark, "t timestamp", ("2021-07-01 00:00",))
    labels = dict(
        collect_sorted_rows(
            df.select(times.explode_periods(times.utc_month("t"), times.TIME_SCALES))
        )
    )
    assert [labels[scale] for scale in times.TIME_SCALES] == [
        *("All Time", "2021-07", "2021-Q3", "2021-H2", "2021")
    ]
    with pytest.raises(ValueError, match="unknown time scale"):
        times.period_label("t", "Fortnight")


def test_converts_local_time_to_utc(spark):
    local_time = F.expr("TIMESTAMP_NTZ '2021-07-01 12:00:00.000001'")
    result = spark.range(1).select(times.local_time_to_utc(local_time, "Europe/Berlin"))
    assert collect_sorted_rows(result) == [(utc("2021-07-01 10:00:00.000001"),)]


def test_date_spine_end_is_an_inclusive_upper_bound():
    dates = times.date_spine("2020-01-01", "2023-06-01")
    assert (len(dates), dates[-1]) == (179, utc("2023-05-31"))
    assert times.date_spine("2020-01-01", "2020-01-08")[-1] == utc("2020-01-08")
