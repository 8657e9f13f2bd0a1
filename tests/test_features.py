"""Tests for measures, correlation pruning and window aggregates."""

from __future__ import annotations

import random
from datetime import timedelta

import pytest

from tests.helpers import FINANCE_SCHEMA, collect_sorted_rows, table
from whalewatch import presets
from whalewatch.features import cells
from whalewatch.features.calendar import (
    SnapshotWindows,
    aggregate_calendar_cells,
    lookback_windows,
)
from whalewatch.features.measures import (
    ActivitySource,
    Measure,
    drop_correlated,
    resolve_sources,
)
from whalewatch.functions.times import utc
from whalewatch.queries.features import WEEKLY_LOOKBACK
from whalewatch.sources.catalog import Catalog

ONE_MICROSECOND = timedelta(microseconds=1)


def sum_and_count_by_key(amounts_by_key):
    return sorted(
        (*key, sum(values), len(values)) for key, values in amounts_by_key.items()
    )


def test_measures_are_inferred_from_schema(spark):
    schema = "client_id bigint, game_id bigint, stake double, spins int, live boolean, tag string"
    df = table(spark, f"{schema}, debug double, free boolean")
    source = ActivitySource(
        "s", "t", excluded=("debug",), counted=("tag",), slice_flags=("free",)
    )
    assert source.resolved(df).measures == (
        Measure("stake", "amount"),
        Measure("spins", "integer"),
        Measure("live", "flag"),
        Measure("tag", "presence"),
    )


def test_rejects_snapshots_at_different_times_of_day():
    with pytest.raises(ValueError, match="whole days"):
        SnapshotWindows(
            ["2021-01-01", "2021-01-02 00:01"],
            lookback_windows(presets.CALENDAR_WINDOWS),
        )


def test_feature_array_matches_feature_columns(spark, awkward):
    catalog = Catalog(spark, awkward)
    windows = WEEKLY_LOOKBACK.at(["2021-01-06", "2023-05-31"])
    sources = resolve_sources(catalog, presets.ACTIVITY_SOURCES)
    features = cells.list_features(sources, windows.names)
    cells_df = aggregate_calendar_cells(
        cells.build_activity_events(catalog, sources), windows
    )
    keys = ["client_id", "as_of"]

    wide_df = cells.unpack_cells(
        cells.pack_cells(cells_df, keys, 7), cells.sort_features_by_cell(features)
    )
    packed_df = cells.pack_cells(cells_df, keys, 7, cells.build_cell_payload(sources))
    expected = [
        (client_id, as_of, [0 if v is None else v + (v >= 0) for v in values])
        for client_id, as_of, *values in collect_sorted_rows(wide_df)
    ]
    assert expected
    assert (
        collect_sorted_rows(
            packed_df.select(*keys, cells.build_feature_array(features))
        )
        == expected
    )


def test_drop_correlated_ignores_rows_at_or_after_cutoff(spark):
    early_rows = [("2021-01-01", n, n) for n in range(4)]
    df = table(
        spark,
        "timestamp_hour timestamp, x double, y double",
        *early_rows,
        ("2022-01-01", 1.5, 99),
    )
    sources = resolve_sources({"t": df}, [ActivitySource("s", "t")])
    assert drop_correlated({"t": df}, sources)[0].numeric_columns == ["x", "y"]
    assert drop_correlated({"t": df}, sources, until=utc("2022-01-01"))[
        0
    ].numeric_columns == ["x"]
