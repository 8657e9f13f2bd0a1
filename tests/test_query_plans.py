"""Tests for the physical plan properties that the jobs rely on at scale."""

from __future__ import annotations

import re

from tests.helpers import get_query_plan
from whalewatch import presets
from whalewatch.features.cells import build_activity_events
from whalewatch.features.lifecycle import aggregate_lifecycle_cells
from whalewatch.features.measures import resolve_sources
from whalewatch.operators.anchors import compute_client_anchors
from whalewatch.queries import deposits, distributions, features
from whalewatch.sources.catalog import open_standard_catalog


def split_physical_plan(df) -> list[str]:
    """Split the physical plan into its operator tree and its operator details."""
    return get_query_plan(df).split("\n\n", 1)


def assert_single_scan_and_partial_aggregation(df, table_names) -> None:
    tree, details = split_physical_plan(df)
    scan_counts = {
        name: details.count(f"{name}.parquet") for name in presets.ACTIVITY_TABLES
    }
    assert scan_counts == {
        name: int(name in table_names) for name in presets.ACTIVITY_TABLES
    }
    below_first_shuffle = tree[: tree.index("Scan parquet")].rsplit("Exchange", 1)[1]
    assert "HashAggregate" in below_first_shuffle.splitlines()[1]


def test_lookback_features_use_single_pruned_scan(spark, tiny):
    tree, details = split_physical_plan(
        features.segmented_lookback_features(spark, tiny)
    )
    assert (tree.count("Scan parquet"), tree.count("Exchange")) == (1, 2)
    assert (
        "GreaterThanOrEqual(timestamp_hour" in details
        and "LessThan(timestamp_hour" in details
    )
    assert "game_id" not in details


def test_rows_are_exploded_only_after_last_shuffle(spark, tiny):
    tree, _ = split_physical_plan(features.segmented_lookback_features(spark, tiny))
    assert tree.rindex("Generate") < tree.index("Exchange")


def test_hot_keys_use_broadcast_join(spark, tiny, as_if_large):
    plan = get_query_plan(deposits.months_to_threshold(spark, tiny), "simple")
    shuffle_plan, broadcast_plan = plan.split("BroadcastHashJoin")
    assert re.search(r"SortMergeJoin.*LeftSemi[\s\S]*NOT xxhash64", shuffle_plan)
    assert "Exchange hashpartitioning" not in broadcast_plan


def test_anchors_apply_window_group_limit_before_shuffle(spark, tiny):
    tree, _ = split_physical_plan(deposits.horizon_cutoff(spark, tiny))
    assert tree.count("Exchange") == 1
    assert tree.rindex("WindowGroupLimit") > tree.index("Exchange")


def test_date_filter_is_pushed_down_to_scan(spark, tiny):
    _, details = split_physical_plan(distributions.balance_histogram(spark, tiny))
    assert "GreaterThanOrEqual(kpi_date" in details and "client_id" not in details


def test_lifecycle_cells_scan_each_table_once_without_broadcast(
    spark, tiny, as_if_large
):
    catalog = open_standard_catalog(spark, tiny)
    events = build_activity_events(
        catalog, resolve_sources(catalog, presets.ACTIVITY_SOURCES)
    )
    anchors = compute_client_anchors(catalog["finance_hourly"])
    cells = aggregate_lifecycle_cells(events, anchors, features.UP_TO_CUTOFFS)
    assert_single_scan_and_partial_aggregation(cells, presets.ACTIVITY_TABLES)
    assert get_query_plan(cells).count("GreaterThanOrEqual(timestamp_hour") == 4
