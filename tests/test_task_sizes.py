"""Test that fan-out stages keep their parallelism, even after a shuffle join on client ID."""

from __future__ import annotations

import pytest

from tests.helpers import get_query_plan, collect_sorted_rows
from whalewatch import presets, sizing
from whalewatch.features.cells import build_activity_events
from whalewatch.features.lifecycle import aggregate_lifecycle_cells
from whalewatch.features.measures import resolve_sources
from whalewatch.operators.anchors import compute_client_anchors
from whalewatch.operators.totals import aggregate_cutoff_deposits
from whalewatch.queries.features import UP_TO_CUTOFFS
from whalewatch.sizing import get_shuffle_partitions
from whalewatch.storage import settings

pytestmark = pytest.mark.usefixtures("as_if_large")


@pytest.fixture(scope="module")
def tables(spark):
    """Return synthetic tables for 200 clients with three daily deposits each."""
    return {
        "finance_hourly": spark.range(600).selectExpr(
            "id % 200 AS client_id",
            "timestamp_seconds(86400 * (19000 + id div 200)) AS timestamp_hour",
            "double(id) AS deposit_eur",
        ),
        "client_details": spark.range(200).selectExpr(
            "id", "30D AS age", "'x' AS client_gender", "'north' AS region_name"
        ),
    }


def test_lifecycle_cell_aggregation_preserves_parallelism(spark, tables):
    events = build_activity_events(tables, resolve_sources(tables, [presets.FINANCE]))
    cells = aggregate_lifecycle_cells(
        events, compute_client_anchors(tables["finance_hourly"]), UP_TO_CUTOFFS
    )
    assert cells.rdd.getNumPartitions() >= get_shuffle_partitions(spark)


@pytest.fixture
def skewed_finance(spark, tables, monkeypatch):
    """Return the deposits plus synthetic hot-key rows, with sizing patched to treat them as large."""
    monkeypatch.setattr(sizing, "_SMALL_BYTES_PER_CORE", 0)
    hot_key_df = spark.range(400).selectExpr(
        "nullif(7L, id % 9) AS client_id",
        "timestamp_seconds(86400 * 19001 + 1200 * nullif(id % 350, 5)) AS timestamp_hour",
        "nullif(double(id % 11), 3) AS deposit_eur",
    )
    return tables["finance_hourly"].unionByName(hot_key_df)


def assert_only_hot_keys_are_preaggregated(spark, build_df) -> None:
    result = build_df()
    assert "NOT xxhash64" in get_query_plan(result, "simple").replace("NOT (", "NOT ")
    assert result.rdd.getNumPartitions() > get_shuffle_partitions(spark)
    rows = collect_sorted_rows(result.selectExpr("to_json(struct(*))"))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10m"}):
        assert rows == collect_sorted_rows(build_df().selectExpr("to_json(struct(*))"))


def test_events_of_non_skewed_clients_are_shuffled_once(spark, tables, skewed_finance):
    def build_cells(finance):
        sources = resolve_sources(tables, [presets.FINANCE])
        events = build_activity_events({"finance_hourly": finance}, sources)
        return aggregate_lifecycle_cells(
            events, compute_client_anchors(finance), UP_TO_CUTOFFS
        )

    assert_only_hot_keys_are_preaggregated(spark, lambda: build_cells(skewed_finance))
    plan = get_query_plan(build_cells(tables["finance_hourly"]), "simple")
    assert plan.count("Exchange") == plan.count("REPARTITION_BY_NUM") == 2


def test_cutoff_deposit_aggregation_preserves_parallelism(spark, skewed_finance):
    anchors = compute_client_anchors(skewed_finance)
    assert_only_hot_keys_are_preaggregated(
        spark,
        lambda: aggregate_cutoff_deposits(skewed_finance, anchors, presets.HORIZONS),
    )
