"""Test that streaming results match batch results regardless of arrival order, restarts and replays."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.sql import functions as F

from tests.helpers import FINANCE_SCHEMA, collect_sorted_rows, table, write_files
from whalewatch import presets
from whalewatch.features.cells import build_activity_events
from whalewatch.functions.times import utc
from whalewatch.operators.anchors import compute_client_anchors
from whalewatch.operators.crossings import find_first_crossings
from whalewatch.operators.labels import Threshold, label_by_fixed_threshold
from whalewatch.operators.totals import aggregate_client_totals
from whalewatch.queries.features import WEEKLY_LOOKBACK, segmented_lookback_features
from whalewatch.sources.catalog import read_standard_table
from whalewatch.streaming.finance import (
    HighRollerAlerts,
    StreamingAnchors,
    StreamingTotals,
)
from whalewatch.streaming.ingest import ExportIngest
from whalewatch.streaming.lookback import StreamingLookback
from whalewatch.streaming.upserts import BatchPartitionedTable, KeyedTable


def delete_checkpoint_commit(target_dir, batch_id):
    """Simulate a crash after a batch was written but before it was committed to the checkpoint."""
    for commit_file in (target_dir / "checkpoint" / "commits").glob(f"*{batch_id}*"):
        commit_file.unlink()


def parse_file_versions(paths) -> set[tuple[int, int]]:
    """Return the `(batch_id, part)` partition values parsed from a keyed table's file paths."""
    return {
        tuple(map(int, re.search(r"batch_id=(\d+)/part=(\d+)", path).groups()))
        for path in paths
    }


def run_with_restarts_and_replay(job, df, tmp_path):
    """Stream `df` in three randomly ordered batches, restarting after each and replaying the second."""
    spark = df.sparkSession
    landing_dir = str(tmp_path / "landing")
    arrow_table = df.toArrow()
    shuffled_indices = random.Random(5).sample(
        range(len(arrow_table)), len(arrow_table)
    )
    for batch_id in range(3):
        batch_df = spark.createDataFrame(
            arrow_table.take(shuffled_indices[batch_id::3])
        )
        batch_df.write.mode("append").parquet(landing_dir)
        job.start(
            spark.readStream.schema(df.schema).parquet(landing_dir)
        ).awaitTermination()
        if batch_id == 1:
            delete_checkpoint_commit(tmp_path, batch_id)
    return collect_sorted_rows(job.read(spark))


@pytest.fixture
def payments(spark, awkward):
    return read_standard_table(spark, awkward, "finance_hourly")


def test_streaming_totals_match_batch(payments, tmp_path):
    expected = label_by_fixed_threshold(aggregate_client_totals(payments))
    assert run_with_restarts_and_replay(
        StreamingTotals(str(tmp_path)), payments, tmp_path
    ) == collect_sorted_rows(expected)


def test_streaming_anchors_match_batch(payments, tmp_path):
    anchors = compute_client_anchors(payments).filter("ftd IS NOT NULL")
    expected = anchors.withColumn("cutoff", presets.DELIVERY_HORIZON.cutoff())
    assert run_with_restarts_and_replay(
        StreamingAnchors(str(tmp_path)), payments, tmp_path
    ) == collect_sorted_rows(expected)


def test_streaming_alerts_match_batch(payments, tmp_path, as_if_large):
    crossings = find_first_crossings(payments, Threshold.of_euros(1000))
    expected = crossings.selectExpr(
        "client_id", "crossed_at", "crossing_cents / 100"
    ).dropna()
    assert run_with_restarts_and_replay(
        HighRollerAlerts(str(tmp_path)), payments, tmp_path
    ) == collect_sorted_rows(expected)


def test_streaming_lookback_features_match_batch(spark, awkward, tmp_path):
    casino = read_standard_table(spark, awkward, "casino_hourly")
    job = StreamingLookback(
        str(tmp_path), presets.CASINO.resolved(casino), WEEKLY_LOOKBACK
    )
    assert run_with_restarts_and_replay(job, casino, tmp_path) == collect_sorted_rows(
        segmented_lookback_features(spark, awkward)
    )


def test_alert_is_raised_corrected_and_withdrawn(spark, tmp_path):
    job = HighRollerAlerts(str(tmp_path))
    steps = [
        (("2021-01-05", 600), []),
        (("2021-01-09", 600), [(1, utc("2021-01-09"), 1200.0, "new", 1)]),
        (("2021-01-20", -900), [(1, utc("2021-01-09"), 1200.0, "new", 1)]),
        (("2021-01-02", 500), [(1, utc("2021-01-05"), 1100.0, "corrected", 3)]),
        (("2021-01-01", -800), [(1, None, None, "withdrawn", 4)]),
        ((None, 5000), [(1, None, None, "withdrawn", 4)]),
        (("2021-02-01", 1000.01), [(1, utc("2021-02-01"), 1000.01, "new", 6)]),
    ]
    for batch_id, ((event_time, amount), expected_changes) in enumerate(steps):
        job.apply(table(spark, FINANCE_SCHEMA, (1, event_time, amount, None)), batch_id)
        assert collect_sorted_rows(job.latest_changes(spark)) == expected_changes


def test_ingest_loads_files_once_and_rejects_malformed_files(spark, tmp_path):
    # The second file is deliberately truncated; all contents are synthetic.
    deliveries = [
        {
            "a.json": '{"n": 1}\n{"n": 1}',
            "b.json": '{"n": 2}\n{"n"',
            "c.json.tmp": '{"n": 3}',
        },
        {"d.json": '\r\n{"n": "four"}\r\n', "e.json": ""},
        {},
    ]
    job = ExportIngest(str(tmp_path), {"n": "bigint"})
    for batch_id, files in enumerate(deliveries):
        job.start(spark, write_files(tmp_path / "pay", files)).awaitTermination()
        delete_checkpoint_commit(tmp_path, batch_id)
    assert collect_sorted_rows(job.read(spark)) == [
        ("pay/a.json", 1),
        ("pay/a.json", 1),
        ("pay/d.json", None),
    ]
    assert collect_sorted_rows(job.rejected_files(spark)) == [("pay/b.json", 1)]


def test_ingest_loads_files_with_special_names_once(spark, tmp_path):
    job = ExportIngest(str(tmp_path), {"n": "bigint"})
    names = ["_a.json", "b.json", ".c.json", "2023-09-01T14:00.json"]
    for n, name in enumerate(names):
        job.start(
            spark, write_files(tmp_path / "pay", {name: f'{{"n": {n}}}'})
        ).awaitTermination()
    assert collect_sorted_rows(job.read(spark)) == sorted(
        (f"pay/{name}", n) for n, name in enumerate(names)
    )


def test_keyed_table_compacts_only_updated_partitions_at_max_versions(spark, tmp_path):
    schema = "key bigint, value bigint"
    partition_expr = F.col("key") % 2
    keyed_table = KeyedTable(
        str(tmp_path), "key bigint", "value bigint", partition_expr, max_versions=2
    )
    assert keyed_table.read(spark).isEmpty()
    expected = {}
    all_keys_df = spark.range(9).toDF("key")
    for batch_id, updates in enumerate(
        [{1: 1, 2: 2}, {}, {2: None, 3: 3}, {5: 5}, {1: 4}]
    ):
        for _ in range(2):
            keyed_table.upsert(table(spark, schema, *updates.items()), batch_id)
        assert (
            dict(
                collect_sorted_rows(
                    keyed_table.look_up(all_keys_df, before_batch=batch_id)
                )
            )
            == expected
        )
        expected |= updates
        assert dict(collect_sorted_rows(keyed_table.read(spark))) == expected
    assert parse_file_versions(keyed_table.read(spark).inputFiles()) == {
        (0, 0),
        (2, 0),
        (3, 1),
        (4, 1),
    }


def test_read_skips_uncommitted_batches(spark, tmp_path):
    batch_table = BatchPartitionedTable(str(tmp_path), "id bigint")
    for batch_id in range(2):
        batch_table.write(spark.range(1), batch_id)
    (tmp_path / "batch_id=1" / "_SUCCESS").unlink()
    assert collect_sorted_rows(batch_table.read(spark)) == [(0, 0)]
