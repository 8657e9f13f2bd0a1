"""Tests for the export-to-prediction pipeline and the CLI. All input rows are synthetic."""

from __future__ import annotations

import json

import pytest

from tests.helpers import collect_sorted_rows, table, write_files
from whalewatch import cli
from whalewatch.queries import deposits, evaluation, features
from whalewatch.queries.distributions import monthly_deposits
from whalewatch.sources.catalog import Catalog

NEW_CLIENT_ID = 42


def make_deposit_json_line(day: int, amount: float) -> str:
    timestamp = f"2023-09-{day:02} 14:00:00 UTC"
    return (
        json.dumps(
            {
                "client_id": NEW_CLIENT_ID,
                "timestamp_hour": timestamp,
                "deposit_eur": amount,
            }
        )
        + "\n"
    )


@pytest.fixture
def delivery(tmp_path):
    return write_files(
        tmp_path / "delivery",
        {
            "client_details/1.json": (
                json.dumps({"id": NEW_CLIENT_ID, "age": 30}) + "\n"
            )
            * 2,
            "finance_hourly/1.json": make_deposit_json_line(1, 10) * 2
            + make_deposit_json_line(30, 5),
            "finance_hourly/2.json": make_deposit_json_line(2, 700) + "cut off",
        },
    )


def test_cli_query_writes_result_to_target(spark, tiny, tmp_path):
    cli.main(["query", tiny, "monthly_deposits", "--target", str(tmp_path)])
    assert collect_sorted_rows(
        spark.read.parquet(str(tmp_path))
    ) == collect_sorted_rows(monthly_deposits(spark, tiny))


def test_cli_ingest_uses_standard_schemas(spark, delivery, tmp_path):
    cli.main(
        ["ingest", delivery, str(tmp_path / "catalog"), "--skip", "client_details"]
    )
    ingested_df = Catalog(spark, str(tmp_path / "catalog"))["finance_hourly"]
    assert collect_sorted_rows(ingested_df, "deposit_eur", "cashback_eur") == [
        (5.0, None),
        (10.0, None),
        (10.0, None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        deposits.client_anchor_table,
        deposits.client_deposit_table,
        evaluation.operating_point_report,
        evaluation.prediction_export,
        features.snapshot_rerun,
    ],
)
def test_rerun_overwrites_previous_output(spark, tiny, tmp_path, job):
    first_run_rows = collect_sorted_rows(job(spark, tiny, str(tmp_path)))
    first_run_files = set(tmp_path.rglob("part-*"))
    assert collect_sorted_rows(job(spark, tiny, str(tmp_path))) == first_run_rows != []
    assert first_run_files and not any(file.exists() for file in first_run_files)
