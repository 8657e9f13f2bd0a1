"""Tests for readers and writers. All file contents, including the malformed ones, are synthetic."""

from __future__ import annotations

import json
import uuid
from datetime import datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from tests.helpers import collect_sorted_rows, table, write_files
from whalewatch.functions.times import utc
from whalewatch.queries.deposits import horizon_cutoff
from whalewatch.sources.catalog import Catalog
from whalewatch.sources.tables import load_tables, union_tables, write_table
from whalewatch.storage import (
    materialize,
    read_json,
    new_scratch_dir,
    settings,
    stored,
    workspace,
    write_json_atomic,
)

VALID_JSON_OBJECTS = [
    "{}",
    ' {"a": 1}\t\r',
    '{"a": 1, "a": 2}',
    '{"a": {"b": [1, "}"]}}',
    '{"a": "\\u00e9 "}',
]
INVALID_JSON_OBJECTS = [
    *(
        '{"a": 1',
        '{"a": 1} x',
        '{"a": 1}{"a": 2}',
        '{"a": 1},{"a": 2}',
        '{"a": 1},',
        '{"a": 1}}',
    ),
    *('{"a": 1}]', '{"a": 1}]}', '{"a": 1}],"x":[{}', '{"a": 1},7', '[{"a": 1}]'),
    *("null", "7", '""'),
    *(
        "{'a': 1}",
        "{a: 1}",
        '{"a": NaN}',
        '{"a": 01}',
        '{"a": 1,}',
        '{"a": "\t"}',
        "retrying",
    ),
]


@pytest.fixture
def delivery(tmp_path):
    return write_files(
        tmp_path / "delivery",
        {
            "pay/1.json": '{"id": 1, "sum": 2, "at": "2023-09-01 14:00:00 UTC", "odd": 1}\n'
            * 2,
            "pay/2.json": '{"sum": 2.5, "id": null, "odd": "n/a", "a.b": true, "never": null}',
            "pay/3.json": '{"only_here": 1}\nbroken',
            "pay/4.json": "",
            "pay/5.JSON": '{"id": 5}',
            "pay/6.json.tmp": '{"id": 6}',
            "hopeless/1.json": "broken",
            "skipped/1.json": '{"id": 7}',
            "lists/1.csv": "client_id,note",
        },
    )


EDGE_CASE_NAMES = [
    "a",
    "_b",
    ".c",
    "2023-09-01T14:00",
    "%5Fb",
    "_x=1",
    "_metadata",
    "",
    "[d]* é:+%",
]


def test_write_table_does_not_overwrite_unrelated_files(spark, tmp_path):
    directory = write_files(tmp_path, {"notes.txt": "keep me"})
    for path in (directory, f"{directory}/notes.txt"):
        with pytest.raises(FileExistsError):
            write_table(spark.range(1), path)
    assert (tmp_path / "notes.txt").read_text() == "keep me"


def test_load_tables_skips_and_reports_unreadable_tables(spark, tmp_path):
    write_table(
        table(spark, "id bigint, kind string", (1, "a")), str(tmp_path / "one.parquet")
    )
    write_table(table(spark, "id bigint", (2,)), str(tmp_path / "two"))
    write_files(tmp_path, {"broken": "plain text", "junk/readme.txt": "plain text"})
    tables, unreadable = load_tables(spark, str(tmp_path))
    assert unreadable == ["broken", "junk"]
    assert collect_sorted_rows(union_tables(tables, "name")) == [
        ("one", 1, "a"),
        ("two", 2, None),
    ]


def test_catalog_reads_naive_timestamps_as_utc(spark, tmp_path):
    pq.write_table(
        pa.table({"at": [datetime(2021, 7, 1, 12)]}), tmp_path / "naive.parquet"
    )
    catalog = Catalog(spark, str(tmp_path))
    assert collect_sorted_rows(catalog["naive"]) == [(utc("2021-07-01 12:00"),)]
    assert catalog.get("absent") is None


def test_intermediate_results_are_written_to_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    existing_checkpoints = set(Path(checkpoint_dir).glob("*/rdd-*"))
    materialized_df = materialize(spark.range(5))
    assert set(Path(checkpoint_dir).glob("*/rdd-*")) - existing_checkpoints
    assert materialized_df.count() == 5

    json_path = f"{new_scratch_dir(spark, 'note')}.json"
    write_json_atomic(spark, json_path, {"é": [1]})
    assert json_path.startswith(checkpoint_dir) and read_json(spark, json_path) == {
        "é": [1]
    }


@pytest.fixture
def database(spark, finance):
    """Create an in-memory Derby database with the finance rows and one row with a null client ID."""
    spark._jvm.System.setProperty(
        "derby.stream.error.method", "java.io.Writer.nullWriter"
    )
    jdbc_options = {"url": f"jdbc:derby:memory:test{uuid.uuid4().hex};create=true"}
    payments_df = finance.unionByName(
        table(spark, "deposit_eur double", (1.5,)), allowMissingColumns=True
    )
    timestamp_ntz = F.expr(
        "timestampadd(MICROSECOND, unix_micros(timestamp_hour), TIMESTAMP_NTZ '1970')"
    )
    ntz_df = payments_df.withColumn("timestamp_hour", timestamp_ntz)
    ntz_df.write.format("jdbc").options(**jdbc_options, dbtable="payments").save()
    return jdbc_options, payments_df


def test_workspace_cleans_up_only_its_own_tables(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    with pytest.raises(RuntimeError), workspace(spark) as temp_workspace:
        result = stored(temp_workspace.store(spark.range(5)), "result")
        assert list(checkpoint_dir.glob("workspace-*/*/*.parquet"))
        raise RuntimeError
    assert not list(checkpoint_dir.glob("workspace-*")) and result.count() == 5
