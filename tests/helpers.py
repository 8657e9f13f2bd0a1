"""Helpers for building small test inputs and comparing results."""

from __future__ import annotations

from collections.abc import Mapping
from contextlib import redirect_stdout
from io import StringIO
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from whalewatch.functions.times import utc
from whalewatch.operators.skew import HOT_KEY_SETTING

# Forces small tables through the code paths normally used only for large or skewed data.
LARGE_SCALE_CONF = {HOT_KEY_SETTING: "25", "spark.sql.autoBroadcastJoinThreshold": "-1"}

ARROW_TYPES = {
    "bigint": pa.int64(),
    "boolean": pa.bool_(),
    "double": pa.float64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

FINANCE_SCHEMA = "client_id bigint, timestamp_hour timestamp, deposit_eur double, withdrawal_eur double"


def table(spark: SparkSession, schema: str, *rows: tuple) -> DataFrame:
    """Create a DataFrame from the given rows, parsing timestamps from ISO strings in UTC."""
    columns = {}
    for index, (name, dtype) in enumerate(field.split() for field in schema.split(",")):
        values = [row[index] for row in rows]
        if dtype == "timestamp":
            values = [value and utc(value) for value in values]
        columns[name] = pa.array(values, ARROW_TYPES[dtype])
    return spark.createDataFrame(pa.table(columns))


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, nulls last, with timestamps as UTC datetimes."""
    result = (df.select(*columns) if columns else df).toArrow()
    return sort_rows(zip(*result.to_pydict().values()))


def sort_rows(rows) -> list[tuple]:
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def write_files(folder: Path, contents: Mapping[str, str]) -> str:
    for name, text in contents.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(text.encode())
    return str(folder)


def list_data_files(folder: Path) -> dict[str, set[str]]:
    """Return the Parquet file names in each partition directory of a table."""
    return {
        partition.name: {f.name for f in partition.glob("*.parquet")}
        for partition in folder.glob("*=*")
    }


def run_sql(sql: str, folder: str) -> pa.Table:
    """Run a DuckDB query with the tables in a catalog directory registered as views."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            connection.sql(f"CREATE VIEW {path.stem} AS SELECT * FROM '{path}'")
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that `df` and the DuckDB query have the same schema and rows, ignoring row order."""
    actual, expected = (
        _normalize_for_comparison(result)
        for result in (df.toArrow(), run_sql(sql, folder))
    )
    assert actual.schema == expected.schema
    assert actual.num_rows == expected.num_rows
    for name in actual.column_names:
        if pa.types.is_floating(actual[name].type):
            assert actual[name].is_null().equals(expected[name].is_null()), name
            np.testing.assert_allclose(
                actual[name], expected[name], 1e-10, 1e-12, err_msg=name
            )
        else:
            assert actual[name].equals(expected[name]), name


def get_query_plan(df: DataFrame, mode: str = "formatted") -> str:
    with redirect_stdout(StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def reference_roc_auc(scores: DataFrame) -> float:
    """Compute ROC AUC by brute force, comparing every positive with every negative."""
    label, prob = map(np.array, zip(*collect_sorted_rows(scores, "label", "prob")))
    return float((np.sign(prob[label][:, None] - prob[~label]).mean() + 1) / 2)


def _normalize_for_comparison(result: pa.Table) -> pa.Table:
    normalized = pa.table(
        {
            name: (
                column.cast(pa.int64())
                if pa.types.is_timestamp(column.type)
                else column
            )
            for name, column in zip(result.column_names, result.columns)
        }
    )
    sort_columns = sorted(
        normalized.column_names,
        key=lambda name: pa.types.is_floating(normalized[name].type),
    )
    return normalized.sort_by([(name, "ascending") for name in sort_columns])
