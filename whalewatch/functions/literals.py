"""Helpers for embedding identifiers and small configuration lists in a query plan."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name as a SQL identifier, handling dots and backticks."""
    return "`" + name.replace("`", "``") + "`"


def literal_rows(rows: Iterable[Sequence[Any]], **types: str) -> Column:
    """Build a constant array of structs from configuration rows, for use with `inline`.

    `types` maps each field name to its SQL type, in the order of the row values.
    """
    records = [dict(zip(types, row, strict=True)) for row in rows]
    fields = ", ".join(f"{name}: {sql_type}" for name, sql_type in types.items())
    return F.from_json(F.lit(json.dumps(records)), f"array<struct<{fields}>>")


def literal_table(
    spark: SparkSession, rows: Iterable[Sequence[Any]], **types: str
) -> DataFrame:
    """Build a DataFrame from configuration rows; see `literal_rows`."""
    return spark.range(0, 1, 1, 1).select(F.inline(literal_rows(rows, **types)))
