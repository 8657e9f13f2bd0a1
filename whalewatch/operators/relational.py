"""Schema-driven DataFrame helpers shared by several jobs."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.types import DataType, StringType

MISSING_CATEGORY = "missing"


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, keeping duplicates and filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def columns_of_type(df: DataFrame, *types: type[DataType]) -> list[str]:
    """Return the names of the columns matching any of the given types, in schema order."""
    return [field.name for field in df.schema if isinstance(field.dataType, types)]


def fill_null_strings(df: DataFrame) -> DataFrame:
    """Replace nulls with the category `missing` in every string column."""
    return df.fillna(MISSING_CATEGORY, columns_of_type(df, StringType))
