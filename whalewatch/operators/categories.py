"""Counting, ranking and encoding of categorical string columns of any cardinality."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.functions.literals import quoted
from whalewatch.functions.numbers import percentage
from whalewatch.operators.ordered import with_running_aggregates
from whalewatch.operators.relational import fill_null_strings
from whalewatch.operators.skew import join_lookup
from whalewatch.storage import materialize

UNSEEN_CODE = 0


def count_categories(
    df: DataFrame, columns: Sequence[str], by: Sequence[str] = ()
) -> DataFrame:
    """Return the row `count` per group, `column_name` and non-null `category`."""
    return (
        df.unpivot(list(by), list(columns), "column_name", "category")
        .filter("category IS NOT NULL")
        .groupBy(*by, "column_name", "category")
        .count()
    )


def frequency_sort_order() -> list[Column]:
    """Return sort keys for `count_categories`: descending count, ties in code point order."""
    return [F.desc("count"), F.asc("category")]


def rank_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `count_categories` with `count_rank`, the 1-based frequency rank within each column."""
    counts = materialize(count_categories(df, columns))
    ranked = with_running_aggregates(counts, ["column_name"], frequency_sort_order())
    return ranked.withColumn("count_rank", F.col("row_no").cast("int")).drop("row_no")


def top_category_shares(df: DataFrame, column: str, n: int) -> DataFrame:
    """Return the `n` most frequent categories, ranked, with `share_pct` of their combined count."""
    top_df = count_categories(df, [column]).orderBy(*frequency_sort_order()).limit(n)
    window = Window.partitionBy("column_name")
    return top_df.select(
        "category",
        F.row_number()
        .over(window.orderBy(*frequency_sort_order()))
        .alias("count_rank"),
        "count",
        percentage("count", F.sum("count").over(window)).alias("share_pct"),
    )


def distinct_and_mode_aggs(columns: Sequence[str]) -> list[Column]:
    """Build `<column>_distinct` and `<column>_mode` aggregates over `count_categories` output.

    Ties for the mode go to the smallest category. Each aggregate buffers a single value per group,
    whereas `mode` and `collect_set` would buffer all of the group's categories.
    """
    aggregates = []
    for column in columns:
        matches_column = F.col("column_name") == column
        most_frequent = F.min(
            F.when(matches_column, F.expr("(-count AS rarity, category)"))
        )
        aggregates.append(F.count_if(matches_column).alias(f"{column}_distinct"))
        aggregates.append(most_frequent["category"].alias(f"{column}_mode"))
    return aggregates


def encode_categories(
    df: DataFrame, train_df: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the `category`, `code` and `seen` (in `train_df`) flag per row of `df` and column.

    Nulls become the category `missing`. Codes are frequency ranks in the training data, and unseen
    categories get `UNSEEN_CODE`. The vocabulary is never collected, so it can be of any size.
    """
    vocabulary = rank_categories(fill_null_strings(train_df.select(*columns)), columns)
    unpivoted_df = fill_null_strings(
        df.unpivot(key, list(columns), "column_name", "category")
    )
    return join_lookup(
        unpivoted_df, vocabulary, ["column_name", "category"], "left"
    ).selectExpr(
        quoted(key),
        "column_name",
        "category",
        "count_rank IS NOT NULL AS seen",
        f"coalesce(count_rank, {UNSEEN_CODE}) AS code",
    )
