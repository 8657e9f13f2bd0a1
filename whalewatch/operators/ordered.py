"""Skew-safe, order-dependent operators that never process a large group in a single task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.operators.skew import get_hot_key_threshold, build_hot_key_predicate
from whalewatch.storage import materialize

# `monotonically_increasing_id` stores a row's offset within its partition in this many low bits.
_ROW_OFFSET_BITS = 33


def nulls_last(*columns: str) -> list[Column]:
    """Return ascending sort expressions for `columns`, with nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def first_n_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column], count: int = 1
) -> DataFrame:
    """Return the first `count` rows per key, with all columns and a 1-based `row_no`.

    Spark applies a small limit on `row_number` both before and after the shuffle, so each input
    partition shuffles at most `count` rows per key, regardless of skew.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("row_no", row_number).filter(F.col("row_no") <= count)


def with_global_row_number(
    df: DataFrame, order: Sequence[Column], limit: int | None = None
) -> DataFrame:
    """Add a 1-based global row number, `row_no`, optionally keeping only the first `limit` rows.

    Uses one distributed sort. Each row number is the row's offset within its partition plus the
    row count of all preceding partitions, which is broadcast as one row per partition.
    """
    if limit is not None and limit <= get_hot_key_threshold(df.sparkSession):
        df = df.orderBy(*order).limit(limit)
    sorted_df = _with_sort_position(df, order).withColumn(
        "_partition", F.shiftright("_position", _ROW_OFFSET_BITS)
    )
    preceding_window = Window.orderBy("_partition").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offsets_df = (
        sorted_df.groupBy("_partition")
        .count()
        .select(
            "_partition",
            F.coalesce(F.sum("count").over(preceding_window), F.lit(0)).alias(
                "_offset"
            ),
        )
    )
    row_offset = F.col("_position").bitwiseAND((1 << _ROW_OFFSET_BITS) - 1)
    numbered_df = sorted_df.join(F.broadcast(offsets_df), "_partition").select(
        (F.col("_offset") + row_offset + 1).alias("row_no"), *df.columns
    )
    return (
        numbered_df if limit is None else numbered_df.filter(F.col("row_no") <= limit)
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column],
    sums: Mapping[str, str] | None = None,
    fills: Mapping[str, str] | None = None,
    totals: Mapping[str, str] | None = None,
    probe: DataFrame | None = None,
) -> DataFrame:
    """Add `row_no` and the requested window aggregates, partitioned by `keys` and sorted by `order`.

    `sums` (running sums), `fills` (forward fills) and `totals` (per-key totals) each map an output
    column to its source column; summed columns must not contain nulls. Non-hot keys use a single
    window. Hot keys are range-partitioned, sorted and split into blocks, and each block is combined
    with the aggregates of the preceding blocks. `df` is scanned more than once, unless `probe`, a
    cheaper DataFrame to sample for hot keys, is given and has none.
    """
    aggregates = _RunningAggregates(
        {"row_no": "_one", **(sums or {})}, fills or {}, totals or {}
    )
    input_df = df.withColumn("_one", F.lit(1))
    output_columns = [
        *df.columns,
        *aggregates.sums,
        *aggregates.fills,
        *aggregates.totals,
    ]
    is_hot = build_hot_key_predicate(df if probe is None else probe, keys)
    if is_hot is None:
        return aggregates.in_one_window(input_df, keys, order).select(*output_columns)
    non_hot_df = aggregates.in_one_window(input_df.filter(~is_hot), keys, order)
    hot_df = aggregates.in_blocks(input_df.filter(is_hot), keys, order)
    return non_hot_df.select(*output_columns).union(hot_df.select(*output_columns))


class _RunningAggregates(NamedTuple):
    """The columns added by `with_running_aggregates`, with two equivalent implementations."""

    sums: Mapping[str, str]
    fills: Mapping[str, str]
    totals: Mapping[str, str]

    def in_one_window(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
    ) -> DataFrame:
        key_window = Window.partitionBy(*keys)
        running_window = key_window.orderBy(*order).rowsBetween(
            Window.unboundedPreceding, 0
        )
        return df.withColumns(
            {
                name: F.sum(column).over(running_window)
                for name, column in self.sums.items()
            }
            | {
                name: F.last(column, True).over(running_window)
                for name, column in self.fills.items()
            }
            | {
                name: F.sum(column).over(key_window)
                for name, column in self.totals.items()
            }
        )

    def in_blocks(
        self, df: DataFrame, keys: Sequence[str], order: Sequence[Column]
    ) -> DataFrame:
        # Using a struct as the join key makes the join null-safe.
        block_key = F.struct(
            *keys,
            F.expr(f"_position div {get_hot_key_threshold(df.sparkSession)} AS _no"),
        )
        sorted_df = _with_sort_position(df, [*keys, *order]).withColumn(
            "_block", block_key
        )
        block_running_df = self._replace(totals={}).in_one_window(
            sorted_df, ["_block"], ["_position"]
        )
        return block_running_df.join(
            self._carried(sorted_df, keys), "_block"
        ).withColumns(
            {name: F.col(name) + F.zeroifnull(f"_before_{name}") for name in self.sums}
            | {name: F.coalesce(name, f"_before_{name}") for name in self.fills}
        )

    def _carried(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return, per block, the sums and fills over its key's preceding blocks and the key's totals."""
        block_aggregates_df = df.groupBy("_block").agg(
            *(
                F.sum(column).alias(name)
                for name, column in {**self.sums, **self.totals}.items()
            ),
            *(
                F.max_by(column, F.when(F.isnotnull(column), F.col("_position"))).alias(
                    name
                )
                for name, column in self.fills.items()
            ),
        )
        key_window = Window.partitionBy(*(F.col("_block")[key] for key in keys))
        preceding_window = key_window.orderBy("_block._no").rowsBetween(
            Window.unboundedPreceding, -1
        )
        return block_aggregates_df.select(
            "_block",
            *(
                F.sum(name).over(preceding_window).alias(f"_before_{name}")
                for name in self.sums
            ),
            *(
                F.last(name, True).over(preceding_window).alias(f"_before_{name}")
                for name in self.fills
            ),
            *(F.sum(name).over(key_window).alias(name) for name in self.totals),
        )


def _with_sort_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Sort globally and add `_position`, which increases with `order` but is not consecutive.

    Ties are broken by input partition ID, which distributes large runs of equal rows across tasks
    and is deterministic on task retry. Checkpointing keeps the positions stable.
    """
    partitioned_df = df.withColumn(
        "_origin", F.spark_partition_id()
    ).repartitionByRange(*order, "_origin")
    sorted_df = partitioned_df.sortWithinPartitions(*order).drop("_origin")
    return materialize(
        sorted_df.withColumn("_position", F.monotonically_increasing_id())
    )
