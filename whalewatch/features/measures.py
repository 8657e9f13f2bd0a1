"""Infer the measures to aggregate from a table's schema.

Every feature is derived from two integer partial aggregates per measure: a total and a count. They
can be pre-aggregated and merged in any order, so results are exact and independent of partitioning.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import datetime
from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, FractionalType, IntegralType

from whalewatch.functions.literals import quoted
from whalewatch.functions.money import cents
from whalewatch.functions.times import parse_timestamp, utc
from whalewatch.operators.correlation import redundant_columns

_MEASURE_KIND_BY_TYPE = {
    FractionalType: "amount",
    IntegralType: "integer",
    BooleanType: "flag",
}
_AGGREGATES_BY_KIND = {
    "amount": {"sum": "double", "count": "bigint"},
    "integer": {"sum": "bigint", "count": "bigint"},
    "flag": {"sum": "bigint", "mean": "double"},
    "presence": {"count": "bigint"},
}


@dataclass(frozen=True)
class Measure:
    """A column to aggregate. Its kind is `amount`, `integer`, `flag` or `presence`."""

    column: str
    kind: str

    @property
    def aggregates(self) -> tuple[str, ...]:
        return tuple(_AGGREGATES_BY_KIND[self.kind])

    @property
    def is_numeric(self) -> bool:
        return self.kind in ("amount", "integer")

    def partials(self, slot: int) -> list[Column]:
        """Return the per-row partial aggregates `total_<slot>` and `count_<slot>`."""
        column = quoted(self.column)
        is_present = f"{column} IS NOT NULL"
        if self.kind == "amount":
            total = F.coalesce(cents(self.column), F.lit(0))
            is_present += f" AND NOT isnan({column})"
        elif self.kind == "presence":
            total = F.expr("0L")
        else:
            total = F.expr(f"coalesce(bigint({column}), 0L)")
        return [
            total.alias(f"total_{slot}"),
            F.expr(f"bigint({is_present}) AS count_{slot}"),
        ]

    def result(
        self, aggregate: str, slot: int, struct_column: str | None = None
    ) -> str:
        """Return SQL for a final aggregate from summed partials, optionally nested in a struct."""
        prefix = f"{struct_column}." if struct_column else ""
        total = f"{prefix}total_{slot}"
        count = f"{prefix}count_{slot}"
        if aggregate == "count":
            return count
        if aggregate == "mean":
            return f"try_divide({total}, {count})"
        return f"{total} / 100D" if self.kind == "amount" else total


@dataclass(frozen=True)
class ActivitySource:
    """Configuration for deriving features from one client activity table.

    Numeric and boolean columns are measures unless they are IDs, `excluded` or `slice_flags`.
    Columns in `counted` only get a non-null count. Each slice flag produces separate features
    for its true rows and its false rows. `measures` is populated by `resolved`.
    """

    name: str
    table: str
    time_column: str = "timestamp_hour"
    excluded: tuple[str, ...] = ()
    counted: tuple[str, ...] = ()
    slice_flags: tuple[str, ...] = ()
    measures: tuple[Measure, ...] = ()

    @classmethod
    def from_note(cls, metadata: Mapping[str, Any]) -> ActivitySource:
        """Deserialize a source from `dataclasses.asdict` output that was stored as JSON."""
        fields = {
            key: tuple(v) if isinstance(v, list) else v for key, v in metadata.items()
        }
        return cls(
            **fields | {"measures": tuple(Measure(**m) for m in metadata["measures"])}
        )

    def resolved(self, df: DataFrame) -> ActivitySource:
        """Return a copy with measures inferred from the schema of `df`, in column order."""
        skipped_columns = {*self.excluded, *self.counted, *self.slice_flags}
        measures = [
            Measure(field.name, kind)
            for field in df.schema
            for data_type, kind in _MEASURE_KIND_BY_TYPE.items()
            if isinstance(field.dataType, data_type)
            and field.name not in skipped_columns
            and not field.name.endswith("_id")
        ]
        measures += [Measure(column, "presence") for column in self.counted]
        return replace(self, measures=tuple(measures))

    def keeping(self, *columns: str) -> ActivitySource:
        """Return a copy with only the measures on the given columns."""
        return replace(
            self, measures=tuple(m for m in self.measures if m.column in columns)
        )

    def without(self, *columns: str) -> ActivitySource:
        """Return a copy without the measures on the given columns."""
        return replace(
            self, measures=tuple(m for m in self.measures if m.column not in columns)
        )

    @property
    def numeric_columns(self) -> list[str]:
        return [measure.column for measure in self.measures if measure.is_numeric]

    def has_time_text(self, df: DataFrame) -> bool:
        return dict(df.dtypes)[self.time_column] == "string"

    def event_time(self, df: DataFrame) -> Column:
        """Return the event time column of `df`, parsed if it is stored as a string."""
        timestamp = F.col(self.time_column)
        return parse_timestamp(timestamp) if self.has_time_text(df) else timestamp

    def partials(self) -> list[Column]:
        """Return the per-row partial aggregates of all measures, using each index as the slot."""
        return [
            col
            for slot, measure in enumerate(self.measures)
            for col in measure.partials(slot)
        ]

    def results(self) -> list[str]:
        """Return SQL for the `<measure>_<aggregate>` columns, computed from summed partials."""
        return [
            f"{measure.result(aggregate, slot)} AS {quoted(f'{measure.column}_{aggregate}')}"
            for slot, measure in enumerate(self.measures)
            for aggregate in measure.aggregates
        ]

    def result_types(self) -> dict[str, str]:
        """Map each column name in `results` to its SQL type."""
        return {
            f"{measure.column}_{aggregate}": sql_type
            for measure in self.measures
            for aggregate, sql_type in _AGGREGATES_BY_KIND[measure.kind].items()
        }


def get_partial_columns(df: DataFrame) -> list[str]:
    """Return the names of the partial aggregate columns (totals and counts) in `df`."""
    return [
        name for name in df.columns if name.rstrip("0123456789") in ("total_", "count_")
    ]


def sum_partials(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Group `df` by `keys` and sum its partial aggregates."""
    sums = [F.expr(f"sum({name}) AS {name}") for name in get_partial_columns(df)]
    return df.groupBy(*keys).agg(*sums)


def resolve_sources(
    tables: Mapping[str, DataFrame], sources: Sequence[ActivitySource]
) -> list[ActivitySource]:
    """Return the sources with measures inferred from their table schemas."""
    return [source.resolved(tables[source.table]) for source in sources]


def drop_correlated(
    tables: Mapping[str, DataFrame],
    sources: Sequence[ActivitySource],
    clients_df: DataFrame | None = None,
    until: datetime | None = None,
) -> list[ActivitySource]:
    """Drop numeric measures that are highly correlated with an earlier measure of the same source.

    Correlations can be restricted to the clients in `clients_df` and to rows before `until`.
    """

    def get_source_df(source: ActivitySource) -> DataFrame:
        df = tables[source.table]
        return df if until is None else df.filter(source.event_time(df) < utc(until))

    columns = {source.name: source.numeric_columns for source in sources}
    source_dfs = {source.name: get_source_df(source) for source in sources}
    redundant = (
        redundant_columns(source_dfs, columns, clients_df).filter("dropped").collect()
    )
    return [
        source.without(
            *(row.column_name for row in redundant if row.table_name == source.name)
        )
        for source in sources
    ]


def aggregate_per_client(df: DataFrame, source: ActivitySource) -> DataFrame:
    """Compute the source's aggregates per client over all rows, regardless of event time."""
    partials_df = df.filter("client_id IS NOT NULL").select(
        "client_id", *source.partials()
    )
    return sum_partials(partials_df, "client_id").selectExpr(
        "client_id", *source.results()
    )
