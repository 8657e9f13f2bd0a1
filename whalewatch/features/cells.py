"""Intermediate representations used to build a feature table from activity data.

- *Events* are the rows of all sources in one narrow table: `client_id`, `event_time`, each
  measure's partial aggregates, and the row's segments. A segment is a source or a slice of it.
- *Cells* are the partial aggregates summed by client, point in time, segment and `window_no`.
  Empty windows have no cell.
- A feature table has a column per segment, measure, aggregate and window. It is sparse, so cells
  stay packed in one map column through joins and sorts and are unpacked last.
- Models consume the same features as one array, built directly from the map to avoid creating
  hundreds of intermediate columns.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping, Sequence
from itertools import accumulate, groupby
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.features.measures import ActivitySource, Measure, get_partial_columns
from whalewatch.functions.literals import quoted
from whalewatch.functions.numbers import zero_if_missing
from whalewatch.operators.relational import union_by_name


class Segment(NamedTuple):
    """The rows of a source, optionally filtered to those where `flag` equals `value`."""

    source: ActivitySource
    flag: str | None = None
    value: str | None = None

    @property
    def slice_name(self) -> str | None:
        return self.flag and f"{self.flag}_{self.value}"


class Feature(NamedTuple):
    """A feature column and the location of its partial aggregates in the packed cells."""

    name: str
    origin: str
    measure: Measure
    aggregate: str
    cell_no: int
    slot: int


def list_segments(sources: Sequence[ActivitySource]) -> list[Segment]:
    """Return all segments of the sources. The `segment` column is an index into this list."""
    segments = []
    for source in sources:
        slices = [
            (flag, value) for flag in source.slice_flags for value in ("true", "false")
        ]
        segments += [Segment(source, *flag_value) for flag_value in slices] or [
            Segment(source)
        ]
    return segments


def with_event_time(df: DataFrame, source: ActivitySource) -> DataFrame:
    """Add `event_time` to a source table and drop rows with a null client ID or event time."""
    event_time = source.event_time(df)
    if source.has_time_text(df):
        # Wrap in a generator so the string is parsed once, not again in each pushed-down filter.
        event_time = F.explode(F.array(event_time))
    timestamped_df = df.withColumn("event_time", event_time)
    return timestamped_df.filter("client_id IS NOT NULL AND event_time IS NOT NULL")


def build_activity_events(
    tables: Mapping[str, DataFrame], sources: Sequence[ActivitySource]
) -> DataFrame:
    """Union resolved sources into events, one per row with a non-null client ID and event time."""
    all_segments = list_segments(sources)

    def build_source_events(source: ActivitySource) -> DataFrame:
        offset = all_segments.index(list_segments([source])[0])
        # Each flag has two consecutive segments, the true one first; a null flag yields null.
        segment_exprs = [
            f"{offset + 2 * i} + int(NOT {quoted(flag)})"
            for i, flag in enumerate(source.slice_flags)
        ]
        return with_event_time(tables[source.table], source).select(
            "client_id",
            "event_time",
            *(
                F.expr(f"{expr} AS segment_{i}")
                for i, expr in enumerate(segment_exprs or [offset])
            ),
            *source.partials(),
        )

    return union_by_name(map(build_source_events, sources))


def get_segment_columns(df: DataFrame) -> list[str]:
    """Return the names of the event columns that hold a nullable segment index."""
    return [name for name in df.columns if name.startswith("segment_")]


def explode_segments(df: DataFrame) -> DataFrame:
    """Unpivot the segment columns into `segment`, with one row per non-null value."""
    columns = get_segment_columns(df)
    stacked_df = df.selectExpr(
        "*", f"stack({len(columns)}, {', '.join(columns)}) AS segment"
    )
    return stacked_df.filter("segment IS NOT NULL").drop(*columns)


def lookup_name(names: Iterable[str | None], index_column: str) -> Column:
    """Look up a name by the 0-based index in `index_column`."""
    return F.get(F.lit(list(names)), index_column)


def label_source_cells(
    cells_df: DataFrame,
    keys: Sequence[str],
    source: ActivitySource,
    windows: Iterable[str],
) -> DataFrame:
    """Return a source's cells with `window_name`, `slice_name` (if sliced) and final aggregates."""
    labels = {"window_name": lookup_name(windows, "window_no")}
    if source.slice_flags:
        labels["slice_name"] = lookup_name(
            (segment.slice_name for segment in list_segments([source])), "segment"
        )
    return cells_df.withColumns(labels).selectExpr(*keys, *labels, *source.results())


def list_features(
    sources: Sequence[ActivitySource], windows: Sequence[str]
) -> list[Feature]:
    """Return all features, named `<source>_<measure>_<aggregate>_<window>[_<slice>]`."""
    features = [
        Feature(
            "_".join(
                filter(
                    None, (source.name, measure.column, aggregate, window, flag, value)
                )
            ),
            source.name,
            measure,
            aggregate,
            segment_no * len(windows) + window_no,
            slot,
        )
        for segment_no, (source, flag, value) in enumerate(list_segments(sources))
        for slot, measure in enumerate(source.measures)
        for aggregate in measure.aggregates
        for window_no, window in enumerate(windows)
    ]
    duplicates = [
        name for name, count in Counter(f.name for f in features).items() if count > 1
    ]
    if duplicates:
        raise ValueError(f"feature names clash, among them {duplicates[0]}")
    return features


def pack_cells(
    cells_df: DataFrame,
    keys: Sequence[str],
    window_count: int,
    payload: Column | None = None,
) -> DataFrame:
    """Collect cells into one `cells` map per key, with at most one entry per segment and window.

    `payload` sets the map values. It defaults to the partial aggregates that `unpack_cells` reads.
    """
    payload = F.struct(*get_partial_columns(cells_df)) if payload is None else payload
    entry = F.struct(F.expr(f"segment * {window_count} + window_no"), payload)
    return cells_df.groupBy(*keys).agg(
        F.map_from_entries(F.collect_list(entry)).alias("cells")
    )


def pivot_cells(
    df: DataFrame, keys: Sequence[str], window_count: int, segment_count: int = 1
) -> DataFrame:
    """Pivot cells into a dense array per key. Faster than `pack_cells` when there are few cells.

    `df` may contain multiple rows per cell; they are summed.
    """

    def build_cell_sql(cell_no: int) -> str:
        in_cell = f"segment * {window_count} + window_no = {cell_no}"
        sums = (
            f"sum(if({in_cell}, {name}, NULL)) AS {name}"
            for name in get_partial_columns(df)
        )
        return f"struct({', '.join(sums)})"

    cells_sql = ", ".join(map(build_cell_sql, range(segment_count * window_count)))
    return df.groupBy(*keys).agg(F.expr(f"array({cells_sql}) AS cells"))


def join_cells(df: DataFrame, packed_df: DataFrame) -> DataFrame:
    """Left-join `df` to the output of `pack_cells` on its grouping keys.

    Cells are already partitioned by client. Other join keys use a single-value range predicate,
    since an equality would make them shuffle keys and force another shuffle. Spark's size estimates
    ignore the fan-out from events to cells, so a sort-merge hint prevents a broadcast join.
    """
    aliases = {key: f"_of_{key}" for key in packed_df.drop("cells").columns}
    range_keys = [key for key in aliases if key != "client_id"]
    conditions = [
        F.col("client_id") == F.col(aliases["client_id"]),
        *(
            F.col(key).between(F.col(aliases[key]), F.col(aliases[key]))
            for key in range_keys
        ),
    ]
    joined_df = df.join(
        packed_df.withColumnsRenamed(aliases).hint("merge"), conditions, "left"
    )
    return joined_df.drop(*aliases.values())


def has_source_activity(source_name: str, features: Sequence[Feature]) -> Column:
    """Return whether a row's `cells` map contains any activity from the given source."""
    cell_numbers = sorted(
        {feature.cell_no for feature in features if feature.origin == source_name}
    )
    if not cell_numbers:
        raise ValueError(f"no source named {source_name!r} has features")
    return F.arrays_overlap(F.map_keys("cells"), F.lit(cell_numbers))


def unpack_cells(packed_df: DataFrame, features: Sequence[Feature]) -> DataFrame:
    """Replace the `cells` map with feature columns, which are null for missing cells."""
    other_columns = [quoted(name) for name in packed_df.columns if name != "cells"]
    cell_numbers = sorted({feature.cell_no for feature in features})
    lookups = [f"cells[{cell_no}] AS _cell_{cell_no}" for cell_no in cell_numbers]
    feature_exprs = [
        f"{feature.measure.result(feature.aggregate, feature.slot, f'_cell_{feature.cell_no}')}"
        f" AS {quoted(feature.name)}"
        for feature in features
    ]
    return packed_df.selectExpr(*other_columns, *lookups).selectExpr(
        *other_columns, *feature_exprs
    )


def build_cell_payload(sources: Sequence[ActivitySource]) -> Column:
    """Encode a cell's final aggregates with `zero_if_missing`, for use by `build_feature_array`."""

    def build_values_sql(source: ActivitySource) -> str:
        return ", ".join(
            zero_if_missing(measure.result(aggregate, slot))
            for slot, measure in enumerate(source.measures)
            for aggregate in measure.aggregates
        )

    end_offsets = accumulate(len(list_segments([source])) for source in sources)
    branches = (
        f"WHEN segment < {end} THEN array({build_values_sql(source)})"
        for source, end in zip(sources, end_offsets)
    )
    return F.expr(f"CASE {' '.join(branches)} END")


def pack_feature_columns(features: Sequence[Feature]) -> Column:
    """Pack feature columns into a `cells` map for `build_feature_array`, omitting all-null cells."""
    entries = []
    for cell_no, group in groupby(
        sort_features_by_cell(features), lambda feature: feature.cell_no
    ):
        columns = [quoted(feature.name) for feature in group]
        has_value = (
            f"coalesce({', '.join(f'double({name})' for name in columns)}) IS NOT NULL"
        )
        values = ", ".join(map(zero_if_missing, columns))
        entries.append(
            f"if({has_value}, array(struct({cell_no}, array({values}))), array())"
        )
    # Filtering a single array instead would force interpreted evaluation of every column expression.
    return F.expr(f"map_from_entries(concat({', '.join(entries)}))")


def sort_features_by_cell(features: Sequence[Feature]) -> list[Feature]:
    """Sort features by cell number, matching the element order of `build_feature_array`."""
    return sorted(features, key=lambda feature: feature.cell_no)


def count_features_per_cell(features: Sequence[Feature]) -> list[int]:
    """Return the number of features in each cell, indexed by cell number."""
    counts = Counter(feature.cell_no for feature in features)
    return [counts[cell_no] for cell_no in range(max(counts) + 1)]


def build_feature_array(features: Sequence[Feature]) -> Column:
    """Flatten a `cells` map of `build_cell_payload` values into an array, zero-filling missing cells."""
    widths = ", ".join(map(str, count_features_per_cell(features)))
    cell_lambda = "(width, cell_no) -> coalesce(own[cell_no], array_repeat(0D, width))"
    # Bind the map to a lambda variable; otherwise a computed map is inlined and rebuilt per cell.
    row_lambda = f"own -> flatten(transform(array({widths}), {cell_lambda}))"
    return F.expr(f"transform(array(cells), {row_lambda})[0]")
