"""Shared utilities for word-level and byte-level duplicate passage detection.

Both work by elimination. Every window starts as a duplicate candidate, each stage proves some
windows unique, and the remaining windows are duplicates. Only values that occur once are joined
back to their document, so a passage with a billion copies is pre-aggregated to a count before
every shuffle and never takes part in a join.

A **passage** is a span of a document whose windows are all still candidates. It has the
document's `ROW_KEY`, its `offset` in the document, its `body`, and the `copies` it represents.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.arrays import to_list_array, flatten, owners
from whalewatch.llm.rows import ROW_KEY, ROW_KEY_SCHEMA, row_key
from whalewatch.llm.texts import ByteBatch, WordBatch
from whalewatch.llm.windows import merge_runs_into_spans, get_complement_runs
from whalewatch.llm.workers import Columns, map_batches

PASSAGE_KEY = [*ROW_KEY, "offset"]
PASSAGE_KEY_SCHEMA = f"{ROW_KEY_SCHEMA}, offset bigint"
# `run` packs the document offset of a run's first window (high bits) and its length (low bits).
RUN_SCHEMA = f"{PASSAGE_KEY_SCHEMA}, copies bigint, run bigint"
_RUN_BITS = 32


@dataclass(frozen=True)
class SlidingWindows:
    """Sliding windows of `length` consecutive `units`, with transformations for words or bytes."""

    units: type[WordBatch] | type[ByteBatch]
    length: int

    def __post_init__(self) -> None:
        if self.length < 1:
            raise ValueError("a window must have a length of at least 1")

    @property
    def passage_schema(self) -> str:
        return f"{PASSAGE_KEY_SCHEMA}, copies bigint, body {self.units.spark_type}"

    def whole_documents(self, docs: DataFrame, *extra_cols: Column) -> DataFrame:
        """Convert each document to a single passage, including any `extra_cols`."""
        return docs.select(
            *extra_cols,
            *row_key(),
            F.lit(0).cast("bigint").alias("offset"),
            F.lit(1).cast("bigint").alias("copies"),
            F.col("text").cast("string").cast(self.units.spark_type).alias("body"),
        )

    def survivors(self, batch: pa.RecordBatch) -> Columns:
        """Return the candidate passages left after excluding the runs in the `unique` column."""
        units = self.units(batch["body"])
        starts, stops = self._open_runs(batch, units.bounds)
        return self.cut(batch, units, starts, stops)

    def cut(
        self,
        batch: pa.RecordBatch,
        units: WordBatch | ByteBatch,
        starts: np.ndarray,
        stops: np.ndarray,
    ) -> Columns:
        """Extract one passage per run of windows from a batch of passages."""
        columns, doc_offsets = _locate_positions(batch, units.bounds, starts)
        return columns | {
            "offset": doc_offsets,
            "body": units.cut(starts, stops + self.length - 1),
        }

    def remove_repeats(
        self,
        docs: DataFrame,
        unique_run_dfs: Sequence[DataFrame],
        keep_cols: Sequence[str],
    ) -> DataFrame:
        """Remove every unit covered by a window that is not marked unique in any of `unique_run_dfs`.

        Returns `keep_cols`, the remaining `text`, the original `size` and the `removed` spans.
        """
        unique_runs = (
            reduce(DataFrame.union, unique_run_dfs)
            .repartition(*ROW_KEY)
            .groupBy(*ROW_KEY)
            .agg(F.flatten(F.collect_list("unique")).alias("unique"))
        )
        passages = self.whole_documents(docs, F.struct(*keep_cols).alias("kept"))
        return map_batches(
            passages.join(unique_runs, ROW_KEY, "left"),
            self._without_repeats,
            f"{passages.select('kept').schema.toDDL()}, text {self.units.spark_type}, size bigint, "
            "removed array<struct<start: bigint, stop: bigint>>",
        ).select("kept.*", "text", "size", "removed")

    def _open_runs(
        self, batch: pa.RecordBatch, bounds: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        runs, run_bounds = flatten(batch["unique"])
        doc_offsets, lengths = np.divmod(runs.to_numpy(), 1 << _RUN_BITS)
        starts = (
            doc_offsets + (bounds[:-1] - batch["offset"].to_numpy())[owners(run_bounds)]
        )
        return get_complement_runs(starts, starts + lengths, bounds, self.length)

    def _without_repeats(self, batch: pa.RecordBatch) -> Columns:
        units = self.units(batch["body"])
        bounds = units.bounds
        starts, stops = merge_runs_into_spans(
            *self._open_runs(batch, bounds), bounds, self.length
        )
        doc_starts = bounds[owners(bounds, starts)]
        spans = pa.StructArray.from_arrays(
            [starts - doc_starts, stops - doc_starts], ["start", "stop"]
        )
        kept_starts, kept_stops = get_complement_runs(starts, stops, bounds, 1)
        kept_segments = to_list_array(
            units.cut(kept_starts, kept_stops), np.searchsorted(kept_starts, bounds)
        )
        return {
            "kept": batch["kept"],
            "text": pc.binary_join(kept_segments, units.separator),
            "size": np.diff(bounds),
            "removed": to_list_array(spans, np.searchsorted(starts, bounds)),
        }


def build_run_columns(
    batch: pa.RecordBatch, bounds: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> Columns:
    """Encode runs of windows in a batch of passages as `RUN_SCHEMA` columns."""
    columns, doc_offsets = _locate_positions(batch, bounds, starts)
    return columns | {"run": doc_offsets << _RUN_BITS | (stops - starts)}


def sum_copies_by_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Group by `keys`, summing `copies` and taking the other columns from an arbitrary row."""
    other_cols = [name for name in df.columns if name not in (*keys, "copies")]
    return df.groupBy(*keys).agg(
        F.sum("copies").alias("copies"),
        *(F.first(name).alias(name) for name in other_cols),
    )


def find_runs_with_unique_probe(
    probes: DataFrame, fingerprint_cols: Sequence[str]
) -> DataFrame:
    """Apply `collect_unique_runs` to the runs whose probe occurs exactly once.

    A run's **probe** is a substring that all of its windows contain, and that any identical window
    would also select.
    """
    return collect_unique_runs(
        sum_copies_by_key(probes, fingerprint_cols).filter(F.col("copies") == 1)
    )


def collect_unique_runs(runs: DataFrame) -> DataFrame:
    """Collect each passage's runs into a `unique` array, which is bounded by the passage length."""
    return (
        runs.select(*PASSAGE_KEY, "run")
        .repartition(*PASSAGE_KEY)
        .groupBy(*PASSAGE_KEY)
        .agg(F.collect_list("run").alias("unique"))
    )


def _locate_positions(
    batch: pa.RecordBatch, bounds: np.ndarray, positions: np.ndarray
) -> tuple[Columns, np.ndarray]:
    """Return each position's passage columns and its offset from the start of the document."""
    row_indices = owners(bounds, positions)
    columns = {
        name: batch[name].to_numpy()[row_indices] for name in (*PASSAGE_KEY, "copies")
    }
    return columns, columns["offset"] + positions - bounds[row_indices]
