"""NumPy helpers for ragged arrays: many short sequences concatenated into one flat array.

Each array is paired with `offsets`: sequence `i` is `values[offsets[i]:offsets[i + 1]]`.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def lengths_to_bounds(lengths: np.ndarray | list[int]) -> np.ndarray:
    """Convert sequence lengths to offsets."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(lengths, dtype=np.int64, out=offsets[1:])
    return offsets


def owners(offsets: np.ndarray, positions: np.ndarray | None = None) -> np.ndarray:
    """Return the index of the sequence containing each of `positions` (default: all positions)."""
    if positions is None:
        return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    return np.searchsorted(offsets, positions, side="right") - 1


def concat_ranges(starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, stop)` for each pair of `starts` and `stops`."""
    offsets = lengths_to_bounds(stops - starts)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], stops - starts)


def sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum each sequence of integers or booleans. An empty sequence sums to 0."""
    return np.diff(lengths_to_bounds(values)[offsets])


def run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the offsets of the runs of consecutive equal values."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def flatten(list_array: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the values and offsets of an Arrow list array, treating null lists as empty."""
    return list_array.flatten(), lengths_to_bounds(
        pc.list_value_length(list_array).fill_null(0).to_numpy()
    )


def to_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from values and offsets; the inverse of `flatten`."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)
