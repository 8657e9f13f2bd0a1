"""Sliding windows over concatenated texts: fingerprints, minimizers and runs.

A window is identified by its start position. A **run** `[start, stop)` is a range of
consecutive windows, and covers the units from `start` up to `stop + length - 1`.
"""

from __future__ import annotations

import numpy as np

from whalewatch.llm.arrays import owners

_POSITION_MASK = np.uint64(2**32 - 1)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection in which every bit affects every other."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values ^= values >> np.uint64(27)
    values *= np.uint64(0x94D049BB133111EB)
    values ^= values >> np.uint64(31)
    return values


def fingerprints(values: np.ndarray, length: int, span: int = 1) -> np.ndarray:
    """Hash all windows of `length` units by repeated doubling from hashes of `span` units."""
    while span < length:
        step = min(span, length - span)
        values = splitmix64(values[:-step]) + values[step:]
        span += step
    return values


def find_minimizers(ranks: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each window of `width` ranks.

    Ranks are compared by their upper 32 bits, and ties go to the leftmost. The result depends only
    on the window's ranks, so identical windows select the same offset and adjacent windows usually
    share a minimizer.
    """
    sort_keys = (ranks & ~_POSITION_MASK) | np.arange(len(ranks), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        sort_keys = np.minimum(sort_keys[:-step], sort_keys[step:])
        span += step
    return (sort_keys & _POSITION_MASK).astype(np.int64)


def get_window_stops(bounds: np.ndarray, length: int) -> np.ndarray:
    """Return the exclusive upper bound on the start positions of full windows in each text."""
    return np.maximum(bounds[1:] - length + 1, bounds[:-1])


def split_window_runs(
    split_points: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return all windows that fit within a single text, as runs split at `split_points`."""
    stops = get_window_stops(bounds, length)
    run_bounds = np.unique(np.concatenate([split_points, bounds, stops]))
    is_within_text = run_bounds[:-1] < stops[owners(bounds, run_bounds[:-1])]
    return run_bounds[:-1][is_within_text], run_bounds[1:][is_within_text]


def get_complement_runs(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the runs of windows that fit within a single text, outside the given disjoint runs."""
    gap_starts = np.sort(np.concatenate([stops, bounds]))[:-1]
    gap_stops = np.sort(np.concatenate([starts, get_window_stops(bounds, length)]))
    has_windows = gap_starts < gap_stops
    return gap_starts[has_windows], gap_stops[has_windows]


def merge_runs_into_spans(
    starts: np.ndarray, stops: np.ndarray, bounds: np.ndarray, length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Merge ascending runs of windows into maximal spans of units, each within a single text."""
    ends = stops + length - 1
    is_break = np.ones(len(starts) + 1, bool)
    is_break[1:-1] = (starts[1:] > ends[:-1]) | (np.diff(owners(bounds, starts)) > 0)
    return starts[is_break[:-1]], ends[is_break[1:]]
