"""Remove repeated word sequences by iteratively doubling n-gram lengths.

A window can only be a duplicate if all of its n-grams are. Each window therefore first emits a
short n-gram, its probe, which is counted across the corpus. Only duplicated probes are doubled in
length and counted again, until they cover the full window or no candidates remain.

A window's first probe is its minimizer. Identical windows select the same one, so no duplicate is
missed, while about fourteen adjacent windows share a single shuffle row. Between levels, identical
passages are deduplicated into one row with a count.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from whalewatch.llm.arrays import run_bounds
from whalewatch.llm.passages import (
    PASSAGE_KEY,
    RUN_SCHEMA,
    SlidingWindows,
    build_run_columns,
    find_runs_with_unique_probe,
    sum_copies_by_key,
)
from whalewatch.llm.texts import WordBatch
from whalewatch.llm.windows import fingerprints, find_minimizers, split_window_runs
from whalewatch.llm.workers import Columns, map_batches
from whalewatch.storage import stored, workspace


def remove_repeated_words(
    docs: DataFrame,
    window: int = 35,
    min_probe_length: int = 8,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every word in a sequence of `window` consecutive words that also occurs elsewhere.

    All occurrences are removed, including repeats within a document, and duplicates are detected
    on the original input. Full windows are compared by 128-bit fingerprints. `min_probe_length`
    only affects performance: choose a length at which most word sequences are already unique.

    Returns one row per document: the `keep` columns, `text` (remaining words joined by one space),
    `size` (original word count) and `removed` (maximal `[start, stop)` spans of word indices). Null
    and blank texts have no words, texts shorter than the window keep all their words, and duplicate
    rows count as repeats of each other. Task memory is proportional to the longest text in the
    task.
    """
    windows = SlidingWindows(WordBatch, window)
    lengths = probe_lengths(window, min_probe_length)
    passages = windows.whole_documents(docs)
    unique_runs = []
    with workspace(docs.sparkSession) as scratch:
        for level in range(1, len(lengths) + 1):
            probe_fn = partial(_generate_probes, lengths=lengths[:level], window=window)
            probes = map_batches(
                passages, probe_fn, f"high bigint, low bigint, {RUN_SCHEMA}"
            )
            unique_runs.append(
                stored(
                    find_runs_with_unique_probe(probes, ["high", "low"]), "unique-words"
                )
            )
            if level == len(lengths):
                break
            passages_with_runs = passages.join(unique_runs[-1], PASSAGE_KEY, "left")
            candidates = map_batches(
                passages_with_runs, windows.survivors, windows.passage_schema
            )
            passages = scratch.store(sum_copies_by_key(candidates, ["body"]))
            if passages.isEmpty():
                break
    return windows.remove_repeats(docs, unique_runs, keep)


def probe_lengths(window: int, min_length: int) -> list[int]:
    """Return lengths that double, subject to rounding, from at least `min_length` to `window`."""
    lengths = [window]
    while lengths[0] > 1 and (half := (lengths[0] + 1) // 2) >= min_length:
        lengths.insert(0, half)
    return lengths


def _generate_probes(
    batch: pa.RecordBatch, lengths: Sequence[int], window: int
) -> Columns:
    """Extend each window's probe through `lengths` and return the runs of windows sharing a probe."""
    words = WordBatch(batch["body"])
    # 64-bit fingerprints suffice before the last level, where a collision only causes extra work.
    is_last_level = lengths[-1] == window
    ngram_hashes = fingerprints(
        words.hashes()[:, : 2 if is_last_level else 1], lengths[0]
    )
    probe_starts = find_minimizers(ngram_hashes[:, 0], window - lengths[0] + 1)
    window_starts = np.arange(len(probe_starts))
    for length, next_length in pairwise(lengths):
        can_extend_right = probe_starts + next_length <= window_starts + window
        left_extended_starts = np.maximum(
            probe_starts + length - next_length, window_starts
        )
        probe_starts = np.where(can_extend_right, probe_starts, left_extended_starts)
        ngram_hashes = fingerprints(ngram_hashes, next_length, length)
    starts, stops = split_window_runs(run_bounds(probe_starts), words.bounds, window)
    probe_hashes = ngram_hashes[probe_starts[starts]].astype(np.int64)
    return build_run_columns(batch, words.bounds, starts, stops) | {
        "high": probe_hashes[:, 0],
        "low": probe_hashes[:, 1] if is_last_level else np.zeros(len(starts), np.int64),
    }
