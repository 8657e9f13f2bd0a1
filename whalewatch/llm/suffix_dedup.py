"""Deduplicate byte substrings using a suffix array built one bucket at a time.

Suffixes are bucketed by their **seed**: the minimizer of the fixed-length substrings in their
first `min_bytes` bytes. Suffixes that share that prefix have the same seed, so comparing adjacent
entries in each bucket's suffix array finds every duplicate. Consecutive suffixes usually share a
seed and are shuffled as one passage, so the shuffle is a few times the input size rather than
`min_bytes` times.

Three optimizations limit the number and size of buckets. A seed that occurs once needs no sorting,
so its text is never shuffled. Identical passages are aggregated into one row with a count. Skewed
buckets, such as the edges of a passage quoted by millions of documents, are split by longer seeds.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.llm.arrays import owners, concat_ranges, run_bounds
from whalewatch.llm.passages import (
    PASSAGE_KEY,
    RUN_SCHEMA,
    SlidingWindows,
    build_run_columns,
    collect_unique_runs,
    find_runs_with_unique_probe,
    sum_copies_by_key,
)
from whalewatch.llm.suffix_sort import KEY_BYTES, big_endian_keys, sort_suffixes
from whalewatch.llm.texts import ByteBatch
from whalewatch.llm.windows import (
    fingerprints,
    find_minimizers,
    split_window_runs,
    splitmix64,
    get_window_stops,
)
from whalewatch.llm.workers import (
    Columns,
    map_batches,
    map_partitions,
    rebatch_by_group,
)
from whalewatch.storage import stored, workspace

# Compute seeds in blocks so that the working arrays fit in the CPU cache.
_BLOCK_SIZE = 2**15
# Each split shrinks the range of possible seed offsets by this factor.
_BUCKET_SHRINK_FACTOR = 20
_PASSAGES_PER_SORT = 512


def remove_repeated_bytes(
    docs: DataFrame,
    min_bytes: int = 400,
    bucket_bytes: int = 2**18,
    keep: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Remove every byte covered by a substring of length `min_bytes` that occurs more than once.

    Texts are treated as UTF-8 bytes. Matches never cross document boundaries, may overlap or fall
    within one document, and are computed on the original input. Hashes are only used for
    partitioning: duplicates are confirmed by a full byte comparison. No task sorts a bucket larger
    than `bucket_bytes`.

    Returns one row per document: the `keep` columns, `text` (the remaining bytes, as binary, since
    a removal may split a character), `size` (the original byte count) and `removed` (maximal spans
    `[start, stop)`). Null texts are treated as empty, texts shorter than `min_bytes` are unchanged,
    and repeated rows count as duplicates of each other.
    """
    windows = SlidingWindows(ByteBatch, min_bytes)
    passages = windows.whole_documents(docs)
    unique_run_dfs = []
    with workspace(docs.sparkSession) as work:
        for seed_bytes in seed_lengths(min_bytes):
            generate_seeds = partial(
                _generate_seeds, windows=windows, seed_bytes=seed_bytes
            )
            seeds = map_batches(passages, generate_seeds, f"seed bigint, {RUN_SCHEMA}")
            unique_run_dfs.append(
                stored(find_runs_with_unique_probe(seeds, ["seed"]), "unique-seeds")
            )

            split_by_seed = partial(
                _split_by_seed, windows=windows, seed_bytes=seed_bytes
            )
            annotated = passages.join(unique_run_dfs[-1], PASSAGE_KEY, "left")
            seeded = map_partitions(
                annotated, split_by_seed, f"seed bigint, {windows.passage_schema}"
            )
            seeded = work.store(sum_copies_by_key(seeded, ["seed", "body"]))

            hot_seeds = work.store(_find_hot_seeds(seeded, bucket_bytes))
            is_last = seed_bytes == min_bytes or hot_seeds.isEmpty()
            sortable = seeded if is_last else seeded.join(hot_seeds, "seed", "anti")
            unique_run_dfs.append(
                stored(_find_unique_suffixes(sortable, min_bytes), "unique-suffixes")
            )
            if is_last:
                break
            passages = work.store(seeded.join(hot_seeds, "seed", "semi").drop("seed"))
    return windows.remove_repeats(docs, unique_run_dfs, keep)


def seed_lengths(min_bytes: int) -> Iterator[int]:
    """Yield increasing seed lengths, from a quarter of `min_bytes` up to `min_bytes`.

    At the final length, each bucket holds a single distinct string.
    """
    max_offset = min_bytes * 3 // 4
    while max_offset:
        yield min_bytes - max_offset
        max_offset //= _BUCKET_SHRINK_FACTOR
    yield min_bytes


def _find_hot_seeds(seeded: DataFrame, bucket_bytes: int) -> DataFrame:
    bucket_sizes = seeded.groupBy("seed").agg(F.sum(F.length("body")).alias("bytes"))
    return bucket_sizes.filter(F.col("bytes") > bucket_bytes).select("seed")


def _find_unique_suffixes(seeded: DataFrame, depth: int) -> DataFrame:
    def sort_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in rebatch_by_group(batches, "seed", _PASSAGES_PER_SORT):
            yield _find_unique_suffix_runs(batch, depth)

    partitioned = seeded.repartition("seed").sortWithinPartitions("seed")
    return collect_unique_runs(map_partitions(partitioned, sort_buckets, RUN_SCHEMA))


def _find_unique_suffix_runs(batch: pa.RecordBatch, depth: int) -> Columns:
    """Return runs of suffixes that have no duplicate and match neither suffix array neighbour."""
    text = ByteBatch(batch["body"])
    passage_starts = text.bounds[:-1]
    stops = get_window_stops(text.bounds, depth)
    buckets = np.repeat(
        owners(run_bounds(batch["seed"].to_numpy())), stops - passage_starts
    )
    suffix_array, matches_next = sort_suffixes(
        text.values, concat_ranges(passage_starts, stops), buckets, depth
    )

    is_unique = np.repeat(batch["copies"].to_numpy() == 1, np.diff(text.bounds))
    is_unique[suffix_array[:-1][matches_next]] = False
    is_unique[suffix_array[1:][matches_next]] = False
    starts, stops = split_window_runs(run_bounds(is_unique), text.bounds, depth)
    return build_run_columns(
        batch, text.bounds, starts[is_unique[starts]], stops[is_unique[starts]]
    )


def _generate_seeds(
    batch: pa.RecordBatch, windows: SlidingWindows, seed_bytes: int
) -> Columns:
    text = ByteBatch(batch["body"])
    starts, stops, seeds = _find_seed_runs(text, windows.length, seed_bytes)
    return build_run_columns(batch, text.bounds, starts, stops) | {"seed": seeds}


def _split_by_seed(
    batches: Iterator[pa.RecordBatch], windows: SlidingWindows, seed_bytes: int
) -> Iterator[Columns]:
    """Split the suffixes not yet known to be unique into one passage per seed run."""
    # Periodic text starts a new run every few bytes, so emit each batch's passages in chunks.
    chunk_size = max(64 * _BLOCK_SIZE // windows.length, 1)
    for batch in batches:
        passages = pa.record_batch(windows.survivors(batch))
        text = ByteBatch(passages["body"])
        starts, stops, seeds = _find_seed_runs(text, windows.length, seed_bytes)
        for offset in range(0, len(starts), chunk_size):
            chunk = slice(offset, offset + chunk_size)
            yield windows.cut(passages, text, starts[chunk], stops[chunk]) | {
                "seed": seeds[chunk]
            }


def _find_seed_runs(
    text: ByteBatch, depth: int, seed_bytes: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the runs of suffixes that share a seed occurrence, with each seed's fingerprint."""
    boundaries = [np.empty(0, np.int64)]
    seeds = [np.empty(0, np.uint64)]
    last_position = -1
    for offset in range(0, len(text.values) - depth + 1, _BLOCK_SIZE):
        hashes = _seed_fingerprints(
            text.values[offset : offset + _BLOCK_SIZE + depth - 1], seed_bytes
        )
        positions = find_minimizers(hashes, depth - seed_bytes + 1)
        run_starts = np.flatnonzero(np.diff(positions, prepend=last_position - offset))
        boundaries.append(offset + run_starts)
        seeds.append(hashes[positions[run_starts]])
        last_position = offset + positions[-1]
    all_boundaries = np.concatenate(boundaries)
    all_seeds = np.concatenate(seeds).astype(np.int64)
    starts, stops = split_window_runs(all_boundaries, text.bounds, depth)
    return starts, stops, all_seeds[owners(all_boundaries, starts)]


def _seed_fingerprints(data: np.ndarray, seed_bytes: int) -> np.ndarray:
    if seed_bytes > KEY_BYTES:
        return fingerprints(big_endian_keys(data), seed_bytes, KEY_BYTES)
    return fingerprints(splitmix64(data.astype(np.uint64)), seed_bytes)
