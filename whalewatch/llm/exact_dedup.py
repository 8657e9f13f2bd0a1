"""Exact text deduplication using Patricia tries that store each text's representative row.

Texts are partitioned by length and content hash, and each partition inserts their full bytes into
a trie. Map tasks pre-aggregate the same way and spill their tries to the shuffle one subtree at a
time, so even a text with a billion copies is shuffled as only a few partial counts.
"""

from __future__ import annotations

import hashlib
import struct
from collections.abc import Iterable, Iterator
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from whalewatch.concurrency import run_concurrently
from whalewatch.llm.patricia import PatriciaTrie
from whalewatch.llm.rows import ROW_KEY, select_documents_by_key, repeat_rows, row_key
from whalewatch.llm.texts import WHITESPACE, ByteBatch
from whalewatch.llm.workers import Columns, make_arrow_udf, map_partitions
from whalewatch.operators.skew import join_lookup
from whalewatch.storage import stored

TRIE_BYTES = 32 * 2**20

# A trie key is the text's content hash and length, followed by its full bytes.
_KEY_PREFIX = struct.Struct(">Qq")
_SPILL_BATCH_BYTES = 2 * 2**20
_CANDIDATE_SCHEMA = (
    "minus_chars bigint, no_id boolean, owner bigint, variant bigint, group_size bigint"
)


class _Candidate(NamedTuple):
    """The best row seen so far for a text, and the group's row count. The smallest tuple wins."""

    minus_chars: int
    no_id: bool
    owner: int
    variant: int
    group_size: int

    def merge(self, other: _Candidate) -> _Candidate:
        return min(self, other)._replace(group_size=self.group_size + other.group_size)


def find_exact_duplicates(
    docs_df: DataFrame, ignored: bytes = WHITESPACE, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Group documents whose texts are equal after removing the `ignored` ASCII characters.

    Each group keeps the row with the most code points in its original text, breaking ties by
    smallest `doc_id` (nulls last). Null text is treated as empty. If that row has identical
    copies, only one is marked as kept. Each task's trie holds at most `trie_bytes` plus one text.

    Returns one row per document: `doc_id`, `keep_id`, `group_size`, `kept` and `text_sha256`, the
    digest of the text without the ignored characters.
    """

    def compute_digests(texts: pa.Array) -> pa.Array:
        return pa.array(map(_sha256, _normalise_texts(texts, ignored)), pa.binary())

    digest_udf = make_arrow_udf(
        docs_df.sparkSession, compute_digests, "binary", may_inline=False
    )
    text = F.col("text").cast("string")
    members_df = docs_df.select("doc_id", *row_key(), digest_udf(text).alias("digest"))
    members_df = members_df.groupBy(*members_df.columns).agg(
        F.count("*").alias("repeats")
    )
    groups_df = _select_representatives(docs_df, ignored, trie_bytes).select(
        "digest",
        "group_size",
        F.when(~F.col("no_id"), F.col("owner")).alias("keep_id"),
        F.struct(*ROW_KEY).alias("keep_key"),
    )
    members_df, groups_df = run_concurrently(
        docs_df.sparkSession,
        partial(stored, members_df, "digests"),
        partial(stored, groups_df, "owners"),
    )
    return repeat_rows(
        join_lookup(members_df, groups_df, ["digest"]), "repeats"
    ).select(
        "doc_id",
        "keep_id",
        "group_size",
        ((F.struct(*ROW_KEY) == F.col("keep_key")) & (F.col("copy_no") == 0)).alias(
            "kept"
        ),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(
    docs_df: DataFrame, ignored: bytes = WHITESPACE, trie_bytes: int = TRIE_BYTES
) -> DataFrame:
    """Deduplicate `docs_df`, keeping the row that `find_exact_duplicates` selects per group."""
    return select_documents_by_key(
        docs_df, _select_representatives(docs_df, ignored, trie_bytes)
    )


def _select_representatives(
    docs_df: DataFrame, ignored: bytes, trie_bytes: int
) -> DataFrame:
    """Return one row per distinct text, with its `digest` and the best `_Candidate`'s fields."""
    if not ignored.isascii():
        raise ValueError("only ASCII characters can be ignored")
    keyed_df = docs_df.select(
        F.col("doc_id").isNull().alias("no_id"),
        *row_key(),
        F.col("text").cast("string"),
    )
    candidates_df = map_partitions(
        keyed_df,
        partial(_combine_partition, ignored=ignored, trie_bytes=trie_bytes),
        f"key binary, {_CANDIDATE_SCHEMA}",
    )
    hash_and_length = F.substring("key", 1, _KEY_PREFIX.size)
    return map_partitions(
        candidates_df.repartition(hash_and_length).sortWithinPartitions(
            hash_and_length
        ),
        partial(_merge_sorted_candidates, trie_bytes=trie_bytes),
        f"digest binary, {_CANDIDATE_SCHEMA}",
    )


def _combine_partition(
    batches: Iterator[pa.RecordBatch], ignored: bytes, trie_bytes: int
) -> Iterator[Columns]:
    """Pre-aggregate a partition's candidates, spilling the largest subtrees when over budget."""

    def iter_spilled_entries() -> Iterator[tuple[bytes, _Candidate]]:
        trie = PatriciaTrie(_Candidate.merge)
        for batch in batches:
            negated_lengths = pc.negate(
                pc.utf8_length(batch["text"]).fill_null(0)
            ).to_pylist()
            rows = zip(
                negated_lengths,
                *(batch[name].to_pylist() for name in ("no_id", *ROW_KEY)),
            )
            for text, row in zip(_normalise_texts(batch["text"], ignored), rows):
                prefix = _KEY_PREFIX.pack(xxhash.xxh3_64_intdigest(text), len(text))
                trie.insert(prefix + text, _Candidate(*row, group_size=1))
                yield from trie.spill(trie_bytes)
        yield from trie.spill()

    return _to_batches("key", iter_spilled_entries())


def _merge_sorted_candidates(
    batches: Iterator[pa.RecordBatch], trie_bytes: int
) -> Iterator[Columns]:
    """Merge candidates sorted by key prefix, spilling only subtrees that are already final."""

    def iter_merged_entries() -> Iterator[tuple[bytes, _Candidate]]:
        trie = PatriciaTrie(_Candidate.merge)
        prefix = None
        for batch in batches:
            for key, *fields in zip(*(column.to_pylist() for column in batch.columns)):
                if key[: _KEY_PREFIX.size] != prefix:
                    prefix = key[: _KEY_PREFIX.size]
                    yield from trie.spill(trie_bytes)
                trie.insert(key, _Candidate(*fields))
        yield from trie.spill()

    digest_entries = (
        (_sha256(key[_KEY_PREFIX.size :]), candidate)
        for key, candidate in iter_merged_entries()
    )
    return _to_batches("digest", digest_entries)


def _to_batches(
    key_col: str, entries: Iterable[tuple[bytes, _Candidate]]
) -> Iterator[Columns]:
    column_names = (key_col, *_Candidate._fields)
    rows = []
    batch_bytes = 0
    for content, candidate in entries:
        rows.append((content, *candidate))
        batch_bytes += len(content) + 8 * len(candidate)
        if batch_bytes >= _SPILL_BATCH_BYTES:
            yield dict(zip(column_names, map(list, zip(*rows))))
            rows, batch_bytes = [], 0
    if rows:
        yield dict(zip(column_names, map(list, zip(*rows))))


def _normalise_texts(texts: pa.Array, ignored: bytes) -> list[bytes]:
    return [text.translate(None, ignored) for text in ByteBatch(texts).each_text()]


def _sha256(content: bytes) -> bytes:
    return hashlib.sha256(content).digest()
