"""Tests for deep-shallow suffix sorting and deduplication of repeated byte strings."""

from __future__ import annotations

import random
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, generate_text, sha256, read_table_rows
from whalewatch.llm.queries import suffix_array_dedup
from whalewatch.llm.suffix_dedup import remove_repeated_bytes
from whalewatch.llm.suffix_sort import sort_suffixes


def reference_suffix_dedup(rows: list[tuple], length: int) -> list[tuple]:
    """Return the ID, remaining bytes, original size and removed spans of each row."""
    texts = [(text or "").encode() for _, text in rows]
    counts = Counter(
        t[i : i + length] for t in texts for i in range(len(t) - length + 1)
    )
    results = []
    for (doc_id, _), text in zip(rows, texts):
        removed_mask = np.zeros(len(text), bool)
        for i in range(len(text) - length + 1):
            if counts[text[i : i + length]] > 1:
                removed_mask[i : i + length] = True
        spans = np.flatnonzero(
            np.diff(removed_mask, prepend=False, append=False)
        ).reshape(-1, 2)
        cleaned_bytes = np.frombuffer(text, np.uint8)[~removed_mask].tobytes()
        results.append(
            (doc_id, cleaned_bytes, len(text), [tuple(span) for span in spans.tolist()])
        )
    return sort_rows(results)


def collect_deduplicated_rows(spark, rows: list[tuple], *args: int) -> list[tuple]:
    cleaned = remove_repeated_bytes(documents(spark, rows), *args).collect()
    return sort_rows(
        (r.doc_id, bytes(r.text), r.size, list(map(tuple, r.removed))) for r in cleaned
    )


@settings(deadline=None, max_examples=200)
@given(
    st.lists(
        st.sampled_from([b"a", b"\x00", b"\xff", b"ab" * 9, b"a" * 30]), max_size=30
    ),
    st.integers(1, 70),
    st.sampled_from([0, 8, 24]),
    st.integers(1, 3),
)
def test_suffix_sort_matches_builtin_sort(chunks, depth, shallow_depth, num_buckets):
    text = b"".join(chunks)
    starts = np.arange(max(len(text) - depth + 1, 0))
    order, ties = sort_suffixes(
        np.frombuffer(text, np.uint8),
        starts,
        starts % num_buckets,
        depth,
        shallow_depth,
    )
    keys = [(start % num_buckets, text[start : start + depth]) for start in order]
    assert sorted(order) == list(starts) and keys == sorted(keys)
    assert list(ties) == [left == right for left, right in pairwise(keys)]


def test_suffix_array_dedup_matches_brute_force(spark, corpus):
    expected = [
        (doc_id, size, size - len(cleaned_bytes), len(spans), sha256(cleaned_bytes))
        for doc_id, cleaned_bytes, size, spans in reference_suffix_dedup(
            read_table_rows(corpus, "documents", "doc_id", "text"), 400
        )
    ]
    assert collect_sorted_rows(suffix_array_dedup(spark, corpus)) == sort_rows(expected)


@pytest.mark.parametrize(("length", "bucket_bytes"), [(1, 100), (14, 2**18), (14, 60)])
def test_texts_with_many_partial_matches_match_brute_force(
    spark, as_if_large, length, bucket_bytes
):
    rng = random.Random(length)
    rows = [(n, "".join(rng.choices("ab", k=rng.randint(0, 120)))) for n in range(120)]
    rows.append((120, "acb"))
    assert collect_deduplicated_rows(
        spark, rows, length, bucket_bytes
    ) == reference_suffix_dedup(rows, length)


def test_splitting_skewed_buckets_preserves_the_result(spark, as_if_large):
    long_passage = generate_text(1, 90)
    short_passage = generate_text(2, 90).encode()[:390].decode(errors="ignore")
    rows = [
        (
            n,
            f"{generate_text(n + 10, 30)} {(long_passage, short_passage)[n % 2]} {generate_text(n + 500, 30)}",
        )
        for n in range(300)
    ]
    assert collect_deduplicated_rows(spark, rows, 400, 2000) == reference_suffix_dedup(
        rows, 400
    )


def test_matches_do_not_cross_documents_and_may_split_multibyte_characters(spark):
    rows = [(1, "abc"), (2, "def"), (3, "bcde"), (4, "xyzé"), (5, "xyzè")]
    cleaned_texts = [row[1] for row in collect_deduplicated_rows(spark, rows, 4)]
    assert cleaned_texts == [b"abc", b"def", b"bcde", b"\xa9", b"\xa8"]
