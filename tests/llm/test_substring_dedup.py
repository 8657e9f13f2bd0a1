"""Tests for exact deduplication of repeated word sequences."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from tests.helpers import assert_matches_sql, sort_rows, collect_sorted_rows
from tests.llm.corpora import documents, generate_text, split_words
from whalewatch.llm.queries import substring_dedup
from whalewatch.llm.queries_sql import SUBSTRING_DEDUP
from whalewatch.llm.substring_dedup import probe_lengths, remove_repeated_words


def reference_substring_dedup(rows: list[tuple], window: int) -> list[tuple]:
    texts = [tuple(split_words(text)) for _, text in rows]
    counts = Counter(
        t[i : i + window] for t in texts for i in range(len(t) - window + 1)
    )
    results = []
    for (doc_id, _), words in zip(rows, texts):
        repeat_starts = [
            i for i in range(len(words)) if counts[words[i : i + window]] > 1
        ]
        removed = {
            start + offset for start in repeat_starts for offset in range(window)
        }
        cleaned_text = " ".join(
            word for i, word in enumerate(words) if i not in removed
        )
        results.append((doc_id, cleaned_text, len(words)))
    return sort_rows(results)


def test_substring_dedup_matches_sql(spark, corpus):
    assert_matches_sql(substring_dedup(spark, corpus), SUBSTRING_DEDUP, corpus)


@pytest.mark.parametrize(("window", "shortest_probe"), [(1, 1), (13, 1), (16, 4)])
def test_texts_with_many_partial_matches_match_brute_force(
    spark, as_if_large, window, shortest_probe
):
    rng = random.Random(window)
    rows = [(n, " ".join(rng.choices("ab", k=rng.randint(0, 90)))) for n in range(150)]
    rows.append((150, "a c b"))
    cleaned = remove_repeated_words(documents(spark, rows), window, shortest_probe)
    assert collect_sorted_rows(
        cleaned, "doc_id", "text", "size"
    ) == reference_substring_dedup(rows, window)


def test_removes_only_full_window_repeats_including_within_a_document(spark):
    full_window = generate_text(1, 35)
    below_window = generate_text(2, 34)
    rows = [
        (1, f"A {full_window} B {full_window} C"),
        (2, f"D {below_window} E"),
        (3, f"F {below_window} G"),
    ]
    cleaned = {
        row.doc_id: row
        for row in remove_repeated_words(documents(spark, rows)).collect()
    }
    assert cleaned[1].text == "A B C"
    assert [tuple(span) for span in cleaned[1].removed] == [(1, 36), (37, 72)]
    assert cleaned[2].removed == cleaned[3].removed == []


def test_corpus_without_repeats_is_unchanged(spark):
    rows = [(n, generate_text(n, 200)) for n in range(5)]
    cleaned = remove_repeated_words(
        documents(spark, rows), keep=["doc_id", "offset", "kept"]
    )
    assert collect_sorted_rows(cleaned, "doc_id", "text") == rows
    assert set(collect_sorted_rows(cleaned, "offset", "kept")) == {("offset", "kept")}


def test_probe_lengths_double_up_to_the_window():
    assert probe_lengths(35, 8) == [9, 18, 35]
    assert probe_lengths(64, 8) == [8, 16, 32, 64]
    assert probe_lengths(5, 8) == [5]
