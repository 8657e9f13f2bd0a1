"""Tests for the Patricia trie and exact deduplication."""

from __future__ import annotations

from collections import Counter
from operator import add

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import assert_matches_sql, collect_sorted_rows
from tests.llm.corpora import (
    make_skewed_documents,
    documents,
    max_partition_share,
    make_edge_case_rows,
)
from whalewatch.llm.__main__ import main
from whalewatch.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from whalewatch.llm.patricia import PatriciaTrie
from whalewatch.llm.queries import exact_dedup
from whalewatch.llm.queries_sql import EXACT_DEDUP
from whalewatch.sources.catalog import Catalog


@settings(deadline=None)
@given(
    st.lists(st.text("abc", min_size=1, max_size=6).map(str.encode)),
    st.integers(0, 5000),
)
def test_trie_counts_keys_within_memory_limit(keys, max_bytes):
    unbounded_trie = PatriciaTrie(add)
    bounded_trie = PatriciaTrie(add)
    spilled_counts = Counter()
    for key in keys:
        unbounded_trie.insert(key, 1)
        bounded_trie.insert(key, 1)
        spilled_counts.update(dict(bounded_trie.spill(max_bytes)))
        assert bounded_trie.held_bytes <= max_bytes
    spilled_counts.update(dict(bounded_trie.spill()))
    assert (
        sorted(unbounded_trie.spill())
        == sorted(Counter(keys).items())
        == sorted(spilled_counts.items())
    )


def test_report_matches_reference_sql(spark, corpus):
    assert_matches_sql(exact_dedup(spark, corpus), EXACT_DEDUP, corpus)


def test_cli_writes_report(spark, tiny, tmp_path):
    main(["exact-dedup", tiny, str(tmp_path)])
    assert_matches_sql(spark.read.parquet(str(tmp_path)), EXACT_DEDUP, tiny)


def test_spilling_does_not_change_the_result(spark, as_if_large, small):
    result_df = find_exact_duplicates(
        Catalog(spark, small)["documents"], trie_bytes=10_000
    )
    assert_matches_sql(result_df, EXACT_DEDUP, small)


def test_keeps_longest_text_and_breaks_ties_by_smallest_id(spark):
    rows = [(1, "ab"), (3, "a b"), (2, "a\nb"), (None, "a\tb"), (4, "a\u00a0b")]
    result_df = find_exact_duplicates(documents(spark, rows))
    assert collect_sorted_rows(
        result_df, "doc_id", "keep_id", "group_size", "kept"
    ) == [
        (1, 2, 4, False),
        (2, 2, 4, True),
        (3, 2, 4, False),
        (4, 4, 1, True),
        (None, 2, 4, False),
    ]


def test_deduplicates_many_identical_rows_to_one(spark):
    docs = spark.range(10_000).selectExpr("7L AS doc_id", "'same' AS text")
    counts_df = find_exact_duplicates(docs).groupBy("kept").count()
    assert collect_sorted_rows(counts_df) == [(False, 9999), (True, 1)]
    assert collect_sorted_rows(drop_exact_duplicates(docs)) == [(7, "same")]


def test_drop_exact_duplicates_returns_kept_rows_unchanged(spark):
    docs = documents(spark, make_edge_case_rows())
    deduplicated_df = drop_exact_duplicates(docs)
    assert deduplicated_df.dtypes == docs.dtypes and set(
        collect_sorted_rows(deduplicated_df)
    ) <= set(collect_sorted_rows(docs))
    assert collect_sorted_rows(deduplicated_df, "doc_id") == collect_sorted_rows(
        find_exact_duplicates(docs).filter("kept"), "doc_id"
    )


def test_rejects_non_ascii_ignored_bytes(spark):
    with pytest.raises(ValueError, match="ASCII"):
        drop_exact_duplicates(documents(spark, []), ignored=b"\xa0")


def test_large_duplicate_group_does_not_skew_partitions(
    spark, without_adaptive_execution
):
    result_df = find_exact_duplicates(make_skewed_documents(spark))
    assert collect_sorted_rows(result_df.groupBy("group_size").count()) == [
        (1, 2000),
        (2000, 2000),
    ]
    assert max_partition_share(result_df) < 0.3
