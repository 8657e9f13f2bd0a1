"""Tests for source mix targets, sample sizes and inclusion probabilities."""

from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import sort_rows, collect_sorted_rows
from tests.llm.corpora import (
    documents,
    make_edge_case_rows,
    read_table_rows,
    split_words,
)
from whalewatch.llm.mixing import (
    MixConfig,
    mix_documents,
    plan_mix,
    allocate_sample_sizes,
)
from whalewatch.llm.queries import SOURCE_MIX, source_mix
from whalewatch.sources.catalog import Catalog


def reference_source_targets(
    source_sizes: dict[str | None, int],
) -> dict[str | None, float]:
    names = sorted(source_sizes, key=lambda name: (name is None, name))
    weights = {name: index % 3 + 1 for index, name in enumerate(names)}
    targets, remaining_words = {}, sum(source_sizes.values())
    while weights:
        allocations = {
            name: remaining_words * weight / sum(weights.values())
            for name, weight in weights.items()
        }
        capped_sources = [
            name for name in weights if allocations[name] > 3 * source_sizes[name]
        ]
        if not capped_sources:
            return targets | allocations
        for name in capped_sources:
            targets[name] = 3 * source_sizes[name]
            remaining_words -= targets[name]
            del weights[name]
    return targets


def make_uniform_documents(
    spark, num_docs: int, word_count_expr: str, source_expr: str = "'web'"
):
    return spark.range(num_docs).selectExpr(
        "id AS doc_id",
        f"repeat('w ', {word_count_expr}) AS text",
        f"{source_expr} AS source",
    )


def test_report_sizes_and_targets_match_reference(spark, corpus):
    rows = read_table_rows(corpus, "documents", "doc_id", "text", "source")
    source_sizes = Counter()
    max_doc_sizes = Counter()
    sampled_words = Counter()
    for _, text, source in rows:
        source_sizes[source] += len(split_words(text))
        max_doc_sizes[source] = max(max_doc_sizes[source], len(split_words(text)))
    targets = reference_source_targets(source_sizes)
    report_df = source_mix(spark, corpus)
    assert collect_sorted_rows(report_df, "doc_id", "size", "source_size") == sort_rows(
        (doc_id, len(split_words(text)), source_sizes[source])
        for doc_id, text, source in rows
    )
    for row in report_df.collect():
        assert row.target == pytest.approx(targets[row.source])
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        assert not row.size or abs(row.copies - row.target / row.source_size) < 1
        sampled_words[row.source] += row.taken
    assert all(
        abs(sampled_words[name] - targets[name]) <= 0.6 * max_doc_sizes[name]
        for name in source_sizes
    )


def test_large_sources_are_within_two_percent_of_target(spark, medium):
    totals = (
        source_mix(spark, medium).groupBy("source", "target").sum("taken").collect()
    )
    assert len(totals) == 20
    assert all(
        sampled_words == pytest.approx(target, rel=0.02)
        for _, target, sampled_words in totals
    )


def test_sampling_depends_on_seed_but_not_partitioning(spark, as_if_large, small):
    docs = Catalog(spark, small)["documents"]
    baseline = collect_sorted_rows(plan_mix(docs, SOURCE_MIX))
    assert collect_sorted_rows(plan_mix(docs.repartition(5), SOURCE_MIX)) == baseline
    assert collect_sorted_rows(plan_mix(docs, MixConfig((1, 2, 3), seed=1))) != baseline


def test_fractional_upsampling_uses_fixed_sample_size(spark):
    plan = plan_mix(
        make_uniform_documents(spark, 1000, "10"),
        MixConfig({"web": 1}, total_share=2.3),
    )
    assert collect_sorted_rows(plan.groupBy("copies").count()) == [(2, 700), (3, 300)]


def test_inclusion_probability_follows_length_bias_within_stratum(spark):
    docs = make_uniform_documents(spark, 8000, "64 + 11 * (id % 2)")
    plan = plan_mix(docs, MixConfig({"web": 1}, total_share=0.4, length_bias=6.0))
    (_, short_doc_rate), (_, long_doc_rate) = collect_sorted_rows(
        plan.groupBy("size").avg("copies")
    )
    assert short_doc_rate + long_doc_rate == pytest.approx(0.8)
    assert long_doc_rate / short_doc_rate == pytest.approx((75 / 64) ** 6, rel=0.1)


def test_named_weights_exclude_unlisted_sources(spark):
    docs = make_uniform_documents(
        spark, 300, "5", "elt(id % 3 + 1, 'web', 'spam', NULL)"
    )
    plan = plan_mix(docs, MixConfig({"web": 1, None: 2}))
    assert collect_sorted_rows(plan.groupBy("source").sum("taken")) == [
        ("spam", 0),
        ("web", 500),
        (None, 1000),
    ]


def test_mixed_row_counts_match_plan(spark):
    docs = documents(
        spark, make_edge_case_rows() + [(50, "many equal rows", "long")] * 40
    )
    mixed_df = mix_documents(docs, SOURCE_MIX)
    planned_counts = Counter()
    for row in plan_mix(docs, SOURCE_MIX).collect():
        planned_counts[row.doc_id, row.source] += row.copies
    assert mixed_df.dtypes == docs.dtypes and set(collect_sorted_rows(mixed_df)) <= set(
        collect_sorted_rows(docs)
    )
    assert Counter(collect_sorted_rows(mixed_df, "doc_id", "source")) == planned_counts


@settings(deadline=None)
@given(
    st.lists(st.tuples(st.integers(1, 5000), st.integers(1, 50)), min_size=1),
    st.floats(0, 1),
)
def test_allocation_is_within_half_a_document_of_target_word_count(strata, fraction):
    doc_sizes, row_counts = np.array(sorted(strata, reverse=True)).T
    target_words = fraction * (doc_sizes @ row_counts)
    sample_sizes = allocate_sample_sizes(
        row_counts,
        doc_sizes * row_counts,
        np.sqrt(doc_sizes) * row_counts,
        target_words,
    )
    assert ((0 <= sample_sizes) & (sample_sizes <= row_counts)).all()
    assert abs(doc_sizes @ sample_sizes - target_words) <= doc_sizes[0] / 2 + 1e-6
