"""Tests for stage chaining and resuming in the corpus pipeline."""

from __future__ import annotations

from collections import Counter

import pytest

import corpus_pipeline
from tests.helpers import collect_sorted_rows
from tests.llm.corpora import make_edge_case_rows, generate_text, write_corpus
from whalewatch.llm.queries import bpe_round_trip
from whalewatch.sources.catalog import Catalog
from whalewatch.storage import read_json, stored


def test_each_stage_removes_the_expected_rows(spark, tmp_path):
    clean_rows = [(n, generate_text(n, 100), "ab"[n % 2]) for n in range(60)] + [
        (60, generate_text(1, 3000), "a")
    ]
    # The insults are synthetic test data.
    toxic_row = (100, f"{generate_text(100, 30)} you worthless idiot", "a")
    duplicate_row = (101, generate_text(5, 100), "b")
    near_duplicate_row = (102, generate_text(1, 3000) + " postscript", "a")
    folder = write_corpus(
        tmp_path, [*clean_rows, toxic_row, duplicate_row, near_duplicate_row]
    )
    docs = Catalog(spark, folder)["documents"]
    input_dtypes = docs.dtypes
    id_counts = [Counter(collect_sorted_rows(docs, "doc_id"))]
    for name, stage in corpus_pipeline.STAGES:
        assert docs.dtypes == input_dtypes
        docs = stored(stage(spark, docs, folder), name)
        id_counts.append(Counter(collect_sorted_rows(docs, "doc_id")))
    assert [list(id_counts[step] - id_counts[step + 1]) for step in range(3)] == [
        [(100,)],
        [(101,)],
        [(102,)],
    ]
    assert set(id_counts[4]) < set(id_counts[3]) and all(
        id_counts[4][(n,)] == 2 for n in range(1, 60, 2)
    )
    assert id_counts[5] == id_counts[4]
    encoded_df = bpe_round_trip(spark, folder)
    assert set(collect_sorted_rows(docs, *encoded_df.columns)) <= set(
        collect_sorted_rows(encoded_df)
    )


@pytest.mark.parametrize("catalog", ["odd_corpus", "empty_corpus"])
def test_pipeline_handles_edge_case_and_empty_tables(spark, request, catalog):
    result = corpus_pipeline.run(spark, request.getfixturevalue(catalog)).collect()
    assert bool(result) == (catalog == "odd_corpus")
    assert all(row.n_tokens == len(row.token_ids) > 0 for row in result)


def test_interrupted_run_resumes_after_last_completed_stage(
    spark, odd_corpus, tiny, tmp_path, monkeypatch
):
    def make_filter_stage(min_id: int):
        return lambda spark, docs, sf_dir: docs.filter(f"doc_id BETWEEN {min_id} AND 6")

    def failing_stage(spark, docs, sf_dir):
        raise InterruptedError

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", make_filter_stage(3)), ("second", failing_stage)],
    )
    with pytest.raises(InterruptedError):
        corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("first", failing_stage), ("second", make_filter_stage(1))],
    )
    resumed_df = corpus_pipeline.run(spark, odd_corpus, str(tmp_path))
    assert collect_sorted_rows(resumed_df, "doc_id") == [(3,), (4,), (5,), (6,)]
    metadata = read_json(spark, f"{tmp_path}/first.json")
    assert (metadata["rows_in"], metadata["rows_out"]) == (
        len(make_edge_case_rows()),
        4,
    )
    with pytest.raises(ValueError, match="holds a run on"):
        corpus_pipeline.run(spark, tiny, str(tmp_path))
