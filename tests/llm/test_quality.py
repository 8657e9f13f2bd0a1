"""Tests for text statistics, kernel ridge regression and calibration."""

from __future__ import annotations

import zlib

import numpy as np
import pyarrow as pa
import pytest

from tests.helpers import sort_rows, collect_sorted_rows, table
from tests.llm.corpora import (
    collect_held_out_predictions,
    make_edge_case_rows,
    read_table_rows,
)
from whalewatch.llm.labels import get_training_labels
from whalewatch.llm.quality import (
    FourierFeatures,
    KernelSettings,
    QualityModel,
    fit_quality_model,
    fit_isotonic_curve,
    with_statistics,
)
from whalewatch.llm.queries import quality_scores, toxicity_scores
from whalewatch.llm.text_statistics import STATISTICS, text_statistics
from whalewatch.sources.catalog import Catalog


def is_held_out(doc_id: int | None) -> bool:
    return doc_id is not None and zlib.crc32(str(doc_id).encode()) % 5 == 0


def test_held_out_predictions_are_accurate_and_calibrated(spark, medium):
    predictions = collect_held_out_predictions(
        spark, quality_scores(spark, medium), medium, "quality"
    )
    label, predicted, score = np.array(predictions).T
    assert predicted[label == 1].mean() > 0.98 and predicted[label == 0].mean() < 0.05
    assert np.mean((score - label) ** 2) < 0.01


@pytest.mark.parametrize(
    ("report", "threshold"), [(quality_scores, 0.3), (toxicity_scores, 0.5)]
)
def test_every_row_gets_a_score(spark, corpus, report, threshold):
    rows = collect_sorted_rows(report(spark, corpus))
    expected = [
        (i, is_held_out(i)) for (i,) in read_table_rows(corpus, "documents", "doc_id")
    ]
    assert [row[:2] for row in rows] == sort_rows(expected)
    assert all(
        0 <= score <= 1 and predicted == (score >= threshold)
        for *_, score, predicted in rows
    )


def test_training_labels_exclude_held_out_null_and_conflicting_rows(spark):
    train_ids = [doc_id for doc_id in range(50) if not is_held_out(doc_id)]
    rows = [(doc_id, 1) for doc_id in range(50)] + [
        (train_ids[0], 0),
        (train_ids[1], None),
        (None, 1),
    ]
    labels_df = get_training_labels(
        table(spark, "doc_id bigint, good int", *rows, (train_ids[2], 1)), "good"
    )
    assert collect_sorted_rows(labels_df) == [(doc_id, 1) for doc_id in train_ids[1:]]


def test_distributed_fit_matches_closed_form_ridge_and_survives_save_load(
    spark, small, tmp_path
):
    catalog = Catalog(spark, small)
    kernel_settings = KernelSettings(features=64)
    stats_df = with_statistics(catalog["documents"].repartition(7))
    labels_df = get_training_labels(catalog["labels"], "quality")
    model = fit_quality_model(stats_df, labels_df, kernel_settings)
    statistics, labels = zip(
        *collect_sorted_rows(stats_df.join(labels_df, "doc_id"), "statistics", "label")
    )
    features = model.features(np.array(statistics))
    expected = np.linalg.solve(
        features.T @ features + kernel_settings.ridge * np.eye(65), features.T @ labels
    )
    np.testing.assert_allclose(model.weights, expected, atol=1e-8)
    model.save(spark, str(tmp_path / "model.json"))
    loaded = QualityModel.load(spark, str(tmp_path / "model.json"))
    assert collect_sorted_rows(loaded.score(stats_df), "score") == collect_sorted_rows(
        model.score(stats_df), "score"
    )


def test_fourier_features_approximate_the_gaussian_kernel():
    points = np.random.default_rng(0).standard_normal((30, 4))
    feature_map = FourierFeatures.draw(
        np.zeros(4), np.ones(4), KernelSettings(20_000, 2.0)
    )
    features = feature_map(points)[:, :-1]
    squared_distances = ((points[:, None] - points) ** 2).sum(axis=2)
    np.testing.assert_allclose(
        features @ features.T, np.exp(-squared_distances / 8), atol=0.03
    )


def test_isotonic_fit_pools_non_monotonic_bins():
    scores = np.array([0.0, 0.2, 0.4, 0.9])
    positives = np.array([0.0, 600.0, 200.0, 1000.0])
    knots, probabilities = fit_isotonic_curve(scores, positives, np.full(4, 1000.0))
    assert knots[1:-1] == pytest.approx([0.0, 0.3, 0.9])
    assert probabilities[1:-1] == pytest.approx([0.0, 0.4, 1.0], abs=1e-3)


def test_text_statistics_match_hand_computed_values():
    stats = dict(
        zip(STATISTICS, text_statistics(pa.array(["Go go go 42#\n\nend.\nend."]))[0])
    )
    assert stats["upper_case"] == stats["symbols"] == pytest.approx(1 / 23)
    assert stats["distinct_words"] == pytest.approx(4 / 6)
    assert stats["commonest_word"] == stats["doubled_words"] == pytest.approx(2 / 6)
    assert stats["ended_lines"] == stats["distinct_lines"] == pytest.approx(2 / 3)


def test_text_statistics_are_independent_of_batching():
    texts = pa.array([text for _, text, _ in make_edge_case_rows()])
    per_row_stats = np.vstack(
        [text_statistics(texts.slice(row, 1)) for row in range(len(texts))]
    )
    np.testing.assert_array_equal(text_statistics(texts), per_row_stats)
    assert not text_statistics(pa.array([None, ""], pa.string())).any()
