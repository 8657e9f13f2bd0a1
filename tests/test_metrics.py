"""Test classification metrics against hand-computed results."""

from __future__ import annotations

import pytest

from tests.helpers import collect_sorted_rows, table
from whalewatch.models import metrics

SCORES_SCHEMA = "horizon string, label boolean, prob double"


@pytest.fixture(scope="module")
def scores(spark):
    pairs = [(True, 0.9), (False, 0.8), (True, 0.5), (False, 0.5), (False, 0.1)]
    return table(spark, SCORES_SCHEMA, *(("h", *pair) for pair in pairs))


def test_score_equal_to_threshold_is_predicted_negative(scores):
    rates = metrics.with_binary_metrics(metrics.confusion_counts(scores, [0.5]))
    assert collect_sorted_rows(rates) == [
        ("h", 0.5, 2, 1, 1, 1, 0.6, 0.5, 0.5, 1 / 3, 0.5)
    ]


def test_undefined_rates_are_zero_except_false_positive_rate(spark):
    confusion_df = metrics.confusion_counts(
        table(spark, SCORES_SCHEMA, ("h", True, 0.1)), [0.5]
    )
    rates = metrics.with_binary_metrics(confusion_df)
    assert collect_sorted_rows(rates, "precision", "recall", "f1", "fpr") == [
        (0, 0, 0, None)
    ]


def test_tied_scores_share_one_precision_recall_point(scores):
    assert collect_sorted_rows(
        metrics.precision_recall_curve(scores).drop("horizon")
    ) == [
        (0, None, 1.0, 0.0),
        (1, 0.9, 1.0, 0.5),
        (2, 0.8, 0.5, 0.5),
        (3, 0.5, 0.5, 1.0),
        (4, 0.1, 0.4, 1.0),
    ]


def test_precision_recall_auc_and_roc_auc(scores):
    pr_auc_df = metrics.precision_recall_auc(scores, precision_cap=0.8)
    assert collect_sorted_rows(pr_auc_df) == [("h", 2, 0.75, pytest.approx(0.65))]
    assert collect_sorted_rows(metrics.compute_roc_auc(scores)) == [("h", 2, 3, 0.75)]


def test_reported_rates_round_half_to_even(spark):
    # 3/80 = 0.0375 and 1/80 = 0.0125 are rounding ties that a double cannot represent exactly.
    rows = [
        ("h", label, 0.9 if i < num_predicted_positive else 0.1)
        for label, num_predicted_positive in ((True, 3), (False, 1))
        for i in range(80)
    ]
    report = metrics.report_operating_points(
        table(spark, SCORES_SCHEMA, *rows), {"h": [0.5]}, "h"
    )
    assert collect_sorted_rows(report, "recall", "fpr", "share_of_ftd") == [
        (0.038, 0.012, 1.0)
    ]
