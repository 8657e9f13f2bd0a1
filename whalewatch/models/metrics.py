"""Binary classification metrics for any DataFrame with `prob`, `label` and grouping columns."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.functions.literals import literal_rows, literal_table
from whalewatch.functions.numbers import bucket_index, half_even_div, ratio_or_zero
from whalewatch.operators.ordered import with_running_aggregates
from whalewatch.storage import materialize

OperatingPoints = Mapping[str, Sequence[float]]

_CONFUSION_COLUMNS = ("tn", "fp", "fn", "tp")


def confusion_counts(
    scores: DataFrame, thresholds: Sequence[float], by: Sequence[str] = ("horizon",)
) -> DataFrame:
    """Count `tn`, `fp`, `fn` and `tp` per group and `threshold`, predicting positive above it.

    Scores are aggregated once, bucketed by the number of thresholds they exceed. Only the bucket
    counts are exploded per threshold, so a hundred thresholds cost little more than one.
    """
    thresholds = sorted(set(map(float, thresholds)))
    indexed_thresholds = literal_rows(
        enumerate(thresholds), place="int", threshold="double"
    )
    return (
        scores.groupBy(*by, "label", bucket_index("prob", thresholds).alias("passed"))
        .count()
        .select("*", F.inline(indexed_thresholds))
        .groupBy(*by, "threshold")
        .agg(
            F.expr("sum(if(NOT label AND passed <= place, count, 0)) AS tn"),
            F.expr("sum(if(NOT label AND passed > place, count, 0)) AS fp"),
            F.expr("sum(if(label AND passed <= place, count, 0)) AS fn"),
            F.expr("sum(if(label AND passed > place, count, 0)) AS tp"),
        )
    )


def with_binary_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy, precision, recall, FPR and F1 to the output of `confusion_counts`.

    Undefined metrics are 0, except `fpr`, which is null.
    """
    tn, fp, fn, tp = map(F.col, _CONFUSION_COLUMNS)
    metrics = _class_metrics(right=tp, false_alarms=fp, missed=fn)
    return counts.withColumns(
        {
            "accuracy": ratio_or_zero(tp + tn, tn + fp + fn + tp),
            "precision": metrics["precision"],
            "recall": metrics["recall"],
            "fpr": F.try_divide(fp, fp + tn),
            "f1": metrics["f1"],
        }
    )


def with_weighted_metrics(counts: DataFrame) -> DataFrame:
    """Add accuracy and the support-weighted precision, recall and F1 over both classes."""
    tn, fp, fn, tp = map(F.col, _CONFUSION_COLUMNS)
    total = tn + fp + fn + tp
    positive = _class_metrics(right=tp, false_alarms=fp, missed=fn)
    negative = _class_metrics(right=tn, false_alarms=fn, missed=fp)
    weighted = {
        f"weighted_{name}": ratio_or_zero(
            metric * (tp + fn) + negative[name] * (tn + fp), total
        )
        for name, metric in positive.items()
    }
    return counts.withColumns({"accuracy": ratio_or_zero(tp + tn, total), **weighted})


def build_operating_points_table(
    spark: SparkSession, points: OperatingPoints
) -> DataFrame:
    """Return one row per operating point, with its `horizon` and `threshold`."""
    pairs = [
        (horizon, threshold)
        for horizon, values in points.items()
        for threshold in values
    ]
    return literal_table(spark, pairs, horizon="string", threshold="double")


def report_operating_points(
    scores: DataFrame, points: OperatingPoints, baseline_horizon: str = "ftd_0w"
) -> DataFrame:
    """Report recall, precision and FPR per operating point, including horizons without scores.

    Rates are rounded to three decimal places. `share_of_ftd` is the ratio of a horizon's positives
    to those of the baseline horizon.
    """
    thresholds = [threshold for values in points.values() for threshold in values]
    counts = build_operating_points_table(scores.sparkSession, points).join(
        confusion_counts(scores, thresholds), ["horizon", "threshold"], "left"
    )
    tn, fp, fn, tp = map(F.zeroifnull, _CONFUSION_COLUMNS)
    baseline = scores.filter(F.col("horizon") == baseline_horizon).select(
        F.count_if("label")
    )

    def rounded_ratio(numerator: Column, denominator: Column) -> Column:
        return half_even_div(numerator * 1000, denominator) / 1000

    return counts.select(
        "horizon",
        "threshold",
        F.zeroifnull(rounded_ratio(tp, tp + fn)).alias("recall"),
        F.zeroifnull(rounded_ratio(tp, tp + fp)).alias("precision"),
        rounded_ratio(fp, fp + tn).alias("fpr"),
        (tp + fn).alias("positives"),
        fp.alias("fp"),
        tp.alias("tp"),
        F.try_divide(tp + fn, baseline.scalar()).alias("share_of_ftd"),
    )


def precision_recall_curve(
    scores: DataFrame, by: Sequence[str] = ("horizon",)
) -> DataFrame:
    """Return one curve point per group and distinct score, predicting positive at or above it.

    `point_no` orders the points by descending `threshold`. Point 0 has precision 1 and recall 0.
    """
    point_sql = """(row_no AS point_no, prob AS threshold, tp / predicted AS precision,
                try_divide(tp, positives) AS recall)"""
    start_sql = (
        "(0L AS point_no, double(NULL) AS threshold, 1D AS precision, 0D AS recall)"
    )
    points_sql = (
        f"inline(if(row_no = 1, array({start_sql}, {point_sql}), array({point_sql})))"
    )
    return _cumulative_counts_by_score(scores, by).select(*by, F.expr(points_sql))


def precision_recall_auc(
    scores: DataFrame, by: Sequence[str] = ("horizon",), precision_cap: float = 1.0
) -> DataFrame:
    """Compute the trapezoidal `area` under `precision_recall_curve` per group.

    `capped_area` is the same with precision capped at `precision_cap`. Both are null for groups
    without positives.
    """
    precision = F.expr("tp / predicted")
    previous_precision = F.expr(
        "coalesce(try_divide(tp - hits, predicted - clients), 1D)"
    )

    def trapezoid_area(cap: float) -> Column:
        height = (
            F.least(precision, F.lit(cap)) + F.least(previous_precision, F.lit(cap))
        ) / 2
        return F.try_divide(F.sum(F.col("hits") * height), F.col("positives"))

    return (
        _cumulative_counts_by_score(scores, by)
        .groupBy(*by, "positives")
        .agg(
            trapezoid_area(1.0).alias("area"),
            trapezoid_area(precision_cap).alias("capped_area"),
        )
    )


def compute_roc_auc(scores: DataFrame, by: Sequence[str] = ("horizon",)) -> DataFrame:
    """Compute ROC AUC per group: the probability that a positive scores above a negative.

    Ties count as half.
    """
    concordant_pairs = "sum(double(clients - hits) * (tp - hits / 2D))"
    total_pairs = "double(positives) * sum(clients - hits)"
    return (
        _cumulative_counts_by_score(scores, by)
        .groupBy(*by, "positives")
        .agg(
            F.expr("sum(clients - hits) AS negatives"),
            F.expr(f"try_divide({concordant_pairs}, {total_pairs}) AS area"),
        )
    )


def _class_metrics(
    right: Column, false_alarms: Column, missed: Column
) -> dict[str, Column]:
    return {
        "precision": ratio_or_zero(right, right + false_alarms),
        "recall": ratio_or_zero(right, right + missed),
        "f1": ratio_or_zero(right * 2, right * 2 + false_alarms + missed),
    }


def _cumulative_counts_by_score(scores: DataFrame, by: Sequence[str]) -> DataFrame:
    """Count rows (`clients`) and positive labels (`hits`) per group and distinct `prob`.

    `predicted` and `tp` are their running sums by descending `prob`; `positives` is the group's
    total of `hits`.
    """
    score_counts = materialize(
        scores.groupBy(*by, "prob").agg(
            F.count("*").alias("clients"), F.count_if("label").alias("hits")
        )
    )
    return with_running_aggregates(
        score_counts,
        by,
        [F.desc("prob")],
        sums={"predicted": "clients", "tp": "hits"},
        totals={"positives": "hits"},
    )
