"""Score document quality with kernel ridge regression on text statistics.

Random Fourier features (Rahimi and Recht, 2007) approximate a Gaussian kernel with an inner
product. Each partition computes partial sums of the normal equations, whose size is independent of
the number of examples, so training uses the full dataset. Isotonic regression on out-of-fold scores
calibrates the ridge scores into probabilities.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import asdict, dataclass, fields
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.llm.arrays import to_list_array
from whalewatch.llm.text_statistics import STATISTICS, text_statistics
from whalewatch.llm.workers import Columns, make_arrow_udf, map_batches, map_partitions
from whalewatch.storage import read_json, workspace, write_json_atomic

_CV_FOLDS = 4
# Pre-aggregate partial sums in this many buckets, so no task reads the output of every partition.
_PARTITIONS_PER_FOLD = 32
# Ridge scores fall roughly in [0, 1]. Calibration uses bins of this width within this range.
_SCORE_BIN_WIDTH = 0.002
_SCORE_RANGE = (-1.0, 2.0)
# Floor the standard deviation, so a near-constant statistic does not make unseen texts outliers.
_MIN_STDDEV = 0.02


@dataclass(frozen=True)
class KernelSettings:
    """Kernel ridge hyperparameters; `bandwidth` is in standard deviations of the statistics."""

    features: int = 384
    bandwidth: float = 6.0
    ridge: float = 0.05
    seed: int = 42


@dataclass(frozen=True)
class FourierFeatures:
    """Random Fourier feature map approximating a Gaussian kernel, with a trailing bias column."""

    centre: np.ndarray
    frequencies: np.ndarray
    phases: np.ndarray

    @classmethod
    def draw(
        cls, mean: np.ndarray, stddev: np.ndarray, settings: KernelSettings
    ) -> FourierFeatures:
        rng = np.random.default_rng(settings.seed)
        frequencies = rng.standard_normal((len(mean), settings.features))
        phases = rng.uniform(0, 2 * np.pi, settings.features)
        return cls(mean, frequencies / (settings.bandwidth * stddev[:, None]), phases)

    def __call__(self, statistics: np.ndarray) -> np.ndarray:
        cosines = np.cos((statistics - self.centre) @ self.frequencies + self.phases)
        return np.column_stack(
            [np.sqrt(2 / len(self.phases)) * cosines, np.ones(len(statistics))]
        )


@dataclass(frozen=True)
class QualityModel:
    """Ridge `weights` on Fourier `features`, and the knots of the calibration curve."""

    features: FourierFeatures
    weights: np.ndarray
    knot_scores: np.ndarray
    knot_chances: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> QualityModel:
        params = {
            name: np.array(values) for name, values in read_json(spark, path).items()
        }
        features = FourierFeatures(
            *(params.pop(field.name) for field in fields(FourierFeatures))
        )
        return cls(features, **params)

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        params = asdict(self)
        params |= params.pop("features")
        write_json_atomic(
            spark, path, {name: values.tolist() for name, values in params.items()}
        )

    def score(self, stats_df: DataFrame, output_col: str = "score") -> DataFrame:
        """Add the probability of label 1 to the output of `with_statistics`, as `output_col`."""
        probability_udf = make_arrow_udf(stats_df.sparkSession, self._chances, "double")
        return stats_df.withColumn(output_col, probability_udf("statistics"))

    def _chances(self, statistics: pa.Array) -> pa.Array:
        ridge_scores = self.features(_to_matrix(statistics)) @ self.weights
        # Round because the low-order bits of a matrix product depend on the batch size.
        return pa.array(
            np.interp(ridge_scores, self.knot_scores, self.knot_chances).round(9)
        )


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add or replace the `statistics` array column, computed over each full text.

    Null texts are treated as empty. Empty texts get an all-zero vector, which is scored normally.
    """

    def compute_statistics(texts: pa.Array) -> pa.Array:
        matrix = text_statistics(texts).astype(np.float32)
        return to_list_array(
            matrix.ravel(), np.arange(len(texts) + 1) * len(STATISTICS)
        )

    statistics_udf = make_arrow_udf(
        docs.sparkSession, compute_statistics, "array<float>"
    )
    return docs.withColumn("statistics", statistics_udf(F.col("text").cast("string")))


def fit_quality_model(
    stats_df: DataFrame, labels: DataFrame, settings: KernelSettings = KernelSettings()
) -> QualityModel:
    """Fit on all rows of `with_statistics` whose `doc_id` has a `label` of 0 or 1 in `labels`.

    Duplicate rows count once per occurrence. With no training examples, every score is 0.5.
    """
    fold = F.pmod(F.xxhash64("statistics"), F.lit(_CV_FOLDS)).cast("int").alias("fold")
    labelled = stats_df.select("doc_id", "statistics").join(
        labels.select("doc_id", "label"), "doc_id"
    )
    with workspace(stats_df.sparkSession) as scratch:
        # Identical texts share a fold, which prevents leakage between folds.
        examples = scratch.store(labelled.select(fold, "statistics", "label"))
        features = FourierFeatures.draw(*_compute_scaling_stats(examples), settings)
        fold_sums = _build_normal_equations(examples, features)
        total_sums = fold_sums.sum(axis=0)
        cv_weights = np.stack(
            [_solve_ridge(total_sums - sums, settings.ridge) for sums in fold_sums]
        )
        knots = fit_isotonic_curve(
            *_bin_out_of_fold_scores(examples, features, cv_weights)
        )
    return QualityModel(features, _solve_ridge(total_sums, settings.ridge), *knots)


def fit_isotonic_curve(
    scores: np.ndarray, positives: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Run pool-adjacent-violators on bins in ascending order and return the calibration knots.

    Each pool yields a knot at its mean score. The curve extends to 0 and 1 at the ends of the score
    range, and a pseudocount of 0.5 keeps the inner knots off 0 and 1, so it is strictly increasing.
    """
    pools: list[np.ndarray] = []
    for pool in np.column_stack([scores * counts, positives, counts]):
        while pools and pools[-1][1] * pool[2] >= pool[1] * pools[-1][2]:
            pool = pool + pools.pop()
        pools.append(pool)
    if not pools:
        return np.zeros(1), np.full(1, 0.5)
    score_sums, pooled_positives, sizes = np.array(pools).T
    total = sizes.sum()
    probs = (pooled_positives / sizes * total + 0.5) / (total + 1)
    low, high = _SCORE_RANGE
    return (
        np.r_[low - _SCORE_BIN_WIDTH, score_sums / sizes, high + _SCORE_BIN_WIDTH],
        np.r_[0, probs, 1],
    )


def _compute_scaling_stats(examples: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    stat_cols = [F.col("statistics")[i] for i in range(len(STATISTICS))]
    moments = examples.agg(
        F.array(*map(F.avg, stat_cols)), F.array(*map(F.stddev_pop, stat_cols))
    )
    mean, stddev = np.nan_to_num(np.array(moments.first(), float)).round(9)
    return mean, np.maximum(stddev, _MIN_STDDEV)


def _build_normal_equations(
    examples: DataFrame, features: FourierFeatures
) -> np.ndarray:
    """Return the matrix `Z'[Z y]` for each fold, given features `Z` and labels `y`."""
    num_features = len(features.phases) + 1
    schema = "fold int, sums binary"
    partial_sums = map_partitions(
        examples, partial(_compute_partial_sums, features=features), schema
    )
    bucketed = partial_sums.withColumn(
        "lane", F.spark_partition_id() % _PARTITIONS_PER_FOLD
    )
    bucket_sums = map_partitions(
        bucketed.repartition("fold", "lane"), _merge_partial_sums, schema
    )
    equations = np.zeros((_CV_FOLDS, num_features, num_features + 1))
    for fold, sums in map_partitions(
        bucket_sums.repartition("fold"), _merge_partial_sums, schema
    ).collect():
        equations[fold] = np.frombuffer(sums).reshape(num_features, num_features + 1)
    return equations


def _compute_partial_sums(
    batches: Iterator[pa.RecordBatch], features: FourierFeatures
) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        statistics = _to_matrix(batch["statistics"])
        folds = batch["fold"].to_numpy()
        for fold in np.unique(folds).tolist():
            design_matrix = features(statistics[folds == fold])
            augmented = np.column_stack(
                [design_matrix, batch["label"].to_numpy()[folds == fold]]
            )
            totals[fold] = totals.get(fold, 0) + design_matrix.T @ augmented
    yield _serialize_fold_sums(totals)


def _merge_partial_sums(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals: dict[int, np.ndarray] = {}
    for batch in batches:
        for fold, sums in zip(batch["fold"].to_pylist(), batch["sums"].to_pylist()):
            totals[fold] = totals.get(fold, 0) + np.frombuffer(sums)
    yield _serialize_fold_sums(totals)


def _serialize_fold_sums(totals: dict[int, np.ndarray]) -> Columns:
    return {"fold": list(totals), "sums": [sums.tobytes() for sums in totals.values()]}


def _solve_ridge(equations: np.ndarray, l2_penalty: float) -> np.ndarray:
    return np.linalg.solve(
        equations[:, :-1] + l2_penalty * np.eye(len(equations)), equations[:, -1]
    )


def _bin_out_of_fold_scores(
    examples: DataFrame, features: FourierFeatures, cv_weights: np.ndarray
) -> np.ndarray:
    """Bin the out-of-fold scores and return three rows: bin scores, positives and counts."""

    def bin_scores(batch: pa.RecordBatch) -> Columns:
        cv_scores = features(_to_matrix(batch["statistics"])) @ cv_weights.T
        scores = cv_scores[np.arange(len(batch)), batch["fold"].to_numpy()].clip(
            *_SCORE_RANGE
        )
        return {
            "step": np.rint(scores / _SCORE_BIN_WIDTH).astype(np.int32),
            "label": batch["label"],
        }

    binned = map_batches(examples, bin_scores, "step int, label int")
    bins = sorted(binned.groupBy("step").agg(F.sum("label"), F.count("*")).collect())
    return (np.array(bins, float).reshape(-1, 3) * [_SCORE_BIN_WIDTH, 1, 1]).T


def _to_matrix(statistics: pa.Array) -> np.ndarray:
    return statistics.flatten().to_numpy().reshape(-1, len(STATISTICS)).astype(float)
