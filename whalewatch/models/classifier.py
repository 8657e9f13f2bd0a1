"""An MLlib gradient-boosted tree classifier, packaged with its feature preprocessing."""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

from pyspark.ml.classification import GBTClassificationModel, GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from whalewatch.concurrency import map_concurrently
from whalewatch.functions.literals import literal_table, quoted
from whalewatch.functions.numbers import zero_if_missing
from whalewatch.models.compact_fit import fit_compactly
from whalewatch.models.datasets import SEED, ModelInputs, ModelTable, is_held_out
from whalewatch.models.vocabulary import VOCABULARY_TYPES, learn_vocabulary, with_levels
from whalewatch.operators.relational import columns_of_type
from whalewatch.sources.schemas import as_ddl
from whalewatch.sources.tables import check_safe_to_overwrite
from whalewatch.storage import materialize, read_json, stored, write_json_atomic

COMPACT_FIT_CONF = "spark.whalewatch.compactFitRows"
DEFAULT_COMPACT_FIT_ROWS = 100_000

# Columns that identify a row's prediction task. A model is valid only for its training task.
_SCOPE_COLUMNS = ("horizon", "days_ahead")
_KEY_COLUMNS = ("client_id", "as_of", *_SCOPE_COLUMNS)
# A relative loss improvement below this value is rounding error.
_MIN_IMPROVEMENT = 1e-9

_METADATA_FILE = "model.json"
_VOCABULARY_DIR = "vocabulary"
_MODEL_FILES_GLOB = "{data,metadata,treesMetadata,vocabulary,model.json*}"


@dataclass(frozen=True)
class BoostingParams:
    """Boosting hyperparameters, independent of the dataset size.

    `evaluation_share` of the training clients are held out for early stopping. Boosting stops at
    the first tree that does not reduce the validation loss, or at `max_trees`.
    """

    max_trees: int = 250
    depth: int = 2
    step: float = 0.5
    inputs_per_split: float = 0.3
    min_leaf_rows: int = 10
    bins: int = 32
    evaluation_share: float = 0.2
    seed: int = SEED

    def booster(self) -> GBTClassifier:
        return GBTClassifier(
            labelCol="target",
            maxIter=self.max_trees,
            maxDepth=self.depth,
            stepSize=self.step,
            featureSubsetStrategy=str(float(self.inputs_per_split)),
            minInstancesPerNode=self.min_leaf_rows,
            maxBins=self.bins,
            validationTol=_MIN_IMPROVEMENT,
            seed=self.seed,
        )


class Preprocessor(NamedTuple):
    """Assembles `inputs` into a feature vector, for rows matching the column values in `scope`."""

    inputs: ModelInputs
    texts: list[str]
    vocabulary: DataFrame
    scope: dict[str, str | int]

    @property
    def level_columns(self) -> list[str]:
        return [f"level_{name}" for name in self.inputs.columns]

    def levelled(self, rows: DataFrame, is_learned_from: Column) -> DataFrame:
        """Add `level_columns`, encoding each non-activity input, including strings, as a number."""
        numeric_columns = {
            f"level_{name}": F.expr(zero_if_missing(quoted(name)))
            for name in self.inputs.columns
            if name not in self.texts
        }
        return with_levels(
            rows, self.vocabulary, self.texts, is_learned_from
        ).withColumns(numeric_columns)

    def apply(self, rows: DataFrame, is_learned_from: Column) -> DataFrame:
        """Add the `features` vector, with one element per input, including string inputs."""
        input_columns = ["activity", *self.level_columns]
        return VectorAssembler(inputCols=input_columns, outputCol="features").transform(
            self.levelled(rows, is_learned_from).withMetadata(
                "activity", self.inputs.size
            )
        )

    def for_scoring(self, rows: DataFrame) -> DataFrame:
        """Like `apply`, but with dense vectors, avoiding a sparse index search at every split."""
        levels = F.array(*map(quoted, self.level_columns)).cast("array<double>")
        features = array_to_vector(F.concat(vector_to_array(F.col("activity")), levels))
        return self.levelled(rows, is_learned_from=F.lit(False)).withColumn(
            "features", features
        )


class Classifier(NamedTuple):
    """A fitted GBT model, with the state needed to rebuild and preprocess its features."""

    trees: GBTClassificationModel
    preparation: Preprocessor

    @property
    def inputs(self) -> ModelInputs:
        return self.preparation.inputs

    @property
    def scope(self) -> dict[str, str | int]:
        """The `horizon` or `days_ahead` value shared by all training rows."""
        return self.preparation.scope

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> Classifier:
        """Load a classifier written by `save`, without refitting."""
        metadata = read_json(spark, f"{path}/{_METADATA_FILE}")
        vocabulary = spark.read.schema(as_ddl(VOCABULARY_TYPES)).parquet(
            f"{path}/{_VOCABULARY_DIR}"
        )
        # Copy the vocabulary so the model stays usable if a later run overwrites its directory.
        vocabulary = stored(vocabulary, _VOCABULARY_DIR)
        inputs = ModelInputs.from_note(metadata["inputs"])
        preprocessor = Preprocessor(
            inputs, metadata["texts"], vocabulary, metadata["scope"]
        )
        return cls(GBTClassificationModel.load(path), preprocessor)

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model and its preprocessor, overwriting any existing model at `path`."""
        check_safe_to_overwrite(spark, path, _MODEL_FILES_GLOB)
        self.trees.write().overwrite().save(path)
        inputs, string_columns, vocabulary, scope = self.preparation
        vocabulary.write.parquet(f"{path}/{_VOCABULARY_DIR}")
        metadata = {"inputs": inputs.as_note(), "texts": string_columns, "scope": scope}
        write_json_atomic(spark, f"{path}/{_METADATA_FILE}", metadata)

    def score(self, table: ModelTable, *keep_columns: str) -> DataFrame:
        """Return `keep_columns` and `prob`, the positive-class probability, for each row.

        A row outside the model's `scope` fails the job.
        """
        if list(table.inputs.activity) != list(self.inputs.activity):
            raise ValueError(
                "the table's activity features are not those the model was fitted on"
            )
        prob = vector_to_array(F.col("probability"))[1]
        for name, value in self.scope.items():
            scope_error = F.raise_error(f"the model was fitted for {name} {value} only")
            prob = F.when(F.col(name) == value, prob).otherwise(scope_error)
        features_df = self.preparation.for_scoring(table.rows)
        return self.trees.transform(features_df).select(
            *keep_columns, prob.alias("prob")
        )

    def importances(self) -> list[tuple[str, str, float]]:
        """Return each feature's name, source and percentage of total gain, highest gain first."""
        sources = self.inputs.activity | self.inputs.columns
        shares = self.trees.featureImportances.toArray().tolist()
        feature_importances = [
            (name, source, 100 * share)
            for (name, source), share in zip(sources.items(), shares, strict=True)
        ]
        return sorted(feature_importances, key=lambda entry: (-entry[2], entry[0]))


def fit_classifier(
    training: ModelTable,
    params: BoostingParams = BoostingParams(),
    concurrent_fits: int = 1,
) -> Classifier:
    """Fit boosted trees to the `label` of `training`, with early stopping on the evaluation rows.

    If the training row count exceeds the session's `COMPACT_FIT_CONF`, the rows are stored as
    compact blocks, distributed over this fit's share of the cores among `concurrent_fits` fits.
    """
    preprocessor, rows, train_count, eval_count = _fit_preprocessor(training, params)
    booster = params.booster().setValidationIndicatorCol("is_evaluation")
    compact_threshold = rows.sparkSession.conf.get(
        COMPACT_FIT_CONF, str(DEFAULT_COMPACT_FIT_ROWS)
    )
    if train_count <= int(compact_threshold):
        return Classifier(
            booster.fit(_materialize_vectors(preprocessor, rows, for_fitting=True)),
            preprocessor,
        )

    cells, widths = training.packed_activity()
    key_columns = [name for name in _KEY_COLUMNS if name in rows.columns]
    packed_df = preprocessor.levelled(rows, ~F.col("is_evaluation")).select(
        "label",
        "is_evaluation",
        F.xxhash64(F.lit(f"bins:{params.seed}"), *key_columns).alias("draw"),
        cells.alias("cells"),
        F.array(*map(quoted, preprocessor.level_columns))
        .cast("array<double>")
        .alias("levels"),
    )
    model = fit_compactly(
        booster, packed_df, widths, train_count, eval_count, concurrent_fits
    )
    return Classifier(model, preprocessor)


def compute_loss_curve(
    training: ModelTable, params: BoostingParams = BoostingParams(), patience: int = 10
) -> DataFrame:
    """Return the mean log loss per boosting round of `fit_classifier`, continuing past the best.

    The curve ends after `patience` rounds without improvement, or at `max_trees`.
    `train_loss` is on the training rows and `eval_loss` on the evaluation rows. `baseline_loss` is
    the evaluation loss of always predicting the training rows' positive rate.
    """
    preprocessor, rows, *_ = _fit_preprocessor(training, params)
    spark = rows.sparkSession
    fit_df, scoring_df = map_concurrently(
        spark, partial(_materialize_vectors, preprocessor, rows), [True, False]
    )
    splits = [
        scoring_df.filter("NOT is_evaluation"),
        scoring_df.filter("is_evaluation"),
    ]

    def fit_and_evaluate(tree_count: int) -> list[list[float]]:
        model = (
            params.booster()
            .setMaxIter(tree_count)
            .fit(fit_df.filter("NOT is_evaluation"))
        )
        return map_concurrently(spark, model.evaluateEachIteration, splits)

    # MLlib cannot warm-start or keep the trees after the best round. If a short fit does not reach
    # the early-stopping point, run one full fit, whose first trees match those of any shorter fit.
    rounds = min(4 * patience, params.max_trees)
    train_losses, eval_losses = fit_and_evaluate(rounds)
    while True:
        best_round = eval_losses.index(min(eval_losses[:rounds])) + 1
        if best_round + patience <= rounds or rounds == params.max_trees:
            break
        rounds = min(2 * rounds, params.max_trees)
        if len(eval_losses) < rounds:
            train_losses, eval_losses = fit_and_evaluate(params.max_trees)

    baseline_df = scoring_df.selectExpr(
        "avg(target) FILTER (WHERE NOT is_evaluation) AS predicted",
        "avg(target) FILTER (WHERE is_evaluation) AS seen",
    ).selectExpr(
        "-seen * ln(greatest(predicted, 1e-15)) - (1 - seen) * ln(greatest(1 - predicted, 1e-15))"
    )
    # MLlib reports twice the natural-log loss.
    curve_df = literal_table(
        spark,
        [
            (i + 1, train_losses[i] / 2, eval_losses[i] / 2)
            for i in range(min(best_round + patience, rounds))
        ],
        round_no="int",
        train_loss="double",
        eval_loss="double",
    )
    return curve_df.withColumns(
        {
            "baseline_loss": baseline_df.scalar(),
            "is_best": F.col("round_no") == best_round,
        }
    )


def _fit_preprocessor(
    training: ModelTable, params: BoostingParams
) -> tuple[Preprocessor, DataFrame, int, int]:
    """Flag holdout rows with `is_evaluation` and fit the preprocessor on the remaining rows.

    Returns the preprocessor, the flagged rows, and the training and evaluation row counts.
    """
    is_evaluation = is_held_out(params.evaluation_share, params.seed, "evaluation")
    rows = training.rows.withColumn("is_evaluation", is_evaluation)
    scope_columns = [name for name in _SCOPE_COLUMNS if name in rows.columns]
    train_count, eval_count, positive_count, *scope_values = rows.selectExpr(
        "count_if(NOT is_evaluation)",
        "count_if(is_evaluation)",
        "count_if(label AND NOT is_evaluation)",
        *(
            f"if(min({name}) = max({name}), min({name}), NULL)"
            for name in scope_columns
        ),
    ).first()
    if not train_count + eval_count:
        raise ValueError("there are no rows to train on")
    positive_rate = (positive_count + 1) / (train_count + 2)
    if not train_count or not eval_count:
        # With very few clients one split may be empty, so use every row in both splits.
        rows = rows.withColumn("is_evaluation", F.explode(F.lit([False, True])))
        train_count = eval_count = train_count + eval_count

    string_columns = columns_of_type(
        rows.select(*map(quoted, training.inputs.columns)), StringType
    )
    vocabulary = stored(
        learn_vocabulary(
            rows.filter("NOT is_evaluation"), string_columns, positive_rate
        ),
        _VOCABULARY_DIR,
    )
    scope = {
        name: value
        for name, value in zip(scope_columns, scope_values)
        if value is not None
    }
    return (
        Preprocessor(training.inputs, string_columns, vocabulary, scope),
        rows,
        train_count,
        eval_count,
    )


def _materialize_vectors(
    preparation: Preprocessor, rows: DataFrame, for_fitting: bool
) -> DataFrame:
    """Materialize the feature vectors in balanced partitions, as training scans them repeatedly."""
    features_df = preparation.apply(rows, F.lit(for_fitting) & ~F.col("is_evaluation"))
    target = F.col("label").cast("double").alias("target")
    return materialize(
        features_df.select("features", target, "is_evaluation").hint("rebalance")
    )
