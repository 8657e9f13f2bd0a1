"""Mix sources to target sizes with Pareto order sampling (Rosén, 1997).

A source that must supply 2.3 times its size contributes two full copies of every document, plus a
sample for the remainder. Documents get unequal inclusion probabilities and are ranked by random
odds divided by their inclusion odds; the sample is a fixed number of the lowest-ranked documents.

A fixed document count only gives a predictable word count if the documents are of similar size.
Each source is therefore stratified by document size, with sample sizes allocated before sampling.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from whalewatch.llm.rows import ROW_KEY, join_documents, repeat_rows, row_key
from whalewatch.llm.texts import WordBatch
from whalewatch.llm.workers import Columns, make_arrow_udf, map_partitions
from whalewatch.operators.ordered import nulls_last, with_global_row_number
from whalewatch.operators.skew import join_lookup
from whalewatch.storage import Workspace, stored, workspace

_STRATA_PER_DOUBLING = 4
_STRATUM_KEY = ["source_key", "size_class"]
_MAX_INCLUSION_PROBABILITY = 1 - 1e-9


@dataclass(frozen=True)
class MixConfig:
    """Configuration for mixing sources.

    `weights` maps sources to weights; unlisted sources get weight 0. A sequence is instead assigned
    round-robin to the sources in code point order, nulls last. The mix has `total_share` times the
    corpus word count and includes each document at most `max_copies` times. A document's inclusion
    probability scales with its size to the power of `length_bias`; 0 samples uniformly.
    """

    weights: Mapping[str | None, float] | Sequence[float]
    total_share: float = 1.0
    max_copies: int = 3
    length_bias: float = 0.5
    seed: int = 42

    def __post_init__(self) -> None:
        weights = list(
            self.weights.values() if isinstance(self.weights, Mapping) else self.weights
        )
        if not weights or min(*weights, self.total_share, self.max_copies) < 0:
            raise ValueError(
                "a mix needs weights, and none of its amounts may be negative"
            )


def plan_mix(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Compute the number of copies of each document in the mix. `docs` also needs a `source` column.

    The total is split across sources by weight. Each target is capped at `max_copies` times its
    source's size, and the excess is redistributed. Null is treated as a regular source, texts with
    no words are never selected, and duplicate rows count as separate documents. The result is
    deterministic.

    Returns one row per document: `doc_id`, `source`, `size`, `source_size`, `target` (per source),
    `copies` and `taken`. All sizes are word counts.
    """
    copies = F.col("whole_copies") + (F.col("copy_no") < F.col("drawn")).cast("bigint")
    return repeat_rows(_sample_documents(docs, config), "repeats").select(
        "doc_id",
        "source",
        "size",
        "source_size",
        "target",
        copies.alias("copies"),
        (copies * F.col("size")).alias("taken"),
    )


def mix_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return the rows of `docs`, each repeated as many times as `plan_mix` specifies.

    Rows with the same `doc_id`, `text` and `source` share one deterministically chosen representative.
    """
    copies = F.col("whole_copies") * F.col("repeats") + F.col("drawn")
    copy_counts = (
        _sample_documents(docs, config)
        .select(*ROW_KEY, copies.alias("copies"))
        .filter("copies > 0")
    )
    return repeat_rows(
        join_documents(docs, copy_counts, _source_key()), "copies"
    ).select("document.*")


def with_source_targets(
    sources: DataFrame, config: MixConfig, work: Workspace
) -> DataFrame:
    """Add each source's `target` to an arbitrarily large DataFrame of `source` and `source_size`."""
    weighted = work.store(_with_weights(sources, config.weights))
    max_target = F.col("source_size") * config.max_copies
    words_per_weight, prev_capped_count = 0.0, None
    while True:
        is_capped = max_target <= F.col("weight") * words_per_weight
        total_words, capped_count, capped_words, uncapped_weight = weighted.agg(
            F.sum("source_size"),
            F.count_if(is_capped),
            F.sum(F.when(is_capped, max_target).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight").cast("decimal(38, 18)"))),
        ).first()
        if capped_count == prev_capped_count or not uncapped_weight:
            return weighted.withColumn(
                "target", F.least(F.col("weight") * words_per_weight, max_target)
            )
        words_per_weight = max(
            (total_words * config.total_share - capped_words) / float(uncapped_weight),
            words_per_weight,
        )
        prev_capped_count = capped_count


def allocate_sample_sizes(
    row_counts: np.ndarray,
    word_counts: np.ndarray,
    mass: np.ndarray,
    target_words: float,
) -> np.ndarray:
    """Return the sample size for each stratum of a source, given in descending document size.

    Sample sizes are proportional to `mass` and capped at `row_counts`. Each stratum's rounding error
    is carried over to the strata of shorter documents, so the total stays close to `target_words`.
    """
    mean_size = word_counts / row_counts
    scales = np.r_[0, np.sort(row_counts / mass)]
    words_at_scale = np.minimum(scales[:, None] * mass, row_counts) * mean_size
    sample_sizes = np.zeros(len(row_counts), np.int64)
    for stratum in range(len(row_counts)):
        scale = np.interp(target_words, words_at_scale[:, stratum:].sum(axis=1), scales)
        rounded_down = int(min(scale * mass[stratum], row_counts[stratum]))
        candidates = np.minimum([rounded_down, rounded_down + 1], row_counts[stratum])
        remaining = target_words - candidates * mean_size[stratum]
        unrecoverable_error = np.abs(
            remaining - remaining.clip(0, word_counts[stratum + 1 :].sum())
        )
        rounding_error = np.abs(candidates - scale * mass[stratum])
        *_, sample_sizes[stratum] = min(
            zip(unrecoverable_error, rounding_error, candidates)
        )
        target_words -= sample_sizes[stratum] * mean_size[stratum]
    return sample_sizes


def _source_key() -> Column:
    """Wrap `source` in a non-null array to get a null-safe join key."""
    return F.array(F.col("source").cast("string"))


def _with_weights(
    sources: DataFrame, weights: Mapping[str | None, float] | Sequence[float]
) -> DataFrame:
    if isinstance(weights, Mapping):
        cases = [
            F.when(F.col("source").eqNullSafe(name), float(w))
            for name, w in weights.items()
        ]
        return sources.withColumn("weight", F.coalesce(*cases, F.lit(0.0)))
    round_robin_weight = F.lit([float(weight) for weight in weights])[
        (F.col("row_no") - 1) % len(weights)
    ]
    return (
        with_global_row_number(sources, nulls_last("source"))
        .withColumn("weight", round_robin_weight)
        .drop("row_no")
    )


def _sample_documents(docs: DataFrame, config: MixConfig) -> DataFrame:
    """Return `repeats`, `whole_copies` and the sampled count `drawn` per group of identical rows."""
    with workspace(docs.sparkSession) as work:
        grouped_docs = work.store(_group_with_size_class(docs, config))
        strata = work.store(_plan_strata(grouped_docs, config, work))
        ranked = work.store(
            _with_pareto_ranks(
                join_lookup(grouped_docs, strata, _STRATUM_KEY), config.seed
            )
        )
        sampled_count = F.least(
            F.greatest(F.col("sample_size") - F.col("ahead"), F.lit(0)), "repeats"
        )
        return stored(
            _with_preceding_row_count(ranked, work).select(
                "doc_id",
                *ROW_KEY,
                F.col("source_key")[0].alias("source"),
                "size",
                "source_size",
                "target",
                "repeats",
                "whole_copies",
                sampled_count.alias("drawn"),
            ),
            "mix",
        )


def _group_with_size_class(docs: DataFrame, config: MixConfig) -> DataFrame:
    count_words = make_arrow_udf(
        docs.sparkSession,
        lambda texts: pa.array(np.diff(WordBatch(texts).bounds)),
        "bigint",
    )
    doc_sizes = docs.select(
        "doc_id",
        *row_key(_source_key()),
        _source_key().alias("source_key"),
        count_words(F.col("text").cast("string")).alias("size"),
    )
    size_class = F.coalesce(F.floor(F.log2("size") * _STRATA_PER_DOUBLING), F.lit(-1))
    importance = F.pow(F.greatest("size", F.lit(1)), config.length_bias)
    return (
        doc_sizes.groupBy(*doc_sizes.columns)
        .agg(F.count("*").alias("repeats"))
        .withColumns({"size_class": size_class, "importance": importance})
    )


def _plan_strata(
    grouped_docs: DataFrame, config: MixConfig, work: Workspace
) -> DataFrame:
    """Compute `whole_copies` and `sample_size` per stratum. A source has at most 125 strata."""
    # Sum as decimals so the result does not depend on aggregation order.
    mass = F.sum((F.col("importance") * F.col("repeats")).cast("decimal(38, 12)")).cast(
        "double"
    )
    strata = work.store(
        grouped_docs.groupBy(*_STRATUM_KEY).agg(
            F.sum("repeats").alias("rows"),
            F.sum(F.col("repeats") * F.col("size")).alias("words"),
            mass.alias("mass"),
        )
    )
    sources = strata.groupBy(F.col("source_key")[0].alias("source")).agg(
        F.sum("words").alias("source_size"),
        F.sort_array(
            F.collect_list(F.struct("size_class", "rows", "words", "mass")), False
        ).alias("strata"),
    )
    return map_partitions(
        with_source_targets(sources, config, work),
        _allocate_strata,
        "source_key array<string>, source_size bigint, target double, size_class bigint, "
        "rows bigint, mass double, whole_copies bigint, sample_size bigint",
    )


def _allocate_strata(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for source in (row for batch in batches for row in batch.to_pylist()):
        size_class, row_counts, word_counts, mass = map(
            np.array, zip(*(s.values() for s in source["strata"]))
        )
        whole_copies, remainder = divmod(
            source["target"], max(source["source_size"], 1)
        )
        has_words = word_counts > 0
        sample_sizes = np.zeros(len(row_counts), np.int64)
        sample_sizes[has_words] = allocate_sample_sizes(
            row_counts[has_words], word_counts[has_words], mass[has_words], remainder
        )
        yield {
            "source_key": [[source["source"]]] * len(row_counts),
            "source_size": [source["source_size"]] * len(row_counts),
            "target": [source["target"]] * len(row_counts),
            "size_class": size_class,
            "rows": row_counts,
            "mass": mass,
            "whole_copies": int(whole_copies) * has_words,
            "sample_size": sample_sizes,
        }


def _with_pareto_ranks(df: DataFrame, seed: int) -> DataFrame:
    """Add the Pareto `rank` and a `block` that splits each stratum evenly in rank order."""

    def odds(probability: Column) -> Column:
        clamped = F.least(
            F.greatest(probability, F.lit(1e-15)), F.lit(_MAX_INCLUSION_PROBABILITY)
        )
        return clamped / (1 - clamped)

    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed), *ROW_KEY), 12) + 0.5
    ) / 2.0**52
    rank = odds(uniform) / odds(
        F.col("sample_size") * F.col("importance") / F.col("mass")
    )
    # Scaling a rank by the odds of the stratum's sampling rate roughly recovers uniform random odds.
    scaled_rank = F.col("rank") * odds(F.col("sample_size") / F.col("rows"))
    block = F.floor(scaled_rank / (1 + scaled_rank) * F.sqrt("rows"))
    # Order is irrelevant in a fully sampled stratum, so use unweighted odds to keep blocks balanced.
    is_fully_sampled = F.col("sample_size") == F.col("rows")
    rank = F.when(is_fully_sampled, odds(uniform) / odds(F.lit(1.0))).otherwise(rank)
    return df.withColumn("rank", rank).withColumn("block", block)


def _with_preceding_row_count(ranked: DataFrame, work: Workspace) -> DataFrame:
    """Count the lower-ranked rows in each row's stratum, sorting rows only within each block."""

    def exclusive_cumsum(
        column: str, partition_cols: list[str], *order_cols: str
    ) -> Column:
        window = (
            Window.partitionBy(*partition_cols)
            .orderBy(*order_cols)
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        return F.sum(column).over(window) - F.col(column)

    block_key = [*_STRATUM_KEY, "block"]
    block_counts = ranked.groupBy(*block_key).agg(F.sum("repeats").alias("in_block"))
    block_offsets = block_counts.select(
        *block_key,
        exclusive_cumsum("in_block", _STRATUM_KEY, "block").alias("block_start"),
    )
    return ranked.join(work.store(block_offsets), block_key).withColumn(
        "ahead",
        F.col("block_start") + exclusive_cumsum("repeats", block_key, "rank", *ROW_KEY),
    )
