"""Score documents for toxicity using fuzzy, context-aware lexicon matching.

The lexicon combines a short list of known insults with abusive words learned from labelled
examples in any language. Each match is weighted by its context and by the term's reliability at
that edit distance. A logistic regression converts a text's matches into a probability.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from whalewatch.llm.abuse_context import TermMatches, find_term_matches, tokenize_word
from whalewatch.llm.arrays import (
    to_list_array,
    flatten,
    owners,
    concat_ranges,
    run_bounds,
)
from whalewatch.llm.rows import ROW_KEY, select_documents_by_key, row_key
from whalewatch.llm.texts import WordBatch
from whalewatch.llm.windows import fingerprints, get_window_stops
from whalewatch.llm.workers import Columns, make_arrow_udf, map_batches
from whalewatch.operators.ordered import first_n_per_key
from whalewatch.storage import Workspace, read_json, workspace, write_json_atomic

# Common English insults, included even if they appear in no labelled example.
KNOWN_INSULTS = tuple(
    "asshole bastard bitch cretin disgusting dumbass fuck fucker fucking idiot imbecile jerk "
    "loser moron pathetic scum scumbag shit slut stupid whore worthless".split()
)

# Matches are grouped by edit distance: 0, 1 or 2.
_NUM_EDIT_DISTANCES = 3
# Priors: the reliability of a trusted term at each edit distance, the weight of that prior as a
# pseudocount, and the log odds that any other word is abusive.
_PRIOR_RELIABILITY = np.array([1.0, 0.8, 0.6])
_PRIOR_PSEUDOCOUNT = 2
_PRIOR_LOG_ODDS = -7.0
# Texts with an abusive word are assumed to be this many times less likely to be clean than average.
_CLEAN_ODDS_PENALTY = 5
_PEAK_WINDOW_WORDS = 50
_DEDUP_SHINGLE_WORDS = 5
# Prior coefficients for the output of `_compute_features`; the fit is regularized towards them.
_PRIOR_COEFFICIENTS = np.array([-4.0, 4.0, 2.0, 1.0])
_PRIOR_STRENGTH = 0.5


@dataclass(frozen=True)
class ToxicityModel:
    """A lexicon with match weights (`reliability[term, edits]`) and regression coefficients."""

    terms: tuple[str, ...]
    reliability: np.ndarray
    coefficients: np.ndarray

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        terms, *weights = read_json(spark, path).values()
        return cls(tuple(terms), *map(np.array, weights))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model to a new JSON file."""
        payload = {name: np.array(value).tolist() for name, value in vars(self).items()}
        write_json_atomic(spark, path, payload)

    def score(self, docs: DataFrame, output: str = "score") -> DataFrame:
        """Add the toxicity probability of each full text, replacing any column named `output`.

        Null and empty texts get the same score as any text without a match. There is no shuffle.
        """
        return docs.withColumn(output, self._chance(docs))

    def drop_toxic(self, docs: DataFrame, threshold: float = 0.5) -> DataFrame:
        """Return the rows that score below `threshold`."""
        return docs.filter(self._chance(docs) < threshold)

    def chances(self, texts: pa.Array) -> pa.Array:
        matches = find_term_matches(texts, self.terms)
        features = _compute_features(
            matches, self.reliability[matches.terms, matches.edits]
        )
        return pa.array(_sigmoid((features * self.coefficients).sum(axis=1)))

    def _chance(self, docs: DataFrame) -> Column:
        score_udf = make_arrow_udf(
            docs.sparkSession, self.chances, "double", may_inline=False
        )
        return score_udf(F.col("text").cast("string"))


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    known_terms: Sequence[str] = KNOWN_INSULTS,
    max_examples: int = 40_000,
    max_learned_terms: int = 1_000,
) -> ToxicityModel:
    """Fit a model on the documents whose `doc_id` has a `label` of 0 or 1 in `labels`.

    Samples at most `max_examples` documents by a hash of the id. Exact and near duplicates count
    once; otherwise every word in a heavily duplicated toxic text would look abusive. Up to
    `max_learned_terms` of the most predictive words are added to the lexicon. With no examples,
    the lexicon contains only `known_terms`, which must be single lowercase words.
    """
    with workspace(docs.sparkSession) as work:
        examples = _deduplicate_examples(docs, labels, max_examples, work)
        num_examples, num_toxic = examples.agg(
            F.count("*"), F.count_if(F.col("label") == 1)
        ).first()
        scorer = _TermScorer((num_toxic + 1) / (num_examples + 2), len(known_terms))
        learned_terms = _find_candidate_terms(examples, scorer, max_learned_terms)
        terms = (
            *known_terms,
            *(word for word in learned_terms if word not in known_terms),
        )
        clean_counts, toxic_counts = _count_term_variants(examples, terms)
        # Use leave-one-out counts so that training examples are featurized like unseen texts.
        loo_reliability = np.stack(
            [
                scorer.reliability(toxic_counts, np.maximum(clean_counts - 1, 0)),
                scorer.reliability(np.maximum(toxic_counts - 1, 0), clean_counts),
            ]
        )
        featurize = partial(
            _featurize_examples, terms=terms, reliability_by_label=loo_reliability
        )
        table = map_batches(
            examples, featurize, "label int, evidence array<double>"
        ).toArrow()
    features = table["evidence"].combine_chunks().flatten().to_numpy()
    coefficients = _fit_logistic(
        features.reshape(-1, len(_PRIOR_COEFFICIENTS)), table["label"].to_numpy()
    )
    return ToxicityModel(
        terms, scorer.reliability(toxic_counts, clean_counts), coefficients
    )


@dataclass(frozen=True)
class _TermScorer:
    """Scores terms by their document frequencies in toxic and clean examples."""

    toxic_share: float
    known_terms: int

    def log_odds(self, toxic_counts, clean_counts):
        """Return the log odds that a word is abusive, given counts as arrays or Spark columns."""
        p_toxic_given_abusive = 1 - (1 - self.toxic_share) / _CLEAN_ODDS_PENALTY
        toxic_weight = float(np.log(p_toxic_given_abusive / self.toxic_share))
        clean_weight = float(np.log(_CLEAN_ODDS_PENALTY))
        return (
            toxic_counts * toxic_weight - clean_counts * clean_weight + _PRIOR_LOG_ODDS
        )

    def reliability(
        self, toxic_counts: np.ndarray, clean_counts: np.ndarray
    ) -> np.ndarray:
        """Score each term and edit distance from 0 to 1 by its lift over the base toxicity rate.

        Learned terms get weight only from supporting examples. Known insults start from a high
        prior that examples can lower. So do misspellings of any trusted term, since they may turn
        out to be unrelated words.
        """
        support = toxic_counts + clean_counts
        excess = (toxic_counts - self.toxic_share * support) / (1 - self.toxic_share)
        smoothed = (
            (excess + _PRIOR_PSEUDOCOUNT * _PRIOR_RELIABILITY)
            / (support + _PRIOR_PSEUDOCOUNT)
        ).clip(0, 1)
        learned = (
            _sigmoid(self.log_odds(toxic_counts, clean_counts))
            * excess
            / np.maximum(support, 1)
        ).clip(0, 1)
        exact = np.vstack(
            [smoothed[: self.known_terms, :1], learned[self.known_terms :, :1]]
        )
        return np.hstack([exact, exact * smoothed[:, 1:]]) ** 2


def _deduplicate_examples(
    docs: DataFrame, labels: DataFrame, limit: int, work: Workspace
) -> DataFrame:
    """Sample up to `limit` labelled texts and deduplicate them by MinHash within each label."""
    sampled_labels = (
        labels.select("doc_id", "label").orderBy(F.xxhash64("doc_id")).limit(limit)
    )
    sample = work.store(
        docs.select("doc_id", "text").join(F.broadcast(sampled_labels), "doc_id")
    )
    minhash_udf = make_arrow_udf(docs.sparkSession, _min_hashes, "array<bigint>")
    keys = sample.select(
        *row_key(), "label", minhash_udf(F.col("text").cast("string")).alias("sketch")
    )
    order_by = [F.col(name) for name in ROW_KEY]
    for dedup_key in (
        ["owner"],
        ["label", F.col("sketch")[0]],
        ["label", F.col("sketch")[1]],
    ):
        keys = first_n_per_key(keys, dedup_key, order_by)
    return work.store(
        select_documents_by_key(sample, keys).select(
            "label", F.col("text").cast("string")
        )
    )


def _min_hashes(texts: pa.Array) -> pa.Array:
    """Compute two MinHashes per text; a text shorter than one shingle is hashed as a whole."""
    words = WordBatch(texts)
    hashes, bounds = words.hashes(), words.bounds
    shingles = fingerprints(hashes, _DEDUP_SHINGLE_WORDS)
    sketches = [
        (
            shingles[start:stop].min(axis=0)
            if start < stop
            else hashes[start:end].sum(axis=0)
        )
        for start, stop, end in zip(
            bounds, get_window_stops(bounds, _DEDUP_SHINGLE_WORDS), bounds[1:]
        )
    ]
    return to_list_array(
        np.concatenate(sketches).astype(np.int64), 2 * np.arange(len(texts) + 1)
    )


def _find_candidate_terms(
    examples: DataFrame, scorer: _TermScorer, limit: int
) -> list[str]:
    """Return the top words whose log odds pass the cutoff with one clean example left out."""
    counts = (
        map_batches(
            examples,
            _count_document_frequencies,
            "word string, toxic bigint, clean bigint",
        )
        .groupBy("word")
        .agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))
    )
    log_odds = scorer.log_odds(F.col("toxic"), F.greatest(F.col("clean") - 1, F.lit(0)))
    candidates = (
        counts.filter(log_odds > -2).orderBy(log_odds.desc(), "word").limit(limit)
    )
    return [row.word for row in candidates.collect()]


def _count_document_frequencies(batch: pa.RecordBatch) -> Columns:
    """Count the toxic and clean texts in a batch that contain each token."""
    words = WordBatch(batch["text"])
    tokens_by_word = [
        tokenize_word(word.decode(errors="replace")) for word in words.vocabulary
    ]
    tokens, bounds = flatten(pa.array(tokens_by_word, pa.list_(pa.string())))
    encoded = tokens.dictionary_encode()
    starts = bounds[words.codes]
    stops = bounds[words.codes + 1]
    codes = encoded.indices.to_numpy()[concat_ranges(starts, stops)]
    rows = np.repeat(owners(words.bounds), stops - starts)
    clean_counts, toxic_counts = _count_distinct_rows_per_code(
        rows, codes, batch["label"].to_numpy(), len(encoded.dictionary)
    )
    return {"word": encoded.dictionary, "toxic": toxic_counts, "clean": clean_counts}


def _count_term_variants(examples: DataFrame, terms: tuple[str, ...]) -> np.ndarray:
    """Count the examples matching each term at each edit distance, as `[label, term, edits]`."""
    num_codes = len(terms) * _NUM_EDIT_DISTANCES

    def count_batch(batch: pa.RecordBatch) -> Columns:
        matches = find_term_matches(batch["text"], terms)
        rows = owners(matches.bounds, matches.places)
        codes = matches.terms * _NUM_EDIT_DISTANCES + matches.edits
        doc_counts = _count_distinct_rows_per_code(
            rows, codes, batch["label"].to_numpy(), num_codes
        ).ravel()
        return {"cell": np.flatnonzero(doc_counts), "texts": doc_counts[doc_counts > 0]}

    counts = np.zeros(2 * num_codes)
    partial_counts = map_batches(examples, count_batch, "cell bigint, texts bigint")
    for flat_index, doc_count in partial_counts.groupBy("cell").sum("texts").collect():
        counts[flat_index] = doc_count
    return counts.reshape(2, len(terms), _NUM_EDIT_DISTANCES)


def _count_distinct_rows_per_code(
    rows: np.ndarray, codes: np.ndarray, labels: np.ndarray, num_codes: int
) -> np.ndarray:
    """Count the distinct rows that contain each code, separately for labels 0 and 1."""
    pairs = np.sort(rows * num_codes + codes)
    rows, codes = np.divmod(pairs[run_bounds(pairs)[:-1]], max(num_codes, 1))
    return np.bincount(
        labels[rows] * num_codes + codes, minlength=2 * num_codes
    ).reshape(2, num_codes)


def _featurize_examples(
    batch: pa.RecordBatch, terms: tuple[str, ...], reliability_by_label: np.ndarray
) -> Columns:
    matches = find_term_matches(batch["text"], terms)
    labels = batch["label"].to_numpy()[owners(matches.bounds, matches.places)]
    features = _compute_features(
        matches, reliability_by_label[labels, matches.terms, matches.edits]
    )
    return {"label": batch["label"], "evidence": features.tolist()}


def _compute_features(matches: TermMatches, reliability: np.ndarray) -> np.ndarray:
    """Return one feature vector per text.

    The features are an intercept, then `log1p` of the total match weight, the peak weight in a
    sliding window, and the smoothed weight per 100 words.
    """
    num_texts = len(matches.bounds) - 1
    rows = owners(matches.bounds, matches.places)
    # Fixed-point weights sum exactly, so a score does not depend on the other texts in the batch.
    weights = np.rint(reliability * matches.weights * 1e6)
    total = np.bincount(rows, weights, num_texts) / 1e6
    window_ends = np.minimum(
        matches.places + _PEAK_WINDOW_WORDS, matches.bounds[rows + 1]
    )
    prefix_sums = np.r_[0, np.cumsum(weights)]
    peak = np.zeros(num_texts)
    np.maximum.at(
        peak,
        rows,
        prefix_sums[np.searchsorted(matches.places, window_ends)] - prefix_sums[:-1],
    )
    density = 100 * total / (np.diff(matches.bounds) + _PEAK_WINDOW_WORDS)
    return np.column_stack(
        [np.ones(num_texts), *np.log1p([total, peak / 1e6, density])]
    )


def _fit_logistic(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit a logistic regression with a Gaussian prior, using Newton's method with bounded steps."""
    coefficients = _PRIOR_COEFFICIENTS.copy()
    for _ in range(200):
        probabilities = _sigmoid(features @ coefficients)
        prior_gradient = _PRIOR_STRENGTH * (coefficients - _PRIOR_COEFFICIENTS)
        hessian = (features.T * (probabilities * (1 - probabilities))) @ features
        step = np.linalg.solve(
            hessian + _PRIOR_STRENGTH * np.eye(len(coefficients)),
            features.T @ (probabilities - labels) + prior_gradient,
        )
        coefficients -= step / max(2 * np.abs(step).max(), 1)
        if np.abs(step).max() < 1e-10:
            break
    return coefficients.round(6)


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(log_odds / 2)
