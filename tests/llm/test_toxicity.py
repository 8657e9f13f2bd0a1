"""Tests for fuzzy matching, context handling and held-out accuracy. All insults are synthetic."""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.helpers import collect_sorted_rows, table
from tests.llm.corpora import (
    documents,
    collect_held_out_predictions,
    make_edge_case_rows,
    generate_text,
)
from whalewatch.llm.fuzzy_lexicon import FuzzyLexicon, allowed_edits
from whalewatch.llm.labels import get_training_labels
from whalewatch.llm.queries import toxicity_scores
from whalewatch.llm.toxicity import ToxicityModel, fit_toxicity_model
from whalewatch.sources.catalog import Catalog


@cache
def edit_distance(left: str, right: str) -> int:
    """Return the minimum number of insertions, deletions, substitutions and adjacent transpositions."""
    if not left or not right:
        return len(left + right)
    subproblems = [(left[1:], right), (left, right[1:])]
    subproblems += [(left[2:], right[2:])] * (left[:2] == right[1::-1])
    substitution_cost = edit_distance(left[1:], right[1:]) + (left[0] != right[0])
    return min(substitution_cost, *(edit_distance(*pair) + 1 for pair in subproblems))


@pytest.fixture(scope="module", params=["small", "empty_corpus"])
def model(spark, request):
    """Return a toxicity model fitted on either labelled documents or an empty corpus."""
    catalog = Catalog(spark, request.getfixturevalue(request.param))
    return fit_toxicity_model(
        catalog["documents"], get_training_labels(catalog["labels"], "toxic")
    )


def score(model, text: str | None) -> float:
    return model.chances(pa.array([text], pa.string()))[0].as_py()


@settings(max_examples=300, deadline=None)
@given(
    st.lists(st.text("ab", min_size=1, max_size=11)),
    st.lists(st.text("abc", max_size=12)),
)
def test_lexicon_finds_nearest_term_within_allowed_edits(terms, words):
    lexicon = FuzzyLexicon(terms)
    variants = [
        variant
        for t in terms
        for variant in (t[1:] + "c", t[:-1], t[:2] + t[3:1:-1] + t[4:])
    ]
    for word in words + variants:
        distances = [
            (edit_distance(word, term), index) for index, term in enumerate(terms)
        ]
        candidates = [
            match for match in distances if match[0] <= allowed_edits(terms[match[1]])
        ]
        assert lexicon.find(word) == min(candidates, default=None)


def test_held_out_predictions_are_accurate(spark, medium):
    predictions = collect_held_out_predictions(
        spark, toxicity_scores(spark, medium), medium, "toxic"
    )
    label, predicted, _ = np.array(predictions).T
    assert predicted[label == 1].mean() > 0.9 and predicted[label == 0].mean() < 0.01


@pytest.mark.parametrize(
    "text",
    [
        "You are a stupid idiot.",
        "you stuupid idiiot",
        "you stuipd idoit",
        "What a W0RTHLESS m0r0n!!",
        "go away, pathetc,disgustng person",
        "you stuuuuupid idiooooot",
        "you s.t.u.p.i.d m-0-r-0-n",
        "you stu\u200bpid id\u00adiot",
    ],
)
def test_detects_abuse_despite_misspelling_and_obfuscation(model, text):
    assert score(model, text) >= 0.5


@pytest.mark.parametrize(
    "text",
    [
        None,
        "",
        "The crash was closer to the scrum than to the studio.",
        "Where were you discussing the whole batch, and whose price is lower?",
        "Wheeeere were you the whooooole day? Reply a.s.a.p. or R.S.V.P.",
        generate_text(1, 500),
    ],
)
def test_benign_and_empty_texts_score_low(model, text):
    assert score(model, text) < 0.2


def test_quoted_or_reported_insults_score_below_threshold(model):
    direct = score(model, "Well, you stupid idiot, go home.")
    neutral = score(model, "Well, some stupid idiot, went home.")
    quoted = score(model, 'The sign had "you stupid idiot" on it.')
    reported = score(model, "The witness said “you stupid idiot” in court.")
    assert direct > neutral > 0.5 > quoted > reported
    assert score(model, '"Well," some stupid idiot, went "home."') == neutral


def test_context_does_not_leak_between_texts_in_a_batch(model):
    texts = ['They said "', "idiot moron", 'you" said', "scum"]
    assert model.chances(pa.array(texts)).to_pylist() == [
        score(model, text) for text in texts
    ]


def test_learns_new_terms_but_not_from_near_duplicates(spark):
    rows = [
        (
            n,
            f"{generate_text(n, 40)} {'grobnak ' * 2 * (n % 8 == 0)}{generate_text(-n, 9)}",
        )
        for n in range(200)
    ]
    near_duplicates = [
        (n, f"{generate_text(0, 300)} grobnak bystander {n}")
        for n in range(200, 1000, 8)
    ]
    labels = [(n, int(n % 8 == 0)) for n, _ in rows + near_duplicates]
    fitted = fit_toxicity_model(
        documents(spark, rows + near_duplicates),
        table(spark, "doc_id bigint, label int", *labels),
    )
    assert "grobnak" in fitted.terms and "bystander" not in fitted.terms
    assert (
        score(fitted, "Grobnak, grobnak!") > score(fitted, "Grobnack, gorbnak!") > 0.5
    )


def test_save_and_load_preserve_scores(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model.json"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model.json"))
    assert score(loaded, "an idiot, a looser") == score(model, "an idiot, a looser")


def test_drop_toxic_keeps_non_toxic_rows_unchanged(spark, model):
    filtered_df = model.drop_toxic(
        documents(spark, [*make_edge_case_rows(), (99, "you worthless scum", "web")])
    )
    assert collect_sorted_rows(filtered_df) == collect_sorted_rows(
        documents(spark, make_edge_case_rows())
    )
