"""Test the backtracking encoder and offset-table decoder against the tokenizers library."""

from __future__ import annotations

import json
import os
import struct
from functools import cache
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tests.helpers import sort_rows, get_query_plan, collect_sorted_rows
from tests.llm.corpora import documents, make_edge_case_rows, sha256, read_table_rows
from whalewatch.llm.queries import TOKENIZER_FILENAME, bpe_round_trip
from whalewatch.llm.tokenization import (
    TextDecoder,
    TextEncoder,
    TokenizerFile,
    decode_documents,
    encode_documents,
)

BYTE_TOKENIZER = "byte_bpe_50k.json"
# Synthetic fragments that exercise special tokens, casing, whitespace and Unicode composition.
FRAGMENTS = [
    *"aeilnrst!-. \n\t\x0b\x1c\x00\x85\u00a0\u2003\u3000\u0301\u0345ΣςİßǅÅ\u212b日😀²",
    *[
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'s",
        "'LL",
        "the",
        "ing",
        "42",
    ],
]


@cache
def codecs(name: str) -> tuple[Tokenizer, TextEncoder, TextDecoder]:
    definition = TokenizerFile.read(name).definition()
    reference = Tokenizer.from_file(str(Path(os.environ["TOKENIZER_DIR"], name)))
    return reference, TextEncoder(definition), TextDecoder(definition)


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    reference, encoder, decoder = codecs(name)
    expected = [reference.encode(text, add_special_tokens=False).ids for text in texts]
    encoded = encoder.encode(pa.array(texts, pa.string()))
    assert encoded.to_pylist() == expected
    assert decoder.decode(encoded).to_pylist() == [
        reference.decode(ids, False) for ids in expected
    ]


def test_bpe_round_trip_matches_reference(spark, corpus):
    reference = codecs(TOKENIZER_FILENAME)[0]
    expected = []
    for doc_id, text in read_table_rows(corpus, "documents", "doc_id", "text"):
        ids = reference.encode(text or "", add_special_tokens=False).ids
        packed = struct.pack(f"<{len(ids)}I", *ids)
        expected.append(
            (doc_id, len(ids), sha256(packed), sha256(reference.decode(ids, False)))
        )
    assert collect_sorted_rows(bpe_round_trip(spark, corpus)) == sort_rows(expected)


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, BYTE_TOKENIZER])
@settings(deadline=None, max_examples=300)
@given(
    st.lists(st.text() | st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1)
)
def test_arbitrary_text_matches_reference(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", [TOKENIZER_FILENAME, BYTE_TOKENIZER])
def test_repeated_patterns_and_long_words_match_reference(name):
    runs = [
        pattern * count
        for pattern in ("a", "ab", "!", "ha", "é", ".-")
        for count in range(1, 40)
    ]
    assert_matches_reference_tokenizer(
        name, [*runs, "a" * 100_001, "thereinandthereon" * 5_000]
    )


def test_token_ids_stay_aligned_when_words_are_dropped_or_split():
    assert_matches_reference_tokenizer(
        TOKENIZER_FILENAME, ["unmet1", "\u2003\u2003", "unmet2\u2003unmet3"]
    )


def test_full_vocabulary_matches_reference():
    vocabulary = sorted(codecs(TOKENIZER_FILENAME)[0].get_vocab())
    assert_matches_reference_tokenizer(
        TOKENIZER_FILENAME,
        [" ".join(token.removesuffix("</w>") for token in vocabulary)],
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = TokenizerFile.read(BYTE_TOKENIZER)
    decoded_df = decode_documents(
        encode_documents(documents(spark, make_edge_case_rows()), tokenizer), tokenizer
    )
    assert all(
        (text or "") == decoded
        for text, decoded in collect_sorted_rows(decoded_df, "text", "decoded")
    )


def test_unknown_and_null_ids_are_skipped():
    token_ids = pa.array([[0, None, -3, 10**6, 1], None, []], pa.list_(pa.int32()))
    assert codecs(TOKENIZER_FILENAME)[2].decode(token_ids).to_pylist() == [
        '! "',
        "",
        "",
    ]


def test_texts_are_encoded_once_and_never_shuffled(spark, tiny):
    plan = get_query_plan(bpe_round_trip(spark, tiny), "simple")
    assert "Exchange" not in plan and plan.count("(text#") == 1


def test_rejects_tokenizer_file_with_unsupported_settings(tmp_path):
    definition = TokenizerFile.read(TOKENIZER_FILENAME).definition()
    definition["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(definition))
    with pytest.raises(ValueError, match="dropout"):
        TokenizerFile.read("random.json", str(tmp_path))
