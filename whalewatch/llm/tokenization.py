"""Encode documents to token ids and decode them using byte-level BPE tokenizer files.

The `tokenizers` library is used only for normalization and pre-tokenization, so that its Unicode
handling is matched exactly. `BacktrackingEncoder` applies the merges, and decoding uses an offset
table.
"""

from __future__ import annotations

import json
import os
import re
import zlib
from array import array
from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate, batched
from pathlib import Path
from typing import Any

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from whalewatch.llm.arrays import to_list_array, lengths_to_bounds, flatten
from whalewatch.llm.bpe import BacktrackingEncoder, byte_alphabet
from whalewatch.llm.texts import WHITESPACE, ByteBatch, WordBatch
from whalewatch.llm.workers import make_arrow_udf, kept_by_worker
from whalewatch.sources.schemas import as_ddl

_ID_BYTES = 4
# Each worker has a two-generation word cache. Limit the entries per generation and their length.
_WORD_CACHE_SIZE = 250_000
_MAX_CACHED_WORD_LENGTH = 64
_WORDS_PER_CALL = 256


@dataclass(frozen=True)
class TokenizerFile:
    """The compressed contents of a tokenizer JSON file, serialized with each task."""

    packed: bytes

    @classmethod
    def read(cls, name: str, folder: str | None = None) -> TokenizerFile:
        """Read a file on the submitting machine; `folder` defaults to `$TOKENIZER_DIR`."""
        content = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes()
        _check_supported(json.loads(content))
        return cls(zlib.compress(content))

    def definition(self) -> dict[str, Any]:
        return json.loads(zlib.decompress(self.packed))


def encode_documents(
    docs: DataFrame, tokenizer: TokenizerFile, output: str = "token_ids"
) -> DataFrame:
    """Tokenize `text` into the column `output`, replacing any existing column of that name.

    No special tokens are added and there is no padding or truncation. Special tokens already in
    the text map to their own ids. Null or empty text yields an empty array. Rows are encoded
    independently, so there is no shuffle.
    """
    encode_udf = make_arrow_udf(
        docs.sparkSession,
        lambda texts: kept_by_worker(_get_encoder, tokenizer).encode(texts),
        "array<int>",
        may_inline=False,
    )
    return docs.withColumn(output, encode_udf(F.col("text").cast("string")))


def decode_documents(
    df: DataFrame,
    tokenizer: TokenizerFile,
    ids: str = "token_ids",
    output: str = "decoded",
) -> DataFrame:
    """Decode the column `ids` into `output`, replacing any existing column of that name.

    Special tokens are kept, unknown and null ids are skipped, and a null array is treated as
    empty. If the tokenizer defines no decoder, the raw tokens are joined with spaces, including
    their end-of-word suffixes.
    """
    decode_udf = make_arrow_udf(
        df.sparkSession,
        lambda id_lists: kept_by_worker(_get_decoder, tokenizer).decode(id_lists),
        "string",
    )
    return df.withColumn(output, decode_udf(ids))


def round_trip_documents(docs: DataFrame, tokenizer: TokenizerFile) -> DataFrame:
    """Encode and decode documents in a single UDF, using one Python worker per task instead of two.

    Adds `token_ids`, `decoded` and `packed_ids` (the ids as little-endian unsigned 32-bit integers,
    the format used in training files). Existing columns with these names are replaced.
    """
    output_schema = {
        "token_ids": "array<int>",
        "decoded": "string",
        "packed_ids": "binary",
    }

    def round_trip(texts: pa.Array) -> pa.Array:
        id_lists = kept_by_worker(_get_encoder, tokenizer).encode(texts)
        ids, bounds = flatten(id_lists)
        packed = _to_binary_array(
            bounds * _ID_BYTES, ids.to_numpy().astype("<u4")
        ).cast(pa.binary())
        decoded = kept_by_worker(_get_decoder, tokenizer).decode(id_lists)
        return pa.StructArray.from_arrays([id_lists, decoded, packed], output_schema)

    round_trip_udf = make_arrow_udf(
        docs.sparkSession, round_trip, as_ddl(output_schema)
    )
    result = round_trip_udf(F.col("text").cast("string"))
    return docs.withColumns({name: result[name] for name in output_schema})


class TextEncoder:
    """Encodes batches of texts, caching the token ids of recently seen words."""

    def __init__(self, definition: dict[str, Any]) -> None:
        model = definition["model"]
        merges = [
            pair.split(" ") if isinstance(pair, str) else pair
            for pair in model["merges"]
        ]
        end_of_word_suffix = model["end_of_word_suffix"] or ""
        self._merger = BacktrackingEncoder(model["vocab"], merges, end_of_word_suffix)
        empty_vocab_overrides = {
            "model": model | {"vocab": {}, "merges": []},
            "added_tokens": [],
        }
        preprocessor = Tokenizer.from_str(
            json.dumps(definition | empty_vocab_overrides)
        )
        self._normalize = (
            preprocessor.normalizer.normalize_str if preprocessor.normalizer else str
        )
        self._split = preprocessor.pre_tokenizer.pre_tokenize_str
        self._special_ids = {
            token["content"]: token["id"] for token in definition["added_tokens"]
        }
        longest_first = sorted(self._special_ids, key=len, reverse=True)
        self._special = re.compile(
            f"({'|'.join(map(re.escape, longest_first)) or '(?!)'})"
        )
        probe_pieces = self._split(self._normalize(f"a{WHITESPACE.decode()}b c"))
        self._drops_whitespace = [piece for piece, _ in probe_pieces] == ["a", "b", "c"]
        self._recent: dict[bytes, bytes] = {}
        self._older: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Return the token ids of each text.

        If the tokenizer drops whitespace, each distinct word is encoded only once.
        """
        if self._drops_whitespace:
            words = WordBatch(texts)
            ids_by_word = pa.array(self._look_up(words.vocabulary), pa.large_binary())
            packed = ByteBatch(ids_by_word.take(words.codes))
            bounds = packed.bounds[words.bounds]
        else:
            strings = [
                text.decode(errors="replace") for text in ByteBatch(texts).each_text()
            ]
            packed = ByteBatch(
                pa.array(map(self._encode_text, strings), pa.large_binary())
            )
            bounds = packed.bounds
        return to_list_array(packed.values.view(np.int32), bounds // _ID_BYTES)

    def _look_up(self, words: list[bytes]) -> list[bytes]:
        if len(self._recent) >= _WORD_CACHE_SIZE:
            self._older, self._recent = self._recent, {}
        encoded = list(map(self._recent.get, words))
        cache_misses = [index for index, ids in enumerate(encoded) if ids is None]
        for index in cache_misses:
            encoded[index] = self._older.get(words[index])
        for indices in batched(
            [i for i in cache_misses if encoded[i] is None], _WORDS_PER_CALL
        ):
            new_ids = self._encode_words(
                [words[index].decode(errors="replace") for index in indices]
            )
            for index, ids in zip(indices, new_ids):
                encoded[index] = ids
        self._recent.update(
            (words[i], encoded[i])
            for i in cache_misses
            if len(words[i]) <= _MAX_CACHED_WORD_LENGTH
        )
        return encoded

    def _encode_words(self, words: list[str]) -> list[bytes]:
        """Return each word's packed ids, normalizing and pre-tokenizing in bulk where possible."""
        # Delimit with NUL because, unlike a space, normalization never inserts or collapses it.
        joined = "\0".join(words)
        normalized = self._normalize(joined)
        word_ends = list(accumulate(len(word) + 1 for word in normalized.split("\0")))
        if len(word_ends) != len(words) or self._special.search(joined):
            return [self._encode_text(word) for word in words]
        encoded = [array("i") for _ in words]
        for piece, (start, _) in self._split(normalized.replace("\0", " ")):
            encoded[bisect_right(word_ends, start)].extend(self._merger.encode(piece))
        return [ids.tobytes() for ids in encoded]

    def _encode_text(self, text: str) -> bytes:
        ids = array("i")
        for part in self._special.split(text):
            if part in self._special_ids:
                ids.append(self._special_ids[part])
            else:
                for piece, _ in self._split(self._normalize(part)):
                    ids.extend(self._merger.encode(piece))
        return ids.tobytes()


class TextDecoder:
    """Decodes token ids using a single buffer of token bytes and an offset table indexed by id."""

    def __init__(self, definition: dict[str, Any]) -> None:
        self._restores_bytes = definition["decoder"] is not None
        char_to_byte = {char: byte for byte, char in enumerate(byte_alphabet())}
        tokens = {
            token_id: (
                bytes(map(char_to_byte.get, text))
                if self._restores_bytes
                else text.encode()
            )
            for text, token_id in definition["model"]["vocab"].items()
        }
        tokens |= {
            token["id"]: token["content"].encode()
            for token in definition["added_tokens"]
        }
        tokens_by_id = [
            tokens.get(token_id, b"") for token_id in range(max(tokens) + 2)
        ]
        offsets = lengths_to_bounds([len(token) for token in tokens_by_id])
        self._table = _to_binary_array(offsets, b"".join(tokens_by_id))
        self._is_known = np.diff(offsets) > 0

    def decode(self, id_lists: pa.Array) -> pa.Array:
        ids, bounds = flatten(id_lists)
        # Null and out-of-range ids map to the last table entry, an empty sentinel.
        ids = ids.fill_null(-1).to_numpy().clip(-1, len(self._table) - 1)
        is_known = self._is_known[ids]
        if not is_known.all():
            ids = ids[is_known]
            bounds = lengths_to_bounds(is_known)[bounds]
        separator = pa.scalar(b"" if self._restores_bytes else b" ", pa.large_binary())
        joined = pc.binary_join(to_list_array(self._table.take(ids), bounds), separator)
        if self._restores_bytes:
            joined = pa.array(
                [text.decode(errors="replace") for text in joined.to_pylist()]
            )
        return joined.cast(pa.string())


def _to_binary_array(offsets: np.ndarray, data: bytes | np.ndarray) -> pa.Array:
    """Build a zero-copy binary array by splitting `data` at the given byte offsets."""
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def _get_encoder(tokenizer: TokenizerFile) -> TextEncoder:
    return TextEncoder(tokenizer.definition())


def _get_decoder(tokenizer: TokenizerFile) -> TextDecoder:
    return TextDecoder(tokenizer.definition())


def _check_supported(definition: dict[str, Any]) -> None:
    model = definition["model"]
    decoder = definition["decoder"]
    model_options = (
        "dropout",
        "continuing_subword_prefix",
        "byte_fallback",
        "ignore_merges",
    )
    token_options = ("single_word", "lstrip", "rstrip", "normalized")
    if model["type"] != "BPE" or "ByteLevel" not in json.dumps(
        definition["pre_tokenizer"]
    ):
        raise ValueError("only byte-level BPE tokenizers are supported")
    unsupported = [option for option in model_options if model.get(option)]
    unsupported += [
        o for o in token_options if any(t[o] for t in definition["added_tokens"])
    ]
    if decoder and decoder["type"] != "ByteLevel":
        unsupported.append(f"the {decoder['type']} decoder")
    if unsupported:
        raise ValueError(f"unsupported tokenizer settings: {', '.join(unsupported)}")
