"""Surface-level text statistics for any language with whitespace-delimited words."""

from __future__ import annotations

import string

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from whalewatch.llm.arrays import flatten, owners, run_bounds, sums
from whalewatch.llm.texts import WHITESPACE, ByteBatch, WordBatch

# Byte classes, each reported as a fraction of the text. Unclassified bytes count as symbols.
_BYTE_CLASSES = {
    "lower_case": string.ascii_lowercase.encode() + bytes(range(128, 256)),
    "upper_case": string.ascii_uppercase.encode(),
    "digits": string.digits.encode(),
    "whitespace": WHITESPACE,
    "punctuation": b".,;:'\"()-",
    "exclamations": b"!?",
}
_SENTENCE_TERMINATORS = np.frombuffer(b'.!?"', np.uint8)
_SHORT_WORD, _LONG_WORD = 3, 20

STATISTICS = (
    *_BYTE_CLASSES,
    "symbols",
    "log_words",
    "log_word_length",
    "short_words",
    "long_words",
    "distinct_words",
    "commonest_word",
    "doubled_words",
    "distinct_pairs",
    "log_line_length",
    "ended_lines",
    "distinct_lines",
)


def text_statistics(texts: pa.Array) -> np.ndarray:
    """Compute one row of `STATISTICS` per text, over its full length.

    All values except the `log_*` statistics are ratios. Empty texts yield 0.
    """
    columns = (
        _byte_class_ratios(ByteBatch(texts))
        | _word_statistics(WordBatch(texts))
        | _line_statistics(texts)
    )
    return np.column_stack([columns[name] for name in STATISTICS])


def _byte_class_ratios(text: ByteBatch) -> dict[str, np.ndarray]:
    names = [*_BYTE_CLASSES, "symbols"]
    byte_to_class = np.full(256, len(_BYTE_CLASSES))
    for class_id, class_bytes in enumerate(_BYTE_CLASSES.values()):
        byte_to_class[list(class_bytes)] = class_id
    counts = np.zeros((len(text.bounds) - 1, len(names)))
    for row, values in enumerate(np.split(text.values, text.bounds[1:-1])):
        counts[row] = np.bincount(byte_to_class, np.bincount(values, minlength=256))
    return {
        name: _divide_by_length(column, text.bounds)
        for name, column in zip(names, counts.T)
    }


def _word_statistics(words: WordBatch) -> dict[str, np.ndarray]:
    bounds = words.bounds
    codes = words.codes.astype(np.int64)
    lengths = pc.binary_length(words.values).to_numpy()
    prev_codes = np.roll(codes, 1)
    prev_codes[bounds[:-1][np.diff(bounds) > 0]] = -1
    bigram_codes = (
        pa.array(prev_codes * len(codes) + codes).dictionary_encode().indices.to_numpy()
    )
    distinct_ratios, mode_ratios = _distinct_and_mode_ratios(codes, bounds)
    return {
        "log_words": np.log1p(np.diff(bounds)),
        "log_word_length": np.log1p(_mean_per_sequence(lengths, bounds)),
        "short_words": _mean_per_sequence(lengths <= _SHORT_WORD, bounds),
        "long_words": _mean_per_sequence(lengths >= _LONG_WORD, bounds),
        "distinct_words": distinct_ratios,
        "commonest_word": mode_ratios,
        "doubled_words": _mean_per_sequence(codes == prev_codes, bounds),
        "distinct_pairs": _distinct_and_mode_ratios(bigram_codes, bounds)[0],
    }


def _line_statistics(texts: pa.Array) -> dict[str, np.ndarray]:
    lines, bounds = flatten(pc.split_pattern(texts, "\n"))
    lines = pc.ascii_trim_whitespace(lines)
    is_nonempty = pc.binary_length(lines).to_numpy() > 0
    lines = lines.filter(is_nonempty)
    bounds = np.searchsorted(np.flatnonzero(is_nonempty), bounds)
    line_bytes = ByteBatch(lines)
    last_bytes = line_bytes.values[line_bytes.bounds[1:] - 1]
    return {
        "log_line_length": np.log1p(
            _mean_per_sequence(np.diff(line_bytes.bounds), bounds)
        ),
        "ended_lines": _mean_per_sequence(
            np.isin(last_bytes, _SENTENCE_TERMINATORS), bounds
        ),
        "distinct_lines": _distinct_and_mode_ratios(
            lines.dictionary_encode().indices.to_numpy(), bounds
        )[0],
    }


def _distinct_and_mode_ratios(
    codes: np.ndarray, bounds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each sequence's distinct count and mode frequency, both divided by its length."""
    rows = owners(bounds)
    runs = run_bounds(np.sort(rows * len(codes) + codes))
    mode_counts = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(mode_counts, rows[runs[:-1]], np.diff(runs))
    return _divide_by_length(
        np.diff(np.searchsorted(runs, bounds)), bounds
    ), _divide_by_length(mode_counts, bounds)


def _mean_per_sequence(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return _divide_by_length(sums(values, bounds), bounds)


def _divide_by_length(totals: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    return totals / np.maximum(np.diff(bounds), 1)
