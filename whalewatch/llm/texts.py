"""Flattened word-level and byte-level representations of a batch of texts."""

from __future__ import annotations

from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from whalewatch.llm.arrays import (
    to_list_array,
    lengths_to_bounds,
    flatten,
    concat_ranges,
)

# ASCII word delimiters: space, and tab through carriage return.
WHITESPACE = b" \t\n\v\f\r"


class WordBatch:
    """The words of all texts in one flat array; text `i` is `values[bounds[i]:bounds[i + 1]]`."""

    spark_type = "string"
    separator = " "

    def __init__(self, texts: pa.Array) -> None:
        trimmed = pc.ascii_trim_whitespace(texts.cast(pa.string()))
        nonempty_or_null = pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        self.values, self.bounds = flatten(pc.ascii_split_whitespace(nonempty_or_null))

    @cached_property
    def _encoded(self) -> pa.DictionaryArray:
        return self.values.view(pa.binary()).dictionary_encode()

    @property
    def codes(self) -> np.ndarray:
        """The index of each word in `vocabulary`."""
        return self._encoded.indices.to_numpy()

    @property
    def vocabulary(self) -> list[bytes]:
        """The distinct words as UTF-8 bytes, so expensive operations can run once per word."""
        return self._encoded.dictionary.to_numpy(zero_copy_only=False).tolist()

    def hashes(self) -> np.ndarray:
        """Return a 128-bit hash of each word, as rows of two unsigned 64-bit integers."""
        digests = b"".join(map(xxhash.xxh3_128_digest, self.vocabulary))
        return np.frombuffer(digests, "<u8").reshape(-1, 2).take(self.codes, axis=0)

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the words in each `[start, stop)` range, joined by single spaces."""
        selected = self.values.take(concat_ranges(starts, stops))
        return pc.binary_join(
            to_list_array(selected, lengths_to_bounds(stops - starts)), self.separator
        )


class ByteBatch:
    """The UTF-8 bytes of all texts in one flat array, with the same layout as `WordBatch`."""

    spark_type = "binary"
    separator = b""

    def __init__(self, texts: pa.Array) -> None:
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = texts.buffers()
        bounds = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        self.values = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        self.bounds = bounds - bounds[0]

    def cut(self, starts: np.ndarray, stops: np.ndarray) -> pa.Array:
        """Return the bytes in each `[start, stop)` range."""
        return pa.array(self.slices(starts, stops), pa.binary())

    def slices(self, starts: np.ndarray, stops: np.ndarray) -> list[bytes]:
        data = self.values.tobytes()
        return [
            data[start:stop] for start, stop in zip(starts.tolist(), stops.tolist())
        ]

    def each_text(self) -> list[bytes]:
        return self.slices(self.bounds[:-1], self.bounds[1:])
