"""Vectorised word splitting and 64-bit hashing of word n-grams."""

from dataclasses import dataclass
from functools import cached_property
from typing import Self

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from panelcast.llm.arrays import to_binary_array, sizes_to_offsets, flat_values

# Word separator bytes, applied after ASCII lowercasing.
WHITE_SPACE = b"\t\n\v\f\r "
NON_ALPHANUMERIC = bytes(code for code in range(128) if not chr(code).isalnum())

# Spark regex that matches a word delimited by WHITE_SPACE.
WORD = r"[^\x20\x09-\x0D]+"

ODD_MULTIPLIER = 0x9E3779B97F4A7C15


@dataclass(frozen=True)
class TokenizedWords:
    """The words of a text column as one flat array, with ASCII letters lowercased.

    ``bounds`` holds each text's offset into ``values``. ``starts`` and ``ends`` are the words' byte
    offsets in the concatenated texts, and ``byte_bounds`` holds each text's byte offset.
    """

    values: pa.Array
    bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    byte_bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes) -> Self:
        """Split texts on runs of ``separators``. A null text has no words."""
        data, byte_offsets = flat_values(texts)
        lowercased = data.tobytes().lower()
        word_byte_table = bytes(code not in separators for code in range(256))
        is_word_byte = np.frombuffer(lowercased.translate(word_byte_table), bool)
        continues_word = np.zeros(len(is_word_byte) + 1, bool)
        continues_word[1:-1] = is_word_byte[1:] & is_word_byte[:-1]
        continues_word[byte_offsets] = False
        starts = np.flatnonzero(is_word_byte & ~continues_word[:-1])
        ends = np.flatnonzero(is_word_byte & ~continues_word[1:]) + 1
        word_bytes = np.frombuffer(lowercased.translate(None, separators), np.uint8)
        values = to_binary_array(word_bytes, sizes_to_offsets(ends - starts))
        return cls(
            values, np.searchsorted(starts, byte_offsets), starts, ends, byte_offsets
        )

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The hash of each word. Every distinct word is hashed once."""
        encoded = self.values.dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False)
        hashes = np.fromiter(map(xxh3_64_intdigest, distinct), np.uint64, len(distinct))
        return hashes[encoded.indices.to_numpy()]

    def texts_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text that contains each of the given words."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1


def rolling_hashes(
    hashes: np.ndarray, window_size: int, multiplier: int = ODD_MULTIPLIER
) -> np.ndarray:
    """Return a polynomial hash of each sliding window of ``window_size`` word hashes."""
    n_windows = max(len(hashes) - window_size + 1, 0)
    window_hashes = hashes[:n_windows].copy()
    for offset in range(1, window_size):
        window_hashes *= np.uint64(multiplier)
        window_hashes += hashes[offset : offset + n_windows]
    return window_hashes
