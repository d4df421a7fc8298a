"""Cached tokenisation whose cost scales with the number of distinct words in a corpus.

Most tokenizers never merge a word with the whitespace or punctuation that follows it. Texts can
then be split into chunks at those boundaries, and each Python worker can cache results per chunk.
"""

import os
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from functools import cache, lru_cache, partial
from itertools import batched, product
from typing import Self

import numpy as np
import pyarrow as pa
from tokenizers import Tokenizer

from panelcast.errors import InvalidSettingError
from panelcast.llm.arrays import to_binary_array, flat_values
from panelcast.llm.tokenizer_files import read_tokenizer_json

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Memory limit for a worker's chunk cache; each entry has a fixed overhead on top of its bytes.
CACHE_MAX_BYTES = 128 * 1024**2
CACHE_ENTRY_BYTES = 130
CHUNKS_PER_CALL = 256
# Each task encodes a sorted range partition of up to roughly this much text. Chunks are
# deduplicated per slice, so larger slices need fewer cache lookups.
RANGE_BYTES = 128 * 1024**2
ENCODING_BYTES = 8 * 1024**2


def resolve_tokenizer_path(filename: str, directory: str | None = None) -> str:
    """Return the path of a tokenizer file in ``directory``, which defaults to $TOKENIZER_DIR."""
    directory = directory or os.environ.get(TOKENIZER_DIR_ENV_VAR)
    if not directory:
        raise InvalidSettingError(
            f"name the folder that holds {filename}, or set {TOKENIZER_DIR_ENV_VAR}"
        )
    return f"{directory}/{filename}"


@cache
def _build_whitespace_end_table() -> np.ndarray:
    """Build a lookup table of the byte pairs that can end a UTF-8 whitespace character."""
    table = np.zeros((256, 256), bool)
    for encoded in (
        chr(code).encode() for code in range(0x3001) if chr(code).isspace()
    ):
        table[encoded[-2] if len(encoded) > 1 else slice(None), encoded[-1]] = True
    return table


@dataclass(frozen=True)
class Chunks:
    """Dictionary-encoded chunks: ``codes`` index ``distinct``; ``bounds`` are per-text offsets."""

    distinct: list[bytes]
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def cut(cls, texts: pa.Array, after_words: bool) -> Self:
        """Split between texts, and optionally after words at a space, newline, comma or period."""
        data, text_offsets = flat_values(texts)
        is_boundary = np.zeros(len(data) + 1, bool)
        if after_words:
            space_indices = (
                np.flatnonzero((data[2:] == ord(" ")) | (data[2:] == ord("\n"))) + 2
            )
            is_boundary[space_indices] = ~_build_whitespace_end_table()[
                data[space_indices - 2], data[space_indices - 1]
            ]
            punct_indices = (
                np.flatnonzero((data[1:] == ord(",")) | (data[1:] == ord("."))) + 1
            )
            is_boundary[punct_indices] = (data[punct_indices - 1] | 0x20) - ord(
                "a"
            ) < 26
        is_boundary[text_offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        encoded = to_binary_array(data, boundaries).dictionary_encode()
        distinct = encoded.dictionary.to_numpy(zero_copy_only=False).tolist()
        return cls(
            distinct,
            encoded.indices.to_numpy(),
            np.searchsorted(boundaries, text_offsets),
        )


class ChunkCache:
    """A memory-bounded cache of a batch function's per-chunk results.

    Eviction is LIFO: frequent chunks tend to be seen early, so they stay cached.
    """

    def __init__(self, func: Callable[[list[str]], Iterable]):
        self._function = func
        self._known = {}
        self._n_bytes = 0

    def _forget_latest(self) -> None:
        while self._n_bytes > 0.9 * CACHE_MAX_BYTES:
            self._n_bytes -= CACHE_ENTRY_BYTES + 2 * len(self._known.popitem()[0])

    def look_up(self, chunks: list[bytes]) -> list:
        """Return each distinct chunk's result, computing cache misses. Results must not be None."""
        if self._n_bytes > CACHE_MAX_BYTES:
            self._forget_latest()
        values = list(map(self._known.get, chunks))
        miss_indices = [index for index, value in enumerate(values) if value is None]
        for batch_indices in batched(miss_indices, CHUNKS_PER_CALL):
            new_chunks = [chunks[index] for index in batch_indices]
            self._n_bytes += CACHE_ENTRY_BYTES * len(new_chunks) + 2 * sum(
                map(len, new_chunks)
            )
            results = self._function(
                [chunk.decode(errors="replace") for chunk in new_chunks]
            )
            for index, chunk, value in zip(
                batch_indices, new_chunks, results, strict=True
            ):
                values[index] = self._known[chunk] = value
        return values


@lru_cache(maxsize=2)
def _parse_tokenizer(definition: str) -> Tokenizer:
    tokenizer = Tokenizer.from_str(definition)
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return tokenizer


def _encode(tokenizer: Tokenizer, text: str, id_type: np.dtype) -> np.ndarray:
    return np.array(
        tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, id_type
    )


def _encode_each(
    tokenizer: Tokenizer, id_type: np.dtype, texts: list[str]
) -> list[bytes]:
    return [_encode(tokenizer, text, id_type).tobytes() for text in texts]


def _encode_concatenated(
    tokenizer: Tokenizer, id_type: np.dtype, texts: list[str]
) -> list[bytes]:
    """Like :func:`_encode_each`, but in a single call, using a special token as the separator."""
    for token_id, token in tokenizer.get_added_tokens_decoder().items():
        if token.lstrip or token.content[0] in token.content[1:]:
            continue
        ids = _encode(tokenizer, token.content.join([*texts, ""]), id_type)
        sep_indices = np.flatnonzero(ids == token_id)
        if len(sep_indices) != len(texts):
            break
        offsets = np.append(0, sep_indices - np.arange(len(sep_indices)))
        return (
            to_binary_array(np.delete(ids, sep_indices), offsets)
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
    return _encode_each(tokenizer, id_type, texts)


def _can_split_after_words(tokenizer: Tokenizer) -> bool:
    """Check that chunking preserves the token ids on a varied sample of words and separators."""
    added_tokens = tokenizer.get_added_tokens_decoder().values()
    if any(
        token.rstrip or re.search(r"[\s,.]", token.content) for token in added_tokens
    ):
        return False
    if (
        not tokenizer.pre_tokenizer
        or len(tokenizer.pre_tokenizer.pre_tokenize_str("a, b.")) < 4
    ):
        return False
    words = ("the", "It's", "1,2", "x.", "e.g.,", "?!", "é,", "語")
    separators = (
        " ",
        "   ",
        "\n",
        "\n\n",
        " \n ",
        "\r\n",
        "\t ",
        "\N{NO-BREAK SPACE} ",
    )
    sample = " ".join(map("".join, product(words, separators, words)))
    id_type = np.dtype(np.uint32)
    chunks = Chunks.cut(pa.array([sample]), after_words=True)
    encoded_chunks = _encode_concatenated(
        tokenizer, id_type, [chunk.decode() for chunk in chunks.distinct]
    )
    expected = _encode(tokenizer, sample, id_type).tobytes()
    return b"".join(encoded_chunks[code] for code in chunks.codes) == expected


@dataclass(frozen=True)
class SerializableTokenizer:
    """A tokenizer that is serialised to the executors, so they do not need access to its file."""

    definition: str
    size: int
    cuts_after_words: bool

    @classmethod
    def load(cls, path: str) -> Self:
        """Load a ``.json``, ``.model`` or ``.tiktoken`` file, disabling truncation and padding."""
        definition = read_tokenizer_json(path)
        tokenizer = _parse_tokenizer(definition)
        vocab_size = max(tokenizer.get_vocab().values()) + 1
        return cls(definition, vocab_size, _can_split_after_words(tokenizer))

    @property
    def tokenizer(self) -> Tokenizer:
        """The underlying ``tokenizers.Tokenizer``, cached per process."""
        return _parse_tokenizer(self.definition)

    @property
    def id_bits(self) -> int:
        """The minimum bit width that fits every token id."""
        return max((self.size - 1).bit_length(), 1)

    @property
    def id_type(self) -> np.dtype:
        """The smallest NumPy dtype that fits every token id."""
        return np.min_scalar_type(self.size - 1)

    def require_id(self, token_id: int) -> None:
        """Raise ``InvalidSettingError`` if ``token_id`` is outside the vocabulary."""
        if not 0 <= token_id < self.size:
            raise InvalidSettingError(
                f"id {token_id} is not in a vocabulary of {self.size} ids"
            )

    def encode(self, texts: pa.Array, end_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return flat token ids, with ``end_id`` after each text, and offsets. Null means empty."""
        chunks = Chunks.cut(texts, self.cuts_after_words)
        encoded_chunks = pa.array(
            _get_token_id_cache(self).look_up(chunks.distinct), pa.large_binary()
        )
        ids, chunk_offsets = flat_values(
            encoded_chunks.take(chunks.codes), self.id_type
        )
        text_offsets = chunk_offsets[chunks.bounds]
        return np.insert(ids, text_offsets[1:], end_id), text_offsets + np.arange(
            len(text_offsets)
        )


@lru_cache(maxsize=1)
def _get_token_id_cache(vocabulary: SerializableTokenizer) -> ChunkCache:
    encode = _encode_concatenated if vocabulary.cuts_after_words else _encode_each
    return ChunkCache(partial(encode, vocabulary.tokenizer, vocabulary.id_type))
