"""Exact token counting with a fast path for single-token strings.

A subword model encodes each pre-token independently. Every vocabulary string is run through the
model up front to find those that encode to exactly one token. Pre-tokens in that set count as one
token without running any merges; only the rest go through the model.
"""

import re
from dataclasses import dataclass
from functools import lru_cache, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from panelcast.llm.arrays import sizes_to_offsets, flat_values
from panelcast.llm.tasks import Columns, with_arrow_columns
from panelcast.llm.tokenizing import ChunkCache, Chunks, SerializableTokenizer


def find_single_token_strings(tokenizer: Tokenizer) -> frozenset[str]:
    """Return the vocabulary strings that encode to exactly one token.

    Being in the vocabulary is not enough: the merge order may still split a string.
    """
    model = tokenizer.model
    vocab = tokenizer.get_vocab(with_added_tokens=False)
    return frozenset(token for token in vocab if len(model.tokenize(token)) == 1)


@dataclass(frozen=True)
class TokenCounter:
    """Counts bytes and tokens per text, using a tokenizer and its single-token strings."""

    vocabulary: SerializableTokenizer
    whole: frozenset[str]

    def __call__(self, texts: pa.Array) -> Columns:
        chunks = Chunks.cut(texts, self.vocabulary.cuts_after_words)
        counts = np.array(_get_count_cache(self).look_up(chunks.distinct), np.int64)
        return {
            "n_bytes": np.diff(flat_values(texts)[1]),
            "n_tokens": np.diff(sizes_to_offsets(counts[chunks.codes])[chunks.bounds]),
        }


@lru_cache(maxsize=1)
def _get_count_cache(counter: TokenCounter) -> ChunkCache:
    tokenizer = counter.vocabulary.tokenizer
    single_tokens = counter.whole
    normalizer = tokenizer.normalizer
    pre_tokenizer = tokenizer.pre_tokenizer
    model = tokenizer.model
    normalize = normalizer.normalize_str if normalizer else str
    added_tokens = [
        token.content for token in tokenizer.get_added_tokens_decoder().values()
    ]
    added_pattern = re.compile(
        "|".join(map(re.escape, {*added_tokens, *map(normalize, added_tokens)}))
        or "(?!)"
    )

    def count_chunk_tokens(chunk: str) -> int:
        normalized = normalize(chunk)
        if (
            pre_tokenizer is None
            or added_pattern.search(chunk)
            or added_pattern.search(normalized)
        ):
            return len(tokenizer.encode(chunk, add_special_tokens=False))
        pre_tokens = pre_tokenizer.pre_tokenize_str(normalized)
        return sum(
            1 if piece in single_tokens else len(model.tokenize(piece))
            for piece, _ in pre_tokens
        )

    return ChunkCache(partial(map, count_chunk_tokens))


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 512) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` to every row, without a shuffle.

    Texts are not truncated and no BOS or EOS token is added. A special token's string counts as
    that token. Null or empty text has zero bytes and zero tokens. Duplicate rows are each counted,
    existing columns are preserved unless an output column has the same name, and empty input
    returns an empty result.
    """
    tokenizer = SerializableTokenizer.load(tokenizer_file)
    broadcast_counter = docs.sparkSession.sparkContext.broadcast(
        TokenCounter(tokenizer, find_single_token_strings(tokenizer.tokenizer))
    )
    schema = "n_bytes BIGINT, n_tokens BIGINT"
    counts_df = with_arrow_columns(
        docs, lambda texts: broadcast_counter.value(texts), schema, "text"
    )
    return counts_df.withColumn("over_limit", F.col("n_tokens") > limit)
