"""Detection and removal of benchmark text in training documents.

The benchmark's word windows (n-grams) are broadcast as a hash set. Each task hashes the windows of
its documents, looks them up, and verifies every hit word by word, so hash collisions cannot cause
false positives. Words are runs of letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.functions.names import make_unique_names
from panelcast.llm.arrays import (
    expand_ranges,
    to_list_array,
    merge_ranges,
    find_run_offsets,
)
from panelcast.llm.census import text_digest
from panelcast.llm.documents import (
    SPANS_TYPE,
    remove_byte_spans,
    transform_preserving_schema,
)
from panelcast.llm.scratch import Scratch, persist_result
from panelcast.llm.tasks import Columns, with_arrow_columns
from panelcast.llm.words import (
    NON_ALPHANUMERIC,
    ODD_MULTIPLIER,
    TokenizedWords,
    rolling_hashes,
)
from panelcast.operators.joins import join_lookup

_HIT_SCHEMA = (
    f"n_words BIGINT, n_hit BIGINT, hit_spans {SPANS_TYPE}, item_ids ARRAY<BIGINT>"
)
_HIT_ARRAY_TYPES = {"hit_spans": SPANS_TYPE, "item_ids": "ARRAY<BIGINT>"}


@dataclass(frozen=True)
class DecontaminationConfig:
    """Window size and broadcast size limit for benchmark matching.

    A window is ``window_words`` consecutive words of an item; a shorter item is a single window. A
    benchmark with more than ``broadcast_bytes`` of text is hash-partitioned into chunks of about that
    size, and the documents are scanned once per chunk. A chunk's index is about ten times the size
    of its text.
    """

    window_words: int = 10
    broadcast_bytes: int = 16 * 1024**2

    def __post_init__(self):
        if self.window_words < 1 or self.broadcast_bytes < 1:
            raise InvalidSettingError(
                "window_words and broadcast_bytes must be at least 1"
            )


def _windows_equal(
    left: pa.Array,
    left_starts: np.ndarray,
    right: pa.Array,
    right_starts: np.ndarray,
    size: int,
):
    """Return whether the ``size``-word windows at each pair of start positions are equal."""
    all_equal = np.ones(len(left_starts), bool)
    for offset in range(size):
        words_equal = pc.equal(
            left.take(left_starts + offset), right.take(right_starts + offset)
        )
        all_equal &= words_equal.to_numpy(zero_copy_only=False)
    return all_equal


@dataclass(frozen=True)
class _WindowIndex:
    """Distinct benchmark windows of one size, each with its hash, example position and item IDs."""

    size: int
    multiplier: int
    hashes: pd.Index
    words: pa.Array
    examples: np.ndarray
    item_ids: pa.ListArray

    @classmethod
    def of(
        cls, words: TokenizedWords, item_ids: pa.Array, items: np.ndarray, size: int
    ) -> Self:
        """Index the selected items, retrying hash multipliers until no distinct windows collide."""
        starts = expand_ranges(words.bounds[items], words.counts[items] - size + 1)
        for multiplier in count(ODD_MULTIPLIER, 2):
            hashes = rolling_hashes(words.hashes, size, multiplier)[starts]
            order = np.argsort(hashes)
            run_offsets = find_run_offsets(hashes[order])
            example_starts = starts[order[run_offsets[:-1]]]
            expected_starts = np.repeat(example_starts, np.diff(run_offsets))
            if _windows_equal(
                words.values, starts[order], words.values, expected_starts, size
            ).all():
                window_item_ids = to_list_array(
                    item_ids.take(words.texts_of(starts[order])), run_offsets
                )
                distinct_hashes = pd.Index(hashes[order[run_offsets[:-1]]])
                return cls(
                    size,
                    multiplier,
                    distinct_hashes,
                    words.values,
                    example_starts,
                    window_item_ids,
                )

    def find(self, words: TokenizedWords) -> tuple[np.ndarray, np.ndarray]:
        """Return the starting word position and window ID of each verified match."""
        window_ids = self.hashes.get_indexer(
            rolling_hashes(words.hashes, self.size, self.multiplier)
        )
        starts = np.flatnonzero(window_ids >= 0)
        starts = starts[
            words.texts_of(starts) == words.texts_of(starts + self.size - 1)
        ]
        example_starts = self.examples[window_ids[starts]]
        starts = starts[
            _windows_equal(words.values, starts, self.words, example_starts, self.size)
        ]
        return starts, window_ids[starts]


def _build_index(items: pa.Table, window_words: int) -> list[_WindowIndex]:
    words = TokenizedWords.split(items["text"], NON_ALPHANUMERIC)
    sizes = np.minimum(words.counts, window_words)
    item_ids = items["item_id"].combine_chunks()
    return [
        _WindowIndex.of(words, item_ids, np.flatnonzero(sizes == size), size)
        for size in np.unique(sizes[sizes > 0]).tolist()
    ]


def _parts(benchmark: DataFrame, config: DecontaminationConfig) -> list[DataFrame]:
    items = benchmark.select("item_id", "text").where(F.col("text") != "").distinct()
    n_bytes = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_chunks = n_bytes // config.broadcast_bytes + 1
    chunk_id = F.pmod(F.xxhash64("item_id", "text"), F.lit(n_chunks))
    return [items.where(chunk_id == i) for i in range(n_chunks)]


def _broadcast_index(chunk: DataFrame, config: DecontaminationConfig) -> Broadcast:
    return chunk.sparkSession.sparkContext.broadcast(
        _build_index(chunk.toArrow(), config.window_words)
    )


def _spans_to_word_ranges(
    words: TokenizedWords, spans: pa.ListArray
) -> tuple[np.ndarray, np.ndarray]:
    text_offsets = np.repeat(words.byte_bounds[:-1], spans.value_lengths().to_numpy())
    starts, ends = (
        field.to_numpy() + text_offsets for field in spans.flatten().flatten()
    )
    return np.searchsorted(words.starts, starts), np.searchsorted(
        words.ends, ends, "right"
    )


def _match_windows(
    index: Broadcast, texts: pa.Array, spans: pa.ListArray, items: pa.ListArray
) -> Columns:
    """Merge the hits of one benchmark chunk with the ``spans`` and ``items`` of earlier chunks."""
    words = TokenizedWords.split(texts, NON_ALPHANUMERIC)
    ranges = [_spans_to_word_ranges(words, spans)]
    matched_items = [set(item_ids) for item_ids in items.to_pylist()]
    for window_index in index.value:
        starts, window_ids = window_index.find(words)
        ranges.append((starts, starts + window_index.size))
        for text_index, window_id in set(
            zip(words.texts_of(starts).tolist(), window_ids.tolist())
        ):
            matched_items[text_index].update(window_index.item_ids[window_id].as_py())

    starts, ends = merge_ranges(*map(np.concatenate, zip(*ranges)), touching=False)
    text_indices = words.texts_of(starts)
    text_offsets = words.byte_bounds[text_indices]
    byte_ranges = [
        words.starts[starts] - text_offsets,
        words.ends[ends - 1] - text_offsets,
    ]
    hit_spans = pa.StructArray.from_arrays(byte_ranges, ["start", "end"])
    return {
        "n_words": words.counts,
        "n_hit": np.bincount(text_indices, ends - starts, len(texts)).astype(np.int64),
        "hit_spans": to_list_array(hit_spans, np.searchsorted(starts, words.bounds)),
        "item_ids": [sorted(item_ids - {None}) for item_ids in matched_items],
    }


def _merge_index_hits(df: DataFrame, index: Broadcast) -> DataFrame:
    """Merge the hits of one chunk into each row's existing hit arrays, treating null as empty."""
    hit_arrays = {
        name: F.coalesce(name, F.array().cast(dtype))
        for name, dtype in _HIT_ARRAY_TYPES.items()
    }
    return with_arrow_columns(
        df.withColumns(hit_arrays),
        partial(_match_windows, index),
        _HIT_SCHEMA,
        "text",
        *hit_arrays,
    )


def _with_benchmark_hits(
    docs: DataFrame, chunks: list[DataFrame], config: DecontaminationConfig
) -> DataFrame:
    """Add the hit arrays for ``chunks``. Only the hits are materialized, keyed by text digest."""
    with_null_hits = docs.withColumns(dict.fromkeys(_HIT_ARRAY_TYPES, F.lit(None)))
    if not chunks:
        return with_null_hits
    (join_key,), chunk_hits = make_unique_names(["digest"], docs.columns), []
    with Scratch(docs.sparkSession) as scratch:
        for index in (_broadcast_index(chunk, config) for chunk in chunks):
            hits = _merge_index_hits(with_null_hits, index).where("n_hit > 0")
            chunk_hits.append(
                scratch.store(
                    hits.select(text_digest().alias(join_key), *_HIT_ARRAY_TYPES)
                )
            )
            index.destroy()
        aggregations = (
            F.flatten(F.collect_set(name)).alias(name) for name in _HIT_ARRAY_TYPES
        )
        hits = persist_result(
            reduce(DataFrame.union, chunk_hits).groupBy(join_key).agg(*aggregations)
        )
    return join_lookup(
        docs.drop(*_HIT_ARRAY_TYPES).withColumn(join_key, text_digest()),
        hits,
        [join_key],
    ).drop(join_key)


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Annotate documents with their matches against windows of the ``benchmark`` (item_id, text).

    Adds ``n_words``; ``n_hit``, the number of words inside any match; ``hit_spans``, their UTF-8 byte
    ranges; ``item_ids``, the distinct matched items in ascending order; and ``contaminated``. If the
    benchmark fits in one chunk, the documents are not shuffled.

    Null or empty texts have no words, and very long texts are not truncated. Duplicate documents are
    each annotated, whereas duplicate items count once. An item with no words matches nothing; one
    with a null ID matches but is omitted from ``item_ids``. An empty benchmark flags no documents,
    and empty input gives an empty result. Other columns are preserved unless an output column has
    the same name.
    """
    *earlier_chunks, last_chunk = _parts(benchmark, config)
    annotated = _merge_index_hits(
        _with_benchmark_hits(docs, earlier_chunks, config),
        _broadcast_index(last_chunk, config),
    )
    return annotated.withColumn("contaminated", F.col("n_hit") > 0)


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Drop the rows flagged by :func:`find_contamination`, leaving the others unchanged."""
    return transform_preserving_schema(
        docs,
        lambda df: find_contamination(df, benchmark, config).where("NOT contaminated"),
    )


def remove_contaminated_spans(
    docs: DataFrame,
    benchmark: DataFrame,
    config: DecontaminationConfig = DecontaminationConfig(),
) -> DataFrame:
    """Remove the spans found by :func:`find_contamination` from each text, keeping all rows."""
    cleaned_text = remove_byte_spans(F.col("text"), F.col("hit_spans")).cast("string")
    return transform_preserving_schema(
        docs,
        lambda df: find_contamination(df, benchmark, config).withColumn(
            "text", cleaned_text
        ),
    )
