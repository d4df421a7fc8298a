"""Pack documents into full training windows that each match the target source mixture.

Each source is a token queue, and nested deficit round-robin assigns its tokens to windows. Queues
are range-partitioned and sorted, so a large source is spread across many tasks. A lookup table with
one row per source and range gives each task its documents' queue positions and the queue's
placement in the schedule. The table stays distributed, so it supports any number of sources.
"""

import math
from collections.abc import Iterator, Mapping
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    expand_ranges,
    flat_values,
    to_list_array,
    find_run_offsets,
)
from panelcast.llm.mixture import WeightedRoundRobin, QueuePlacements
from panelcast.llm.scratch import Scratch, persist_result
from panelcast.llm.tasks import Columns, map_groups, map_slices, n_parts
from panelcast.llm.tokenizing import ENCODING_BYTES, RANGE_BYTES, SerializableTokenizer
from panelcast.operators.joins import SizedLookup, join_lookup
from panelcast.operators.ordering import range_partition, with_row_index
from panelcast.sources.tables import create_small_table

_QUEUED_SCHEMA = "doc_id BIGINT, source STRING, range_no INT, range_offset BIGINT, doc_tokens BIGINT, ids BINARY"
PIECE_SCHEMA = (
    "doc_id BIGINT, source STRING, start BIGINT, length BIGINT, doc_tokens BIGINT, "
    "sequence_id BIGINT, offset BIGINT, ids BINARY"
)
SEQUENCE_SCHEMA = (
    "sequence_id BIGINT, n_tokens BIGINT, input_ids ARRAY<INT>, doc_ids ARRAY<BIGINT>, "
    "sources ARRAY<STRING>, starts ARRAY<BIGINT>, lengths ARRAY<BIGINT>"
)

# Slice size for splitting token ids. With tiny sources, every token can become a separate piece.
SPLIT_SLICE_BYTES = 256 * 1024
# Approximate number of tokens per bundle of sequences assembled together.
BUNDLE_TOKENS = 256 * 1024


@dataclass(frozen=True)
class MixtureConfig:
    """Window size and target source mixture.

    ``weights`` are target token shares by source. When a source is exhausted, its share is
    redistributed to the others. Unweighted sources are packed last, so no data is dropped. Their
    targets are proportional to their token counts: with no weights at all, this is the only mixture
    that can be sustained through the last window. ``seed`` shuffles the documents within a queue.

    With n unweighted sources, each one's running total stays within ``ceil(log2(n))`` tokens of its
    target. A source with a small share is therefore split into short pieces.
    """

    window: int = 2048
    weights: Mapping[str, float] | None = None
    seed: int = 0

    def __post_init__(self):
        if self.window < 1:
            raise InvalidSettingError("window must be at least 1")
        if not all(0 <= weight < math.inf for weight in (self.weights or {}).values()):
            raise InvalidSettingError("weights must be finite and not negative")


def _encode_range(
    vocabulary: SerializableTokenizer, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    n_encoded = 0
    for batch in batches:
        ids, offsets = vocabulary.encode(batch["text"], end_id)
        yield {
            **{name: batch[name] for name in ("doc_id", "source", "range_no")},
            "range_offset": n_encoded + offsets[:-1],
            "doc_tokens": np.diff(offsets),
            "ids": to_binary_array(ids, offsets),
        }
        n_encoded += len(ids)


def _parts(encoded_df: DataFrame, weighted_sources: list[str]) -> DataFrame:
    """Compute ``n_tokens``, ``leaf`` and the offset-to-position ``shift`` per source and range."""
    records = (
        {"source": source, "leaf": leaf} for leaf, source in enumerate(weighted_sources)
    )
    leaves_df = create_small_table(
        encoded_df.sparkSession, records, "source STRING, leaf BIGINT"
    )
    range_stats_df = encoded_df.groupBy("source", "range_no").agg(
        F.sum("doc_tokens").alias("n_tokens"),
        F.min("range_offset").alias("first_offset"),
    )
    running_total = F.sum("n_tokens").over(
        Window.partitionBy("source").orderBy("range_no")
    )
    shifted_df = range_stats_df.withColumn(
        "shift", running_total - F.col("n_tokens") - F.col("first_offset")
    )
    with_leaf_df = SizedLookup(leaves_df, "source", len(weighted_sources)).attach(
        shifted_df, "leaf"
    )
    return with_leaf_df.fillna(len(weighted_sources), "leaf")


def _with_pool_placements(
    range_stats_df: DataFrame, pool_leaf: int, scratch: Scratch
) -> DataFrame:
    """Add ``rank`` and ``route``, computed from the token total of each node in the pool subtree."""
    token_sum = F.sum("n_tokens").alias("n_tokens")
    sources_df = (
        range_stats_df.filter(F.col("leaf") == pool_leaf)
        .groupBy("source")
        .agg(token_sum)
    )
    n_sources = sources_df.count()
    depth = max(n_sources - 1, 0).bit_length()
    ancestors_df = (
        scratch.store(with_row_index(sources_df, ["source"], "rank", n_sources))
        .withColumn("height", F.explode(F.lit(list(range(depth + 1)))))
        .withColumn("node", F.expr("shiftright(rank, height)"))
    )
    node_totals_df = ancestors_df.groupBy("height", "node").agg(token_sum)
    placements_df = (
        join_lookup(ancestors_df.drop("n_tokens"), node_totals_df, ["height", "node"])
        .groupBy("source", "rank")
        .agg(F.sort_array(F.collect_list("n_tokens"), asc=False).alias("route"))
    )
    route = F.coalesce("route", F.lit([1] * (depth + 1)))
    return (
        join_lookup(range_stats_df, placements_df, ["source"])
        .withColumn("route", route)
        .fillna(0, "rank")
    )


def _split_into_pieces(
    rounds: WeightedRoundRobin, id_type: np.dtype, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        ids, offsets = flat_values(batch["ids"], id_type)
        leaves, ranks, doc_starts = (
            batch[name].to_numpy() for name in ("leaf", "rank", "position")
        )
        routes = batch["route"].flatten().to_numpy().reshape(len(batch), -1)
        segments = rounds.turns(
            QueuePlacements(leaves, ranks, routes),
            doc_starts,
            doc_starts + np.diff(offsets),
        )
        yield {
            **{
                name: batch[name].take(segments.rows)
                for name in ("doc_id", "source", "doc_tokens")
            },
            "start": segments.positions - doc_starts[segments.rows],
            "length": segments.lengths,
            "sequence_id": segments.windows,
            "offset": segments.offsets,
            "ids": to_binary_array(
                ids.astype("<u4"), sizes_to_offsets(segments.lengths)
            ),
        }


def pack_pieces(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    mixture: MixtureConfig = MixtureConfig(),
) -> DataFrame:
    """Tokenize documents, append ``end_id``, and split them into pieces assigned to sequences.

    A piece is ``length`` token ids from ``start`` in its document, placed at ``offset`` in sequence
    ``sequence_id``; ``ids`` stores them as little-endian uint32. Every sequence except the last is
    full. The result is independent of the input partitioning.

    Null or empty text produces only the end id, and very long text spans multiple sequences. A null
    source gets its own queue, and a null id stays null. Duplicate rows are all packed; rows with
    the same id are ordered by a hash of their text. Other columns are ignored, and empty input
    produces no pieces.
    """
    vocabulary = SerializableTokenizer.load(tokenizer_file)
    vocabulary.require_id(end_id)
    sort_keys = [
        "source",
        F.xxhash64(F.lit(mixture.seed), "doc_id", "text", "source"),
        "doc_id",
    ]
    partitioned_df = range_partition(
        docs.select("doc_id", "source", "text"), sort_keys, n_parts(docs, RANGE_BYTES)
    )
    encode = partial(_encode_range, vocabulary, end_id)
    encoded_df = persist_result(
        map_slices(partitioned_df, encode, _QUEUED_SCHEMA, "text", ENCODING_BYTES)
    )

    weights = {
        name: weight
        for name, weight in sorted((mixture.weights or {}).items())
        if weight
    }
    with Scratch(docs.sparkSession) as scratch:
        range_stats_df = scratch.store(_parts(encoded_df, list(weights)))
        placements_df = persist_result(
            _with_pool_placements(range_stats_df, len(weights), scratch)
        )
    tokens_by_leaf = dict(placements_df.groupBy("leaf").sum("n_tokens").collect())
    sizes = [tokens_by_leaf.get(leaf, 0) for leaf in range(len(weights) + 1)]
    scheduler = WeightedRoundRobin(mixture.window, sizes, list(weights.values()))

    positioned_df = join_lookup(
        encoded_df, placements_df, ["source", "range_no"]
    ).select(
        *("doc_id", "source", "doc_tokens", "ids", "leaf", "rank", "route"),
        (F.col("range_offset") + F.col("shift")).alias("position"),
    )
    split = partial(_split_into_pieces, scheduler, vocabulary.id_type)
    return map_slices(positioned_df, split, PIECE_SCHEMA, "ids", SPLIT_SLICE_BYTES)


def _assemble_bundle(window: int, pad_id: int, pieces: pa.Table) -> Iterator[Columns]:
    pieces = pieces.sort_by([("sequence_id", "ascending"), ("offset", "ascending")])
    ids, token_offsets = flat_values(pieces["ids"], "<u4")
    row_offsets = find_run_offsets(pieces["sequence_id"].to_numpy())
    sequence_lengths = np.diff(token_offsets[row_offsets])
    padded_offsets = window * np.arange(len(row_offsets))
    padded_ids = np.full(padded_offsets[-1], pad_id, np.int32)
    padded_ids[expand_ranges(padded_offsets[:-1], sequence_lengths)] = ids
    yield {
        "sequence_id": pieces["sequence_id"].take(row_offsets[:-1]),
        "n_tokens": sequence_lengths,
        "input_ids": to_list_array(padded_ids, padded_offsets),
        **{
            f"{name}s": to_list_array(pieces[name].combine_chunks(), row_offsets)
            for name in ("doc_id", "source", "start", "length")
        },
    }


def assemble_sequences(pieces: DataFrame, window: int, pad_id: int) -> DataFrame:
    """Return one row per sequence, with its ``n_tokens`` ids padded to length ``window``.

    The arrays ``doc_ids``, ``sources``, ``starts`` and ``lengths`` describe the sequence's pieces
    in order, as needed to build an attention mask.
    """
    bundle_id = F.expr(f"sequence_id div {max(BUNDLE_TOKENS // window, 1)}")
    assemble = partial(_assemble_bundle, window, pad_id)
    return map_groups(
        pieces.withColumn("bundle", bundle_id), "bundle", assemble, SEQUENCE_SCHEMA
    )
