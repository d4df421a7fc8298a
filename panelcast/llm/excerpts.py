"""Partition the repeated-substring search into shards that each fit in one suffix array.

1. Each window of the minimum length has an anchor (minimizer): the smallest hash among its
   substrings of a fixed, shorter length. Identical windows have identical anchors, so a window with
   a unique anchor is not repeated.
2. Texts are split into sections. Among the sections that contain an anchor, one is chosen as its
   owner. Consecutive windows with the same owner form an excerpt. The owner depends only on a
   window's content, so all occurrences of a window fall in the excerpts of a single owner.
3. Excerpts are partitioned into shards by owner. A skewed owner that exceeds the shard size can be
   refined: each anchor, of the same or a greater length, becomes its own owner. Identical windows
   remain co-located.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.llm import arrays
from panelcast.llm.census import FingerprintCounts, map_with_fingerprint_counts
from panelcast.llm.scratch import Scratch
from panelcast.llm.suffix_array import RepeatTree
from panelcast.llm.tasks import Columns, map_slices
from panelcast.llm.words import ODD_MULTIPLIER

ANCHOR_BYTES = 32
# Refined excerpts overlap heavily, so they are built from smaller input slices than usual.
REFINE_SLICE_BYTES = 128 * 1024

EXCERPT_SCHEMA = (
    "owner BIGINT, text_no BIGINT, doc_id BIGINT, start BIGINT, content BINARY"
)


@dataclass(frozen=True)
class RepeatSearch:
    """Minimum repeat length and partition sizes for the repeated-substring search.

    ``excerpt_bytes`` is the section size and the approximate upper bound on excerpt length.
    ``shard_bytes`` is the average shard size; an owner that exceeds it is considered skewed. A task
    needs about 200 bytes of memory per shard byte. Neither size affects the results.
    """

    min_bytes: int = 50
    excerpt_bytes: int = 32 * 1024
    shard_bytes: int = 384 * 1024

    def __post_init__(self):
        if min(self.min_bytes, self.excerpt_bytes, self.shard_bytes) < 1:
            raise InvalidSettingError("all sizes of a repeat search must be at least 1")

    def anchor_bytes(self, level: int) -> int:
        """Return the anchor length, which grows from refinement ``level`` 0 up to a full window."""
        base_bytes = min(ANCHOR_BYTES, max(2 * self.min_bytes // 3, 1))
        return self.min_bytes - (self.min_bytes - base_bytes) // 3**level


def _compute_minimizers(
    data: np.ndarray, search: RepeatSearch, level: int
) -> np.ndarray:
    """Return the minimum substring hash for the window starting at each byte."""
    window_size = search.min_bytes
    anchor_size = search.anchor_bytes(level)
    multiplier = np.uint64(ODD_MULTIPLIER + 2 * level)
    words = arrays.unaligned_uint64_view(np.pad(data, (0, window_size))) << np.uint64(
        8 * max(8 - anchor_size, 0)
    )
    for _ in range(2):
        words ^= words >> 32
        words *= multiplier
    n_hashes = len(data) + window_size - anchor_size
    hashes = words[:n_hashes].copy()
    for offset in range(8, anchor_size, 8):
        hashes *= multiplier
        hashes += words[min(offset, anchor_size - 8) :][:n_hashes]
    covered = 1
    while step := min(covered, window_size - anchor_size + 1 - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes


class _AnchorRuns(NamedTuple):
    """Runs of consecutive windows in a section that share an anchor. ``ends`` is exclusive."""

    rows: np.ndarray
    sections: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    anchors: np.ndarray


def _find_anchor_runs(
    search: RepeatSearch, texts: pa.Array, level: int = 0
) -> _AnchorRuns:
    """Group windows into runs by anchor. With full-window anchors, each window is its own run."""
    data, offsets = arrays.flat_values(texts)
    anchors = _compute_minimizers(data, search, level)
    window_ends = np.maximum(offsets[1:] - search.min_bytes + 1, offsets[:-1])
    is_boundary = np.full(len(data) + 1, search.anchor_bytes(level) == search.min_bytes)
    is_boundary[1:-1] |= anchors[1:] != anchors[:-1]
    is_boundary[offsets] = is_boundary[window_ends] = True
    for row in np.flatnonzero(np.diff(offsets) > search.excerpt_bytes):
        is_boundary[offsets[row] : offsets[row + 1] : search.excerpt_bytes] = True
    boundaries = np.flatnonzero(is_boundary)
    rows = np.searchsorted(offsets, boundaries[:-1], "right") - 1
    in_bounds = boundaries[:-1] < window_ends[rows]
    rows = rows[in_bounds]
    starts = boundaries[:-1][in_bounds]
    ends = boundaries[1:][in_bounds]
    # Minimizers are biased toward small values; multiplying restores a uniform distribution.
    mixed_anchors = anchors[starts] * np.uint64(ODD_MULTIPLIER)
    starts = starts - offsets[rows]
    ends = ends - offsets[rows]
    return _AnchorRuns(
        rows, starts // search.excerpt_bytes, starts, ends, mixed_anchors
    )


def _extract_byte_ranges(
    texts: pa.Array, rows: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    data, offsets = arrays.flat_values(texts)
    content = data[arrays.expand_ranges(offsets[rows] + starts, ends - starts)]
    return arrays.to_binary_array(content, arrays.sizes_to_offsets(ends - starts))


def _fingerprint_anchors(
    search: RepeatSearch, texts: pa.Array
) -> tuple[np.ndarray, np.ndarray]:
    """Return each section's distinct anchors, tagged with a hash of the section's anchor set."""
    runs = _find_anchor_runs(search, texts)
    section_offsets = arrays.find_run_offsets(runs.rows, runs.sections)
    anchors, section_offsets = arrays.distinct_per_row(runs.anchors, section_offsets)
    tags = np.add.reduceat(anchors, section_offsets[:-1]) >> 32
    return anchors, np.repeat(tags.astype(np.uint32), np.diff(section_offsets))


def _extract_excerpts(
    search: RepeatSearch, texts: pa.Table, census: FingerprintCounts
) -> Iterator[Columns]:
    runs = _find_anchor_runs(search, texts["text"])
    counts, owners = census.look_up(runs.anchors)
    excerpt_offsets = arrays.find_run_offsets(
        runs.rows, runs.sections, counts > 1, owners
    )
    is_shared = counts[excerpt_offsets[:-1]] > 1
    first_runs = excerpt_offsets[:-1][is_shared]
    last_runs = excerpt_offsets[1:][is_shared] - 1
    rows = runs.rows[first_runs]
    starts = runs.starts[first_runs]
    yield {
        "owner": owners[first_runs],
        **{name: texts[name].take(rows) for name in ("text_no", "doc_id")},
        "start": starts,
        "content": _extract_byte_ranges(
            texts["text"], rows, starts, runs.ends[last_runs] + search.min_bytes - 1
        ),
    }


def find_shared_excerpts(
    texts: DataFrame, search: RepeatSearch, scratch: Scratch
) -> DataFrame:
    """Return excerpts covering every window shared by two or more of the stored, distinct texts."""
    fingerprint_fn = partial(_fingerprint_anchors, search)
    extract_fn = partial(_extract_excerpts, search)
    return scratch.store(
        map_with_fingerprint_counts(
            texts, fingerprint_fn, extract_fn, EXCERPT_SCHEMA, scratch
        )
    )


def refine_excerpts(
    excerpts_df: DataFrame, search: RepeatSearch, level: int
) -> DataFrame:
    """Regroup the same windows into shorter excerpts, keyed by anchor at refinement ``level``."""

    def split_excerpts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            rows, _, starts, ends, anchors = _find_anchor_runs(
                search, batch["content"], level
            )
            yield {
                "owner": anchors.view(np.int64),
                **{name: batch[name].take(rows) for name in ("text_no", "doc_id")},
                "start": batch["start"].to_numpy()[rows] + starts,
                "content": _extract_byte_ranges(
                    batch["content"], rows, starts, ends + search.min_bytes - 1
                ),
            }

    input_df = excerpts_df.select("text_no", "doc_id", "start", "content")
    return map_slices(
        input_df, split_excerpts, EXCERPT_SCHEMA, "content", REFINE_SLICE_BYTES
    )


def count_shards(excerpts_df: DataFrame, search: RepeatSearch) -> int:
    """Return the number of shards needed for the excerpts."""
    return (
        excerpts_df.agg(F.sum(F.length("content"))).first()[0] or 0
    ) // search.shard_bytes + 1


def find_skewed_owners(excerpts_df: DataFrame, search: RepeatSearch) -> DataFrame:
    """Return owners needing ``n_parts`` > 1 shards, with ``first`` excerpt and ``last_doc_id``."""
    owner_stats_df = excerpts_df.groupBy("owner").agg(
        F.ceil(F.sum(F.length("content")) / search.shard_bytes).alias("n_parts"),
        F.min(F.struct("doc_id", "text_no", "start")).alias("first"),
        F.max("doc_id").alias("last_doc_id"),
    )
    return owner_stats_df.filter("n_parts > 1")


class Shard:
    """Concatenated excerpts, each terminated by a unique sentinel, and their repeat tree."""

    def __init__(self, excerpts: pa.Table, min_bytes: int):
        data, offsets = arrays.flat_values(excerpts["content"])
        self.excerpts = excerpts
        self.bounds = offsets + np.arange(len(offsets))
        self.symbols = np.insert(
            data.astype(np.int32), offsets[1:], 256 + np.arange(len(excerpts))
        )
        self.tree = RepeatTree.of(self.symbols, min_bytes)

    def origins(self, positions: np.ndarray, *column_names: str) -> Columns:
        """Map shard positions to their source-text ``start`` and the given excerpt columns."""
        rows = np.searchsorted(self.bounds, positions, "right") - 1
        columns = {
            name: self.excerpts[name].to_numpy()[rows]
            for name in ("start", *column_names)
        }
        return columns | {"start": columns["start"] + positions - self.bounds[rows]}
