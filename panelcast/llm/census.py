"""Corpus-wide fingerprint counts, used to find the fingerprints that texts share.

A corpus has about as many fingerprints as words, too many to shuffle one row each. Instead, texts
are partitioned into blocks, and fingerprints are partitioned by value into fragments. Each block
sends each fragment one packed row of its distinct fingerprints, and the fragment returns the shared
ones. This limits skew: a fingerprint found in every document is still sent only once per block.

Within a fragment, fingerprints are truncated to 32 bits. Occasional collisions can therefore
overestimate a count but never underestimate it. Callers use the counts only to prefilter an exact
search.
"""

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import groupby, pairwise
from typing import Self

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    to_binary_array,
    flat_values,
    find_run_offsets,
    iter_slices,
)
from panelcast.llm.scratch import Scratch
from panelcast.llm.tasks import Columns, map_cogroups, map_groups, map_slices

# Target text size per block. A fragment holds about as many fingerprints as a block.
BLOCK_BYTES = 8 * 1024**2

_TALLY_SCHEMA = (
    "block BIGINT, fragment BIGINT, keys BINARY, counts BINARY, owners BINARY"
)
_LARGEST = np.iinfo(np.uint32).max

# Maps texts to two parallel arrays: each owner's distinct 64-bit fingerprints, concatenated, and
# the 32-bit owner tag of each fingerprint. An owner is a text or a part of one.
Fingerprinter = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]


def text_digest() -> Column:
    """Return the SHA-256 digest used to identify duplicate texts. Null is treated as empty."""
    return F.unhex(F.sha2(F.coalesce("text", F.lit("")), 256))


def deduplicate_texts(docs: DataFrame, *extra_columns: str) -> DataFrame:
    """Keep the row with the smallest ``doc_id`` per text, adding ``digest`` and ``text_no``.

    Duplicates are combined map-side before the shuffle. The caller must materialize the result to
    make ``text_no`` stable.
    """
    row = F.struct("doc_id", "text", *extra_columns)
    first_row = F.min_by(row, F.struct(F.isnull("doc_id"), "doc_id")).alias("first")
    return (
        docs.groupBy(text_digest().alias("digest"))
        .agg(first_row)
        .select("digest", F.monotonically_increasing_id().alias("text_no"), "first.*")
        .withColumn("n_bytes", F.octet_length("text"))
    )


def _slots(fingerprints: np.ndarray, n_fragments: int) -> np.ndarray:
    """Pack each fingerprint's fragment ID into the upper 32 bits and its key into the lower 32."""
    upper_mask = ~np.uint64(_LARGEST)
    return (
        (fingerprints >> 32) * np.uint64(n_fragments)
    ) & upper_mask | fingerprints & ~upper_mask


def _split_batches_by_block(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in pairwise(find_run_offsets(batch["block"].to_numpy())):
            yield batch[start:end]


def _emit_fingerprint_counts(
    fingerprinter: Fingerprinter, n_fragments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for block_id, block_batches in groupby(
        _split_batches_by_block(batches), lambda batch: batch["block"][0].as_py()
    ):
        slots, tags = [], []
        for batch in block_batches:
            fingerprints, owner_tags = fingerprinter(batch["text"])
            slots.append(_slots(fingerprints, n_fragments))
            tags.append(owner_tags)
        slots = np.concatenate(slots)
        tags = np.concatenate(tags)
        order = np.argsort(slots)
        slot_offsets = find_run_offsets(slots[order])
        slots = slots[order[slot_offsets[:-1]]]
        row_offsets = find_run_offsets(slots >> 32)
        yield {
            "block": np.full(len(row_offsets) - 1, block_id),
            "fragment": slots[row_offsets[:-1]] >> 32,
            "keys": to_binary_array(slots.astype(np.uint32), row_offsets),
            "counts": to_binary_array(
                np.diff(slot_offsets).astype(np.uint32), row_offsets
            ),
            "owners": to_binary_array(
                np.minimum.reduceat(tags[order], slot_offsets[:-1]), row_offsets
            ),
        }


def _aggregate_fingerprint_counts(tallies: pa.Table) -> Iterator[Columns]:
    keys, key_offsets = flat_values(tallies["keys"], np.uint32)
    codes, distinct_keys = pd.factorize(keys)
    totals = np.bincount(codes, flat_values(tallies["counts"], np.uint32)[0])
    shared_indices = np.flatnonzero((totals > 1)[codes])
    codes = codes[shared_indices]
    owners = np.full(len(distinct_keys), _LARGEST, np.uint32)
    np.minimum.at(
        owners, codes, flat_values(tallies["owners"], np.uint32)[0][shared_indices]
    )
    source_rows = np.searchsorted(key_offsets, shared_indices, "right") - 1
    row_offsets = find_run_offsets(source_rows)
    yield {
        **{
            name: tallies[name].take(source_rows[row_offsets[:-1]])
            for name in ("block", "fragment")
        },
        "keys": to_binary_array(keys[shared_indices], row_offsets),
        "counts": to_binary_array(
            np.minimum(totals[codes], _LARGEST).astype(np.uint32), row_offsets
        ),
        "owners": to_binary_array(owners[codes], row_offsets),
    }


@dataclass(frozen=True)
class FingerprintCounts:
    """One block's lookup table of counts. The last count and owner are defaults for unshared keys."""

    n_fragments: int
    slots: pd.Index
    counts: np.ndarray
    owners: np.ndarray

    @classmethod
    def of(cls, shared_counts: pa.Table, n_fragments: int) -> Self:
        """Deduplicate and index the counts. A block read by two tasks can receive a key twice."""
        keys, key_offsets = flat_values(shared_counts["keys"], np.uint32)
        fragments = np.repeat(
            shared_counts["fragment"].to_numpy().astype(np.uint64), np.diff(key_offsets)
        )
        slots, first_indices = np.unique(fragments << 32 | keys, return_index=True)
        counts = np.append(
            flat_values(shared_counts["counts"], np.uint32)[0][first_indices], 1
        )
        owners = np.append(
            flat_values(shared_counts["owners"], np.uint32)[0][first_indices], 0
        )
        return cls(n_fragments, pd.Index(slots), counts, owners)

    def look_up(self, fingerprints: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the number of owners and the smallest owner tag for each fingerprint."""
        indices = self.slots.get_indexer(_slots(fingerprints, self.n_fragments))
        return self.counts[indices], self.owners[indices]


def map_with_fingerprint_counts(
    texts: DataFrame,
    fingerprinter: Fingerprinter,
    func: Callable[[pa.Table, FingerprintCounts], Iterable[Columns]],
    schema: str,
    scratch: Scratch,
) -> DataFrame:
    """Count fingerprints across ``texts``, then apply ``func`` to the texts and their counts.

    ``texts`` must be the materialized output of :func:`deduplicate_texts`. ``func`` receives slices
    of (text_no, doc_id, text).
    """
    n_texts, n_bytes = texts.agg(
        F.count("*"), F.coalesce(F.sum("n_bytes"), F.lit(0))
    ).first()
    n_blocks = n_bytes // BLOCK_BYTES + 1
    n_fragments = max(
        n_blocks, int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    )
    block_id = F.expr(f"text_no div {n_texts // n_blocks + 1}").alias("block")

    emit_counts = partial(_emit_fingerprint_counts, fingerprinter, n_fragments)
    partial_counts = map_slices(
        texts.select(block_id, "text"), emit_counts, _TALLY_SCHEMA, "text"
    )
    shared_counts = scratch.store(
        map_groups(
            partial_counts, "fragment", _aggregate_fingerprint_counts, _TALLY_SCHEMA
        )
    )

    def process_block(rows: pa.Table, block_counts: pa.Table) -> Iterator[Columns]:
        counts = FingerprintCounts.of(block_counts, n_fragments)
        for row_slice in iter_slices(rows["text"]):
            yield from func(rows[row_slice], counts)

    blocks = texts.select(block_id, "text_no", "doc_id", "text")
    return map_cogroups(blocks, shared_counts, "block", process_block, schema)
