"""Exact substring deduplication: use suffix arrays to remove bytes seen in an earlier document.

The shared parts of the texts are partitioned into shards, as described in :mod:`excerpts`. In each
shard, a stack-based scan of an enhanced suffix array finds the maximal repeats and their occurrences.

A skewed owner, such as that of a very common passage, is split across several shards, and its first
excerpt is replicated to all of them. Content with no match in an earlier document within such a
shard remains unresolved and goes through another suffix array pass. Owners that are still skewed
at that point are refined first.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm import arrays
from panelcast.llm.census import deduplicate_texts, text_digest
from panelcast.llm.documents import SPANS_TYPE, remove_byte_spans
from panelcast.llm.excerpts import (
    EXCERPT_SCHEMA,
    RepeatSearch,
    Shard,
    count_shards,
    find_skewed_owners,
    refine_excerpts,
    find_shared_excerpts,
)
from panelcast.llm.scratch import Scratch, persist_result
from panelcast.llm.tasks import Columns, map_groups
from panelcast.operators.joins import join_lookup

# Each row is either a duplicate span (length is set) or an unresolved excerpt (content is set).
_MATCH_SCHEMA = f"{EXCERPT_SCHEMA}, length BIGINT"


def _with_skew_columns(excerpts: DataFrame, config: RepeatSearch) -> DataFrame:
    """Add the :func:`find_skewed_owners` columns, dropping skewed owners confined to one document."""
    excerpts_with_skew = join_lookup(
        excerpts, find_skewed_owners(excerpts, config), ["owner"]
    )
    return excerpts_with_skew.filter("n_parts IS NULL OR first.doc_id < last_doc_id")


def _assign_shards(excerpts: DataFrame, config: RepeatSearch) -> DataFrame:
    """Assign each excerpt a ``shard``, setting ``stays_open`` if other shards may hold duplicates."""
    excerpt_key = F.struct("doc_id", "text_no", "start")
    salt = F.coalesce(F.pmod(F.xxhash64(excerpt_key), "n_parts"), F.lit(0))
    all_salts = F.sequence(F.lit(0), F.col("n_parts") - 1)
    target_salts = F.when(excerpt_key == F.col("first"), all_salts).otherwise(
        F.array(salt)
    )
    shard = F.pmod(
        F.hash("owner") + F.col("part"), F.lit(count_shards(excerpts, config))
    )
    needs_recheck = F.isnotnull("n_parts") & (F.col("part") == salt)
    return (
        _with_skew_columns(excerpts, config)
        .withColumn("part", F.explode(target_salts))
        .select(
            *excerpts.columns, shard.alias("shard"), needs_recheck.alias("stays_open")
        )
    )


def _search_shard(min_bytes: int, excerpts: pa.Table) -> Iterator[Columns]:
    """Yield spans covered by maximal repeats outside their first document, then unresolved excerpts."""
    shard = Shard(excerpts, min_bytes)
    origin_cols = ("owner", "text_no", "doc_id")
    positions = shard.tree.positions
    match_lengths = shard.tree.shared_with_smaller(
        shard.origins(positions, "doc_id")["doc_id"]
    )
    positions = positions[match_lengths > 0]
    match_lengths = match_lengths[match_lengths > 0]
    starts, ends = arrays.merge_ranges(positions, positions + match_lengths)
    yield {
        **shard.origins(starts, *origin_cols),
        "length": ends - starts,
        "content": pa.nulls(len(ends)),
    }

    match_ends = np.zeros(len(shard.symbols), np.int64)
    match_ends[positions] = positions + match_lengths
    recheck_rows = np.flatnonzero(excerpts["stays_open"].to_numpy())
    window_starts = arrays.expand_ranges(
        shard.bounds[recheck_rows], np.diff(shard.bounds)[recheck_rows] - min_bytes
    )
    window_starts = window_starts[
        np.maximum.accumulate(match_ends)[window_starts] < window_starts + min_bytes
    ]
    starts, ends = arrays.merge_ranges(window_starts, window_starts + 1)
    sizes = ends - starts + min_bytes - 1
    data = shard.symbols[arrays.expand_ranges(starts, sizes)].astype(np.uint8)
    content = arrays.to_binary_array(data, arrays.sizes_to_offsets(sizes))
    yield {
        **shard.origins(starts, *origin_cols),
        "length": pa.nulls(len(ends)),
        "content": content,
    }


def _find_duplicate_spans(
    texts: DataFrame, config: RepeatSearch, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield, for each pass, the (text_no, start, length) of substrings seen in an earlier document."""
    find_matches = partial(_search_shard, config.min_bytes)
    excerpts = find_shared_excerpts(texts, config, scratch)
    for depth in count(1):
        matches = map_groups(
            _assign_shards(excerpts, config), "shard", find_matches, _MATCH_SCHEMA
        )
        matches = scratch.store(matches)
        yield matches.filter(F.isnotnull("length")).select("text_no", "start", "length")
        unresolved_excerpts = matches.filter(F.isnotnull("content")).drop("length")
        if unresolved_excerpts.isEmpty():
            return
        excerpts_with_skew = _with_skew_columns(unresolved_excerpts, config)
        unskewed_excerpts = excerpts_with_skew.filter(F.isnull("n_parts")).select(
            *unresolved_excerpts.columns
        )
        skewed_excerpts = excerpts_with_skew.filter(F.isnotnull("n_parts"))
        excerpts = scratch.store(
            unskewed_excerpts.union(refine_excerpts(skewed_excerpts, config, depth))
        )


def _merge_overlapping_spans(starts: Column, ends: Column) -> Column:
    """Merge overlapping or adjacent spans, given independently sorted start and end offsets."""
    merged_starts = F.filter(
        starts, lambda start, i: F.coalesce(start > F.get(ends, i - 1), F.lit(True))
    )
    merged_ends = F.filter(
        ends, lambda end, i: F.coalesce(end < F.get(starts, i + 1), F.lit(True))
    )
    return F.arrays_zip(merged_starts, merged_ends).cast(SPANS_TYPE)


def remove_repeats(docs: DataFrame, config: RepeatSearch = RepeatSearch()) -> DataFrame:
    """Remove every ``min_bytes`` substring that also occurs in a document with a smaller ``doc_id``.

    For each row, returns ``doc_id``, ``n_bytes``, ``removed_spans`` (in UTF-8 bytes), ``kept_bytes``
    and its decoded form ``kept_text``, with U+FFFD where a multi-byte character was split.
    Substrings are matched against the original input and never cross document boundaries.

    Null text is treated as empty, and long texts are not truncated. Rows with the same ID, such as
    duplicate rows, are not deduplicated against each other. Rows with a null ID are excluded from
    matching and lose no bytes. Other columns are ignored, and empty input gives an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.store(deduplicate_texts(docs.filter(F.isnotnull("doc_id"))))
        duplicate_spans = reduce(
            DataFrame.union, _find_duplicate_spans(texts, config, scratch)
        )
        span_bounds = duplicate_spans.groupBy("text_no").agg(
            F.sort_array(F.collect_list("start")).alias("starts"),
            F.sort_array(F.collect_list(F.col("start") + F.col("length"))).alias(
                "ends"
            ),
        )
        spans = F.coalesce(
            _merge_overlapping_spans(F.col("starts"), F.col("ends")),
            F.array().cast(SPANS_TYPE),
        )
        first_docs = texts.join(span_bounds, "text_no", "left")
        first_docs = persist_result(
            first_docs.select("digest", "doc_id", spans.alias("spans"))
        )

    # Any row that is not the first with its text is an exact duplicate, so its whole text matches.
    text = F.coalesce("text", F.lit(""))
    n_bytes = F.octet_length(text).cast("bigint")
    is_removable = F.isnotnull("doc_id") & (n_bytes >= config.min_bytes)
    full_text_spans = F.array_compact(
        F.array(F.when(is_removable, F.struct(F.lit(0), n_bytes)))
    ).cast(SPANS_TYPE)
    hashed_docs = docs.select(
        "doc_id", text.alias("text"), text_digest().alias("digest")
    )
    return (
        hashed_docs.join(first_docs, ["digest", "doc_id"], "left")
        .withColumns(
            {"n_bytes": n_bytes, "removed_spans": F.coalesce("spans", full_text_spans)}
        )
        .withColumn(
            "kept_bytes", remove_byte_spans(F.col("text"), F.col("removed_spans"))
        )
        .withColumn("kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string")))
        .select("doc_id", "n_bytes", "removed_spans", "kept_bytes", "kept_text")
    )
