"""Exact Jaccard similarity self-join of word n-gram sets using vertical partitioning.

The globally ordered n-grams are partitioned into fragments, which splits every set into segments.
The overlap of a pair of texts is computed independently per fragment, and the partial counts are
summed (Rong et al., ICDE 2017). N-grams are identified by 64-bit hashes.

Only pairs that pass three exact filters are verified. With each set sorted by ascending document
frequency, the prefix filter requires a shared n-gram in both prefixes, and the positional filter
requires enough n-grams to remain after it (Xiao et al., WWW 2008). The bitmap filter requires the
parity bitmaps to differ by no more than the threshold allows (Sandes et al., 2017). Passages shared
by many texts sort last, so they generate no candidates.

Texts made up entirely of common passages, such as templated pages, have no rare n-grams. They are
matched on whole-fragment signatures instead, which is also exact.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import count
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.llm.arrays import sizes_to_offsets, distinct_per_row, expand_ranges
from panelcast.llm.census import (
    FingerprintCounts,
    deduplicate_texts,
    text_digest,
    map_with_fingerprint_counts,
)
from panelcast.llm.components import connected_components, with_component_label
from panelcast.llm.documents import transform_preserving_schema
from panelcast.llm.scratch import Scratch, persist_result
from panelcast.llm.signatures import covering_signatures
from panelcast.llm.tasks import Columns, map_slices
from panelcast.llm.words import WHITE_SPACE, WORD, TokenizedWords, rolling_hashes
from panelcast.operators.joins import join_lookup
from panelcast.sources.tables import create_small_table

BITMAP_WORDS = 8
# Growth factor, per round, of the number of bucket members that probe texts are compared with.
WAVE_GROWTH = 64
# Large buckets are split into tiles of this many texts per side to spread the join across tasks.
TILE_SIDE = 1024

_PROFILE_SCHEMA = (
    "text_no BIGINT, n_shingles BIGINT, n_unique BIGINT, prefix ARRAY<BIGINT>, "
    "bitmap ARRAY<BIGINT>, segments ARRAY<ARRAY<BIGINT>>"
)
_FILTERED_BY = ("text_no", "n_shingles", "n_unique", "bitmap")
_POSTING = (*_FILTERED_BY, "bucket", "rest", "is_settled")


@dataclass(frozen=True)
class SimilarityConfig:
    """Matching settings: texts match if their shingle sets' Jaccard index is at least ``percent``.

    Text is tokenized on ASCII whitespace, with A-Z lowercased. A text with fewer than
    ``shingle_words`` words is a single shingle. A text with no words has an empty set and never
    matches.
    """

    shingle_words: int = 5
    percent: int = 80
    n_fragments: int = 8

    def __post_init__(self):
        if (
            self.shingle_words < 1
            or self.n_fragments < 1
            or not 0 < self.percent <= 100
        ):
            raise InvalidSettingError(
                "sizes must be at least 1, and percent from 1 to 100"
            )

    def shingle_sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes in ascending order, and the row offsets."""
        words = TokenizedWords.split(texts, WHITE_SPACE)
        padding = self.shingle_words - 1
        padded_hashes = np.insert(words.hashes, np.repeat(words.bounds[1:], padding), 0)
        sizes = np.maximum(words.counts - padding, words.counts > 0)
        starts = expand_ranges(
            words.bounds[:-1] + padding * np.arange(len(sizes)), sizes
        )
        return distinct_per_row(
            rolling_hashes(padded_hashes, self.shingle_words)[starts],
            sizes_to_offsets(sizes),
        )

    def is_met_by(self, overlap: Column, total_size: Column) -> Column:
        """Return whether ``overlap`` meets the threshold for two sets of combined ``total_size``."""
        return (100 + self.percent) * overlap >= self.percent * total_size


def _profile_shingle_sets(
    similarity: SimilarityConfig, rows: pa.Table, census: FingerprintCounts
) -> Iterator[Columns]:
    """Compute each set's prefix, bitmap and segments. N-grams unique to one text are only counted."""
    hashes, offsets = similarity.shingle_sets(rows["text"])
    doc_freqs, _ = census.look_up(hashes)
    shared_indices = np.flatnonzero(doc_freqs > 1)
    sizes = np.diff(offsets)
    shared_offsets = np.searchsorted(shared_indices, offsets)
    min_overlap = np.maximum(-(-similarity.percent * sizes // 100), 1)
    prefix_sizes = np.diff(shared_offsets) - min_overlap + 1
    n_fragments = similarity.n_fragments
    pivots = np.array(
        [(i << 64) // n_fragments for i in range(1, n_fragments)], np.uint64
    )

    prefixes, bitmaps, segments = ([None] * len(rows) for _ in range(3))
    for row in np.flatnonzero(prefix_sizes > 0):
        indices = shared_indices[shared_offsets[row] : shared_offsets[row + 1]]
        shingles = hashes[indices].view(np.int64)
        prefixes[row] = shingles[
            np.argsort(doc_freqs[indices], kind="stable")[: prefix_sizes[row]]
        ]
        parity = (
            np.bincount(shingles % (64 * BITMAP_WORDS), minlength=64 * BITMAP_WORDS) % 2
        )
        bitmaps[row] = np.packbits(parity).view(np.int64)
        segments[row] = np.split(shingles, np.searchsorted(hashes[indices], pivots))
    yield {
        "text_no": rows["text_no"],
        "n_shingles": sizes,
        "n_unique": sizes - np.diff(shared_offsets),
        "prefix": prefixes,
        "bitmap": bitmaps,
        "segments": segments,
    }


def _build_profiles(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    def extract_fingerprints(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        hashes, _ = similarity.shingle_sets(column)
        return hashes, np.zeros(len(hashes), np.uint32)

    profile_batch = partial(_profile_shingle_sets, similarity)
    return scratch.store(
        map_with_fingerprint_counts(
            texts, extract_fingerprints, profile_batch, _PROFILE_SCHEMA, scratch
        )
    )


def _build_prefix_postings(profiles: DataFrame) -> DataFrame:
    """Return one row per text and prefix shingle; ``rest`` counts shingles from that position on."""
    n_remaining = F.col("n_shingles") - F.col("n_unique") - F.col("place")
    exploded = profiles.select(
        *_FILTERED_BY, F.posexplode("prefix").alias("place", "bucket")
    )
    return exploded.withColumns(
        {"rest": n_remaining, "is_settled": F.lit(False)}
    ).select(*_POSTING)


def _meetings(one: DataFrame, other: DataFrame) -> DataFrame:
    """Join postings on bucket and tile. Both inputs need the bucket sizes ``n_one`` and ``n_other``."""

    def assign_tiles(postings: DataFrame, side: str, opposite: str) -> DataFrame:
        n_tiles, n_opposite_tiles = (
            F.ceil(F.col(f"n_{x}") / TILE_SIDE) for x in (side, opposite)
        )
        salted = postings.withColumn(f"{side}_tile", F.pmod(F.hash("text_no"), n_tiles))
        opposite_tiles = F.explode(F.sequence(F.lit(0), n_opposite_tiles - 1))
        return salted.withColumn(f"{opposite}_tile", opposite_tiles).alias(side)

    join_keys = ["bucket", "one_tile", "other_tile"]
    return assign_tiles(one, "one", "other").join(
        assign_tiles(other, "other", "one"), join_keys
    )


def _find_candidate_pairs(
    one: DataFrame, other: DataFrame, condition: Column, similarity: SimilarityConfig
):
    """Return the pairs from two postings tables that satisfy ``condition`` and pass all filters."""

    def sum_sides(col_name: str) -> Column:
        return F.col(f"one.{col_name}") + F.col(f"other.{col_name}")

    min_distance = sum_sides("n_unique")
    for word in range(BITMAP_WORDS):
        min_distance += F.bit_count(
            F.col("one.bitmap")[word].bitwiseXOR(F.col("other.bitmap")[word])
        )
    total_size = sum_sides("n_shingles")
    max_overlap = F.least(
        "one.rest", "other.rest", F.shiftright(total_size - min_distance, 1)
    )
    return (
        _meetings(one, other)
        .filter(condition & similarity.is_met_by(max_overlap, total_size))
        .select(
            F.least("one.text_no", "other.text_no").alias("left"),
            F.greatest("one.text_no", "other.text_no").alias("right"),
            total_size.alias("both_sizes"),
        )
        .distinct()
    )


def _links(
    candidates: DataFrame, profiles: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Sum each candidate pair's per-fragment overlaps and keep the pairs that meet the threshold."""

    def explode_segments(side: str) -> DataFrame:
        segment_cols = F.posexplode("segments").alias("fragment", f"{side}_segment")
        return profiles.select(F.col("text_no").alias(side), segment_cols)

    partial_overlap = F.size(F.array_intersect("left_segment", "right_segment"))
    return (
        candidates.join(explode_segments("left"), "left")
        .join(explode_segments("right"), ["right", "fragment"])
        .groupBy("left", "right", "both_sizes")
        .agg(F.sum(partial_overlap).alias("overlap"))
        .filter(similarity.is_met_by(F.col("overlap"), F.col("both_sizes")))
    )


def _find_unresolved_buckets(
    postings: DataFrame, n_compared: int, similarity: SimilarityConfig
) -> DataFrame:
    """Return the postings of buckets with over ``n_compared`` members that may contain new matches.

    Pairs within a bucket's largest component, or among its ``is_settled`` texts, need no comparison,
    so the larger of these two groups is excluded from the probe side of the join. ``is_outsider``
    marks the probe texts: the remaining members, at most ``n_one``, that could still match some
    member. ``centre`` is the member of the largest component with the fewest unique shingles.
    """
    component_stats = postings.groupBy("bucket", "component").agg(
        F.count("*").alias("size"),
        F.count_if("is_settled").alias("n_settled"),
        F.min("n_shingles").alias("smallest"),
        F.min(F.struct("n_unique", "text_no")).alias("typical"),
    )
    largest = F.min(F.struct(-F.col("size"), "typical", "component"))
    n_settled = F.sum("n_settled")
    buckets = component_stats.groupBy("bucket").agg(
        F.sum("size").alias("n_members"),
        (F.sum("size") - F.greatest(F.max("size"), n_settled)).alias("n_one"),
        F.min("smallest").alias("smallest"),
        F.when(F.max("size") >= n_settled, largest["component"]).alias("resting"),
        largest["typical"]["text_no"].alias("centre"),
    )
    buckets = buckets.filter((F.col("n_one") > 0) & (F.col("n_members") > n_compared))
    can_match = similarity.is_met_by(
        F.col("rest"), F.col("n_shingles") + F.col("smallest")
    )
    is_excluded = F.coalesce(F.col("component") == F.col("resting"), "is_settled")
    members = join_lookup(postings, buckets, ["bucket"], "inner")
    return members.withColumn("is_outsider", ~is_excluded & can_match)


def _find_round_candidates(
    members: DataFrame, round_no: int, similarity: SimilarityConfig
) -> DataFrame | None:
    """Pair the probe texts with this round's sample of members. Return None if no probes remain."""
    with_sample_size = members.withColumn(
        "n_other", F.least("n_members", F.lit(WAVE_GROWTH**round_no))
    )
    probes = with_sample_size.filter("is_outsider")
    if probes.isEmpty():
        return None
    sample_rank = (
        F.pmod(F.xxhash64("text_no"), F.lit(2**32)) / 2**32 * F.col("n_members")
    )
    sampled = with_sample_size.filter(
        sample_rank < F.col("n_other")
        if round_no
        else F.col("text_no") == F.col("centre")
    )
    # Use a sort-merge join for large buckets: a broadcast join would process all of a bucket's
    # tiles in the single task that reads its other side.
    is_large = F.least("n_one", "n_other") > TILE_SIDE
    if WAVE_GROWTH**round_no > TILE_SIDE and not probes.filter(is_large).isEmpty():
        sampled = sampled.hint("merge")
    is_cross_component = F.col("one.component") != F.col("other.component")
    return _find_candidate_pairs(probes, sampled, is_cross_component, similarity)


def _compute_signatures(
    percent: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        signatures = [
            covering_signatures(
                shared.values.to_numpy().view(np.uint64), size.as_py(), percent
            )
            for shared, size in zip(batch["shared"], batch["n_shingles"])
        ]
        yield {
            "text_no": np.repeat(
                batch["text_no"].to_numpy(), list(map(len, signatures))
            ),
            "bucket": np.concatenate(signatures).view(np.int64),
        }


def _exceeds_comparison_budget(members: DataFrame, profiles: DataFrame) -> bool:
    """Return whether the probe texts need more comparisons than there are shingles in the corpus."""
    n_comparisons = members.filter("is_outsider").agg(F.sum("n_members")).first()[0]
    return (
        bool(n_comparisons)
        and n_comparisons > profiles.agg(F.sum("n_shingles")).first()[0]
    )


def _with_signature_postings(
    members: DataFrame,
    profiles: DataFrame,
    similarity: SimilarityConfig,
    scratch: Scratch,
) -> DataFrame:
    """Add signature postings for expensive texts when doing so reduces their comparison count.

    The signature buckets find all matches among these texts, so their prefix postings are marked
    ``is_settled``.
    """
    probes_by_text = members.filter("is_outsider").groupBy("text_no", "n_shingles")
    expensive_texts = probes_by_text.agg(F.sum("n_members").alias("n_meetings")).filter(
        "n_meetings > n_shingles"
    )
    expensive_profiles = profiles.join(
        scratch.store(expensive_texts.drop("n_shingles")), "text_no"
    )
    shingle_sets = expensive_profiles.select(
        "text_no", "n_shingles", F.flatten("segments").alias("shared")
    )
    signature_fn = partial(_compute_signatures, similarity.percent)
    schema = "text_no BIGINT, bucket BIGINT"
    signatures = scratch.store(map_slices(shingle_sets, signature_fn, schema, "shared"))
    buckets = signatures.groupBy("bucket").count().filter("count > 1")
    shared_signatures = scratch.store(
        join_lookup(signatures, buckets, ["bucket"], "inner")
    )
    costs = shared_signatures.groupBy("text_no").agg(F.sum("count").alias("cost"))
    selected = join_lookup(expensive_profiles, costs, ["text_no"]).filter(
        "coalesce(cost, 0) < n_meetings"
    )
    selected = scratch.store(selected.select(*_FILTERED_BY))

    posting_cols = {
        "rest": F.col("n_shingles") - F.col("n_unique"),
        "is_settled": F.lit(False),
    }
    signature_postings = join_lookup(
        shared_signatures, selected, ["text_no"], "inner"
    ).withColumns(posting_cols)
    settled_flags = selected.select("text_no", F.lit(True).alias("is_settled"))
    prefix_postings = join_lookup(
        members.drop("is_settled"), settled_flags, ["text_no"]
    ).fillna(False, "is_settled")
    return prefix_postings.select(*_POSTING).union(signature_postings.select(*_POSTING))


def _find_components(
    profiles: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Find the similarity graph's connected components without enumerating the pairs within them.

    In each bucket, probe texts are compared first with one representative and then with a larger
    sample of members each round. Most near-duplicates match immediately and leave the probe side.
    If the buckets still need too many comparisons, signature buckets are added. A bucket's final
    round includes all its members, and every pair that could still match contains a probe text, so
    no match is missed.
    """
    labels = create_small_table(
        profiles.sparkSession, [], "node BIGINT, component BIGINT"
    )

    def filter_unresolved(postings: DataFrame, round_no: int) -> DataFrame:
        n_compared = WAVE_GROWTH ** (round_no - 1) if round_no > 1 else 0
        labelled = with_component_label(
            postings.select(*_POSTING), "text_no", labels, "component"
        )
        return scratch.store(_find_unresolved_buckets(labelled, n_compared, similarity))

    def coalesce_and_store(pairs: DataFrame) -> DataFrame:
        """Store pairs with one partition per core, which suffices for narrow rows with unique keys."""
        return scratch.store(
            pairs.coalesce(pairs.sparkSession.sparkContext.defaultParallelism)
        )

    members = _build_prefix_postings(profiles)
    edge_dfs = []
    for round_no in count():
        members = filter_unresolved(members, round_no)
        if round_no == 1 and _exceeds_comparison_budget(members, profiles):
            members = filter_unresolved(
                _with_signature_postings(members, profiles, similarity, scratch),
                round_no,
            )
        if (pairs := _find_round_candidates(members, round_no, similarity)) is None:
            return labels
        if not (pairs := coalesce_and_store(pairs)).isEmpty():
            edge_dfs.append(
                coalesce_and_store(
                    _links(pairs, profiles, similarity).select("left", "right")
                )
            )
            labels = connected_components(reduce(DataFrame.union, edge_dfs), scratch)


def _cluster_texts(
    texts: DataFrame, similarity: SimilarityConfig, scratch: Scratch
) -> DataFrame:
    """Return each distinct text's shingle count and the id and number of its component's first text."""
    profiles = _build_profiles(texts, similarity, scratch)
    text_sizes = texts.select("text_no", "digest", "doc_id").join(
        profiles.select("text_no", "n_shingles"), "text_no"
    )
    members = with_component_label(
        text_sizes,
        "text_no",
        _find_components(profiles, similarity, scratch),
        "component",
    )
    first_text = F.min(F.struct(F.isnull("doc_id"), "doc_id", "digest", "text_no"))
    representatives = members.groupBy("component").agg(
        first_text["doc_id"].alias("component_id"),
        first_text["text_no"].alias("first_text_no"),
    )
    return join_lookup(members, representatives, ["component"], "inner")


def find_similarity_groups(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles`` and ``component_id`` for each input row.

    ``component_id`` is the smallest id in the row's connected component. A null or empty text has
    no shingles and forms its own component. Long texts are not truncated, and the threshold is
    inclusive. Duplicate rows are all returned, and rows with the same id are separate documents.
    Rows with a null id match normally, but a non-null id is always preferred as the component id.
    Other columns are ignored, and an empty input produces an empty result.
    """
    with Scratch(docs.sparkSession) as scratch:
        clusters = _cluster_texts(
            scratch.store(deduplicate_texts(docs)), similarity, scratch
        )
        clusters = persist_result(
            clusters.select("digest", "n_shingles", "component_id")
        )
    rows = docs.select("doc_id", text_digest().alias("digest")).join(clusters, "digest")
    component = F.when(F.col("n_shingles") > 0, F.col("component_id")).otherwise(
        F.col("doc_id")
    )
    return rows.select("doc_id", "n_shingles", component.alias("component_id"))


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the row with the smallest id, unchanged, from each :func:`find_similarity_groups` group.

    Duplicate rows are reduced to one. Texts without words never match, so they are all kept.
    """

    def deduplicate(rows: DataFrame) -> DataFrame:
        has_words = F.coalesce(F.col("text").rlike(WORD), F.lit(False))
        non_empty_rows = rows.filter(has_words).withColumn(
            "doc_id", F.col("others.doc_id")
        )
        texts = persist_result(deduplicate_texts(non_empty_rows, "others"))
        with Scratch(docs.sparkSession) as scratch:
            clusters = _cluster_texts(texts, similarity, scratch)
            duplicates = persist_result(
                clusters.filter("text_no != first_text_no").select("text_no")
            )
        representatives = texts.join(duplicates, "text_no", "anti").select(
            *rows.columns
        )
        return representatives.union(rows.filter(~has_words))

    return transform_preserving_schema(docs, deduplicate)


class SimilarPairs(NamedTuple):
    """Matching pairs of distinct texts (``links``) and the doc_id to text_no mapping (``members``)."""

    links: DataFrame
    members: DataFrame


def find_similar_pairs(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> SimilarPairs:
    """Return all matching pairs of distinct texts as (left, right, overlap, jaccard) by ``text_no``.

    Exact duplicates share a ``text_no`` instead of being paired. Near-duplicates produce one row
    per pair, so prefer :func:`find_similarity_groups` unless the pairs themselves are needed. Edge
    cases are handled the same way in both functions.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.store(deduplicate_texts(docs))
        profiles = _build_profiles(texts, similarity, scratch)
        size_cols = (F.count("*").alias(name) for name in ("n_one", "n_other"))
        buckets = (
            _build_prefix_postings(profiles)
            .groupBy("bucket")
            .agg(*size_cols)
            .filter("n_one > 1")
        )
        postings = scratch.store(
            join_lookup(_build_prefix_postings(profiles), buckets, ["bucket"], "inner")
        )
        is_ordered = F.col("one.text_no") < F.col("other.text_no")
        pairs = scratch.store(
            _find_candidate_pairs(postings, postings, is_ordered, similarity)
        )
        jaccard = F.col("overlap") / (F.col("both_sizes") - F.col("overlap"))
        matches = _links(pairs, profiles, similarity).withColumn("jaccard", jaccard)
        matches, text_numbers = persist_result(
            matches.drop("both_sizes")
        ), persist_result(texts.select("digest", "text_no"))
    members = docs.select("doc_id", text_digest().alias("digest")).join(
        text_numbers, "digest"
    )
    return SimilarPairs(matches, members.drop("digest"))
