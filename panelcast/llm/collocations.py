"""Frequent phrase mining with set-oriented joins (SETM; Houtsma and Swami, ICDE 1995).

Each phrase length has a materialized relation of occurrences (position, phrase), sorted by
position. Each pass has three steps:

1. Group-count: count the occurrences of every phrase across the corpus.
2. Semi-join: keep only the occurrences of frequent phrases.
3. Merge-join: combine occurrences at adjacent positions in the same segment into an occurrence of
   the next length. Its key is the pair of phrase IDs (head, tail), which cannot collide.

A corpus has as many occurrences as words, too many to store one row each. The relation is stored in
columnar blocks of whole documents. Phrases are hash-partitioned into fragments, and each block
sends each fragment one packed row of partial counts. The fragment sums them and returns the
frequent phrases. This limits skew: even the most common phrase is sent only once per block.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from itertools import zip_longest
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from panelcast.errors import InvalidSettingError
from panelcast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    flat_values,
    to_list_array,
    find_run_offsets,
)
from panelcast.llm.language import UNDETERMINED
from panelcast.llm.ranking import top_n_per_group
from panelcast.llm.scratch import Scratch, persist_result
from panelcast.llm.tasks import Columns, map_cogroups, map_groups, map_slices, n_parts
from panelcast.llm.words import ODD_MULTIPLIER, TokenizedWords
from panelcast.operators.joins import join_lookup

# Punctuation and line breaks that end a segment. Phrases never cross a segment boundary.
PIECE_ENDS = b".,;:!?\n\v\f\r"
# Target text size per block of occurrences.
BLOCK_BYTES = 8 * 1024**2

# A block stores a bitmap of occurrence positions and a block-local phrase code for each occurrence.
# Codes are byte-shuffled (all first bytes, then all second bytes, etc.) to improve compression.
_BLOCK_SCHEMA = (
    "places BINARY, codes BINARY, tallies ARRAY<STRUCT<"
    "fragment: BIGINT, first_code: BIGINT, keys: BINARY, key_sizes: BINARY, counts: BINARY>>"
)
# A row is either a frequent phrase with its ID, or the codes and IDs of a block's frequent phrases.
_COUNTED_SCHEMA = "key BINARY, count BIGINT, numbers BINARY, block BIGINT, codes BINARY"


@dataclass(frozen=True)
class CollocationConfig:
    """Thresholds for collocation mining.

    Candidates are phrases of 2 to ``max_words`` words that occur at least ``min_count`` times. A
    candidate is subsumed if a longer one contains it and has at least ``subsuming_percent`` percent
    of its count.
    """

    min_count: int = 100
    max_words: int = 5
    subsuming_percent: int = 100

    def __post_init__(self):
        if self.min_count < 1 or self.max_words < 2 or self.subsuming_percent < 1:
            raise InvalidSettingError(
                "max_words must be at least 2, and the other settings 1"
            )


class _PhraseGroups(NamedTuple):
    """A block's distinct phrases. A unigram's key is the word and its language, space-separated."""

    keys: pa.Array
    hashes: np.ndarray
    counts: np.ndarray


def _block(
    places: np.ndarray, codes: np.ndarray, groups: _PhraseGroups, n_fragments: int
) -> Columns:
    """Encode a block as one row, reassigning its phrase codes in fragment order."""
    fragments = ((groups.hashes >> 32) * n_fragments >> 32).astype(
        np.min_scalar_type(n_fragments)
    )
    order = np.argsort(fragments, kind="stable")
    new_codes = np.empty(len(order), np.uint32)
    new_codes[order] = np.arange(len(order))
    row_offsets, (keys, key_offsets) = find_run_offsets(fragments[order]), flat_values(
        groups.keys.take(order)
    )
    partial_counts = {
        "fragment": fragments[order[row_offsets[:-1]]],
        "first_code": row_offsets[:-1],
        "keys": to_binary_array(keys, key_offsets[row_offsets]),
        "key_sizes": to_binary_array(
            np.diff(key_offsets).astype(np.uint32), row_offsets
        ),
        "counts": to_binary_array(groups.counts[order].astype(np.uint32), row_offsets),
    }
    return {
        "places": [np.packbits(np.bincount(places)).tobytes()],
        "codes": [new_codes[codes].view(np.uint8).reshape(-1, 4).T.tobytes()],
        "tallies": to_list_array(
            pa.record_batch(partial_counts).to_struct_array(), [0, len(row_offsets) - 1]
        ),
    }


def _build_unigram_blocks(
    n_fragments: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    """Yield blocks of unigram occurrences. The empty word holds its language's total word count.

    A word's position is its index plus its segment's index, so two positions are consecutive only
    when the words are adjacent within one segment.
    """
    is_segment_end = np.isin(np.arange(256), list(PIECE_ENDS))
    empty, space = pa.array([b"", b" "], pa.large_binary())
    for batch in batches:
        words = TokenizedWords.split(batch["text"], PIECE_ENDS + b" \t")
        if not len(words.values):
            continue
        text_indices = np.repeat(np.arange(len(batch)), words.counts)
        segment_ends = np.flatnonzero(is_segment_end[flat_values(batch["text"])[0]])
        positions = (
            np.arange(len(text_indices))
            + text_indices
            + np.searchsorted(segment_ends, words.starts)
        )

        langs = batch["lang"].cast(pa.large_binary()).dictionary_encode()
        encoded_words = words.values.dictionary_encode()
        lang_codes = langs.indices.to_numpy()[text_indices]
        pairs = lang_codes.astype(np.int64) << 32 | encoded_words.indices.to_numpy()
        pairs, codes, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        key_parts = encoded_words.dictionary.take(
            pairs.astype(np.uint32)
        ), langs.dictionary.take(pairs >> 32)
        total_keys = pc.binary_join_element_wise(empty, langs.dictionary, space)
        keys = pa.concat_arrays(
            [pc.binary_join_element_wise(*key_parts, space), total_keys]
        )
        hashes = np.fromiter(
            map(xxh3_64_intdigest, keys.to_numpy(False)), np.uint64, len(keys)
        )
        counts = np.append(counts, np.bincount(lang_codes, minlength=len(total_keys)))
        yield _block(positions, codes, _PhraseGroups(keys, hashes, counts), n_fragments)


def _count_fragment(
    n_fragments: int, min_count: int, tallies: pa.Table
) -> Iterator[Columns]:
    """Sum partial counts by key, assign IDs to frequent phrases and emit per-block ID mappings."""
    counts, count_offsets = flat_values(tallies["counts"], np.uint32)
    key_offsets = sizes_to_offsets(flat_values(tallies["key_sizes"], np.uint32)[0])
    keys = to_binary_array(
        flat_values(tallies["keys"])[0], key_offsets
    ).dictionary_encode()
    group_ids = keys.indices.to_numpy()
    totals = np.zeros(len(keys.dictionary), np.int64)
    np.add.at(totals, group_ids, counts.astype(np.int64))
    is_frequent = totals >= min_count
    phrase_ids = np.cumsum(is_frequent) * n_fragments + tallies["fragment"][0].as_py()
    yield {
        "key": keys.dictionary.filter(is_frequent),
        "count": totals[is_frequent],
        "numbers": to_binary_array(
            phrase_ids[is_frequent], np.arange(is_frequent.sum() + 1)
        ),
        **dict.fromkeys(("block", "codes"), pa.nulls(is_frequent.sum())),
    }

    frequent_indices = np.flatnonzero(is_frequent[group_ids])
    source_rows = np.searchsorted(count_offsets, frequent_indices, "right") - 1
    codes = (
        tallies["first_code"].to_numpy()[source_rows]
        + frequent_indices
        - count_offsets[source_rows]
    )
    row_offsets = find_run_offsets(source_rows)
    yield {
        **dict.fromkeys(("key", "count"), pa.nulls(len(row_offsets) - 1)),
        "numbers": to_binary_array(
            phrase_ids[group_ids[frequent_indices]], row_offsets
        ),
        "block": tallies["block"].take(source_rows[row_offsets[:-1]]),
        "codes": to_binary_array(codes.astype(np.uint32), row_offsets),
    }


def _extend_block_phrases(
    n_fragments: int, block: pa.Table, answers: pa.Table
) -> Iterator[Columns]:
    """Filter to occurrences of frequent phrases and merge-join them with their successors."""
    positions = np.flatnonzero(np.unpackbits(flat_values(block["places"])[0]))
    codes = flat_values(block["codes"])[0].reshape(4, -1).T.ravel().view(np.uint32)
    frequent_codes = flat_values(answers["codes"], np.uint32)[0]
    code_to_match = np.full(max(codes.max(), frequent_codes.max(initial=0)) + 1, -1)
    code_to_match[frequent_codes] = np.arange(len(frequent_codes))
    matches = code_to_match[codes]
    positions = positions[matches >= 0]
    matches = matches[matches >= 0]

    # Positions are sorted and unique on both sides, so a row can only join with the next row.
    head_indices = np.flatnonzero(positions[:-1] + 1 == positions[1:])
    if len(head_indices):
        pairs = matches[head_indices] << 32 | matches[head_indices + 1]
        pairs, codes, counts = np.unique(pairs, return_inverse=True, return_counts=True)
        phrase_ids = flat_values(answers["numbers"], np.uint64)[0]
        heads = phrase_ids[pairs >> 32]
        tails = phrase_ids[pairs.astype(np.uint32)]
        keys = to_binary_array(
            np.stack((heads, tails), 1).ravel(), 2 * np.arange(len(pairs) + 1)
        )
        hashes = (heads * ODD_MULTIPLIER + tails) * ODD_MULTIPLIER
        yield _block(
            positions[head_indices],
            codes,
            _PhraseGroups(keys, hashes, counts),
            n_fragments,
        )


def _mine_frequent_ngrams(
    texts: DataFrame, config: CollocationConfig, scratch: Scratch
) -> Iterator[DataFrame]:
    """Yield the frequent n-grams (phrase_no, key, count) for each length, starting at unigrams."""
    n_fragments = n_parts(texts, BLOCK_BYTES)
    count_phrases = partial(_count_fragment, n_fragments, config.min_count)
    build_unigrams = partial(_build_unigram_blocks, n_fragments)
    extend_phrases = partial(_extend_block_phrases, n_fragments)

    def store_blocks(blocks: DataFrame) -> DataFrame:
        return scratch.store(
            blocks.withColumn("block", F.monotonically_increasing_id())
        )

    occurrences = store_blocks(
        map_slices(texts, build_unigrams, _BLOCK_SCHEMA, "text", BLOCK_BYTES)
    )
    for length in range(1, config.max_words + 1):
        partial_counts = occurrences.select("block", F.inline("tallies"))
        aggregated = scratch.store(
            map_groups(partial_counts, "fragment", count_phrases, _COUNTED_SCHEMA)
        )
        frequent = aggregated.filter("block IS NULL")
        id_mappings = aggregated.filter("block IS NOT NULL")
        yield frequent.select(F.col("numbers").alias("phrase_no"), "key", "count")
        if length == config.max_words or length > 1 and frequent.isEmpty():
            return
        cogroup_inputs = occurrences.drop("tallies"), id_mappings.drop("key", "count")
        next_occurrences = store_blocks(
            map_cogroups(*cogroup_inputs, "block", extend_phrases, _BLOCK_SCHEMA)
        )
        scratch.release(occurrences)
        occurrences = next_occurrences


def _words(unigrams: DataFrame) -> DataFrame:
    """Convert frequent unigrams to the input format of :func:`_with_words_and_affix_counts`.

    ``n`` is the total word count of the language.
    """
    key_parts = F.split(F.col("key").cast("string"), " ", 2)
    words = unigrams.withColumns({"word": key_parts[0], "lang": key_parts[1]})
    lang_totals = words.filter(F.col("word") == "").select(
        "lang", F.col("count").alias("n")
    )
    return join_lookup(words, lang_totals, ["lang"]).select(
        *("phrase_no", "lang", "n", F.array("word").alias("words")),
        *(F.array("count").alias(name) for name in ("prefix_counts", "suffix_counts")),
    )


def _with_words_and_affix_counts(
    phrases: DataFrame, shorter_phrases: DataFrame
) -> DataFrame:
    """Add each phrase's words and the counts of its prefixes and suffixes, shortest first."""
    join_keys = {"head": F.substring("key", 1, 8), "tail": F.substring("key", 9, 8)}
    phrases = phrases.withColumns(join_keys)
    for side in join_keys:
        attributes = F.struct("lang", "n", "words", "prefix_counts", "suffix_counts")
        lookup = shorter_phrases.select(
            F.col("phrase_no").alias(side), attributes.alias(f"of_{side}")
        )
        phrases = join_lookup(phrases, lookup, [side])
    return phrases.select(
        *("phrase_no", "head", "tail", "count", "of_head.lang", "of_head.n"),
        F.array_append("of_head.words", F.element_at("of_tail.words", -1)).alias(
            "words"
        ),
        F.array_append("of_head.prefix_counts", F.col("count")).alias("prefix_counts"),
        F.array_append("of_tail.suffix_counts", F.col("count")).alias("suffix_counts"),
    )


def _with_extension_counts(
    phrases: DataFrame, longer_phrases: DataFrame | None
) -> DataFrame:
    """Add the count of each phrase's most frequent one-word extension; no longer one exceeds it."""
    if longer_phrases is None:
        return phrases.withColumn("extension_count", F.lit(None).cast("bigint"))
    subphrases = longer_phrases.select(
        F.explode(F.array("head", "tail")).alias("phrase_no"), "count"
    )
    max_counts = subphrases.groupBy("phrase_no").agg(
        F.max("count").alias("extension_count")
    )
    return join_lookup(phrases, max_counts, ["phrase_no"])


def cohesion_score(
    count: Column, left: Column, right: Column, n_words: Column
) -> Column:
    """Return ``floor(1000 * count * n_words / (left * right))``, exact for products up to 38 digits."""
    count, left, right, n_words = (
        x.cast("decimal(19, 0)") for x in (count, left, right, n_words)
    )
    return F.call_function("div", 1000 * count * n_words, left * right)


def _score_phrases(phrases: DataFrame, config: CollocationConfig) -> DataFrame:
    count, length = F.col("count"), F.size("words")

    def score_split(n_left: Column) -> Column:
        left = F.element_at("prefix_counts", n_left)
        right = F.element_at("suffix_counts", length - n_left)
        score = cohesion_score(count, left, right, F.col("n"))
        return F.struct(
            score.alias("score"), n_left.alias("k"), left.alias("l"), right.alias("r")
        )

    weakest_split = F.array_min(
        F.transform(F.sequence(F.lit(1), length - 1), score_split)
    )
    is_subsumed = 100 * F.col("extension_count") >= config.subsuming_percent * count
    return phrases.withColumn("weakest", weakest_split).select(
        "lang",
        F.array_join("words", " ").alias("phrase"),
        count.alias("a"),
        *("weakest.l", "weakest.r", "n", "weakest.score"),
        F.coalesce(is_subsumed, F.lit(False)).alias("is_subsumed"),
    )


def find_frequent_phrases(
    docs: DataFrame, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return each candidate ``phrase`` per ``lang`` with its count ``a``, ``score`` and ``is_subsumed``.

    Words are split on spaces and tabs, with A-Z lowercased; ``n`` is the language's total word
    count. Overlapping occurrences are all counted. Splitting a phrase in two gives parts with counts
    ``l`` and ``r``. The split with the lowest :func:`cohesion_score` is reported, the first on ties.

    Null or empty texts have no words, very long texts are not truncated, and a null language becomes
    ``und``. Duplicate rows are each counted, other columns are ignored, and empty input gives an
    empty result.
    """
    texts = docs.select(F.coalesce("lang", F.lit(UNDETERMINED)).alias("lang"), "text")
    with Scratch(docs.sparkSession) as scratch:
        unigrams, *longer_ngrams = _mine_frequent_ngrams(texts, config, scratch)
        by_length = [scratch.store(_words(unigrams))]
        for ngrams in longer_ngrams:
            by_length.append(
                scratch.store(_with_words_and_affix_counts(ngrams, by_length[-1]))
            )
        extension_pairs = zip_longest(by_length[1:], by_length[2:])
        candidates = reduce(
            DataFrame.union, (_with_extension_counts(*pair) for pair in extension_pairs)
        )
        return persist_result(_score_phrases(candidates, config))


def find_top_collocations(
    docs: DataFrame, top: int = 2000, config: CollocationConfig = CollocationConfig()
) -> DataFrame:
    """Return the ``top`` non-subsumed phrases per language from :func:`find_frequent_phrases`.

    ``rank`` orders by score descending, then count descending, then the phrase's bytes.
    """
    non_subsumed = find_frequent_phrases(docs, config).filter("NOT is_subsumed")
    ranked = top_n_per_group(
        non_subsumed, "lang", [F.desc("score"), F.desc("a"), "phrase"], top
    )
    return ranked.select(
        "lang", F.col("rank").cast("bigint"), "phrase", *"alrn", "score"
    )
