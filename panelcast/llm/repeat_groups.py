"""The maximal repeats of a corpus, each with all its occurrences.

The interval tree of a shard gives seeds: repeats that have all their occurrences, but that may end
where an excerpt does. Each seed is then grown in the texts for as long as all occurrences agree. Of
the seeds that lie in one repeat, only the first grows to its end. The others stop when they reach
the one before them, so a long repeat is not read again for each.
"""

from collections.abc import Iterator
from functools import partial, reduce
from itertools import count, pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.llm import arrays
from panelcast.llm.census import deduplicate_texts, text_digest
from panelcast.llm.excerpts import (
    RepeatSearch,
    Shard,
    count_shards,
    find_skewed_owners,
    refine_excerpts,
    find_shared_excerpts,
)
from panelcast.llm.scratch import Scratch, persist_result
from panelcast.llm.tasks import Columns, with_arrow_columns, map_groups, map_slices
from panelcast.operators.joins import join_lookup

# Each step of growing reads this many times more bytes beside a seed than the step before.
REACH_GROWTH_FACTOR = 16

_SEED_SCHEMA = "repeat_id BIGINT, length BIGINT, text_no BIGINT, start BIGINT"
_SIDES = ("before", "after")


def with_shuffle_hint(table: DataFrame) -> DataFrame:
    """Have the next join shuffle both its sides, so that neither is gathered on one machine.

    Spark broadcasts by size on disk, where occurrences and overlapping pieces take next to nothing.
    """
    return table.hint("merge")


def _list_seeds(min_bytes: int, excerpts: pa.Table) -> Iterator[Columns]:
    shard = Shard(excerpts, min_bytes)
    tree = shard.tree
    repeats = shard.tree.distinctive(min_bytes)
    sizes = (tree.highs - tree.lows)[repeats]
    yield {
        "repeat_id": np.repeat(excerpts["shard"][0].as_py() << 31 | repeats, sizes),
        "length": np.repeat(tree.lengths[repeats], sizes),
        **shard.origins(
            tree.positions[arrays.expand_ranges(tree.lows[repeats], sizes)], "text_no"
        ),
    }


def _find_seed_occurrences(
    excerpts: DataFrame,
    search: RepeatSearch,
    scratch: Scratch,
    depth: int = 0,
    n_used: int = 0,
) -> DataFrame:
    """Every occurrence of every seed. Shards are numbered from ``n_used`` on.

    Crowded owners are refined. Their pieces are then largely equal, so only the distinct ones are
    searched, as texts of their own, and what is found in one holds for all its copies.
    """
    is_finest = depth > 0 and search.anchor_bytes(depth - 1) == search.min_bytes
    crowded = (
        find_skewed_owners(excerpts, search)
        .select("owner")
        .filter(F.lit(not is_finest))
    )
    crowded = scratch.store(crowded)
    calm = join_lookup(excerpts, crowded, ["owner"], "anti")
    n_shards = count_shards(calm, search)
    shards = calm.withColumn(
        "shard", n_used + F.pmod(F.xxhash64("owner"), F.lit(n_shards))
    )
    scan = partial(_list_seeds, search.min_bytes)
    found = scratch.store(map_groups(shards, "shard", scan, _SEED_SCHEMA))
    if crowded.isEmpty():
        return found

    to_refine = join_lookup(excerpts, crowded, ["owner"], "semi")
    pieces = scratch.store(refine_excerpts(to_refine, search, depth))
    distinct = pieces.groupBy("owner", "content").count()
    distinct = scratch.store(
        distinct.withColumn("text_no", F.monotonically_increasing_id())
    )
    # A piece that has copies enters twice, so that it is a repeat. The second has no real number.
    entries = F.slice(
        F.array("text_no", F.lit(-1)), 1, F.least("count", F.lit(2)).cast("int")
    )
    zeros = (F.lit(0).cast("bigint").alias(name) for name in ("doc_id", "start"))
    stand_ins = distinct.select(
        "owner", F.explode(entries).alias("text_no"), *zeros, "content"
    )
    within = _find_seed_occurrences(
        stand_ins, search, scratch, depth + 1, n_used + n_shards
    )
    by_content = within.join(with_shuffle_hint(distinct), "text_no").select(
        "content", "repeat_id", "length", F.col("start").alias("offset")
    )
    copies = join_lookup(
        pieces, with_shuffle_hint(scratch.store(by_content)), ["content"], "inner"
    )
    placed = copies.withColumn("start", F.col("start") + F.col("offset"))
    return found.union(scratch.store(placed.select(*found.columns)))


def _read_flanks(reach: int, batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Up to ``reach`` bytes on either side of every occurrence, read from there outwards."""
    for batch in batches:
        data, bounds = arrays.flat_values(batch["text"])
        rows = np.repeat(np.arange(len(batch)), batch["places"].value_lengths())
        ids, starts, lengths = (
            field.to_numpy() for field in batch["places"].flatten().flatten()
        )
        lows = bounds[rows] + starts
        highs = bounds[rows] + starts + lengths
        n_before = np.minimum(starts, reach)
        n_after = np.minimum(bounds[rows + 1] - highs, reach)
        sides = (data[::-1], len(data) - lows, n_before), (data, highs, n_after)
        parts = arrays.chunk_offsets(
            arrays.sizes_to_offsets(n_before + n_after), arrays.SLICE_BYTES
        )
        for low, high in pairwise(parts):
            flanks = {"repeat_id": ids[low:high]}
            for side, (source, firsts, sizes) in zip(_SIDES, sides):
                flank = source[arrays.expand_ranges(firsts[low:high], sizes[low:high])]
                flanks[side] = arrays.to_binary_array(
                    flank, arrays.sizes_to_offsets(sizes[low:high])
                )
            yield flanks


def _common_prefix_lengths(one: pa.Array, other: pa.Array) -> np.ndarray:
    """For each row, how many leading bytes the two values share."""
    (one, one_bounds), (other, other_bounds) = map(arrays.flat_values, (one, other))
    sizes = np.minimum(np.diff(one_bounds), np.diff(other_bounds))
    left = one[arrays.expand_ranges(one_bounds[:-1], sizes)]
    right = other[arrays.expand_ranges(other_bounds[:-1], sizes)]
    differences = np.flatnonzero(np.append(left != right, True))
    lows = arrays.sizes_to_offsets(sizes)[:-1]
    return np.minimum(differences[np.searchsorted(differences, lows)] - lows, sizes)


def _common_flank_lengths(
    occurrences: DataFrame, texts: DataFrame, reach: int
) -> DataFrame:
    """Per seed, how far ``before`` and ``after`` it all occurrences agree, up to ``reach``.

    All flanks share what the least and the greatest share, so no task needs a whole group.
    """
    place = F.struct("repeat_id", "start", "length")
    by_text = occurrences.groupBy("text_no").agg(F.collect_list(place).alias("places"))
    holders = texts.select("text_no", "text").join(
        with_shuffle_hint(by_text), "text_no"
    )
    schema = "repeat_id BIGINT, before BINARY, after BINARY"
    flanks = map_slices(holders, partial(_read_flanks, reach), schema, "text")
    extremes = {
        f"{side}_{pick.__name__}": pick(side)
        for side in _SIDES
        for pick in (F.max, F.min)
    }

    def shared(*ends: pa.Array) -> Columns:
        return {
            "before": _common_prefix_lengths(*ends[:2]),
            "after": _common_prefix_lengths(*ends[2:]),
        }

    bounded = (
        flanks.groupBy("repeat_id").agg(*extremes.values()).toDF("repeat_id", *extremes)
    )
    return with_arrow_columns(
        bounded, shared, "before BIGINT, after BIGINT", *extremes
    ).drop(*extremes)


def _extend_seeds(
    occurrences: DataFrame, texts: DataFrame, scratch: Scratch
) -> Iterator[DataFrame]:
    """Step by step, the first seed of every repeat, with the bytes ``before`` and ``after`` it.

    A seed that grows over the start of another with as many occurrences lies in the same repeat.
    """
    seeds = occurrences.groupBy("repeat_id", "length").agg(
        F.count("*").alias("size"),
        F.min(F.struct("text_no", "start")).alias("first"),
        F.max("text_no").alias("last_text_no"),
    )
    alike = Window.partitionBy("first.text_no", "size").orderBy("first.start", "length")
    gap = F.col("first.start") - F.lag("first.start").over(alike)
    waiting = seeds.filter("first.text_no < last_text_no").select(
        "repeat_id", gap.alias("gap")
    )
    for reach in (REACH_GROWTH_FACTOR**step for step in count(1)):
        agreed = join_lookup(
            waiting,
            with_shuffle_hint(_common_flank_lengths(occurrences, texts, reach)),
            ["repeat_id"],
        )
        leading = scratch.store(agreed.filter("gap IS NULL OR before < gap"))
        is_complete = F.greatest(*_SIDES) < reach
        yield leading.filter(is_complete)
        waiting = leading.filter(~is_complete).drop(*_SIDES)
        if waiting.isEmpty():
            return
        occurrences = scratch.store(
            join_lookup(occurrences, with_shuffle_hint(waiting), ["repeat_id"], "semi")
        )


class RepeatGroups(NamedTuple):
    """The ``occurrences`` (repeat_id, length, text_no, start) of repeats, in bytes of UTF-8.

    Exact copies of a text share a ``text_no``. ``members`` gives it for every ``doc_id``, along
    with the ``first_doc_id`` that has the text.
    """

    occurrences: DataFrame
    members: DataFrame


def find_repeat_groups(
    docs: DataFrame, search: RepeatSearch = RepeatSearch()
) -> RepeatGroups:
    """The maximal repeats of ``min_bytes`` or more that different texts share, however long.

    A repeat is maximal if it cannot be extended to either side without losing an occurrence. It is
    listed if one of its windows of ``min_bytes`` occurs nowhere else. Those cover every shared byte
    with at most one occurrence per byte; the rest only chain them, and among near copies they are
    cubically many. ``repeat_id`` merely tells the groups apart.

    A null text counts as empty, and very long ones are searched whole. Every repeated row is a
    member, and a null id is the first of its text only if there is no other. Other columns are
    ignored, and an empty table gives empty results.
    """
    with Scratch(docs.sparkSession) as scratch:
        texts = scratch.store(deduplicate_texts(docs))
        seeds = _find_seed_occurrences(
            find_shared_excerpts(texts, search, scratch), search, scratch
        )
        growth = reduce(DataFrame.union, _extend_seeds(seeds, texts, scratch))
        whole = join_lookup(
            seeds, with_shuffle_hint(growth), ["repeat_id"], "inner"
        ).selectExpr(
            "repeat_id",
            "before + length + after AS length",
            "text_no",
            "start - before AS start",
        )
        numbers = texts.select(
            "digest", "text_no", F.col("doc_id").alias("first_doc_id")
        )
        occurrences, numbers = persist_result(whole), persist_result(numbers)
    digests = docs.select("doc_id", text_digest().alias("digest"))
    members = join_lookup(digests, with_shuffle_hint(numbers), ["digest"])
    return RepeatGroups(occurrences, members.drop("digest"))
