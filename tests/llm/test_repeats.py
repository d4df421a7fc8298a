"""Test suffix arrays, maximal repeats and substring deduplication against brute-force results."""

from collections import defaultdict
from os.path import commonprefix
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from panelcast.llm import census, queries
from panelcast.llm import scratch as scratch_tables
from panelcast.llm.excerpts import RepeatSearch
from panelcast.llm.repeat_groups import find_repeat_groups
from panelcast.llm.repeats import remove_repeats
from panelcast.llm.scratch import Scratch
from panelcast.llm.suffix_array import RepeatTree, enhanced_suffix_array
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    read_document_texts,
    with_clashes,
)

SYMBOL_SEQUENCES = st.lists(st.integers(0, 2), max_size=90).map(
    lambda symbols: (*symbols, 300)
)


@settings(max_examples=200, deadline=None, database=None)
@given(symbols=SYMBOL_SEQUENCES)
def test_suffix_array_matches_sorted_suffixes(symbols):
    suffix_array, lcp = enhanced_suffix_array(np.array(symbols))
    suffixes = sorted(symbols[start:] for start in range(len(symbols)))
    assert [symbols[start:] for start in suffix_array] == suffixes
    assert lcp.tolist() == [
        len(commonprefix(pair)) for pair in zip([(), *suffixes], suffixes)
    ]


@settings(max_examples=200, deadline=None, database=None)
@given(symbols=SYMBOL_SEQUENCES, min_length=st.integers(1, 5))
def test_repeat_tree_finds_all_maximal_repeats_and_occurrences(symbols, min_length):
    starts_by_substring = defaultdict(list)
    for start in range(len(symbols)):
        for end in range(start + min_length, len(symbols)):
            starts_by_substring[symbols[start:end]].append(start)
    expected = [
        (len(substring), starts)
        for substring, starts in starts_by_substring.items()
        if all(
            len({symbols[start + offset] for start in starts}) > 1
            for offset in (-1, len(substring))
        )
    ]
    tree = RepeatTree.of(np.array(symbols), min_length)
    actual = [
        (
            tree.lengths[repeat],
            sorted(tree.positions[tree.lows[repeat] : tree.highs[repeat]]),
        )
        for repeat in np.flatnonzero(tree.is_maximal)
    ]
    assert sorted(actual) == sorted(expected)


def test_removed_bytes_match_brute_force(spark, corpus_dir):
    expected = brute_force.repeated_bytes(read_document_texts(corpus_dir))
    assert_same_rows(queries.repeated_bytes(spark, corpus_dir), expected)


def repetitive_texts() -> list[str]:
    """Return texts with a shared passage, near-duplicates and nearly periodic strings."""
    rng = Random(1)
    texts = [
        f"{generate_text(n, 5)} {generate_text(99, 12)} {generate_text(n + 40, 5)}"
        for n in range(30)
    ]
    texts += [
        replace_random_words(generate_text(100, 120), seed, 3) for seed in range(20)
    ]
    texts += [
        "".join(rng.choices("ab", (9, 1), k=rng.randrange(400))) for _ in range(20)
    ]
    rng.shuffle(texts)
    return texts


def assert_removal_is_exact(spark, texts: list[str], config: RepeatSearch) -> None:
    deduplicated_df = remove_repeats(with_clashes(documents(spark, texts)), config)
    n_removed = F.col("n_bytes") - F.length("kept_bytes")
    summary_df = deduplicated_df.select(
        "doc_id",
        "n_bytes",
        n_removed,
        F.size("removed_spans"),
        F.sha2("kept_bytes", 256),
    )
    assert_same_rows(
        summary_df, brute_force.repeated_bytes(list(enumerate(texts)), config.min_bytes)
    )


@pytest.fixture
def stored_rows(monkeypatch) -> list[int]:
    """Record the row count of every intermediate table."""
    row_counts, original_store = [], Scratch.store

    def store_and_count(scratch, df):
        row_counts.append((stored_df := original_store(scratch, df)).count())
        return stored_df

    monkeypatch.setattr(Scratch, "store", store_and_count)
    return row_counts


@pytest.mark.parametrize(
    "search", [RepeatSearch(50, 300, 500), RepeatSearch(9, 200, 100)]
)
def test_removal_is_exact_when_partitions_and_texts_are_split(
    spark, monkeypatch, search
):
    monkeypatch.setattr(census, "BLOCK_BYTES", 5000)
    assert_removal_is_exact(spark, repetitive_texts(), search)


def test_long_shared_text_is_one_repeat_with_few_intermediate_rows(spark, stored_rows):
    book = generate_text(1, 140_000)
    editions = [f"First: {book}", f"Second! {book}"]
    assert_removal_is_exact(spark, editions, RepeatSearch())
    occurrences_df, _ = find_repeat_groups(documents(spark, editions))
    repeat_length = len(book.encode()) + 1
    assert_same_rows(
        occurrences_df.select("start", "length"),
        [(6, repeat_length), (7, repeat_length)],
    )
    assert repeat_length > 2**20 and max(stored_rows) < 200


def test_frequent_passage_stores_few_rows_per_document(spark, stored_rows):
    passage = generate_text(1, 10)
    texts = [f"{n} {passage} {7 * n}" for n in range(100_000)]
    assert_removal_is_exact(spark, texts, RepeatSearch())
    assert max(stored_rows) < 400_000


def test_split_multibyte_character_decodes_to_replacement_character(spark):
    shared = "x" * 49
    second_doc_df = remove_repeats(
        documents(spark, [f"{shared}é", f"-{shared}è-"])
    ).filter("doc_id = 1")
    assert_same_rows(
        second_doc_df.select("kept_bytes", "kept_text"), [(b"-\xa8-", "-�-")]
    )


def test_repeat_group_includes_non_adjacent_occurrences(spark):
    passage = generate_text(1, 20)
    texts = [
        f"1{passage}2",
        f"333{passage}4{passage}5",
        generate_text(2, 30),
        f"66{passage}",
    ]
    occurrences_df, members_df = find_repeat_groups(documents(spark, texts))
    groups_df = occurrences_df.join(members_df, "text_no")
    assert groups_df.select("repeat_id").distinct().count() == 1
    length = len(passage.encode())
    expected = [(length, 0, 1), (length, 1, 3), (length, 1, length + 4), (length, 3, 2)]
    assert_same_rows(groups_df.select("length", "doc_id", "start"), expected)


def group_by_repeat(occurrences) -> list[tuple]:
    """Group (repeat_id, length, doc_id, start) rows into sorted (length, locations) pairs."""
    groups = defaultdict(list)
    for repeat_id, length, *location in occurrences:
        groups[repeat_id, length].append(tuple(location))
    return sorted(
        (length, sorted(locations)) for (_, length), locations in groups.items()
    )


def test_repeat_groups_are_merged_across_excerpts_and_split_partitions(spark):
    texts = sorted(set(repetitive_texts()))
    docs_df = with_clashes(documents(spark, texts))
    occurrences_df, members_df = find_repeat_groups(docs_df, RepeatSearch(24, 100, 400))
    locations_df = occurrences_df.join(members_df, "text_no").select(
        "repeat_id", "length", "doc_id", "start"
    )
    assert group_by_repeat(locations_df.collect()) == brute_force.repeat_groups(
        texts, 24
    )


def test_repeat_groups_and_members_match_brute_force(spark, corpus_dir):
    docs = read_document_texts(corpus_dir)
    rows = queries.shared_passages(spark, corpus_dir).collect()
    min_id_by_text = {
        text: min(
            (n for n, other in docs if other == text and n is not None), default=None
        )
        for _, text in docs
    }
    assert_same_rows(
        [row[:2] for row in rows], [(n, min_id_by_text[text]) for n, text in docs]
    )
    canonical_ids = list(min_id_by_text.values())
    expected = [
        (length, sorted((canonical_ids[n], start) for n, start in locations))
        for length, locations in brute_force.repeat_groups(list(min_id_by_text))
    ]
    actual = {
        (x.repeat_id, x.length, row.doc_id, x.start)
        for row in rows
        for x in row.repeats
    }
    assert group_by_repeat(actual) == sorted(expected)


def test_tables_that_scale_with_repeats_are_not_broadcast(spark, monkeypatch):
    original_write = scratch_tables.write_and_reread
    plan_lines = []

    def record_plan_and_write(df, path):
        plan_lines.extend(
            df._jdf.queryExecution().executedPlan().toString().splitlines()
        )
        return original_write(df, path)

    monkeypatch.setattr(scratch_tables, "write_and_reread", record_plan_and_write)
    occurrences_df, _ = find_repeat_groups(
        documents(spark, [f"{n}{generate_text(1, 20)}{n}" for n in range(3)])
    )
    assert occurrences_df.count() == 3
    assert not [
        line
        for line in plan_lines
        if "BroadcastHashJoin" in line and "owner" not in line
    ]
