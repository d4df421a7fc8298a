"""Tests for the similarity join and connected components against all-pairs references."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.errors import InvalidSettingError
from panelcast.llm import census, jaccard, queries
from panelcast.llm.components import connected_components
from panelcast.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    find_similar_pairs,
    find_similarity_groups,
)
from panelcast.llm.scratch import Scratch
from panelcast.llm.signatures import covering_signatures
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import (
    documents,
    replace_random_words,
    generate_text,
    read_document_texts,
    with_clashes,
)


def near_threshold_texts() -> list[str]:
    """Generate overlapping spans of a short text, so many pairs are close to any threshold."""
    rng = Random(1)
    words = generate_text(1, 30).split()
    spans = (words[rng.randrange(10) : rng.randrange(15, 30)] for _ in range(250))
    return [" ".join(word for word in span if rng.random() < 0.85) for span in spans]


def test_similarity_groups_match_brute_force(spark, corpus_dir):
    expected = brute_force.similarity_groups(read_document_texts(corpus_dir), 4, 85)
    assert_same_rows(queries.near_duplicate_groups(spark, corpus_dir), expected)


def test_no_matches_are_missed_in_large_buckets_or_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(jaccard, "WAVE_GROWTH", 12)
    monkeypatch.setattr(jaccard, "TILE_SIDE", 10)
    monkeypatch.setattr(census, "BLOCK_BYTES", 2000)
    texts = near_threshold_texts()
    expected = brute_force.similarity_groups(list(enumerate(texts)), 1, 85)
    assert 20 < len({component for _, _, component in expected}) < 200
    docs_df = with_clashes(documents(spark, texts))
    assert_same_rows(
        find_similarity_groups(docs_df, SimilarityConfig(1, 85, n_fragments=3)),
        expected,
    )


def test_finds_all_similar_pairs_with_total_overlap(spark):
    texts = sorted(set(near_threshold_texts()))
    shingle_sets = [brute_force.shingles(text, 2) for text in texts]
    pairs_df, members_df = find_similar_pairs(
        documents(spark, texts), SimilarityConfig(2, 75)
    )
    doc_ids = {text_id: doc_id for doc_id, text_id in members_df.collect()}
    actual = [
        (*sorted((doc_ids[row.left], doc_ids[row.right])), row.overlap, row.jaccard)
        for row in pairs_df.collect()
    ]
    expected = [
        (
            a,
            b,
            len(shingle_sets[a] & shingle_sets[b]),
            len(shingle_sets[a] & shingle_sets[b])
            / len(shingle_sets[a] | shingle_sets[b]),
        )
        for a, b in brute_force.links(shingle_sets, 75)
    ]
    assert any(similarity == 0.75 for *_, similarity in expected)
    assert_same_rows(actual, expected)


def test_large_groups_and_common_passages_produce_few_candidate_pairs(
    spark, monkeypatch
):
    pair_counts, original_links = [], jaccard._links

    def links_spy(pairs_df, *args):
        pair_counts.append(pairs_df.count())
        return original_links(pairs_df, *args)

    monkeypatch.setattr(jaccard, "_links", links_spy)
    near_duplicates = [
        replace_random_words(generate_text(1, 300), seed, 1) for seed in range(1000)
    ]
    shared_prefix_texts = [
        f"{generate_text(2, 100)} {generate_text(seed, 60)}" for seed in range(10, 1010)
    ]
    groups_df = find_similarity_groups(
        documents(spark, near_duplicates + shared_prefix_texts)
    ).select("component_id")
    assert groups_df.distinct().count() == 1001
    assert sum(pair_counts) < 10_000


@settings(max_examples=400, deadline=None, database=None)
@given(
    st.integers(1, 120), st.integers(30, 100), st.floats(0, 1), st.integers(0, 2**32)
)
def test_sets_at_threshold_share_a_signature(n_common, percent, split_fraction, seed):
    rng = np.random.default_rng(seed)
    n_differing = n_common * (100 - percent) // percent
    hashes = rng.integers(2**64, size=n_common + n_differing, dtype=np.uint64)
    common, *extras = np.split(
        hashes, [n_common, n_common + int(split_fraction * n_differing)]
    )
    known_hashes = (np.append(common, extra[rng.integers(3) :]) for extra in extras)
    sizes = (n_common + len(extra) for extra in extras)
    assert len(
        np.intersect1d(*map(covering_signatures, known_hashes, sizes, [percent] * 2))
    )


def templated_texts(n_texts: int) -> list[str]:
    """Generate texts from 8 of 40 passages each, plus two near-duplicates of every 50th text."""
    rng = Random(n_texts)
    passages = [generate_text(seed, 16) for seed in range(40)]
    texts = [" ".join(rng.sample(passages, 8)) for _ in range(n_texts)]
    truncated = [text.rsplit(" ", 12)[0] for text in texts[::50]]
    return (
        texts
        + truncated
        + [replace_random_words(text, n, 2) for n, text in enumerate(truncated)]
    )


def all_pairs_components(texts: list[str]) -> list[tuple]:
    """Return connected components at 85% Jaccard similarity on four-word shingles.

    All pairwise overlaps are computed with a single matrix product.
    """
    shingle_ids = {}
    shingle_sets = [brute_force.shingles(text, 4) for text in texts]
    incidence = np.zeros(
        (len(shingle_sets), len(set().union(*shingle_sets))), np.float32
    )
    for row, shingles in zip(incidence, shingle_sets):
        row[
            [shingle_ids.setdefault(shingle, len(shingle_ids)) for shingle in shingles]
        ] = 1
    sizes = incidence.sum(axis=1)
    edges = np.argwhere(
        185 * (incidence @ incidence.T) >= 85 * np.add.outer(sizes, sizes)
    ).tolist()
    return [
        (n, min(component))
        for n, component in brute_force.components(
            range(len(shingle_sets)), edges
        ).items()
    ]


def test_join_scales_linearly_on_templated_texts_without_missing_matches(
    spark, monkeypatch
):
    join_row_counts = []
    original_join = jaccard._meetings

    def join_spy(*args):
        join_row_counts[-1] += (joined_df := original_join(*args)).count()
        return joined_df

    monkeypatch.setattr(jaccard, "_meetings", join_spy)
    for texts in map(templated_texts, (2000, 6000)):
        join_row_counts.append(0)
        groups_df = find_similarity_groups(
            documents(spark, texts), SimilarityConfig(4, 85)
        )
        assert_same_rows(groups_df.drop("n_shingles"), all_pairs_components(texts))
    assert join_row_counts[1] < 3 * join_row_counts[0]


def test_deduplication_keeps_one_unmodified_row_per_group(spark):
    base = generate_text(1, 200)
    chain = [
        replace_random_words(replace_random_words(base, 1, 4), 2, 4),
        replace_random_words(base, 1, 4),
        base,
    ]
    docs_df = with_clashes(
        documents(
            spark, [generate_text(2, 50), *chain, generate_text(2, 50), None, "", ""]
        )
    )
    duplicated_df = docs_df.union(docs_df.filter("doc_id < 2"))
    assert_same_rows(
        drop_near_duplicates(duplicated_df), docs_df.filter("doc_id NOT IN (2, 3, 4)")
    )


def test_contraction_finds_components_of_path_star_and_random_graphs(spark):
    rng = Random(2)
    edges = [(n, n + 1) for n in range(300)] + [(1000, n) for n in range(1001, 1300)]
    edges += [
        (rng.randrange(2000, 2300), rng.randrange(2000, 2300)) for _ in range(150)
    ]
    with Scratch(spark) as scratch:
        stored_edges = scratch.store(
            spark.createDataFrame(edges, "left BIGINT, right BIGINT")
        )
        labels = dict(
            connected_components(stored_edges, scratch, final_edges=50).collect()
        )
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    assert expected == {
        node: {x for x in labels if labels[x] == labels[node]} for node in labels
    }


def test_rejects_zero_similarity_threshold():
    with pytest.raises(InvalidSettingError, match="percent"):
        SimilarityConfig(percent=0)
