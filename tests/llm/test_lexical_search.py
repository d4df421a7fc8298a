"""Tests for ball tree search and BM25 ranking against brute-force scoring."""

from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays

from panelcast.errors import InvalidSettingError
from panelcast.llm import lexical_search, queries
from panelcast.llm.arrays import sizes_to_offsets
from panelcast.llm.ball_tree import BallTree, SparseRows
from panelcast.llm.lexical_search import RankingConfig, TermIndex, rank_documents
from tests.comparing import assert_same_rows
from tests.llm import brute_force
from tests.llm.corpus import documents, read_rows, read_document_texts, with_clashes

ITEMS_SCHEMA = "item_id BIGINT, text STRING"


def to_sparse_rows(matrix: np.ndarray) -> SparseRows:
    rows, dimensions = np.nonzero(matrix)
    return SparseRows(
        sizes_to_offsets((matrix > 0).sum(axis=1)), dimensions, matrix[rows, dimensions]
    )


def matrix_strategy(max_rows: int):
    """Return a strategy for integer matrices that exercise rounding and ties.

    Products of the large values lose precision as doubles, and having few distinct values
    produces many ties.
    """
    values = st.sampled_from([0, 0, 1, 2, 10**9 - 1, 10**9])
    return arrays(
        np.int64, st.tuples(st.integers(1, max_rows), st.just(4)), elements=values
    )


def assert_search_is_exact(
    points: np.ndarray, query_vectors: np.ndarray, top: int, leaf_size: int
) -> int:
    tree = BallTree.of(to_sparse_rows(points), points.shape[1], leaf_size)
    hits = tree.search(
        to_sparse_rows(query_vectors), np.zeros((len(query_vectors), top), np.int64)
    )
    scores = query_vectors @ points.T
    thresholds = np.sort(np.pad(scores, ((0, 0), (top, 0))))[:, -top].clip(1)
    expected_indices = np.nonzero(scores >= thresholds[:, None])
    assert sorted(zip(*hits[:3])) == list(
        zip(*expected_indices, scores[expected_indices])
    )
    return hits.n_scored


@settings(max_examples=200, deadline=None, database=None)
@given(
    points=matrix_strategy(40).filter(np.any),
    query_vectors=matrix_strategy(4),
    top=st.integers(1, 5),
)
def test_search_returns_top_k_points_including_ties(points, query_vectors, top):
    assert_search_is_exact(points, query_vectors, top, leaf_size=2)


@settings(max_examples=200, deadline=None, database=None)
@given(points=matrix_strategy(20).filter(np.any), query_vectors=matrix_strategy(1))
def test_upper_bounds_never_round_below_exact_scores(points, query_vectors):
    tree = BallTree.of(to_sparse_rows(points), 4, 2)
    scores = (points @ query_vectors[0]).tolist()
    n_leaves = len(tree.leaf_bounds) - 1
    for leaf, members in enumerate(np.split(tree.order, tree.leaf_bounds[1:-1])):
        path = (n_leaves + leaf) >> np.arange(n_leaves.bit_length())
        bounds = tree.upper_bounds(
            to_sparse_rows(query_vectors.repeat(len(path), axis=0)), path
        )
        assert min(bounds.tolist()) >= max(scores[member] for member in members)


def test_search_prunes_most_of_clustered_corpus():
    rng = np.random.default_rng(0)
    topics = rng.integers(1, 10, (32, 60)) ** 4
    points = topics.repeat(64, axis=0) + rng.integers(200, size=(2048, 60))
    n_scored = assert_search_is_exact(
        rng.permutation(points), topics, top=10, leaf_size=8
    )
    assert n_scored < 0.25 * 32 * 2048


def test_rankings_match_brute_force(spark, corpus_dir):
    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    actual_df = queries.benchmark_neighbours(spark, corpus_dir)
    assert actual_df.columns == ["item_id", "rank", "doc_id", "score"]
    assert_same_rows(
        actual_df,
        brute_force.rank_documents_bm25(read_document_texts(corpus_dir), items),
    )


def test_persisted_index_matches_brute_force_across_shards_and_blocks(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(lexical_search, "SHARD_BYTES", 200)
    rng = Random(1)

    def random_text() -> str:
        return "-".join(rng.choices("a B b c1 d é É f_g h".split(), k=rng.randrange(7)))

    docs = [(rng.choice([n, n, -n, None]), random_text()) for n in range(400)]
    docs += [*docs[:30], (1000, None)]
    items = [
        *((n // 2, random_text()) for n in range(24)),
        (None, "a"),
        (50, None),
        (51, "unheard"),
    ]
    docs_df = with_clashes(spark.createDataFrame(docs, "doc_id BIGINT, text STRING"))
    TermIndex.build(docs_df.repartition(3), f"{tmp_path}/index")
    config = RankingConfig(
        top=7, k1_tenths=12, b_percent=75, leaf_size=2, block_terms=25
    )
    items_df = with_clashes(spark.createDataFrame(items, ITEMS_SCHEMA))
    actual_df = TermIndex.open(spark, f"{tmp_path}/index").search(items_df, config)
    assert_same_rows(actual_df, brute_force.rank_documents_bm25(docs, items, 7, 12, 75))


def test_bm25_scores_match_hand_computed_example(spark):
    docs_df = documents(spark, ["Cat, cat; dog dog", "dog", "cat", "?", "cat", "bird"])
    actual_df = rank_documents(
        docs_df, spark.createDataFrame([(9, "CAT cat")], ITEMS_SCHEMA)
    )
    # N = 5 documents, L = 8 total terms and df = 3 give an IDF weight of 538.
    # The length normalisation m is 175 for a four-term document and 81 for a one-term document.
    long_doc_score = 538 * (2 * 10**9 // 5500)
    short_doc_score = 538 * (10**9 // 2620)
    assert_same_rows(
        actual_df,
        [
            (9, 1, 2, short_doc_score),
            (9, 2, 4, short_doc_score),
            (9, 3, 0, long_doc_score),
        ],
    )


def test_rejects_length_normalisation_above_100_percent():
    with pytest.raises(InvalidSettingError, match="b_percent"):
        RankingConfig(b_percent=101)
