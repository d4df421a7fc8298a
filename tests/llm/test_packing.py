"""Tests for deficit round-robin against a sequential simulation, and for sequence packing."""

import zlib
from collections import Counter, defaultdict
from fractions import Fraction
from itertools import batched

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from panelcast.errors import InvalidSettingError
from panelcast.llm import queries
from panelcast.llm.mixture import WeightedRoundRobin, QueuePlacements
from panelcast.llm.packing import MixtureConfig, assemble_sequences, pack_pieces
from panelcast.llm.queries import TRAINING_TOKENIZER
from panelcast.llm.tokenizing import resolve_tokenizer_path
from tests.comparing import assert_same_rows, session_settings
from tests.llm.brute_force import token_ids
from tests.llm.corpus import documents, generate_text, read_document_texts, with_clashes


def simulate_queue_node(
    capacity: int, sizes: dict[str, int], deficits: Counter, node: str = ""
) -> list[str]:
    """Return the queue of each token a node emits. Queues are named by their binary tree path."""
    if node in sizes or not capacity:
        return [node] * capacity
    left_size, total_size = (
        sum(sizes[path] for path in sizes if path.startswith(prefix))
        for prefix in (node + "0", node)
    )
    left_share, deficits[node] = divmod(
        deficits[node] + Fraction(capacity * left_size, total_size), 1
    )
    children = (left_share, node + "0"), (capacity - left_share, node + "1")
    return [
        queue
        for share, child in children
        for queue in simulate_queue_node(share, sizes, deficits, child)
    ]


def queue_paths(n_leaves: int) -> list[str]:
    return [
        bin(leaf + (1 << (n_leaves - 1).bit_length()))[3:] for leaf in range(n_leaves)
    ]


def simulate_deficit_round_robin(
    scheduler: WeightedRoundRobin, pooled: list[int]
) -> list[int]:
    """Return the queue of each token in the stream, carrying deficit counters across rounds."""
    *paths, pool_path = queue_paths(len(scheduler.sizes))
    paths += [pool_path + path for path in queue_paths(len(pooled))]
    stream = []
    for *quotas, pool_quota in np.diff(scheduler.quota_bounds).tolist():
        sizes = dict(zip(paths, quotas + [size * bool(pool_quota) for size in pooled]))
        deficits = Counter()
        end = len(stream) + sum(sizes.values())
        while capacity := min(
            scheduler.window - len(stream) % scheduler.window, end - len(stream)
        ):
            stream += simulate_queue_node(capacity, sizes, deficits)
    return [
        queue
        for batch in batched(stream, scheduler.window)
        for queue in sorted(map(paths.index, batch))
    ]


def make_seats(n_weighted: int, pooled: list[int]) -> QueuePlacements:
    paths = queue_paths(len(pooled))
    levels = range(len(paths[0]) + 1)
    subtree_sizes = [[1 for _ in levels]] * n_weighted + [
        [
            sum(size for other, size in zip(paths, pooled) if other[:n] == path[:n])
            for n in levels
        ]
        for path in paths
    ]
    queue_ids = np.arange(len(subtree_sizes))
    return QueuePlacements(
        queue_ids.clip(max=n_weighted),
        (queue_ids - n_weighted).clip(0),
        np.array(subtree_sizes),
    )


@settings(max_examples=150, deadline=None, database=None)
@given(
    weighted=st.lists(
        st.tuples(st.integers(0, 90), st.sampled_from([0.1, 1, 7])), max_size=5
    ),
    pooled=st.lists(st.integers(0, 90), min_size=1, max_size=6),
    window=st.integers(1, 16),
)
def test_schedule_matches_sequential_simulation_from_any_offset(
    weighted, pooled, window
):
    sizes = [size for size, _ in weighted]
    weights = [weight for _, weight in weighted]
    scheduler = WeightedRoundRobin(window, [*sizes, sum(pooled)], weights)
    stream = simulate_deficit_round_robin(scheduler, pooled)
    placements = make_seats(len(weights), pooled)
    for queue, size in enumerate(sizes + pooled):
        expected_slots = [
            divmod(index, window)
            for index, token_queue in enumerate(stream)
            if token_queue == queue
        ]
        assert len(expected_slots) == size
        starts = np.arange(0, size, 13)
        turns = scheduler.turns(
            placements.take([queue] * len(starts)), starts, (starts + 13).clip(max=size)
        )
        actual = [
            (row, position + step, (window_index, offset + step))
            for row, position, length, window_index, offset in zip(*turns)
            for step in range(length)
        ]
        assert actual == [
            (index // 13, index, slot) for index, slot in enumerate(expected_slots)
        ]


def test_deficits_stay_exact_after_trillions_of_tokens():
    sizes = [10**13 + 7, 3 * 10**13 + 1]
    token_range = np.array([[10**13 - 5000], [10**13]])
    turns = WeightedRoundRobin(2048, [sum(sizes)], []).turns(
        make_seats(0, sizes).take([0]), *token_range
    )
    expected = [
        window * 2048 * sizes[0] // sum(sizes) for window in turns.windows.tolist()
    ]
    assert (turns.positions - turns.offsets).tolist() == expected


def test_pieces_cover_every_token_once_without_gaps(spark, corpus_dir):
    pieces = (
        queries.packed_pieces(spark, corpus_dir)
        .orderBy("sequence_id", "offset")
        .collect()
    )
    encoded = [
        (doc_id, [*token_ids(text, TRAINING_TOKENIZER), 1])
        for doc_id, text in read_document_texts(corpus_dir)
    ]
    ids_by_doc = {(doc_id, len(ids)): np.array(ids, "<u4") for doc_id, ids in encoded}
    position_counts, n_packed = Counter(), 0
    for piece in pieces:
        positions = range(piece.start, piece.start + piece.length)
        assert piece.ids_crc32 == zlib.crc32(
            ids_by_doc[piece.doc_id, piece.doc_tokens][positions]
        )
        assert (piece.sequence_id, piece.offset) == divmod(n_packed, 2048)
        assert 0 < piece.length <= 2048 - piece.offset
        position_counts.update((piece.doc_id, position) for position in positions)
        n_packed += piece.length
    assert position_counts == Counter(
        (doc_id, position) for doc_id, ids in encoded for position in range(len(ids))
    )


def shares_by_sequence(pieces_df) -> list[Counter]:
    shares = defaultdict(Counter)
    for piece in pieces_df.collect():
        shares[piece.sequence_id][piece.source] += piece.length
    return [shares[sequence_id] for sequence_id in range(len(shares))]


@pytest.fixture
def pack(spark):
    docs_df = documents(
        spark,
        [generate_text(n, 30) for n in range(120)],
        ["a", "a", "a", "b", "b", "c"],
    )
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    return lambda mixture, transform=with_clashes: pack_pieces(
        transform(docs_df), tokenizer_path, 1, mixture
    )


def test_windows_match_target_shares_until_source_is_exhausted(pack):
    shares = shares_by_sequence(pack(MixtureConfig(100, {"a": 1, "b": 2})))
    mixed = [share for share in shares if "b" in share][:-1]
    assert {(share["a"], share["b"]) for share in mixed} == {(33, 67), (34, 66)}
    assert abs(sum(share["a"] for share in mixed) - len(mixed) * 100 / 3) < 2
    assert shares[len(mixed) + 1] == {"a": 100}
    assert shares[-2] == {"c": 100}


def max_share_drift(shares: list[Counter], targets: dict) -> float:
    """Return the largest deviation of any source's cumulative token count from its target."""
    actual = np.cumsum(
        [[share[source] for source in targets] for share in shares], axis=0
    )
    expected = np.outer(actual.sum(axis=1), list(targets.values())) / sum(
        targets.values()
    )
    return np.abs(actual - expected).max()


def test_unweighted_windows_match_corpus_proportions(pack):
    shares = shares_by_sequence(
        pack(MixtureConfig(128), lambda df: df.filter("source != 'c'"))
    )
    total = sum(shares, Counter())
    assert all(
        abs(share["a"] - 128 * total["a"] / total.total()) < 1 for share in shares[:-1]
    )


def test_share_drift_is_bounded_with_many_unweighted_sources(spark):
    sources = ["books", "papers", None, *(f"site{n}" for n in range(1100))]
    texts = [
        generate_text(1, 12_000),
        generate_text(2, 4000),
        *(generate_text(n, 1 + n % 9) for n in range(1101)),
    ]
    docs_df = documents(spark, texts, sources)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        shares = shares_by_sequence(
            pack_pieces(docs_df, resolve_tokenizer_path(TRAINING_TOKENIZER), 1)
        )
    total = sum(shares, Counter())
    assert total.keys() == set(sources) and len(shares) > 30
    assert max_share_drift(shares, total) < 11
    assert {share.total() for share in shares[:-1]} == {2048}


def test_many_weighted_sources_match_targets_until_source_is_exhausted(spark):
    weights = {f"site{n}": 1 + n % 4 for n in range(1000)}
    docs_df = documents(
        spark, [generate_text(n, 20) for n in range(1000)], list(weights)
    )
    pieces_df = pack_pieces(
        docs_df,
        resolve_tokenizer_path(TRAINING_TOKENIZER),
        1,
        MixtureConfig(weights=weights),
    )
    assert (
        max_share_drift(
            shares_by_sequence(pieces_df.filter("sequence_id < 15")), weights
        )
        < 11
    )


def test_packing_is_independent_of_partitioning(spark, pack):
    expected = pack(MixtureConfig(64)).toArrow()
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        assert_same_rows(
            pack(MixtureConfig(64), lambda df: df.repartition(5)), expected
        )


def test_sequences_contain_ordered_pieces_followed_by_padding(pack):
    pieces_df = pack(MixtureConfig(100))
    ordered_pieces = pieces_df.orderBy("sequence_id", "offset").collect()
    stream = np.frombuffer(
        b"".join(piece.ids for piece in ordered_pieces), "<u4"
    ).tolist()
    sequences = (
        assemble_sequences(pieces_df, 100, pad_id=0).orderBy("sequence_id").collect()
    )
    assert [x for row in sequences for x in row.input_ids] == stream + [0] * (
        -len(stream) % 100
    )
    assert [x for row in sequences for x in row.doc_ids] == [
        piece.doc_id for piece in ordered_pieces
    ]
    assert all(row.n_tokens == sum(row.lengths) for row in sequences)


def test_rejects_negative_weights():
    with pytest.raises(InvalidSettingError, match="weights"):
        MixtureConfig(weights={"a": -1})
