"""Tests for collocation mining against a brute-force n-gram count."""

from random import Random

import pytest
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.llm import collocations, queries
from panelcast.llm.collocations import (
    CollocationConfig,
    cohesion_score,
    find_frequent_phrases,
    find_top_collocations,
)
from tests.comparing import assert_same_rows, session_settings
from tests.llm import brute_force
from tests.llm.corpus import documents, read_rows, with_clashes


def test_collocations_match_brute_force(spark, corpus_dir):
    expected = brute_force.collocations(
        read_rows(corpus_dir, "documents", "lang", "text")
    )
    actual_df = queries.collocations_by_language(spark, corpus_dir)
    assert actual_df.columns == ["lang", "rank", "phrase", "a", "l", "r", "n", "score"]
    assert_same_rows(actual_df, expected)


def test_respects_block_segment_and_language_boundaries(spark, monkeypatch):
    monkeypatch.setattr(collocations, "BLOCK_BYTES", 300)
    rng = Random(1)
    fragments = [
        *["a ", "A ", "b\t", "é  ", "É ", "x y z w v ", "～ ", "🙂 "] * 3,
        *".,;:!?\n\v\f\r\xa0",
    ]
    rows = [
        (
            rng.choice(["en", "EN", "", "und", None]),
            "".join(rng.choices(fragments, k=size)),
        )
        for size in rng.choices(range(40), k=300)
    ]
    rows += [*rows[:20], ("en", None)]
    expected = brute_force.collocations(
        rows, top=150, min_count=3, max_words=4, percent=80
    )
    assert {len(row[2].split(" ")) for row in expected} == {2, 3, 4}
    docs_df = with_clashes(spark.createDataFrame(rows, "lang STRING, text STRING"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        assert_same_rows(
            find_top_collocations(docs_df, 150, CollocationConfig(3, 4, 80)), expected
        )


def test_frequent_phrases_match_hand_computed_values(spark):
    texts = ["New York City, new york city", "new York. new", "york", "ha ha ha"]
    assert_same_rows(
        find_frequent_phrases(
            documents(spark, texts), CollocationConfig(min_count=2, max_words=3)
        ),
        [
            ("xx", "new york", 3, 4, 4, 13, 2437, False),
            ("xx", "york city", 2, 4, 2, 13, 3250, True),
            ("xx", "new york city", 2, 4, 2, 13, 3250, False),
            ("xx", "ha ha", 2, 3, 3, 13, 2888, False),
        ],
    )


def test_cohesion_score_is_exact_when_products_exceed_64_bits(spark):
    large = 10**14 + 31
    cases = [
        (large, large, large, large - 1),
        (large, large, large, large),
        (10**9 + 7, 10**12, 10**11 + 3, large),
    ]
    counts_df = spark.createDataFrame(cases, "a BIGINT, l BIGINT, r BIGINT, n BIGINT")
    expected = [
        (1000 * count * n_words // (left * right),)
        for count, left, right, n_words in cases
    ]
    assert_same_rows(
        counts_df.select(cohesion_score(*map(F.col, counts_df.columns))), expected
    )


def test_config_rejects_max_words_of_one():
    with pytest.raises(InvalidSettingError, match="max_words"):
        CollocationConfig(max_words=1)
