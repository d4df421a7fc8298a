"""Tests for detecting and removing benchmark contamination."""

import numpy as np
import pyarrow as pa
import pytest

from panelcast.llm import decontamination, queries
from panelcast.llm.decontamination import (
    DecontaminationConfig,
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from panelcast.llm.documents import read_corpus_table
from panelcast.llm.words import NON_ALPHANUMERIC, TokenizedWords
from tests.comparing import assert_same_rows, physical_plan
from tests.llm import brute_force
from tests.llm.corpus import documents, read_rows, read_document_texts, with_clashes


@pytest.fixture
def benchmark(spark):
    items = [(1, "one two three four"), (2, "über all")]
    return spark.createDataFrame(items, "item_id BIGINT, text STRING")


def test_benchmark_hits_match_brute_force(spark, corpus_dir):
    items = read_rows(corpus_dir, "benchmark", "item_id", "text")
    expected = brute_force.benchmark_hits(read_document_texts(corpus_dir), items)
    assert_same_rows(queries.benchmark_hits(spark, corpus_dir), expected)


def test_hits_are_unchanged_when_benchmark_exceeds_broadcast_limit(
    spark, odd_corpus_dir
):
    docs_df, items_df = (
        read_corpus_table(spark, odd_corpus_dir, name)
        for name in ("documents", "benchmark")
    )
    chunked_hits_df = find_contamination(
        docs_df, items_df, DecontaminationConfig(broadcast_bytes=150)
    )
    assert_same_rows(chunked_hits_df, find_contamination(docs_df, items_df))


def test_removes_only_contaminated_spans_or_documents(spark, benchmark):
    texts = [
        "é ONE, two—x two three four! é über all.",
        "so one two",
        "three four",
        "",
        None,
    ]
    docs_df = with_clashes(documents(spark, texts))
    config = DecontaminationConfig(window_words=3)
    expected_df = with_clashes(documents(spark, ["é ONE, two—x ! é .", *texts[1:]]))
    assert_same_rows(remove_contaminated_spans(docs_df, benchmark, config), expected_df)
    clean_df = drop_contaminated(docs_df, benchmark, config)
    assert "Exchange" not in physical_plan(clean_df)
    assert_same_rows(clean_df, docs_df.filter("doc_id > 0"))


def test_hash_collision_is_not_a_hit():
    (ngram_index,) = decontamination._build_index(
        pa.table({"item_id": [1], "text": ["red fox"]}), 10
    )
    words = TokenizedWords.split(pa.array(["red fox red dog"]), NON_ALPHANUMERIC)
    words.hashes[3] = words.hashes[1]
    assert np.array_equal(ngram_index.find(words)[0], [0])
