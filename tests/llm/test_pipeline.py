"""End-to-end pipeline tests on synthetic and empty corpora, and per-stage edge-case tests."""

from collections import defaultdict

import pytest

import corpus_pipeline
from panelcast.llm.documents import read_corpus_table
from panelcast.llm.queries import END_ID, TRAINING_TOKENIZER
from tests.comparing import assert_same_rows
from tests.llm import brute_force, corpus
from tests.llm.corpus import (
    replace_random_words,
    generate_text,
    read_document_texts,
    with_clashes,
)


def unpack_sequences(sequences_df) -> dict[int, list[int]]:
    """Reassemble each document's token IDs from the packed sequences."""
    ids_by_doc = defaultdict(list)
    for row in sequences_df.orderBy("sequence_id").collect():
        offset = 0
        for doc_id, length in zip(row.doc_ids, row.lengths):
            ids_by_doc[doc_id] += row.input_ids[offset : offset + length]
            offset += length
    return ids_by_doc


def test_pipeline_applies_all_stages_and_preserves_clean_documents(spark, tmp_path):
    clean_text = generate_text(1, 900)
    article_text = generate_text(2, 200)
    contact_text = generate_text(3, 90)
    texts = [
        clean_text,
        f"Home | News | About\n{article_text}",
        "Too short.",
        " | ".join(generate_text(4, 100).split()),
        clean_text,
        replace_random_words(article_text, 1, 2),
        f"{generate_text(5, 80)} {generate_text(900, 20)}",
        # The email address is fictitious.
        f"{contact_text} Write to kim@mail.example.org now.",
    ]
    rows = [(n, text, "xx", "ab"[n % 2], len(text)) for n, text in enumerate(texts)]
    input_dir = corpus.write_tables(
        tmp_path, documents=rows, benchmark=corpus.benchmark_items()
    )
    expected_texts = {
        0: clean_text,
        1: article_text,
        7: f"{contact_text} Write to [EMAIL] now.",
    }
    assert unpack_sequences(corpus_pipeline.run(spark, input_dir)) == {
        doc_id: [*brute_force.token_ids(text, TRAINING_TOKENIZER), END_ID]
        for doc_id, text in expected_texts.items()
    }


def test_empty_corpus_produces_no_sequences(spark, empty_corpus_dir):
    assert corpus_pipeline.run(spark, empty_corpus_dir).isEmpty()


def expected_ids(stage: str, docs: brute_force.DocumentList) -> list[tuple]:
    if stage == "quality_rules":
        drop_flags = (
            brute_force.word_statistics(text)[-1] or "###" in text for _, text in docs
        )
    elif stage == "jaccard_join":
        edges = brute_force.links(
            [brute_force.shingles(text, 5) for _, text in docs], 80
        )
        components = brute_force.components(range(len(docs)), edges)
        sort_keys = [
            (doc_id is None, doc_id or 0, n) for n, (doc_id, _) in enumerate(docs)
        ]
        drop_flags = (
            n != min(group, key=sort_keys.__getitem__)
            for n, group in components.items()
        )
    elif stage == "decontamination":
        drop_flags = (
            row[-1]
            for row in brute_force.benchmark_hits(docs, corpus.benchmark_items())
        )
    else:
        drop_flags = [False] * len(docs)
    return [
        (doc_id,) for (doc_id, _), is_dropped in zip(docs, drop_flags) if not is_dropped
    ]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES[:-1])
def test_stage_keeps_expected_edge_case_rows_and_preserves_schema(
    spark, odd_corpus_dir, name, stage
):
    docs_df = with_clashes(read_corpus_table(spark, odd_corpus_dir, "documents"))
    result_df = stage(spark, docs_df, odd_corpus_dir)
    assert result_df.dtypes == docs_df.dtypes
    assert_same_rows(
        result_df.select("doc_id"),
        expected_ids(name, read_document_texts(odd_corpus_dir)),
    )


def test_packing_includes_all_edge_case_rows(spark, odd_corpus_dir):
    docs_df = with_clashes(read_corpus_table(spark, odd_corpus_dir, "documents"))
    ids_by_doc = unpack_sequences(corpus_pipeline.pack(spark, docs_df, odd_corpus_dir))
    token_counts = (
        len(brute_force.token_ids(text, TRAINING_TOKENIZER)) + 1
        for _, text in read_document_texts(odd_corpus_dir)
    )
    assert sum(map(len, ids_by_doc.values())) == sum(token_counts)
