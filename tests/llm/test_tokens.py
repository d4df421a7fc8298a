"""Test token counts and token files against the Hugging Face tokenizers library."""

import zlib
from functools import cache
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer, models, pre_tokenizers

from panelcast.errors import InvalidSettingError
from panelcast.llm import queries
from panelcast.llm.bit_packing import pack_bits, unpack_bits
from panelcast.llm.queries import COUNTING_TOKENIZER, TRAINING_TOKENIZER
from panelcast.llm.token_counts import (
    TokenCounter,
    count_tokens,
    find_single_token_strings,
)
from panelcast.llm.token_files import TokenFiles, write_token_files
from panelcast.llm.tokenizing import SerializableTokenizer, resolve_tokenizer_path
from tests.comparing import assert_same_rows, session_settings
from tests.llm.brute_force import token_ids
from tests.llm.corpus import documents, generate_text, read_document_texts, with_clashes

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0 　aZ9é́Σ語🙂.,'!<",
    "  ",
    "'s",
    "the",
    "<|endoftext|>",
]
EDGE_CASE_TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=20).map("".join), max_size=4
)


@cache
def counter_for(name: str) -> TokenCounter:
    vocabulary = SerializableTokenizer.load(resolve_tokenizer_path(name))
    return TokenCounter(vocabulary, find_single_token_strings(vocabulary.tokenizer))


def write_tiny_tokenizer(output_dir, pre_tokenizer=None) -> str:
    """Write a seven-token BPE tokenizer and return its path.

    The token "abc" is unreachable because the ("b", "c") merge takes priority over ("a", "b").
    """
    vocabulary = {
        token: n for n, token in enumerate(["a", "b", "c", "bc", "ab", "abc", " "])
    }
    tokenizer = Tokenizer(models.BPE(vocabulary, [("b", "c"), ("a", "b"), ("ab", "c")]))
    tokenizer.pre_tokenizer = pre_tokenizer
    tokenizer.save(str(output_dir / "tiny.json"))
    return str(output_dir / "tiny.json")


@pytest.mark.parametrize("name", [COUNTING_TOKENIZER, TRAINING_TOKENIZER])
@settings(max_examples=300, deadline=None, database=None)
@given(texts=EDGE_CASE_TEXTS)
def test_chunked_encoding_matches_full_text_ids_and_counts(name, texts):
    counter = counter_for(name)
    text_array = pa.array(texts, pa.string())
    expected = [token_ids(text, name) for text in texts]
    assert counter.vocabulary.cuts_after_words
    token_stream, _ = counter.vocabulary.encode(text_array, end_id=1)
    assert token_stream.tolist() == [token for ids in expected for token in [*ids, 1]]
    assert counter(text_array)["n_tokens"].tolist() == list(map(len, expected))


def test_token_counts_match_reference_tokenizer(spark, corpus_dir):
    counts = [
        (n, x, len(token_ids(x, COUNTING_TOKENIZER)))
        for n, x in read_document_texts(corpus_dir)
    ]
    expected = [
        (n, len(text.encode()), n_tokens, n_tokens > 512)
        for n, text, n_tokens in counts
    ]
    assert_same_rows(queries.token_counts(spark, corpus_dir), expected)


@pytest.mark.parametrize(
    "splitter, n_tokens", [(pre_tokenizers.Whitespace(), 3), (None, 4)]
)
def test_unreachable_vocabulary_entry_skips_single_token_fast_path(
    spark, tmp_path, splitter, n_tokens
):
    tokenizer_path = write_tiny_tokenizer(tmp_path, splitter)
    assert find_single_token_strings(Tokenizer.from_file(tokenizer_path)) == {
        "a",
        "b",
        "c",
        "bc",
        "ab",
        " ",
    }
    counts_df = count_tokens(
        with_clashes(documents(spark, ["abc ab"])), tokenizer_path, limit=3
    )
    assert_same_rows(
        counts_df.select("n_bytes", "n_tokens", "over_limit"),
        [(6, n_tokens, n_tokens > 3)],
    )


@pytest.mark.parametrize("width", [1, 3, 8, 15, 16, 17, 31, 32])
def test_bit_packed_values_support_random_access(width):
    values = np.random.default_rng(width).integers(2**width, size=101, dtype=np.uint32)
    payload = pack_bits(values, width)
    assert len(payload) == -(-101 * width // 8)
    for offset, count in [(0, 101), (1, 7), (100, 1), (13, 0)]:
        assert (
            unpack_bits(payload, width, offset, count).tolist()
            == values[offset:][:count].tolist()
        )


def test_pack_bits_rejects_value_exceeding_bit_width():
    with pytest.raises(ValueError, match="3 bits"):
        pack_bits(np.array([8]), 3)


def test_token_files_match_reference_ids_in_document_order(spark, corpus_dir):
    index = queries.token_file_index(spark, corpus_dir).orderBy("start").collect()
    encoded = [
        (n, [*token_ids(text, TRAINING_TOKENIZER), 1])
        for n, text in read_document_texts(corpus_dir)
    ]
    assert_same_rows(
        [(row.doc_id, row.n_tokens, row.ids_crc32) for row in index],
        [(n, len(ids), zlib.crc32(np.array(ids, "<u4"))) for n, ids in encoded],
    )
    doc_ids = [-np.inf if row.doc_id is None else row.doc_id for row in index]
    assert doc_ids == sorted(doc_ids)
    assert [row.start for row in index] == [
        0,
        *accumulate(row.n_tokens for row in index),
    ][:-1]


def test_token_files_support_random_access_by_range_and_document(spark, tmp_path):
    texts = [generate_text(n, 20) for n in range(40)]
    output_dir = str(tmp_path / "tokens")
    docs_df = with_clashes(documents(spark, texts))
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER)
    with session_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        write_token_files(
            docs_df, output_dir, tokenizer_path, end_id=1, block_tokens=100
        )
    token_files = TokenFiles.open(spark, output_dir)
    expected_ids = [
        token for text in texts for token in [*token_ids(text, TRAINING_TOKENIZER), 1]
    ]
    assert len(token_files.shard_starts) > 3
    assert (token_files.id_bits, token_files.n_tokens) == (16, len(expected_ids))
    assert token_files.read(333, 1000).tolist() == expected_ids[333:1333]
    (doc,) = token_files.document(7).collect()
    assert (
        np.frombuffer(doc.ids, "<u4").tolist()
        == expected_ids[doc.start :][: doc.n_tokens]
    )
    with pytest.raises(IndexError):
        token_files.read(len(expected_ids), 1)


def test_sharding_scales_with_input_size_and_preserves_token_order(spark, tmp_path):
    docs_df = documents(spark, ["ab " * n for n in range(200)])
    tokenizer_path = write_tiny_tokenizer(tmp_path)
    token_files = write_token_files(
        docs_df, str(tmp_path / "tokens"), tokenizer_path, end_id=5, shard_bytes=3000
    )
    expected_ids = [token for n in range(200) for token in [4, 6] * n + [5]]
    assert len(token_files.shard_starts) - 1 == 20
    assert token_files.read(0, token_files.n_tokens).tolist() == expected_ids


def test_token_ids_use_minimum_bit_width_for_vocabulary(spark, tmp_path):
    docs_df = documents(spark, ["abc ab " * 3])
    tokenizer_path = write_tiny_tokenizer(tmp_path)
    token_files = write_token_files(
        docs_df, str(tmp_path / "tokens"), tokenizer_path, end_id=5
    )
    assert token_files.read(0, 16).tolist() == [0, 3, 6, 4, 6] * 3 + [5]
    assert len(token_files.blocks.first().payload) == 16 * 3 // 8
    with pytest.raises(InvalidSettingError, match="id 7"):
        write_token_files(docs_df, str(tmp_path / "other"), tokenizer_path, end_id=7)
