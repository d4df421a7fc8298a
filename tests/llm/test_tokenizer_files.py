"""Test tiktoken rank files and SentencePiece models against their reference libraries."""

from base64 import b64decode
from collections.abc import Callable
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor

from panelcast.errors import InvalidSettingError
from panelcast.llm.token_counts import count_tokens
from panelcast.llm.token_files import write_token_files
from panelcast.llm.tokenizing import SerializableTokenizer, resolve_tokenizer_path
from tests.comparing import assert_same_rows
from tests.llm.corpus import documents, generate_text, read_document_texts
from tests.llm.test_tokens import FRAGMENTS, counter_for

SENTENCEPIECE_MODEL = "piece_bpe_32k.model"
TOKENIZER_FILES = [
    "byte_bpe_50k.tiktoken",
    "byte_bpe_multi_50k.tiktoken",
    SENTENCEPIECE_MODEL,
]
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
FRAGMENT_STRATEGY = st.sampled_from(
    [*FRAGMENTS, "▁", "<s>", "<0x41>", " " * 15, "-" * 7, "aaa", "000"]
)


@cache
def original_encoder(name: str) -> Callable[[str], list[int]]:
    if name == SENTENCEPIECE_MODEL:
        return SentencePieceProcessor(model_file=resolve_tokenizer_path(name)).encode
    entries = map(
        bytes.split, Path(resolve_tokenizer_path(name)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in entries}
    return tiktoken.Encoding(
        name, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    ).encode_ordinary


def assert_matches_reference_tokenizer(name: str, texts: list[str]) -> None:
    counter = counter_for(name)
    text_array = pa.array(texts, pa.string())
    expected = list(map(original_encoder(name), texts))
    token_stream, _ = counter.vocabulary.encode(text_array, end_id=1)
    assert token_stream.tolist() == [token for ids in expected for token in [*ids, 1]]
    assert counter(text_array)["n_tokens"].tolist() == list(map(len, expected))


@pytest.mark.parametrize("name", TOKENIZER_FILES)
@settings(max_examples=300, deadline=None, database=None)
@given(
    texts=st.lists(st.lists(FRAGMENT_STRATEGY, max_size=20).map("".join), max_size=4)
)
def test_edge_case_texts_match_reference_token_ids(name, texts):
    assert_matches_reference_tokenizer(name, texts)


@pytest.mark.parametrize("name", TOKENIZER_FILES)
def test_sample_documents_match_reference_token_ids(name, chain_dir):
    assert_matches_reference_tokenizer(
        name, [text for _, text in read_document_texts(chain_dir)]
    )


def test_sentencepiece_model_counts_tokens_and_writes_15_bit_ids(spark, tmp_path):
    texts = [generate_text(1, 3000), "", None, "  語🙂 "]
    tokenizer_path = resolve_tokenizer_path(SENTENCEPIECE_MODEL)
    expected = [original_encoder(SENTENCEPIECE_MODEL)(text or "") for text in texts]
    docs_df = documents(spark, texts)
    counts_df = count_tokens(docs_df, tokenizer_path).select("doc_id", "n_tokens")
    assert_same_rows(counts_df, list(enumerate(map(len, expected))))

    assert counter_for(SENTENCEPIECE_MODEL).vocabulary.id_bits == 15
    stored_df = (
        write_token_files(docs_df, str(tmp_path / "ids"), tokenizer_path, 2)
        .documents()
        .orderBy("doc_id")
    )
    actual = [np.frombuffer(row.ids, "<u4").tolist() for row in stored_df.collect()]
    assert actual == [[*ids, 2] for ids in expected]


def test_rejects_model_that_normalises_text(monkeypatch):
    class LowercasingProcessor(SentencePieceProcessor):
        def encode(self, text: str) -> list[int]:
            return super().encode(text.lower())

    monkeypatch.setattr("sentencepiece.SentencePieceProcessor", LowercasingProcessor)
    with pytest.raises(InvalidSettingError, match="does not normalise"):
        SerializableTokenizer.load(resolve_tokenizer_path(SENTENCEPIECE_MODEL))
