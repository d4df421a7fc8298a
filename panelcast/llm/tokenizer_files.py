"""Load Hugging Face, tiktoken and SentencePiece files as ``tokenizers`` JSON definitions.

tiktoken rank files and SentencePiece models have no merge list. Both merge the adjacent pair that
forms the best-ranked token, so merges are derived from every two-way split of each token, in rank
order.
"""

from base64 import b64decode
from collections.abc import Mapping
from itertools import count, product
from pathlib import Path

from tokenizers import Regex, Tokenizer, models, normalizers, pre_tokenizers

from panelcast.errors import InvalidSettingError

# SentencePiece's replacement character for a space.
METASPACE = "▁"


def _derive_merges(ranks: Mapping[str, float]) -> list[tuple[str, str]]:
    """Return all token pairs that merge into a token, sorted by rank, then longest left token."""
    splits = ((token[:i], token[i:]) for token in ranks for i in range(1, len(token)))
    pairs = [
        (left, right) for left, right in splits if left in ranks and right in ranks
    ]
    return sorted(pairs, key=lambda pair: (ranks["".join(pair)], -len(pair[0])))


def _load_tiktoken(path: str) -> Tokenizer:
    """Load a byte-level BPE. Rank files have no split pattern, so the GPT-2 pattern is used."""
    alphabet = set(pre_tokenizers.ByteLevel.alphabet())
    unused_code_points = count(256)
    byte_to_unicode = {
        byte: next(unused_code_points)
        for byte in range(256)
        if chr(byte) not in alphabet
    }
    entries = (line.split() for line in Path(path).read_bytes().splitlines() if line)
    ranks = {
        b64decode(token).decode("latin-1").translate(byte_to_unicode): int(rank)
        for token, rank in entries
    }
    tokenizer = Tokenizer(models.BPE(ranks, _derive_merges(ranks), ignore_merges=True))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=False)
    return tokenizer


def _load_sentencepiece(path: str) -> Tokenizer:
    """Load a BPE with byte fallback. Other model types fail a parity check with SentencePiece."""
    # Import lazily: only this format needs the package, so other operators work without it.
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_file=path)
    vocab = {
        processor.id_to_piece(token_id): token_id for token_id in range(len(processor))
    }
    reserved_checks = (processor.is_byte, processor.is_control, processor.is_unknown)
    ranks = {
        piece: -processor.get_score(token_id)
        for piece, token_id in vocab.items()
        if not any(is_reserved(token_id) for is_reserved in reserved_checks)
    }
    tokenizer = Tokenizer(models.BPE(vocab, _derive_merges(ranks), byte_fallback=True))
    tokenizer.normalizer = normalizers.Sequence(
        [normalizers.Prepend(METASPACE), normalizers.Replace(" ", METASPACE)]
    )
    word_pattern = Regex(f"{METASPACE}+[^{METASPACE}]*")
    tokenizer.pre_tokenizer = pre_tokenizers.Split(word_pattern, "isolated")

    edge_cases = map(
        "".join, product(("The", "ﬁ", "Ａ", "\U0010ffff"), (" ", " " * 40, "\n\t"))
    )
    sample = "".join([*edge_cases, *ranks]).replace(METASPACE, " ")
    if tokenizer.encode(sample).ids != processor.encode(sample):
        raise InvalidSettingError(
            f"{path} must be a BPE model with byte fallback that does not normalise text"
        )
    return tokenizer


_CONVERTERS = {".model": _load_sentencepiece, ".tiktoken": _load_tiktoken}


def read_tokenizer_json(path: str) -> str:
    """Return a tokenizer file's JSON definition, inferring the format from its extension."""
    converter = _CONVERTERS.get(Path(path).suffix)
    return (
        converter(path).to_str()
        if converter
        else Path(path).read_text(encoding="utf-8")
    )
