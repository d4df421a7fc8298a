"""Brute-force reference implementations that compute the expected output of each corpus job."""

import math
import re
from collections import Counter, defaultdict
from functools import cache
from hashlib import sha256
from itertools import combinations, count, groupby

from tokenizers import Tokenizer

from panelcast.llm import licence_words, quality
from panelcast.llm.licence_texts import iter_known_texts
from panelcast.llm.long_licences import LONG_LICENCE_DIGESTS
from panelcast.llm.tokenizing import resolve_tokenizer_path

DocumentList = list[tuple[int | None, str]]


def _ascii_lower(text: str) -> str:
    return text.encode().lower().decode()


def _sha256_hex(text: str) -> str:
    return sha256(text.encode()).hexdigest()


def split_words(text: str) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text)


def word_statistics(text: str) -> tuple:
    words = split_words(text)
    lines = [line for line in text.split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        pos + i
        for pos, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for i in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 100 * len(repeated_positions) > 50 * len(words),
    )


def _passes_line_filter(line: str) -> bool:
    words = split_words(line)
    lowered = _ascii_lower(line)
    n_separators, n_symbol_runs = (
        len(re.findall(pattern, line, re.ASCII))
        for pattern in (quality.MENU_SEPARATOR_PATTERN, quality.SYMBOL_RUN_PATTERN)
    )
    is_menu = n_separators > 1 and (len(words) - n_separators) / (n_separators + 1) <= 4
    is_navigation = (
        re.sub(r"\A\W+|\W+\Z", "", lowered, flags=re.ASCII)
        in quality.NAVIGATION_PHRASES
    )
    is_boilerplate = any(
        re.search(rf"\b{phrase}\b", lowered) for phrase in quality.BOILERPLATE_PHRASES
    )
    final_chars = {word.rstrip("\"'”’»)]")[-1:] for word in words}
    has_sentence = final_chars & set(".!?:…।؟") or set(line) & set("。！？")
    is_symbol_heavy = n_symbol_runs > max(1, len(words) / 4)
    is_rejected = (
        is_menu
        or is_symbol_heavy
        or len(words) <= 30
        and (is_navigation or is_boilerplate)
    )
    return not words or bool(has_sentence) and not is_rejected


def quality_verdict(text: str) -> tuple[bool, int]:
    n_removed_chars = len(text) - len(
        "\n".join(filter(_passes_line_filter, text.split("\n")))
    )
    return (
        not word_statistics(text)[-1] and 10 * n_removed_chars <= 3 * len(text),
        n_removed_chars,
    )


@cache
def token_ids(text: str, tokenizer_name: str) -> list[int]:
    return _load_tokenizer(tokenizer_name).encode(text, add_special_tokens=False).ids


@cache
def _load_tokenizer(name: str) -> Tokenizer:
    return Tokenizer.from_file(resolve_tokenizer_path(name))


def shingles(text: str, size: int) -> set[tuple]:
    words = split_words(_ascii_lower(text))
    return {
        tuple(words[pos : pos + size])
        for pos in range(max(len(words) - size + 1, bool(words)))
    }


def links(sets: list[set], percent: int) -> list[tuple[int, int]]:
    overlaps = (
        (a, b, len(sets[a] & sets[b])) for a, b in combinations(range(len(sets)), 2)
    )
    return [
        (a, b)
        for a, b, overlap in overlaps
        if overlap
        and 100 * overlap >= percent * (len(sets[a]) + len(sets[b]) - overlap)
    ]


def components(nodes, edges) -> dict:
    """Map each node to the set of nodes in its connected component."""
    reachable = {node: {node} for node in nodes}
    for src, dst in edges:
        if reachable[src] is not reachable[dst]:
            reachable[src] |= reachable[dst]
            reachable.update(dict.fromkeys(reachable[dst], reachable[src]))
    return reachable


def similarity_groups(docs: DocumentList, size: int, percent: int) -> list[tuple]:
    shingle_sets = [shingles(text, size) for _, text in docs]
    reachable = components(range(len(docs)), links(shingle_sets, percent))
    return [
        (
            doc_id,
            len(shingle_sets[i]),
            min({docs[member][0] for member in reachable[i]} - {None}, default=None),
        )
        for i, (doc_id, _) in enumerate(docs)
    ]


def repeated_bytes(docs: DocumentList, size: int = 50) -> list[tuple]:
    encoded_docs = [(doc_id, text.encode()) for doc_id, text in docs]
    min_doc_id_by_window = {}
    for doc_id, data in sorted(doc for doc in encoded_docs if doc[0] is not None):
        for pos in range(len(data) - size + 1):
            min_doc_id_by_window.setdefault(data[pos : pos + size], doc_id)
    rows = []
    for doc_id, data in encoded_docs:
        removal_mask = bytearray(len(data))
        for pos in range(len(data) - size + 1):
            if (
                doc_id is not None
                and min_doc_id_by_window[data[pos : pos + size]] < doc_id
            ):
                removal_mask[pos : pos + size] = b"\1" * size
        deduplicated = bytes(
            byte for byte, is_removed in zip(data, removal_mask) if not is_removed
        )
        n_spans = sum(is_removed for is_removed, _ in groupby(removal_mask))
        rows.append(
            (
                doc_id,
                len(data),
                sum(removal_mask),
                n_spans,
                sha256(deduplicated).hexdigest(),
            )
        )
    return rows


def repeat_groups(texts: list[str], size: int = 50) -> list[tuple]:
    """Return the length and positions of each shared window, extended while all occurrences match."""
    encoded_texts = [text.encode() for text in texts]
    occurrences = defaultdict(list)
    for i, data in enumerate(encoded_texts):
        for pos in range(len(data) - size + 1):
            occurrences[data[pos : pos + size]].append((i, pos))

    def bytes_match(starts: list[tuple], offset: int) -> bool:
        in_bounds = all(0 <= pos + offset < len(encoded_texts[i]) for i, pos in starts)
        return (
            in_bounds
            and len({encoded_texts[i][pos + offset] for i, pos in starts}) == 1
        )

    groups, end_by_alignment = [], Counter()
    for starts in occurrences.values():
        alignment = tuple((i, pos - starts[0][1]) for i, pos in starts)
        if (
            starts[0][0] != starts[-1][0]
            and starts[0][1] >= end_by_alignment[alignment]
        ):
            low = next(
                offset for offset in count(0, -1) if not bytes_match(starts, offset - 1)
            )
            high = next(
                offset for offset in count(size) if not bytes_match(starts, offset)
            )
            end_by_alignment[alignment] = starts[0][1] + high
            groups.append((high - low, [(i, pos + low) for i, pos in starts]))
    return sorted(groups)


def benchmark_hits(docs: DocumentList, items: DocumentList) -> list[tuple]:
    def tokenize(text: str | None) -> tuple[str, ...]:
        return tuple(
            re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", _ascii_lower(text or ""))
        )

    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for pos in range(max(len(words) - 9, bool(words))):
            item_ids_by_ngram.setdefault(words[pos : pos + 10], set()).add(item_id)
    rows = []
    ngram_sizes = set(map(len, item_ids_by_ngram))
    for doc_id, text in docs:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for size in ngram_sizes:
            for pos in range(len(words) - size + 1):
                if words[pos : pos + size] in item_ids_by_ngram:
                    hit_positions.update(range(pos, pos + size))
                    matched_ids |= item_ids_by_ngram[words[pos : pos + size]] - {None}
        serialized_ids = ",".join(sorted(map(str, matched_ids)))
        rows.append(
            (
                doc_id,
                len(words),
                len(hit_positions),
                len(matched_ids),
                _sha256_hex(serialized_ids),
                bool(hit_positions),
            )
        )
    return rows


def find_pii_spans(text: str) -> list[tuple[str, int, int]]:
    def extract_digits(match: str) -> list[int]:
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(digits: list[int]) -> bool:
        doubled = [sum(divmod(2 * digit, 10)) for digit in digits[-2::-2]]
        return (sum(digits[::-2]) + sum(doubled)) % 10 == 0

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([\x20-]?[0-9])+",
            lambda match: 16 <= len(extract_digits(match)) <= 19
            and passes_luhn(extract_digits(match)),
        ),
        "phone": (
            r"\+[0-9][\x20().0-9-]+[0-9]",
            lambda match: 8 <= len(extract_digits(match)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


def summarize_pii(text: str) -> tuple:
    spans = find_pii_spans(text)
    counts = Counter(kind for kind, _, _ in spans)
    serialized_spans = ",".join(f"{kind}:{start}:{end}" for kind, start, end in spans)
    return *(counts[kind] for kind in ("email", "ip", "card", "phone")), _sha256_hex(
        serialized_spans
    )


def collocations(
    docs, top=2000, min_count=100, max_words=5, percent=100
) -> list[tuple]:
    """Return the top collocations per language, given ``docs`` as (language, text) pairs."""
    counts_by_lang = defaultdict(Counter)
    for lang, text in docs:
        for segment in re.split(r"[.,;:!?\x0A-\x0D]", _ascii_lower(text or "")):
            words = tuple(re.findall(r"[^\x20\x09]+", segment))
            counts_by_lang["und" if lang is None else lang].update(
                words[pos : pos + size]
                for size in range(1, max_words + 1)
                for pos in range(len(words) - size + 1)
            )
    rows = []
    for lang, counts in counts_by_lang.items():
        n_words = sum(freq for words, freq in counts.items() if len(words) == 1)
        candidates = {
            words
            for words, freq in counts.items()
            if len(words) > 1 and freq >= min_count
        }
        subsumed = {
            phrase[start:end]
            for phrase in candidates
            for start, end in combinations(range(len(phrase) + 1), 2)
            if end - start < len(phrase)
            and 100 * counts[phrase] >= percent * counts[phrase[start:end]]
        }
        scored = []
        for words in candidates - subsumed:
            freq, split_counts = counts[words], [
                (counts[words[:k]], counts[words[k:]]) for k in range(1, len(words))
            ]
            left, right = min(
                split_counts, key=lambda pair: 1000 * freq * n_words // math.prod(pair)
            )
            scored.append(
                (
                    " ".join(words),
                    freq,
                    left,
                    right,
                    n_words,
                    1000 * freq * n_words // (left * right),
                )
            )
        scored.sort(key=lambda row: (-row[-1], -row[1], row[0].encode()))
        rows += [(lang, rank, *row) for rank, row in enumerate(scored[:top], start=1)]
    return rows


def rank_documents_bm25(
    docs: DocumentList, items: DocumentList, top=50, k1=20, b=50
) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return re.findall(
            r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", _ascii_lower(text or "")
        )

    doc_term_freqs = [
        (doc_id, term_freqs)
        for doc_id, text in docs
        if (term_freqs := Counter(tokenize(text)))
    ]
    doc_freqs = Counter(term for _, term_freqs in doc_term_freqs for term in term_freqs)
    n_terms = sum(term_freqs.total() for _, term_freqs in doc_term_freqs)
    query_terms = defaultdict(set)
    for item_id, text in items:
        query_terms[item_id].update(tokenize(text))

    def bm25_score(term_freqs: Counter, terms: set[str]) -> int:
        length_norm = 100 - b + b * term_freqs.total() * len(doc_term_freqs) // n_terms
        return sum(
            math.floor(
                1000
                * math.log((2 * len(doc_term_freqs) + 2) / (2 * doc_freqs[term] + 1))
            )
            * (10**9 * term_freqs[term] // (1000 * term_freqs[term] + k1 * length_norm))
            for term in terms & term_freqs.keys()
        )

    rows = []
    for item_id, terms in query_terms.items():
        scored = [
            (doc_id, score)
            for doc_id, term_freqs in doc_term_freqs
            if (score := bm25_score(term_freqs, terms))
        ]
        scored.sort(key=lambda hit: (-hit[1], hit[0] is None, hit[0] or 0))
        rows += [
            (item_id, rank, *hit) for rank, hit in enumerate(scored[:top], start=1)
        ]
    return rows


def _strip_copyright_statements(text: str) -> str:
    """Remove copyright statements by scanning each word along with its preceding separator."""
    parts = re.split(r"([^\W_]+)", text)
    separators, words = parts[::2], [*parts[1::2], ""]

    def matches_phrase(pos: int, phrases) -> bool:
        return any(
            words[pos : pos + len(phrase.split())] == phrase.split()
            for phrase in phrases
        )

    def is_copyright_marker(pos: int) -> bool:
        return words[pos] == "copyright" and not matches_phrase(
            pos + 1, licence_words.PROSE_AFTER_COPYRIGHT
        )

    def continues_sentence(pos: int) -> bool:
        prev_word = words[pos - 1]
        is_abbreviation = (
            prev_word in licence_words.ABBREVIATIONS
            or len(prev_word) == 1
            and prev_word.isalpha()
        )
        separator = (
            separators[pos].removeprefix(".") if is_abbreviation else separators[pos]
        )
        return bool(words[pos]) and not re.search(r"[.!?]\s", separator, re.ASCII)

    output_parts, pos = [], 0
    while pos < len(words):
        is_copyright_symbol = (
            words[pos] == "c" and separators[pos][-1] + separators[pos + 1][0] == "()"
        )
        if not (
            is_copyright_marker(pos)
            or is_copyright_symbol
            and re.match("[0-9]{4}", words[pos + 1])
        ):
            output_parts.append(separators[pos] + words[pos])
            pos += 1
            continue
        output_parts.append(separators[pos] + ". ")
        pos += 1
        while continues_sentence(pos) and re.fullmatch("c|[0-9]+", words[pos]):
            pos += 1
        end = pos
        while (
            continues_sentence(end)
            and not is_copyright_marker(end)
            and not matches_phrase(end, licence_words.LICENCE_OPENING_WORDS)
        ):
            end += 1
        pos = end if end - pos <= 24 else pos
        pos += 3 * bool(matches_phrase(pos, ["all rights reserved"]) and words[pos + 3])
    return "".join(output_parts)


def canonicalize_text(text: str) -> str:
    expanded = f". {text.lower()} ".replace("&", " and ").replace(
        "©", " copyright (c) "
    )
    words, clause_prefix = [], []
    for token in split_words(_strip_copyright_statements(expanded)):
        is_list_marker = re.fullmatch(
            r"\(?([0-9]{1,2}[.)]|[a-z]\)|[ivx]{2,4}[.)])", token
        )
        if is_list_marker and clause_prefix in ([], ["and"], ["or"]):
            clause_prefix = ["its number"]
        else:
            words += re.findall(r"[^\W_]+", token)
            clause_prefix = re.findall(
                r"[^\W_]+", re.split("[.:;]", " ".join([*clause_prefix, token]))[-1]
            )
            del clause_prefix[2:]
    normalized = f" {' '.join(words)} "
    for variant, canonical in licence_words.EQUIVALENT_SPELLINGS.items():
        while f" {variant} " in normalized:
            normalized = normalized.replace(f" {variant} ", f" {canonical} ")
    for before, after in licence_words.HOLDER_DELIMITERS:
        normalized = re.sub(
            rf"(?<= {before})( \S+){{1,12}}?(?= {after} )", " the holder", normalized
        )
    return normalized.strip()


@cache
def _licences_by_digest() -> dict[str, str]:
    short_licences = {
        _sha256_hex(canonicalize_text(text)): licence
        for licence, text in iter_known_texts()
    }
    return short_licences | {
        digest: licence for licence, digest in LONG_LICENCE_DIGESTS
    }


def scan_licence(text: str) -> tuple:
    digest = _sha256_hex(canonicalize_text(text))
    known_licences = _licences_by_digest()
    segments = [text] if digest in known_licences else re.split("[\r\n]", text)
    matched_licences = {
        known_licences.get(_sha256_hex(canonicalize_text(segment)))
        for segment in segments
    }
    return digest, known_licences.get(digest), sorted(matched_licences - {None})
