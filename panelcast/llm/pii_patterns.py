"""Pattern-based detection of validated and candidate PII spans. Offsets are in code points.

Every pattern runs in time linear in the text length. A cheap vectorised prefilter is applied to the
whole column first, so most texts never reach Python's regex engine.
"""

import re
import string
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from panelcast.llm.pii_words import (
    GIVEN_NAMES,
    NAME_LEADING_WORDS,
    NAME_PARTICLES,
    TITLES,
)

BASE_PII_KINDS = ("email", "ip", "card", "phone")


class Span(NamedTuple):
    """A PII span of the given kind, covering the half-open range ``[start, end)``."""

    kind: str
    start: int
    end: int


def extract_digits(text: str) -> str:
    """Return only the ASCII digits in the text."""
    return re.sub("[^0-9]", "", text)


def passes_luhn(digits: str) -> bool:
    """Return whether a payment card number passes the Luhn checksum."""
    weighted = (
        int(digit) * (1 + index % 2) for index, digit in enumerate(reversed(digits))
    )
    return sum(value - 9 * (value > 9) for value in weighted) % 10 == 0


def _is_ip(text: str) -> bool:
    octets = (octet.lstrip("0") or "0" for octet in text.split("."))
    return all(len(octet) <= 3 and int(octet) <= 255 for octet in octets)


def _is_card(text: str) -> bool:
    return 16 <= len(digits := extract_digits(text)) <= 19 and passes_luhn(digits)


def _is_phone(text: str) -> bool:
    return 8 <= len(extract_digits(text)) <= 15


_LOCAL_PART_CHARACTERS = string.ascii_letters + string.digits + "._%+-"
_DOMAIN_PATTERN = re.compile(r"@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++")


def _find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Yield email offsets, matching the domain before the local part to avoid rescanning long words."""
    cursor = 0
    for domain in _DOMAIN_PATTERN.finditer(text):
        prefix = text[cursor : domain.start()]
        start = cursor + len(prefix.rstrip(_LOCAL_PART_CHARACTERS))
        cursor = domain.start()
        if start < domain.start():
            yield start, domain.end()
            cursor = domain.end()


_LATIN_LETTERS = [chr(code) for code in (*range(128), *range(0xC0, 0x180))]
_UPPER, _LOWER = (
    "".join(filter(predicate, _LATIN_LETTERS))
    for predicate in (str.isupper, str.islower)
)
_CAPITALISED_WORD_PATTERN = f"(?:Ma?c|[DO]['’])?[{_UPPER}][{_LOWER}]{{1,24}}"
_NEXT_NAME_PATTERN = rf"(?: [A-Z]\.)?(?: (?:{'|'.join(NAME_PARTICLES)})){{0,2}}[ -]{_CAPITALISED_WORD_PATTERN}"
_CAPITALISED_RUN_PATTERN = f"{_CAPITALISED_WORD_PATTERN}(?:{_NEXT_NAME_PATTERN})+"
_FULL_NAME_PATTERN = re.compile(
    f"{_CAPITALISED_WORD_PATTERN}(?:{_NEXT_NAME_PATTERN}){{1,2}}"
)


def _names(text: str) -> Iterator[tuple[int, int]]:
    """Yield the offsets of candidate names in each run of capitalised words.

    A candidate starts at each known given name. If the run has none, it starts at the beginning of
    the run, skipping leading words such as "Yesterday" or "Judge".
    """
    for run in re.finditer(_CAPITALISED_RUN_PATTERN, text):
        words = {
            word.start(): word[0].lower()
            for word in re.finditer(_CAPITALISED_WORD_PATTERN, run[0])
        }
        given_name_starts = [
            start for start, word in words.items() if word in GIVEN_NAMES
        ]
        for start in (
            given_name_starts
            or [
                offset
                for offset, word in words.items()
                if word not in NAME_LEADING_WORDS
            ][:1]
        ):
            if name := _FULL_NAME_PATTERN.match(text, run.start() + start):
                yield name.span()


class _SpanDetector(NamedTuple):
    kind: str
    condition: str
    find: Callable[[str], Iterator[tuple[int, int]]]


def _make_regex_detector(
    kind: str, pattern: str, is_valid: Callable = bool, prefilter: str = ""
) -> _SpanDetector:
    """Build a detector that yields each valid match's offsets, or its capture group's if it has one."""
    compiled = re.compile(pattern, re.ASCII)

    def find(text: str) -> Iterator[tuple[int, int]]:
        return (
            match.span(compiled.groups)
            for match in compiled.finditer(text)
            if is_valid(match[0])
        )

    return _SpanDetector(kind, prefilter or pattern, find)


_DETECTORS = (
    _SpanDetector("email", "@", _find_emails),
    _make_regex_detector(
        "ip", r"\d(?<!\d\d)\d*+(?:\.\d++){3}", _is_ip, r"\d\.\d+\.\d+\.\d"
    ),
    _make_regex_detector("card", r"\d(?:[ -]?\d)++", _is_card, r"\d(?:[ -]?\d){15}"),
    _make_regex_detector("phone", r"\+\d[ ().\d-]+\d", _is_phone),
    _make_regex_detector(
        "masked_email",
        r"\b[\w.]{1,40} ?[\[(]at[\])] ?\w+(?:(?:\.| ?[\[(]dot[\])] ?)\w+)+",
    ),
    _make_regex_detector("ipv6", r"\b(?:[0-9A-Fa-f]{1,4}:){7}[0-9A-Fa-f]{1,4}\b"),
    _make_regex_detector(
        "account", r"\b[A-Z]{2}\d\d(?: ?[A-Z\d]{4}){2,7}(?: ?[A-Z\d]{1,3})?\b"
    ),
    _make_regex_detector("account", r"\b(?:\d{16,19}|\d(?:[ -]?\d){12,14})\b"),
    _make_regex_detector("national_id", r"\b\d{3}-\d\d-\d{4}\b"),
    _make_regex_detector(
        "local_phone", r"(?:\(\d{2,4}\) ?|\b\d{2,4}[ .-])\d{3,4}[ .-]\d{3,4}\b"
    ),
    _make_regex_detector(
        "birth_date", r"\b(?:\d{4}-\d\d-\d\d|\d\d?[./]\d\d?[./]\d{4})\b"
    ),
    _make_regex_detector(
        "secret", r"\b(?:[A-Z\d]{16,}|[\da-f]{24,}|[a-z]{2,6}[_-][\w-]{20,})\b"
    ),
    _make_regex_detector(
        "secret",
        r"""[:=] {0,3}["']?([\w!#$%&*+@^~{<-][\w!#$%&*+@^~{}<>/=.-]{4,}[\w!=}>])""",
    ),
    _make_regex_detector(
        "address", rf"\b\d{{1,5}}(?: {_CAPITALISED_WORD_PATTERN}){{2,4}}"
    ),
    _make_regex_detector(
        "person",
        rf"\b(?i:{'|'.join(TITLES)})\.? ({_CAPITALISED_WORD_PATTERN}(?: {_CAPITALISED_WORD_PATTERN})?)",
    ),
    _SpanDetector("person", _CAPITALISED_RUN_PATTERN, _names),
)

PII_KINDS = tuple(dict.fromkeys(detector.kind for detector in _DETECTORS))


def find_spans(texts: pa.Array) -> Iterator[tuple[int, str, list[Span]]]:
    """Yield (row index, text, spans) for each text that passes a prefilter.

    Spans are sorted by kind, then start. Spans of the ``BASE_PII_KINDS`` are validated and do not
    overlap within a kind. All others are only candidates.
    """
    masks = (
        pc.match_substring_regex(texts, detector.condition) for detector in _DETECTORS
    )
    passes_prefilter = np.array(
        [mask.fill_null(False).to_numpy(zero_copy_only=False) for mask in masks]
    )
    for row in np.flatnonzero(passes_prefilter.any(axis=0)).tolist():
        text = texts[row].as_buffer().to_pybytes().decode(errors="replace")
        detectors = (
            _DETECTORS[index] for index in np.flatnonzero(passes_prefilter[:, row])
        )
        spans = {
            Span(detector.kind, *offsets)
            for detector in detectors
            for offsets in detector.find(text)
        }
        yield row, text, sorted(
            spans, key=lambda span: (PII_KINDS.index(span.kind), span.start, -span.end)
        )
