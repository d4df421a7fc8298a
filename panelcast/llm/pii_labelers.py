"""Labeling functions that vote on whether a span is PII, and feature extraction for spans.

A labeler returns 1 for PII, -1 for not PII and 0 to abstain. Individual labelers may be noisy.
"""

import re
from collections.abc import Callable, Container, Iterator
from typing import NamedTuple, Self
from zlib import crc32

from panelcast.llm import pii_words
from panelcast.llm.pii_patterns import (
    BASE_PII_KINDS,
    PII_KINDS,
    Span,
    extract_digits,
    passes_luhn,
)

CONTEXT_CHARS = 40
CONTEXT_WORDS = 3
# Number of hash buckets for the words and suffixes in and around a name.
N_LEXICAL_BUCKETS = 2**16

_WORD_PATTERN = re.compile(r"[^\W\d_]+")
_TOKEN_PATTERN = re.compile(r"\w+|\S")
_STRICT_FORMATS = {
    "masked_email": re.compile(r".*\W[a-z]{2,6}"),
    "ipv6": re.compile(r"[23fF]\w{3}:.*"),
    "local_phone": re.compile(r"\(\d{3}\) ?\d{3}-\d{4}|\d{3}([.-])\d{3}\1\d{4}"),
    "secret": re.compile(r"A[KS]IA[A-Z2-7]{16}|gh[op]_[A-Za-z\d]{36}|AIza[\w-]{35}"),
}
_NAME_MARKER_PATTERN = re.compile(r" [A-Z]\. | (?:bin|van) |\b(?:Ma?c|O['’])[A-Z]")
_PLACEHOLDER_PATTERN = re.compile(
    r"(\w)(?:\W*\1)+|[$<{].*|\*+|.*(?:changeme|example|xxxx|your).*", re.I
)


class Mention(NamedTuple):
    """A span's text and its context. ``words``, ``lead`` and ``beside`` are lowercase.

    ``beside`` holds the tokens (words or punctuation) immediately before and after the span.
    """

    kind: str
    text: str
    words: list[str]
    before: str
    lead: list[str]
    after: str
    beside: tuple[str, str]
    has_everyday_word: bool

    @classmethod
    def of(cls, text: str, span: Span, doc_words: Container[str] = ()) -> Self:
        """Extract a span and its context. ``doc_words`` are the text's words in original case."""
        span_text = text[span.start : span.end]
        after = text[span.end : span.end + CONTEXT_CHARS]
        before = text[max(span.start - CONTEXT_CHARS, 0) : span.start]
        words = _WORD_PATTERN.findall(span_text.lower())
        left_words = _WORD_PATTERN.findall(before.lower())[-CONTEXT_WORDS:]
        adjacent_tokens = (
            _TOKEN_PATTERN.findall(f".{before.lower()}")[-1],
            _TOKEN_PATTERN.search(f"{after.lower()}.")[0],
        )
        has_common_word = any(
            word in doc_words and word not in pii_words.NAME_PARTICLES
            for word in words
            if word[1:]
        )
        return cls(
            span.kind,
            span_text,
            words,
            before,
            left_words,
            after[:1],
            adjacent_tokens,
            has_common_word,
        )

    @property
    def is_announced(self) -> bool:
        """Whether the preceding words include a cue word for this PII kind."""
        return not pii_words.CUES_BY_KIND[self.kind].isdisjoint(self.lead)


def extract_mentions(text: str, spans: list[Span]) -> Iterator[Mention]:
    """Build a mention for each span in the text."""
    doc_words = (
        set(text.split()) if any(span.kind == "person" for span in spans) else ()
    )
    return (Mention.of(text, span, doc_words) for span in spans)


def strict_format(mention: Mention) -> int:
    """Regex: vote for spans that exactly match the standard format of their kind."""
    pattern = _STRICT_FORMATS.get(mention.kind)
    return int(
        mention.kind in BASE_PII_KINDS
        or bool(pattern and pattern.fullmatch(mention.text))
    )


def check_digits(mention: Mention) -> int:
    """Regex: vote for numbers that pass checksum or format validation, and against those that fail."""
    normalized = re.sub("[ -]", "", mention.text)
    if mention.kind == "national_id":
        is_valid = re.fullmatch(
            r"(?!000|666|9)\d{3}(?!00)\d\d(?!0000)\d{4}", normalized
        )
    elif mention.kind == "account" and normalized[0].isalpha():
        is_valid = (
            int("".join(str(int(char, 36)) for char in normalized[4:] + normalized[:4]))
            % 97
            == 1
        )
    elif mention.kind in ("account", "card"):
        is_valid = passes_luhn(normalized)
    else:
        return 0
    return 1 if is_valid else -1


def placeholder(mention: Mention) -> int:
    """Regex: vote against placeholder values."""
    return -bool(
        mention.kind not in BASE_PII_KINDS
        and _PLACEHOLDER_PATTERN.fullmatch(mention.text)
    )


def randomness(mention: Mention) -> int:
    """Regex: vote for secrets with varied letters and digits, and against plain words or numbers."""
    if mention.kind != "secret":
        return 0
    is_mixed = mention.words and extract_digits(mention.text)
    return int(len(set(mention.text)) >= 7) if is_mixed else -1


def name_form(mention: Mention) -> int:
    """Regex: vote for names with an initial or a typical family name prefix or suffix."""
    if mention.kind != "person":
        return 0
    has_suffix = len(mention.words[-1]) > 5 and mention.words[-1].endswith(
        pii_words.FAMILY_NAME_SUFFIXES
    )
    return int(has_suffix or bool(_NAME_MARKER_PATTERN.search(mention.text)))


def given_name(mention: Mention) -> int:
    """Gazetteer: vote for names that start with a known given name."""
    return int(mention.kind == "person" and mention.words[0] in pii_words.GIVEN_NAMES)


def family_name(mention: Mention) -> int:
    """Gazetteer: vote for names that end with a known family name."""
    return int(mention.kind == "person" and mention.words[-1] in pii_words.FAMILY_NAMES)


def impersonal_word(mention: Mention) -> int:
    """Gazetteer: vote against names that contain a non-person word or a repeated word."""
    words = set(mention.words)
    is_implausible = len(words) < len(mention.words) or not words.isdisjoint(
        pii_words.NON_PERSON_WORDS
    )
    return -(mention.kind == "person" and is_implausible)


def street_type(mention: Mention) -> int:
    """Gazetteer: vote for addresses that contain a street type, and against those that do not."""
    if mention.kind != "address":
        return 0
    return -1 if pii_words.STREET_TYPES.isdisjoint(mention.words[1:]) else 1


def key_prefix(mention: Mention) -> int:
    """Gazetteer: vote for secrets that start with a known API key prefix."""
    return int(
        mention.kind == "secret" and mention.text.startswith(pii_words.API_KEY_PREFIXES)
    )


def cue(mention: Mention) -> int:
    """Context: vote for spans preceded by a cue word for their kind."""
    return int(mention.is_announced)


def counter_cue(mention: Mention) -> int:
    """Context: vote against spans preceded by a negative cue, such as "version" or "checksum"."""
    return -(not pii_words.NEGATIVE_CUES.isdisjoint(mention.lead[-2:]))


def everyday_word(mention: Mention) -> int:
    """Context: vote against names with a word also seen in lowercase or with a common-word suffix."""
    has_suffix = any(
        word.endswith(pii_words.COMMON_WORD_SUFFIXES) for word in mention.words
    )
    return -(mention.kind == "person" and (mention.has_everyday_word or has_suffix))


def acts_as_person(mention: Mention) -> int:
    """Context: vote for names next to a person cue, and against those after a non-person cue."""
    if mention.kind != "person":
        return 0
    prev_token, next_token = mention.beside
    has_person_cue = (
        prev_token in pii_words.PERSON_LEFT_CUES
        or next_token in pii_words.PERSON_RIGHT_CUES
    )
    return has_person_cue - (prev_token in pii_words.NON_PERSON_LEFT_CUES)


def unannounced_name(mention: Mention) -> int:
    """Context: vote against capitalised phrases with no supporting vote, as most are not names."""
    name_labelers = cue, given_name, family_name, name_form, acts_as_person
    return -(
        mention.kind == "person"
        and all(labeler(mention) < 1 for labeler in name_labelers)
    )


def unannounced_date(mention: Mention) -> int:
    """Context: vote against dates with no birth cue, as only dates of birth count as PII."""
    return -(mention.kind == "birth_date" and not mention.is_announced)


def unannounced_value(mention: Mention) -> int:
    """Context: vote against values with no cue or API key prefix, as most are not secrets."""
    return -(
        mention.kind == "secret"
        and not mention.is_announced
        and not key_prefix(mention)
    )


# Maps each labeler to its prior reliability.
LABELERS: dict[Callable[[Mention], int], float] = {
    strict_format: 0.9,
    check_digits: 0.9,
    placeholder: 0.95,
    randomness: 0.7,
    name_form: 0.8,
    given_name: 0.85,
    family_name: 0.85,
    impersonal_word: 0.9,
    street_type: 0.9,
    key_prefix: 0.9,
    cue: 0.9,
    counter_cue: 0.9,
    everyday_word: 0.85,
    acts_as_person: 0.85,
    unannounced_name: 0.8,
    unannounced_date: 0.9,
    unannounced_value: 0.85,
}


def votes(mention: Mention) -> tuple[int, ...]:
    """Return the vote of each labeler in ``LABELERS``."""
    return tuple(labeler(mention) for labeler in LABELERS)


# Vote pattern of a name for which no labeler has evidence.
UNKNOWN_NAME_VOTES = tuple(-(labeler is unannounced_name) for labeler in LABELERS)


def wording(mention: Mention) -> tuple[int, ...]:
    """Return hashed features for a name's first and last words, their suffixes and adjacent tokens.

    Gazetteer words map to feature 0, which means "no feature". They would otherwise leak the label,
    and the model would learn nothing from the remaining features.
    """
    if mention.kind != "person":
        return ()
    first = "" if given_name(mention) else mention.words[0]
    last = "" if family_name(mention) else mention.words[-1]
    features = enumerate((first, last, first[-2:], last[-3:], *mention.beside))
    return tuple(
        crc32(f"{slot} {value}".encode()) % N_LEXICAL_BUCKETS if value else 0
        for slot, value in features
    )


def traits(mention: Mention) -> tuple[int, ...]:
    """Return binary kind, shape and context features that help the classifier generalise."""
    text = mention.text
    before = mention.before.rstrip(" ")
    flags = (
        *(mention.kind == kind for kind in PII_KINDS),
        len(text) >= 12,
        len(text) >= 24,
        2 * len(extract_digits(text)) > len(text),
        text.isupper(),
        text.islower(),
        " " in text,
        "-" in text,
        before[-1:] in ".!?\n",
        before.endswith((":", "=")),
        before.endswith(('"', "'")),
        mention.after in ",.;\n",
    )
    return tuple(map(int, flags))


N_SPAN_FEATURES = len(traits(Mention.of("", Span(PII_KINDS[0], 0, 0))))
N_LEXICAL_FEATURES = len(wording(Mention.of("N", Span("person", 0, 1))))
