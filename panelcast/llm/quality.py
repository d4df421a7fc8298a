"""Line-level quality filtering using only native Spark expressions, with no shuffle.

Each line is checked against punctuation, navigation and boilerplate rules, and failing lines are
removed. A document is rejected if cleaning removes too much of its text, or if the original is too
short or too repetitive. See Raffel et al. (JMLR 2020) and Penedo et al. (NeurIPS 2023).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.documents import bind_once, transform_preserving_schema
from panelcast.llm.tasks import expand_struct
from panelcast.llm.words import WORD

SYMBOL_PATTERN = r"[#*$%&|<>]"

# Punctuation that ends a sentence or introduces a list in Latin, Indic, Arabic and East Asian scripts.
SENTENCE_END_PATTERN = r"""[.!?:…।؟]["'”’»)\]]*+(?:\s|$)|[。！？]"""
# Consecutive symbols, which are unusual in prose.
SYMBOL_RUN_PATTERN = r"[#*$%&|<>!?~=_^]{2,}"
# Separators between menu or breadcrumb entries.
MENU_SEPARATOR_PATTERN = r"\s[|>/»›·•]\s"
# Navigation phrases must match the whole line; boilerplate phrases match anywhere in a short line.
NAVIGATION_PHRASES = (
    "back to top",
    "click here",
    "contact us",
    "log in",
    "log out",
    "next page",
    "previous page",
    "read more",
    "share this",
    "sign in",
    "sign up",
    "skip to content",
    "skip to main content",
)
BOILERPLATE_PHRASES = (
    "accept cookies",
    "all rights reserved",
    "cookie policy",
    "enable javascript",
    "javascript is disabled",
    "lorem ipsum",
    "privacy policy",
    "subscribe to our newsletter",
    "terms of service",
    "terms of use",
    "use cookies",
    "uses cookies",
)

LINE_RULES = ("navigation", "boilerplate", "punctuation")


@dataclass(frozen=True)
class QualityRules:
    """Thresholds for the quality rules. Ratios are given as percentages.

    A line is a menu if it has two or more separators and at most ``menu_entry_words`` words per
    entry. It is boilerplate if it contains a known phrase and has at most ``notice_words`` words.
    It fails the punctuation rule if it has no sentence-ending punctuation, or if it has two or more
    symbol runs and their count exceeds ``max_clutter`` percent of its word count.
    """

    min_words: int = 50
    max_repeated: int = 50
    max_lost: int = 30
    max_clutter: int = 25
    menu_entry_words: int = 4
    notice_words: int = 30


def _first_failed_rule(line: Column, rules: QualityRules) -> Column:
    """Return the first rule a line fails, or null. Lines with no words pass as paragraph breaks."""

    def classify_line(counts: Column) -> Column:
        n_words = counts[0]
        n_separators = counts[1]
        n_symbol_runs = counts[2]
        is_short = n_words <= rules.notice_words
        is_menu = (n_separators >= 2) & (
            n_words - n_separators <= rules.menu_entry_words * (n_separators + 1)
        )
        is_nav_phrase = is_short & line.rlike(
            rf"(?i)^\W*+(?:{'|'.join(NAVIGATION_PHRASES)})\W*+$"
        )
        is_boilerplate = is_short & line.rlike(
            rf"(?i)\b(?:{'|'.join(BOILERPLATE_PHRASES)})\b"
        )
        is_symbol_heavy = (n_symbol_runs >= 2) & (
            100 * n_symbol_runs > rules.max_clutter * n_words
        )
        return (
            F.when(n_words == 0, F.lit(None))
            .when(is_menu | is_nav_phrase, "navigation")
            .when(is_boilerplate, "boilerplate")
            .when(is_symbol_heavy | ~line.rlike(SENTENCE_END_PATTERN), "punctuation")
        )

    counts = [
        F.regexp_count(line, F.lit(pattern))
        for pattern in (WORD, MENU_SEPARATOR_PATTERN, SYMBOL_RUN_PATTERN)
    ]
    return bind_once(F.array(*counts).cast("array<bigint>"), classify_line)


def _clean_lines(lines: Column, rules: QualityRules) -> Column:
    """Return a struct of the cleaned text and the number of lines removed by each rule."""

    def build_result(line_failures: Column) -> Column:
        valid_lines = F.zip_with(
            lines, line_failures, lambda line, rule: F.when(rule.isNull(), line)
        )
        failed_rules = F.array_compact(line_failures)
        return F.struct(
            F.array_join(valid_lines, "\n").alias("clean_text"),
            *(
                (F.size(failed_rules) - F.size(F.array_remove(failed_rules, rule)))
                .cast("bigint")
                .alias(f"n_{rule}_lines")
                for rule in LINE_RULES
            ),
        )

    return bind_once(
        F.transform(lines, lambda line: _first_failed_rule(line, rules)), build_result
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by a trigram that occurs more than once.

    Sorting makes duplicate trigrams adjacent, which keeps the cost near linear for long texts.
    """
    n_trigrams = F.size(words) - 2
    trigrams = F.transform(
        F.sequence(F.lit(0), n_trigrams - 1),
        lambda i: F.struct(
            F.concat_ws(" ", words[i], words[i + 1], words[i + 2]).alias("words"),
            i.alias("at"),
        ),
    )

    def count_covered_words(sorted_trigrams: Column) -> Column:
        def is_duplicate(trigram: Column, index: Column) -> Column:
            prev_words, next_words = (
                F.get(sorted_trigrams, index + offset)["words"] for offset in (-1, 1)
            )
            return (trigram["words"] == prev_words) | (trigram["words"] == next_words)

        starts = F.filter(sorted_trigrams, is_duplicate)["at"]
        positions = F.flatten(F.transform(starts, lambda i: F.array(i, i + 1, i + 2)))
        return F.size(F.array_distinct(positions))

    return F.when(
        n_trigrams > 1, bind_once(F.sort_array(trigrams), count_covered_words)
    ).otherwise(0)


def _compute_text_stats(text: Column) -> Column:
    lines_with_words = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))

    def build_stats(words: Column) -> Column:
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.array_join(words, "")),
            "n_symbols": F.regexp_count(text, F.lit(SYMBOL_PATTERN)),
            "n_dup_lines": bind_once(
                lines_with_words, lambda x: F.size(x) - F.size(F.array_distinct(x))
            ),
            "n_repeat_words": _count_repeated_words(words),
        }
        return F.struct(
            *(value.cast("bigint").alias(name) for name, value in counts.items())
        )

    return bind_once(F.regexp_extract_all(text, F.lit(WORD), 0), build_stats)


def evaluate_quality(
    docs: DataFrame, rules: QualityRules = QualityRules()
) -> DataFrame:
    """Add text statistics, ``clean_text`` and a boolean ``kept`` flag to each document.

    The statistics describe the original text: ``n_words``, ``word_chars``, ``n_symbols``,
    ``n_dup_lines`` and ``n_repeat_words``. ``base_failed`` flags documents that are too short or
    too repetitive. ``n_<rule>_lines`` and ``n_lost_chars`` report what cleaning removed.

    Null text is treated as empty and rejected as too short. Long texts are not truncated, and
    values exactly at a threshold pass. Duplicate rows get identical results, other columns are
    preserved unless an output column has the same name, and empty input gives an empty result.
    """
    text = F.coalesce("text", F.lit(""))
    cleaning_result = bind_once(
        F.split(text, "\n"), lambda lines: _clean_lines(lines, rules)
    )
    stats_df = expand_struct(
        expand_struct(docs, _compute_text_stats(text)), cleaning_result
    )

    n_words = F.col("n_words")
    n_chars = F.length(text).cast("bigint")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeated * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    n_lost_chars = n_chars - F.length("clean_text")
    return stats_df.withColumns(
        {
            "n_lost_chars": n_lost_chars,
            "base_failed": base_failed,
            "kept": ~base_failed & (100 * n_lost_chars <= rules.max_lost * n_chars),
        }
    )


def clean_documents(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Return the documents that pass :func:`evaluate_quality`, with failing lines removed."""

    def filter_and_clean(df: DataFrame) -> DataFrame:
        return (
            evaluate_quality(df, rules)
            .filter("kept")
            .withColumn("text", F.col("clean_text"))
        )

    return transform_preserving_schema(docs, filter_and_clean)
