"""Licence detection by digest of the normalised text, using only Spark expressions.

Texts that are equivalent under the SPDX matching guidelines normalise to the same canonical form.
Its SHA-256 is hash-joined to the digests of known licence texts, computed with the same
expressions. Each line of a document is also looked up, to detect one-line notices within prose.

Normalisation treats line breaks as spaces, so rewrapping a text never changes its digest.
"""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm import licence_words as words
from panelcast.llm.documents import bind_once
from panelcast.llm.licence_texts import iter_known_texts
from panelcast.llm.long_licences import LONG_LICENCE_DIGESTS
from panelcast.llm.scratch import persist_result
from panelcast.llm.tasks import expand_struct
from panelcast.operators.joins import SizedLookup
from panelcast.sources.tables import create_small_table

# A longer run of words after the years is treated as a sentence, not a holder's name and address.
MAX_HOLDER_WORDS = 24

_LETTER = r"[\p{L}\p{N}]"
_OTHER = r"[^\p{L}\p{N}]"


def _build_alternation(phrases: Iterable[str]) -> str:
    return f"(?:{'|'.join(phrases).replace(' ', f'{_OTHER}++')})(?!{_LETTER})"


# A copyright statement consists of a marker, years and a holder. The holder ends at the end of the
# sentence, the next marker or a licence opening word. A trailing "all rights reserved" is part of
# the statement unless no other text follows it.
_COPYRIGHT_MARKER_PATTERN = (
    f"(?:copyright(?<!{_LETTER}copyright)"
    f"(?!{_LETTER}|{_OTHER}++{_build_alternation(words.PROSE_AFTER_COPYRIGHT)})"
    rf"|\(c\)(?={_OTHER}*+\d{{4}}))"
)
_ABBREVIATION_DOT_PATTERN = (
    rf"(?<={_OTHER}(?:\p{{L}}|{'|'.join(words.ABBREVIATIONS)}))\."
)
_WORD_GAP_PATTERN = rf"(?:{_ABBREVIATION_DOT_PATTERN})?+(?:(?![.!?]\s){_OTHER})*+"
_HOLDER_WORD_PATTERN = f"{_WORD_GAP_PATTERN}(?!{_build_alternation(words.LICENCE_OPENING_WORDS)}|{_COPYRIGHT_MARKER_PATTERN}){_LETTER}++"
_COPYRIGHT_STATEMENT_PATTERN = (
    rf"{_COPYRIGHT_MARKER_PATTERN}(?:{_WORD_GAP_PATTERN}(?:c|\d++)(?!{_LETTER}))*+"
    f"(?:(?:{_HOLDER_WORD_PATTERN}){{1,{MAX_HOLDER_WORDS}}}+(?!{_HOLDER_WORD_PATTERN}))?"
    f"(?:{_OTHER}*+{_build_alternation(['all rights reserved'])}(?={_OTHER}++{_LETTER}))?"
)
# A clause number follows the end of a sentence or clause, with an optional "and" or "or" between.
_DECORATION_PATTERN = r"[^\p{L}\p{N}.:;]++"
_CLAUSE_NUMBER_PATTERN = (
    rf"[.:;]{_DECORATION_PATTERN}((?:(?:and|or){_DECORATION_PATTERN})?)"
    r"(?<=\s|\s\()(?:\d{1,2}[.)]|[a-z]\)|[ivx]{2,4}[.)])(?=\s)"
)
_PUNCTUATION_PATTERN = rf"{_OTHER}{{2,}}+|[^\p{{L}}\p{{N}} ]"
_VARIANT_REPLACEMENTS = {
    **words.EQUIVALENT_SPELLINGS,
    **{
        f"{before} (?:[^ ]++ ){{1,12}}?{after}": f"{before} the holder {after}"
        for before, after in words.HOLDER_DELIMITERS
    },
}


def _strip_copyright_statements(lowered: Column) -> Column:
    has_marker = lowered.contains("copyright") | lowered.contains("(c)")
    return F.when(
        has_marker, F.regexp_replace(lowered, _COPYRIGHT_STATEMENT_PATTERN, ". ")
    ).otherwise(lowered)


def _normalise_variants(padded: Column) -> Column:
    def replace_variant(text: Column, rule: tuple[str, str]) -> Column:
        return F.regexp_replace(text, f" {rule[0]}(?= )", f" {rule[1]}")

    has_variant = padded.rlike(f" (?:{'|'.join(_VARIANT_REPLACEMENTS)}) ")
    return F.when(
        has_variant, reduce(replace_variant, _VARIANT_REPLACEMENTS.items(), padded)
    ).otherwise(padded)


def normalise_licence_text(text: Column) -> Column:
    """Lowercase the text and reduce it to words with canonical spellings.

    Copyright statements, holder names, clause numbers and punctuation are removed.
    """
    lowered = F.concat(F.lit(". "), F.lower(text), F.lit(" "))
    for symbol, replacement in (("&", " and "), ("©", " copyright (c) ")):
        lowered = F.replace(lowered, F.lit(symbol), F.lit(replacement))
    stripped = F.regexp_replace(
        bind_once(lowered, _strip_copyright_statements), _CLAUSE_NUMBER_PATTERN, ". $1"
    )
    return F.trim(
        bind_once(
            F.regexp_replace(stripped, _PUNCTUATION_PATTERN, " "), _normalise_variants
        )
    )


def canonical_digest(text: Column) -> Column:
    """Return the hex SHA-256 digest of the full normalised text."""
    return F.sha2(normalise_licence_text(text), 256)


def build_catalogue(known_licences: DataFrame) -> DataFrame:
    """Map (licence, text) rows to (licence, digest), skipping null ids and texts with no words."""
    valid_df = known_licences.filter(
        F.isnotnull("licence") & (normalise_licence_text(F.col("text")) != "")
    )
    return valid_df.select("licence", canonical_digest(F.col("text")).alias("digest"))


def built_in_catalogue(spark: SparkSession) -> DataFrame:
    """Return (licence, digest) rows for built-in short and long licences, headers and notices."""
    texts = ({"licence": licence, "text": text} for licence, text in iter_known_texts())
    digests = (
        {"licence": licence, "digest": digest}
        for licence, digest in LONG_LICENCE_DIGESTS
    )
    return build_catalogue(
        create_small_table(spark, texts, "licence STRING, text STRING")
    ).union(create_small_table(spark, digests, "licence STRING, digest STRING"))


def _build_digest_lookup(catalogue: DataFrame) -> SizedLookup:
    lookup_df = persist_result(
        catalogue.groupBy("digest").agg(F.min("licence").alias("licence"))
    )
    return SizedLookup(lookup_df, "digest", lookup_df.count())


def scan_licences(
    docs: DataFrame, known_licences: DataFrame | None = None
) -> DataFrame:
    """Return ``doc_id``, ``text_digest``, ``text_licence`` and ``licences`` for each document.

    ``text_licence`` is the licence matching the full text, or null. ``licences`` contains that
    licence if there is one, otherwise the sorted licences matched by individual lines.
    ``known_licences`` (licence, text) replaces the built-in catalogue; it is counted, and broadcast
    only if it is small. Only digests are shuffled. If a licence does not start with one of the
    ``LICENCE_OPENING_WORDS``, a preceding copyright statement must end in a full stop.

    Null texts are treated as empty and match nothing, and long texts are not truncated. Duplicate
    rows and null ids are preserved. If two known licences share a text, the smaller identifier is
    used; known licences with no words or no identifier are skipped. Other columns are ignored, and
    empty input gives an empty result.
    """
    catalogue = (
        built_in_catalogue(docs.sparkSession)
        if known_licences is None
        else build_catalogue(known_licences)
    )

    text = F.coalesce("text", F.lit(""))
    lines = F.array_distinct(F.split(F.replace(text, F.lit("\r"), F.lit("\n")), "\n"))
    digests = F.struct(
        canonical_digest(text).alias("text_digest"),
        F.transform(lines, canonical_digest).alias("line_digests"),
    )
    digests_df = expand_struct(docs.select("doc_id", "text"), digests).select(
        "doc_id",
        "text_digest",
        F.explode(F.array_union("line_digests", F.array("text_digest"))).alias(
            "digest"
        ),
        # Group duplicate rows per input partition to avoid skew from one task receiving them all.
        F.spark_partition_id().alias("origin"),
    )
    is_full_text = F.col("digest") == F.col("text_digest")
    text_licence = F.min(F.when(is_full_text, F.col("licence")))
    line_licences = F.array_sort(F.collect_set("licence"))
    return (
        _build_digest_lookup(catalogue)
        .attach(digests_df, "licence")
        .filter(is_full_text | F.isnotnull("licence"))
        .groupBy("doc_id", "text_digest", "origin")
        .agg(
            text_licence.alias("text_licence"),
            F.when(text_licence.isNull(), line_licences)
            .otherwise(F.array(text_licence))
            .alias("licences"),
            F.count_if(is_full_text).alias("n_copies"),
        )
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies")))
        .drop("origin", "n_copies", "copy")
    )
