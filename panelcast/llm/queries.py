"""Predefined corpus jobs. Each reads full tables from ``data_dir`` and processes every row."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.collocations import CollocationConfig, find_top_collocations
from panelcast.llm.decontamination import find_contamination
from panelcast.llm.documents import read_corpus_table
from panelcast.llm.excerpts import RepeatSearch
from panelcast.llm.extraction import extract_main_text
from panelcast.llm.jaccard import SimilarityConfig, find_similarity_groups
from panelcast.llm.language import LanguageIdentifier, identify_languages
from panelcast.llm.lexical_search import RankingConfig, rank_documents
from panelcast.llm.licences import scan_licences
from panelcast.llm.packing import pack_pieces
from panelcast.llm.pii import find_pii
from panelcast.llm.pii_patterns import BASE_PII_KINDS
from panelcast.llm.quality import LINE_RULES, evaluate_quality
from panelcast.llm.repeat_groups import find_repeat_groups, with_shuffle_hint
from panelcast.llm.repeats import remove_repeats
from panelcast.llm.token_counts import count_tokens
from panelcast.llm.token_files import write_token_files
from panelcast.llm.tokenizing import resolve_tokenizer_path
from panelcast.operators.joins import join_lookup
from panelcast.sources.workspace import resolve_job_folder

COUNTING_TOKENIZER = "byte_bpe_50k.json"
TRAINING_TOKENIZER = "word_bpe_49k.json"
END_ID = 1


def _read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_corpus_table(spark, data_dir, "documents")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's word statistics, quality flags and line-cleaning counts."""
    return evaluate_quality(_read_documents(spark, data_dir)).select(
        "doc_id",
        *("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"),
        *("base_failed", "kept", "n_lost_chars"),
        *(f"n_{rule}_lines" for rule in LINE_RULES),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count each document's bytes and byte-level BPE tokens, flagging those over 512 tokens."""
    tokenizer_path = resolve_tokenizer_path(COUNTING_TOKENIZER, tokenizer_dir)
    counts_df = count_tokens(
        _read_documents(spark, data_dir), tokenizer_path, limit=512
    )
    return counts_df.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents by Jaccard similarity >= 0.85 on four-word shingles."""
    return find_similarity_groups(
        _read_documents(spark, data_dir), SimilarityConfig(shingle_words=4, percent=85)
    )


def token_file_index(
    spark: SparkSession,
    data_dir: str,
    tokenizer_dir: str | None = None,
    job_folder: str | None = None,
) -> DataFrame:
    """Write the corpus as bit-packed token IDs and read back each document's offset and checksum."""
    token_files = write_token_files(
        _read_documents(spark, data_dir),
        resolve_job_folder(spark, "tokens", job_folder),
        resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir),
        END_ID,
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return token_files.documents().select("doc_id", "start", "n_tokens", checksum)


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings seen in earlier documents; return counts and a hash of the rest."""
    return remove_repeats(
        _read_documents(spark, data_dir), RepeatSearch(min_bytes=50)
    ).select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept_bytes")).alias("n_removed"),
        F.size("removed_spans").cast("bigint").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def shared_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's occurrences of maximal repeats (50+ bytes) shared between texts.

    Exact duplicates get an empty list; their occurrences are listed under ``first_doc_id``.
    """
    occurrences, members = find_repeat_groups(
        _read_documents(spark, data_dir), RepeatSearch(min_bytes=50)
    )
    sorted_repeats = F.sort_array(
        F.collect_list(F.struct("start", "length", "repeat_id"))
    )
    repeats_by_text = occurrences.groupBy("text_no").agg(
        sorted_repeats.alias("repeats")
    )
    is_first = F.col("doc_id").eqNullSafe(F.col("first_doc_id"))
    first_docs = join_lookup(
        members.filter(is_first), with_shuffle_hint(repeats_by_text), ["text_no"]
    )
    all_docs = first_docs.unionByName(
        members.filter(~is_first), allowMissingColumns=True
    )
    return all_docs.withColumn("repeats", F.coalesce("repeats", F.array())).drop(
        "text_no"
    )


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams and summarize the matched items."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    item_ids_csv = F.array_join(
        F.array_sort(F.col("item_ids").cast("array<string>")), ","
    )
    return find_contamination(_read_documents(spark, data_dir), benchmark).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("bigint").alias("n_items"),
        F.sha2(item_ids_csv, 256).alias("items_sha256"),
        "contaminated",
    )


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document chunk's position in 2,048-token sequences stratified by source."""
    tokenizer_path = resolve_tokenizer_path(TRAINING_TOKENIZER, tokenizer_dir)
    return pack_pieces(_read_documents(spark, data_dir), tokenizer_path, END_ID).select(
        *("doc_id", "start", "length"),
        F.crc32("ids").alias("ids_crc32"),
        *("doc_tokens", "sequence_id", "offset", "source"),
    )


def _format_spans(spans: Column) -> Column:
    span_strings = F.transform(
        spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])
    )
    return F.array_join(span_strings, ",")


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's PII spans, plus counts and a hash of its base pattern matches."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter("pii_spans", lambda span: span["kind"].isin(*kinds))

    return find_pii(_read_documents(spark, data_dir)).select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in BASE_PII_KINDS
        ),
        F.sha2(_format_spans(filter_spans(*BASE_PII_KINDS)), 256).alias("base_sha256"),
        _format_spans(F.col("pii_spans")).alias("spans"),
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page, excluding site boilerplate."""
    pages = extract_main_text(read_corpus_table(spark, data_dir, "pages"))
    return pages.select("page_id", "url", "text", "n_chars")


def licence_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find known licences that match a whole document or are declared in one of its lines."""
    return scan_licences(_read_documents(spark, data_dir))


def predicted_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language with a neural network trained with a 25% holdout."""
    is_held_out = (F.crc32(F.col("doc_id").cast("string")) % 4).eqNullSafe(2)
    docs = _read_documents(spark, data_dir).withColumn("held_out", is_held_out)
    identifier = LanguageIdentifier.fit(docs.filter("NOT held_out"))
    return identify_languages(docs, identifier).select(
        "doc_id", "held_out", "lang_pred", "score"
    )


def collocations_by_language(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each language's top 2,000 collocations of 2-5 words with at least 100 occurrences."""
    return find_top_collocations(
        _read_documents(spark, data_dir),
        2000,
        CollocationConfig(min_count=100, max_words=5),
    )


def benchmark_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 50 documents by BM25 score for each benchmark item."""
    benchmark = read_corpus_table(spark, data_dir, "benchmark")
    return rank_documents(
        _read_documents(spark, data_dir), benchmark, RankingConfig(top=50)
    )
