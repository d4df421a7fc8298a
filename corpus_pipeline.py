"""Training data pipeline: clean, deduplicate, decontaminate, mask PII and pack into sequences.

Every stage takes (spark, docs, sf_dir), where ``sf_dir`` is the input table directory. All but the
last preserve the schema of ``docs``, including extra columns of any name, and recompute ``n_chars``
where the text has changed. Nulls in non-text columns pass through, texts are never truncated, and
an empty input produces an empty result.
"""

from pyspark.sql import DataFrame, SparkSession

from panelcast.llm.decontamination import drop_contaminated
from panelcast.llm.documents import read_corpus_table
from panelcast.llm.jaccard import SimilarityConfig, drop_near_duplicates
from panelcast.llm.packing import MixtureConfig, assemble_sequences, pack_pieces
from panelcast.llm.pii import mask_pii
from panelcast.llm.quality import clean_documents
from panelcast.llm.queries import END_ID, TRAINING_TOKENIZER
from panelcast.llm.scratch import Scratch, persist_result
from panelcast.llm.tokenizing import resolve_tokenizer_path


def clean(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove lines and documents that fail the quality rules, including null and empty texts.

    Duplicate rows are all kept or all dropped.
    """
    return clean_documents(docs)


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the smallest id in each near-duplicate cluster (5-word shingles, Jaccard >= 0.8).

    Duplicate rows collapse to one, null ids sort last, and texts without words are all kept.
    """
    return drop_near_duplicates(docs, SimilarityConfig(shingle_words=5, percent=80))


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a 10-gram of a benchmark item, or a shorter item in full.

    Null and empty texts are kept. Duplicate rows are all kept or all dropped.
    """
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders such as [EMAIL], preserving all rows and null texts."""
    return mask_pii(docs)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences, one per row, each with the corpus's source mix.

    Every row is packed; a null or empty text contributes only the end token.
    """
    mixture = MixtureConfig(window=2048)
    pieces_df = pack_pieces(
        docs, resolve_tokenizer_path(TRAINING_TOKENIZER), END_ID, mixture
    )
    return assemble_sequences(pieces_df, mixture.window, pad_id=END_ID)


STAGES = [
    ("quality_rules", clean),
    ("jaccard_join", deduplicate),
    ("decontamination", decontaminate),
    ("pii", mask),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table, materializing intermediate results as Parquet."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    with Scratch(spark) as scratch:
        for _, stage in STAGES[:-1]:
            docs = scratch.store(stage(spark, docs, sf_dir))
        _, last_stage = STAGES[-1]
        return persist_result(last_stage(spark, docs, sf_dir))
