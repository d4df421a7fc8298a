"""Corpus table schemas and schema-preserving document transformations."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import spread
from panelcast.llm.tasks import column

TABLE_SCHEMAS = {
    "documents": "doc_id BIGINT, text STRING, lang STRING, source STRING, n_chars BIGINT",
    "pages": "page_id BIGINT, url STRING, html STRING",
    "benchmark": "item_id BIGINT, text STRING",
}

# Half-open ranges of a text's UTF-8 bytes.
SPANS_TYPE = "ARRAY<STRUCT<start: BIGINT, end: BIGINT>>"


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a corpus table with its declared schema, repartitioning across cores if it is small."""
    return spread(
        spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")
    )


def transform_preserving_schema(
    docs: DataFrame, transform: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply a ``transform`` that drops rows or replaces ``text``, keeping the columns of ``docs``.

    The other columns and a hash of the original text are packed into an ``others`` struct to avoid
    name collisions with the columns ``transform`` uses. If ``n_chars`` is present, it is recomputed
    for rows whose text changed.
    """
    other_cols = [column(name) for name in docs.columns if name != "text"]
    original_text_hash = F.xxhash64("text").alias("text")
    packed = docs.select(
        "text", F.struct(*other_cols, original_text_hash).alias("others")
    )

    def restore_column(name: str) -> Column:
        if name == "text":
            return F.col("text")
        value = F.col("others").getField(name)
        if name == "n_chars":
            length = F.length("text").cast(docs.schema[name].dataType)
            value = F.when(F.xxhash64("text") == F.col("others.text"), value).otherwise(
                length
            )
        return value.alias(name)

    return transform(packed).select(*map(restore_column, docs.columns))


def bind_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` once however often ``func`` references it."""
    return F.transform(F.array(value), lambda x: func(x))[0]


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` with sorted, disjoint ``spans`` removed. Null stays null."""
    starts = F.concat(F.array(F.lit(0).cast("bigint")), spans["end"])
    ends = F.array_append(spans["start"], F.octet_length(text).cast("bigint"))

    def concat_remaining(text_bytes: Column) -> Column:
        parts = F.zip_with(
            starts,
            ends,
            lambda start, end: F.substring(text_bytes, start + 1, end - start),
        )
        return F.array_join(parts.cast("array<string>"), "").cast("binary")

    return F.when(text.isNotNull(), bind_once(text.cast("binary"), concat_remaining))
