"""Streaming ingestion of sales files from a landing folder."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators.revisions import greatest_per_figure
from panelcast.operators.screening import is_valid_sale
from panelcast.schemas import SALES_COLUMNS, TABLE_SCHEMAS
from panelcast.sources import csv_inputs
from panelcast.sources.stored_table import VersionedTable
from panelcast.sources.tables import DEFAULT_BATCH_BYTES
from panelcast.streaming.runner import StreamJob

SALES_RECORDS_SCHEMA = f"{TABLE_SCHEMAS['sales_history']}, file_id BIGINT"
DEDUP_ORDER_COLUMNS = ("file_id", "weekly_sales", "is_holiday")


def quarantined_lines(spark: SparkSession, job_folder: str) -> VersionedTable:
    """Return the table of invalid or incomplete lines rejected by :func:`ingest_sales_files`."""
    folder = f"{job_folder}/quarantine/lines"
    return VersionedTable(spark, folder, csv_inputs.REJECT_SCHEMA, date_column=None)


def _parse_and_validate_lines(
    raw_lines: DataFrame, date_format: str | None
) -> DataFrame:
    """Parse sales lines. Invalid or incomplete ones keep their raw text and get a ``reason``."""
    lines = csv_inputs.extract_data_lines_from_files(raw_lines).filter(
        F.col("file_kind") == "train"
    )
    parsed_df = csv_inputs.parse_lines(lines, date_format)
    reason = F.coalesce("reason", F.when(~is_valid_sale(parsed_df), "missing_value"))
    return (
        parsed_df.withColumn("reason", reason)
        .withColumn("line", F.when(F.isnotnull("reason"), F.col("line")))
        .select("file_id", "file_kind", "file_path", "line", "reason", *SALES_COLUMNS)
    )


def _merge_latest_sales(stored: DataFrame, lines: DataFrame) -> DataFrame:
    return greatest_per_figure(
        stored.unionByName(lines.select(*stored.columns)), DEDUP_ORDER_COLUMNS
    )


def ingest_sales_files(
    spark: SparkSession,
    landing_folder: str,
    job_folder: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
    date_format: str | None = None,
) -> StreamJob:
    """Upsert ``train`` files by store, department and week, preferring the highest file ID."""
    sales_table = VersionedTable(
        spark, f"{job_folder}/figures", SALES_RECORDS_SCHEMA, period_days=28
    )
    quarantine_table = quarantined_lines(spark, job_folder)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        is_rejected = F.col("reason").isNotNull()
        lines = _parse_and_validate_lines(batch_df, date_format).persist()
        try:
            sales_table.merge(lines.filter(~is_rejected), _merge_latest_sales)
            quarantine_table.append_batch(lines.filter(is_rejected), batch_id)
        finally:
            lines.unpersist()

    stream = csv_inputs.stream_raw_lines(spark, landing_folder, "train", batch_bytes)
    return StreamJob(stream, apply_batch, sales_table)
