"""Streaming jobs that process all available input and return their output table."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.models.forecaster import Forecaster
from panelcast.queries.presets import SMALL_ENSEMBLE, TRAINING_TABLES
from panelcast.sources.landing import write_landing_files
from panelcast.sources.tables import read_table, read_tables, stream_table
from panelcast.sources.workspace import resolve_job_folder
from panelcast.streaming import reports
from panelcast.streaming.requests import has_forecaster, score_request_stream
from panelcast.streaming.sales_files import ingest_sales_files


def stream_csv_ingest(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Ingest landing CSV files and return the latest sales per store, department and week."""
    folder = resolve_job_folder(spark, "csv-ingest", job_folder)
    sales_files_df = read_table(spark, data_dir, "csv_files").filter(
        "file_kind = 'train'"
    )
    write_landing_files(sales_files_df, f"{folder}/landing")
    return ingest_sales_files(spark, f"{folder}/landing", folder).catch_up()


def stream_weekly_totals(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Update weekly sales totals per store as reports and corrections arrive."""
    report_stream = stream_table(spark, data_dir, "sales_reports")
    folder = resolve_job_folder(spark, "weekly-totals", job_folder)
    return reports.weekly_totals(report_stream, folder).catch_up()


def stream_enrich_reports(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Deduplicate reports and enrich them with covariates and store attributes."""
    report_stream = stream_table(spark, data_dir, "sales_reports")
    lookup_dfs = read_tables(spark, data_dir, "store_covariates", "stores")
    folder = resolve_job_folder(spark, "enrichment", job_folder)
    return reports.enrich_reports(report_stream, *lookup_dfs, folder).catch_up()


def stream_forecast_accuracy(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Update forecast accuracy per store as actual sales and corrections arrive."""
    report_stream = stream_table(spark, data_dir, "sales_reports")
    forecasts_df = read_table(spark, data_dir, "issued_forecasts")
    folder = resolve_job_folder(spark, "accuracy", job_folder)
    return reports.forecast_accuracy(report_stream, forecasts_df, folder).catch_up()


def stream_report_delays(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Track daily report volume, delays and invalid counts to decide when retraining can start."""
    report_stream = stream_table(spark, data_dir, "sales_reports")
    folder = resolve_job_folder(spark, "report-delays", job_folder)
    return reports.report_delays(report_stream, folder).catch_up()


def stream_score_requests(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Train and save both models, unless resuming, then score the stream of forecast requests."""
    sales_df, covariates_df, stores_df = read_tables(spark, data_dir, *TRAINING_TABLES)
    folder = resolve_job_folder(spark, "stream-scoring", job_folder)
    if not has_forecaster(spark, folder):
        forecaster = Forecaster.train(
            sales_df, covariates_df, stores_df, SMALL_ENSEMBLE
        )
        forecaster.save(spark, folder)
    request_stream = stream_table(spark, data_dir, "forecast_requests")
    return score_request_stream(
        request_stream, covariates_df, f"{folder}/forecaster", folder
    ).catch_up()
