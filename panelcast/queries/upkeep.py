"""Maintenance jobs that incrementally update a stored table and return it."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.plans.feature_store import FeatureStore
from panelcast.plans.history import merge_reports
from panelcast.plans.publishing import publish_runs
from panelcast.queries.presets import TRAINING_TABLES
from panelcast.sources.tables import read_table, read_tables
from panelcast.sources.workspace import resolve_job_folder


def upsert_sales_reports(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Upsert new, late and corrected reports into the stored sales history and return it."""
    input_dfs = read_tables(spark, data_dir, "sales_history", "sales_reports")
    folder = resolve_job_folder(spark, "history", job_folder)
    return merge_reports(*input_dfs, folder).drop("reported_at")


def upsert_latest_forecasts(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Upsert runs one at a time and return the latest forecast and its revision per sales key."""
    forecasts_df = read_table(spark, data_dir, "issued_forecasts")
    return publish_runs(
        forecasts_df, resolve_job_folder(spark, "publishing", job_folder)
    )


def refresh_training_features(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Apply sales reports to the stored training features, building the table first if needed."""
    sales_df, covariates_df, stores_df = read_tables(spark, data_dir, *TRAINING_TABLES)
    feature_store = FeatureStore.at(
        spark, resolve_job_folder(spark, "feature-store", job_folder)
    )
    if not feature_store.table.exists():
        feature_store.build(sales_df, covariates_df, stores_df)
    feature_store.refresh(
        read_table(spark, data_dir, "sales_reports"), covariates_df, stores_df
    )
    return feature_store.features()
