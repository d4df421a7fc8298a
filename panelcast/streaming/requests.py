"""Streaming inference for forecast requests."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.concurrency import run_concurrently
from panelcast.models.forecaster import Forecaster
from panelcast.operators.features import validate_requests
from panelcast.schemas import TABLE_SCHEMAS
from panelcast.sources.stored_table import VersionedTable, read_latest_version_record
from panelcast.streaming.runner import StreamJob

REQUEST_SCHEMA = TABLE_SCHEMAS["forecast_requests"]


def quarantined_requests(spark: SparkSession, job_folder: str) -> VersionedTable:
    """Return the table of requests rejected by :func:`score_request_stream`, with the reason."""
    folder = f"{job_folder}/quarantine/requests"
    return VersionedTable(
        spark, folder, f"{REQUEST_SCHEMA}, reason STRING", date_column=None
    )


def has_forecaster(spark: SparkSession, job_folder: str) -> bool:
    """Return whether the job folder already contains a pinned forecaster."""
    return bool(read_latest_version_record(spark, f"{job_folder}/forecaster"))


def _load_pinned_forecaster(
    spark: SparkSession, forecaster_folder: str, job_folder: str
) -> Forecaster:
    """Load the job's snapshot of the forecaster, creating it on first use."""
    if not has_forecaster(spark, job_folder):
        Forecaster.load(spark, forecaster_folder).save(spark, job_folder)
    return Forecaster.load(spark, f"{job_folder}/forecaster")


def score_request_stream(
    requests: DataFrame, covariates: DataFrame, forecaster_folder: str, job_folder: str
) -> StreamJob:
    """Append a prediction for each valid request and quarantine the invalid ones.

    A resumed job keeps the models it started with, even if ``forecaster_folder`` has been
    retrained since. To switch models, start a job in a new folder.
    """
    spark = requests.sparkSession
    forecaster = _load_pinned_forecaster(spark, forecaster_folder, job_folder)
    model_columns_ddl = "".join(
        f"{model.column} DOUBLE, " for model in forecaster.models
    )
    schema = f"{REQUEST_SCHEMA}, {model_columns_ddl}prediction DOUBLE"
    predictions_table = VersionedTable(spark, f"{job_folder}/predictions", schema)
    quarantine_table = quarantined_requests(spark, job_folder)

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_covariates = covariates.filter(
            predictions_table.falls_in(predictions_table.periods_of(batch_df))
        )
        rejected_df = validate_requests(batch_df, forecaster.encoding).refused
        run_concurrently(
            spark,
            lambda: predictions_table.append_batch(
                forecaster.score(batch_df, batch_covariates), batch_id
            ),
            lambda: quarantine_table.append_batch(rejected_df, batch_id),
        )

    return StreamJob(requests, apply_batch, predictions_table)
