"""Standalone batch scoring from saved artifacts, without reading the sales history."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.models.forecaster import Forecaster
from panelcast.operators.encoding import Encoding, is_unseen, require_seen
from panelcast.operators.features import merge_sources, validate_requests, with_features
from panelcast.operators.joins import prune_covariates_by_date
from panelcast.sources.outputs import quarantine, write_table


def merge_requests(
    requests: DataFrame,
    covariates: DataFrame,
    stores: DataFrame,
    encoding: Encoding,
    job_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Join raw requests to covariates and stores, adding department codes from ``encoding``.

    Requests for an unseen department are quarantined, or raise an error if ``strict``.
    """
    encoded_df = encoding.with_dept_codes(requests)
    is_unseen_dept = is_unseen("dept_id")
    if strict:
        require_seen(encoded_df, "dept_id")
    rejected_df = encoded_df.filter(is_unseen_dept).select(
        *requests.columns, F.lit("unseen_dept").alias("reason")
    )
    pruned_covariates = prune_covariates_by_date(requests, covariates)
    merged_df, _ = run_concurrently(
        requests.sparkSession,
        lambda: merge_sources(
            encoded_df.filter(~is_unseen_dept), pruned_covariates, stores
        ),
        lambda: quarantine(rejected_df, job_folder, "requests"),
    )
    return merged_df


def prepare_requests(
    encoding_folder: str,
    requests: DataFrame,
    covariates: DataFrame,
    job_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Build request features with a saved encoding. Results do not depend on request batching."""
    encoding = Encoding.load(requests.sparkSession, encoding_folder)
    validated = validate_requests(requests, encoding, strict)
    quarantine(validated.refused, job_folder, "requests")
    return with_features(
        validated.accepted, prune_covariates_by_date(requests, covariates), encoding
    )


def score_requests(
    forecaster_folder: str,
    requests: DataFrame,
    covariates: DataFrame,
    job_folder: str,
    strict: bool = False,
) -> DataFrame:
    """Score requests with a saved forecaster and write the results to the ``predictions`` table.

    Any extra request columns are passed through.
    """
    spark = requests.sparkSession
    forecaster = Forecaster.load(spark, forecaster_folder)
    rejected_df = validate_requests(requests, forecaster.encoding, strict).refused
    predictions, _ = run_concurrently(
        spark,
        lambda: write_table(
            forecaster.score(requests, covariates), job_folder, "predictions"
        ),
        lambda: quarantine(rejected_df, job_folder, "requests"),
    )
    return predictions
