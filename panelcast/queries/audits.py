"""Data quality jobs that detect input problems before a pipeline run."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import audits, outliers, validation
from panelcast.sources.outputs import write_table
from panelcast.sources.tables import read_table, read_tables
from panelcast.sources.workspace import resolve_job_folder

_BATCHES = ("sales_history", "forecast_requests")


def validate_inputs(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Count violations per input table and write the invalid rows with their failed checks."""
    tables = {name: read_table(spark, data_dir, name) for name in validation.TABLE_KEYS}
    folder = resolve_job_folder(spark, "validation", job_folder)
    invalid_rows = write_table(validation.faulty_rows(tables), folder, "faulty_rows")
    return validation.fault_summary(tables, invalid_rows)


def covariate_join_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count sales and requests per week that are unmatched or fan out in a raw covariate join."""
    batches = {name: read_table(spark, data_dir, name) for name in _BATCHES}
    return audits.audit_covariate_join(
        batches, read_table(spark, data_dir, "store_covariates")
    )


def unseen_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """List requested stores and departments that scoring would reject for lack of history."""
    return audits.unseen_labels(*read_tables(spark, data_dir, *_BATCHES))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report history coverage per series and flag series that are new or no longer requested."""
    return audits.series_coverage(*read_tables(spark, data_dir, *_BATCHES))


def batch_statistic_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag stores whose type code or normalized size changes when recomputed on the requests."""
    return audits.batch_statistic_skew(
        *read_tables(spark, data_dir, *_BATCHES, "stores")
    )


def sales_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sales more than six robust standard deviations from their peer group's median.

    These outliers would dominate a squared-error loss.
    """
    return outliers.sales_outliers(read_table(spark, data_dir, "sales_history"))
