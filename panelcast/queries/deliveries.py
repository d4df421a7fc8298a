"""CSV ingestion and export jobs."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import deliveries
from panelcast.operators.pairing import with_ensemble
from panelcast.plans.delivery import load_and_merge
from panelcast.sources import csv_inferred, csv_inputs, csv_outputs, landing
from panelcast.sources.tables import read_table
from panelcast.sources.workspace import resolve_job_folder, new_scratch_folder


def csv_load_inputs(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Load the input CSV files into one typed table per file kind and return the accepted rows."""
    landing_dir = new_scratch_folder(spark, "delivery")
    folder = resolve_job_folder(spark, "csv-load", job_folder)
    landing.write_landing_files(read_table(spark, data_dir, "csv_files"), landing_dir)
    return csv_inputs.load_inputs(spark, landing_dir, folder).accepted()


def csv_load_inferred(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Load all columns of the input CSV files with schema inference and profile each column.

    History and requests are also written under ``merged``, joined to covariates and stores.
    """
    landing_dir = new_scratch_folder(spark, "delivery")
    folder = resolve_job_folder(spark, "csv-load", job_folder)
    landing.write_landing_files(read_table(spark, data_dir, "csv_files"), landing_dir)
    return load_and_merge(spark, landing_dir, folder).columns()


def csv_stray_values(
    spark: SparkSession, data_dir: str, usual_percent: int = 90
) -> DataFrame:
    """List values per file that cause a numeric or boolean column to be inferred as string."""
    landing_dir = new_scratch_folder(spark, "delivery")
    landing.write_landing_files(read_table(spark, data_dir, "csv_files"), landing_dir)
    return csv_inferred.find_type_outliers(spark, landing_dir, usual_percent)


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each input file's line counts, missing columns and whether it is a duplicate."""
    return deliveries.audit_files(read_table(spark, data_dir, "csv_files"))


def parse_dates(spark: SparkSession, data_dir: str, strict: bool = False) -> DataFrame:
    """Classify each distinct date string in the input files as parsed, missing or invalid."""
    return deliveries.audit_date_strings(
        read_table(spark, data_dir, "csv_files"), strict
    )


def csv_write_predictions(
    spark: SparkSession, data_dir: str, job_folder: str | None = None
) -> DataFrame:
    """Write each run's ensemble predictions as CSV and return the rows read back from disk."""
    folder = resolve_job_folder(spark, "csv-predictions", job_folder)
    csv_outputs.write_runs(
        with_ensemble(read_table(spark, data_dir, "issued_forecasts")), folder
    )
    return csv_outputs.read_runs(spark, folder)
