"""Read and write prediction CSVs with the exact header ``Store,Dept,Date,IsHoliday,Prediction``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.schemas import REQUEST_COLUMNS
from panelcast.sources.outputs import (
    resolve_output_folder,
    resolve_output_folders,
    replacing,
    replacing_together,
)

_CSV_SCHEMA = (
    "Store BIGINT, Dept BIGINT, Date DATE, IsHoliday BOOLEAN, Prediction DOUBLE"
)
_COLUMNS = (*REQUEST_COLUMNS, "prediction")


def _to_csv_columns(predictions_df: DataFrame, *partition_columns: str) -> DataFrame:
    return predictions_df.select(
        F.col("store_id").alias("Store"),
        F.col("dept_id").alias("Dept"),
        F.col("week_date").alias("Date"),
        F.initcap(F.col("is_holiday").cast("string")).alias("IsHoliday"),
        F.col("prediction").alias("Prediction"),
        *partition_columns,
    )


def _read(spark: SparkSession, folders: list[str]) -> DataFrame:
    return spark.read.csv(
        folders, _CSV_SCHEMA, header=True, enforceSchema=False, mode="FAILFAST"
    )


def write_predictions(predictions_df: DataFrame, job_folder: str) -> None:
    """Write predictions to ``<job_folder>/predictions``, overwriting any previous output."""
    with replacing(
        predictions_df.sparkSession, job_folder, "predictions"
    ) as staging_path:
        _to_csv_columns(predictions_df).write.csv(staging_path, header=True)


def read_predictions(spark: SparkSession, job_folder: str) -> DataFrame:
    """Read the last committed output of :func:`write_predictions` with an explicit schema."""
    return _read(spark, [resolve_output_folder(spark, job_folder, "predictions")]).toDF(
        *_COLUMNS
    )


def write_runs(predictions_df: DataFrame, folder: str) -> None:
    """Overwrite the ``issued_on=<date>`` partition of each given run, leaving others unchanged.

    The update is atomic across these partitions when read through :func:`read_runs`.
    """
    with replacing_together(
        predictions_df.sparkSession, folder, "runs"
    ) as staging_path:
        _to_csv_columns(predictions_df, "issued_on").write.partitionBy("issued_on").csv(
            staging_path, header=True
        )


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the output of :func:`write_runs`, parsing ``issued_on`` from the partition paths."""
    runs_df = _read(spark, list(resolve_output_folders(spark, folder, "runs").values()))
    issued_on = F.substring_index(
        F.substring_index("_metadata.file_path", "issued_on=", -1), "/", 1
    )
    return runs_df.select(issued_on.try_cast("date"), "*").toDF("issued_on", *_COLUMNS)
