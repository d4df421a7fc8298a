"""Ingestion of a folder of CSV files with arbitrary schemas into typed, joined tables."""

from pyspark.sql import SparkSession

from panelcast.concurrency import map_concurrently
from panelcast.operators.inferred_merge import make_inferred_merger
from panelcast.sources.csv_inferred import InferredInputs, load_inferred
from panelcast.sources.outputs import write_table


def load_and_merge(
    spark: SparkSession,
    input_folder: str,
    job_folder: str,
    date_format: str | None = None,
) -> InferredInputs:
    """Run :func:`load_inferred`, then write ``merged/train`` and ``merged/test`` to the job folder.

    These tables hold the sales history and the requests, joined to all covariate and store columns.
    """
    inputs = load_inferred(spark, input_folder, job_folder)
    covariates = inputs.table("features")
    stores = inputs.table("stores")
    tables = {kind: inputs.table(kind) for kind in ("train", "test")}
    columns = [name for table in tables.values() for name in table.columns]
    merge = make_inferred_merger(columns, covariates, stores, date_format)

    def write_merged(kind: str) -> None:
        write_table(merge(tables[kind]), f"{job_folder}/merged", kind)

    map_concurrently(spark, write_merged, tables)
    return inputs
