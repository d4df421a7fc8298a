"""Atomic overwrite of output folders.

New output is written to a staging folder. Once it is complete, a small pointer record commits it,
and only then is it renamed into place. Readers that resolve the pointer therefore see complete
output no matter where a run was interrupted. Nothing is deleted: the previous output is archived
under ``_replaced``, which Spark's readers ignore.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import files
from panelcast.sources.stored_table import read_latest_version_record, publish_record


def new_staging_folder(parent: str) -> str:
    """Return a unique staging path under ``parent`` that is hidden from readers of ``parent``."""
    return f"{parent}/_drafts/{uuid4().hex}"


def commit_staging_folder(
    spark: SparkSession, staging_path: str, parent: str, name: str
) -> None:
    """Move the completed ``staging_path`` to ``parent/name``, archiving any existing output."""
    target = f"{parent}/{name}"
    if files.exists(spark, target):
        files.move(spark, target, f"{parent}/_replaced/{uuid4().hex}/{name}")
    files.move(spark, staging_path, target)


def _pointer_path(parent: str, label: str) -> str:
    return f"{parent}/_pointers/{label}"


def _get_pending_moves(
    spark: SparkSession, parent: str, record: dict
) -> dict[str, str]:
    """Map output names to staging paths that ``record`` committed but that are not yet moved."""
    if not record:
        return {}
    staging_folder = f"{parent}/{record['draft']}"
    return {
        name: f"{staging_folder}/{name}"
        for name in files.list_names(spark, staging_folder)
    }


def _apply_pending_moves(spark: SparkSession, parent: str, record: dict) -> None:
    for name, folder in _get_pending_moves(spark, parent, record).items():
        commit_staging_folder(spark, folder, parent, name)


@contextmanager
def replacing_together(spark: SparkSession, parent: str, label: str) -> Iterator[str]:
    """Yield a staging path whose subfolders atomically replace the same-named ones in ``parent``.

    ``label`` identifies this group of outputs for :func:`resolve_output_folders`. Pending renames
    from an interrupted run are completed first.
    """
    staging_folder = new_staging_folder(parent)
    pointer_path = _pointer_path(parent, label)
    yield staging_folder
    previous = read_latest_version_record(spark, pointer_path)
    record = {"draft": staging_folder.removeprefix(f"{parent}/")}
    _apply_pending_moves(spark, parent, previous)
    publish_record(spark, pointer_path, record, follows=previous)
    _apply_pending_moves(spark, parent, record)


@contextmanager
def replacing(spark: SparkSession, parent: str, name: str) -> Iterator[str]:
    """Yield a staging path that is committed as ``parent/name`` if the block succeeds."""
    parent, name = f"{parent}/{name}".rsplit("/", 1)
    with replacing_together(spark, parent, name) as staging_folder:
        yield f"{staging_folder}/{name}"


def resolve_output_folders(
    spark: SparkSession, parent: str, label: str
) -> dict[str, str]:
    """Map each output name under ``parent`` to the path of its latest committed version."""
    existing_paths = {
        name: f"{parent}/{name}" for name in files.list_names(spark, parent)
    }
    return existing_paths | _get_pending_moves(
        spark, parent, read_latest_version_record(spark, _pointer_path(parent, label))
    )


def resolve_output_folder(spark: SparkSession, parent: str, name: str) -> str:
    """Return the current path of the output last committed by :func:`replacing`."""
    parent, name = f"{parent}/{name}".rsplit("/", 1)
    return resolve_output_folders(spark, parent, name).get(name, f"{parent}/{name}")


def write_table(df: DataFrame, parent: str, name: str) -> DataFrame:
    """Write ``df`` as Parquet to ``parent/name`` and return a DataFrame that reads it back."""
    spark = df.sparkSession
    with replacing(spark, parent, name) as staging_folder:
        df.write.parquet(staging_folder)
    return spark.read.schema(df.schema).parquet(f"{parent}/{name}")


def quarantine(df: DataFrame, job_folder: str, name: str) -> DataFrame:
    """Write rejected rows to ``quarantine/name`` in the job folder."""
    return write_table(df, f"{job_folder}/quarantine", name)
