"""Intermediate results kept in the cluster's shared storage so they survive executor loss."""

import io
import tempfile
import zipfile
from collections.abc import Iterator
from importlib import resources
from threading import Lock
from uuid import uuid4
from weakref import WeakSet

from pyspark.sql import DataFrame, SparkSession

from panelcast.errors import InvalidSettingError
from panelcast.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_setup, _supplying = Lock(), Lock()
_contexts_with_library = WeakSet()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the ``spark.checkpoint.dir`` folder and set it as the context's checkpoint directory.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    configured_dir = spark.conf.get(SHARED_FOLDER_SETTING, None)
    with _setup:
        current_dir = sc.getCheckpointDir()
        if configured_dir and not (current_dir or "").startswith(
            files.qualify_path(spark, configured_dir)
        ):
            sc.setCheckpointDir(configured_dir)
        elif current_dir is None:
            if not sc.master.startswith("local"):
                raise InvalidSettingError(
                    f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="panelcast-"))
    return (configured_dir or sc.getCheckpointDir()).rstrip("/")


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path inside the shared folder."""
    return f"{get_shared_folder(spark)}/{prefix}-{uuid4().hex}"


def resolve_job_folder(spark: SparkSession, prefix: str, job_folder: str | None) -> str:
    """Return ``job_folder`` if given, otherwise a new scratch folder."""
    return job_folder or new_scratch_folder(spark, prefix)


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` and truncate the lineage. Cheaper than :func:`stage` for aggregates."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def stage(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` as Parquet. Preferred for large tables that are only partially read."""
    folder = new_scratch_folder(rows.sparkSession, "staged")
    rows.write.parquet(folder)
    return rows.sparkSession.read.schema(rows.schema).parquet(folder)


def _iter_source_files(folder, prefix: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{prefix}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{prefix}/{entry.name}", entry.read_bytes()


def ship_library_to_executors(spark: SparkSession) -> None:
    """Make the library importable on executors that do not have it installed."""
    sc = spark.sparkContext
    with _supplying:
        if sc in _contexts_with_library:
            return
        zip_buffer = io.BytesIO()
        with zipfile.ZipFile(zip_buffer, "w") as archive:
            for name, source in _iter_source_files(
                resources.files("panelcast"), "panelcast"
            ):
                archive.writestr(name, source)
        path = files.qualify_path(spark, f"{new_scratch_folder(spark, 'library')}.zip")
        files.write_bytes(spark, path, zip_buffer.getvalue())
        sc.addPyFile(path)
        _contexts_with_library.add(sc)
