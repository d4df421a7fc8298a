"""Temporary storage in the shared folder for the intermediate tables of corpus jobs.

A corpus job shuffles its input several times. Without eager cleanup, the shuffle files and
intermediate tables would accumulate on disk to several times the input size.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from typing import Self

from pyspark.sql import DataFrame, SparkSession

from panelcast.sources import files
from panelcast.sources.workspace import new_scratch_folder

SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Rows hold entire texts or blocks, so use small row groups to limit reader and writer buffer sizes.
# By default, the Parquet writer does not check a row group's size until it has 100 rows.
PARQUET_OPTIONS = {
    "compression": "zstd",
    "parquet.block.size": str(16 * 1024**2),
    "parquet.page.size.row.check.min": "1",
}


@contextmanager
def _eager_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Make Spark delete the shuffle files of each action in the block as soon as it completes.

    The setting is session-wide, so an explicitly configured value is never overridden. This also
    prevents concurrent jobs from leaving it enabled.
    """
    if spark.conf.get(SHUFFLE_CLEANUP, None) is not None:
        yield
        return
    spark.conf.set(SHUFFLE_CLEANUP, "true")
    try:
        yield
    finally:
        spark.conf.unset(SHUFFLE_CLEANUP)


def write_and_reread(rows: DataFrame, folder: str) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back, so they survive executor loss."""
    spark = rows.sparkSession
    with _eager_shuffle_cleanup(spark):
        rows.write.options(**PARQUET_OPTIONS).parquet(folder)
    return spark.read.schema(rows.schema).parquet(folder)


def persist_result(rows: DataFrame) -> DataFrame:
    """Materialize rows that must outlive the job because a returned DataFrame depends on them."""
    return write_and_reread(rows, new_scratch_folder(rows.sparkSession, "corpus"))


class Scratch:
    """A temporary directory for intermediate tables, deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession):
        self._spark = spark
        self._folder = new_scratch_folder(spark, "scratch")
        self._tables: list[DataFrame] = []

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_) -> None:
        self._remove(self._folder)

    def _remove(self, folder: str) -> None:
        fs, path = files.resolve_path(self._spark, folder)
        fs.delete(path, True)

    def store(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows`` and truncate their lineage."""
        self._tables.append(
            write_and_reread(rows, f"{self._folder}/{len(self._tables)}")
        )
        return self._tables[-1]

    def release(self, table: DataFrame) -> None:
        """Delete the files of a table returned by :meth:`store`. It must not be read afterwards."""
        self._remove(f"{self._folder}/{self._tables.index(table)}")
