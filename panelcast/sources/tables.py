"""Readers for the input tables, each a Parquet file or folder named ``<table>.parquet``."""

from collections.abc import Iterable, Mapping

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

from panelcast.schemas import TABLE_SCHEMAS

DEFAULT_BATCH_BYTES = 32 * 1024**3


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one input table with its declared schema."""
    return spark.read.schema(TABLE_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several input tables, in the order given."""
    return [read_table(spark, data_dir, name) for name in names]


def file_stream_reader(spark: SparkSession, batch_bytes: int) -> DataStreamReader:
    """Return a reader that loads about ``batch_bytes`` per micro-batch, regardless of file age."""
    return spark.readStream.options(maxBytesPerTrigger=batch_bytes, maxFileAge="36500d")


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    batch_bytes: int = DEFAULT_BATCH_BYTES,
) -> DataFrame:
    """Read an input table as a file stream with its declared schema."""
    # The file source requires a plain path to be a folder, but a glob can also match a single file.
    glob_pattern = f"{data_dir}/{{{name}.parquet}}"
    return (
        file_stream_reader(spark, batch_bytes)
        .schema(TABLE_SCHEMAS[name])
        .parquet(glob_pattern)
    )


def create_small_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame, e.g. of scores, via Arrow so reading it needs no Python workers."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(records), to_arrow_schema(struct_type)), struct_type
    )
