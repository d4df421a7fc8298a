"""Helpers for running this package's vectorised Arrow functions in Spark tasks."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.llm.arrays import SLICE_BYTES, iter_slices
from panelcast.sources.workspace import ship_library_to_executors

# Output of a vectorised function: Arrow arrays, NumPy arrays or lists, keyed by column name.
Columns = Mapping[str, Sequence]


def _make_batch_builder(
    spark: SparkSession, schema: str
) -> Callable[[Columns], pa.RecordBatch]:
    """Return an executor-side function that orders and casts columns to match ``schema``."""
    ship_library_to_executors(spark)
    use_large_types = (
        spark.conf.get("spark.sql.execution.arrow.useLargeVarTypes") == "true"
    )
    arrow_schema = to_arrow_schema(
        StructType.fromDDL(schema), prefers_large_types=use_large_types
    )

    def to_arrow_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
        if isinstance(values, pa.ChunkedArray):
            values = values.combine_chunks()
        return (
            values.cast(data_type)
            if isinstance(values, pa.Array)
            else pa.array(values, data_type)
        )

    return lambda columns: pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema,
    )


def n_parts(docs: DataFrame, partition_bytes: int) -> int:
    """Return the shuffle partition count, raised if needed to average under ``partition_bytes``."""
    n_bytes = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return max(n_bytes // partition_bytes + 1, n_partitions)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping dots and backticks."""
    return F.col(f"`{name.replace('`', '``')}`")


def expand_struct(df: DataFrame, struct_col: Column) -> DataFrame:
    """Add the fields of a struct as top-level columns, replacing columns with the same names.

    The struct is expanded with a generator rather than a projection, which prevents Spark from
    inlining the whole expression into a downstream filter and evaluating it twice.
    """
    fields = F.inline(F.array(struct_col))
    field_names = df.select(fields).columns
    other_cols = (
        column(name) for name in df.columns if name.lower() not in field_names
    )
    return df.select(*other_cols, fields)


def with_arrow_columns(
    df: DataFrame, func: Callable[..., Columns], schema: str, *input_cols: Column | str
) -> DataFrame:
    """Add the columns that ``func`` computes from ``input_cols``, using a scalar Arrow UDF.

    ``func`` is called on slices of each batch, bounded by the size of the first input column.
    """
    build_batch = _make_batch_builder(df.sparkSession, schema)

    @F.arrow_udf(schema)
    def compute_columns(*arrays: pa.Array) -> pa.Array:
        results = (
            func(*(array[row_slice] for array in arrays))
            for row_slice in iter_slices(arrays[0])
        )
        return pa.concat_arrays(
            [build_batch(result).to_struct_array() for result in results]
        )

    return expand_struct(df, compute_columns(*input_cols))


def map_slices(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
    by: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Apply ``func`` to each partition, in slices of about ``slice_bytes`` of column ``by``."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        slices = (
            batch[row_slice]
            for batch in batches
            for row_slice in iter_slices(batch[by], slice_bytes)
        )
        return map(build_batch, func(slices))

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame, key: str, func: Callable[[pa.Table], Iterable[Columns]], schema: str
) -> DataFrame:
    """Apply ``func`` to each group as one in-memory table. The caller must bound group sizes."""
    build_batch = _make_batch_builder(df.sparkSession, schema)

    def process_group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield from map(build_batch, func(pa.Table.from_batches(batches)))

    return df.groupBy(key).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    key: str,
    func: Callable[[pa.Table, pa.Table], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Like :func:`map_groups`, but for two DataFrames cogrouped by ``key``."""
    build_batch = _make_batch_builder(left.sparkSession, schema)

    def process_cogroup(left_table: pa.Table, right_table: pa.Table) -> pa.Table:
        batches = [build_batch(result) for result in func(left_table, right_table)]
        return pa.Table.from_batches(batches) if batches else pa.table({})

    return (
        left.groupBy(key)
        .cogroup(right.groupBy(key))
        .applyInArrow(process_cogroup, schema)
    )
