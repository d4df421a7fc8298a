"""Efficient Arrow transfer of wide numeric rows to Python workers.

When Spark fills an Arrow batch, it recomputes the size of every field after each row, which costs
more than copying the values. Each row's numeric columns are therefore packed into one array of
doubles. A bigint is split into its high and low 32 bits to avoid losing precision.
"""

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.names import named

_PACKED_COLUMN = "_numbers"
_ARROW_TYPES = {"int": pa.int32(), "double": pa.float64(), "boolean": pa.bool_()}


def _parts(column: Column, sql_type: str) -> list[Column]:
    if sql_type == "bigint":
        return [F.shiftright(column, 32), column.bitwiseAND(2**32 - 1)]
    if sql_type == "date":
        return [F.unix_date(column)]
    return [column] if sql_type in _ARROW_TYPES else []


def _assemble_column(parts: Iterator[pa.Array], sql_type: str) -> pa.Array:
    if sql_type == "bigint":
        high = next(parts).cast(pa.int64())
        low = next(parts).cast(pa.int64())
        return pc.add(pc.multiply(high, 2**32), low)
    if sql_type == "date":
        return next(parts).cast(pa.int32()).cast(pa.date32())
    return next(parts).cast(_ARROW_TYPES[sql_type])


def pack_numeric_columns(df: DataFrame) -> DataFrame:
    """Pack int, bigint, double, date and boolean columns into one array; pass the rest through."""
    parts = {name: _parts(named(name), sql_type) for name, sql_type in df.dtypes}
    packed = F.array(
        *(part.cast("double") for col_parts in parts.values() for part in col_parts)
    )
    return df.select(
        packed.alias(_PACKED_COLUMN),
        *(named(name) for name in parts if not parts[name])
    )


def scatter_numbers(
    dtypes: list[tuple[str, str]], batch: pa.RecordBatch
) -> pa.RecordBatch:
    """Reverse :func:`pack_numeric_columns` on a worker, given the original ``dtypes``."""
    packed = batch[_PACKED_COLUMN].flatten()
    values, null_masks = (
        flat.to_numpy(zero_copy_only=False).reshape(len(batch), -1).T.copy()
        for flat in (packed, packed.is_null())
    )
    parts = (
        pa.array(part, mask=mask if mask.any() else None)
        for part, mask in zip(values, null_masks)
    )
    passthrough_cols = batch.schema.names[1:]
    return pa.record_batch(
        {
            name: (
                batch[name]
                if name in passthrough_cols
                else _assemble_column(parts, sql_type)
            )
            for name, sql_type in dtypes
        }
    )
