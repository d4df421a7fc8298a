"""Columnar storage of examples in chunks that preserve partitioning and row order.

Training scans the examples repeatedly in every fold, for statistics, sampling and binning. Each
chunk is a single Spark row, so Spark's per-row overhead is only paid when storing the examples.
"""

from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from panelcast.models.draws import sample_rows
from panelcast.models.transfer import pack_numeric_columns, scatter_numbers
from panelcast.sources.workspace import checkpoint, ship_library_to_executors

ROWS_PER_CHUNK = 50_000

Batches = Iterable[pa.RecordBatch]


def rebatch(batches: Batches, size: int) -> Iterator[pa.Table]:
    """Regroup the batches into tables of exactly ``size`` rows; the last may be smaller."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        while sum(map(len, buffer)) >= size:
            table = pa.Table.from_batches(buffer)
            yield table[:size]
            buffer = table[size:].to_batches()
    if sum(map(len, buffer)):
        yield pa.Table.from_batches(buffer)


def _compress_column(column: pa.ChunkedArray) -> bytes:
    batch = pa.record_batch({"values": column.combine_chunks()})
    sink = pa.BufferOutputStream()
    options = pa.ipc.IpcWriteOptions(compression="lz4", use_threads=False)
    with pa.ipc.new_stream(sink, batch.schema, options=options) as writer:
        writer.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _decompress_column(payload: pa.BinaryScalar) -> pa.Array:
    options = pa.ipc.IpcReadOptions(use_threads=False)
    return pa.ipc.open_stream(payload.as_py(), options=options).read_next_batch()[
        "values"
    ]


def _pack_into_chunks(
    size: int, dtypes: list, slices: Sequence[str], batches: Batches
) -> Batches:
    for table in rebatch(map(partial(scatter_numbers, dtypes), batches), size):
        compressed = {
            name: [_compress_column(table[name])] for name in table.column_names
        }
        slice_sizes = {
            f"{name}_size": [table[name].combine_chunks().true_count] for name in slices
        }
        yield pa.record_batch(compressed | slice_sizes)


def _members(
    names: Sequence[str], chunks: pa.RecordBatch, chunk_idx: int
) -> pa.RecordBatch:
    rows = pa.record_batch(
        {name: _decompress_column(chunks[name][chunk_idx]) for name in names}
    )
    is_member = _decompress_column(chunks["_members"][chunk_idx])
    return rows.filter(is_member) if is_member.true_count < len(rows) else rows


def unpack(names: Sequence[str], batches: Batches) -> Batches:
    """Decompress the output of :meth:`Chunks.columns` into the slice's rows, inside a task."""
    for chunks in batches:
        for chunk_idx in range(len(chunks)):
            yield _members(names, chunks, chunk_idx)


def _pick(
    names: Sequence[str], places: dict[int, np.ndarray], batches: Batches
) -> Batches:
    for chunks in batches:
        for chunk_idx, chunk_id in enumerate(chunks["_chunk_id"].to_pylist()):
            if chunk_id in places:
                yield _members(names, chunks, chunk_idx).take(places[chunk_id])


@dataclass(frozen=True)
class Chunks:
    """A slice of stored rows. Per chunk, ``_members`` is its row mask and ``_size`` its row count."""

    stored: DataFrame
    schema: StructType

    @classmethod
    def store(cls, df: DataFrame, slices: Sequence[Column]) -> list["Chunks"]:
        """Materialize ``df`` once as chunks and return one slice per filter condition."""
        ship_library_to_executors(df.sparkSession)
        conditions = {f"_slice_{i}": condition for i, condition in enumerate(slices)}
        flagged_df = df.withColumns(conditions)
        binary_fields = [f"`{name}` BINARY" for name in flagged_df.columns]
        size_fields = [f"{name}_size BIGINT" for name in conditions]
        pack = partial(
            _pack_into_chunks, ROWS_PER_CHUNK, flagged_df.dtypes, list(conditions)
        )
        packed_df = pack_numeric_columns(flagged_df).mapInArrow(
            pack, ", ".join(binary_fields + size_fields)
        )
        stored_df = checkpoint(
            packed_df.withColumn("_chunk_id", F.monotonically_increasing_id())
        )

        def select_slice(name: str) -> "Chunks":
            slice_cols = F.col(name).alias("_members"), F.col(f"{name}_size").alias(
                "_size"
            )
            slice_df = stored_df.select(*df.columns, "_chunk_id", *slice_cols).filter(
                F.col("_size") > 0
            )
            return cls(slice_df, df.schema.toNullable())

        return list(map(select_slice, conditions))

    def columns(self, names: Sequence[str]) -> DataFrame:
        """Project the chunks to the named columns and the metadata needed to read them."""
        return self.stored.select(*names, "_members", "_chunk_id")

    def rows(self, *names: str) -> DataFrame:
        """Unpack the slice into a row-level DataFrame with the named columns (default: all)."""
        schema = (
            StructType([self.schema[name] for name in names]) if names else self.schema
        )
        return self.columns(schema.names).mapInArrow(
            partial(unpack, schema.names), schema
        )

    def sample(self, names: Sequence[str], fraction: float, seed: int) -> DataFrame:
        """Sample the same rows as :func:`sample_rows`; ``fraction`` must be small enough to collect.

        Sampling depends only on a row's partition and position, so row offsets are sampled instead
        of the rows themselves.
        """
        if fraction == 1:
            return self.rows(*names)
        offset_col = F.explode(F.sequence(F.lit(0), F.col("_size") - 1))
        sampled = sample_rows(
            self.stored.select("_chunk_id", offset_col), fraction, seed
        ).toArrow()
        chunk_ids, offsets = (column.to_numpy() for column in sampled.columns)
        unique_ids, start_indices = np.unique(chunk_ids, return_index=True)
        offsets_by_chunk = dict(
            zip(unique_ids.tolist(), np.split(offsets, start_indices[1:]))
        )
        schema = StructType([self.schema[name] for name in names])
        return self.columns(names).mapInArrow(
            partial(_pick, names, offsets_by_chunk), schema
        )
