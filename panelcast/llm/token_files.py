"""Read and write a corpus as a single stream of bit-packed token ids, sorted by ``doc_id``.

``blocks/`` stores the stream in shards, each split into blocks of whole documents. A block is one
Parquet row containing its ids at the vocabulary's minimum bit width, its offset in the shard, and
the offset of each of its documents. Parquet is only a container: it lets Spark commit the files to
any storage backend and skip to a block by its offsets. ``manifest.json`` is written last and
records the id bit width and the start position of each shard.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate, pairwise
from typing import Self

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    chunk_offsets,
    to_list_array,
)
from panelcast.llm.bit_packing import pack_bits, unpack_bits
from panelcast.llm.scratch import write_and_reread
from panelcast.llm.tasks import Columns, map_slices, n_parts
from panelcast.llm.tokenizing import ENCODING_BYTES, RANGE_BYTES, SerializableTokenizer
from panelcast.operators.ordering import range_partition
from panelcast.sources import files

BLOCK_SCHEMA = (
    "shard INT, block_offset BIGINT, n_tokens BIGINT, first_doc_id BIGINT, last_doc_id BIGINT, "
    "doc_ids ARRAY<BIGINT>, doc_offsets ARRAY<BIGINT>, payload BINARY"
)
DOCUMENT_SCHEMA = "doc_id BIGINT, start BIGINT, n_tokens BIGINT, ids BINARY"


def _encode_shard(
    vocabulary: SerializableTokenizer,
    end_id: int,
    block_tokens: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[Columns]:
    tokens_written = 0
    for batch in batches:
        ids, doc_offsets = vocabulary.encode(batch["text"], end_id)
        row_offsets = chunk_offsets(doc_offsets, block_tokens)
        block_offsets = doc_offsets[row_offsets]
        yield {
            "shard": batch["range_no"].take(row_offsets[:-1]),
            "block_offset": tokens_written + block_offsets[:-1],
            "n_tokens": np.diff(block_offsets),
            "first_doc_id": batch["doc_id"].take(row_offsets[:-1]),
            "last_doc_id": batch["doc_id"].take(row_offsets[1:] - 1),
            "doc_ids": to_list_array(batch["doc_id"], row_offsets),
            "doc_offsets": to_list_array(
                doc_offsets[:-1] - np.repeat(block_offsets[:-1], np.diff(row_offsets)),
                row_offsets,
            ),
            "payload": [
                pack_bits(ids[start:end], vocabulary.id_bits)
                for start, end in pairwise(block_offsets)
            ],
        }
        tokens_written += len(ids)


def _decode_blocks(
    id_bits: int, shard_starts: np.ndarray, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    for batch in batches:
        block_sizes = batch["n_tokens"].to_pylist()
        payloads = zip(batch["payload"].to_pylist(), block_sizes)
        ids = np.concatenate(
            [unpack_bits(payload, id_bits, 0, size) for payload, size in payloads]
        )
        block_starts = (
            shard_starts[batch["shard"].to_numpy()] + batch["block_offset"].to_numpy()
        )
        block_indices = np.repeat(
            np.arange(len(batch)), batch["doc_ids"].value_lengths().to_numpy()
        )
        offsets_in_block = batch["doc_offsets"].flatten().to_numpy()
        offsets_in_batch = np.append(
            sizes_to_offsets(block_sizes)[block_indices] + offsets_in_block, len(ids)
        )
        yield {
            "doc_id": batch["doc_ids"].flatten(),
            "start": block_starts[block_indices] + offsets_in_block,
            "n_tokens": np.diff(offsets_in_batch),
            "ids": to_binary_array(ids, offsets_in_batch),
        }


@dataclass(frozen=True)
class TokenFiles:
    """Reader for a stored token stream. The last entry of ``shard_starts`` is its total length."""

    blocks: DataFrame
    id_bits: int
    shard_starts: np.ndarray

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> Self:
        """Open the output directory of a completed :func:`write_token_files` run."""
        manifest = files.read_json_record(spark, f"{path}/manifest.json")
        blocks_df = spark.read.schema(BLOCK_SCHEMA).parquet(f"{path}/blocks")
        return cls(
            blocks_df, manifest["id_bits"], np.array(manifest["shard_starts"], np.int64)
        )

    @property
    def n_tokens(self) -> int:
        """The total number of tokens in the stream."""
        return int(self.shard_starts[-1])

    def _decoded(self, blocks_df: DataFrame) -> DataFrame:
        decode = partial(_decode_blocks, self.id_bits, self.shard_starts)
        return map_slices(blocks_df, decode, DOCUMENT_SCHEMA, by="payload")

    def documents(self) -> DataFrame:
        """Return each document's ``start`` in the stream and ``ids`` as little-endian uint32."""
        return self._decoded(self.blocks)

    def document(self, doc_id: int) -> DataFrame:
        """Return the :meth:`documents` rows for ``doc_id``, decoding only the matching blocks."""
        starts_at_or_before = (F.col("first_doc_id") <= doc_id) | F.isnull(
            "first_doc_id"
        )
        blocks_df = self.blocks.filter(
            starts_at_or_before & (F.col("last_doc_id") >= doc_id)
        )
        return self._decoded(blocks_df).filter(F.col("doc_id") == doc_id)

    def read(self, start: int, count: int) -> np.ndarray:
        """Collect ``count`` ids from position ``start`` to the driver, e.g. a training window."""
        if start < 0 or count < 0 or start + count > self.n_tokens:
            raise IndexError(
                f"the stream has {self.n_tokens} ids, not {count} from {start}"
            )
        id_arrays = [np.empty(0, "<u4")]
        for shard, (shard_start, shard_end) in enumerate(
            pairwise(self.shard_starts.tolist())
        ):
            low = max(start, shard_start) - shard_start
            high = min(start + count, shard_end) - shard_start
            if low >= high:
                continue
            offset_col = F.col("block_offset")
            overlaps = (offset_col < high) & (offset_col + F.col("n_tokens") > low)
            predicate = (F.col("shard") == shard) & overlaps
            blocks = (
                self.blocks.filter(predicate)
                .select(offset_col, "n_tokens", "payload")
                .collect()
            )
            for offset, size, payload in sorted(blocks):
                first = max(low - offset, 0)
                id_arrays.append(
                    unpack_bits(
                        payload, self.id_bits, first, min(high - offset, size) - first
                    )
                )
        return np.concatenate(id_arrays)


def write_token_files(
    docs: DataFrame,
    path: str,
    tokenizer_file: str,
    end_id: int,
    block_tokens: int = 16_384,
    shard_bytes: int = RANGE_BYTES,
) -> TokenFiles:
    """Tokenise each text, append ``end_id`` and write the stream to a new directory at ``path``.

    Texts are shuffled once and encoded once, with one task per shard. The shard count is chosen so
    that shards average at most ``shard_bytes`` of text; it never affects the stream's contents.

    Null or empty text is stored as just ``end_id``, and a very long text produces an oversized
    block. Duplicate rows are all stored. Null ids sort first, and ties on ``doc_id`` are broken by
    a hash of the text. Other columns are ignored. Empty input produces an empty stream.
    """
    tokenizer = SerializableTokenizer.load(tokenizer_file)
    tokenizer.require_id(end_id)
    sort_keys = ["doc_id", F.xxhash64("text")]
    partitioned_df = range_partition(
        docs.select("doc_id", "text"), sort_keys, n_parts(docs, shard_bytes)
    )
    encode = partial(_encode_shard, tokenizer, end_id, block_tokens)
    encoded_df = map_slices(
        partitioned_df, encode, BLOCK_SCHEMA, "text", ENCODING_BYTES
    )
    blocks_df = write_and_reread(encoded_df, f"{path}/blocks")

    shard_sizes = dict(blocks_df.groupBy("shard").sum("n_tokens").collect())
    ordered_sizes = (
        shard_sizes.get(shard, 0) for shard in range(max(shard_sizes, default=-1) + 1)
    )
    manifest = {
        "id_bits": tokenizer.id_bits,
        "end_id": end_id,
        "shard_starts": list(accumulate(ordered_sizes, initial=0)),
    }
    files.write_json_record(docs.sparkSession, f"{path}/manifest.json", manifest)
    return TokenFiles.open(docs.sparkSession, path)
