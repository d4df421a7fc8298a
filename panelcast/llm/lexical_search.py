"""Exact BM25 ranking of all documents for a set of queries, using integer scores.

The score is the inner product of a query's term weights and a document's saturated term counts. The
corpus is indexed once into shards of term counts, and queries are broadcast in blocks. For each
shard, a ball tree is built over the documents and searched best-first. The tree uses only the
block's terms, which gives much tighter bounds than the full vocabulary. Each task keeps a running
top-k across its shards and emits only those hits. Neither texts nor shards are shuffled.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial, reduce
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.llm import arrays
from panelcast.llm.ball_tree import BallTree, SparseRows
from panelcast.llm.ranking import top_n_per_group
from panelcast.llm.scratch import Scratch, persist_result, write_and_reread
from panelcast.llm.tasks import Columns, map_slices
from panelcast.llm.words import NON_ALPHANUMERIC, TokenizedWords
from panelcast.operators.joins import join_lookup
from panelcast.operators.ordering import running_totals

# Approximate amount of text indexed per shard.
SHARD_BYTES = 8 * 1024**2
# Maximum queries per tree search batch. Each query stores a bound for every node.
QUERIES_AT_ONCE = 512

_SHARD_SCHEMA = (
    "n_docs BIGINT, n_terms BIGINT, doc_ids ARRAY<BIGINT>, sizes BINARY, codes BINARY, "
    "counts BINARY, vocabulary ARRAY<STRUCT<term: BINARY, n_holders: INT>>"
)
_HIT_SCHEMA = "item_id BIGINT, doc_id BIGINT, score BIGINT"
_BEST_FIRST = [("query", "ascending"), ("score", "descending"), ("doc_id", "ascending")]


@dataclass(frozen=True)
class RankingConfig:
    """Settings for the number of results per query, BM25 scoring and batching.

    ``k1_tenths`` and ``b_percent`` control BM25's saturation and length normalisation. Each
    broadcast query block has fewer than ``block_terms`` terms, excluding those of its first query.
    Neither ``block_terms`` nor ``leaf_size`` affects the result.
    """

    top: int = 50
    k1_tenths: int = 20
    b_percent: int = 50
    leaf_size: int = 16
    block_terms: int = 50_000

    def __post_init__(self):
        if min(self.top, self.block_terms) < 1 or self.leaf_size < 2:
            raise InvalidSettingError(
                "top and block_terms must be at least 1, and leaf_size 2"
            )
        if self.k1_tenths < 0 or not 0 <= self.b_percent <= 100:
            raise InvalidSettingError(
                "k1_tenths must not be negative, nor b_percent outside 0-100"
            )


def _encode_index_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    """Encode each batch as one shard row with its vocabulary and per-document term counts."""
    for batch in batches:
        words = TokenizedWords.split(batch["text"], NON_ALPHANUMERIC)
        if not len(words.values):
            continue
        encoded = words.values.dictionary_encode()
        has_terms = words.counts > 0
        pairs = (
            arrays.offsets_to_row_indices(words.bounds) << 32
            | encoded.indices.to_numpy()
        )
        pairs, counts = np.unique(pairs, return_counts=True)
        codes = pairs.astype(np.uint32)
        sizes = np.diff(arrays.find_run_offsets(pairs >> 32))
        fields = encoded.dictionary, np.bincount(codes)
        vocabulary = pa.StructArray.from_arrays(fields, ["term", "n_holders"])
        packed = {"sizes": sizes, "codes": codes, "counts": counts}
        yield {
            "n_docs": [len(sizes)],
            "n_terms": [len(words.values)],
            "doc_ids": arrays.to_list_array(
                batch["doc_id"].filter(has_terms), [0, len(sizes)]
            ),
            **{
                name: [values.astype(np.uint32).tobytes()]
                for name, values in packed.items()
            },
            "vocabulary": arrays.to_list_array(vocabulary, [0, len(vocabulary)]),
        }


def _tokenize_queries(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for batch in batches:
        words = TokenizedWords.split(batch["text"], NON_ALPHANUMERIC)
        yield {
            "item_id": batch["item_id"].take(
                arrays.offsets_to_row_indices(words.bounds)
            ),
            "term": words.values,
        }


class _QueryBlock(NamedTuple):
    """Sparse query weight vectors over ``terms``, plus corpus statistics and scoring settings."""

    item_ids: pa.Array
    terms: pa.Array
    vectors: SparseRows
    n_docs: int
    n_terms: int
    ranking: RankingConfig

    @classmethod
    def of(
        cls, weighted: pa.Table, n_docs: int, n_terms: int, config: RankingConfig
    ) -> Self:
        """Build a query block from (item_id, term, weight) rows."""
        items = (
            weighted["item_id"]
            .combine_chunks()
            .dictionary_encode(null_encoding="encode")
        )
        terms = weighted["term"].combine_chunks().dictionary_encode()
        order = np.argsort(items.indices.to_numpy())
        vectors = SparseRows(
            arrays.sizes_to_offsets(np.bincount(items.indices.to_numpy())),
            terms.indices.to_numpy()[order],
            weighted["weight"].to_numpy()[order],
        )
        return cls(items.dictionary, terms.dictionary, vectors, n_docs, n_terms, config)

    def documents(self, shard: pa.RecordBatch) -> SparseRows:
        """Return the saturated counts of this block's terms for each document in the shard."""
        sizes, codes, counts = (
            arrays.flat_values(shard[name], np.uint32)[0].astype(np.int64)
            for name in ("sizes", "codes", "counts")
        )
        offsets = arrays.sizes_to_offsets(sizes)
        b_percent = self.ranking.b_percent
        lengths = np.add.reduceat(counts, offsets[:-1]).astype(object)
        norms = (
            100 - b_percent + b_percent * lengths * self.n_docs // self.n_terms
        ).astype(int)
        values = (
            10**9
            * counts
            // (1000 * counts + self.ranking.k1_tenths * norms.repeat(sizes))
        )
        term_indices = pc.index_in(
            shard["vocabulary"].flatten().field("term"), self.terms
        )
        dimensions = term_indices.fill_null(-1).to_numpy()[codes]
        selected = np.flatnonzero((dimensions >= 0) & (values > 0))
        return SparseRows(
            np.searchsorted(selected, offsets), dimensions[selected], values[selected]
        )


class _TopKAccumulator:
    """Tracks each query's top-k documents across the shards a task has searched."""

    def __init__(self, block: _QueryBlock):
        self._block = block
        self._scores = np.zeros((len(block.item_ids), block.ranking.top), np.int64)
        self.table = pa.table(
            {name: pa.array([], pa.int64()) for name, _ in _BEST_FIRST}
        )

    def search(self, shard: pa.RecordBatch) -> None:
        """Search one shard and merge its hits into the running top-k."""
        block, n_queries = self._block, len(self._scores)
        documents = block.documents(shard)
        if not len(documents.values):
            return
        tree = BallTree.of(documents, len(block.terms), block.ranking.leaf_size)
        candidates = [self.table]
        for query_batch in np.array_split(
            np.arange(n_queries), -(-n_queries // QUERIES_AT_ONCE)
        ):
            hits = tree.search(
                block.vectors.take(query_batch), self._scores[query_batch]
            )
            columns = (
                query_batch[hits.queries],
                hits.scores,
                shard["doc_ids"].flatten().take(hits.points),
            )
            candidates.append(pa.table(columns, schema=self.table.schema))

        ranked = pa.concat_tables(candidates).sort_by(_BEST_FIRST)
        queries = ranked["query"].to_numpy()
        ranks = np.arange(len(queries)) - np.searchsorted(queries, queries)
        in_top_k = ranks < block.ranking.top
        self.table = ranked.filter(in_top_k)
        self._scores[queries[in_top_k], ranks[in_top_k]] = self.table[
            "score"
        ].to_numpy()


def _search_shards(
    block: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[Columns]:
    top_k = _TopKAccumulator(block.value)
    for batch in batches:
        for row in range(len(batch)):
            top_k.search(batch[row : row + 1])
    item_ids = block.value.item_ids.take(top_k.table["query"])
    yield {
        "item_id": item_ids,
        **{name: top_k.table[name] for name in ("doc_id", "score")},
    }


def _assign_query_blocks(weighted: DataFrame, block_terms: int) -> DataFrame:
    """Assign each query a ``block`` number based on the running total of query terms."""
    sizes = weighted.groupBy("item_id").agg(
        F.count("*").alias("size"), F.lit(0).alias("all")
    )
    block = F.expr(f"(size_so_far - 1) div {block_terms}").alias("block")
    blocks = running_totals(sizes, ["all"], "item_id", ["size"]).select(
        "item_id", block
    )
    return join_lookup(weighted, blocks, ["item_id"])


def _build_shards(docs: DataFrame) -> DataFrame:
    texts = docs.select("doc_id", "text")
    return map_slices(texts, _encode_index_shards, _SHARD_SCHEMA, "text", SHARD_BYTES)


@dataclass(frozen=True)
class TermIndex:
    """A persisted index of a corpus's term counts, reusable across query sets."""

    shards: DataFrame

    @classmethod
    def build(cls, docs: DataFrame, folder: str) -> Self:
        """Index all (doc_id, text) rows and write the shards to a new ``folder``."""
        return cls(write_and_reread(_build_shards(docs), folder))

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> Self:
        """Open an index written by :meth:`build`."""
        return cls(spark.read.schema(_SHARD_SCHEMA).parquet(folder))

    def _weighted(self, terms: DataFrame, n_docs: int) -> DataFrame:
        """Add the IDF ``weight`` to persisted (item_id, term) rows, dropping non-scoring terms."""
        vocabularies = self.shards.select(F.inline("vocabulary"))
        matched_terms = join_lookup(
            vocabularies, terms.select("term").distinct(), ["term"], "semi"
        )
        idf_ratio = F.lit(2.0 * n_docs + 2) / (2 * F.sum("n_holders") + 1)
        weights = matched_terms.groupBy("term").agg(
            F.floor(1000 * F.log(idf_ratio)).alias("weight")
        )
        return join_lookup(terms, weights.filter("weight > 0"), ["term"], "inner")

    def search(
        self, queries: DataFrame, config: RankingConfig = RankingConfig()
    ) -> DataFrame:
        """Rank the indexed documents for each query, as described in :func:`rank_documents`."""
        spark = queries.sparkSession
        n_docs, n_terms = (
            n or 0 for n in self.shards.groupBy().sum("n_docs", "n_terms").first()
        )
        with Scratch(spark) as scratch:
            items = queries.select("item_id", "text")
            term_schema = "item_id BIGINT, term BINARY"
            terms = scratch.store(
                map_slices(items, _tokenize_queries, term_schema, "text").distinct()
            )
            weighted = scratch.store(self._weighted(terms, n_docs))
            blocks = scratch.store(_assign_query_blocks(weighted, config.block_terms))

            def search_block(block_id: int) -> DataFrame:
                block_rows = blocks.filter(F.col("block") == block_id).toArrow()
                block = spark.sparkContext.broadcast(
                    _QueryBlock.of(block_rows, n_docs, n_terms, config)
                )
                hits = map_slices(
                    self.shards, partial(_search_shards, block), _HIT_SCHEMA, "codes"
                )
                order = F.desc("score"), F.asc_nulls_last("doc_id")
                top_hits = scratch.store(
                    top_n_per_group(hits, "item_id", order, config.top)
                )
                block.destroy()
                return top_hits

            block_ids = [
                block_id for (block_id,) in blocks.select("block").distinct().collect()
            ]
            results = reduce(DataFrame.union, map(search_block, block_ids or [0]))
            return persist_result(results.select("item_id", "rank", "doc_id", "score"))


def rank_documents(
    docs: DataFrame, queries: DataFrame, config: RankingConfig = RankingConfig()
) -> DataFrame:
    """Return the top (rank, doc_id, score) hits scoring above 0 for each (item_id, text) query.

    Terms are runs of letters, digits and non-ASCII characters, with A-Z lowercased. Let N be the
    number of documents with at least one term, L their total length in terms, n the length of one
    document, tf the term frequency in that document and df the term's document frequency. With
    ``m = 100 - b_percent + b_percent * n * N div L``, each distinct query term contributes
    ``w * (10**9 * tf div (1000 * tf + k1_tenths * m))``, where ``w`` is
    ``floor(1000 * ln((2N + 2) / (2df + 1)))``.

    Null or empty documents and queries have no terms, and long texts are not truncated. Ties are
    broken by ascending ``doc_id``, nulls last. Duplicate documents are each counted and ranked,
    whereas query rows with the same ``item_id`` (including null) are merged into one query. Other
    columns are ignored, and the result is empty if either input is empty.
    """
    with Scratch(docs.sparkSession) as scratch:
        return TermIndex(scratch.store(_build_shards(docs))).search(queries, config)
