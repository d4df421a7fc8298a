"""Training data, prepared once and reused across model fits."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass, field
from functools import cached_property
from math import ceil, isqrt

import numpy as np
from pyspark import RDD
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import SharedResults, map_concurrently, spread
from panelcast.errors import InvalidSettingError
from panelcast.models.blocks import (
    store_blocks_from_chunks,
    find_bin_edges,
    read_blocks,
)
from panelcast.models.chunks import Chunks
from panelcast.operators.encoding import Encoding
from panelcast.operators.features import row_local_features, with_features
from panelcast.operators.matrix import NULLABLE_FEATURES, MatrixLayout
from panelcast.schemas import FEATURES

log = logging.getLogger(__name__)

# Trees make one pass per level, so partitions should be neither tiny nor too large to cache.
FEWEST_ROWS_PER_PARTITION = 12_500
MOST_ROWS_PER_PARTITION = 2_000_000
# Duplicates of a row are distributed across partitions in salt buckets of this size.
COPIES_PER_LOT = 4096
# A partition is skewed if it would exceed the mean partition size by this factor.
CROWDING = 1.25
# Every running fit caches its own copy of the examples, at up to 100 bytes each.
CACHED_ROWS_PER_CORE = 7_500_000


def max_concurrent_jobs(spark: SparkSession, n_rows: int, fits_each: int = 1) -> int:
    """Return the concurrency limit (at least 1) for jobs of ``fits_each`` fits on ``n_rows`` rows."""
    cache_capacity = spark.sparkContext.defaultParallelism * CACHED_ROWS_PER_CORE
    return max(1, cache_capacity // max(n_rows * fits_each, 1))


def partition_count(n_rows: int, rows_per_partition: int | None = None) -> int:
    """Return the number of training partitions, independent of cluster size.

    Without ``rows_per_partition``, partition count and size both grow with the square root of
    ``n_rows`` until the size reaches ``MOST_ROWS_PER_PARTITION``.
    """
    if rows_per_partition is not None:
        if rows_per_partition < 1:
            raise InvalidSettingError("rows_per_partition must be at least 1")
        return max(1, ceil(n_rows / rows_per_partition))
    sqrt_partitions = isqrt(n_rows // FEWEST_ROWS_PER_PARTITION)
    return max(1, sqrt_partitions, ceil(n_rows / MOST_ROWS_PER_PARTITION))


def with_salt(
    df: DataFrame, n_rows: int, rows_per_partition: int | None = None
) -> DataFrame:
    """Add the salt ``lot`` and ``n_copies``, so that hashing row and salt balances the partitions.

    Only a heavily duplicated row can skew a partition. One scan finds the skewed partitions, and
    only their rows are shuffled to be counted and collapsed into salt buckets. Every other row gets
    ``lot`` 0 and ``n_copies`` 1.
    """
    n_partitions = partition_count(n_rows, rows_per_partition)
    default_salt = {"lot": F.lit(0).cast("bigint"), "n_copies": F.lit(1).cast("bigint")}
    if n_partitions == 1:
        return df.withColumns(default_salt)

    partition_id = F.pmod(F.hash(*df.columns, default_salt["lot"]), F.lit(n_partitions))
    sizes_df = df.groupBy(partition_id).count()
    skewed_df = sizes_df.filter(F.col("count") > CROWDING * n_rows / n_partitions)
    skewed_ids = [pid for pid, _ in skewed_df.collect()]
    if not skewed_ids:
        return df.withColumns(default_salt)

    n_copies = F.col("count")
    bucket_size = F.lit(COPIES_PER_LOT)
    salted_df = (
        df.filter(partition_id.isin(skewed_ids))
        .groupBy(*df.columns)
        .count()
        .withColumn("lot", F.explode(F.sequence(F.lit(0), n_copies - 1, bucket_size)))
        .select(
            *df.columns,
            "lot",
            F.least(n_copies - F.col("lot"), bucket_size).alias("n_copies"),
        )
    )
    return (
        df.filter(~partition_id.isin(skewed_ids))
        .withColumns(default_salt)
        .unionByName(salted_df)
    )


def stage_examples(
    df: DataFrame,
    covariates: DataFrame,
    encoding: Encoding,
    rows_per_partition: int | None = None,
) -> DataFrame:
    """Add features to the rows ``encoding`` was fitted on, ready to be stored as a training set.

    Sampling during a fit depends on the partitioning and the row order within partitions. Both are
    derived from row content alone, and stored chunks, unlike a Parquet scan, preserve them. The
    same rows, seed and ``rows_per_partition`` therefore give the same model on any cluster,
    regardless of how the input was stored.

    Features that need no shuffle are added after the repartition to reduce shuffle size.
    """
    salted_df = spread(with_salt(df, encoding.n_rows, rows_per_partition))
    all_broadcast = all(
        dictionary.is_broadcast for dictionary in encoding.dictionaries.values()
    )
    partitioned_df = (
        with_features(
            salted_df if all_broadcast else encoding.encode(salted_df),
            covariates,
            encoding,
        )
        .drop(*row_local_features())
        .repartition(
            partition_count(encoding.n_rows, rows_per_partition), *df.columns, "lot"
        )
        .sortWithinPartitions(*df.columns)
        .withColumn("copy", F.explode(F.sequence(F.lit(1), "n_copies")))
        .withColumns(row_local_features())
    )
    examples_df = encoding.encode(partitioned_df) if all_broadcast else partitioned_df
    passthrough_cols = [name for name in df.columns if name not in FEATURES]
    return examples_df.select(
        *passthrough_cols, *(name for name in FEATURES if name in examples_df.columns)
    )


@dataclass(frozen=True)
class TrainingSet:
    """Stored examples, with imputation values and target statistics computed only from them."""

    chunks: Chunks
    layout: MatrixLayout
    n_rows: int
    target_mean: float | None
    target_std: float | None
    _edges: SharedResults = field(
        default_factory=SharedResults, init=False, repr=False, compare=False
    )
    _stored: SharedResults = field(
        default_factory=SharedResults, init=False, repr=False, compare=False
    )

    @classmethod
    def of_chunks(cls, chunks: Chunks) -> "TrainingSet":
        """Build from stored chunks, computing statistics in one pass over only the needed columns."""
        target_aggs = (
            agg_fn("weekly_sales") for agg_fn in (F.count, F.avg, F.stddev_pop)
        )
        df = chunks.rows("weekly_sales", *NULLABLE_FEATURES)
        feature_stats, *target_stats = df.agg(
            MatrixLayout.statistics(F.lit(True)), *target_aggs
        ).first()
        return cls(chunks, MatrixLayout.of(chunks.stored, feature_stats), *target_stats)

    @classmethod
    def of_slices(
        cls, examples_df: DataFrame, conditions: Sequence[Column]
    ) -> list["TrainingSet"]:
        """Build one training set per filter condition, computing and storing the examples once."""
        return map_concurrently(
            examples_df.sparkSession,
            cls.of_chunks,
            Chunks.store(examples_df, conditions),
        )

    @classmethod
    def of(cls, examples_df: DataFrame) -> "TrainingSet":
        """Store all the examples and build a single training set from them."""
        (training_set,) = cls.of_slices(examples_df, [F.lit(True)])
        if not training_set.n_rows:
            log.warning(
                "there are no usable sales; models trained on them refuse every request"
            )
        return training_set

    @cached_property
    def examples(self) -> DataFrame:
        """The stored examples as a DataFrame with one row per example."""
        return self.chunks.rows()

    def bin_edges(self, seed: int) -> list[np.ndarray]:
        """Return the candidate split thresholds for each matrix column, cached per seed."""

        def compute_edges() -> list[np.ndarray]:
            return find_bin_edges(self.chunks, self.layout, self.n_rows, seed)

        return self._edges.get(seed, compute_edges)

    def blocks(self, seed: int, draws: Column | None = None) -> RDD:
        """Return the examples as an RDD of binned blocks. Binning runs once per seed."""

        def store_blocks() -> DataFrame:
            return store_blocks_from_chunks(
                self.chunks, self.layout, self.bin_edges(seed), self.n_rows
            )

        return read_blocks(self._stored.get(seed, store_blocks), draws, self.n_rows)

    def vectors(self) -> DataFrame:
        """Return the examples with an MLlib ``features`` vector column."""
        return self.layout.with_vector(self.examples)
