"""Row and feature sampling for training, using Spark's RNGs seeded the same way as in MLlib.

A given seed therefore selects the same rows and features as ``GBTRegressor``, so a logged trial
can be reproduced with either implementation.
"""

from collections.abc import Iterator
from itertools import repeat
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def _get_rng_class(spark: SparkSession):
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom


def sample_rows(df: DataFrame, fraction: float, seed: int) -> DataFrame:
    """Sample approximately ``fraction`` of the rows for computing bin edges."""
    if fraction == 1:
        return df
    spark = df.sparkSession
    sampled_jrdd = df._jdf.javaRDD().sample(
        False, fraction, _get_rng_class(spark)(seed).nextInt()
    )
    return DataFrame(
        spark._jsparkSession.createDataFrame(sampled_jrdd, df._jdf.schema()), spark
    )


def row_sample_mask(tree_indices: range, fraction: float, seed: int) -> Column | None:
    """Build a bitmask column with one bit per tree, lowest first, set if the tree samples the row.

    Return None if every tree trains on every row.
    """
    if fraction == 1:
        return None
    sample_flags = (
        (F.rand(seed + tree_idx + 1) < fraction).cast("int")
        for tree_idx in tree_indices
    )
    return sum(is_sampled * 2**bit for bit, is_sampled in enumerate(sample_flags))


def sample_node_columns(
    spark: SparkSession, n_columns: int, fraction: float, seed: int
) -> Iterator[list[int]]:
    """Yield the candidate split columns for each successive node, using reservoir sampling."""
    sample_size = ceil(fraction * n_columns)
    if sample_size == n_columns:
        yield from repeat(list(range(n_columns)))
    seed_rng = spark._jvm.java.util.Random(seed)
    rng_class = _get_rng_class(spark)
    while True:
        reservoir = list(range(sample_size))
        rng = rng_class(seed_rng.nextLong())
        for column in range(sample_size, n_columns):
            if (slot := int(rng.nextDouble() * (column + 1))) < sample_size:
                reservoir[slot] = column
        yield reservoir
