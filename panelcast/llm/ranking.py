"""Top-N rows per group, using salting to avoid sorting an entire group in one task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Each group is first ranked within this many salt buckets; their top rows are then ranked together.
N_SALT_BUCKETS = 256


def top_n_per_group(
    df: DataFrame, group_col: str, order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows of each group with a 1-based ``rank`` column."""

    def keep_top_n(
        candidates_df: DataFrame, *partition_cols: Column | str
    ) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy(*partition_cols).orderBy(*order_by)
        )
        return candidates_df.withColumn("rank", rank).filter(F.col("rank") <= n)

    salt = F.pmod(F.xxhash64(*df.columns), F.lit(N_SALT_BUCKETS))
    return keep_top_n(keep_top_n(df, group_col, salt), group_col)
