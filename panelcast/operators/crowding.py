"""Handle data skew by separately processing groups that are too large for a single task."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators import joins
from panelcast.sources.workspace import checkpoint

# A group with more rows than this is treated as skewed.
MOST_ROWS_PER_GROUP = 10_000


def dispatch_by_group_size(
    df: DataFrame,
    keys: Sequence[str],
    transform_small: Callable[[DataFrame], DataFrame],
    transform_skewed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply one of two transforms to each group based on its row count, and union the results.

    ``transform_small`` may shuffle a whole group into one task; ``transform_skewed`` must not.
    """
    sizes_df = df.groupBy(*keys).agg(F.count("*").alias("_size"))
    skewed_keys_df = checkpoint(
        sizes_df.filter(F.col("_size") > MOST_ROWS_PER_GROUP).select(*keys)
    )
    if not (n_skewed_keys := skewed_keys_df.count()):
        return transform_small(df)
    if n_skewed_keys <= joins.BROADCAST_ROW_LIMIT:
        skewed_keys_df = F.broadcast(skewed_keys_df)
    small_df, skewed_df = (
        joins.join_lookup(df, skewed_keys_df, keys, how) for how in ("anti", "semi")
    )
    return transform_small(small_df).unionByName(transform_skewed(skewed_df))
