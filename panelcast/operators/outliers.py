"""Detect sales outliers using the peer group's median and median absolute deviation (MAD)."""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.operators.joins import join_lookup
from panelcast.operators.ordering import lower_medians
from panelcast.operators.screening import filter_valid_sales
from panelcast.schemas import SALES_COLUMNS, SERIES_KEY
from panelcast.sources.workspace import stage

# Grouping keys for each peer group level, from the most specific to all sales.
PEER_GROUP_KEYS = {
    "series_and_holiday": (*SERIES_KEY, "is_holiday"),
    "series": SERIES_KEY,
    "dept": ("dept_id",),
    "chain": ("chain",),
}
# Converts a MAD to a standard deviation, assuming a normal distribution.
MAD_SCALE_FACTOR = 1.4826
# Minimum deviation as a fraction of the median, so small changes in steady sales are not flagged.
MIN_DEVIATION = 0.01


def _compute_peer_statistics(sales: DataFrame, basis: str, min_peers: int) -> DataFrame:
    """Return the ``centre`` and, if estimable, the ``scatter`` of each group with enough rows."""
    keys = PEER_GROUP_KEYS[basis]
    n_rows = F.col("n_rows")
    n_at_median = F.col("n_at_median")
    medians_df = lower_medians(sales, keys, "weekly_sales")
    medians_df = stage(
        medians_df if basis == "chain" else medians_df.filter(n_rows >= min_peers)
    )

    abs_deviation = F.abs(F.col("weekly_sales") - F.col("median"))
    has_zero_mad = 2 * n_at_median >= n_rows
    has_enough_off_median = n_rows - n_at_median >= min_peers
    include_in_mad = ~has_zero_mad | (has_enough_off_median & (abs_deviation > 0))
    mad_input_df = join_lookup(sales, medians_df, keys, "inner").filter(include_in_mad)
    mad_df = lower_medians(
        mad_input_df.select(*keys, abs_deviation.alias("distance")), keys, "distance"
    )
    centre = F.struct(F.lit(basis).alias("basis"), n_rows.alias("n_peers"), "median")
    return stage(
        join_lookup(
            medians_df.select(*keys, centre.alias("centre")),
            mad_df.select(*keys, (MAD_SCALE_FACTOR * F.col("median")).alias("scatter")),
            keys,
        )
    )


def sales_outliers(
    sales: DataFrame, threshold: float = 6.0, min_peers: int = 9
) -> DataFrame:
    """Return valid sales more than ``threshold`` deviations from their peer group's exact median.

    Every valid sale is evaluated. Its peers are the distinct rows, including itself, of the first
    level in ``PEER_GROUP_KEYS`` with at least ``min_peers`` of them; ``basis`` names that level.
    Duplicates and other outliers cannot mask an outlier, since they do not shift the median.
    ``excess`` is the amount minus that median.

    The deviation is the peers' scaled MAD. If at least half of them equal the median, as with a
    slow seller's zero-sales weeks, it is computed from the remaining rows only. If fewer than
    ``min_peers`` remain, the deviation, but not the median, falls back to the next level with one.
    """
    valid_sales = filter_valid_sales(sales)
    distinct_sales = stage(
        valid_sales.select(*SALES_COLUMNS).distinct().withColumn("chain", F.lit(0))
    )
    excess = F.col("weekly_sales") - F.col("own.median")
    deviation = F.greatest("scatter", MIN_DEVIATION * F.abs("own.median"))
    pending_df = distinct_sales.withColumn("own", F.lit(None))
    outlier_dfs = []
    for basis, keys in PEER_GROUP_KEYS.items():
        groups_df = pending_df.select(*keys).distinct()
        peers_df = (
            join_lookup(distinct_sales, groups_df, keys, "semi")
            if outlier_dfs
            else distinct_sales
        )
        joined_df = join_lookup(
            pending_df, _compute_peer_statistics(peers_df, basis, min_peers), keys
        )
        joined_df = joined_df.withColumn("own", F.coalesce("own", "centre"))
        needs_fallback = (
            F.lit(basis != "chain") & F.isnull("scatter") & ~excess.eqNullSafe(0)
        )
        candidates_df = stage(
            joined_df.filter(needs_fallback | (F.abs(excess) > threshold * deviation))
        )
        detail_cols = "own.basis", "own.n_peers", excess.alias("excess")
        outlier_dfs.append(
            candidates_df.filter(~needs_fallback).select(*SALES_COLUMNS, *detail_cols)
        )
        pending_df = candidates_df.filter(needs_fallback).select(
            *distinct_sales.columns, "own"
        )
        if pending_df.isEmpty():
            break
    return join_lookup(
        valid_sales, reduce(DataFrame.union, outlier_dfs), SALES_COLUMNS, "inner"
    )
