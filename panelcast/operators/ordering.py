"""Row numbers, running totals and medians that never put a large table or group into one task.

Rows are range-partitioned into sorted partitions of similar size. Each partition is processed
independently, and only its subtotal is propagated to later partitions.
"""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.operators.crowding import dispatch_by_group_size
from panelcast.operators.joins import SizedLookup, join_lookup
from panelcast.sources.tables import create_small_table
from panelcast.sources.workspace import stage

SINGLE_SORT_ROW_LIMIT = 250_000


def range_partition(
    df: DataFrame, order_by: Sequence[Column | str], num_partitions: int | None = None
) -> DataFrame:
    """Range-partition and sort the rows, adding ``range_no``. Callers must materialize the result.

    Ties are broken by source partition ID. This splits a large group of duplicates across several
    ranges and, unlike a random salt, is deterministic across task retries.
    If ``num_partitions`` is omitted, Spark chooses the partition count.
    """
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(
            *([num_partitions] if num_partitions else []), *order_by, "_origin"
        )
        .sortWithinPartitions(*order_by)
        .select(*df.columns, F.spark_partition_id().alias("range_no"))
    )


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], name: str, max_rows: int
) -> DataFrame:
    """Add a consecutive, zero-based row index. ``max_rows`` is an upper bound on the row count."""
    monotonic_id = F.monotonically_increasing_id()
    if max_rows <= SINGLE_SORT_ROW_LIMIT:
        return (
            df.repartition(1)
            .sortWithinPartitions(*order_by)
            .withColumn(name, monotonic_id)
        )

    partitioned_df = stage(range_partition(df, order_by).withColumn(name, monotonic_id))
    range_stats = sorted(
        partitioned_df.groupBy("range_no").agg(F.min(name), F.count("*")).collect()
    )
    starts = accumulate((size for _, _, size in range_stats), initial=0)
    offsets_df = create_small_table(
        df.sparkSession,
        (
            {"range_no": range_no, "shift": start - min_id}
            for (range_no, min_id, _), start in zip(range_stats, starts)
        ),
        "range_no INT, shift BIGINT",
    )
    joined_df = SizedLookup(offsets_df, "range_no", len(range_stats)).attach(
        partitioned_df, "shift"
    )
    return joined_df.select(*df.columns, (F.col(name) + F.col("shift")).alias(name))


def with_range_number(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Add a materialized ``range_no`` that is non-decreasing in ``order_by`` order."""
    return stage(range_partition(df, order_by))


def running_totals_over_ranges(
    partitioned_df: DataFrame,
    group_by: Sequence[str],
    order_by: str,
    sum_cols: Sequence[str],
) -> DataFrame:
    """Compute :func:`running_totals` for rows that already have a ``range_no``."""
    range_keys = [*group_by, "range_no"]
    group_window = Window.partitionBy(*group_by).orderBy("range_no")
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    offsets_df = (
        partitioned_df.groupBy(*range_keys)
        .agg(*(F.sum(name).alias(name) for name in sum_cols))
        .select(
            *range_keys,
            *(
                F.sum(name).over(preceding_window).alias(f"{name}_so_far")
                for name in sum_cols
            ),
            *(
                F.sum(name).over(full_window).alias(f"{name}_total")
                for name in sum_cols
            ),
        )
    )
    local_window = Window.partitionBy(*range_keys).orderBy(order_by)
    local_window = local_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    return join_lookup(partitioned_df, offsets_df, range_keys).withColumns(
        {
            f"{name}_so_far": F.coalesce(f"{name}_so_far", F.lit(0))
            + F.sum(name).over(local_window)
            for name in sum_cols
        }
    )


def running_totals(
    df: DataFrame, group_by: Sequence[str], order_by: str, sum_cols: Sequence[str]
) -> DataFrame:
    """Add the inclusive cumulative sum ``<col>_so_far`` and the sum ``<col>_total`` per group."""
    partitioned_df = with_range_number(df, [*group_by, order_by])
    return running_totals_over_ranges(
        partitioned_df, group_by, order_by, sum_cols
    ).drop("range_no")


def _in_memory_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    """Compute medians from sorted arrays. Nulls are counted but not collected, and sort first."""
    values = F.col("_values")
    n_rows = F.col("n_rows")
    median = F.col("median")
    collected_df = df.groupBy(*group_by).agg(
        F.count("*").alias("n_rows"),
        F.sort_array(F.collect_list(value_col)).alias("_values"),
    )
    n_nulls = n_rows - F.array_size(values)
    median_expr = F.get(values, (F.floor((n_rows - 1) / 2) - n_nulls).cast("int"))
    n_equal = F.array_size(values) - F.array_size(F.array_remove(values, median))
    return collected_df.withColumn("median", median_expr).select(
        *group_by, n_rows, median, F.coalesce(n_equal, n_nulls).alias("n_at_median")
    )


def _range_partitioned_medians(
    df: DataFrame, group_by: Sequence[str], value_col: str
) -> DataFrame:
    counts_df = df.groupBy(*group_by, value_col).agg(F.count("*").alias("n"))
    count = F.col("n")
    cumulative_count = F.col("n_so_far")
    total = F.col("n_total")
    return (
        running_totals(counts_df, group_by, value_col, ["n"])
        .filter(
            (2 * (cumulative_count - count) < total) & (total <= 2 * cumulative_count)
        )
        .select(*group_by, total, value_col, count)
        .toDF(*group_by, "n_rows", "median", "n_at_median")
    )


def lower_medians(df: DataFrame, group_by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's ``n_rows``, exact lower ``median`` and tie count ``n_at_median``.

    Small groups are sorted as a single array. Only oversized groups are range-partitioned.
    """
    return dispatch_by_group_size(
        df,
        group_by,
        lambda small_df: _in_memory_medians(small_df, group_by, value_col),
        lambda large_df: _range_partitioned_medians(large_df, group_by, value_col),
    )
