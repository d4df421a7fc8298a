"""Joins that attach covariates, store attributes and fitted lookups to fact rows."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import date_from_epoch_day, period_number
from panelcast.functions.names import make_unique_names, named
from panelcast.functions.numeric import finite_or_null
from panelcast.schemas import COVARIATE_KEY, COVARIATES

# With a few fixed-width columns per row, the broadcast hash table stays under 100 MB.
BROADCAST_ROW_LIMIT = 1_000_000
# A join key with more rows than this in the joined table is treated as a hot key.
HOT_KEY_ROWS = 10_000
# A store's covariates are packed into one row per period of this many days for the join.
COVARIATE_PERIOD_DAYS = 728


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Add the non-key columns of ``table`` with a null-safe equi-join on ``keys``.

    This form also tolerates skew. A null-safe join never inherits the partitioning of an upstream
    aggregate, so each side gets its own shuffle, which adaptive query execution (AQE) needs in
    order to split a skewed partition across tasks. Consecutive lookups on the same keys would
    share a shuffle, so stage the DataFrame between them.
    """
    key_aliases = {key: f"_{key}_looked_up" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


@dataclass(frozen=True)
class SizedLookup:
    """A lookup table with one row per ``key`` and a counted upper bound of ``max_rows`` rows."""

    table: DataFrame
    key: str
    max_rows: int

    @property
    def is_broadcast(self) -> bool:
        """Whether :meth:`attach` uses a broadcast join, preserving partitioning and row order."""
        return self.max_rows <= BROADCAST_ROW_LIMIT

    def attach(self, df: DataFrame, *columns: str) -> DataFrame:
        """Add or replace narrow columns, by broadcast join if the table is small, else by shuffle."""
        lookup_df = self.table.select(self.key, *columns)
        if self.is_broadcast:
            lookup_df = F.broadcast(lookup_df)
        return join_lookup(df.drop(*columns), lookup_df, [self.key])


def join_stores(df: DataFrame, stores: DataFrame) -> DataFrame:
    """Add ``store_type`` and ``store_size``, which are null for unmatched stores."""
    return join_lookup(
        df, stores.select("store_id", "store_type", "store_size"), ["store_id"]
    )


def prune_covariates_by_date(df: DataFrame, covariates: DataFrame) -> DataFrame:
    """Filter covariates to the date range of ``df``, with a predicate that can be pushed down."""
    date = F.col("week_date")
    day = F.unix_date("week_date")
    min_day, max_day, has_null_dates = df.agg(
        F.min(day), F.max(day), F.bool_or(date.isNull())
    ).first()
    in_range = date.between(date_from_epoch_day(min_day), date_from_epoch_day(max_day))
    return covariates.filter(in_range | date.isNull() if has_null_dates else in_range)


def _has_hot_key(table: DataFrame, keys: Sequence[str]) -> bool:
    return (
        not table.groupBy(*keys).count().filter(F.col("count") > HOT_KEY_ROWS).isEmpty()
    )


def left_join_skewed(
    df: DataFrame, table: DataFrame, keys: Sequence[str], suffix: str
) -> DataFrame:
    """Left-join a table that may have duplicate keys, adding ``suffix`` to conflicting names.

    AQE can split a hot key on the right side of an inner join, but not of a left join. If a hot
    key is detected, the result is built as an inner join unioned with the unmatched rows.
    """
    value_cols = [name for name in table.columns if name not in keys]
    aliases = dict(zip(value_cols, make_unique_names(value_cols, df.columns, suffix)))
    table = table.toDF(*(aliases.get(name, name) for name in table.columns))
    if not _has_hot_key(table, keys):
        return join_lookup(df, table, keys)
    unmatched_df = join_lookup(df, table.select(*keys).distinct(), keys, "anti")
    return join_lookup(df, table, keys, "inner").unionByName(
        unmatched_df, allowMissingColumns=True
    )


def join_covariates(df: DataFrame, covariates: DataFrame) -> DataFrame:
    """Left-join covariates on store, week and holiday flag. Duplicate keys fan out rows."""
    return left_join_skewed(df, covariates, COVARIATE_KEY, "_covariates")


def covariate_means(covariates: DataFrame, *extra_keys: str) -> DataFrame:
    """Average each covariate's finite values per store, week and holiday flag."""
    means = [F.avg(finite_or_null(name)).alias(name) for name in COVARIATES]
    return covariates.groupBy(*COVARIATE_KEY, *extra_keys).agg(*means)


def _means_by_period(covariates: DataFrame) -> DataFrame:
    """Compute :func:`covariate_means` so that grouping by store and period needs no extra shuffle.

    If a period is skewed, skip the repartition so duplicates are pre-aggregated per week instead.
    """
    keys = "store_id", "_period"
    is_balanced = not _has_hot_key(covariates, keys)
    return covariate_means(
        covariates.repartition(*keys) if is_balanced else covariates, "_period"
    )


def _period() -> Column:
    return period_number("week_date", COVARIATE_PERIOD_DAYS).alias("_period")


def _slot_index() -> Column:
    day_offset = F.coalesce(
        F.pmod(F.unix_date("week_date"), F.lit(COVARIATE_PERIOD_DAYS)), F.lit(0)
    )
    return 3 * day_offset + F.coalesce(F.col("is_holiday").cast("int"), F.lit(2))


def _collect_by_period(covariates: DataFrame) -> DataFrame:
    """Collect weekly means into ``_weeks`` per store and period, indexed by ``_slots``."""
    return (
        _means_by_period(covariates.select(*COVARIATE_KEY, *COVARIATES, _period()))
        .groupBy("store_id", "_period")
        .agg(
            F.collect_list(F.struct(_slot_index().alias("slot"), *COVARIATES)).alias(
                "_weeks"
            )
        )
        .select("store_id", "_period", F.col("_weeks.slot").alias("_slots"), "_weeks")
    )


@contextmanager
def sharing_covariates(covariates: DataFrame) -> Iterator[None]:
    """Cache the aggregated covariates for all :func:`join_covariate_means` calls in the context."""
    cached_df = _collect_by_period(covariates).persist()
    try:
        cached_df.count()
        yield
    finally:
        cached_df.unpersist()


def join_covariate_means(df: DataFrame, covariates: DataFrame) -> DataFrame:
    """Add the covariate means without dropping or duplicating rows.

    The join key is store and period, and each row then looks up its week in the joined array.
    Joining by week would spread every series across all partitions, so per-series aggregations
    would have to shuffle every row.
    """
    week_means = F.get(
        "_weeks", F.array_position("_slots", _slot_index()).cast("int") - 1
    )
    joined_df = join_lookup(
        df.select("*", _period()),
        _collect_by_period(covariates),
        ["store_id", "_period"],
    )
    return joined_df.withColumn("_week", week_means).select(
        *map(named, df.columns),
        *(F.col("_week")[name].alias(name) for name in COVARIATES),
    )


def deduplicate_stores(stores: DataFrame) -> DataFrame:
    """Deduplicate by ``store_id``, keeping the minimum type and the maximum size."""
    return stores.groupBy("store_id").agg(
        F.min("store_type").alias("store_type"), F.max("store_size").alias("store_size")
    )
