"""Pre-training consistency checks across sales history, requests and covariates."""

from collections.abc import Mapping
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import period_number
from panelcast.operators.encoding import Encoding
from panelcast.operators.features import validate_requests
from panelcast.operators.joins import join_lookup
from panelcast.operators.screening import is_complete, filter_valid_sales
from panelcast.schemas import COVARIATE_KEY, SERIES_KEY


def audit_covariate_join(
    batches: Mapping[str, DataFrame], covariates: DataFrame
) -> DataFrame:
    """Count the rows a raw covariate join would match, duplicate or miss, per batch and week.

    Both sides are pre-aggregated by join key, so the row-level join is never materialised.
    """
    is_holiday = F.col("is_holiday")
    key_dfs = (
        df.select(F.lit(name).alias("source_table"), *COVARIATE_KEY)
        for name, df in batches.items()
    )
    batch_counts_df = (
        reduce(DataFrame.union, key_dfs).groupBy("source_table", *COVARIATE_KEY).count()
    )
    covariate_counts_df = covariates.groupBy("store_id", "week_date").agg(
        F.count_if(is_holiday).alias("n_holiday"),
        F.count_if(~is_holiday).alias("n_ordinary"),
        F.count_if(is_holiday.isNull()).alias("n_unflagged"),
    )
    n_matches = (
        F.when(is_holiday, F.col("n_holiday"))
        .when(~is_holiday, F.col("n_ordinary"))
        .otherwise(F.col("n_unflagged"))
    )
    outcome = (
        F.when(n_matches.isNull(), "missing")
        .when(n_matches == 0, "flag_mismatch")
        .when(n_matches == 1, "matched")
        .otherwise("multiplied")
    )
    return (
        join_lookup(batch_counts_df, covariate_counts_df, ["store_id", "week_date"])
        .groupBy("source_table", "week_date", outcome.alias("outcome"))
        .agg(
            F.sum("count").alias("n_rows"),
            F.count_distinct("store_id").alias("n_stores"),
            F.sum(F.col("count") * F.greatest(n_matches, F.lit(1))).alias(
                "n_joined_rows"
            ),
        )
    )


def unseen_labels(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Return requested stores and departments with no valid sales, and their request date ranges."""
    label_cols = ["label_column", "label_value"]
    seen_df = (
        filter_valid_sales(sales).unpivot([], list(SERIES_KEY), *label_cols).distinct()
    )
    return (
        requests.unpivot("week_date", list(SERIES_KEY), *label_cols)
        .filter(F.col("label_value").isNotNull())
        .groupBy(*label_cols)
        .agg(
            F.count("*").alias("n_requests"),
            F.min("week_date").alias("first_week"),
            F.max("week_date").alias("last_week"),
        )
        .join(seen_df, label_cols, "anti")
    )


def series_coverage(sales: DataFrame, requests: DataFrame) -> DataFrame:
    """Summarise each series' weeks of history, gaps in that history and requested weeks.

    Each series is aggregated to sets of week numbers, whose size is bounded by the date range.
    """
    history_df = filter_valid_sales(sales).select(
        *SERIES_KEY, F.col("week_date").alias("sold_on")
    )
    requested_df = requests.filter(is_complete(requests))
    requested_df = requested_df.select(
        *SERIES_KEY, F.col("week_date").alias("asked_for")
    )
    series_df = (
        history_df.unionByName(requested_df, allowMissingColumns=True)
        .groupBy(*SERIES_KEY)
        .agg(
            F.min("sold_on").alias("first_date"),
            F.max("sold_on").alias("last_date"),
            F.sort_array(F.collect_set(period_number("sold_on"))).alias("weeks"),
            F.size(F.collect_set(period_number("asked_for"))).alias(
                "n_requested_weeks"
            ),
        )
    )
    weeks, n_weeks = F.col("weeks"), F.size("weeks")
    span = F.array_max(weeks) - F.array_min(weeks) + 1
    gaps = F.transform(weeks, lambda week, index: week - F.get(weeks, index - 1) - 1)
    return series_df.select(
        *SERIES_KEY,
        "first_date",
        "last_date",
        n_weeks.alias("n_weeks"),
        F.coalesce(span - n_weeks, F.lit(0)).alias("n_missing_weeks"),
        F.coalesce(F.array_max(gaps), F.lit(0)).alias("longest_gap"),
        "n_requested_weeks",
        F.when(n_weeks == 0, "requests_only")
        .when(F.col("n_requested_weeks") == 0, "history_only")
        .otherwise("both")
        .alias("coverage"),
    )


def batch_statistic_skew(
    sales: DataFrame, requests: DataFrame, stores: DataFrame
) -> DataFrame:
    """Compare each requested store's type code and normalised size between training and batch fits."""
    train_encoding = Encoding.fit(filter_valid_sales(sales), stores)
    batch_encoding = Encoding.fit(
        validate_requests(requests, train_encoding).accepted.drop("dept_id"), stores
    )
    batch_stats_df = batch_encoding.dictionaries["store_id"].table.select(
        "store_id",
        F.col("n_rows").alias("n_requests"),
        F.col("type_code").alias("batch_type_code"),
        F.col("size_normalized").alias("batch_size"),
    )
    same_type = F.col("type_code") == F.col("batch_type_code")
    same_size = F.col("size_normalized").eqNullSafe(F.col("batch_size"))
    return train_encoding.with_store_statistics(batch_stats_df).select(
        "store_id",
        "n_requests",
        F.col("type_code").alias("train_type_code"),
        "batch_type_code",
        F.col("size_normalized").alias("train_size"),
        "batch_size",
        (~(same_type & same_size)).alias("differs"),
    )
