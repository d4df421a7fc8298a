"""Descriptive statistics for the sales history and its features."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.numeric import all_not_null
from panelcast.operators.joins import SizedLookup, join_covariate_means
from panelcast.operators.matrix import unpivot_features
from panelcast.operators.screening import filter_valid_sales
from panelcast.schemas import COVARIATES, FEATURES, SALES_KEY, SERIES_KEY
from panelcast.sources.tables import create_small_table
from panelcast.sources.workspace import checkpoint

# HyperLogLog distinct counts use 2**14 registers, for a standard error of 0.8%.
HLL_PRECISION = 14
# KLL quantile sketches of this size have a rank error of about 0.02% at 99% confidence.
KLL_SIZE = 16_384
PARTITIONS_PER_MERGE = 512
# Variances below this threshold are treated as zero.
MIN_VARIANCE = 1e-9


def feature_drift(train_df: DataFrame, score_df: DataFrame) -> DataFrame:
    """Compare null rates and means per feature, and count scoring values outside the train range."""
    value = F.col("value")
    null_rate = F.avg(value.isNull().cast("int"))
    train_stats = checkpoint(
        unpivot_features(train_df)
        .groupBy("feature")
        .agg(
            null_rate.alias("train_null_share"),
            F.avg(value).alias("train_mean"),
            F.min(value).alias("train_min"),
            F.max(value).alias("train_max"),
            F.stddev_pop(value).alias("train_std"),
        )
    )
    score_stats = (
        SizedLookup(train_stats, "feature", len(FEATURES))
        .attach(unpivot_features(score_df), "train_min", "train_max")
        .groupBy("feature")
        .agg(
            null_rate.alias("score_null_share"),
            F.avg(value).alias("score_mean"),
            F.count_if(~value.between(F.col("train_min"), F.col("train_max"))).alias(
                "n_outside"
            ),
        )
    )
    names_df = create_small_table(
        train_df.sparkSession,
        (
            {"feature": index, "feature_name": name}
            for index, name in enumerate(FEATURES)
        ),
        "feature INT, feature_name STRING",
    )
    drift_df = names_df.join(train_stats, "feature", "left").join(
        score_stats, "feature", "left"
    )
    return drift_df.fillna(0, "n_outside").select(
        "feature_name",
        "train_null_share",
        "score_null_share",
        "train_mean",
        "score_mean",
        "train_min",
        "train_max",
        "train_std",
        "n_outside",
    )


def _with_merge_group(df: DataFrame) -> DataFrame:
    """Bucket the input partitions so that no single task has to merge every partition's sketch."""
    return df.withColumn(
        "merge_group", F.floor(F.spark_partition_id() / PARTITIONS_PER_MERGE)
    )


def column_quantiles(
    df: DataFrame,
    columns: Sequence[str],
    percentiles: Sequence[int] = (1, 5, 25, 50, 75, 95, 99),
) -> DataFrame:
    """Estimate quantiles of each column's non-null values in one pass, using KLL sketches."""
    sketches = (
        F.struct(
            F.lit(name).alias("column_name"),
            F.kll_sketch_agg_double(F.col(name).cast("double"), KLL_SIZE).alias(
                "sketch"
            ),
        )
        for name in columns
    )
    probabilities = F.lit([percentile / 100 for percentile in percentiles])
    quantiles = F.posexplode(F.kll_sketch_get_quantile_double("sketch", probabilities))
    return (
        _with_merge_group(df)
        .groupBy("merge_group")
        .agg(F.array(*sketches).alias("columns"))
        .select(F.inline("columns"))
        .groupBy("column_name")
        .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
        .withColumn("n_values", F.kll_sketch_get_n_double("sketch"))
        .filter(F.col("n_values") > 0)
        .select("column_name", "n_values", quantiles.alias("index", "quantile_value"))
        .withColumn("percent_point", F.get(F.lit(list(percentiles)), "index"))
        .select("column_name", "percent_point", "n_values", "quantile_value")
    )


def panel_counts(sales: DataFrame) -> DataFrame:
    """Estimate distinct active stores, departments and series per month, per year and overall.

    HyperLogLog sketches are built once per month, then merged for the yearly and overall counts.
    """
    id_cols = {
        "approx_stores": F.col("store_id"),
        "approx_depts": F.col("dept_id"),
        "approx_series": F.xxhash64(*SERIES_KEY),
    }
    monthly_df = (
        _with_merge_group(sales.filter(all_not_null(*SALES_KEY)))
        .groupBy("merge_group", F.trunc("week_date", "month").alias("month"))
        .agg(
            F.count("*").alias("n_rows"),
            *(
                F.hll_sketch_agg(col, HLL_PRECISION).alias(name)
                for name, col in id_cols.items()
            ),
        )
    )
    periods = F.array(
        *(F.date_format("month", fmt) for fmt in ("yyyy-MM", "yyyy")), F.lit("all")
    )
    return (
        monthly_df.withColumn("period_name", F.explode(periods))
        .groupBy("period_name")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            *(
                F.hll_sketch_estimate(F.hll_union_agg(name)).alias(name)
                for name in id_cols
            ),
        )
    )


def holiday_lift(sales: DataFrame) -> DataFrame:
    """Compute the holiday to non-holiday sales ratio per department, over stores that have both."""
    is_holiday = F.col("is_holiday")
    amount = F.col("weekly_sales")
    return (
        filter_valid_sales(sales)
        .groupBy(*SERIES_KEY)
        .agg(
            F.avg(F.when(is_holiday, amount)).alias("holiday"),
            F.avg(F.when(~is_holiday, amount)).alias("other"),
        )
        .filter(all_not_null("holiday", "other"))
        .groupBy("dept_id")
        .agg(
            F.count("*").alias("n_stores"),
            F.avg("holiday").alias("holiday_mean"),
            F.avg("other").alias("ordinary_mean"),
        )
        .withColumn("lift", F.try_divide("holiday_mean", "ordinary_mean"))
    )


def within_correlation(
    df: DataFrame,
    unit_key: Sequence[str],
    group_col: str,
    inputs: Mapping[str, Column],
    outcome: Column,
) -> DataFrame:
    """Compute the within-unit slope and correlation of ``outcome`` per ``group_col`` and input.

    Mean-centred sums of squares are computed per ``unit_key`` in one pass, then summed per group.
    """
    moments = (
        F.struct(
            F.lit(name).alias("input"),
            F.count(value).alias("n_rows"),
            F.regr_sxx(outcome, value).alias("xx"),
            F.regr_syy(outcome, value).alias("yy"),
            F.regr_sxy(outcome, value).alias("xy"),
        )
        for name, value in inputs.items()
    )
    n_rows, sxx, syy, sxy = (F.sum(name) for name in ("n_rows", "xx", "yy", "xy"))
    has_variance = F.least(sxx, syy) / n_rows >= MIN_VARIANCE
    return (
        df.groupBy(*unit_key)
        .agg(F.array(*moments).alias("moments"))
        .select(group_col, F.inline("moments"))
        .filter(F.col("n_rows") > 0)
        .groupBy(group_col, "input")
        .agg(
            n_rows.alias("n_rows"),
            F.when(has_variance, F.try_divide(sxy, sxx)).alias("slope"),
            F.when(has_variance, F.try_divide(sxy, F.sqrt(sxx * syy))).alias(
                "correlation"
            ),
        )
    )


def covariate_correlation(sales: DataFrame, covariates: DataFrame) -> DataFrame:
    """Compute the within-store slope and correlation of sales per department and covariate."""
    joined_df = join_covariate_means(filter_valid_sales(sales), covariates)
    inputs = {name: F.col(name) for name in COVARIATES}
    corr_df = within_correlation(
        joined_df, SERIES_KEY, "dept_id", inputs, F.col("weekly_sales")
    )
    return corr_df.withColumnRenamed("input", "covariate")
