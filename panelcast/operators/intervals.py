"""Prediction intervals from the residuals that were known when a forecast was issued.

Forecast runs share most of their residual history, so it is not replicated per run. The residuals
are sorted once and split into about sqrt(n) buckets of sqrt(n) residuals each. Per-date counts
identify the bucket that contains a run's target rank, and only that bucket is read for the run.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.functions.dates import weeks_ahead
from panelcast.operators.joins import join_lookup
from panelcast.operators.ordering import running_totals
from panelcast.operators.pairing import actuals_between, usable_forecasts
from panelcast.schemas import SALES_KEY
from panelcast.sources.workspace import stage

CELL_KEY = ("issued_on", "dept_id", "weeks_ahead")
# Residuals are pooled both per department and across all departments (null ``pool_dept``).
POOL_KEY = ("basis", "pool_dept", "weeks_ahead")


@dataclass(frozen=True)
class PredictionIntervals:
    """Per-forecast ``bounds``, and their ``coverage`` per run, department and horizon."""

    bounds: DataFrame
    coverage: DataFrame


def _explode_pools(df: DataFrame) -> DataFrame:
    pooled_df = df.withColumn("basis", F.explode(F.lit(["dept", "all"])))
    return pooled_df.withColumn(
        "pool_dept", F.when(F.col("basis") == "dept", F.col("dept_id"))
    )


def _pool_offsets(residuals: DataFrame, runs: DataFrame, level: int) -> DataFrame:
    """Return the count and both quantiles of prior residuals for each pool and run that has any."""
    known_on = F.greatest("issued_on", "week_date").alias("known_on")
    counts_df = (
        _explode_pools(residuals).groupBy(*POOL_KEY, known_on, "residual").count()
    )
    bucket = F.floor(F.col("count_so_far") / F.sqrt("count_total")).alias("stretch")
    ranked_df = running_totals(counts_df, POOL_KEY, "residual", ["count"])
    ranked_df = stage(ranked_df.select(*counts_df.columns, bucket))
    date_counts_df = ranked_df.groupBy(*POOL_KEY, "stretch", "known_on").agg(
        F.sum("count").alias("count")
    )
    buckets_df = date_counts_df.groupBy(*POOL_KEY, "stretch").agg(
        F.collect_list(F.struct("known_on", "count")).alias("dates")
    )

    def add_if_known(acc: Column, entry: Column) -> Column:
        return acc + F.when(
            entry["known_on"] < F.col("issued_on"), entry["count"]
        ).otherwise(0)

    def cumulative_window(*columns: str):
        window = Window.partitionBy(*POOL_KEY, "issued_on", *columns[:-1]).orderBy(
            columns[-1]
        )
        return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)

    n_known = F.col("n_known")
    n_before = F.col("n_before")
    target_ranks = {
        name: F.expr(f"(n_earlier * {100 + sign * level} + 199) div 200")
        for name, sign in (("lower_offset", -1), ("upper_offset", 1))
    }
    contains_lower, contains_upper = (
        rank.between(n_before + 1, n_before + n_known) for rank in target_ranks.values()
    )
    target_buckets_df = (
        join_lookup(buckets_df, runs, POOL_KEY, "inner")
        .withColumn(
            "n_known", F.aggregate("dates", F.lit(0).cast("bigint"), add_if_known)
        )
        .drop("dates")
        .withColumn(
            "n_before", F.sum(n_known).over(cumulative_window("stretch")) - n_known
        )
        .withColumn(
            "n_earlier", F.sum(n_known).over(Window.partitionBy(*POOL_KEY, "issued_on"))
        )
        .filter(contains_lower | contains_upper)
    )
    return (
        join_lookup(ranked_df, target_buckets_df, [*POOL_KEY, "stretch"], "inner")
        .filter(F.col("known_on") < F.col("issued_on"))
        .withColumn(
            "rank",
            n_before + F.sum("count").over(cumulative_window("stretch", "residual")),
        )
        .groupBy(*POOL_KEY, "issued_on", "n_earlier")
        .agg(
            *(
                F.min(F.when(F.col("rank") >= rank, F.col("residual"))).alias(name)
                for name, rank in target_ranks.items()
            )
        )
    )


def _cell_offsets(
    forecasts: DataFrame, residuals: DataFrame, level: int, min_pairs: int
) -> DataFrame:
    cells = _explode_pools(stage(forecasts.select(*CELL_KEY).distinct()))
    runs = cells.select(*POOL_KEY, "issued_on").distinct()
    candidates_df = join_lookup(
        cells, _pool_offsets(residuals, runs, level), runs.columns
    ).fillna(0, "n_earlier")
    is_dept_pool = F.col("basis") == "dept"
    preferred_pool = F.max_by(
        F.struct("basis", "n_earlier", "lower_offset", "upper_offset"), is_dept_pool
    )
    eligible_df = candidates_df.filter(
        ~is_dept_pool | (F.col("n_earlier") >= min_pairs)
    )
    return (
        eligible_df.groupBy(*CELL_KEY)
        .agg(preferred_pool.alias("choice"))
        .select(*CELL_KEY, "choice.*")
    )


def prediction_intervals(
    forecasts: DataFrame, sales: DataFrame, level: int = 90, min_pairs: int = 20
) -> PredictionIntervals:
    """Compute each run's forecast bounds from the central ``level`` percent of prior residuals.

    Forecasts are deduplicated per run and sales key, keeping the largest prediction. Prior
    residuals have the same horizon, and both their issue date and their week precede the run. The
    department's residuals are used if there are at least ``min_pairs``; otherwise those of all
    departments are. Bounds are null if there are no prior residuals.
    """
    if not isinstance(level, int) or not 0 < level < 100:
        raise InvalidSettingError(
            f"level must be a whole percentage from 1 to 99, not {level}"
        )
    deduplicated_df = stage(
        usable_forecasts(forecasts)
        .groupBy("issued_on", *SALES_KEY)
        .agg(F.max("prediction").alias("prediction"))
        .withColumn("weeks_ahead", weeks_ahead("issued_on", "week_date"))
    )
    day = F.unix_date("week_date")
    prediction = F.col("prediction")
    residual = F.col("residual")
    actuals = actuals_between(
        sales, *deduplicated_df.agg(F.min(day), F.max(day)).fillna(0).first()
    )
    residual_expr = (F.col("weekly_sales") - prediction).alias("residual")
    residuals = stage(
        join_lookup(deduplicated_df, actuals, SALES_KEY, "inner").select(
            *CELL_KEY, "week_date", residual_expr
        )
    )
    offsets = stage(_cell_offsets(deduplicated_df, residuals, level, min_pairs))

    lower = F.col("lower_offset")
    upper = F.col("upper_offset")
    bounds = join_lookup(deduplicated_df, offsets, CELL_KEY).select(
        *deduplicated_df.columns,
        (prediction + lower).alias("lower_bound"),
        (prediction + upper).alias("upper_bound"),
    )
    counts_df = (
        join_lookup(residuals, offsets, CELL_KEY)
        .groupBy(*offsets.columns)
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum((residual < lower).cast("int")).alias("n_below"),
            F.sum((residual > upper).cast("int")).alias("n_above"),
        )
    )
    coverage = 1 - (F.col("n_below") + F.col("n_above")) / F.col("n_pairs")
    other_cols = counts_df.drop(*CELL_KEY, "n_pairs").columns
    return PredictionIntervals(
        bounds,
        counts_df.select(*CELL_KEY, "n_pairs", *other_cols, coverage.alias("coverage")),
    )
