"""Per-series lag features that use only sales known a full forecast horizon in advance.

Windows are partitioned by series, so rows are shuffled once. Oversized series are pre-aggregated
by date, so the number of dates bounds each task's sort, however many duplicates a sales key has.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.operators.crowding import dispatch_by_group_size
from panelcast.operators.joins import join_lookup
from panelcast.operators.screening import is_complete, filter_valid_sales
from panelcast.schemas import REQUEST_COLUMNS, SALES_KEY, SERIES_KEY

# Amounts are summed as two components: a multiple of this step, and the remainder. For monetary
# values neither sum has rounding error, so results are identical regardless of row order.
_QUANTIZATION_STEP = 2.0**-12


@dataclass(frozen=True)
class LagConfig:
    """Lag window settings. A row may only use sales at least ``horizon_days`` before its date.

    The recent window covers the last ``recent_days`` days of that history, and ``year_days`` is
    the year-over-year lag.
    """

    horizon_days: int = 182
    recent_days: int = 91
    year_days: int = 364

    def __post_init__(self) -> None:
        if self.horizon_days < 1 or self.recent_days < 1:
            raise InvalidSettingError("horizon_days and recent_days must be at least 1")
        if self.year_days < self.horizon_days:
            raise InvalidSettingError(
                "year_days inside the horizon would use unknown sales"
            )


def _sum_components() -> dict[str, Column]:
    amount = F.col("weekly_sales")
    return {
        "_n_sales": amount.isNotNull().cast("bigint"),
        "_coarse": amount - amount % _QUANTIZATION_STEP,
        "_fine": amount % _QUANTIZATION_STEP,
    }


def _with_window_features(df: DataFrame, config: LagConfig) -> DataFrame:
    """Add lag features to raw or pre-aggregated rows with the :func:`_sum_components` columns."""
    series_window = Window.partitionBy(*SERIES_KEY).orderBy("_day")
    history_window = series_window.rangeBetween(
        Window.unboundedPreceding, -config.horizon_days
    )
    recent_window = series_window.rangeBetween(
        1 - config.horizon_days - config.recent_days, -config.horizon_days
    )
    last_year_window = series_window.rangeBetween(-config.year_days, -config.year_days)
    n_sales, coarse, fine = map(F.col, _sum_components())

    def mean_over(window: WindowSpec) -> Column:
        total = F.sum(coarse).over(window) + F.sum(fine).over(window)
        return F.try_divide(total, F.sum(n_sales).over(window))

    features = {
        "n_known": F.coalesce(F.sum(n_sales).over(history_window), F.lit(0)),
        "known_mean": mean_over(history_window),
        "last_known_date": F.max(F.when(n_sales > 0, F.col("week_date"))).over(
            history_window
        ),
        "last_known_sales": F.last("_day_mean", ignorenulls=True).over(history_window),
        "recent_mean": mean_over(recent_window),
        "last_year_sales": mean_over(last_year_window),
    }
    return (
        df.withColumn("_day", F.unix_date("week_date").cast("bigint"))
        .withColumn("_day_mean", mean_over(series_window.rangeBetween(0, 0)))
        .withColumns(features)
        .drop("_day", "_day_mean", *_sum_components())
    )


def with_lag_features(df: DataFrame, config: LagConfig = LagConfig()) -> DataFrame:
    """Add six lag features to dated rows whose ``weekly_sales`` is finite, or null if unknown.

    ``n_known`` and ``known_mean`` cover the series' sales up to the horizon cutoff, including
    duplicates. ``last_known_date`` is their latest date and ``last_known_sales`` the mean on it.
    ``recent_mean`` covers the recent window and ``last_year_sales`` the date exactly a year before.
    For an empty window the count is 0 and the other features are null; gaps are never imputed.
    """

    def compute_per_row(small_df: DataFrame) -> DataFrame:
        return _with_window_features(
            small_df.repartition(*SERIES_KEY).withColumns(_sum_components()), config
        )

    def compute_per_date(large_df: DataFrame) -> DataFrame:
        sums = (
            F.sum(component).alias(name)
            for name, component in _sum_components().items()
        )
        daily_df = large_df.groupBy(*SALES_KEY).agg(*sums)
        return join_lookup(large_df, _with_window_features(daily_df, config), SALES_KEY)

    return dispatch_by_group_size(df, SERIES_KEY, compute_per_row, compute_per_date)


def build_lag_features(
    sales: DataFrame, requests: DataFrame, config: LagConfig = LagConfig()
) -> DataFrame:
    """Return valid sales and complete requests with lag features, labeled by ``row_role``.

    Training rows use the same horizon cutoff as requests, which avoids training-serving skew.
    """
    training_df = filter_valid_sales(sales).select(
        F.lit("train").alias("row_role"), *REQUEST_COLUMNS, "weekly_sales"
    )
    scoring_df = requests.filter(is_complete(requests)).select(
        F.lit("score"), *REQUEST_COLUMNS, F.lit(None).cast("double")
    )
    return with_lag_features(training_df.union(scoring_df), config)
