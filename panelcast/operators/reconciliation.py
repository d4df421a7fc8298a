"""Hierarchical reconciliation of department-level and store-level forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.operators.joins import join_lookup

STORE_WEEK_KEY = ("store_id", "week_date")


def reconcile(
    dept_df: DataFrame, store_df: DataFrame, store_weight: float = 0.5
) -> DataFrame:
    """Add ``store_forecast``, ``store_total`` and a ``prediction`` that sums to that total.

    ``dept_df`` has a ``dept_forecast`` per row, and ``store_df`` one ``store_forecast`` per store
    and week. The total is a weighted average of the store forecast (weight ``store_weight``) and
    the bottom-up sum of its departments, falling back to that sum if there is no store forecast.
    The difference is allocated to departments in proportion to their absolute forecasts, or
    equally if all are zero. Values are not rounded or clipped.
    """
    if not 0 <= store_weight <= 1:
        raise InvalidSettingError(
            f"store_weight must be from 0 to 1, not {store_weight}"
        )
    forecast = F.col("dept_forecast")
    bottom_up = F.col("_depts.total")
    dept_stats = F.struct(
        F.sum(forecast).alias("total"),
        F.sum(F.abs(forecast)).alias("size"),
        F.count(forecast).alias("count"),
    )
    store_totals = join_lookup(
        dept_df.groupBy(*STORE_WEEK_KEY).agg(dept_stats.alias("_depts")),
        store_df.select(*STORE_WEEK_KEY, "store_forecast"),
        STORE_WEEK_KEY,
    )
    weighted_total = (1 - store_weight) * bottom_up + store_weight * F.col(
        "store_forecast"
    )
    total = F.coalesce(weighted_total, bottom_up)
    equal_share = F.try_divide(F.lit(1), "_depts.count")
    share = F.coalesce(F.try_divide(F.abs(forecast), "_depts.size"), equal_share)
    return (
        join_lookup(dept_df, store_totals, STORE_WEEK_KEY)
        .withColumns(
            {"store_total": total, "prediction": forecast + share * (total - bottom_up)}
        )
        .drop("_depts")
    )
