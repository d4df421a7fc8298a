"""Descriptive analytics jobs on sales, features and forecasts, for planners and modellers."""

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators import planning, profiles
from panelcast.operators.features import (
    build_training_and_batch_features,
    build_training_table,
)
from panelcast.queries.presets import TRAINING_TABLES
from panelcast.schemas import FEATURES
from panelcast.sources.tables import read_table, read_tables


def forecast_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up the latest forecasts per week at store, store type and chain level."""
    return planning.forecast_rollup(
        *read_tables(spark, data_dir, "issued_forecasts", "stores")
    )


def holiday_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each department's ratio of holiday to non-holiday sales in the same stores."""
    return profiles.holiday_lift(read_table(spark, data_dir, "sales_history"))


def covariate_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate sales with each covariate per department, controlling for store fixed effects."""
    tables = read_tables(spark, data_dir, "sales_history", "store_covariates")
    return profiles.covariate_correlation(*tables)


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare scoring and training features by null rate, mean and out-of-range values."""
    tables = read_tables(spark, data_dir, "forecast_requests", *TRAINING_TABLES)
    return profiles.feature_drift(*build_training_and_batch_features(*tables))


def approx_feature_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate seven quantiles of the target and each feature over the full training table."""
    training, _ = build_training_table(*read_tables(spark, data_dir, *TRAINING_TABLES))
    return profiles.column_quantiles(training, ["weekly_sales", *FEATURES])


def approx_panel_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct active stores, departments and series per month, per year and overall."""
    return profiles.panel_counts(read_table(spark, data_dir, "sales_history"))
