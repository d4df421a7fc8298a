"""Hierarchical forecasting that combines department-level and store-level models."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.models.forecaster import Forecaster
from panelcast.models.parameters import TreeParameters
from panelcast.operators.features import aggregate_store_requests, aggregate_store_sales
from panelcast.operators.joins import sharing_covariates
from panelcast.operators.planning import horizon_requests
from panelcast.operators.reconciliation import reconcile
from panelcast.schemas import REQUEST_COLUMNS
from panelcast.sources.workspace import stage


def build_reconciled_forecast(
    sales: DataFrame,
    covariates: DataFrame,
    stores: DataFrame,
    models: Sequence[TreeParameters],
    horizon_weeks: int = 26,
    store_weight: float = 0.5,
) -> DataFrame:
    """Fit ``models`` at both levels, forecast every active series, and :func:`reconcile` the two.

    Store totals are less noisy than department series, but only the department forecasts provide
    the breakdown within a store.
    """
    requests = stage(
        horizon_requests(sales, covariates, horizon_weeks).select(*REQUEST_COLUMNS)
    )

    def train_and_score(
        history: DataFrame, requests_df: DataFrame, output_col: str
    ) -> DataFrame:
        scored_df = Forecaster.train(history, covariates, stores, models).score(
            requests_df, covariates
        )
        return stage(
            scored_df.select(
                *requests_df.columns, F.col("prediction").alias(output_col)
            )
        )

    def forecast_stores() -> DataFrame:
        store_sales = stage(aggregate_store_sales(sales))
        store_requests = stage(aggregate_store_requests(requests))
        return train_and_score(store_sales, store_requests, "store_forecast")

    with sharing_covariates(covariates):
        dept_df, store_df = run_concurrently(
            sales.sparkSession,
            lambda: train_and_score(sales, requests, "dept_forecast"),
            forecast_stores,
        )
    return reconcile(dept_df, store_df, store_weight)
