"""Rolling-origin backtesting, training only on the sales available at each origin."""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.concurrency import map_concurrently
from panelcast.functions.dates import date_from_epoch_day
from panelcast.models.forecaster import Forecaster
from panelcast.models.parameters import TreeParameters
from panelcast.models.training_data import max_concurrent_jobs
from panelcast.operators.accuracy import evaluate_rows
from panelcast.operators.screening import filter_valid_sales
from panelcast.sources.outputs import write_table
from panelcast.sources.tables import create_small_table


@dataclass(frozen=True)
class BacktestResult:
    """Predictions with the actual sales after each origin, and accuracy metrics per origin."""

    predictions: DataFrame
    accuracy: DataFrame


def run_backtest(
    sales: DataFrame,
    covariates: DataFrame,
    stores: DataFrame,
    candidates: Sequence[TreeParameters],
    job_folder: str,
    days_back: Sequence[int] = (91, 182),
    horizon_days: int = 91,
) -> BacktestResult:
    """Refit encodings, imputation and models at each origin, ``days_back`` before the last sale.

    An origin before the first sale has no training data and produces no rows.
    """
    spark = sales.sparkSession
    valid_df = filter_valid_sales(sales)
    date = F.col("week_date")
    epoch_day = F.unix_date(date)
    first, last, n_rows = valid_df.agg(
        F.min(epoch_day), F.max(epoch_day), F.count("*")
    ).first()
    origins = [
        last - days for days in days_back if last is not None and last - days >= first
    ]
    prediction_ddl = "".join(
        f"pred_{candidate.model_family} DOUBLE, " for candidate in candidates
    )
    empty_df = create_small_table(
        spark,
        [],
        "origin_date DATE, store_id BIGINT, dept_id BIGINT, week_date DATE, weekly_sales DOUBLE, "
        f"{prediction_ddl}prediction DOUBLE",
    )

    def run_fold(origin: int) -> DataFrame:
        train_df = valid_df.filter(date <= date_from_epoch_day(origin))
        test_df = valid_df.filter(
            date.between(
                date_from_epoch_day(origin + 1),
                date_from_epoch_day(origin + horizon_days),
            )
        )
        scored_df = Forecaster.train(train_df, covariates, stores, candidates).score(
            test_df, covariates
        )
        return scored_df.withColumn("origin_date", date_from_epoch_day(origin)).select(
            *empty_df.columns
        )

    max_workers = max_concurrent_jobs(spark, n_rows, len(candidates))
    folds_df = reduce(
        DataFrame.union,
        map_concurrently(spark, run_fold, origins, max_workers),
        empty_df,
    )
    predictions = write_table(folds_df, job_folder, "predictions")
    accuracy = write_table(
        evaluate_rows(predictions, ["origin_date"]), job_folder, "accuracy"
    )
    return BacktestResult(predictions, accuracy)
