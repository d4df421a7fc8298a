"""Streaming jobs over the sales report feed.

Duplicate and late reports can arrive with unbounded delay, so no watermark can bound the state.
Jobs that need earlier reports keep them in a versioned table rather than in executor state. A
report's duplicates and corrections share its week, so a batch reads only the affected weeks.
"""

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.functions.dates import period_number, to_utc_date
from panelcast.operators.joins import covariate_means, join_stores, join_lookup
from panelcast.operators.pairing import usable_forecasts
from panelcast.operators.revisions import REPORT_ORDER, current_reports
from panelcast.operators.screening import is_valid_sale, filter_valid_sales
from panelcast.schemas import COVARIATE_KEY, SALES_KEY, TABLE_SCHEMAS
from panelcast.sources.stored_table import VersionedTable
from panelcast.streaming.runner import StreamJob

STORE_WEEK_KEY = ("store_id", "week_date")
WEEKS_PER_QUARTER = 13

REPORT_SCHEMA = TABLE_SCHEMAS["sales_reports"]
ENRICHED_SCHEMA = (
    f"{REPORT_SCHEMA}, temperature DOUBLE, fuel_price DOUBLE, cpi DOUBLE, unemployment DOUBLE, "
    "has_covariates BOOLEAN, store_type STRING, store_size INT"
)
TOTALS_SCHEMA = (
    "store_id BIGINT, week_date DATE, n_depts BIGINT, total_sales DOUBLE, n_superseded BIGINT, "
    "last_reported_at TIMESTAMP"
)
ERROR_SUMS_SCHEMA = "store_id BIGINT, week_date DATE, n_pairs BIGINT, error DOUBLE, absolute DOUBLE, squared DOUBLE"
ACCURACY_SCHEMA = "store_id BIGINT, n_pairs BIGINT, rmse DOUBLE, mae DOUBLE, bias DOUBLE, last_week DATE"
ARRIVALS_SCHEMA = "report_id BIGINT, report_day DATE, delay INT, usable BOOLEAN"
DELAYS_SCHEMA = (
    "report_day DATE, n_reports BIGINT, n_unusable BIGINT, n_late BIGINT, mean_delay DOUBLE, "
    "max_delay INT"
)


def _append_new_reports(
    received_table: VersionedTable, batch_df: DataFrame
) -> set[str]:
    """Append the batch's new reports to ``received_table`` and return the periods to recompute."""
    periods = received_table.periods_of(batch_df)
    received_table.append(received_table.absent(batch_df, "report_id", periods))
    return periods


def _refresh_store_weeks(
    summary_table: VersionedTable,
    received_table: VersionedTable,
    batch_df: DataFrame,
    aggregate_fn: Callable[[DataFrame, set[str]], DataFrame],
) -> None:
    """Append the batch's new reports, then recompute only the affected store-week aggregates."""
    periods = _append_new_reports(received_table, batch_df)
    affected_keys = batch_df.select(*STORE_WEEK_KEY).distinct()
    recomputed_df = aggregate_fn(
        join_lookup(
            received_table.read(periods), affected_keys, STORE_WEEK_KEY, "semi"
        ),
        periods,
    )
    unchanged_df = join_lookup(
        summary_table.read(periods), affected_keys, STORE_WEEK_KEY, "anti"
    )
    summary_table.replace(unchanged_df.unionByName(recomputed_df), periods)


def enrich_reports(
    reports: DataFrame, covariates: DataFrame, stores: DataFrame, job_folder: str
) -> StreamJob:
    """Deduplicate reports and append them with their covariates and store attributes."""
    enriched_table = VersionedTable(
        reports.sparkSession, f"{job_folder}/enriched_reports", ENRICHED_SCHEMA
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        periods = enriched_table.periods_of(batch_df)
        new_reports_df = enriched_table.absent(batch_df, "report_id", periods)
        means_df = covariate_means(covariates.filter(enriched_table.falls_in(periods)))
        joined_df = join_lookup(
            new_reports_df,
            means_df.withColumn("has_covariates", F.lit(True)),
            COVARIATE_KEY,
        )
        enriched_table.append(
            join_stores(joined_df.fillna(False, "has_covariates"), stores)
        )

    return StreamJob(reports, apply_batch, enriched_table)


def _aggregate_weekly_totals(distinct_reports: DataFrame) -> DataFrame:
    latest_report = F.max(F.struct(*REPORT_ORDER, "weekly_sales"))
    return (
        distinct_reports.groupBy(*SALES_KEY)
        .agg(latest_report.alias("current"), F.count("*").alias("n"))
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            F.count("*").alias("n_depts"),
            F.sum("current.weekly_sales").alias("total_sales"),
            F.sum(F.col("n") - 1).alias("n_superseded"),
            F.max("current.reported_at").alias("last_reported_at"),
        )
    )


def weekly_totals(reports: DataFrame, job_folder: str) -> StreamJob:
    """Maintain weekly sales totals per store. A correction supersedes the earlier amount."""
    spark = reports.sparkSession
    received_table = VersionedTable(
        spark, f"{job_folder}/received_reports", REPORT_SCHEMA
    )
    totals_table = VersionedTable(spark, f"{job_folder}/weekly_totals", TOTALS_SCHEMA)

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        _refresh_store_weeks(
            totals_table,
            received_table,
            batch_df,
            lambda df, _: _aggregate_weekly_totals(df),
        )

    return StreamJob(filter_valid_sales(reports), apply_batch, totals_table)


def _aggregate_weekly_errors(
    latest_reports: DataFrame, forecasts: DataFrame
) -> DataFrame:
    error = F.col("prediction") - F.col("weekly_sales")
    actuals = latest_reports.select(*SALES_KEY, "weekly_sales")
    return (
        join_lookup(usable_forecasts(forecasts), actuals, SALES_KEY, "inner")
        .groupBy(*STORE_WEEK_KEY)
        .agg(
            F.count("*").alias("n_pairs"),
            F.sum(error).alias("error"),
            F.sum(F.abs(error)).alias("absolute"),
            F.sum(error * error).alias("squared"),
        )
    )


def _aggregate_quarterly_errors(error_sums: DataFrame) -> DataFrame:
    """Roll up error sums by store and quarter, setting ``week_date`` to the latest week."""
    sum_exprs = (
        F.sum(name).alias(name) for name in error_sums.drop(*STORE_WEEK_KEY).columns
    )
    quarter = period_number("week_date", 7 * WEEKS_PER_QUARTER)
    latest_week = F.max("week_date").alias("week_date")
    return (
        error_sums.groupBy("store_id", quarter)
        .agg(latest_week, *sum_exprs)
        .select(*error_sums.columns)
    )


def _aggregate_store_accuracy(error_sums: DataFrame) -> DataFrame:
    n_pairs = F.sum("n_pairs")
    return error_sums.groupBy("store_id").agg(
        n_pairs.alias("n_pairs"),
        F.sqrt(F.sum("squared") / n_pairs).alias("rmse"),
        (F.sum("absolute") / n_pairs).alias("mae"),
        (F.sum("error") / n_pairs).alias("bias"),
        F.max("week_date").alias("last_week"),
    )


def _refresh_store_rollup(
    summary_table: VersionedTable,
    periods: set[str] | None,
    stores: DataFrame,
    partial_sums_df: DataFrame,
    aggregate_fn: Callable[[DataFrame], DataFrame],
) -> None:
    """Recompute the rollup for ``stores`` from finer-grained sums; other stores are unchanged."""
    recomputed_df = aggregate_fn(partial_sums_df.join(stores, "store_id", "semi"))
    unchanged_df = summary_table.read(periods).join(stores, "store_id", "anti")
    summary_table.replace(unchanged_df.unionByName(recomputed_df), periods)


def forecast_accuracy(
    reports: DataFrame, forecasts: DataFrame, job_folder: str
) -> StreamJob:
    """Maintain each store's forecast accuracy against its latest reports.

    Errors are stored as sums per store and week. Recomputing an affected week's sums retracts the
    errors of a report that has since been corrected. An intermediate rollup by store and quarter
    feeds the result, so a batch reads only the weeks of the affected quarters and recomputes only
    the affected stores.
    """
    spark = reports.sparkSession
    received_table = VersionedTable(
        spark, f"{job_folder}/received_reports", REPORT_SCHEMA
    )
    weekly_table = VersionedTable(spark, f"{job_folder}/error_sums", ERROR_SUMS_SCHEMA)
    quarterly_table = replace(
        weekly_table,
        folder=f"{job_folder}/quarter_sums",
        period_days=7 * WEEKS_PER_QUARTER,
    )
    accuracy_table = VersionedTable(
        spark, f"{job_folder}/accuracy", ACCURACY_SCHEMA, date_column=None
    )

    def aggregate_errors(df: DataFrame, periods: set[str]) -> DataFrame:
        return _aggregate_weekly_errors(
            current_reports(df), forecasts.filter(weekly_table.falls_in(periods))
        )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        _refresh_store_weeks(weekly_table, received_table, batch_df, aggregate_errors)
        stores = batch_df.select("store_id").distinct()
        affected_quarters = quarterly_table.periods_of(batch_df)
        weeks = {
            week
            for week in weekly_table.periods()
            if str(int(week) // WEEKS_PER_QUARTER) in affected_quarters
        }
        _refresh_store_rollup(
            quarterly_table,
            affected_quarters,
            stores,
            weekly_table.read(weeks),
            _aggregate_quarterly_errors,
        )
        _refresh_store_rollup(
            accuracy_table,
            None,
            stores,
            quarterly_table.read(),
            _aggregate_store_accuracy,
        )

    return StreamJob(filter_valid_sales(reports), apply_batch, accuracy_table)


def _aggregate_daily_delays(arrivals_df: DataFrame, late_after_days: int) -> DataFrame:
    return arrivals_df.groupBy("report_day").agg(
        F.count("*").alias("n_reports"),
        F.count_if(~F.col("usable")).alias("n_unusable"),
        F.count_if(F.col("delay") > late_after_days).alias("n_late"),
        F.avg("delay").alias("mean_delay"),
        F.max("delay").alias("max_delay"),
    )


def report_delays(
    reports: DataFrame, job_folder: str, late_after_days: int = 7
) -> StreamJob:
    """Maintain report volume, lateness and invalid counts per UTC day of ``reported_at``."""
    spark = reports.sparkSession
    received_table = VersionedTable(
        spark, f"{job_folder}/arrivals", ARRIVALS_SCHEMA, "report_day"
    )
    daily_table = VersionedTable(
        spark, f"{job_folder}/daily_windows", DELAYS_SCHEMA, "report_day"
    )
    arrivals_df = reports.select(
        "report_id",
        to_utc_date("reported_at").alias("report_day"),
        F.datediff(to_utc_date("reported_at"), "week_date").alias("delay"),
        is_valid_sale(reports).alias("usable"),
    )

    def apply_batch(batch_df: DataFrame, _: int) -> None:
        periods = _append_new_reports(received_table, batch_df)
        daily_table.replace(
            _aggregate_daily_delays(received_table.read(periods), late_after_days),
            periods,
        )

    return StreamJob(arrivals_df, apply_batch, daily_table)
