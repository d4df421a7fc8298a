"""Training feature store, refreshed incrementally from reports without rereading the raw history."""

from dataclasses import dataclass
from functools import reduce
from operator import and_
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently
from panelcast.functions.dates import calendar_parts
from panelcast.operators.encoding import Encoding
from panelcast.operators.features import build_training_table
from panelcast.operators.joins import join_covariate_means
from panelcast.operators.revisions import (
    as_unreported,
    current_reports,
    newer_reports,
    replace_figures,
)
from panelcast.plans.history import HISTORY_PERIOD_DAYS
from panelcast.schemas import FEATURES, IDENTITY_FEATURES, SALES_KEY
from panelcast.sources.stored_table import VersionedTable
from panelcast.sources.workspace import stage

FEATURE_TABLE_SCHEMA = (
    "store_id BIGINT, dept_id BIGINT, week_date DATE, weekly_sales DOUBLE, is_holiday BOOLEAN, "
    "store_code INT, dept_code INT, type_code INT, size_normalized DOUBLE, holiday_flag INT, "
    "cal_year INT, cal_month INT, iso_week INT, day_of_year INT, days_to_holiday INT, "
    "temperature DOUBLE, fuel_price DOUBLE, cpi DOUBLE, unemployment DOUBLE, "
    "report_id BIGINT, reported_at TIMESTAMP"
)
# Features that depend on the fitted encoding, so they can change when other rows do.
FITTED_FEATURES = (*IDENTITY_FEATURES, "days_to_holiday")


def _reencode(df: DataFrame, encoding: Encoding) -> DataFrame:
    return encoding.calendar.with_distance(encoding.encode(df))


def _find_stale_rows(df: DataFrame, encoding: Encoding) -> DataFrame:
    """Return the stored rows whose fitted features change when recomputed with ``encoding``."""
    stored_df = df.withColumnsRenamed(
        {name: f"stored_{name}" for name in FITTED_FEATURES}
    )
    matches = (
        F.col(name).eqNullSafe(F.col(f"stored_{name}")) for name in FITTED_FEATURES
    )
    return _reencode(stored_df, encoding).filter(~reduce(and_, matches))


@dataclass(frozen=True)
class FeatureStore:
    """Training features and the encoding used to build them, always committed together."""

    table: VersionedTable

    @classmethod
    def at(cls, spark: SparkSession, job_folder: str) -> "FeatureStore":
        """Return the feature store under ``job_folder``."""
        folder = f"{job_folder}/training_features"
        table = VersionedTable(
            spark, folder, FEATURE_TABLE_SCHEMA, period_days=HISTORY_PERIOD_DAYS
        )
        return cls(table)

    def features(self) -> DataFrame:
        """Read the current training table."""
        return self.table.read().select(*SALES_KEY, "weekly_sales", *FEATURES)

    def encoding(self) -> Encoding:
        """Load the encoding of the current training table."""
        name = self.table.notes()["encoding"]
        return Encoding.load(self.table.spark, f"{self.table.folder}/{name}")

    def build(self, sales: DataFrame, covariates: DataFrame, stores: DataFrame) -> None:
        """Build features from the full sales history and overwrite the table."""
        features, encoding = build_training_table(sales, covariates, stores)
        self.table.replace(as_unreported(features), encoding=self._save(encoding))

    def refresh(
        self, reports: DataFrame, covariates: DataFrame, stores: DataFrame
    ) -> None:
        """Upsert reports and re-encode the rows whose codes or holiday distance change.

        Only incoming rows are joined to the covariates. A period partition is rewritten only if it
        receives an upsert or contains a row with stale features.
        """
        table = self.table
        report_periods = table.periods_of(reports)
        updates_df = stage(
            join_covariate_means(
                newer_reports(table.read(report_periods), current_reports(reports)),
                covariates.filter(table.falls_in(report_periods)),
            )
        )
        updated_periods = table.periods_of(updates_df)
        if not updated_periods:
            return

        updates_df = updates_df.withColumns(
            {
                "holiday_flag": F.col("is_holiday").cast("int"),
                **calendar_parts("week_date"),
            }
        )
        merged_df = replace_figures(
            table.read(updated_periods).drop(*FITTED_FEATURES), updates_df
        )
        remaining_df = table.read(table.periods() - updated_periods)
        encoding = Encoding.fit(
            merged_df.unionByName(remaining_df.drop(*FITTED_FEATURES)), stores
        )
        stale_periods, encoding_path = run_concurrently(
            table.spark,
            lambda: table.periods_of(_find_stale_rows(remaining_df, encoding)),
            lambda: self._save(encoding),
        )
        reencoded_df = (
            _reencode(table.read(stale_periods), encoding) if stale_periods else None
        )
        table.replace(
            _reencode(merged_df, encoding),
            updated_periods | stale_periods,
            reencoded_df,
            encoding=encoding_path,
        )

    def _save(self, encoding: Encoding) -> str:
        name = f"encodings/{uuid4().hex}"
        encoding.save(self.table.folder, name)
        return name
