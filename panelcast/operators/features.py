"""Build the 14 model features from sales and scoring requests."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.concurrency import run_concurrently, spread
from panelcast.functions.dates import calendar_parts
from panelcast.functions.names import named
from panelcast.operators.encoding import Encoding, require_seen_ids, unseen_reason
from panelcast.operators.holidays import HolidayCalendar
from panelcast.operators.joins import (
    prune_covariates_by_date,
    join_covariate_means,
    join_covariates,
    left_join_skewed,
)
from panelcast.operators.screening import (
    is_complete,
    filter_valid_sales,
    with_parsed_dates,
)
from panelcast.schemas import FEATURES


def row_local_features() -> dict[str, Column]:
    """Return the feature expressions that depend only on a row's date and holiday flag."""
    return {
        "holiday_flag": F.col("is_holiday").cast("int"),
        **calendar_parts("week_date"),
    }


def with_features(
    encoded_df: DataFrame, covariates: DataFrame, encoding: Encoding
) -> DataFrame:
    """Add calendar parts, holiday distance and covariates to encoded rows.

    No row is dropped or duplicated. Feature columns come last, in the order the models expect.
    """
    joined_df = encoding.calendar.with_distance(
        join_covariate_means(encoded_df, covariates)
    )
    features_df = joined_df.withColumns(row_local_features())
    other_cols = [name for name in features_df.columns if name not in FEATURES]
    return features_df.select(
        *other_cols, *(name for name in FEATURES if name in features_df.columns)
    )


def build_features(
    df: DataFrame, covariates: DataFrame, encoding: Encoding
) -> DataFrame:
    """Encode complete rows and add the remaining features."""
    return with_features(encoding.encode(df), covariates, encoding)


def fit_encodings(
    valid_sales: DataFrame, covariates: DataFrame, stores: DataFrame
) -> tuple[Encoding, Encoding]:
    """Fit the training and scoring encodings, which differ only in their holiday calendars.

    Training derives holiday distances from the flags in the sales data. Those do not cover future
    weeks, so scoring uses the covariates' flags, which are known in advance.
    """
    encoding, calendar = run_concurrently(
        valid_sales.sparkSession,
        lambda: Encoding.fit(valid_sales, stores),
        lambda: HolidayCalendar.flagged_in(covariates),
    )
    return encoding, encoding.with_calendar(calendar)


def build_training_table(
    sales: DataFrame, covariates: DataFrame, stores: DataFrame
) -> tuple[DataFrame, Encoding]:
    """Return the valid sales with their features, and the encoding fitted on them."""
    valid_sales = filter_valid_sales(sales)
    encoding = Encoding.fit(valid_sales, stores)
    return build_features(spread(valid_sales), covariates, encoding), encoding


def _any_holiday() -> Column:
    return F.bool_or("is_holiday").alias("is_holiday")


def aggregate_store_sales(sales: DataFrame) -> DataFrame:
    """Sum valid sales per store and date, flagging a holiday if any department flags one."""
    return (
        filter_valid_sales(sales)
        .groupBy("store_id", "week_date")
        .agg(F.sum("weekly_sales").alias("weekly_sales"), _any_holiday())
    )


def aggregate_store_requests(requests: DataFrame) -> DataFrame:
    """Aggregate complete requests per store and date, flagging a holiday if any request does."""
    complete_requests = requests.filter(is_complete(requests))
    return complete_requests.groupBy("store_id", "week_date").agg(_any_holiday())


@dataclass(frozen=True)
class ValidatedRequests:
    """Encoded requests that are ready to score, and rejected requests with their ``reason``."""

    accepted: DataFrame
    refused: DataFrame


def validate_requests(
    requests: DataFrame, encoding: Encoding, strict: bool = False
) -> ValidatedRequests:
    """Reject requests with a null or an unseen ID. With ``strict``, raise on an unseen ID."""
    encoded_df = encoding.encode(requests)
    if strict:
        require_seen_ids(encoded_df)
    has_required_values = is_complete(requests)
    reason = F.when(has_required_values, unseen_reason(encoded_df)).otherwise(
        "missing_value"
    )
    return ValidatedRequests(
        encoding.encode(spread(requests.filter(has_required_values))).filter(
            reason.isNull()
        ),
        encoded_df.filter(reason.isNotNull()).select(
            *requests.columns, reason.alias("reason")
        ),
    )


def with_batch_features(
    encoded_df: DataFrame, covariates: DataFrame, stores: DataFrame
) -> DataFrame:
    """Like :func:`with_features`, but refit type codes, size divisor and holidays on the batch.

    A row's features then depend on the other rows: a batch without the largest store scales all
    sizes differently. Store and department codes keep their training values.
    """
    batch_encoding = Encoding.fit(encoded_df.drop("dept_id"), stores)
    return with_features(
        batch_encoding.with_store_statistics(encoded_df), covariates, batch_encoding
    )


def build_training_and_batch_features(
    requests: DataFrame, sales: DataFrame, covariates: DataFrame, stores: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the training table, and the valid requests with :func:`with_batch_features` applied."""
    training_df, encoding = build_training_table(sales, covariates, stores)
    accepted_df = validate_requests(requests, encoding).accepted
    return training_df, with_batch_features(
        accepted_df, prune_covariates_by_date(requests, covariates), stores
    )


def merge_sources(
    df: DataFrame,
    covariates: DataFrame,
    stores: DataFrame,
    date_format: str | None = None,
) -> DataFrame:
    """Join raw rows to every matching covariate row and to their store, without any cleaning.

    Type codes and the size divisor are fitted on ``df``. So is ``dept_code``, unless ``df`` already
    has it or has no department column. Dates may be strings. All columns of the three tables are
    kept; conflicting names get the suffix ``_covariates`` or ``_stores``.
    """
    df, covariates = with_parsed_dates(df, date_format), with_parsed_dates(
        covariates, date_format
    )

    def join_sources() -> DataFrame:
        return left_join_skewed(
            join_covariates(df, covariates), stores, ["store_id"], "_stores"
        )

    fit_df = df.drop("dept_id") if "dept_code" in df.columns else df
    encoding, joined_df = run_concurrently(
        df.sparkSession, lambda: Encoding.fit(fit_df, stores), join_sources
    )
    merged_df = encoding.encode(joined_df).drop("store_code")
    return merged_df.select(
        *map(named, sorted(merged_df.columns, key=lambda name: name == "dept_code"))
    )
