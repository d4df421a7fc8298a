"""Validation of sales records, with a rejection reason for each invalid row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.errors import InvalidDateError
from panelcast.functions.csv_fields import is_missing
from panelcast.functions.dates import parse_date
from panelcast.functions.numeric import all_not_null, is_finite
from panelcast.schemas import REQUEST_COLUMNS, SALES_COLUMNS


def with_parsed_dates(df: DataFrame, date_format: str | None = None) -> DataFrame:
    """Parse ``week_date`` if it is a string. Raise ``InvalidDateError`` for an unparseable value."""
    if dict(df.dtypes)["week_date"] != "string":
        return df
    raw_date = F.trim("week_date")
    date = parse_date(raw_date, date_format)
    (invalid_date,) = (
        df.filter(date.isNull() & ~is_missing(raw_date)).agg(F.min(raw_date)).first()
    )
    if invalid_date is not None:
        raise InvalidDateError(f"week_date {invalid_date!r} is not a date")
    return df.withColumn("week_date", date)


def is_complete(df: DataFrame) -> Column:
    """True where store, date, holiday flag and department (if the column exists) are non-null."""
    return all_not_null(*(name for name in REQUEST_COLUMNS if name in df.columns))


def is_valid_sale(sales: DataFrame) -> Column:
    """True for a complete history row or report with a finite amount."""
    return is_complete(sales) & is_finite("weekly_sales")


def filter_valid_sales(sales: DataFrame) -> DataFrame:
    """Return the valid history rows or reports, without deduplicating them."""
    return sales.filter(is_valid_sale(sales))


def filter_invalid_sales(sales: DataFrame) -> DataFrame:
    """Return the rows rejected by :func:`filter_valid_sales`, with a ``reason`` column."""
    reason = F.when(~all_not_null(*SALES_COLUMNS), "missing_value").when(
        ~is_finite("weekly_sales"), "non_finite_amount"
    )
    return sales.withColumn("reason", reason).filter(F.col("reason").isNotNull())
