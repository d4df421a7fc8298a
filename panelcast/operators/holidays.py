"""The holiday calendar shared by all stores, and days-to-holiday features."""

from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.functions.dates import calendar_parts
from panelcast.operators.joins import SizedLookup
from panelcast.sources.tables import create_small_table
from panelcast.sources.workspace import checkpoint

# Default distance for dates with no upcoming holiday. Actual distances may exceed it.
NO_HOLIDAY_DISTANCE = 365


def filter_holidays(df: DataFrame) -> DataFrame:
    """Return holiday rows with a non-null date. A null flag is treated as false."""
    return df.filter(F.col("is_holiday") & F.col("week_date").isNotNull())


@dataclass(frozen=True)
class HolidayCalendar:
    """Holidays as sorted epoch days. Size is bounded by the date range, not the row count."""

    days: tuple[int, ...]

    @classmethod
    def of(cls, days: Iterable[int]) -> "HolidayCalendar":
        """Create a calendar from epoch days, deduplicating and sorting them."""
        return cls(tuple(sorted(set(days))))

    @classmethod
    def flagged_in(cls, df: DataFrame) -> "HolidayCalendar":
        """Create a calendar from all dates that at least one row flags as a holiday."""
        days_df = filter_holidays(df).select(F.unix_date("week_date")).distinct()
        return cls.of(day for (day,) in days_df.collect())

    def with_distance(
        self, df: DataFrame, output_col: str = "days_to_holiday"
    ) -> DataFrame:
        """Add the number of days from ``week_date`` to the first holiday on or after it."""
        if not self.days:
            return df.withColumn(output_col, F.lit(NO_HOLIDAY_DISTANCE))
        day, first_holiday = F.col("_day"), self.days[0]
        keyed_df = df.withColumn("_day", F.unix_date("week_date"))
        joined_df = self._next_holidays(df.sparkSession).attach(
            keyed_df, "_next_holiday"
        )
        next_holiday = F.when(day < first_holiday, first_holiday).otherwise(
            F.col("_next_holiday")
        )
        distance = F.coalesce(next_holiday - day, F.lit(NO_HOLIDAY_DISTANCE))
        return joined_df.withColumn(output_col, distance).drop("_day", "_next_holiday")

    def _next_holidays(self, spark: SparkSession) -> SizedLookup:
        """Build a daily lookup from first to last holiday, turning an as-of join into an equi-join."""
        starts = (self.days[0], *(day + 1 for day in self.days))
        ranges_df = create_small_table(
            spark,
            (
                {"start": start, "_next_holiday": day}
                for start, day in zip(starts, self.days)
            ),
            "start INT, _next_holiday INT",
        )
        days_df = ranges_df.withColumn(
            "_day", F.explode(F.sequence("start", "_next_holiday"))
        )
        return SizedLookup(days_df, "_day", self.days[-1] - self.days[0] + 1)


def holiday_support(sales: DataFrame) -> DataFrame:
    """For each holiday date, count flagged and unflagged rows, and flagging and total stores."""
    n_flagged = F.col("n_flagged")
    return (
        sales.filter(F.col("week_date").isNotNull())
        .groupBy("week_date", "store_id")
        .agg(F.count_if("is_holiday").alias("n_flagged"), F.count("*").alias("n_rows"))
        .groupBy("week_date")
        .agg(
            F.sum(n_flagged).alias("n_flagged_rows"),
            F.sum(F.col("n_rows") - n_flagged).alias("n_other_rows"),
            F.count(F.when(n_flagged > 0, F.col("store_id"))).alias(
                "n_flagging_stores"
            ),
            F.count("store_id").alias("n_stores"),
        )
        .filter(F.col("n_flagged_rows") > 0)
    )


def build_date_dimension(
    batches: Mapping[str, DataFrame], covariates: DataFrame
) -> DataFrame:
    """Build a date dimension per batch, with distances to its own and to all known holidays."""
    source_dfs = [
        df.select(
            F.lit(name).cast("string").alias("source_table"), "week_date", "is_holiday"
        )
        for name, df in [*batches.items(), (None, covariates)]
    ]
    dates_df = checkpoint(
        reduce(DataFrame.union, source_dfs)
        .filter(F.col("week_date").isNotNull())
        .groupBy("source_table", "week_date")
        .agg(F.count("*").alias("n_rows"), F.bool_or("is_holiday").alias("is_holiday"))
    )
    holiday_rows = (
        filter_holidays(dates_df)
        .select("source_table", F.unix_date("week_date"))
        .collect()
    )
    dimension_df = dates_df.drop("is_holiday").withColumns(calendar_parts("week_date"))
    batch_dfs = [
        HolidayCalendar.of(
            day for source, day in holiday_rows if source == name
        ).with_distance(dimension_df.filter(F.col("source_table") == name))
        for name in batches
    ]
    full_calendar = HolidayCalendar.of(day for _, day in holiday_rows)
    return full_calendar.with_distance(
        reduce(DataFrame.union, batch_dfs), "days_to_known_holiday"
    )
