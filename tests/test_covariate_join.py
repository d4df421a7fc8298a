"""Test joining covariates by store and period."""

from pyspark.sql import functions as F

from panelcast.operators.joins import covariate_means, join_covariate_means, join_lookup
from panelcast.schemas import COVARIATE_KEY
from tests.comparing import assert_same_rows, session_settings
from tests.samples import NAN, friday, table
from tests.test_scale import NO_BROADCAST, NO_COALESCING


def test_covariate_join_keeps_series_rows_colocated(spark):
    sales_df = table(
        spark, "sales_history", [(1, 1, friday(n), 1.0, False) for n in range(100)]
    )
    covariate_rows = [(1, friday(n), 1.0 * n, 2.0, 3.0, 4.0, False) for n in range(100)]
    with session_settings(spark, {**NO_BROADCAST, **NO_COALESCING}):
        joined_df = join_covariate_means(
            sales_df, table(spark, "store_covariates", covariate_rows)
        )
        rows = joined_df.withColumn("task", F.spark_partition_id()).collect()
    assert sorted(row.temperature for row in rows) == list(range(100))
    assert len({row.task for row in rows}) <= 2


def test_covariate_join_matches_lookup_join_on_week_and_holiday_flag(spark):
    week_dates = [None, *map(friday, range(-4000, 400, 37))]
    join_keys = [
        (s, day, flag)
        for s in (1, None)
        for day in week_dates
        for flag in (True, False, None)
    ]
    sales_df = table(
        spark,
        "sales_history",
        [(s, 1, day, 1.0, flag) for s, day, flag in join_keys] * 2,
    )
    indexed_keys = enumerate(join_keys[::2] + join_keys[::5])
    covariate_rows = [
        (s, day, 1.0 * n, NAN, None, 4.0, flag) for n, (s, day, flag) in indexed_keys
    ]
    covariates_df = table(spark, "store_covariates", covariate_rows)
    expected_df = join_lookup(sales_df, covariate_means(covariates_df), COVARIATE_KEY)
    assert_same_rows(join_covariate_means(sales_df, covariates_df), expected_df)
