"""Test the shuffles performed when joining covariates to sales."""

from panelcast.operators import joins
from tests.comparing import assert_same_rows, session_settings
from tests.samples import friday, table
from tests.test_scale import NO_BROADCAST, final_plan


def test_covariates_are_shuffled_by_week_only_for_hot_keys(spark, monkeypatch):
    sales_df = table(
        spark, "sales_history", [(1, 1, friday(n), 1.0, False) for n in range(30)]
    )
    covariate_rows = [
        (1, friday(n % 20), 1.0 * n, 2.0, None, 4.0, False) for n in range(50)
    ]
    covariates_df = table(spark, "store_covariates", covariate_rows)

    def shuffles_by_week(df) -> bool:
        return any(
            "Exchange" in line and "week_date" in line
            for line in final_plan(df).splitlines()
        )

    with session_settings(spark, NO_BROADCAST):
        baseline_df = joins.join_covariate_means(sales_df, covariates_df)
        monkeypatch.setattr(joins, "HOT_KEY_ROWS", 5)
        hot_key_df = joins.join_covariate_means(sales_df, covariates_df)
        assert not shuffles_by_week(baseline_df) and shuffles_by_week(hot_key_df)
    assert_same_rows(baseline_df, hot_key_df)
