"""Tests for lag features on skewed and non-skewed series."""

import pytest

from panelcast.operators import crowding
from panelcast.operators.lags import LagConfig, with_lag_features
from tests.comparing import sorted_rows
from tests.samples import friday, table
from tests.test_scale import final_plan

LAGS = LagConfig(horizon_days=14, recent_days=21, year_days=28)


@pytest.fixture
def sales(spark):
    dept_weeks = [(1, n % 9) for n in range(40)] + [(2, n) for n in (0, 0, 1, 4, 5, 9)]
    amounts = [0.37 * n if n % 4 else None for n in range(len(dept_weeks))]
    rows = [
        (1, dept, friday(week), x, False)
        for (dept, week), x in zip(dept_weeks, amounts)
    ]
    return table(spark, "sales_history", rows)


def test_non_skewed_series_are_shuffled_once(sales):
    assert final_plan(with_lag_features(sales, LAGS)).count("Exchange") == 1


@pytest.mark.parametrize("most_rows", [0, 10])
def test_skewed_series_are_preaggregated_with_identical_results(
    sales, monkeypatch, most_rows
):
    expected = sorted_rows(with_lag_features(sales, LAGS))
    monkeypatch.setattr(crowding, "MOST_ROWS_PER_GROUP", most_rows)
    features_df = with_lag_features(sales, LAGS)
    assert "partial_sum" in final_plan(features_df)
    assert sorted_rows(features_df) == expected
