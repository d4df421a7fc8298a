"""Test accuracy metrics, skewed keys and approximate data profiling."""

import random
from bisect import bisect_left, bisect_right

import pytest

from panelcast.operators import residuals
from panelcast.queries import insights
from panelcast.queries.features_sql import TRAINING_FEATURES_SQL
from panelcast.schemas import FEATURES
from tests.comparing import run_sql, sorted_rows
from tests.samples import friday, write_tables


@pytest.fixture(scope="module")
def crowded_dir(tmp_path_factory) -> str:
    """Write skewed sales and forecast tables.

    One hot key has thousands of rows, one key has many duplicates, and the rest are unique.
    """
    uniform = random.Random(1).uniform
    amounts = [*(uniform(-50, 400) for _ in range(1400)), *[0.0] * 5, *[120.0] * 300]
    sales = [(1, 1, friday(0), amount, False) for amount in amounts]
    sales += [(1, 1, friday(-52), 77.0, False), *[(1, 2, friday(0), 0.1, True)] * 50]
    sales += [(2, dept, friday(0), uniform(1, 9), False) for dept in range(1, 6)]
    keys = [*[(1, 1)] * 1500, *[(1, 2)] * 40, *((2, dept) for dept in range(1, 6))]
    forecasts = [
        (
            *key,
            friday(0),
            n % 5 == 0,
            friday(-1 - (n % 20 == 0)),
            uniform(-80, 450),
            uniform(0, 300),
        )
        for n, key in enumerate(keys)
    ]
    data_dir = tmp_path_factory.mktemp("crowded")
    return write_tables(data_dir, sales_history=sales, issued_forecasts=forecasts)


def assert_is_quantile(
    value: float, percentile: int, sorted_values: list[float]
) -> None:
    n_below = bisect_left(sorted_values, value)
    n_at_or_below = bisect_right(sorted_values, value)
    fraction = percentile / 100
    n_values = len(sorted_values)
    assert n_below < n_at_or_below, f"{value} is not one of the values"
    assert n_below <= (fraction + 0.001) * n_values + 1
    assert n_at_or_below >= (fraction - 0.001) * n_values - 1


@pytest.mark.parametrize(
    "tables", ["chain_dir", "awkward_dir", "planted_dir", "empty_dir"]
)
def test_approx_feature_quantiles_are_within_rank_error(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    training_features = run_sql(TRAINING_FEATURES_SQL, data_dir)
    values_by_column = {
        n: sorted(training_features[n].drop_null().to_pylist())
        for n in ("weekly_sales", *FEATURES)
    }
    estimates = insights.approx_feature_quantiles(spark, data_dir).collect()
    assert len(estimates) == 7 * sum(map(bool, values_by_column.values()))
    for row in estimates:
        assert row.n_values == len(values_by_column[row.column_name])
        assert_is_quantile(
            row.quantile_value, row.percent_point, values_by_column[row.column_name]
        )


@pytest.mark.parametrize("scale", ["awkward", "sf0.1"])
def test_approx_panel_counts_are_within_five_percent(
    spark, data_root, awkward_dir, scale
):
    data_dir = awkward_dir if scale == "awkward" else str(data_root / scale)
    exact_counts_sql = """
        SELECT period_name, count(*), count(DISTINCT store_id), count(DISTINCT dept_id),
               count(DISTINCT (store_id, dept_id))
        FROM (SELECT *, unnest([strftime(week_date, '%Y-%m'), strftime(week_date, '%Y'), 'all'])
                        AS period_name
              FROM sales_history WHERE COLUMNS('_id|week_date') IS NOT NULL)
        GROUP BY ALL"""
    estimates = sorted_rows(insights.approx_panel_counts(spark, data_dir))
    for estimate, expected in zip(
        estimates, sorted_rows(run_sql(exact_counts_sql, data_dir)), strict=True
    ):
        assert estimate[:2] == expected[:2]
        assert estimate[2:] == pytest.approx(expected[2:], rel=0.05, abs=2)
