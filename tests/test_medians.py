"""Tests for exact medians of small and skewed groups."""

import pytest

from panelcast.operators import crowding
from panelcast.operators.ordering import lower_medians
from tests.comparing import assert_same_rows
from tests.test_scale import final_plan

GROUPS = {
    1: [3.0, 1.0],
    2: [5.0, 2.0, 2.0, 9.0, None],
    3: [None, None, 4.0],
    None: [7.0] * 4,
}


@pytest.fixture
def rows(spark):
    data = [(key, value) for key, group in GROUPS.items() for value in group]
    return spark.createDataFrame(data, "key INT, value DOUBLE")


@pytest.mark.parametrize("most_rows", [0, 3, 100])
def test_medians_do_not_depend_on_skew_threshold(rows, monkeypatch, most_rows):
    monkeypatch.setattr(crowding, "MOST_ROWS_PER_GROUP", most_rows)
    assert_same_rows(
        lower_medians(rows, ["key"], "value"),
        [(1, 2, 1.0, 1), (2, 5, 2.0, 2), (3, 3, None, 2), (None, 4, 7.0, 4)],
    )


def test_small_groups_are_shuffled_once(rows):
    plan = final_plan(lower_medians(rows, ["key"], "value"))
    assert plan.count("Exchange") == 1 and "Window" not in plan
