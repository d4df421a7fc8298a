"""Tests for which rows are shuffled during a feature store refresh."""

from datetime import UTC, datetime

from panelcast.plans.feature_store import FeatureStore
from tests.comparing import assert_same_rows
from tests.samples import friday, table


def test_refresh_does_not_shuffle_periods_that_are_only_reencoded(
    spark, tmp_path, monkeypatch
):
    sales = table(
        spark, "sales_history", [(5, 1, friday(n), 1.0, False) for n in range(20)]
    )
    lookup_dfs = table(spark, "store_covariates"), table(spark, "stores")
    feature_store = FeatureStore.at(spark, str(tmp_path))
    feature_store.build(sales, *lookup_dfs)
    original_hint = type(sales).hint
    rebalanced_row_counts = []

    def spy_hint(df, name, *columns):
        if name == "rebalance":
            rebalanced_row_counts.append(df.count())
        return original_hint(df, name, *columns)

    monkeypatch.setattr(type(sales), "hint", spy_hint)
    report = 1, 2, 1, friday(40), 3.0, False, datetime(2022, 1, 1, tzinfo=UTC)
    feature_store.refresh(table(spark, "sales_reports", [report]), *lookup_dfs)
    assert rebalanced_row_counts == [1]
    assert_same_rows(
        feature_store.features().select("store_id", "store_code"),
        [(2, 0)] + [(5, 1)] * 20,
    )
