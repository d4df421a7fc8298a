"""Tests for which columns are shuffled when training examples are repartitioned."""

from pyspark.sql import functions as F

from panelcast.models.training_data import stage_examples
from panelcast.operators import joins
from panelcast.operators.encoding import Encoding
from panelcast.operators.features import build_features
from panelcast.operators.screening import filter_valid_sales
from panelcast.queries.presets import TRAINING_TABLES
from panelcast.sources.tables import read_tables
from tests.comparing import assert_same_rows


def test_encoded_and_calendar_columns_are_added_after_shuffles(
    spark, awkward_dir, monkeypatch
):
    sales, covariates, stores = read_tables(spark, awkward_dir, *TRAINING_TABLES)
    valid_sales = filter_valid_sales(sales)
    encoding = Encoding.fit(valid_sales, stores)
    narrow_df = stage_examples(valid_sales, covariates, encoding, rows_per_partition=10)
    plan = narrow_df._jdf.queryExecution().optimizedPlan().toString()
    shuffle_input = plan.split("RepartitionByExpression", 1)[1].splitlines()[1]
    assert "Project" in shuffle_input and "unemployment" in shuffle_input
    assert "store_code" not in shuffle_input and "iso_week" not in shuffle_input
    assert_same_rows(narrow_df, build_features(valid_sales, covariates, encoding))

    monkeypatch.setattr(joins, "BROADCAST_ROW_LIMIT", 0)
    wide_df = stage_examples(valid_sales, covariates, encoding, rows_per_partition=10)
    columns = ["*", F.spark_partition_id()]
    assert narrow_df.select(*columns).collect() == wide_df.select(*columns).collect()
