"""Test columnar storage of training examples."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from panelcast.models import chunks
from panelcast.models.draws import sample_rows
from panelcast.models.training_data import TrainingSet
from tests.test_shared_blocks import make_training_examples


@pytest.mark.parametrize("among", ["true", "cpi > 0", "id > 1500", "false"])
def test_filtered_chunks_preserve_rows_partitioning_and_sampling(
    spark, monkeypatch, among
):
    monkeypatch.setattr(chunks, "ROWS_PER_CHUNK", 130)
    examples_df = make_training_examples(spark)
    (stored_chunks,) = chunks.Chunks.store(examples_df, [F.expr(among)])
    expected_df = examples_df.filter(among)
    columns = ["*", F.spark_partition_id()]
    assert (
        stored_chunks.rows().select(*columns).collect()
        == expected_df.select(*columns).collect()
    )
    sampled_df = sample_rows(expected_df.select("id", "cpi"), 0.02, 5)
    assert (
        stored_chunks.sample(["id", "cpi"], 0.02, 5).collect() == sampled_df.collect()
    )


def test_extreme_and_null_values_round_trip(spark):
    rows = [
        (2**63 - 1, 2**31 - 1, float("nan"), date(9999, 12, 31), True, "a"),
        (-(2**63), -(2**31), float("-inf"), date(1, 1, 1), False, ""),
        (-(2**53) - 1, 0, -0.0, date(1970, 1, 1), None, None),
        (None,) * 6,
    ]
    df = spark.createDataFrame(
        rows, "a BIGINT, b INT, c DOUBLE, d DATE, e BOOLEAN, f STRING"
    )
    (stored_chunks,) = chunks.Chunks.store(df.coalesce(1), [F.lit(True)])
    assert repr(stored_chunks.rows().collect()) == repr(df.collect())


def test_training_examples_are_materialised_once(spark):
    n_computed = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_computed.add(len(batch))
            yield batch

    examples_df = make_training_examples(spark)
    training_set = TrainingSet.of(
        examples_df.mapInArrow(count_rows, examples_df.schema)
    )
    assert sum(len(block.sales) for block in training_set.blocks(5).collect()) == 3000
    assert training_set.examples.count() == n_computed.value == 3000


def test_arrow_feature_matrix_matches_spark(spark):
    examples_df = make_training_examples(spark)
    layout = TrainingSet.of(examples_df).layout
    (batch,) = examples_df.toArrow().combine_chunks().to_batches()
    expected = examples_df.select(*layout.columns()).toArrow().columns
    assert [x.to_pylist() for x in layout.arrays(batch)] == [
        x.to_pylist() for x in expected
    ]
