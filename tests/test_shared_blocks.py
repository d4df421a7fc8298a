"""Tests for binning training examples once and reusing the blocks across fits."""

import numpy as np
from pyspark.sql import functions as F

from panelcast import TreeParameters
from panelcast.models import blocks, boosting
from panelcast.models.draws import row_sample_mask
from panelcast.models.training_data import TrainingSet
from panelcast.schemas import DEPTHWISE, FEATURES
from panelcast.sources.workspace import checkpoint
from tests.comparing import session_settings


def make_training_examples(spark, n_rows: int = 3000):
    features = {
        name: F.randn(1000 * seed) for seed, name in enumerate(FEATURES, start=1)
    }
    features |= {"cal_year": F.col("id") % 3, "cal_month": F.col("id") % 11}
    features["cpi"] = F.when(F.col("id") % 7 > 0, features["cpi"])
    label = F.expr(
        "9 * cal_month * cal_year + 50 * sin(temperature) + 20 * coalesce(cpi, 3)"
    )
    df = spark.range(0, n_rows, 1, 3).withColumns(features)
    return checkpoint(df.withColumn("weekly_sales", label))


def test_examples_are_binned_once_across_fits(spark, monkeypatch):
    training_set = TrainingSet.of(make_training_examples(spark))
    is_binning_call = []
    dataframe_cls = type(training_set.examples)
    original_map_in_arrow = dataframe_cls.mapInArrow

    def spy_map_in_arrow(df, *args):
        is_binning_call.append("weekly_sales" in df.columns)
        return original_map_in_arrow(df, *args)

    monkeypatch.setattr(dataframe_cls, "mapInArrow", spy_map_in_arrow)
    for rate in (1.0, 0.7):
        boosting.BoostedTrees.fit(
            training_set, TreeParameters(DEPTHWISE, 1, 0.1, 1, subsample=rate)
        )
    assert sum(is_binning_call) == 1


def test_sample_masks_align_with_rows_in_stored_blocks(spark, monkeypatch):
    monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 100)
    df = (
        spark.range(0, 6000, 1, 20)
        .filter("id > 700 AND id % 7 > 0")
        .toDF("weekly_sales")
    )
    sample_mask = row_sample_mask(range(12), 0.6, 5)
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "70"}
    ):
        stored_blocks = blocks.store_blocks(
            df, F.array(F.lit(0.0)), [np.array([])], df.count()
        )
    loaded_blocks = blocks.read_blocks(stored_blocks, sample_mask, df.count()).collect()
    actual = {
        sale: mask
        for block in loaded_blocks
        for sale, mask in zip(block.sales, block.draws)
    }
    assert actual == dict(df.select("weekly_sales", sample_mask).collect())
