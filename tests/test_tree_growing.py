"""Tests for tree training on cached blocks, using MLlib's trainer as the reference."""

import pickle

import numpy as np
import pytest
from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from panelcast import TreeParameters
from panelcast.models import blocks, boosting, growing
from panelcast.models.training_data import TrainingSet
from panelcast.schemas import DEPTHWISE, FEATURES
from panelcast.sources.workspace import checkpoint


@pytest.fixture(scope="module")
def training(spark) -> TrainingSet:
    """Build a training set larger than the bin-edge sample, with nulls and long per-store runs."""
    features = {
        name: F.randn(1000 * seed) for seed, name in enumerate(FEATURES, start=1)
    }
    features["store_code"] = F.floor(F.col("id") / 700)
    features["cpi"] = F.when(F.col("id") % 7 > 0, features["cpi"])
    sales = F.expr(
        "store_code * dept_code + 50 * sin(temperature) + 20 * coalesce(cpi, 3)"
    )
    df = (
        spark.range(0, 70_000, 1, 3)
        .withColumns(features)
        .withColumn("weekly_sales", sales)
    )
    return TrainingSet.of(checkpoint(df))


@pytest.mark.parametrize("as_if_large", [False, True])
def test_boosted_trees_match_mllib(spark, training, monkeypatch, as_if_large):
    if as_if_large:
        monkeypatch.setattr(blocks, "ROWS_PER_BLOCK", 5000)
        monkeypatch.setattr(blocks, "MOST_COLLECTED_BYTES", 0)
        monkeypatch.setattr(growing, "ROWS_PER_BLOCK", 5000)
        monkeypatch.setattr(growing, "PARENTS_PER_PASS", 3)
        monkeypatch.setattr(boosting, "TREES_PER_CHECKPOINT", 2)
    parameters = TreeParameters(
        DEPTHWISE, 4, 0.2, 3, subsample=0.8, colsample_bytree=0.7
    )
    actual = boosting.BoostedTrees.fit(training, parameters, seed=5).model
    sampling = {"subsamplingRate": 0.8, "featureSubsetStrategy": "0.7", "seed": 5}
    expected = GBTRegressor(
        labelCol="weekly_sales",
        maxDepth=4,
        maxIter=3,
        stepSize=0.1,
        maxBins=256,
        **sampling,
    ).fit(training.vectors())

    predictions_df = expected.transform(actual.transform(training.vectors()))
    assert (
        predictions_df.agg(F.expr("max(abs(prediction - pred_depthwise))")).first()[0]
        < 1e-7
    )
    assert np.allclose(
        actual.featureImportances.toArray(), expected.featureImportances.toArray()
    )


def test_blocks_store_all_examples_compactly(training):
    inputs = training.examples, training.layout.array(), training.bin_edges(5), F.lit(1)
    all_blocks = blocks.build_block_rdd(*inputs, training.n_rows).collect()
    assert sum(len(block.sales) for block in all_blocks) == training.n_rows
    assert (
        len(pickle.dumps(all_blocks))
        < (20 + 2 * len(training.layout.names)) * training.n_rows
    )


def test_column_supports_more_than_256_bins(spark):
    df = spark.range(0, 259, 1, 1).withColumn("weekly_sales", 1.0 * F.col("id"))
    inputs = df, F.array("weekly_sales"), [np.arange(258.0)], F.lit(1)
    (block,) = blocks.build_block_rdd(*inputs, 259).collect()
    assert block.bins[0].tolist() == list(range(259))


def test_histograms_are_exact_for_consecutive_rows_in_same_bin(spark):
    row_idx = np.arange(blocks.ROWS_PER_BLOCK)
    bins = np.array([row_idx // 1000 % 4, row_idx % 3], np.uint8)
    block = blocks.Block(
        bins, 1.0 * (row_idx % 11), np.zeros(len(row_idx)), row_idx % 5
    )
    rules = blocks.TreeRules({1: (1, 0)}, {})
    histograms = dict(blocks._build_histograms(rules, [2, 3], [4, 3], 1, 0, [block]))
    for node, in_node in ((2, bins[1] == 0), (3, bins[1] > 0)):
        mask = in_node & (block.draws % 2 == 1)
        expected = [
            np.bincount(bins[0, mask], block.sales[mask] ** power) for power in range(3)
        ]
        assert np.array_equal(histograms[node][:, :4], expected)
