"""Tests for optimizations that reduce the per-pass cost of training deep trees."""

import gc

from pyspark.ml.regression import GBTRegressor
from pyspark.sql import functions as F

from panelcast import TreeParameters
from panelcast.models import blocks, boosting, growing
from panelcast.models.training_data import TrainingSet
from panelcast.schemas import DEPTHWISE
from tests.test_shared_blocks import make_training_examples


def test_large_fit_uses_histogram_subtraction_and_matches_mllib(spark, monkeypatch):
    training_set = TrainingSet.of(make_training_examples(spark, 20_000))
    node_counts = []

    def spy_histograms(*args):
        node_counts.append(len(args[-1]))
        return blocks.histograms(*args)

    monkeypatch.setattr(blocks, "MANY_ROWS", 0)
    monkeypatch.setattr(growing, "MANY_ROWS", 0)
    monkeypatch.setattr(growing, "histograms", spy_histograms)
    params = TreeParameters(DEPTHWISE, 4, 0.2, 2, subsample=0.8, colsample_bytree=0.7)
    model = boosting.BoostedTrees.fit(training_set, params, seed=5).model
    assert node_counts == [1, 1, 2, 4] * 2

    sampling_params = {
        "subsamplingRate": 0.8,
        "featureSubsetStrategy": "0.7",
        "seed": 5,
    }
    mllib_model = GBTRegressor(
        labelCol="weekly_sales",
        maxDepth=4,
        maxIter=2,
        stepSize=0.1,
        maxBins=256,
        **sampling_params,
    ).fit(training_set.vectors())
    predictions_df = mllib_model.transform(model.transform(training_set.vectors()))
    assert (
        predictions_df.agg(F.expr("max(abs(prediction - pred_depthwise))")).first()[0]
        < 1e-7
    )


def test_gc_freeze_is_skipped_on_driver():
    n_frozen = gc.get_freeze_count()
    blocks._freeze_worker_gc.__wrapped__()
    assert gc.get_freeze_count() == n_frozen
