"""Distributed squared-error gradient boosting for both model families, with scoring by MLlib."""

from collections import defaultdict
from dataclasses import dataclass, field, replace

from pyspark import RDD
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.errors import InvalidSettingError
from panelcast.functions import metrics
from panelcast.models.blocks import (
    HISTOGRAM_BINS,
    TreeRules,
    count_leaf_rows,
    errors_by_tree_count,
)
from panelcast.models.chunks import Chunks
from panelcast.models.export import to_mllib_model
from panelcast.models.growing import Node, grow_trees, tree_weight
from panelcast.models.parameters import TreeParameters
from panelcast.models.training_data import TrainingSet
from panelcast.operators.matrix import MatrixLayout
from panelcast.sources import files

DEFAULT_SEED = 42
# Reload the checkpointed blocks after this many trees to keep the RDD lineage short.
TREES_PER_CHECKPOINT = 25


def _make_placeholder_training_set(training_set: TrainingSet) -> TrainingSet:
    """Substitute one all-zero row for empty, unbinnable input, giving a model with no splits."""
    zero_cols = dict.fromkeys(
        ["weekly_sales", *training_set.layout.features], F.lit(0.0)
    )
    placeholder_df = training_set.examples.sparkSession.range(0, 1, 1, 1).withColumns(
        zero_cols
    )
    (chunks,) = Chunks.store(placeholder_df, [F.lit(True)])
    return replace(training_set, chunks=chunks, n_rows=1)


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted gradient-boosted tree model that writes its predictions to ``pred_<family>``.

    ``leaf_sizes``, if computed, holds the training row count per leaf, by tree and left to right.
    ``rules`` holds the trees in terms of the training set's bin indices and is not saved.
    """

    parameters: TreeParameters
    model: GBTRegressionModel
    leaf_sizes: list[int] | None = None
    rules: list[TreeRules] | None = field(default=None, repr=False, compare=False)

    @classmethod
    def fit(
        cls,
        training_set: TrainingSet,
        parameters: TreeParameters,
        seed: int = DEFAULT_SEED,
    ) -> "BoostedTrees":
        """Fit all trees, without early stopping. No shrinkage is applied to the first tree."""
        training_set, trees = (
            training_set
            if training_set.n_rows
            else _make_placeholder_training_set(training_set)
        ), []
        while n_remaining := parameters.n_estimators - len(trees):
            batch_size = min(n_remaining, TREES_PER_CHECKPOINT)
            trees += grow_trees(training_set, parameters, seed, trees, batch_size)
        weights = [tree_weight(tree_idx, parameters) for tree_idx in range(len(trees))]
        model = to_mllib_model(
            training_set.examples.sparkSession,
            trees,
            weights,
            training_set.bin_edges(seed),
            labelCol="weekly_sales",
            predictionCol=f"pred_{parameters.model_family}",
            lossType="squared",
            maxIter=parameters.n_estimators,
            maxDepth=parameters.depth_limit,
            stepSize=tree_weight(1, parameters),
            subsamplingRate=parameters.subsample,
            featureSubsetStrategy=repr(float(parameters.colsample_bytree)),
            maxBins=HISTOGRAM_BINS,
            checkpointInterval=TREES_PER_CHECKPOINT,
            seed=seed,
        )
        return cls(parameters, model, rules=list(map(Node.rules, trees, weights)))

    def _binned_trees(self) -> list[TreeRules]:
        if self.rules is None:
            raise InvalidSettingError(
                "a loaded model reads feature vectors, not binned blocks"
            )
        return self.rules

    def with_leaf_sizes(self, training_set: TrainingSet) -> "BoostedTrees":
        """Add per-leaf row counts over the full training set if the trees were fit on subsamples."""
        if self.parameters.subsample == 1 or not training_set.n_rows:
            return self
        blocks = training_set.blocks(self.model.getSeed())
        return replace(self, leaf_sizes=count_leaf_rows(blocks, self._binned_trees()))

    @property
    def column(self) -> str:
        """The name of the prediction column."""
        return self.model.getPredictionCol()

    @property
    def n_trees(self) -> int:
        """The number of fitted trees."""
        return self.model.getNumTrees

    def shape(self) -> dict[str, int]:
        """Return the tree count, the maximum tree depth and the maximum leaf count."""
        trees = self.model.trees
        return {
            "n_trees": len(trees),
            "deepest_tree": max(tree.depth for tree in trees),
            "most_leaves": max((tree.numNodes + 1) // 2 for tree in trees),
        }

    def importances(self, layout: MatrixLayout) -> dict[str, float]:
        """Return each feature's normalized importance, including its missing-value indicator's."""
        totals = defaultdict(float)
        for feature, importance in zip(
            layout.sources, self.model.featureImportances.toArray()
        ):
            totals[feature] += float(importance)
        return dict(totals)

    def rmse(self, examples: DataFrame | RDD) -> float:
        """Compute the root mean squared error on examples with a ``features`` vector column.

        An RDD of blocks binned with the training set's edges gives the same result much faster.
        """
        if isinstance(examples, RDD):
            return self.rmse_by_tree_count(examples)[-1]
        terms = metrics.error_terms("weekly_sales", self.column)
        return self.model.transform(examples).agg(metrics.rmse(terms)).first()[0]

    def rmse_by_tree_count(self, examples: DataFrame | RDD) -> list[float]:
        """Compute :meth:`rmse` after each boosting iteration in a single pass."""
        if isinstance(examples, RDD):
            _, errors = errors_by_tree_count(examples, self._binned_trees())
            return errors
        return [
            mse**0.5 for mse in self.model.evaluateEachIteration(examples, "squared")
        ]

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``<folder>/<model_family>``."""
        path = f"{folder}/{self.parameters.model_family}"
        self.model.write().session(spark).save(path)
        if self.leaf_sizes:
            files.write_json_record(
                spark, f"{path}-leaves.json", {"leaf_sizes": self.leaf_sizes}
            )

    @classmethod
    def load(
        cls, spark: SparkSession, folder: str, parameters: TreeParameters
    ) -> "BoostedTrees":
        """Load the model that was fitted with ``parameters`` and saved in ``folder``."""
        path = f"{folder}/{parameters.model_family}"
        has_leaf_sizes = files.exists(spark, f"{path}-leaves.json")
        leaf_kwargs = (
            files.read_json_record(spark, f"{path}-leaves.json")
            if has_leaf_sizes
            else {}
        )
        return cls(
            parameters,
            GBTRegressionModel.read().session(spark).load(path),
            **leaf_kwargs,
        )
