"""Export trained trees to an MLlib model for scoring, persistence and inspection."""

import json
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from panelcast.models.growing import Node, variance
from panelcast.sources import files
from panelcast.sources.workspace import new_scratch_folder

# Tree ID, metadata and weight, using the column names that MLlib expects.
_TREE_SCHEMA = "_1 INT, _2 STRING, _3 DOUBLE"
_NODE_SCHEMA = (
    "treeID INT, nodeData STRUCT<id: INT, prediction: DOUBLE, impurity: DOUBLE, "
    "impurityStats: ARRAY<DOUBLE>, rawCount: BIGINT, gain: DOUBLE, leftChild: INT, "
    "rightChild: INT, split: STRUCT<featureIndex: INT, leftCategoriesOrThreshold: ARRAY<DOUBLE>, "
    "numCategories: INT>>"
)


def _node_records(tree: Node, edges: Sequence[np.ndarray]) -> Iterator[tuple]:
    preorder_ids = {node.number: i for i, node in enumerate(tree.walk())}
    for node in tree.walk():
        child_ids, split = (-1, -1), (-1, [], -1)
        if node.children:
            column, split_bin = node.split
            child_ids = [preorder_ids[child.number] for child in node.children]
            split = column, [edges[column][split_bin]], -1
        stats = node.mean, variance(node.sums), node.sums.tolist(), int(node.sums[0])
        yield preorder_ids[node.number], *stats, node.gain, *child_ids, split


def _write_records(
    spark: SparkSession, folder: str, records: list[tuple], schema: str
) -> None:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    sink = pa.BufferOutputStream()
    pq.write_table(
        pa.Table.from_struct_array(pa.array(records, pa.struct(arrow_schema))), sink
    )
    files.write_bytes(
        spark, f"{folder}/part-00000.parquet", sink.getvalue().to_pybytes()
    )


def to_mllib_model(
    spark: SparkSession,
    trees: Sequence[Node],
    weights: Sequence[float],
    edges: Sequence[np.ndarray],
    **model_params,
) -> GBTRegressionModel:
    """Write the trees and ``model_params`` in MLlib's saved-model format, then load the model."""
    folder = new_scratch_folder(spark, "trees")

    def build_metadata(model_type: str, **params) -> dict:
        return {
            "class": f"org.apache.spark.ml.regression.{model_type}RegressionModel",
            "timestamp": 0,
            "sparkVersion": spark.version,
            "uid": folder.rpartition("/")[2],
            "paramMap": {"impurity": "variance", **params},
            "defaultParamMap": {},
            "numFeatures": len(edges),
        }

    model_metadata = {**build_metadata("GBT", **model_params), "numTrees": len(trees)}
    tree_rows = [
        (i, json.dumps(build_metadata("DecisionTree")), weight)
        for i, weight in enumerate(weights)
    ]
    node_rows = [
        (i, node) for i, tree in enumerate(trees) for node in _node_records(tree, edges)
    ]
    files.write_json_record(spark, f"{folder}/metadata/part-00000", model_metadata)
    _write_records(spark, f"{folder}/treesMetadata", tree_rows, _TREE_SCHEMA)
    _write_records(spark, f"{folder}/data", node_rows, _NODE_SCHEMA)
    return GBTRegressionModel.read().session(spark).load(folder)
