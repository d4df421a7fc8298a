"""Connected components by repeated contraction (after Łącki, Mirrokni and Włodarczyk, 2018)."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.scratch import Scratch
from panelcast.llm.tasks import Columns, map_groups
from panelcast.operators.joins import join_lookup

# Once the contracted graph has at most this many edges, it is solved in a single task.
MAX_LOCAL_EDGES = 250_000


def with_component_label(
    df: DataFrame, node_col: str, labels: DataFrame, output_col: str
) -> DataFrame:
    """Set ``output_col`` to the component of ``node_col``, defaulting to the node's own ID."""
    joined = join_lookup(
        df, labels.select(F.col("node").alias(node_col), "component"), [node_col]
    )
    other_cols = [name for name in df.columns if name != output_col]
    return joined.select(
        *other_cols, F.coalesce("component", node_col).alias(output_col)
    )


def _run_union_find(edges: pa.Table) -> Iterator[Columns]:
    """Run vectorized union-find: link each root to its smallest neighbour, compress paths, repeat."""
    endpoints = np.stack((edges["left"].to_numpy(), edges["right"].to_numpy()))
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    roots = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        endpoints = roots[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    yield {"node": nodes, "component": nodes[roots]}


def _select_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Select each node's leader: the node within two hops that is first in a seeded random order."""
    column_pairs = [
        ("left", "right"),
        ("right", "left"),
        ("left", "left"),
        ("right", "right"),
    ]
    arc_structs = (
        F.struct(F.col(src).alias("node"), F.col(dst).alias("via"))
        for src, dst in column_pairs
    )
    arcs = edges.select(F.inline(F.array(*arc_structs)))
    rank = F.struct(
        F.xxhash64("via", F.lit(seed)).alias("draw"), F.col("via").alias("leader")
    )
    one_hop_leaders = (
        arcs.groupBy("node")
        .agg(F.min(rank).alias("rank"))
        .withColumnRenamed("node", "via")
    )
    two_hop_candidates = join_lookup(arcs, one_hop_leaders, ["via"], "inner")
    return two_hop_candidates.groupBy("node").agg(
        F.min("rank")["leader"].alias("component")
    )


def connected_components(
    edges: DataFrame,
    scratch: Scratch,
    final_edges: int = MAX_LOCAL_EDGES,
    seed: int = 0,
) -> DataFrame:
    """Return (node, component) for materialized (left, right) edges.

    Each component is labelled with one of its node IDs. Nodes with the same leader are merged, which
    shrinks a path by a constant factor and a star to a single node. Leaders are computed by
    aggregation, so adjacency lists are never collected.
    """
    if edges.count() <= final_edges:
        single_group = edges.withColumn("graph", F.lit(0))
        return scratch.store(
            map_groups(
                single_group, "graph", _run_union_find, "node BIGINT, component BIGINT"
            )
        )

    leaders = scratch.store(_select_leaders(edges, seed))
    relabelled = with_component_label(
        with_component_label(edges, "left", leaders, "left"), "right", leaders, "right"
    )
    contracted = relabelled.filter(F.col("left") != F.col("right")).select(
        F.least("left", "right").alias("left"),
        F.greatest("left", "right").alias("right"),
    )
    labels = connected_components(
        scratch.store(contracted.distinct()), scratch, final_edges, seed + 1
    )
    node_leaders = leaders.withColumnRenamed("component", "leader")
    return scratch.store(
        with_component_label(node_leaders, "leader", labels, "component").drop("leader")
    )
