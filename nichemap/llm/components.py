"""Connected components, computed across the cluster for edge DataFrames or within one task for small graphs."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, when

from nichemap.llm.scratch import Scratch
from nichemap.operators.partitioning import lookup_join


def connected_components(edges_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Given edges from `id` to a lower `root`, return one row per `id` with its component's minimum id as `root`.

    In each iteration, a node keeps the edge to its minimum neighbor and reconnects its other neighbors to that
    one. Pointer jumping then redirects each edge to its target's minimum neighbor, halving path lengths. Only
    aggregations and many-to-one joins are used, so no task has to hold a whole component, however large.
    """
    edges_df = scratch.store(edges_df.select("id", "root").distinct())
    while True:
        min_neighbors_df = edges_df.groupBy("id").agg(F.min("root").alias("lowest"))
        needs_rewiring = col("root") != col("lowest")
        rewired_df = edges_df.join(min_neighbors_df, "id").select(
            when(needs_rewiring, col("root")).otherwise(col("id")).alias("id"),
            col("lowest").alias("root"),
            needs_rewiring.alias("moved"),
        )
        next_hop_df = lookup_join(
            rewired_df,
            min_neighbors_df.withColumnRenamed("id", "root"),
            ["root"],
            "left",
            like=edges_df,
        )
        changed = bool_or(col("moved") | col("lowest").isNotNull()).alias("moved")
        edges_df = scratch.store(
            next_hop_df.groupBy("id", coalesce("lowest", "root").alias("root")).agg(
                changed
            )
        )
        if edges_df.where("moved").isEmpty():
            return edges_df.drop("moved")
        edges_df = edges_df.drop("moved")


def local_connected_components(
    ids: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return the minimum id in each id's component. Edge i connects `ids[left[i]]` and `ids[right[i]]`."""
    unique_ids, node_indices = np.unique(ids, return_inverse=True)
    roots = np.arange(len(unique_ids))
    left = node_indices[left]
    right = node_indices[right]
    while len(left):
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while (roots != roots[roots]).any():
            roots = roots[roots]
        unmerged = roots[left] != roots[right]
        left = roots[left[unmerged]]
        right = roots[right[unmerged]]
    return unique_ids[roots[node_indices]]
