"""Connected components over edges between duplicate groups."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetfeed.operators.graphs import with_component
from fleetfeed.operators.lookup import LookupTable
from fleetfeed.session import materialize


def find_local_roots(n_nodes: int, src: np.ndarray, dst: np.ndarray) -> np.ndarray:
    """Map each task-local node to the smallest node reachable over the undirected edges.

    This lets a task emit one edge per node, to its root, regardless of how many edges it found.
    """
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(ancestors := roots[roots], roots):
            roots = ancestors
        src, dst = roots[src], roots[dst]
        roots_differ = src != dst
        src, dst = src[roots_differ], dst[roots_differ]
    return roots


def with_component_id(nodes_df: DataFrame, edges_df: DataFrame) -> DataFrame:
    """Add `component_id`, the smallest `first_id` reachable from each `node` over edges `a`-`b`."""
    labelled_df = materialize(with_component(nodes_df, edges_df))
    component_ids_df = (
        labelled_df.groupBy("component")
        .agg(F.min("first_id").alias("component_id"), F.count("*").alias("n_nodes"))
        .filter("n_nodes > 1")
        .drop("n_nodes")
    )
    return (
        LookupTable.of(component_ids_df)
        .attach(labelled_df, ["component"], spread_by="node")
        .withColumn("component_id", F.coalesce("component_id", "first_id"))
        .drop("component")
    )
