"""Connected components of a graph, computed by contracting edge partitions in parallel."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col

from stormcell.scaling.arrays import connected_components
from stormcell.scaling.joins import lookup_join
from stormcell.storage import materialize


def with_components(
    nodes: DataFrame, edges: DataFrame, edges_per_task: int = 500_000
) -> DataFrame:
    """Add a ``component`` column with the minimum node ID connected to each row's integer ``node``.

    ``edges`` has ``node`` and ``neighbour`` columns and is treated as undirected. Each task holds at most roughly
    ``edges_per_task`` edges, even if one component spans the graph.
    """
    labelled = nodes.join(
        _compute_components(materialize(edges), edges_per_task), "node", "left"
    )
    return labelled.withColumn("component", coalesce("component", "node"))


def _compute_components(edges: DataFrame, edges_per_task: int) -> DataFrame:
    """Compute components per partition, then recurse on the much smaller graph of components that share a node.

    Edges are range-partitioned by node ID, so a graph numbered by position has few cross-partition links.
    The maximum node ID is never a component label, so every level has fewer nodes than the previous one.
    """
    num_partitions = math.ceil(edges.count() / edges_per_task)
    if num_partitions <= 1:
        return _compute_partition_components(edges.coalesce(1))
    local_labels = _compute_partition_components(
        edges.repartitionByRange(num_partitions, "node", "neighbour")
    )

    # A node has one row per partition it appears in, so the window size is bounded by the partition count.
    local_labels = materialize(
        local_labels.withColumn(
            "least", F.min("component").over(Window.partitionBy("node"))
        ).distinct()
    )
    is_min_label = col("component") == col("least")
    boundary_edges = local_labels.where(~is_min_label).select(
        col("component").alias("node"), col("least").alias("neighbour")
    )
    merged = _compute_components(
        materialize(boundary_edges.distinct()), edges_per_task
    ).withColumnRenamed("node", "least")
    labelled = lookup_join(
        local_labels.where(is_min_label).drop("component"), merged, ["least"], "left"
    )
    return labelled.select("node", coalesce("component", "least").alias("component"))


def _compute_partition_components(edges: DataFrame) -> DataFrame:
    def label_nodes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if edge_arrays := [
            np.stack([column.to_numpy() for column in batch.columns])
            for batch in batches
        ]:
            nodes, components = connected_components(
                np.concatenate(edge_arrays, axis=1)
            )
            yield pa.record_batch({"node": nodes, "component": components})

    return edges.select("node", "neighbour").mapInArrow(
        label_nodes, "node long, component long"
    )
