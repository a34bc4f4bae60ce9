"""Connected components by alternating large-star and small-star steps.

Implements Kiveris et al., "Connected Components in MapReduce and Beyond" (SoCC 2014). The edge list
never grows, and the number of iterations is polylogarithmic even for one long chain. Each step
aggregates a minimum per node and joins it back, so no task has to hold a node's full adjacency list.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    greatest,
    least,
    posexplode,
    when,
)

from marmita.operators.joins import lookup
from marmita.workspace import IntermediateTables, materialize

# One task processes this many edges in about a second and 100 MB, which is cheaper than another iteration.
SINGLE_TASK_MAX_EDGES = 500_000


def connected_components(
    edges: DataFrame, single_task_max_edges: int = SINGLE_TASK_MAX_EDGES
) -> DataFrame:
    """Map each ``node`` to its ``component``, identified by the smallest node connected to it.

    ``edges`` has two numeric or two string columns. The smallest node of each component is omitted.
    Each iteration is checkpointed to shared storage, replacing the previous one, so losing an executor
    costs at most one iteration. Once at most ``single_task_max_edges`` edges remain, one task finishes the work.
    """
    src, dst = edges.columns
    graph = edges.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("lesser")
    )
    with IntermediateTables(edges.sparkSession, "links") as checkpoints:
        graph = checkpoints.store(graph.filter("node != lesser"))
        while (
            exceeds_limit := graph.count() > single_task_max_edges
        ) and not _is_star_forest(graph):
            large_star_graph = checkpoints.store(_large_star(graph))
            checkpoints.release(graph)
            graph = checkpoints.store(_small_star(large_star_graph))
            checkpoints.release(large_star_graph)
        stars = (
            graph
            if exceeds_limit
            else graph.coalesce(1).mapInArrow(_contract_edges, graph.schema)
        )
        return materialize(stars.withColumnRenamed("lesser", "component"), "components")


def _large_star(edges: DataFrame) -> DataFrame:
    """Redirect each edge to the minimum of its smaller endpoint and that endpoint's neighbours."""
    min_neighbours = edges.groupBy(col("node").alias("lesser")).agg(
        F.min("lesser").alias("least")
    )
    return lookup(edges, min_neighbours, "lesser").select(
        "node", coalesce("least", "lesser").alias("lesser")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbours to their minimum."""
    min_neighbours = edges.groupBy("node").agg(F.min("lesser").alias("least"))
    src = when(col("lesser") == col("least"), col("node")).otherwise(col("lesser"))
    return (
        lookup(edges, min_neighbours, "node")
        .select(src.alias("node"), col("least").alias("lesser"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with an edge to a smaller node has no other edges."""
    endpoints = edges.select(
        posexplode(array("lesser", "node")).alias("points_down", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.sum("points_down").alias("down"), count("*").alias("total")
    )
    return degrees.filter("down > 0 AND total > 1").isEmpty()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Contract edges into stars using union-find with path compression, keeping the smaller root on each union."""
    batches = list(batches)
    if not batches:
        return
    edges = pa.concat_batches(batches)
    nodes = pc.unique(pa.concat_arrays(edges.columns)).sort()
    endpoints = np.stack(
        [pc.index_in(column, nodes).to_numpy() for column in edges.columns]
    )
    parent = np.arange(len(nodes))
    while ((roots := parent[endpoints])[0] != roots[1]).any():
        np.minimum.at(parent, roots.max(axis=0), roots.min(axis=0))
        while (parent[parent] != parent).any():
            parent = parent[parent]
    non_roots = np.flatnonzero(parent != np.arange(len(nodes)))
    yield pa.record_batch(
        [nodes.take(non_roots), nodes.take(parent[non_roots])], schema=edges.schema
    )
