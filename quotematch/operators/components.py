"""Connected components of a graph stored as an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotematch.operators.skew import salted_join
from quotematch.session import TuningConfig, materialize


def build_spanning_stars(edges: pa.Table) -> pa.RecordBatch:
    """Reduce each component to a star, with one edge from every other node to its minimum node."""
    endpoints = np.stack([column.to_numpy() for column in edges.columns])
    nodes, endpoints = np.unique(endpoints, return_inverse=True)
    root = np.arange(len(nodes))
    while (endpoints[0] != endpoints[1]).any():
        np.minimum.at(root, endpoints.max(axis=0), endpoints.min(axis=0))
        while (root[root] != root).any():
            root = root[root]
        endpoints = root[endpoints]
    is_leaf = root != np.arange(len(nodes))
    return pa.record_batch({"node": nodes[is_leaf], "lower": nodes[root[is_leaf]]})


def _contract_locally(edges: DataFrame, max_edges: int) -> DataFrame:
    """Contract each partition's edges into stars, about `max_edges` at a time, to shrink dense clusters."""

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer: list[pa.RecordBatch] = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) > max_edges:
                yield build_spanning_stars(pa.Table.from_batches(buffer))
                buffer = []
        if buffer:
            yield build_spanning_stars(pa.Table.from_batches(buffer))

    return edges.mapInArrow(contract_partition, "node bigint, lower bigint")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = edges.groupBy(F.col("node").alias("via")).agg(
        F.min("lower").alias("lowest")
    )
    joined = salted_join(
        edges.withColumnRenamed("lower", "via"), min_neighbours, ["via"], "left"
    )
    return joined.selectExpr("node", "coalesce(lowest, via) AS lower")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbours = edges.groupBy("node").agg(F.min("lower").alias("lowest"))
    return salted_join(edges, min_neighbours, ["node"]).selectExpr(
        "if(lower = lowest, node, lower) AS node", "lowest AS lower"
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("node", "lower")).alias("side", "end")
    )
    degrees = endpoints.groupBy("end").agg(
        F.count("*").alias("degree"), F.min("side").alias("side")
    )
    return degrees.where("side = 0 AND degree > 1").isEmpty()


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `(node, component)` for a two-column edge list; the component id is its minimum node id.

    The minimum node itself has no row. Edge lists over the group row limit are reduced by alternating
    large-star and small-star steps, which converge quickly even on long chains (Kiveris et al.,
    "Connected components in MapReduce and beyond", 2014).
    """
    max_edges = TuningConfig.GROUP_ROWS.of(edges.sparkSession)
    while True:
        # Local contraction depends on row order, so materialize the result before any shuffle.
        edges = materialize(_contract_locally(edges, max_edges))
        if edges.count() <= max_edges:
            edges = _contract_locally(edges.coalesce(1), max_edges)
            break
        edges = edges.distinct()
        if _is_star_forest(edges):
            break
        edges = _small_star(materialize(_large_star(edges).distinct()))
    return edges.withColumnRenamed("lower", "component")
