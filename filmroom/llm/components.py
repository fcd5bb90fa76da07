"""Distributed connected components for graphs that may not fit on one machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from filmroom.operators.joins import skew_join
from filmroom.session import Scratch

EDGES_PER_TASK = 1_000_000


def connected_components(edges: DataFrame) -> DataFrame:
    """Return ``(node, root)`` for each non-root node of ``edges(left, right)``; a root is its component's smallest node.

    Bounded partitions of the edges are first contracted locally. Then, until only stars remain, each node takes its
    smallest neighbour as parent and each edge is relinked to its endpoints' parents, which halves path lengths.
    Each materialised edge table replaces the previous one.
    """
    scratch = Scratch("edges")
    edges = scratch.store(
        edges.selectExpr("greatest(left, right) AS node", "least(left, right) AS root")
    )
    partitioned = edges.repartition(edges.count() // EDGES_PER_TASK + 1, "node", "root")
    edges = checkpoint = scratch.store(
        partitioned.mapInArrow(_contract_edges, "node bigint, root bigint").distinct(),
        [edges],
    )
    while True:
        parents = edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parents = skew_join(edges, parents, "node", ["root"], "inner")
        with_parents = skew_join(
            with_parents, parents.toDF("root", "above"), "root", ["node"]
        )
        with_parents = checkpoint = scratch.store(
            with_parents.withColumn("above", F.coalesce("above", "root")), [checkpoint]
        )
        if with_parents.filter("parent != root OR above != root").isEmpty():
            return with_parents.select("node", "root")
        relinked = with_parents.select(
            F.explode(F.array("node", F.greatest("parent", "above"))).alias("node"),
            F.least("parent", "above").alias("root"),
        )
        edges = relinked.filter("node != root").distinct()


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Replace a partition's edges with one star per local component, rooted at its smallest node."""
    endpoints = [np.column_stack(batch.columns) for batch in batches]
    if not endpoints:
        return
    nodes, node_indices = np.unique(np.concatenate(endpoints), return_inverse=True)
    parent = np.arange(len(nodes))
    pairs = node_indices.reshape(-1, 2)
    while len(pairs):
        np.minimum.at(parent, pairs.max(axis=1), pairs.min(axis=1))
        while not np.array_equal(parent, parent[parent]):
            parent = parent[parent]
        pairs = parent[pairs]
        pairs = pairs[pairs[:, 0] != pairs[:, 1]]
    is_leaf = parent != np.arange(len(nodes))
    yield pa.record_batch({"node": nodes[is_leaf], "root": nodes[parent[is_leaf]]})
