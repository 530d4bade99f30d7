"""Distributed connected components over an edge list, with no limit on component size."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pictopic.llm.frames import Materializer, lookup_join

EDGE_SCHEMA = "node long, root long"

_BATCHES_PER_CONTRACTION = 100


def compute_star_edges(
    src: np.ndarray, dst: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Reduce edges to a star forest, linking each non-root node to the smallest node in its component."""
    nodes, endpoints = np.unique(np.concatenate([src, dst]), return_inverse=True)
    endpoints = endpoints.reshape(2, -1)
    parent = np.arange(len(nodes))
    while endpoints.size:
        np.minimum.at(parent, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        endpoints = parent[endpoints]
        endpoints = endpoints[:, endpoints[0] != endpoints[1]]
    roots = nodes[parent]
    return nodes[roots != nodes], roots[roots != nodes]


def connected_components(edges_df: DataFrame, materialize: Materializer) -> DataFrame:
    """Map each ``node`` to its ``root``, the smallest id in its component. Roots have no row of their own.

    ``edges_df`` must have two non-null id columns. In each iteration, every task first contracts its local
    edges. Each node then hooks onto its smallest neighbour, moves its other edges to that parent and
    shortcuts to its grandparent, which halves every path (Liu and Tarjan, 2019).
    """
    edges = edges_df.toDF("node", "root")
    while True:
        star_edges = materialize(
            edges.distinct().mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        if _has_converged(star_edges):
            return star_edges
        parents = star_edges.groupBy("node").agg(F.min("root").alias("parent"))
        with_parents = lookup_join(
            lookup_join(star_edges, parents, "node"),
            parents.toDF("root", "above"),
            "root",
            how="left",
        )
        new_src = F.when(F.col("root") == F.col("parent"), F.col("node")).otherwise(
            F.col("parent")
        )
        edges = with_parents.select(
            new_src.alias("node"), F.coalesce("above", "root").alias("root")
        )


def _contract_edges(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch_group in batched(batches, _BATCHES_PER_CONTRACTION):
        edges = pa.Table.from_batches(batch_group)
        star_edges = compute_star_edges(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        )
        yield pa.record_batch(list(star_edges), ["node", "root"])


def _has_converged(star_edges: DataFrame) -> bool:
    """Return whether the edges form a star forest: no node has multiple roots and no root has a parent."""
    endpoints = star_edges.select(
        F.posexplode(F.array("root", "node")).alias("has_root", "id")
    )
    node_stats = endpoints.groupBy("id").agg(
        F.max("has_root").alias("has_root"), F.count("*").alias("n_links")
    )
    return node_stats.filter("has_root = 1 AND n_links > 1").count() == 0
