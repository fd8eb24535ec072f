"""Connected components of an edge list, with no limit on graph size or component size."""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from shelfrank.config import Limits
from shelfrank.operators.skew import HotKeys
from shelfrank.sources.scratch import materialize

EDGE_SCHEMA = "node bigint, root bigint"


def connected_components(edges: DataFrame) -> DataFrame:
    """Given edges ``node, root``, return each non-minimum node with its component's minimum as ``root``.

    Two steps alternate until the graph is a star forest. Each task contracts its own edges in bounded
    batches. Then all edges are redirected to the smallest neighbors of their endpoints, which halves the paths
    that span partitions (Liu and Tarjan, "Simple concurrent labeling algorithms for connected components").
    """
    batch_size = Limits.of(edges.sparkSession).hot_key_rows
    while True:
        edges = materialize(edges.select("node", "root"))
        coalesced = edges.coalesce(max(1, math.ceil(edges.count() / batch_size)))
        edges = materialize(
            coalesced.mapInArrow(
                lambda batches: _contract_edges(batches, batch_size), EDGE_SCHEMA
            )
        )
        if _is_star_forest(edges):
            return edges
        edges = _shortcut_edges(edges)


def stars(left: np.ndarray, right: np.ndarray) -> pa.Table:
    """Contract the pairs into a star forest: edges ``node, root`` from each node to its component's minimum."""
    nodes, endpoints = np.unique(np.stack([left, right]), return_inverse=True)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    is_leaf = nodes != nodes[roots]
    return pa.table({"node": nodes[is_leaf], "root": nodes[roots][is_leaf]})


def _contract_edges(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[pa.RecordBatch]:
    for first_batch in batches:
        buffered = [first_batch]
        while (
            sum(map(len, buffered)) < batch_size
            and (batch := next(batches, None)) is not None
        ):
            buffered.append(batch)
        edges = pa.Table.from_batches(buffered)
        yield from stars(
            edges["node"].to_numpy(), edges["root"].to_numpy()
        ).to_batches()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check that no node has multiple roots or is both a leaf and a root."""
    endpoints = edges.select("node", lit(1).alias("leaves")).union(
        edges.select("root", lit(0))
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("leaves").alias("leaves"), count("*").alias("links")
    )
    return not degrees.filter("leaves = 1 AND links > 1").count()


def _shortcut_edges(edges: DataFrame) -> DataFrame:
    """Point each node at its grandparent, and redirect its other edges to the parents of both endpoints."""
    parents = materialize(edges.groupBy("node").agg(F.min("root").alias("parent")))
    joined = HotKeys.find(edges, ["node"]).join(edges, parents)
    joined = HotKeys.find(edges, ["root"]).join(
        joined, parents.toDF("root", "above"), "left"
    )
    src = when(col("root") == col("parent"), col("node")).otherwise(col("parent"))
    dst = coalesce("above", "root")
    redirected = joined.select(
        greatest(src, dst).alias("node"), least(src, dst).alias("root")
    )
    return redirected.filter("node != root").distinct()
