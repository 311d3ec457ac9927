"""Connected components of a graph represented as an edge list."""

from collections.abc import Iterator
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tickloom.operators.joins import join_skew_aware
from tickloom.workspace import materialize

EDGES_PER_BLOCK = 1_000_000


def connected_components(
    edges_df: DataFrame, links_per_block: int = EDGES_PER_BLOCK
) -> DataFrame:
    """Return `(node, root)` for every non-root node, where `root` is the smallest node in its component.

    `edges_df` must have two bigint columns. Each iteration contracts blocks of edges to stars within each task, then
    merges stars across tasks with the large-star and small-star steps of Kiveris et al. (2014), so long chains converge
    in logarithmically many iterations. Every iteration is materialized, and no task holds more than one block in
    memory, regardless of component size.
    """
    edges_df = materialize(edges_df.toDF("node", "root"))
    while True:
        blocks_df = edges_df.coalesce(max(ceil(edges_df.count() / links_per_block), 1))
        stars_df = materialize(
            blocks_df.mapInArrow(
                lambda batches: _contract_blocks(batches, links_per_block),
                edges_df.schema,
            )
        )
        if _are_disjoint_stars(stars_df):
            return stars_df
        edges_df = materialize(_small_star(materialize(_large_star(stars_df))))


def _contract_blocks(
    batches: Iterator[pa.RecordBatch], links_per_block: int
) -> Iterator[pa.RecordBatch]:
    block = []
    for batch in batches:
        block.append(np.column_stack([column.to_numpy() for column in batch.columns]))
        if sum(map(len, block)) >= links_per_block:
            yield _contract_to_stars(np.concatenate(block))
            block = []
    if block:
        yield _contract_to_stars(np.concatenate(block))


def _contract_to_stars(edges: np.ndarray) -> pa.RecordBatch:
    """Contract edges to stars, so every node points directly to the smallest node in its component."""
    nodes, endpoints = np.unique(edges.ravel(), return_inverse=True)
    src = endpoints[::2]
    dst = endpoints[1::2]
    roots = np.arange(len(nodes))
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        is_unmerged = roots[src] != roots[dst]
        src = roots[src[is_unmerged]]
        dst = roots[dst[is_unmerged]]
    is_non_root = roots != np.arange(len(nodes))
    return pa.record_batch(
        {"node": nodes[is_non_root], "root": nodes[roots[is_non_root]]}
    )


def _are_disjoint_stars(stars_df: DataFrame) -> bool:
    """Check that no node has multiple roots and no root points to another root."""
    endpoints_df = stars_df.selectExpr(
        "stack(2, node, 1, root, 0) AS (node, is_member)"
    )
    node_stats_df = endpoints_df.groupBy("node").agg(
        F.max("is_member").alias("is_member"), F.count("*").alias("links")
    )
    return node_stats_df.filter("is_member = 1 AND links > 1").count() == 0


def _with_min_root(edges_df: DataFrame, of: str) -> DataFrame:
    min_roots_df = edges_df.groupBy(F.col("node").alias(of)).agg(
        F.min("root").alias("smallest")
    )
    return join_skew_aware(edges_df, min_roots_df, [of], spread_by=edges_df.columns)


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Replace each edge's smaller endpoint with the minimum of that endpoint and its neighbors."""
    return _with_min_root(edges_df, of="root").selectExpr(
        "node", "coalesce(smallest, root) AS root"
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all of its smaller neighbors to the smallest of those neighbors."""
    joined_df = _with_min_root(edges_df, of="node")
    return joined_df.selectExpr(
        "if(root = smallest, node, root) AS node", "smallest AS root"
    ).distinct()
