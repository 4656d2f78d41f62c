"""Distributed connected components for graphs that may not fit on a single machine."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, greatest, least

from tastegrid.llm.batches import rebatch_by_key
from tastegrid.operators.joins import Lookup, join_lookups
from tastegrid.sources.scratch import RollingTable

EDGE_SCHEMA = "id BIGINT, parent BIGINT"
EDGES_PER_CONTRACTION = 500_000


def connected_components(edges: DataFrame) -> Lookup:
    """Map each node to the minimum id in its component, as `component`. The minimum ids themselves are omitted.

    `edges` has the columns id and parent; direction and duplicates do not matter. Each iteration applies
    pointer jumping, and each task contracts its local edges into stars. Edges are partitioned by their
    larger endpoint, so the edges of a high-degree star centre are never concentrated in one task.
    """
    forest_table = RollingTable()
    unconverged_table = RollingTable()
    while True:
        oriented = edges.select(
            greatest("id", "parent").alias("id"), least("id", "parent").alias("parent")
        )
        forest = forest_table.save(
            oriented.repartition("id")
            .sortWithinPartitions("id")
            .mapInArrow(_contract_edges, EDGE_SCHEMA)
        )
        unconverged = unconverged_table.save(_find_unconverged_nodes(forest))
        n_unconverged = unconverged.count()
        if n_unconverged == 0:
            return Lookup(
                forest.withColumnRenamed("parent", "component"), "id", forest.count()
            )
        with_grandparents = join_lookups(
            forest, [Lookup(unconverged, "parent", n_unconverged)], "left"
        )
        edges = with_grandparents.select(
            "id", coalesce("grandparent", "parent").alias("parent")
        )


def label_local_components(
    n_nodes: int, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Label each node of a small, zero-indexed graph with the minimum node index in its component."""
    root = np.arange(n_nodes)
    while len(left):
        np.minimum.at(root, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(grandparents := root[root], root):
            root = grandparents
        is_unmerged = root[left] != root[right]
        left = root[left[is_unmerged]]
        right = root[right[is_unmerged]]
    return root


def build_star_edges(left_ids: np.ndarray, right_ids: np.ndarray) -> pa.RecordBatch:
    """Build a minimal edge set with the same connectivity, linking each non-root id to its component's minimum id."""
    ids, nodes = np.unique(np.concatenate([left_ids, right_ids]), return_inverse=True)
    parents = ids[label_local_components(len(ids), *nodes.reshape(2, -1))]
    return pa.record_batch(
        {"id": ids[parents != ids], "parent": parents[parents != ids]}
    )


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for edges in rebatch_by_key(batches, ["id"], EDGES_PER_CONTRACTION):
        yield build_star_edges(edges["id"].to_numpy(), edges["parent"].to_numpy())


def _find_unconverged_nodes(forest: DataFrame) -> DataFrame:
    """Return nodes that have multiple parents, or both a parent and a child, each with its minimum parent."""
    endpoints = forest.selectExpr("stack(2, id, parent, parent, NULL) AS (node, above)")
    nodes = endpoints.groupBy("node").agg(
        F.min("above").alias("grandparent"), count("*").alias("n_links")
    )
    return nodes.filter("grandparent IS NOT NULL AND n_links > 1").selectExpr(
        "node AS parent", "grandparent"
    )
