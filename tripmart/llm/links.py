"""Shared similarity join helpers for splitting large groups into tiles and clustering linked rows.

Both joins first deduplicate identical rows into one *node*, with their minimum id as ``first_id``
and their count as ``copies``. Links are aggregated within tasks and never materialised as rows.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.frozen import eager_shuffle_cleanup
from tripmart.operators.graph import connected_components
from tripmart.sources.scratch import materialize

# A node's side in a tile: its block is either self-joined, or the first or second of a pair.
OWN_BLOCK, FIRST_BLOCK, SECOND_BLOCK = range(3)
LINK_SCHEMA = "src long, dst long, links long"


def assign_block(n_blocks: Column) -> Column:
    """Hash-partition nodes into ``n_blocks`` blocks."""
    return F.pmod(F.xxhash64("node"), n_blocks)


def in_tiles(
    nodes: DataFrame, block: Column, n_blocks: Column, *group_cols: str
) -> DataFrame:
    """Replicate each node across its group's first ``n_blocks``, adding ``tile`` and ``side``.

    A tile contains the node's ``block`` and at most one other, so no pair is compared twice.
    """
    other = F.col("other")
    side = (
        F.when(block == other, OWN_BLOCK)
        .when(block < other, FIRST_BLOCK)
        .otherwise(SECOND_BLOCK)
    )
    tile = F.xxhash64(*group_cols, F.least(block, other), F.greatest(block, other))
    replicated = nodes.withColumn(
        "other", F.explode(F.sequence(F.lit(0), n_blocks - 1))
    )
    return replicated.withColumns({"tile": tile, "side": side}).drop("other")


class LinkAccumulator:
    """Per-task link counter and union-find. Memory use does not grow with the number of links."""

    def __init__(self, nodes: pa.Table):
        self._nodes = nodes
        self._copies = nodes["copies"].to_numpy()
        self._links = np.zeros_like(self._copies)
        self._root = np.arange(nodes.num_rows)

    def add(self, left: np.ndarray, right: np.ndarray) -> None:
        np.add.at(self._links, left, self._copies[right])
        np.add.at(self._links, right, self._copies[left])
        while len(unmerged := np.flatnonzero(self._root[left] != self._root[right])):
            left = self._root[left[unmerged]]
            right = self._root[right[unmerged]]
            np.minimum.at(self._root, np.maximum(left, right), np.minimum(left, right))
            while (self._root != (grandparents := self._root[self._root])).any():
                self._root = grandparents

    def findings(self) -> pa.RecordBatch:
        """Return an edge from each linked node to its component root, with its link count."""
        node_ids = self._nodes["node"].to_numpy()
        edges = pa.record_batch(
            {"src": node_ids, "dst": node_ids[self._root], "links": self._links}
        )
        return edges.take(np.flatnonzero(self._links))


def assign_clusters(
    df: DataFrame, nodes: DataFrame, join_keys: list[str], edges: DataFrame
) -> DataFrame:
    """Left-join rows to nodes on ``join_keys`` and add ``n_links``, ``class_id`` and ``kept``.

    ``class_id`` is the cluster's minimum ``id``, and ``kept`` is true for rows with that id.
    """
    with eager_shuffle_cleanup(df.sparkSession):
        edges = materialize(edges)
    links = edges.groupBy(F.col("src").alias("node")).agg(F.sum("links").alias("links"))
    linked = nodes.join(links, "node", "left").join(
        connected_components(edges), "node", "left"
    )
    n_links = (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")
    component = F.coalesce("component", "node").alias("component")
    # Materialise both sides of the following joins so Spark can split a skewed cluster or node.
    linked = materialize(
        linked.select(*join_keys, "first_id", n_links, component).filter("n_links > 0")
    )
    cluster_ids = materialize(
        linked.groupBy("component").agg(F.min("first_id").alias("class_id"))
    )
    assignments = linked.join(cluster_ids, "component").select(
        *join_keys, "n_links", "class_id"
    )
    class_id = F.coalesce("class_id", "id")
    joined = df.join(assignments, join_keys, "left").fillna(0, "n_links")
    return joined.withColumns(
        {"class_id": class_id, "kept": class_id.eqNullSafe(F.col("id"))}
    )
