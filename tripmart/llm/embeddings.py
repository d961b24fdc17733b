"""Exact near-duplicate search over embeddings, using tiled comparison along principal axes.

Vectors are rotated so that their leading dimensions carry the most energy. Within a tile, dot
products are accumulated a few dimensions at a time. By Cauchy-Schwarz, the remaining dimensions add
at most the product of the two suffix norms, so a pair is pruned as soon as it cannot reach the
threshold. No link is missed, but the cost is quadratic in the number of distinct vectors per label.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.batches import apply_per_group
from tripmart.llm.links import (
    LINK_SCHEMA,
    FIRST_BLOCK,
    SECOND_BLOCK,
    LinkAccumulator,
    assign_clusters,
    assign_block,
    in_tiles,
)
from tripmart.operators.columns import conform_columns
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

_STEPS = 4
# Caps the size of the square matrix that is collected and sent to the tasks.
_MAX_AXES = 2048
_PAIRS_PER_BATCH = 1 << 18
_VALUES_PER_BATCH = 1 << 20
# Well above the rounding error of the rotation, so that pruning never drops a true link.
_TOLERANCE = 1e-9


def _to_scaled_matrix(vectors: pa.ListArray) -> np.ndarray:
    """Stack equal-length vectors as rows, scaled by exact powers of 2 so squares can't overflow."""
    rows = vectors.flatten().to_numpy().astype(np.float64).reshape(len(vectors), -1)
    return np.ldexp(rows, -np.frexp(np.abs(rows).max(axis=1, keepdims=True))[1])


def _dot_products(
    vectors: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    dots = np.empty(len(left))
    chunk_size = _VALUES_PER_BATCH // (vectors.shape[1] + 1) + 1
    for start in range(0, len(left), chunk_size):
        chunk = slice(start, start + chunk_size)
        dots[chunk] = np.einsum("ij,ij->i", vectors[left[chunk]], vectors[right[chunk]])
    return dots


def _second_moments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    total = np.zeros(1)
    for batch in batches:
        rows = _to_scaled_matrix(batch["vector"])
        rows /= np.linalg.norm(rows, axis=1, keepdims=True)
        total = total + (rows.T @ rows).ravel()
    yield pa.record_batch({"entry": np.arange(len(total)), "moment": total})


def principal_axes(nodes: DataFrame) -> np.ndarray:
    """Return the principal axes of the normalized vectors, as columns by descending energy.

    Only vectors of the most common dimensionality are used. The others are compared without
    rotation, which is slower but finds the same links.
    """
    dimensions = nodes.agg(F.mode("dimensions", True)).first()[0]
    if dimensions is None or dimensions > _MAX_AXES:
        return np.zeros((0, 0))
    vectors = nodes.filter(F.col("dimensions") == dimensions).select("vector")
    partial_sums = vectors.mapInArrow(_second_moments, "entry long, moment double")
    moments = (
        partial_sums.groupBy("entry").agg(F.sum("moment").alias("moment")).toArrow()
    )
    moments = (
        moments.sort_by("entry")["moment"].to_numpy().reshape(dimensions, dimensions)
    )
    return np.linalg.eigh(moments).eigenvectors[:, ::-1].copy()


@dataclass(frozen=True)
class _CosineMatcher:
    axes: np.ndarray
    threshold: float

    def __call__(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("side")
        vectors = _to_scaled_matrix(tile["vector"].combine_chunks())
        norms = np.linalg.norm(vectors, axis=1)
        rotated = vectors / norms[:, None]
        if rotated.shape[1] == len(self.axes):
            rotated = rotated @ self.axes
        accumulator = LinkAccumulator(tile)
        for left, right in self._hopeful_pairs(rotated, tile["side"].to_numpy()):
            linked = (
                _dot_products(vectors, left, right) / (norms[left] * norms[right])
                >= self.threshold
            )
            accumulator.add(left[linked], right[linked])
        return pa.table(accumulator.findings())

    def _hopeful_pairs(self, rotated: np.ndarray, side: np.ndarray) -> Iterator[tuple]:
        """Yield the candidate pairs whose cosine upper bound meets the threshold at every step."""
        leading, *trailing = map(
            np.ascontiguousarray, np.array_split(rotated, _STEPS, axis=1)
        )
        energy = [
            *(np.square(chunk).sum(axis=1) for chunk in trailing),
            np.zeros(len(side)),
        ]
        suffix_norms = np.sqrt(np.cumsum(energy[::-1], axis=0))[::-1]
        # Append the suffix norm as an extra dimension so a matrix product gives the first bound.
        augmented = np.column_stack([leading, suffix_norms[0]])
        cutoff = self.threshold - _TOLERANCE
        n_left = (side != SECOND_BLOCK).sum()
        first_right = (side == FIRST_BLOCK).sum()
        batch_rows = _PAIRS_PER_BATCH // len(side) + 1
        for start in range(0, n_left, batch_rows):
            right_start = max(start, first_right)
            bounds = (
                augmented[start : min(start + batch_rows, n_left)]
                @ augmented[right_start:].T
            )
            left, right = np.divmod(
                np.flatnonzero(bounds >= cutoff), max(bounds.shape[1], 1)
            )
            left, right = left + start, right + right_start
            left, right = left[left < right], right[left < right]
            partial_dots = _dot_products(leading, left, right)
            for chunk, suffix_norm in zip(trailing, suffix_norms[1:]):
                partial_dots += _dot_products(chunk, left, right)
                keep_mask = (
                    partial_dots + suffix_norm[left] * suffix_norm[right] >= cutoff
                )
                left = left[keep_mask]
                right = right[keep_mask]
                partial_dots = partial_dots[keep_mask]
            yield left, right


def cluster_by_cosine(
    embeddings: DataFrame, threshold: float = 0.93, block_rows: int = 2048
) -> DataFrame:
    """Cluster embeddings, returning ``vec_id``, ``n_links``, ``component_id`` and ``kept`` per row.

    Two rows are linked if they share a ``label`` and the cosine similarity of their ``embedding``,
    in double precision, is at least ``threshold``. ``component_id`` is the smallest id in the
    connected component, and ``kept`` is true if that is the row's own id.

    A row has no links if its id or label is null, or if its vector is null, empty, zero or contains
    a null or non-finite value. Vectors of different lengths are not compared. Identical vectors
    always link, even in duplicate rows. A task holds two blocks of about ``block_rows`` vectors.
    """
    vector = F.col("embedding")
    key = ["label", "vector"]
    is_finite = F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    is_valid = (
        F.col("vec_id").isNotNull() & is_finite & F.exists(vector, lambda x: x != 0)
    )
    rows = embeddings.select(
        F.col("vec_id").cast("long").alias("id"),
        "label",
        F.when(is_valid, vector).alias("vector"),
    )
    nodes = rows.groupBy(key).agg(
        F.min("id").alias("first_id"), F.count("*").alias("copies")
    )
    nodes = nodes.filter("label IS NOT NULL AND vector IS NOT NULL")
    nodes = materialize(
        nodes.withColumns(
            {"node": F.monotonically_increasing_id(), "dimensions": F.size("vector")}
        )
    )

    group_cols = ["label", "dimensions"]
    block_counts = materialize(
        nodes.groupBy(group_cols).agg(F.ceil(F.count("*") / block_rows).alias("blocks"))
    )
    members = nodes.join(broadcast_if_small(block_counts), group_cols)
    blocks = F.col("blocks")
    tiles = in_tiles(members, assign_block(blocks), blocks, *group_cols).drop(
        *group_cols, "blocks"
    )
    matcher = _CosineMatcher(principal_axes(nodes), threshold)
    links = apply_per_group(tiles.groupBy("tile"), matcher, LINK_SCHEMA)
    clusters = assign_clusters(rows, nodes, key, links)
    column_map = {
        "id": "vec_id",
        "n_links": "n_links",
        "class_id": "component_id",
        "kept": "kept",
    }
    return conform_columns(clusters, column_map)
