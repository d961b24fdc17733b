"""Resolve links among large groups of near-duplicates without pairwise comparison.

Take any set of ``c`` shingles as a *centre*. If two texts are missing ``m`` and ``m'`` of them and
have ``e`` and ``e'`` extra shingles, their similarity is at least (c - m - m') / (c + e + e'). So
all texts for which (c - 2m) / (c + 2e) meets the threshold are pairwise linked and form a *clique*.

A bucket's centre is the set of shingles found in a majority of its sampled texts. This choice only
affects performance, since texts outside every clique fall back to pairwise comparison.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import splitmix64, segment_ids, lookup_indices
from tripmart.llm.batches import MEBIBYTE, annotate_batches, apply_per_group
from tripmart.llm.examples import uniform_hash
from tripmart.llm.text import TextBatch
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

# Returns the concatenated hashes of each text's distinct shingles, and the count per text.
Shingler = Callable[[TextBatch], tuple[np.ndarray, np.ndarray]]
# Approximate number of texts sampled per bucket to compute its centre.
_CENTRE_SAMPLE_SIZE = 32


def _stored(df: DataFrame) -> DataFrame:
    return broadcast_if_small(materialize(df))


def _compute_centre(shingles: Shingler, voters: pa.Table) -> pa.Table:
    hashes, counts = np.unique_counts(shingles(TextBatch.of(voters["text"]))[0])
    centre = np.sort(hashes[2 * counts > voters.num_rows]).tobytes()
    return pa.table({"bucket": voters["bucket"][:1], "centre": [centre]})


def _is_near_centre(
    shingles: Shingler, threshold: float, trials: pa.RecordBatch
) -> list:
    """Check whether each row's ``text`` is close enough to its ``centre`` to join the clique."""
    hashes, sizes = shingles(TextBatch.of(trials["text"]))
    centres = TextBatch.of(trials["centre"])
    rows = segment_ids(sizes)
    centre_sizes = np.diff(centres.offsets) // hashes.itemsize
    centre_keys = centres.data.view(np.uint64) + splitmix64(segment_ids(centre_sizes))
    common = np.bincount(
        rows[lookup_indices(hashes + splitmix64(rows), centre_keys) >= 0],
        minlength=len(sizes),
    )
    missing = centre_sizes - common
    extra = sizes - common
    return [(centre_sizes - 2 * missing) / (centre_sizes + 2 * extra) >= threshold]


def find_cliques(
    hot_buckets: DataFrame, texts: DataFrame, shingles: Shingler, threshold: float
) -> DataFrame:
    """Return ``node``, ``copies`` and ``clique`` for each node that is close to a centre.

    ``hot_buckets`` lists each ``node`` of each oversized ``bucket`` with the bucket's ``size``.
    ``texts`` has one row per such node, with its ``copies`` and ``text``. Buckets with identical
    centres share a clique, and a node close to several centres is assigned to only one.
    """
    sampled_nodes = hot_buckets.filter(
        uniform_hash("node") * F.col("size") < _CENTRE_SAMPLE_SIZE
    ).select("node", "bucket")
    samples = texts.join(_stored(sampled_nodes), "node").groupBy("bucket")
    centres = apply_per_group(
        samples, partial(_compute_centre, shingles), "bucket long, centre binary"
    )
    centres = materialize(centres.withColumn("clique", F.xxhash64("centre")))

    node_cliques = hot_buckets.join(
        broadcast_if_small(centres.drop("centre")), "bucket"
    )
    candidates = texts.join(
        _stored(node_cliques.select("node", "clique").distinct()), "node"
    )
    candidates = candidates.join(_stored(centres.drop("bucket").distinct()), "clique")
    is_close = partial(_is_near_centre, shingles, threshold)
    checked = annotate_batches(
        candidates, is_close, "close boolean", MEBIBYTE // 2, dropped=["text", "centre"]
    )
    members = checked.filter("close").groupBy("node", "copies")
    return materialize(members.agg(F.min("clique").alias("clique")))


def clique_links(cliques: DataFrame) -> DataFrame:
    """Return each member's intra-clique link count and an edge to the clique's smallest node."""
    totals = cliques.groupBy("clique").agg(
        F.min("node").alias("dst"), F.sum("copies").alias("all")
    )
    links = (F.col("all") - F.col("copies")).alias("links")
    return cliques.join(_stored(totals), "clique").select(
        F.col("node").alias("src"), "dst", links
    )
