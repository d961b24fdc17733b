"""Graph algorithms as iterative joins over edges with integer ``src`` and ``dst`` columns.

State is checkpointed to shared storage between iterations. This truncates the lineage and lets a
lost executor's partitions be reloaded instead of recomputed from the first iteration.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.functions.values import int_div
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import checkpoint_dataframe, materialize

_STEPS_PER_CHECKPOINT = 8
# ID of the virtual node that PageRank teleports are routed through.
_HUB = -(2**63)


def add_reverse_edges(edges: DataFrame) -> DataFrame:
    """Return each edge together with its reverse."""
    return edges.unionByName(
        edges.withColumns({"src": F.col("dst"), "dst": F.col("src")})
    )


def _build_transitions(edges: DataFrame, damping: float) -> DataFrame:
    """Build the transition probabilities (``chance``), routing teleports through a hub node.

    The hub reduces n x n teleport edges to 2n and preserves the relative scores of the real
    nodes. It has a self-loop with probability 0.5, which keeps the random walk aperiodic.
    """
    endpoints = F.array(
        F.struct(F.col("src").alias("node"), F.col("weight")),
        F.struct(F.col("dst").alias("node"), (F.col("weight") * 0).alias("weight")),
    )
    nodes = checkpoint_dataframe(
        edges.select(F.inline(endpoints))
        .groupBy("node")
        .agg(F.sum("weight").alias("outflow"))
    )
    hub, outflow = F.lit(_HUB), F.col("outflow")
    edge_transitions = edges.join(nodes, F.col("src") == F.col("node")).select(
        "src", "dst", damping * F.col("weight") / outflow
    )
    to_hub = nodes.select("node", hub, F.when(outflow > 0, 1 - damping).otherwise(1.0))
    from_hub = nodes.select(hub, "node", F.lit(0.5 / max(nodes.count(), 1)))
    schema = "src long, dst long, chance double"
    hub_self_loop = inline_table(edges.sparkSession, [(_HUB, _HUB, 0.5)], schema)
    return hub_self_loop.union(edge_transitions).union(to_hub).union(from_hub)


def _run_power_iterations(ranks: DataFrame, transitions: DataFrame) -> DataFrame:
    """Run a batch of power iterations; return each node's rank (``share``) and its ``change``."""
    rank = F.col("share")
    baseline = ranks.select("src", F.lit(0.0).alias("share"), (-rank).alias("change"))
    for _ in range(_STEPS_PER_CHECKPOINT):
        contributions = ranks.join(transitions, "src").groupBy(
            F.col("dst").alias("src")
        )
        ranks = contributions.agg(F.sum(rank * F.col("chance")).alias("share"))
    by_node = ranks.withColumn("change", rank).unionByName(baseline).groupBy("src")
    return checkpoint_dataframe(
        by_node.agg(F.sum(rank).alias("share"), F.sum("change").alias("change"))
    )


def pagerank(
    edges: DataFrame, damping: float = 0.85, tolerance: float = 1e-9
) -> DataFrame:
    """Compute the weighted PageRank ``score`` per ``node`` over edges with a positive ``weight``.

    Dangling nodes always teleport. The scores sum to 1, and iteration continues until their L1
    distance from the fixed point is provably below ``tolerance``.
    """
    transitions = broadcast_if_small(
        checkpoint_dataframe(_build_transitions(edges, damping))
    )
    ranks = inline_table(edges.sparkSession, [(_HUB, 1.0)], "src long, share double")
    # From any start, each batch shrinks the distance to the fixed point by at least this factor.
    contraction = max(damping, 0.5) ** _STEPS_PER_CHECKPOINT
    rank = F.col("share")
    is_real = F.col("src") != _HUB
    prev_delta = None
    while True:
        ranks = _run_power_iterations(ranks, transitions)
        delta, real_mass = ranks.agg(
            F.sum(F.abs("change")), F.sum(F.when(is_real, rank))
        ).first()
        if (
            not real_mass
            or 2 * delta * contraction / (1 - contraction) <= tolerance * real_mass
        ):
            node = F.col("src").cast(edges.schema["src"].dataType).alias("node")
            return ranks.filter(is_real).select(
                node, (rank / (real_mass or 1)).alias("score")
            )
        if prev_delta is None:
            prev_delta = delta
        else:
            # The deltas decay geometrically, so extrapolate by the sum of the remaining series.
            # The cap keeps a bad extrapolation from undoing the progress of two batches.
            ratio = min(delta / prev_delta, (1 - contraction) / 2)
            prev_delta = None
            ranks = ranks.withColumn(
                "share", rank + F.col("change") * (ratio / (1 - ratio))
            )


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return ``src``, ``dst``, ``cost`` and ``hops`` for every reachable pair of distinct nodes.

    Edges have a non-negative integer ``cost``; ties on cost are broken by fewest hops. Each
    iteration extends the shortest paths of exactly 1, 2, 4, ... hops by all known shortest paths
    (path doubling), so the number of iterations is logarithmic in the longest path's hop count.
    """
    # Pack cost and hops into one integer to add and compare both at once in a hash aggregate.
    hop_radix = 2 * edges.select("src").distinct().count() + 1
    length = F.col("length")

    def keep_shortest(candidates: DataFrame) -> DataFrame:
        pairs = candidates.filter(F.col("src") != F.col("dst")).groupBy("src", "dst")
        return checkpoint_dataframe(pairs.agg(F.min(length).alias("length")))

    paths = keep_shortest(
        edges.withColumn("length", F.col("cost").cast("long") * hop_radix + 1)
    )
    hops = 1
    while not (frontier := paths.filter(length % hop_radix == hops)).isEmpty():
        prefixes = frontier.select(
            "src", F.col("dst").alias("via"), length.alias("head")
        )
        suffixes = broadcast_if_small(paths.withColumnRenamed("src", "via"))
        # The join fans a few prefixes out into many paths, so repartition across all cores first.
        prefixes = prefixes.repartition(
            edges.sparkSession.sparkContext.defaultParallelism, "src"
        )
        extended = prefixes.join(suffixes, "via").select(
            "src", "dst", F.col("head") + length
        )
        paths = keep_shortest(paths.union(extended))
        hops *= 2
    return paths.select(
        "src",
        "dst",
        int_div(length, hop_radix).alias("cost"),
        (length % hop_radix).cast("int").alias("hops"),
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (minimum node ID).

    Alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014), which collapse even a long chain in logarithmically many passes.
    """
    src = F.col("src")
    dst = F.col("dst")
    min_node = F.col("least")

    def with_min_neighbour(links: DataFrame) -> DataFrame:
        # Materialize the minima first, or all edges of a huge component's hub land in one task.
        minima = materialize(
            links.groupBy(src).agg(F.least(src, F.min(dst)).alias("least"))
        )
        return links.join(broadcast_if_small(minima), "src")

    def is_star_forest(links: DataFrame) -> bool:
        by_node = add_reverse_edges(links).groupBy(src)
        violation_flags = by_node.agg(
            (F.bool_or(dst < src) & (F.count("*") > 1)).alias("tangled")
        )
        return violation_flags.filter("tangled").count() == 0

    oriented = edges.select(
        F.greatest(src, dst).alias("src"), F.least(src, dst).alias("dst")
    )
    links = materialize(oriented.filter(src != dst).distinct())
    while not is_star_forest(links):
        large_star = with_min_neighbour(add_reverse_edges(links)).filter(dst > src)
        small_star = with_min_neighbour(
            large_star.select(dst.alias("src"), min_node.alias("dst"))
        )
        new_src = F.when(dst == min_node, src).otherwise(dst).alias("src")
        links = materialize(
            small_star.select(new_src, min_node.alias("dst")).distinct()
        )
    return links.select(src.alias("node"), dst.alias("component"))
