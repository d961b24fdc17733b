"""Community detection on the zone graph by hill climbing to a local optimum of modularity.

The edges stay distributed. Each iteration joins them with the current labels to find the best move
for each node, or the best merge for each community. As with k-means centroids, only the model (one
label for each of the few hundred zones) is kept on the driver between iterations.
"""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tripmart import codes
from tripmart.operators.graph import add_reverse_edges
from tripmart.sources.inline import inline_table
from tripmart.sources.scratch import checkpoint_dataframe


class _ModularityOptimizer:
    """Greedily update community labels to increase modularity.

    A *unit* is a set of nodes that move together: a single node or a whole community. In method,
    attribute and column names, ``ends`` means total weighted degree.
    """

    def __init__(self, links: DataFrame, degrees: dict[int, int], min_gain: float):
        self.links = links
        self.degrees = degrees
        self.min_gain = min_gain
        self.all_ends = sum(degrees.values())
        self.labels = {node: node for node in degrees}

    def move_nodes(self) -> bool:
        return self._move({node: node for node in self.labels})

    def merge_communities(self) -> bool:
        return self._move(dict(self.labels))

    def _ends_by(self, node_to_group: dict[int, int]) -> Counter:
        group_degrees = Counter()
        for node, degree in self.degrees.items():
            group_degrees[node_to_group[node]] += degree
        return group_degrees

    def _best_moves(
        self,
        node_to_unit: dict[int, int],
        unit_degrees: Counter,
        community_degrees: Counter,
    ) -> list[Row]:
        """Return each unit's edge weight to the rest of its community and its best target.

        Target communities are ranked by ``pull``: actual edge weight minus expected edge weight.
        """
        src_nodes_df = inline_table(
            self.links.sparkSession,
            [
                (
                    n,
                    node_to_unit[n],
                    unit_degrees[node_to_unit[n]],
                    c,
                    community_degrees[c],
                )
                for n, c in self.labels.items()
            ],
            "src long, unit long, unit_ends long, home long, home_ends long",
        )
        dst_nodes_df = src_nodes_df.toDF(
            "dst", "other_unit", "other_ends", "target", "target_ends"
        )
        weight = F.col("weight")
        is_same_community = F.col("target") == F.col("home")
        excess_weight = weight - F.col("unit_ends") * (
            F.col("target_ends") / self.all_ends
        )
        best_move = F.max(
            F.when(
                ~is_same_community,
                F.struct(excess_weight.alias("pull"), "target", weight),
            )
        )
        return (
            self.links.join(F.broadcast(src_nodes_df), "src")
            .join(F.broadcast(dst_nodes_df), "dst")
            .filter(F.col("unit") != F.col("other_unit"))
            .groupBy("unit", "unit_ends", "home", "target", "target_ends")
            .agg(F.sum(weight).alias("weight"))
            .groupBy("unit", "home")
            .agg(
                F.sum(F.when(is_same_community, weight).otherwise(0)).alias("held"),
                best_move.alias("best"),
            )
            .collect()
        )

    def _move(self, node_to_unit: dict[int, int]) -> bool:
        """Apply non-conflicting moves that increase modularity and return whether any were made.

        Moves only conflict when a community both loses and gains members, so that is not allowed
        within an iteration. A unit with no positive-scoring target may move to a new community.
        """
        unit_degrees = self._ends_by(node_to_unit)
        community_degrees = self._ends_by(self.labels)
        candidates = self._best_moves(node_to_unit, unit_degrees, community_degrees)
        candidates.sort(key=lambda row: (-(row.best.pull if row.best else 0), row.unit))
        source_communities = set()
        target_communities = set()
        moves = {}
        for unit, source, source_weight, best_move in candidates:
            has_target = best_move is not None and best_move.pull > 0
            target, target_weight = (
                (best_move.target, best_move.weight)
                if has_target
                else (max(community_degrees) + 1, 0)
            )
            degree = unit_degrees[unit]
            expected_delta = (
                degree
                * (community_degrees[target] - community_degrees[source] + degree)
                / self.all_ends
            )
            gain = 2 * (target_weight - source_weight - expected_delta) / self.all_ends
            if (
                gain > self.min_gain
                and source not in target_communities
                and target not in source_communities
            ):
                moves[unit] = target
                source_communities.add(source)
                target_communities.add(target)
                community_degrees.update({source: -degree, target: degree})
        self.labels = {
            node: moves.get(node_to_unit[node], label)
            for node, label in self.labels.items()
        }
        return bool(moves)


def detect_communities(edges_df: DataFrame, min_gain: float = 1e-5) -> DataFrame:
    """Return each ``node`` with its ``degree`` and ``community`` (the smallest member's ID).

    ``edges_df`` has integer ``src``, ``dst`` and ``weight`` columns. Edge direction, self-loops and
    IDs outside the valid zone range are ignored. In the result, neither moving one zone nor merging
    two communities increases modularity by more than ``min_gain``. Weights are summed exactly, so
    the result is deterministic.
    """
    src = F.col("src")
    dst = F.col("dst")
    zone_id_range = (codes.FIRST_PLACE, codes.LAST_PLACE)
    valid_edges_df = edges_df.filter(
        (src != dst) & src.between(*zone_id_range) & dst.between(*zone_id_range)
    )
    undirected_df = checkpoint_dataframe(
        add_reverse_edges(valid_edges_df.select(src, dst, "weight"))
    )
    degrees = dict(undirected_df.groupBy(src).agg(F.sum("weight")).collect())

    optimizer = _ModularityOptimizer(undirected_df, degrees, min_gain)
    while degrees and (optimizer.move_nodes() or optimizer.merge_communities()):
        continue
    min_node_by_label = {
        label: node for node, label in sorted(optimizer.labels.items(), reverse=True)
    }
    rows = [
        (node, degrees[node], min_node_by_label[label])
        for node, label in optimizer.labels.items()
    ]
    return inline_table(
        edges_df.sparkSession, rows, "node long, degree long, community long"
    )
