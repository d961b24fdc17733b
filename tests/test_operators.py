"""Test distributed operators against brute-force results on random, skewed and degenerate input."""

from __future__ import annotations

import hashlib
import math
import random
from collections import defaultdict
from datetime import datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from tests import brute_force
from tests.comparison import collect_rows
from tripmart.analytics.communities import detect_communities
from tripmart.operators import graph, timeline
from tripmart.operators.clustering import planar_kmeans
from tripmart.operators.numbering import (
    add_sequential_key,
    add_sequential_key_by_rescan,
)
from tripmart.operators.polygons import PolygonIndex
from tripmart.operators.quantiles import exact_percentiles
from tripmart.operators.sampling import stratified_sample_by_hash
from tripmart.sources.inline import inline_table

EPOCH = datetime(2019, 12, 25)
EDGE_SCHEMA = "src int, dst int, weight int"


@pytest.fixture
def chance():
    return random.Random(7)


def random_edges(
    rng: random.Random, num_nodes: int, max_edges: int
) -> list[tuple[int, int, int]]:
    pairs = {
        (rng.randrange(num_nodes), rng.randrange(num_nodes)) for _ in range(max_edges)
    }
    return [(*pair, rng.randint(1, 5)) for pair in sorted(pairs)]


def test_numbering_is_gapless_and_splits_skewed_key(spark, configure):
    # AQE would otherwise coalesce these small range partitions back into one task.
    configure("spark.sql.adaptive.coalescePartitions.enabled", "false")
    skewed_key = (
        F.when(F.col("id") % 4 > 0, 500).otherwise(F.col("id") % 1000).alias("second")
    )
    df = spark.range(4000).select(
        skewed_key, F.md5(F.col("id").cast("string")).alias("key")
    )
    numbered = add_sequential_key(df, ["second", "key"], "number", start=2**31)
    expected = [
        (n, *row) for n, row in enumerate(sorted(collect_rows(df)), start=2**31)
    ]
    assert sorted(collect_rows(numbered)) == expected
    rows_per_task = [spark.read.parquet(path).count() for path in numbered.inputFiles()]
    assert max(rows_per_task) < 1500
    rescanned = add_sequential_key_by_rescan(
        df, ["second", "key"], "number", start=2**31
    )
    assert sorted(collect_rows(rescanned)) == expected and not rescanned.inputFiles()
    partition_ids = [
        partition_id
        for *_, partition_id in collect_rows(
            rescanned.select("*", F.spark_partition_id())
        )
    ]
    assert max(map(partition_ids.count, set(partition_ids))) < 2000


def test_percentiles_are_exact(spark, chance):
    groups = {
        size: [chance.randint(0, 30) for _ in range(size)]
        for size in (1, 2, 10, 100, 1001)
    }
    rows = [
        (group, value) for group, values in groups.items() for value in [*values, None]
    ]
    percentiles = {"a": 25, "b": 50, "c": 90, "d": 99}
    actual = exact_percentiles(
        inline_table(spark, rows, "g int, v int"), ["g"], "v", percentiles, "n"
    )
    assert sorted(collect_rows(actual)) == [
        (n, n, *(sorted(values)[-(-n * p // 100) - 1] for p in percentiles.values()))
        for n, values in groups.items()
    ]


def test_stratified_sample_selects_smallest_keys_per_stratum(spark):
    strata = {
        size: sorted(
            hashlib.md5(f"{size}/{n}".encode()).hexdigest() for n in range(size)
        )
        for size in (1, 10, 11, 5000)
    }
    rows = [(size, key) for size, keys in strata.items() for key in keys]
    sample = stratified_sample_by_hash(
        inline_table(spark, rows, "s int, key string"), ["s"], "key", one_in=10
    )
    assert sorted(collect_rows(sample)) == [
        (size, key, size / math.ceil(size / 10))
        for size, keys in strata.items()
        for key in keys[: math.ceil(size / 10)]
    ]


def test_daily_peak_overlap_matches_hourly_counts(spark, chance):
    starts = [6 * chance.randrange(240) for _ in range(70)]
    spans = [(start, start + 6 * chance.choice([1, 1, 2, 4, 13])) for start in starts]
    spans += [(2400, 2424), (2500, 2900)]
    expected = []
    for day_start in range(0, 3000, 24):
        hourly_counts = [
            sum(a <= day_start + hour < b for a, b in spans) for hour in range(24)
        ]
        if daily_count := sum(a < day_start + 24 and b > day_start for a, b in spans):
            peak_at = EPOCH + timedelta(
                hours=day_start + hourly_counts.index(max(hourly_counts))
            )
            expected.append((peak_at.date(), max(hourly_counts), peak_at, daily_count))
    timestamps = [[EPOCH + timedelta(hours=hour) for hour in span] for span in spans]
    intervals = inline_table(spark, timestamps, "a timestamp, b timestamp")
    assert (
        sorted(collect_rows(timeline.daily_peak_overlap(intervals, "a", "b")))
        == expected
    )


def test_minimum_gap_length_is_inclusive(spark):
    def make_ts(minute: int, second: int = 0) -> datetime:
        return EPOCH + timedelta(minutes=minute, seconds=second)

    timestamps = [
        make_ts(0),
        make_ts(0, 59),
        make_ts(60, 30),
        make_ts(121),
        make_ts(130),
        make_ts(20_000),
    ]
    gaps = timeline.find_minute_gaps(
        inline_table(spark, zip(timestamps), "t timestamp"), "t", 60
    )
    assert sorted(collect_rows(gaps)) == [
        (make_ts(61), make_ts(121), 60),
        (make_ts(131), make_ts(20_000), 19_869),
    ]


@pytest.mark.parametrize(
    "max_broadcast_bytes", [0, 10**8], ids=["shuffled", "broadcast"]
)
def test_locates_points_in_self_intersecting_and_overlapping_polygons(
    spark, chance, max_broadcast_bytes
):
    def sample_point_near(x: float, y: float, max_offset: float) -> tuple[float, float]:
        return x + chance.uniform(-max_offset, max_offset), y + chance.uniform(
            -max_offset, max_offset
        )

    centres = [sample_point_near(0, 0, 5) for _ in range(12)]
    rings = [
        [sample_point_near(*centre, 3) for _ in range(chance.randint(3, 30))]
        for centre in centres
    ]
    rings += [rings[0], [(-1e6, -7.0), (1e6, -7.0), (0.0, -1e9)]]
    labelled_rings = [(i % 12, ring) for i, ring in enumerate(rings)]
    points = [sample_point_near(0, 0, 9) for _ in range(2000)]
    polygons = inline_table(
        spark,
        [(polygon_id, *polygon) for polygon_id, polygon in enumerate(labelled_rings)],
        "polygon_id int, label int, ring array<struct<lon: double, lat: double>>",
    )
    index = PolygonIndex(polygons, max_broadcast_bytes)
    located = index.locate(
        inline_table(spark, points, "x double, y double"), "x", "y", "label"
    )
    assert {(x, y): label for x, y, label in collect_rows(located)} == {
        point: min(
            (
                label
                for label, ring in labelled_rings
                if brute_force.is_point_in_polygon(*point, ring)
            ),
            default=None,
        )
        for point in points
    }


def test_pagerank_with_dangling_nodes_self_loops_and_cycle(spark, chance):
    edges = [
        *random_edges(chance, 30, 90),
        (40, 41, 1),
        (41, 40, 1),
        (0, 40, 1),
        (1, 50, 9),
    ]
    ranks = graph.pagerank(inline_table(spark, edges, EDGE_SCHEMA), tolerance=1e-5)
    expected = brute_force.pagerank(edges)
    scores = dict(collect_rows(ranks))
    assert scores.keys() == expected.keys()
    assert sum(abs(scores[node] - expected[node]) for node in expected) < 1e-5


def test_shortest_paths_with_ties_and_long_chain(spark, chance):
    edges = random_edges(chance, 25, 60) + [
        (node, node + 1, 0) for node in range(24, 60)
    ]
    paths = graph.shortest_paths(
        inline_table(spark, edges, "src int, dst int, cost int")
    )
    assert sorted(collect_rows(paths)) == sorted(brute_force.shortest_paths(edges))


def test_connected_components_with_long_randomly_ordered_chain(spark, chance):
    chain = chance.sample(range(1000, 1500), 500)
    edges = [edge[:2] for edge in random_edges(chance, 200, 120)] + list(
        pairwise(chain)
    )
    actual = graph.connected_components(
        inline_table(spark, edges, "src long, dst long")
    )
    expected = [
        pair for pair in brute_force.components(edges).items() if pair[0] != pair[1]
    ]
    assert sorted(collect_rows(actual)) == sorted(expected)


def test_community_detection_recovers_planted_cliques(spark):
    cliques = [
        (a + 1, b + 1, 10) for a in range(20) for b in range(a) if a // 5 == b // 5
    ]
    bridges = [(1, 6, 1), (6, 11, 1), (11, 16, 1), (3, 3, 99), (1, 264, 99)]
    edges = inline_table(spark, cliques + bridges, EDGE_SCHEMA)
    members = defaultdict(list)
    for node, _, community in sorted(collect_rows(detect_communities(edges))):
        members[community].append(node)
    assert members == {
        min_node: list(range(min_node, min_node + 5)) for min_node in (1, 6, 11, 16)
    }


def test_community_detection_is_deterministic_and_locally_optimal(spark, chance):
    edges = [(a + 1, b + 1, weight) for a, b, weight in random_edges(chance, 40, 130)]
    edge_dfs = (inline_table(spark, edges[::step], EDGE_SCHEMA) for step in (1, -1))
    forward_result, reversed_result = (
        sorted(collect_rows(detect_communities(df))) for df in edge_dfs
    )
    assert forward_result == reversed_result
    labels = {node: community for node, _, community in forward_result}
    assert brute_force.modularity_and_best_gain(edges, labels)[1] <= 1e-5


@pytest.mark.parametrize(
    ("distinct", "reach"), [(1, 1.0), (3, 1.0), (200, 1.0), (60, 1e-4)]
)
def test_kmeans_with_few_points_or_all_in_one_cell(spark, chance, distinct, reach):
    unique_points = [
        tuple(0.1 + chance.random() * reach for _ in "xy") for _ in range(distinct)
    ]
    points = unique_points * 3 + unique_points[:1] * 100
    points_df = inline_table(spark, points, "x double, y double")
    clusters = planar_kmeans(points_df, k=5, cell_size=0.07, x_scale=0.5)
    assert clusters.count() == min(5, distinct)
    brute_force.assert_good_clustering(points, collect_rows(clusters), x_scale=0.5)
