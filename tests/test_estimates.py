"""Test approximate and iterative queries against brute-force results or their error bounds."""

from __future__ import annotations

from bisect import bisect_left, bisect_right

import numpy as np
import pytest

from tests import brute_force
from tests.comparison import collect_rows
from tripmart.analytics import queries
from tripmart.analytics.maps import LONGITUDE_SCALE
from tripmart.analytics.summaries import MEASURES, PERMILLES
from tripmart.crosscheck import crosscheck_sql

UNIFIED_TRIPS_SQL = f"({crosscheck_sql('silver_trips_unified')})"


def aggregate_zone_pairs(duck, agg_expr: str) -> list[tuple]:
    return duck.sql(f"""
        SELECT pu_location_id, do_location_id, {agg_expr} FROM ({crosscheck_sql("gold_fact_trips")})
        WHERE pu_location_id BETWEEN 1 AND 263 AND do_location_id BETWEEN 1 AND 263 GROUP BY 1, 2
    """).fetchall()


def test_zone_ranks_match_brute_force_pagerank(spark, awkward_data, duck):
    edges = aggregate_zone_pairs(duck, "count(*)")
    assert sorted(collect_rows(queries.zone_flow_rank(spark, awkward_data))) == [
        (
            zone,
            sum(trips for origin, _, trips in edges if origin == zone),
            sum(trips for _, destination, trips in edges if destination == zone),
            pytest.approx(score, abs=1e-9),
        )
        for zone, score in brute_force.pagerank(edges).items()
    ]


def test_fastest_paths_use_median_durations_as_edge_weights(spark, awkward_data, duck):
    median_expr = (
        "list_sort(list(round(trip_duration_min * 100)::BIGINT))[(count(*) + 1) // 2]"
    )
    edges = [
        edge for edge in aggregate_zone_pairs(duck, median_expr) if edge[0] != edge[1]
    ]
    direct_minutes = {edge[:2]: edge[2] / 100 for edge in edges}
    assert sorted(collect_rows(queries.zone_fastest_paths(spark, awkward_data))) == [
        (
            origin,
            destination,
            cost / 100,
            hops,
            direct_minutes.get((origin, destination)),
        )
        for origin, destination, cost, hops in sorted(brute_force.shortest_paths(edges))
    ]


def test_zone_communities_are_a_local_optimum(spark, awkward_data, duck):
    edges = [
        edge for edge in aggregate_zone_pairs(duck, "count(*)") if edge[0] != edge[1]
    ]
    rows = collect_rows(queries.zone_communities(spark, awkward_data))
    labels = {zone: community for zone, _, community in rows}
    for zone, weighted_degree, community in rows:
        assert weighted_degree == sum(edge[2] for edge in edges if zone in edge[:2])
        assert community == min(other for other in labels if labels[other] == community)
    modularity, best_gain = brute_force.modularity_and_best_gain(edges, labels)
    assert modularity > 0.1 and best_gain <= 1e-5


def test_pickup_clusters_converge_with_low_inertia(spark, awkward_data, duck):
    points = duck.sql(f"""
        SELECT pickup_longitude AS x, pickup_latitude AS y FROM {UNIFIED_TRIPS_SQL}
        WHERE x BETWEEN -75 AND -73 AND y BETWEEN 40 AND 42
    """).fetchall()
    clusters = sorted(collect_rows(queries.pickup_point_clusters(spark, awkward_data)))
    assert len(clusters) == 20
    brute_force.assert_good_clustering(points, clusters, LONGITUDE_SCALE)
    single_cluster_inertia = (
        len(points) * (np.array(points) * [LONGITUDE_SCALE, 1]).var(axis=0).sum()
    )
    assert sum(cluster[-1] for cluster in clusters) <= 0.15 * single_cluster_inertia


def test_cardinalities_are_within_five_percent(spark, awkward_data, duck):
    exact_counts = duck.sql(f"""
        SELECT ifnull(y::VARCHAR, 'all'), count(*), count(DISTINCT trip_id),
            count(DISTINCT date_trunc('minute', pickup_datetime))
        FROM (SELECT *, year(pickup_datetime) AS y FROM {UNIFIED_TRIPS_SQL}) GROUP BY ROLLUP (y) ORDER BY 1
    """).fetchall()
    assert sorted(
        collect_rows(queries.approx_key_cardinality(spark, awkward_data))
    ) == [
        (
            label,
            records,
            pytest.approx(trips, rel=0.05),
            pytest.approx(minutes, rel=0.05),
        )
        for label, records, trips, minutes in exact_counts
    ]


def test_quantile_rank_error_is_within_one_permille(spark, awkward_data, duck):
    measures = ", ".join(MEASURES)
    series = duck.sql(f"""
        SELECT y, measure, list_sort(list(x))
        FROM (SELECT year(pickup_datetime) AS y, {measures} FROM {UNIFIED_TRIPS_SQL})
        UNPIVOT (x FOR measure IN ({measures})) WHERE isfinite(x) GROUP BY ALL
    """).fetchall()
    sorted_values_by_key = {
        (*key, permille): values for *key, values in series for permille in PERMILLES
    }
    rows = collect_rows(queries.approx_measure_quantiles(spark, awkward_data))
    assert sorted(row[:3] for row in rows) == sorted(sorted_values_by_key)
    for year, measure, permille, count, estimate in rows:
        values = sorted_values_by_key[year, measure, permille]
        min_rank = bisect_left(values, estimate) + 1
        max_rank = bisect_right(values, estimate)
        tolerance = count / 1000 + 1
        assert count == len(values) and min_rank <= max_rank
        assert min_rank - tolerance <= count * permille / 1000 <= max_rank + tolerance
