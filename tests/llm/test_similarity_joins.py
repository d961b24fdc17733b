"""Test the Jaccard and cosine similarity joins against a brute-force all-pairs comparison."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from tests.llm.rows import random_text, table, words
from tripmart.llm import jaccard
from tripmart.llm.embeddings import cluster_by_cosine, principal_axes
from tripmart.llm.jaccard import (
    SimilarityConfig,
    drop_near_duplicates,
    cluster_by_jaccard,
)
from tripmart.llm.links import in_tiles

EMBEDDING_SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force_clusters(ids, items, is_similar):
    """Return a multiset of (id, degree, smallest id in the component, kept), one entry per row."""
    nodes = [
        n for n, row_id in enumerate(ids) if row_id is not None and items[n] is not None
    ]
    edges = [
        (a, b)
        for a in nodes
        for b in nodes
        if a != b and is_similar(items[a], items[b])
    ]
    min_ids = list(ids)
    degrees = Counter(a for a, _ in edges)
    while active_edges := [(a, b) for a, b in edges if min_ids[b] < min_ids[a]]:
        for a, b in active_edges:
            min_ids[a] = min(min_ids[a], min_ids[b])
    return Counter(
        (i, degrees[n], min_ids[n], min_ids[n] == i) for n, i in enumerate(ids)
    )


def shingles(text):
    tokens = (text or "").encode().lower().split()
    return (
        {tuple(tokens[n : n + 5]) for n in range(max(len(tokens) - 4, 1))}
        if tokens
        else None
    )


@pytest.mark.parametrize("block_bytes", [1 << 20, 12_000])
def test_jaccard_clusters_match_brute_force(spark, block_bytes):
    rng = random.Random(6)
    texts = [words(rng, 150) for _ in range(5)]
    footer = words(rng, 60)
    for _ in range(120):
        variant = list(rng.choice(texts))
        for _ in range(rng.randrange(4)):
            variant[rng.randrange(150)] = random_text(rng, 1, "fr")
        texts.append(variant)
    texts += [words(rng, rng.randint(2, 30)) + footer for _ in range(60)]
    at_threshold = words(rng, 9)
    long_doc = words(rng, 30_000)
    texts += [
        at_threshold,
        at_threshold[:8],
        at_threshold[:7],
        long_doc,
        long_doc[900:],
        long_doc[:9000],
    ]
    texts = [
        *map(" ".join, texts),
        None,
        None,
        "",
        " ",
        "one",
        "ONE\n",
        "one two",
        "two one",
    ]
    rows = [*zip(rng.sample(range(-50, 500), len(texts)), texts), (None, texts[0])]
    rows += [rows[1], (rows[2][0], "one two")]
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    expected = brute_force_clusters(
        ids, shingle_sets, lambda a, b: 5 * len(a & b) >= 4 * len(a | b)
    )
    clusters_df = cluster_by_jaccard(table(spark, rows), block_bytes=block_bytes)
    assert Counter(clusters_df.collect()) == expected


def test_dense_clusters_get_exact_link_counts_without_pairwise_comparison(
    spark, monkeypatch
):
    rng, tiled_dfs = random.Random(21), []
    page = words(rng, 200)
    similar_page = page[:180] + words(rng, 20)
    prefixes = [page[:n] for n in (150, 160, 161, 170, 185)]
    texts = [
        [*base, *[f"copy{n}"] * (1 + n % 4)]
        for base in (page, similar_page)
        for n in range(300)
    ]
    rows = [*enumerate(map(" ".join, texts + prefixes))]
    rows += rows[:3]

    def spy_in_tiles(*args):
        tiled_dfs.append(in_tiles(*args))
        return tiled_dfs[-1]

    monkeypatch.setattr(jaccard, "in_tiles", spy_in_tiles)
    ids = [row[0] for row in rows]
    shingle_sets = [shingles(row[1]) for row in rows]
    expected = brute_force_clusters(
        ids, shingle_sets, lambda a, b: 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    assert (
        Counter(cluster_by_jaccard(table(spark, rows), block_bytes=100_000).collect())
        == expected
    )
    single_cluster_df = cluster_by_jaccard(
        table(spark, rows[:300]), block_bytes=100_000
    )
    assert {(row.n_links, row.class_id) for row in single_cluster_df.collect()} == {
        (299, 0)
    }
    assert tiled_dfs[-1].isEmpty()


def test_posterior_prunes_dissimilar_pairs_early_and_keeps_similar_pairs():
    thresholds = [
        SimilarityConfig().matches_needed(num_compared)
        for num_compared in (32, 64, 224)
    ]
    assert thresholds[0] > 0.3 * 32 and thresholds[2] > 0.6 * 224
    for n, min_matches in zip((32, 64, 224), thresholds):
        false_negative_rate = sum(
            math.comb(n, k) * 0.8**k * 0.2 ** (n - k) for k in range(min_matches)
        )
        assert false_negative_rate < 5e-5


def test_deduplication_keeps_one_document_per_cluster_and_preserves_columns(spark):
    schema = "doc_id long, text string, kept string, id int, row int"
    texts = [
        (5, "a b"),
        (3, "A b"),
        (3, "A b"),
        (4, None),
        (6, None),
        (None, "c"),
        (7, "d"),
    ]
    docs_df = table(spark, [(*row, "k", 1, 2) for row in texts], schema)
    expected = [(3, "A b"), (4, None), (6, None), (None, "c"), (7, "d")]
    assert Counter(drop_near_duplicates(docs_df).collect()) == {
        (*row, "k", 1, 2): 1 for row in expected
    }
    assert drop_near_duplicates(docs_df.limit(0)).collect() == []


@pytest.mark.parametrize("block_rows", [2048, 25])
def test_cosine_clusters_match_brute_force(spark, block_rows):
    rng = np.random.default_rng(7)
    centroids = rng.normal(size=(30, 16)) * np.linspace(2, 0.5, 16)
    noisy_vectors = (
        centroids[rng.integers(30, size=300)] + rng.normal(size=(300, 16)) * 0.35
    )
    rows = [(n, vector.tolist(), n % 2) for n, vector in enumerate(noisy_vectors)]
    first = rows[0][1]
    valid_vectors = [first] * 20 + [[1.0, 2.0], [2.0, 4.1], [3.0], [1e300], [-1.0]]
    rows += [(400 + n, vector, 0) for n, vector in enumerate(valid_vectors)] + [
        rows[1],
        (None, first, 0),
    ]
    items = [
        (np.array(vector) / np.abs(vector).max(), label) for _, vector, label in rows
    ]
    invalid_vectors = [None, [], [0.0] * 16] + [
        [value, *first[1:]] for value in (None, math.nan, -math.inf)
    ]
    rows += [(500 + n, vector, 0) for n, vector in enumerate(invalid_vectors * 2)]
    rows += [(600, first, None), (601, first, None)]

    def is_similar(a, b):
        comparable = a[1] == b[1] and len(a[0]) == len(b[0])
        return comparable and a[0] @ b[0] >= 0.93 * math.hypot(*a[0]) * math.hypot(
            *b[0]
        )

    expected = brute_force_clusters(
        [row[0] for row in rows], items + [None] * 14, is_similar
    )
    clusters_df = cluster_by_cosine(
        table(spark, rows, EMBEDDING_SCHEMA), block_rows=block_rows
    )
    assert Counter(clusters_df.collect()) == expected
    assert 50 < sum(is_kept for *_, is_kept in expected) < 250


def test_principal_axes_are_ordered_by_energy(spark):
    vectors = np.random.default_rng(8).normal(size=(300, 3)) * [1, 9, 3]
    nodes_df = table(
        spark,
        [(v.tolist(), 3) for v in vectors],
        "vector array<double>, dimensions int",
    )
    assert np.abs(principal_axes(nodes_df)).argmax(axis=0).tolist() == [1, 2, 0]


def test_cosine_clustering_handles_column_name_collisions_and_empty_input(spark):
    schema = f"{EMBEDDING_SCHEMA}, kept string, vector int, id int"
    embeddings_df = table(
        spark, [(2, [1.0], 0, "k", 1, 1), (1, [2.0], 0, "k", 1, 1)], schema
    )
    assert sorted(cluster_by_cosine(embeddings_df).collect()) == [
        (1, 1, 1, True),
        (2, 1, 1, False),
    ]
    assert cluster_by_cosine(embeddings_df.limit(0)).collect() == []
