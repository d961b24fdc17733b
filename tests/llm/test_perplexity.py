from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.llm.rows import collect_by_id, random_text, table
from tripmart.llm.perplexity import PitmanYor, score_texts
from tripmart.llm.seating import PitmanYorProcess, build_log_stirling_ratio

SHORT_CHAIN = PitmanYor(burn_in=0, samples=2)


def stirling_numbers(customers):
    """Return generalized Stirling numbers for discount 3/4, scaled to integers by a power of 4."""
    row = [1]
    for seated in range(customers):
        existing_table_terms = [
            (4 * seated - 3 * tables) * value for tables, value in enumerate(row)
        ]
        row = [a + 4 * b for a, b in zip([*existing_table_terms, 0], [0, *row])]
    return row


@pytest.mark.parametrize(
    ("customers", "error"), [(40, 1e-9), (300, 1e-9), (1100, 0.01)]
)
def test_stirling_ratios_match_exact_arithmetic(customers, error):
    exact = stirling_numbers(customers)
    tables = np.arange(1, customers)
    actual = build_log_stirling_ratio(0.75)(np.full_like(tables, customers), tables)
    assert actual == pytest.approx(
        [math.log(exact[t + 1] / exact[t]) for t in tables], abs=error
    )


def test_sampled_table_counts_match_sequential_gibbs_sampler():
    rng, table_sizes, histogram = random.Random(9), [6], Counter()
    for _ in range(100_000):
        table_sizes[rng.choices(range(len(table_sizes)), table_sizes)[0]] -= 1
        table_sizes = [size for size in table_sizes if size]
        weights = [size - 0.7 for size in table_sizes] + [
            (2 + 0.7 * (10 + len(table_sizes))) * 0.05
        ]
        table_sizes.append(0)
        table_sizes[rng.choices(range(len(weights)), weights)[0]] += 1
        histogram[sum(map(bool, table_sizes))] += 1
    sampler_inputs = [np.full(100_000, value) for value in (6, 10, 0.05)]
    table_counts = PitmanYorProcess(0.7, 2.0).reseat(
        *sampler_inputs, np.random.default_rng(9)
    )
    assert np.bincount(table_counts, minlength=7) == pytest.approx(
        [histogram[t] for t in range(7)], abs=1500
    )


def test_high_frequency_token_has_expected_table_count():
    table_counts = PitmanYorProcess(0.5, 1000.0).reseat(
        np.array([0, 1, 10**7]), np.zeros(3), np.ones(3), np.random.default_rng(1)
    )
    assert table_counts == pytest.approx(
        [0, 1, 2000 * (math.sqrt(1 + 10**4) - 1)], rel=0.01
    )


def test_counts_and_base_scores_match_brute_force_across_partitions(spark):
    rng = random.Random(10)
    texts = [
        random_text(rng, rng.randrange(80), rng.choice(["en", "de"]))
        for _ in range(200)
    ]
    texts += [None, "", " \t", "A a\vÄ ä\0", "of the " * 20_000]
    rows = [*enumerate(texts), (3, texts[3]), (None, "a unseen")]
    docs = table(spark, rows).withColumn("score", F.lit("clash"))
    scored = score_texts(
        docs, F.col("doc_id") % 10 == 0, SHORT_CHAIN, 5000, 6000
    ).collect()

    tokens = {
        doc_id: [*(text or "").encode().lower().split(), None] for doc_id, text in rows
    }
    counts = Counter(token for n, _ in rows if n and n % 10 for token in tokens[n])
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    assert len(scored) == len(rows)
    for row in scored:
        frequencies = [counts[token] for token in tokens[row.doc_id]]
        assert (row.n_tokens, row.n_known) == (
            len(frequencies),
            sum(map(bool, frequencies)),
        )
        assert row.train_tokens == counts.total() and row.held_out == (
            (row.doc_id or 0) % 10 == 0
        )
        assert row.base_score == pytest.approx(
            sum(math.log10((c + 0.1) / smoothed_total) for c in frequencies)
        )
    assert sum(row.score - row.base_score for row in scored if row.held_out) > 0


def test_probabilities_sum_to_one_and_depend_on_context(spark):
    """Probabilities of all texts of up to two words determine the model; x is out of vocabulary."""
    rng = random.Random(11)
    train_texts = [
        " ".join(rng.choices(["a b", "b c", "c", "a b"], k=4)) for _ in range(60)
    ]
    eval_texts = ["", *"abcx", *(f"{u} {w}" for u in "abcx" for w in "abcx")]
    docs = table(spark, enumerate(eval_texts + train_texts))
    scored = collect_by_id(
        score_texts(docs, F.col("doc_id") < len(eval_texts), SHORT_CHAIN, 300, 150)
    )
    probs = {text: 10 ** scored[n].score for n, text in enumerate(eval_texts)}
    # This matrix is similar to the word transition matrix, so its geometric series sums over all texts.
    transitions = np.array(
        [[probs[f"{u} {w}"] / probs[u] for w in "abcx"] for u in "abcx"]
    )
    nonempty_probs = np.array([probs[u] for u in "abcx"]) @ np.linalg.inv(
        np.eye(4) - transitions
    )
    assert probs[""] + nonempty_probs.sum() == pytest.approx(1, abs=1e-4)
    assert probs["a b"] > 10 * probs["b a"]


def test_handles_empty_training_set_and_empty_input(spark):
    docs = table(spark, [(1, "a b"), (2, None)])
    config = PitmanYor(burn_in=0, samples=1)
    for row in score_texts(docs, F.lit(True), config).collect():
        assert (row.n_known, row.base_score, row.score) == pytest.approx((0, 0, 0))
    assert score_texts(docs.limit(0), F.lit(False), config).collect() == []
