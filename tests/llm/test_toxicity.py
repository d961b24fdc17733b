"""Tests for toxicity scoring. The insults are synthetic test data and target nobody."""

from __future__ import annotations

import random

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.llm.rows import physical_plan, random_text, table, words
from tripmart.llm.levenshtein import LexiconTrie
from tripmart.llm.toxicity import fit_toxicity, score_toxicity

LABEL_SCHEMA = "doc_id long, toxic int"
INSULTS = ["grumblewort", "snotwick", "dürkopf", "fizzbag"]


def edit_distance(a, b):
    cost = {(i, j): i + j for i in range(len(a) + 1) for j in range(len(b) + 1)}
    for i, j in cost:
        if i and j:
            substitution_cost = cost[i - 1, j - 1] + (a[i - 1] != b[j - 1])
            cost[i, j] = min(cost[i - 1, j] + 1, cost[i, j - 1] + 1, substitution_cost)
        if i > 1 and j > 1 and a[i - 2 : i] == b[j - 2 : j][::-1]:
            cost[i, j] = min(cost[i, j], cost[i - 2, j - 2] + 1)
    return cost[len(a), len(b)]


@settings(deadline=None, max_examples=200, database=None)
@given(
    st.lists(st.text("abé", min_size=1, max_size=6), max_size=10),
    st.lists(st.text("abéz", max_size=8), max_size=10),
    st.integers(0, 2),
)
def test_levenshtein_automata_find_nearest_term(terms, queries, max_edits):
    for word, *actual in zip(queries, *LexiconTrie(terms).nearest(queries, max_edits)):
        candidates = [(edit_distance(word, term), n) for n, term in enumerate(terms)]
        assert tuple(actual[::-1]) == min(
            (c for c in candidates if c[0] <= max_edits), default=(0, -1)
        )


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(18)
    rows = []
    labels = [(0, 0), (1, None), (None, 1), (999, 1)]
    for doc_id in range(600):
        tokens = words(rng, rng.randint(5, 80))
        is_toxic = doc_id % 6 == 0
        for word in (
            rng.sample(INSULTS, rng.randint(1, 2))
            if is_toxic
            else ["fizzbug"] * (doc_id % 2)
        ):
            tokens.insert(rng.randrange(len(tokens)), word)
        rows.append((doc_id, " ".join(tokens)))
        labels.append((doc_id, int(is_toxic)))
    rows += [(doc_id, "the harmless snotwick") for doc_id in range(600, 640)] + [
        (640, None)
    ]
    labels += [(doc_id, 1) for doc_id in range(600, 640)] + [(640, 0)]
    return fit_toxicity(table(spark, rows), table(spark, labels, LABEL_SCHEMA))


def collect_scores(spark, model, *texts):
    return [
        row.score
        for row in score_toxicity(table(spark, enumerate(texts)), model).collect()
    ]


def test_detects_learned_terms_at_any_position_and_with_misspellings(spark, model):
    long_text = random_text(random.Random(19), 50_000)
    toxic_texts = ["a Snotwick!", "DÜRKOPF…", "sn0tw1ck", "you grumbelwort snotwik"]
    assert (
        min(collect_scores(spark, model, *toxic_texts, f"{long_text} fizzbag idiot"))
        >= 0.7
    )
    assert (
        max(
            collect_scores(
                spark, model, long_text, "a fizzbug", "the harmless", "", None
            )
        )
        < 0.3
    )


def test_quoted_or_reported_insults_are_not_flagged(spark, model):
    abuse = ["you idiot", 'a 5" nail, idiot', '"fine" idiot "fine"', "> fine\nidiot"]
    mentions = [
        'the sign read "go home, idiot".',
        "“idiot”",
        "> you idiot",
        "the word idiot",
    ]
    assert (
        min(collect_scores(spark, model, *abuse))
        >= 0.7
        > max(collect_scores(spark, model, *mentions))
    )


def test_single_term_is_flagged_only_when_unambiguous(spark):
    rng = random.Random(20)
    ambiguous_terms = [f"{letter * 3}mudpie" for letter in "bcdfgjkq"]
    rows = []
    for doc_id in range(3000):
        injected_terms = rng.sample(ambiguous_terms, 1) * (doc_id % 20 == 1)
        if doc_id % 5 == 0:
            injected_terms = (
                rng.sample(ambiguous_terms, 3)
                if doc_id % 25
                else INSULTS[: rng.randint(1, 3)]
            )
        tokens = words(rng, 30) + injected_terms
        rows.append((doc_id, " ".join(rng.sample(tokens, len(tokens)))))
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id, _ in rows]
    model = fit_toxicity(table(spark, rows), table(spark, labels, LABEL_SCHEMA))
    assert (
        min(
            collect_scores(
                spark, model, "you idiot", f"a {INSULTS[0]}", " ".join(ambiguous_terms)
            )
        )
        >= 0.7
    )
    assert (
        max(
            collect_scores(
                spark, model, f"a {ambiguous_terms[0]}", 'they wrote "idiot"'
            )
        )
        < 0.3
    )


def test_uses_seed_terms_without_labels_and_preserves_other_columns(spark):
    docs_df = table(spark, [(None, "you moron")] * 2 + [(1, "good day")])
    seed_model = fit_toxicity(docs_df.limit(0), table(spark, [], LABEL_SCHEMA))
    scored_df = score_toxicity(
        docs_df.withColumns({"score": F.lit("x"), "row": F.lit(5)}), seed_model
    )
    assert [(r.row, r.score >= 0.7) for r in scored_df.collect()] == [
        (5, True),
        (5, True),
        (5, False),
    ]
    assert "Exchange" not in physical_plan(scored_df)
    assert score_toxicity(docs_df.limit(0), seed_model).collect() == []
