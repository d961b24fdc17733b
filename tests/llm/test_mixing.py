from __future__ import annotations

import math
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import physical_plan, random_text, table
from tripmart.llm.mixing import MixtureConfig, mix_sources

DOCUMENT_SCHEMA = "doc_id long, text string, source string"


@pytest.fixture(scope="module")
def corpus():
    rng = random.Random(14)
    sources = ["web"] * 900 + ["books"] * 80 + [None] * 20
    rows = [
        (n, random_text(rng, rng.randrange(20)), source)
        for n, source in enumerate(sources)
    ]
    token_counts = Counter()
    for _, text, source in rows:
        token_counts[source] += len(text.split()) + 1
    return rows, token_counts


def test_weights_match_target_entropy_and_token_budgets_fill_evenly(spark, corpus):
    rows, token_counts = corpus
    mixed = mix_sources(
        table(spark, rows, DOCUMENT_SCHEMA),
        MixtureConfig(0.8, max_epochs=50, block_docs=30),
    )
    samples = mixed.collect()
    assert not any(
        operator in physical_plan(mixed)
        for operator in ("Python", "Arrow", "SinglePartition")
    )
    weights = {row.source: row.weight for row in samples}
    exponent = samples[0].exponent
    assert -sum(w * math.log(w, 3) for w in weights.values()) == pytest.approx(
        0.8, abs=1e-6
    )
    for source, weight in weights.items():
        assert weight / weights["web"] == pytest.approx(
            (token_counts[source] / token_counts["web"]) ** exponent
        )
        source_rows, budget = [row for row in samples if row.source == source], round(
            weight * token_counts.total()
        )
        assert 0 <= sum(row.n_tokens for row in source_rows) - budget < 20
        assert (
            abs(
                sum(row.n_tokens for row in source_rows if row.position < 0.5)
                - budget / 2
            )
            <= 20
        )
        repetitions = Counter(row.doc_id for row in source_rows)
        assert (
            max(repetitions.values())
            - min(repetitions[n] for n, _, s in rows if s == source)
            <= 1
        )
    null_source_rows = sorted(
        (row for row in samples if row.source is None), key=lambda row: row.position
    )
    first_epoch, second_epoch = (
        [row.doc_id for row in null_source_rows if row.epoch == epoch]
        for epoch in (0, 1)
    )
    assert first_epoch != second_epoch and sorted(first_epoch) == sorted(second_epoch)


def test_enforces_max_epochs_and_is_independent_of_partitioning(spark, corpus):
    rows, token_counts = corpus
    docs = table(spark, rows, DOCUMENT_SCHEMA)
    config = MixtureConfig(1.0, max_epochs=2, budget_tokens=5000)
    samples = mix_sources(docs, config).collect()
    assert max(
        5000 * row.weight / token_counts[row.source] for row in samples
    ) == pytest.approx(2)
    assert max(row.epoch for row in samples) == 1
    assert Counter(mix_sources(docs.repartition(7), config).collect()) == Counter(
        samples
    )
    with pytest.raises(ValueError, match="cannot fill"):
        mix_sources(docs, MixtureConfig(budget_tokens=5 * token_counts.total()))


def test_handles_nulls_duplicates_long_texts_column_collisions_and_empty_input(spark):
    rows = [
        (None, None, None),
        (1, "", None),
        *[(2, "a b", None)] * 2,
        (3, "w " * 10**5, None),
    ]
    docs = table(spark, rows, DOCUMENT_SCHEMA).withColumns(
        {"block": F.lit("own"), "EPOCH": F.lit("old")}
    )
    samples = mix_sources(docs).select("n_tokens", "block", "epoch").collect()
    assert sorted(samples) == [(n, "own", 0) for n in (1, 1, 3, 3, 10**5 + 1)]
    assert mix_sources(docs.limit(0)).collect() == []
