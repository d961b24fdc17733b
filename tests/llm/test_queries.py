"""Integration tests for the built-in corpus queries on a full dataset."""

from __future__ import annotations

from hashlib import sha256

import duckdb
import pytest
from pyspark.sql import functions as F

from tests.comparison import assert_matches_sql
from tests.llm.test_repeats import brute_force_repeats
from tripmart.crosscheck import crosscheck_sql
from tripmart.llm import queries
from tripmart.sources.dataset import Dataset


@pytest.fixture
def data(spark, data_root) -> Dataset:
    return Dataset(spark, str(data_root / "sf0.01"))


@pytest.mark.parametrize(
    "name", ["benchmark_contamination", "near_duplicate_embeddings"]
)
def test_query_matches_reference_sql(spark, data_root, name):
    connection = duckdb.connect()
    dataset_dir = str(data_root / "sf0.001")
    for table in ("documents", "benchmark", "embeddings"):
        connection.sql(f"CREATE VIEW {table} AS FROM '{dataset_dir}/{table}.parquet'")
    assert_matches_sql(
        getattr(queries, name)(spark, dataset_dir), connection, crosscheck_sql(name)
    )


def test_repeated_passages_match_brute_force(spark, data):
    rows = data.table("documents").select("doc_id", "text").collect()
    expected = [
        (
            doc_id,
            n_removed + len(kept_bytes),
            n_removed,
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, n_removed, spans, kept_bytes in brute_force_repeats(rows, 50)
    ]
    assert sorted(queries.repeated_passages(spark, data.folder).collect()) == sorted(
        expected
    )


def test_toxicity_f1_exceeds_threshold_on_held_out_documents(spark, data):
    scored = queries.toxicity_scores(spark, data.folder).filter("held_out")
    outcomes = (
        scored.join(data.table("labels"), "doc_id")
        .select("toxic", "predicted")
        .collect()
    )
    true_pos, false_neg, false_pos = map(outcomes.count, [(1, 1), (1, 0), (0, 1)])
    assert 2 * true_pos / (2 * true_pos + false_neg + false_pos) > 0.8


def test_predicted_languages_match_labels_and_urls(spark, data):
    predictions = queries.text_languages(spark, data.folder)
    pages = data.table("pages").withColumn("lang", F.split("url", "/")[3])
    for join_key, labels in (("doc_id", data.table("documents")), ("page_id", pages)):
        correct = predictions.join(labels, join_key).filter(
            "accepted AND language = lang"
        )
        assert correct.count() >= 0.99 * labels.count()


def test_detects_license_if_and_only_if_document_has_notice(spark, data):
    scanned = queries.license_families(spark, data.folder).join(
        data.table("documents"), "doc_id"
    )
    has_notice = F.col("text").rlike("[Ll]icense|rights reserved")
    assert scanned.filter(has_notice != (F.col("license") != "unknown")).collect() == []


def test_balanced_corpus_is_not_resampled(spark, data):
    sampled_ids = queries.temperature_mix(spark, data.folder).select("doc_id")
    assert sorted(sampled_ids.collect()) == sorted(
        data.table("documents").select("doc_id").collect()
    )
