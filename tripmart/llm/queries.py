"""Queries that run the corpus operators on a dataset's tables with production settings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm import language
from tripmart.llm.decontamination import find_contamination
from tripmart.llm.embeddings import cluster_by_cosine
from tripmart.llm.jaccard import cluster_by_jaccard
from tripmart.llm.licenses import fit_license_model, scan_licenses
from tripmart.llm.mixing import mix_sources
from tripmart.llm.perplexity import score_texts
from tripmart.llm.repeats import find_repeats
from tripmart.llm.toxicity import fit_toxicity, score_toxicity
from tripmart.operators.columns import union_by_name
from tripmart.sources.dataset import Dataset

TOXICITY_THRESHOLD = 0.7


def _texts(data: Dataset) -> DataFrame:
    return data.table("documents").select("doc_id", "text")


def _assign_fold(n_folds: int) -> Column:
    """Assign each document a fold from the CRC32 of its ID, so any tool can reproduce the split."""
    return F.crc32(F.col("doc_id").cast("string")) % n_folds


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's contaminated words and matched benchmark items by 10-gram overlap."""
    data = Dataset(spark, data_dir)
    return find_contamination(_texts(data), data.table("benchmark")).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("item_ids").cast("long").alias("n_items"),
        F.sha2(F.array_join("item_ids", ","), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each document after removing 50-byte substrings found in earlier documents."""
    return find_repeats(_texts(Dataset(spark, data_dir))).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster documents at a Jaccard similarity threshold of 0.8 on five-word shingles."""
    return cluster_by_jaccard(_texts(Dataset(spark, data_dir)))


def near_duplicate_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link and cluster embeddings within each label at a cosine similarity threshold of 0.93."""
    return cluster_by_cosine(Dataset(spark, data_dir).table("embeddings"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with a language model trained on 90% of the corpus."""
    return score_texts(_texts(Dataset(spark, data_dir)), held_out=_assign_fold(10) == 0)


def license_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's confirmed licenses and its highest license notice scores."""
    docs = _texts(Dataset(spark, data_dir))
    return scan_licenses(docs, fit_license_model(docs)).select(
        "doc_id",
        "license",
        F.array_join("licenses", ",").alias("licenses"),
        F.size("notices").alias("n_notices"),
        F.array_max("notices.probability").alias("probability"),
        F.array_max("notices.similarity").alias("template_similarity"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's toxicity probability, training on two thirds of the labels."""
    data = Dataset(spark, data_dir)
    held_out = _assign_fold(3).eqNullSafe(1)
    model = fit_toxicity(_texts(data), data.table("labels").filter(~held_out))
    predicted = (F.col("score") >= TOXICITY_THRESHOLD).cast("int").alias("predicted")
    scored = score_toxicity(_texts(data), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", predicted)


def text_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify the language of each web page (``page_id``) and plain-text document (``doc_id``).

    Pages are classified by text, markup, URL and host; documents by text and source.
    """
    data = Dataset(spark, data_dir)
    html = F.col("html")
    model = language.fit_text_model(data.table("documents"))
    pages = data.table("pages").select(
        "page_id",
        language.visible_text(html).alias("text"),
        language.extract_host(F.col("url")).alias("host"),
        language.declared_language(html).alias("declared"),
    )
    docs = data.table("documents").select(
        "doc_id", "text", F.col("source").alias("host")
    )
    feature_cols = map(F.col, ("text", "host", "declared"))
    id_cols = ["doc_id", "page_id"]
    return language.identify_languages(
        union_by_name([docs, pages]), model, *feature_cols, keep=id_cols
    )


def temperature_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebalance sources into a corpus-sized sample, with one row per sampled document copy."""
    docs = (
        Dataset(spark, data_dir).table("documents").select("doc_id", "source", "text")
    )
    return mix_sources(docs).drop("text")
