"""Five-stage pipeline that turns raw documents into a training data mixture.

Each stage takes the previous stage's output and preserves its schema. The final stage adds each
document's position and repetitions in the mixture. Extra columns are passed through regardless
of name, and empty input produces empty output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tripmart.llm.decontamination import find_contamination
from tripmart.llm.jaccard import drop_near_duplicates
from tripmart.llm.language import UNDETERMINED, fit_text_model, identify_languages
from tripmart.llm.mixing import mix_sources
from tripmart.llm.repeats import find_repeats
from tripmart.operators.columns import filter_without_pushdown
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.dataset import Dataset
from tripmart.sources.scratch import materialize, new_folder, scratch_scope


def _pack_extra_columns(docs: DataFrame) -> DataFrame:
    """Select ID and text, nesting the rest in a struct so operators cannot overwrite them."""
    return docs.select(
        "doc_id", "text", F.struct("*").withField("text", F.lit("")).alias("row")
    )


def _apply_kept_text(annotated: DataFrame) -> DataFrame:
    """Replace ``text`` with ``kept_text`` and drop documents left blank by span removal."""
    is_unchanged = F.size("spans") == 0
    kept_text = F.col("kept_text")
    row = F.col("row").withField(
        "text", F.when(is_unchanged, F.col("text")).otherwise(kept_text)
    )
    if "n_chars" in annotated.schema["row"].dataType.names:
        n_chars = F.when(is_unchanged, F.col("row.n_chars")).otherwise(
            F.length(kept_text)
        )
        row = row.withField("n_chars", n_chars)
    return (
        annotated.filter(is_unchanged | kept_text.rlike(r"\S"))
        .select(row.alias("row"))
        .select("row.*")
    )


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents whose language cannot be identified, using ``source`` as the host signal.

    Texts that are null, empty or have no letters are dropped; nulls in other columns are allowed.
    The model is trained on the dataset's documents with a ``lang`` label. If there are none, the
    input is returned unchanged.
    """
    model = fit_text_model(Dataset(spark, sf_dir).table("documents"))
    if model.languages == (UNDETERMINED,):
        return docs
    # Predictions depend only on text and source, so carry a hashed join key, not the full row.
    text, source = F.col("text"), F.col("source")
    join_key = F.struct(F.xxhash64(text).alias("text_hash"), source).alias("key")
    signals = docs.select(join_key, text, source)
    predictions = identify_languages(
        signals, model, text, source, F.lit(None), keep=["key"]
    )
    rejected_keys = materialize(
        filter_without_pushdown(predictions, ~F.col("accepted"))
        .select("key")
        .distinct()
    )
    keyed_docs = docs.select(join_key, F.struct("*").alias("row"))
    return keyed_docs.join(
        broadcast_if_small(rejected_keys), "key", "left_anti"
    ).select("row.*")


def keep_one_per_class(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate rows and keep the first document in each cluster of exact or near duplicates.

    Documents with no words or a null ID are not clustered.
    """
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove duplicate passages of 50 bytes or more from all but the first containing document.

    Documents that share an ID are not deduplicated against each other. Rows with a null text or
    ID are left unchanged.
    """
    return _apply_kept_text(find_repeats(_pack_extra_columns(docs)))


def cut_benchmark_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans that match a word 10-gram from a benchmark item. Null texts are preserved."""
    benchmark = Dataset(spark, sf_dir).table("benchmark")
    return _apply_kept_text(find_contamination(_pack_extra_columns(docs), benchmark))


def mix_by_temperature(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample large sources and upsample small ones, preserving the total token count.

    Null is treated as a separate source. See ``mix_sources`` for the columns added or replaced.
    """
    return mix_sources(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_per_class),
    ("repeated_passages", cut_repeated_passages),
    ("decontamination", cut_benchmark_passages),
    ("source_mixing", mix_by_temperature),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the dataset's documents, materializing each stage's output as Parquet."""
    docs = Dataset(spark, sf_dir).table("documents")
    for name, stage in STAGES:
        output_dir = new_folder(spark, name)
        with scratch_scope():
            docs = materialize(stage(spark, docs, sf_dir), output_dir)
    return docs
