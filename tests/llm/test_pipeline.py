from __future__ import annotations

import random

import pytest

import corpus_pipeline
from tests.llm.rows import collect_by_id, random_text, table

# The last three column names deliberately collide with columns used by the operators.
DOCUMENT_SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, "
    "row int, spans int, language int"
)


@pytest.fixture
def planted(spark, tmp_path) -> tuple[str, dict[int, str | None]]:
    """Write a test dataset and return its path and the expected output text by document ID."""
    rng = random.Random(22)
    clean_texts = [random_text(rng, 200) for _ in range(30)]
    leaked_text = random_text(rng, 20)
    prefix = f"{random_text(rng, 80)} ("
    suffix = f") {random_text(rng, 80)}"
    cases = [
        *((text, text) for text in clean_texts),
        (clean_texts[0], None),
        (f"{clean_texts[1]} the end", None),
        (prefix + clean_texts[2][100:500] + suffix, prefix + suffix),
        (f"{suffix[::-1]}{leaked_text}.", f"{suffix[::-1]}."),
        *(
            (text, None)
            for text in (None, "", "1234 5678", leaked_text.upper().replace(" ", ", "))
        ),
    ]
    rows = [
        (n, text, "en", "web" if n < 12 else None, len(text or ""), 1, 2, 3)
        for n, (text, _) in enumerate(cases)
    ]
    table(spark, rows + rows[3:4], DOCUMENT_SCHEMA).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    benchmark = table(spark, [(1, leaked_text)], "item_id long, text string")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path), {
        n: expected for n, (_, expected) in enumerate(cases) if expected
    }


def test_removes_bad_content_and_preserves_clean_documents(spark, planted):
    dataset_dir, expected = planted
    mixed = corpus_pipeline.run(spark, dataset_dir)
    assert {n: row.text for n, row in collect_by_id(mixed).items()} == expected
    has_expected_values = (
        "n_chars = length(text) AND row = 1 AND spans = 2 AND language = 3"
    )
    assert mixed.filter(has_expected_values).count() == len(expected)


def test_keeps_all_documents_when_no_language_labels_exist(spark, tmp_path):
    docs = table(spark, [(1, "some words", *[None] * 6)], DOCUMENT_SCHEMA)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    assert corpus_pipeline.keep_known_languages(spark, docs, str(tmp_path)).count() == 1


def test_every_stage_handles_empty_input_and_preserves_columns(spark, planted):
    docs = table(spark, [], DOCUMENT_SCHEMA)
    for _, stage in corpus_pipeline.STAGES:
        result = stage(spark, docs, planted[0])
        assert (
            result.dtypes[: len(docs.columns)] == docs.dtypes and result.collect() == []
        )
