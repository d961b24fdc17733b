from __future__ import annotations

import random
import re
from collections import Counter

import pytest

from tests.llm.rows import collect_by_id, physical_plan, random_text, table
from tripmart.llm.repeats import find_repeats


def brute_force_repeats(rows, min_length):
    rows = [(doc_id, (text or "").encode()) for doc_id, text in rows]
    first_doc_ids = {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - min_length + 1):
            first_doc_ids.setdefault(data[start : start + min_length], doc_id)
    for doc_id, data in rows:
        removal_mask = bytearray(len(data))
        for start in range(len(data) - min_length + 1):
            if (
                doc_id is not None
                and first_doc_ids[data[start : start + min_length]] < doc_id
            ):
                removal_mask[start : start + min_length] = b"x" * min_length
        spans = tuple(run.span() for run in re.finditer(b"x+", removal_mask))
        yield doc_id, removal_mask.count(b"x"), spans, bytes(
            b for b, removed in zip(data, removal_mask) if not removed
        )


def assert_matches_brute_force(spark, rows, min_length, **sizes):
    actual = find_repeats(table(spark, rows), min_length, **sizes).collect()
    actual = [
        (r.doc_id, r.n_removed, tuple(r.spans), bytes(r.kept_bytes)) for r in actual
    ]
    assert Counter(actual) == Counter(brute_force_repeats(rows, min_length))


SIZE_OPTIONS = [{}, {"shard_bytes": 3000}, {"shard_bytes": 3000, "crowd": 3}]


@pytest.mark.parametrize("sizes", SIZE_OPTIONS)
def test_matches_brute_force_on_near_duplicates_and_shared_passages(spark, sizes):
    rng = random.Random(3)
    texts, footer = [random_text(rng, 120, "de") for _ in range(6)], random_text(
        rng, 14
    )
    for _ in range(60):
        source = rng.choice(texts)
        other = rng.choice(texts)
        split_at = rng.randrange(len(source))
        texts.append(
            source[:split_at] + rng.choice(["", "x", footer]) + other[split_at + 1 :]
        )
    texts += [
        None,
        "",
        "a" * 49,
        "a" * 50,
        "a" * 51,
        "a" * 700,
        "ab" * 300,
        footer * 3,
        texts[0],
    ]
    texts += ["ab" * 30_000, "b" + "ab" * 9000]
    rng.shuffle(texts)
    rows = [(n - 20, text) for n, text in enumerate(texts)]
    rows += [*rows[:5], (None, footer), (None, None), (7, footer), (2**62, footer)]
    assert_matches_brute_force(spark, rows, 50, **sizes)


@pytest.mark.parametrize("sizes", SIZE_OPTIONS)
def test_matches_brute_force_on_random_small_alphabet_texts(spark, sizes):
    rng = random.Random(4)
    rows = [(rng.randrange(70), "".join(rng.choices("ab", k=n))) for n in range(130)]
    assert_matches_brute_force(spark, rows, 15, **sizes)


def test_keeps_repeats_within_document_and_fully_removes_long_duplicate(spark):
    long_text = random_text(random.Random(5), 40_000) * 2
    results = collect_by_id(
        find_repeats(table(spark, [(1, long_text), (2, f"<{long_text}>")]))
    )
    assert (results[1].kept_text, results[2].kept_text) == (long_text, "<>")


def test_kept_text_excludes_partial_utf8_characters(spark):
    results = collect_by_id(
        find_repeats(table(spark, [(1, "é12345678é"), (2, "<ĩ12345678è>")]), 8)
    )
    assert (bytes(results[2].kept_bytes), results[2].kept_text) == (b"<\xc4\xa8>", "<>")


def test_shuffles_documents_once_and_preserves_extra_columns(spark):
    schema = "shard string, doc_id int, text string, spans int, route long"
    docs = table(
        spark, [("s", 1, "0123456789", 1, 5), (None, 2, "0123456789!", 1, 6)], schema
    )
    annotated = find_repeats(docs, 10)
    rows = [(row.shard, row.route, row.kept_text) for row in annotated.collect()]
    assert rows == [("s", 5, "0123456789"), (None, 6, "!")]
    assert physical_plan(annotated).count("ReusedExchange") == 2
    assert find_repeats(docs.limit(0)).collect() == []
