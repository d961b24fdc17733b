from __future__ import annotations

import random
import re

import pytest

from tests.llm.rows import collect_by_id, physical_plan, random_text, table
from tripmart.llm.decontamination import find_contamination

BENCHMARK_SCHEMA = "item_id long, text string"


def split(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(text, items, window):
    words = split(text)
    hit_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = split(item)
        width = min(window, len(item))
        ngrams = {tuple(item[i : i + width]) for i in range(len(item) - width + 1)} - {
            ()
        }
        for start in range(len(words)):
            if tuple(words[start : start + width]) in ngrams:
                hit_positions.update(range(start, start + width))
                matched_ids.add(item_id)
    return len(words), len(hit_positions), sorted(map(str, matched_ids - {None}))


@pytest.mark.parametrize("sizes", [{}, {"shard_bytes": 300, "block_bytes": 80}])
def test_hits_match_brute_force_across_shard_and_block_sizes(spark, sizes):
    rng = random.Random(1)

    def make_text(max_words):
        words = rng.choices(["a", "B", "b", "é", "É", "7"], k=rng.randint(3, max_words))
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(n, make_text(8)) for n in range(5, 17)]
    items += [
        (5, make_text(8)),
        items[0],
        (None, "7 7 7"),
        (20, None),
        (21, "..."),
        (22, "lone"),
    ]
    texts = [make_text(60) for _ in range(40)] + [
        None,
        "",
        " . ",
        "LONE",
        "lone",
        "alone",
        "7 7",
        "7",
    ]
    docs = table(spark, enumerate(texts))
    results = collect_by_id(
        find_contamination(
            docs, table(spark, items, BENCHMARK_SCHEMA), window=4, **sizes
        )
    )
    for doc_id, row in results.items():
        assert (row.n_words, row.n_hit, row.item_ids) == brute_force_contamination(
            texts[doc_id], items, 4
        )
        assert len(split(row.kept_text)) == row.n_words - row.n_hit
    assert (
        len(results) == len(texts) and sum(row.n_hit for row in results.values()) > 100
    )


def test_merges_overlapping_hits_into_one_span_in_long_text(spark):
    rng = random.Random(2)
    prefix = random_text(rng, 200_000)
    leaked_text = random_text(rng, 25, "fr")
    suffix = random_text(rng, 9)
    docs = table(
        spark,
        [
            (1, f"{prefix} <{leaked_text}> {suffix}"),
            (2, " ".join(leaked_text.split()[:9])),
        ],
    )
    annotated = find_contamination(
        docs, table(spark, [(3, leaked_text)], BENCHMARK_SCHEMA)
    )
    contaminated, clean = collect_by_id(annotated).values()
    start = len(prefix) + 2
    assert [tuple(span) for span in contaminated.spans] == [
        (start, start + len(leaked_text.encode()))
    ]
    assert contaminated.kept_text == f"{prefix} <> {suffix}"
    assert (clean.spans, clean.kept_text) == ([], clean.text)
    assert "Exchange" not in physical_plan(annotated)


def test_handles_empty_input_duplicates_and_column_collisions(spark):
    schema = "doc_id long, text string, spans int, N_HIT string, item_id long"
    docs = table(spark, [(None, "a b", 1, "x", 9)] * 2, schema)
    benchmark = table(spark, [(1, "b")], BENCHMARK_SCHEMA)
    annotated = find_contamination(docs, benchmark).select(
        "item_id", "n_hit", "kept_text"
    )
    assert annotated.collect() == [(9, 1, "a ")] * 2
    assert [
        row.n_hit for row in find_contamination(docs, benchmark.limit(0)).collect()
    ] == [0, 0]
    assert find_contamination(docs.limit(0), benchmark).collect() == []
