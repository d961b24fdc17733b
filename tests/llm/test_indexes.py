"""Property-based tests comparing the indexes and tokenizer with brute-force results."""

from __future__ import annotations

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tripmart.llm.arrays import concat_ranges
from tripmart.llm.indexes import FMIndex, RunLengthIndex, suffix_array
from tripmart.llm.text import NON_SPACE, TextBatch

symbol_lists = st.lists(st.integers(1, 3), max_size=150)
property_settings = settings(deadline=None, max_examples=150, database=None)


@property_settings
@given(st.lists(st.integers(0, 2), max_size=150))
def test_suffixes_are_sorted(text):
    expected = sorted(range(len(text)), key=lambda start: text[start:])
    assert suffix_array(np.array(text, int)).tolist() == expected


@property_settings
@given(symbol_lists, st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(text, phrase):
    text = [*text, 1, 2, 3]
    index = FMIndex(np.array(text), sample_every=5)
    positions = index.locate(concat_ranges(*index.search(np.array([[*phrase, 0]]))))
    assert sorted(positions) == [
        i for i in range(len(text)) if text[i : i + len(phrase)] == phrase
    ]


@property_settings
@given(
    symbol_lists,
    symbol_lists,
    st.lists(st.integers(1, 4), min_size=1, max_size=60),
    st.integers(1, 12),
)
def test_matching_statistics_return_longest_match_lengths(
    first, second, pattern, limit
):
    text = [*first, 0, *second, 0]
    actual = RunLengthIndex(np.array(text)).matching_statistics(
        np.array(pattern), np.array([0]), np.array([len(pattern)]), limit
    )
    windows = [bytes(pattern[start : start + limit]) for start in range(len(pattern))]
    expected = [
        max(n for n in range(len(w) + 1) if w[:n] in bytes(text)) for w in windows
    ]
    assert actual.tolist() == expected


@property_settings
@given(st.lists(st.none() | st.text("aAé\0 \t", max_size=30), max_size=8))
def test_tokens_and_hashes_match_regex_tokenization(texts):
    words = TextBatch.of(pa.array(["sliced off", *texts], pa.string())[1:]).words(
        NON_SPACE
    )
    expected = [re.findall(rb"\S+", (text or "").encode().lower()) for text in texts]
    tokens = words.spellings().to_pylist()
    hashes = words.hashes().tolist()
    assert tokens == sum(expected, []) and words.counts.tolist() == list(
        map(len, expected)
    )
    assert len(set(tokens)) == len(set(hashes)) == len(set(zip(tokens, hashes)))
