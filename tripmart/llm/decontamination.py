"""Detect and remove benchmark passages from training documents, using an FM-index per shard.

Each task indexes the words of a few megabytes of documents at a time, runs a backward search for
every benchmark n-gram, locates the matches and merges them into spans.
Documents are never shuffled.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    encode,
    merge_spans,
    lengths_to_offsets,
    segment_ids,
    lookup_indices,
    concat_ranges,
)
from tripmart.llm.batches import MEBIBYTE, annotate_batches, shard_count
from tripmart.llm.indexes import FMIndex
from tripmart.llm.text import ALPHANUMERIC, SPANS, TextBatch, WordSpans, list_array
from tripmart.sources.scratch import materialize

_CONTAMINATION_SCHEMA = (
    f"n_words long, n_hit long, item_ids array<string>, spans {SPANS}, kept_text string"
)
# Document separator symbol. Symbol 0 terminates the indexed text; words use higher symbols.
_BOUNDARY = 1


@dataclass(frozen=True)
class _BenchmarkNgrams:
    """The distinct word n-grams of a block of benchmark items."""

    vocabulary: pa.Array
    words: np.ndarray  # one row of vocabulary indices per n-gram, padded with -1
    item_counts: np.ndarray  # number of entries in items for each n-gram
    items: np.ndarray  # indices into item_ids of the source items, grouped by n-gram
    item_ids: pa.Array

    @classmethod
    def of(cls, items: pa.Table, window: int) -> _BenchmarkNgrams:
        words = TextBatch.of(items["text"]).words(ALPHANUMERIC)
        vocabulary, codes = encode(words.spellings())
        width = np.minimum(words.counts, window)
        n_windows = np.where(width > 0, words.counts - width + 1, 0)
        item_idx = segment_ids(n_windows)
        starts = concat_ranges(lengths_to_offsets(words.counts)[:-1], n_windows)
        ngrams = np.full((len(item_idx), window), -1, np.int32)
        for offset in range(window):
            has_word = offset < width[item_idx]
            ngrams[has_word, offset] = codes[starts[has_word] + offset]
        distinct, ngram_ids, counts = np.unique(
            ngrams, axis=0, return_inverse=True, return_counts=True
        )
        item_ids = items["item_id"].combine_chunks()
        return cls(
            vocabulary,
            distinct,
            counts,
            item_idx[np.argsort(ngram_ids.ravel())],
            item_ids,
        )

    def occurrences(self, words: WordSpans) -> tuple[np.ndarray, np.ndarray]:
        """Return the n-gram id and first word index of every match in a shard."""
        vocabulary, codes = encode(words.spellings())
        word_positions = np.arange(len(codes)) + words.rows()
        symbols = np.full(len(codes) + len(words.counts), _BOUNDARY)
        symbols[word_positions] = codes + _BOUNDARY + 1
        index = FMIndex(symbols)
        # Words missing from the shard map to the boundary symbol, and padding maps to zero.
        ngrams = np.append(
            lookup_indices(self.vocabulary, vocabulary) + _BOUNDARY + 1, 0
        )[self.words]
        candidate_ids = np.flatnonzero((ngrams != _BOUNDARY).all(axis=1))
        first_rows, counts = index.search(ngrams[candidate_ids])
        match_positions = index.locate(concat_ranges(first_rows, counts))
        return np.repeat(candidate_ids, counts), np.searchsorted(
            word_positions, match_positions
        )

    def items_found(self, rows: np.ndarray, phrases: np.ndarray) -> pa.Table:
        """Map matched n-grams to their benchmark items, returning ``row`` and ``item_id``."""
        rows, phrases = np.divmod(np.unique(rows << 32 | phrases), 1 << 32)
        counts = self.item_counts[phrases]
        items = self.items[
            concat_ranges(lengths_to_offsets(self.item_counts)[phrases], counts)
        ]
        rows, items = np.divmod(
            np.unique(np.repeat(rows, counts) << 32 | items), 1 << 32
        )
        return pa.table({"row": rows, "item_id": self.item_ids.take(items)}).drop_null()


def _mark_contamination(phrases: _BenchmarkNgrams, shard: pa.RecordBatch) -> list:
    """Merge the matches for one block of n-grams into a shard's ``spans`` and ``item_ids``."""
    texts = TextBatch.of(shard["text"])
    words = texts.words(ALPHANUMERIC)
    word_rows = words.rows()
    ngram_ids, first = phrases.occurrences(words)
    last = first + (phrases.words >= 0).sum(axis=1)[ngram_ids] - 1

    prev_ids = shard["item_ids"]
    items = phrases.items_found(word_rows[first], ngram_ids)
    existing = pa.table(
        [prev_ids.value_parent_indices(), prev_ids.flatten()], schema=items.schema
    )
    items = pa.concat_tables([existing, items]).group_by(
        items.column_names, use_threads=False
    )
    items = items.aggregate([]).sort_by(
        [("row", "ascending"), ("item_id", "ascending")]
    )

    spans = shard["spans"].flatten()
    base = texts.offsets[shard["spans"].value_parent_indices().to_numpy()]
    first = np.append(
        first, np.searchsorted(words.starts, base + spans.field("start").to_numpy())
    )
    last = np.append(
        last, np.searchsorted(words.ends, base + spans.field("end").to_numpy())
    )
    # Leave a gap after each document so that spans cannot merge across documents.
    positions = np.arange(len(word_rows)) + word_rows
    first, stop = np.searchsorted(
        positions, merge_spans(positions[first], positions[last] + 1)
    )
    starts = words.starts[first]
    ends = words.ends[stop - 1]
    return [
        words.counts,
        np.bincount(word_rows[first], stop - first, len(texts)).astype(np.int64),
        list_array(
            items["row"].to_numpy(), items["item_id"].combine_chunks(), len(texts)
        ),
        texts.span_lists(starts, ends),
        texts.without(starts, ends).view(pa.string()),
    ]


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window: int = 10,
    shard_bytes: int = 2 * MEBIBYTE,
    block_bytes: int = 4 * MEBIBYTE,
) -> DataFrame:
    """Flag the words of each ``text`` that match ``window`` consecutive words of a benchmark item.

    ``benchmark`` has ``item_id`` and ``text``. Words are runs of ASCII letters, digits and
    non-ASCII characters, with A-Z lower-cased. Items shorter than ``window`` must match in full.
    Every row is returned with these columns, which replace any of the same name:

    - ``n_words``: the word count; ``n_hit``: the number of words covered by a match;
    - ``item_ids``: the distinct ids of the matched items, as sorted strings;
    - ``spans``: the UTF-8 byte ranges of consecutive matched words;
    - ``kept_text``: the text with those spans removed.

    Null text is treated as empty, and an item without words matches nothing. An item with a null id
    still flags words but is not listed. Rows are processed independently, so duplicates and null
    ids do not matter. The benchmark is sent to tasks in blocks of about ``block_bytes``, with one
    pass over the documents per block.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text").distinct()
    n_blocks = shard_count(items, block_bytes)
    annotated = docs.withColumns(
        {"item_ids": F.array().cast("array<string>"), "spans": F.array().cast(SPANS)}
    )
    for block in range(n_blocks):
        if block:
            annotated = materialize(annotated.drop("kept_text"))
        block_items = items.filter(
            F.pmod(F.xxhash64("item_id", "text"), F.lit(n_blocks)) == block
        )
        mark = partial(
            _mark_contamination, _BenchmarkNgrams.of(block_items.toArrow(), window)
        )
        annotated = annotate_batches(
            annotated, mark, _CONTAMINATION_SCHEMA, shard_bytes
        )
    return annotated
