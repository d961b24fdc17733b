"""Vectorized text batching and tokenization on one byte buffer, avoiding Python string objects."""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tripmart.llm.arrays import (
    merge_spans,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    chunk_slices,
    concat_ranges,
)

SPANS = "array<struct<start: long, end: long>>"


def build_byte_class_table(pattern: bytes) -> bytes:
    """Build a lookup table that flags the byte values matching a regex character class."""
    return bytes(bool(re.match(pattern, bytes([value]))) for value in range(256))


NON_SPACE = build_byte_class_table(rb"[^\x20\x09-\x0D]")
ALPHANUMERIC = build_byte_class_table(rb"[0-9a-z\x80-\xFF]")


def binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build an Arrow binary array from a data buffer and byte offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def list_array(
    row_ids: np.ndarray, values: np.ndarray | pa.Array, n_rows: int
) -> pa.Array:
    """Group ``values`` into one list per row. ``row_ids`` must be sorted in ascending order."""
    offsets = lengths_to_offsets(np.bincount(row_ids, minlength=n_rows))
    return pa.ListArray.from_arrays(offsets.astype(np.int32), values)


def sliding_uint64_view(data: np.ndarray) -> np.ndarray:
    """Return the eight bytes starting at each buffer position as a uint64, zero-padding the end."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    return np.ndarray(len(data), "<u8", padded, strides=(1,))


def normalize_text(column: pa.Array) -> pa.Array:
    """Lowercase valid UTF-8, mapping double quotes to ASCII and other non-ASCII symbols to spaces."""
    normalized = pc.replace_substring_regex(pc.utf8_lower(column), "[“”„«»]", '"')
    return pc.replace_substring_regex(normalized, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")


@dataclass(frozen=True)
class TextBatch:
    """UTF-8 texts stored in one contiguous buffer.

    Text ``i`` is ``data[offsets[i]:offsets[i + 1]]``. Nulls are treated as empty strings.
    """

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, column: pa.Array | pa.ChunkedArray) -> TextBatch:
        column = column.cast(pa.large_binary()).fill_null(b"")
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        offsets = lengths_to_offsets(pc.binary_length(column).to_numpy())
        if not offsets[-1]:
            return cls(np.zeros(0, np.uint8), offsets)
        _, offsets_buffer, data_buffer = column.buffers()
        first_offset = np.frombuffer(offsets_buffer, np.int64, column.offset + 1)[-1]
        return cls(
            np.frombuffer(data_buffer, np.uint8, offsets[-1], first_offset), offsets
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def rows_at(self, positions: np.ndarray) -> np.ndarray:
        """Return the row index of the text containing each buffer position."""
        return np.searchsorted(self.offsets, positions, "right") - 1

    def pieces(self, starts: np.ndarray, lengths: np.ndarray) -> pa.Array:
        """Extract byte spans, gathering 1 MiB at a time to keep the index arrays small."""
        chunks = (
            self.data[concat_ranges(starts[s], lengths[s])]
            for s in chunk_slices(lengths, 1 << 20)
        )
        return binary_array(
            np.concatenate([self.data[:0], *chunks]), lengths_to_offsets(lengths)
        )

    def merge(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Merge overlapping or adjacent spans within each text."""
        row_shift = self.rows_at(starts)
        starts, ends = merge_spans(starts + row_shift, ends + row_shift)
        row_shift = (
            np.searchsorted(self.offsets + np.arange(len(self) + 1), starts, "right")
            - 1
        )
        return starts - row_shift, ends - row_shift

    def span_lists(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Convert merged buffer spans to a ``SPANS`` column with offsets relative to each text."""
        row_ids = self.rows_at(starts)
        bounds = [starts - self.offsets[row_ids], ends - self.offsets[row_ids]]
        return list_array(
            row_ids, pa.StructArray.from_arrays(bounds, ["start", "end"]), len(self)
        )

    def without(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Return the bytes of each text with the given merged spans removed."""
        edges = np.concatenate(
            [[0], np.column_stack([starts, ends]).ravel(), [len(self.data)]]
        )
        keep_mask = np.repeat(np.arange(len(edges) - 1) % 2 == 0, np.diff(edges))
        removed_before = lengths_to_offsets(ends - starts)[
            np.searchsorted(starts, self.offsets)
        ]
        return binary_array(self.data[keep_mask], self.offsets - removed_before)

    def whole_characters(
        self, starts: np.ndarray, ends: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Expand spans to UTF-8 character boundaries and merge them."""
        row_ids = self.rows_at(starts)
        for _ in range(3):
            starts = starts - (
                (starts > self.offsets[row_ids]) & (self.data[starts] >> 6 == 2)
            )
            next_bytes = self.data.take(ends, mode="clip")
            ends = ends + ((ends < self.offsets[row_ids + 1]) & (next_bytes >> 6 == 2))
        return self.merge(starts, ends)

    def words(self, byte_class: bytes) -> WordSpans:
        """Lowercase A-Z, then tokenize into maximal runs of bytes matching ``byte_class``."""
        lowered = self.data.tobytes().lower()
        word_mask = np.frombuffer(b"\0" + lowered.translate(byte_class) + b"\0", bool)
        prev_in_word = word_mask[:-1]
        in_word = word_mask[1:]
        is_edge = prev_in_word != in_word
        is_edge[self.offsets] = True
        starts = np.flatnonzero(in_word & is_edge)
        ends = np.flatnonzero(prev_in_word & is_edge)
        counts = np.diff(np.searchsorted(starts, self.offsets))
        return WordSpans(
            np.frombuffer(lowered, np.uint8), word_mask[1:-1], starts, ends, counts
        )


@dataclass(frozen=True)
class WordSpans:
    """Ordered byte spans of all words in a batch, with the word count of each text."""

    data: np.ndarray
    inside: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    counts: np.ndarray

    def rows(self) -> np.ndarray:
        """Return the row index of the text containing each word."""
        return segment_ids(self.counts)

    def spellings(self) -> pa.Array:
        return binary_array(
            self.data[self.inside], lengths_to_offsets(self.ends - self.starts)
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash over all bytes of each word."""
        blocks = sliding_uint64_view(self.data)
        lengths = self.ends - self.starts

        def hash_blocks(starts: np.ndarray, remaining: np.ndarray) -> np.ndarray:
            excess_bits = (8 * np.maximum(8 - remaining, 0)).view(np.uint64)
            return splitmix64(
                (blocks[starts] << excess_bits)
                + remaining.view(np.uint64) * 0xD6E8FEB86659FD93
            )

        hashes = hash_blocks(self.starts, lengths)
        long_words = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, extra_blocks)
        offset = 8 * concat_ranges(1, extra_blocks)
        np.add.at(
            hashes,
            word_idx,
            hash_blocks(self.starts[word_idx] + offset, lengths[word_idx] - offset),
        )
        return hashes
