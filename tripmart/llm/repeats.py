"""Deduplicate long substrings across documents using run-length indexes, keeping the earliest.

A single index cannot cover a corpus, so Spark first co-locates identical windows (substrings of the
minimum length) and filters out text that cannot be duplicated:

1. A window's *anchor* is its minimizer: the smallest hash among its substrings of about two thirds
   its length. Identical windows have the same anchor. Each shard's distinct anchors are aggregated
   to find those that occur more than once.
2. Each repeated anchor gets one *route*, a partition key derived from a segment of one document
   that contains it. Long runs of copied text therefore share a route and are shuffled as whole
   passages.
3. Within a route, passages from earlier documents are indexed and those from later documents probe
   the index. A matching statistic equal to the window length marks a duplicate window.
4. Duplicate spans are shuffled back to their shards, where they are merged and removed.

Hashes only determine partitioning; removal is based on exact byte comparison. To limit skew and
keep each route within one task, the route of a very frequent anchor is salted by segment. Each
salted route is deduplicated locally, and only its unmatched windows are compared across salts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tripmart.llm import arrays
from tripmart.llm.arrays import (
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    concat_ranges,
    find_runs,
    find_true_runs,
)
from tripmart.llm.batches import (
    MEBIBYTE,
    block_schema,
    from_blocks,
    block_origins,
    apply_per_cogroup,
    apply_per_group,
    shard_count,
    to_blocks,
    rebatch_by_key,
)
from tripmart.llm.indexes import RunLengthIndex
from tripmart.llm.text import SPANS, TextBatch, binary_array, sliding_uint64_view

_RESULT_SCHEMA = (
    f"n_bytes long, n_removed long, spans {SPANS}, kept_bytes binary, kept_text string"
)
# A span is a byte range within a shard. A null passage marks a known duplicate.
_SPAN_COLUMNS = ("shard", "start", "length")
_PASSAGE_SCHEMA = (
    "shard long, start long, length long, doc_id long, passage binary, route long"
)
# Matches are shuffled in blocks. The origin separates confirmed duplicates from unresolved windows.
_MATCH_SCHEMA = block_schema(*_SPAN_COLUMNS, "doc_id", "window")
_CERTAIN, _OPEN = range(2)
# Enough buckets per shard for each to fit in one task, even if every window is unresolved.
_WINDOW_BUCKETS = 8
_SEGMENT_BYTES = 4096
_CACHE_BYTES = 1 << 15
_STREAM_WINDOWS = 192


def _substring_hashes(data: np.ndarray, width: int) -> np.ndarray:
    """Hash every substring of ``width`` bytes."""
    hashes = sliding_uint64_view(data)[:-7] * 0x9E3779B97F4A7C15
    covered = 8
    while covered < width:
        step = min(covered, width - covered)
        hashes ^= hashes >> 29
        hashes = hashes[:-step] * 0xBF58476D1CE4E5B9 + hashes[step:]
        covered = covered + step
    return hashes


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        values = np.minimum(values[:-step], values[step:])
        covered = covered + step
    return values


def _split_ranges(
    starts: np.ndarray, counts: np.ndarray, max_size: int
) -> tuple[np.ndarray, np.ndarray]:
    """Split ranges into consecutive chunks of at most ``max_size`` elements."""
    n_chunks = -(-counts // max_size)
    range_idx = segment_ids(n_chunks)
    offsets = concat_ranges(0, n_chunks) * max_size
    return starts[range_idx] + offsets, np.minimum(
        counts[range_idx] - offsets, max_size
    )


class _Shard:
    """A shard's documents, sorted deterministically so every pass sees the same byte offsets."""

    def __init__(self, rows: pa.Table):
        self.rows = rows.sort_by([("doc_id", "ascending"), ("text", "ascending")])
        self.number = rows["shard"][0].as_py()
        self.texts = TextBatch.of(self.rows["text"])
        self.doc_ids = self.rows["doc_id"].drop_null().to_numpy()

    def stretches(self, positions: np.ndarray) -> np.ndarray:
        """Hash the document ID and the index of the fixed-size segment containing each position."""
        row_idx = self.texts.rows_at(positions)
        segment_idx = (positions - self.texts.offsets[row_idx]) // _SEGMENT_BYTES
        return splitmix64(
            splitmix64(self.doc_ids)[row_idx] + segment_idx.view(np.uint64)
        )


@dataclass(frozen=True)
class _PassageRouter:
    """Steps 1 and 2: select candidate passages and assign their partition keys."""

    window: int
    buckets: int
    crowd: int

    def _anchors(self, shard: _Shard) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the start, window count and anchor of each run of windows with the same anchor."""
        data = shard.texts.data
        offsets = shard.texts.offsets[: len(shard.doc_ids) + 1]
        width = max(8, self.window * 2 // 3 // 8 * 8)
        minimizers = np.zeros(offsets[-1], np.uint64)
        for start in range(0, offsets[-1] - self.window + 1, _CACHE_BYTES):
            chunk = data[
                start : min(start + _CACHE_BYTES + self.window - 1, offsets[-1])
            ]
            minima = _sliding_minimum(
                _substring_hashes(chunk, width), self.window - width + 1
            )
            minimizers[start : start + len(minima)] = minima | 1
        tail_lengths = np.minimum(np.diff(offsets), self.window - 1)
        minimizers[concat_ranges(offsets[1:] - tail_lengths, tail_lengths)] = 0
        starts, counts = _split_ranges(*find_runs(minimizers), _SEGMENT_BYTES)
        is_valid = minimizers[starts] != 0
        hashes = splitmix64(minimizers[starts[is_valid]])
        # An anchor's high bits are its aggregation bucket; the low 32 identify it in that bucket.
        anchors = (hashes >> 32) % self.buckets << 32 | hashes & 0xFFFFFFFF
        return starts[is_valid], counts[is_valid], anchors.view(np.int64)

    def report(self, rows: pa.Table) -> pa.Table:
        """Emit a shard's distinct anchors with usage counts and segment hashes for routing."""
        shard = _Shard(rows)
        starts, counts, anchors = self._anchors(shard)
        segment_hashes = shard.stretches(starts).astype(np.uint16)
        order = arrays.stable_argsort(anchors)
        run_starts, _ = find_runs(anchors[order])
        usage_counts = np.add.reduceat(counts[order] // self.window + 1, run_starts)
        anchors = anchors[order[run_starts]]
        return to_blocks(
            shard.number,
            anchors >> 32,
            anchor=anchors.astype(np.uint32),
            bid=np.minimum.reduceat(segment_hashes[order], run_starts),
            uses=np.minimum(usage_counts, 0xFFFF).astype(np.uint16),
        )

    def assign(self, blocks: pa.Table) -> pa.Table:
        """Assign a route to each repeated anchor in a bucket and emit the routes to the shards."""
        anchors = from_blocks(blocks, "anchor", np.uint32)
        order = arrays.stable_argsort(anchors)
        anchors = anchors[order]
        shard_ids = block_origins(blocks, "anchor", np.uint32)[order]
        run_starts, shards_per_anchor = find_runs(anchors)
        usage_counts = np.add.reduceat(
            from_blocks(blocks, "uses", np.uint16)[order], run_starts, dtype=int
        )
        route_candidates = (
            from_blocks(blocks, "bid", np.uint16)[order].astype(np.int64) << 32
            | shard_ids
        )
        routes = splitmix64(np.minimum.reduceat(route_candidates, run_starts)).astype(
            np.uint32
        )
        salt_bits = np.ceil(np.log2(np.maximum(usage_counts / self.crowd, 1))).astype(
            np.uint8
        )
        repeated_idx = np.flatnonzero(np.repeat(usage_counts > 1, shards_per_anchor))
        anchor_idx = segment_ids(shards_per_anchor)[repeated_idx]
        fields = {
            "anchor": anchors[repeated_idx],
            "route": routes[anchor_idx],
            "splits": salt_bits[anchor_idx],
        }
        return to_blocks(blocks["target"][0].as_py(), shard_ids[repeated_idx], **fields)

    def dispatch(self, rows: pa.Table, assignments: pa.Table) -> pa.Table:
        """Return a shard's candidate passages with their routes. Salted routes are negative."""
        shard = _Shard(rows)
        starts, counts, anchors = self._anchors(shard)
        bucket_bits = block_origins(assignments, "anchor", np.uint32) << 32
        route_idx = arrays.lookup_indices(
            anchors, bucket_bits | from_blocks(assignments, "anchor", np.uint32)
        )
        starts, counts, route_idx = (
            values[route_idx >= 0] for values in (starts, counts, route_idx)
        )
        doc_ids = shard.doc_ids[shard.texts.rows_at(starts)]
        routes = from_blocks(assignments, "route", np.uint32)[route_idx].astype(
            np.int64
        )
        n_salts = 1 << from_blocks(assignments, "splits", np.uint8)[route_idx].astype(
            np.int64
        )
        salts = shard.stretches(starts).view(np.int64) % n_salts
        routes = np.where(n_salts > 1, ~(salts << 32 | routes), routes)

        run_starts, _ = find_runs(routes, starts - lengths_to_offsets(counts)[:-1])
        starts, lengths = (
            starts[run_starts],
            np.add.reduceat(counts, run_starts) + self.window - 1,
        )
        spans = dict(
            zip(_SPAN_COLUMNS, [np.full_like(starts, shard.number), starts, lengths])
        )
        passages = shard.texts.pieces(starts, lengths)
        return pa.table(
            spans
            | {
                "doc_id": doc_ids[run_starts],
                "passage": passages,
                "route": routes[run_starts],
            }
        )


def _locate_spans(
    passages: pa.Table, texts: TextBatch, starts: np.ndarray, lengths: np.ndarray
) -> list:
    """Map spans of the concatenated passages to their shard, start, length and document ID."""
    row_idx = texts.rows_at(starts)
    shard_ids, passage_starts, doc_ids = (
        passages[c].to_numpy()[row_idx] for c in ("shard", "start", "doc_id")
    )
    return [
        shard_ids,
        passage_starts + starts - texts.offsets[row_idx],
        lengths,
        doc_ids,
    ]


@dataclass(frozen=True)
class _WindowMatcher:
    """Step 3: find the windows in a route's passages that also occur in an earlier document."""

    window: int
    index_bytes: int
    buckets: int

    def compare(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Yield duplicate spans and the unresolved windows of salted routes.

        The input passages must be sorted by route.
        """
        for passages in rebatch_by_key(batches, "route", "passage", self.index_bytes):
            exact_duplicates = passages.filter(passages["passage"].is_null())
            yield from self._findings(
                [
                    exact_duplicates[name].to_numpy()
                    for name in (*_SPAN_COLUMNS, "doc_id")
                ]
            )
            passages = passages.drop_null()
            texts = TextBatch.of(passages["passage"])
            routes = passages["route"].to_numpy()
            doc_ids = passages["doc_id"].to_numpy()
            is_window = np.ones(len(texts.data), bool)
            is_window[texts.offsets[1:, None] - np.arange(1, self.window)] = False
            is_new = self._new_windows(texts, is_window, routes, doc_ids)

            starts, counts = find_true_runs(is_window & ~is_new)
            yield from self._findings(
                _locate_spans(passages, texts, starts, counts + self.window - 1)
            )
            is_salted = np.repeat(routes < 0, np.diff(texts.offsets))
            starts, lengths, windows = self._distinct(texts, is_new & is_salted)
            yield from self._findings(
                _locate_spans(passages, texts, starts, lengths), windows
            )

    def _findings(
        self, spans: list, windows: np.ndarray | None = None
    ) -> list[pa.RecordBatch]:
        """Pack duplicate spans into blocks by shard, or unresolved ``windows`` by content hash."""
        if windows is None:
            status = _CERTAIN
            targets = spans[0]
            window_bytes = np.zeros(len(spans[0]), np.uint8)
        else:
            status = _OPEN
            window_bytes = windows.ravel().view(f"S{self.window}")
            targets = (
                splitmix64(
                    windows @ splitmix64(np.arange(self.window)).astype(np.uint32)
                )
                % self.buckets
            )
        fields = {
            name: values.astype(np.uint32) for name, values in zip(_SPAN_COLUMNS, spans)
        }
        return to_blocks(
            status, targets, **fields, doc_id=spans[-1], window=window_bytes
        ).to_batches()

    def settle(self, matches: pa.Table) -> pa.Table:
        """Compare unresolved windows across salts and emit all duplicate spans to their shards."""
        matches = matches.sort_by("origin")
        unresolved = matches.filter(matches["origin"].to_numpy() == _OPEN)
        doc_ids = from_blocks(unresolved, "doc_id", np.int64)
        codes = self._codes(from_blocks(unresolved, "window", np.uint8))
        min_doc_ids = np.full_like(doc_ids, np.iinfo(np.int64).max)
        np.minimum.at(min_doc_ids, codes, doc_ids)
        shard_ids, starts, lengths = (
            from_blocks(matches, name, np.uint32) for name in _SPAN_COLUMNS
        )
        is_duplicate = np.append(
            np.ones(len(shard_ids) - len(codes), bool), doc_ids > min_doc_ids[codes]
        )
        return to_blocks(
            _CERTAIN,
            shard_ids[is_duplicate],
            start=starts[is_duplicate],
            size=lengths[is_duplicate],
        )

    def _codes(self, windows: np.ndarray) -> np.ndarray:
        """Dictionary-encode concatenated windows so identical windows get the same code."""
        return arrays.encode(
            binary_array(windows, np.arange(0, len(windows) + 1, self.window))
        )[1]

    def _distinct(self, texts: TextBatch, mask: np.ndarray) -> tuple[np.ndarray, ...]:
        """Return the start, length and bytes of the windows selected by ``mask``.

        Identical windows that overlap are merged into one span.
        """
        starts = np.flatnonzero(mask)
        windows = sliding_window_view(np.pad(texts.data, (0, self.window)), self.window)
        codes = self._codes(windows[starts].ravel())
        order = arrays.stable_argsort(codes)
        starts = starts[order]
        run_starts, counts = find_runs(
            codes[order], np.cumsum(np.diff(starts, prepend=0) >= self.window)
        )
        lengths = starts[run_starts + counts - 1] + self.window - starts[run_starts]
        return starts[run_starts], lengths, windows[starts[run_starts]]

    def _new_windows(
        self,
        texts: TextBatch,
        is_window: np.ndarray,
        routes: np.ndarray,
        doc_ids: np.ndarray,
    ) -> np.ndarray:
        """Return a mask of the windows not found in an earlier document on the same route.

        Documents are compared as in a bottom-up merge sort: 1 with 1, 2 with 2, 4 with 4. The
        earlier half builds the index and the later half probes it. A matched window is excluded
        from later rounds, since its earlier occurrence covers any further matches.
        """
        run_starts, run_lengths = find_runs(routes)
        route_idx = segment_ids(run_lengths)
        doc_rank = np.unique(
            route_idx << 32 | np.unique_inverse(doc_ids)[1], return_inverse=True
        )[1]
        doc_rank -= np.minimum.reduceat(doc_rank, run_starts)[route_idx]
        is_unmatched = is_window.copy()
        for level in range(int(doc_rank.max(initial=0)).bit_length()):
            starts, counts = find_true_runs(is_unmatched)
            row_idx = texts.rows_at(starts)
            is_later = doc_rank[row_idx] >> level & 1 == 1
            _, group_ids = arrays.encode(
                route_idx[row_idx] << 32 | doc_rank[row_idx] >> level + 1
            )
            has_both_halves = np.isin(
                group_ids, np.intersect1d(group_ids[is_later], group_ids[~is_later])
            )
            if has_both_halves.any():
                runs = np.array([starts, counts, group_ids])
                build_runs = runs[:, has_both_halves & ~is_later]
                probe_runs = runs[:, has_both_halves & is_later]
                is_unmatched[self._found(texts.data, build_runs, probe_runs)] = False
        return is_unmatched

    def _found(
        self, data: np.ndarray, build_runs: np.ndarray, probe_runs: np.ndarray
    ) -> np.ndarray:
        """Return the positions of probe windows that occur on the build side of the same group."""
        index = RunLengthIndex(self._symbols(data, build_runs)[0])
        pattern, positions = self._symbols(data, probe_runs)
        # Split long runs into overlapping chunks that are matched in lockstep.
        counts, window = probe_runs[1], self.window
        starts, counts = _split_ranges(
            lengths_to_offsets(counts + window), counts, _STREAM_WINDOWS
        )
        match_lengths = index.matching_statistics(
            pattern, starts, counts + window - 1, window
        )
        return positions[match_lengths == self.window]

    def _symbols(
        self, data: np.ndarray, runs: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Concatenate runs, using a disjoint alphabet per group so all groups share one index."""
        starts, counts, group_ids = runs
        sizes = counts + self.window
        positions = concat_ranges(starts, sizes)
        symbols = np.repeat((256 * group_ids + 1).astype(np.int32), sizes)
        symbols += data.take(positions, mode="clip")
        symbols[np.cumsum(sizes) - 1] = 0
        return symbols, positions


def _resolve_exact_duplicates(passages: DataFrame) -> DataFrame:
    """Null out exact duplicates of earlier passages so they skip indexing, then sort by route."""
    is_first = F.col("doc_id") == F.min("doc_id").over(
        Window.partitionBy("route", "passage")
    )
    needs_matching = F.col("passage").isNotNull()
    return (
        passages.repartition("route")
        .withColumn("passage", F.when(is_first, F.col("passage")))
        .withColumn(
            "route",
            F.when(needs_matching, F.col("route")).otherwise(
                F.xxhash64(*_SPAN_COLUMNS)
            ),
        )
        .sortWithinPartitions("route")
    )


def _remove_repeated_spans(rows: pa.Table, repeats: pa.Table) -> pa.Table:
    shard = _Shard(rows)
    starts = from_blocks(repeats, "start", np.uint32).astype(np.int64)
    texts = shard.texts
    starts, ends = texts.merge(starts, starts + from_blocks(repeats, "size", np.uint32))
    n_removed = np.bincount(texts.rows_at(starts), ends - starts, len(texts))
    return pa.table(
        {
            **{name: shard.rows[name] for name in rows.column_names},
            "n_bytes": np.diff(texts.offsets),
            "n_removed": n_removed.astype(np.int64),
            "spans": texts.span_lists(starts, ends),
            "kept_bytes": texts.without(starts, ends),
            "kept_text": texts.without(*texts.whole_characters(starts, ends)).view(
                pa.string()
            ),
        }
    )


def find_repeats(
    docs: DataFrame,
    min_bytes: int = 50,
    shard_bytes: int = 4 * MEBIBYTE,
    crowd: int = 512,
) -> DataFrame:
    """Find ``text`` substrings of at least ``min_bytes`` that also occur in a lower ``doc_id``.

    Every input row is returned with these columns, which replace any of the same name:

    - ``n_bytes``, ``n_removed``: the UTF-8 length of the text and the number of bytes removed;
    - ``spans``: the maximal removed byte ranges;
    - ``kept_bytes``: exactly the bytes outside those ranges;
    - ``kept_text``: the remaining text, without partial characters left at span boundaries.

    Matches never cross document boundaries and are evaluated against the original input. Null text
    is treated as empty. Rows with the same ID are not deduplicated against each other, and rows
    with a null ID are excluded from matching. ``shard_bytes`` and ``crowd`` (the usage count above
    which an anchor's route is salted) bound task memory and do not affect the result.
    """
    if min_bytes < 8 or crowd < 1:
        raise ValueError("min_bytes must be at least 8, and crowd at least 1")
    result_schema = StructType.fromDDL(_RESULT_SCHEMA)
    docs = docs.drop(*result_schema.names)
    n_shards = shard_count(docs, shard_bytes)
    router = _PassageRouter(min_bytes, n_shards, crowd)
    matcher = _WindowMatcher(min_bytes, shard_bytes // 2, _WINDOW_BUCKETS * n_shards)

    # All three passes reuse the same document shuffle, so each must select every column.
    aliases = [
        c if c in ("doc_id", "text") else f"column_{i}"
        for i, c in enumerate(docs.columns)
    ]
    sharded = docs.toDF(*aliases).withColumn("doc_id", F.col("doc_id").cast("long"))
    sharded = sharded.withColumn(
        "shard", F.pmod(F.xxhash64("doc_id", "text"), F.lit(n_shards))
    )
    by_shard = sharded.groupBy("shard")

    anchor_stats = apply_per_group(
        by_shard, router.report, block_schema("anchor", "bid", "uses")
    )
    assignment_schema = block_schema("anchor", "route", "splits")
    assignments = apply_per_group(
        anchor_stats.groupBy("target"), router.assign, assignment_schema
    ).groupBy("target")
    passages = apply_per_cogroup(
        by_shard, assignments, router.dispatch, _PASSAGE_SCHEMA
    )
    matches = _resolve_exact_duplicates(passages).mapInArrow(
        matcher.compare, _MATCH_SCHEMA
    )
    repeats = apply_per_group(
        matches.groupBy("target"), matcher.settle, block_schema("start", "size")
    )
    schema = StructType(sharded.schema.fields + result_schema.fields)
    deduplicated = apply_per_cogroup(
        by_shard, repeats.groupBy("target"), _remove_repeated_spans, schema
    )
    return deduplicated.drop("shard").toDF(*docs.columns, *result_schema.names)
