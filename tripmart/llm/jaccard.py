"""Join documents on the Jaccard similarity of their word shingles, with Bayesian pruning.

This follows BayesLSH-Lite (Satuluri and Parthasarathy, 2012). Texts with identical shingle sets are
deduplicated into one node. Nodes that match on a band of MinHash values form candidate pairs. Their
signatures are compared incrementally, and a pair is pruned once the posterior probability that it
meets the threshold falls below a tolerance. Only the remaining pairs are verified on their texts.

Large groups of near-duplicates form ``cliques``, whose internal links are counted without
enumerating pairs.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    encode,
    splitmix64,
    lengths_to_offsets,
    segment_ids,
    chunk_slices,
    concat_ranges,
    find_runs,
)
from tripmart.llm.batches import MEBIBYTE, annotate_batches, rebatch_by_key
from tripmart.llm.cliques import clique_links, find_cliques
from tripmart.llm.frozen import eager_shuffle_cleanup
from tripmart.llm.links import (
    LINK_SCHEMA,
    OWN_BLOCK,
    LinkAccumulator,
    assign_clusters,
    assign_block,
    in_tiles,
)
from tripmart.llm.text import NON_SPACE, TextBatch, binary_array, list_array
from tripmart.operators.dedupe import deduplicate
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

_SKETCH_SCHEMA = "fingerprint binary, signature binary, n_bytes long"
_CANDIDATE_SCHEMA = "tile long, place long, node long, partners array<long>"
# Join key from a node back to its text.
_TEXT_KEY = ["first_id", "text_hash"]
_VALUES_PER_STEP = 32
_PAIRS_PER_BATCH = 1 << 14
# Minimum size counted per text, which bounds a tile's pair count as well as its bytes.
_MIN_BYTES = 2048


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH accuracy settings for linking texts.

    ``tolerance`` bounds both the probability that a pair at the threshold shares no band, which
    determines the number of bands, and the posterior at which a pair is pruned. False negatives are
    far rarer above the threshold, and pairs below it are never linked.
    """

    threshold: float = 0.8
    shingle_words: int = 5
    tolerance: float = 1e-5
    band_width: int = 6

    def __post_init__(self):
        if not (
            0 < self.threshold < 1
            and 0 < self.tolerance < 1
            and 1 <= self.band_width <= 8
        ):
            raise ValueError(
                "threshold and tolerance lie between 0 and 1, band_width in 1 to 8"
            )

    @property
    def bands(self) -> int:
        return math.ceil(
            math.log(self.tolerance) / math.log1p(-self.threshold**self.band_width)
        )

    def shingles(self, texts: TextBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, concatenated, and the count per text."""
        words = texts.words(NON_SPACE)
        gap = self.shingle_words - 1
        # Zero-pad each text so that one with too few words still forms a single shingle.
        starts = lengths_to_offsets(words.counts + gap)
        padded = np.zeros(starts[-1] + gap, np.uint64)
        padded[concat_ranges(starts[:-1], words.counts)] = words.hashes()
        rolling = np.zeros(starts[-1], np.uint64)
        for shift in range(self.shingle_words):
            rolling = (
                rolling * 0x9E3779B97F4A7C15 + padded[shift : shift + len(rolling)]
            )
        counts = np.where(words.counts > 0, np.maximum(words.counts - gap, 1), 0)
        hashes = splitmix64(rolling[concat_ranges(starts[:-1], counts)])
        rows = segment_ids(counts)
        for text_hashes in np.split(hashes, np.cumsum(counts)):
            text_hashes.sort()
        distinct, _ = find_runs(hashes, rows)
        return hashes[distinct], np.bincount(rows[distinct], minlength=len(texts))

    def sketch(self, batch: pa.RecordBatch) -> list:
        """Return each text's 128-bit shingle set fingerprint, 8-bit MinHashes and byte length."""
        texts = TextBatch.of(batch["text"])
        hashes, counts = self.shingles(texts)
        starts = lengths_to_offsets(counts)[:-1][counts > 0]
        width = self.bands * self.band_width
        sums = np.column_stack(
            [np.add.reduceat(bits, starts) for bits in (hashes, splitmix64(hashes))]
        )
        hashes32 = hashes.astype(np.uint32)
        minhashes = np.empty((len(starts), width), np.uint32)
        for i, multiplier in enumerate(
            splitmix64(np.arange(width)).astype(np.uint32) | 1
        ):
            minhashes[:, i] = np.minimum.reduceat(hashes32 * multiplier, starts)
        offsets = lengths_to_offsets(counts > 0)
        signatures = binary_array(
            splitmix64(minhashes).astype(np.uint8).ravel(), offsets * width
        )
        return [
            binary_array(sums.ravel(), offsets * 16),
            signatures,
            np.diff(texts.offsets),
        ]

    def matches_needed(self, n_compared: int) -> int:
        """Return the fewest matches out of ``n_compared`` whose posterior meets the tolerance."""
        similarity = (np.arange(2000) + 0.5) / 2000
        p_match = similarity + (1 - similarity) / 256
        matches = np.arange(n_compared + 1)[:, None]
        log_likelihood = matches * np.log(p_match) + (n_compared - matches) * np.log1p(
            -p_match
        )
        weight = np.exp(log_likelihood - log_likelihood.max(axis=1, keepdims=True))
        posterior = weight[:, similarity >= self.threshold].sum(axis=1) / weight.sum(
            axis=1
        )
        return int(np.argmax(posterior >= self.tolerance))

    def prune(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Prune pairs and yield the remaining nodes with their later partners' tile positions."""
        width = self.bands * self.band_width
        steps = [
            (
                slice(start, stop := min(start + _VALUES_PER_STEP, width)),
                self.matches_needed(stop),
            )
            for start in range(0, width, _VALUES_PER_STEP)
        ]
        for tiles in rebatch_by_key(batches, "tile", "signature", MEBIBYTE // 2):
            signatures = TextBatch.of(tiles["signature"]).data.reshape(-1, width)
            bands = np.zeros((len(signatures), self.bands, 8), np.uint8)
            bands[:, :, : self.band_width] = signatures.reshape(
                -1, self.bands, self.band_width
            )
            bands = bands.view(np.uint64)[:, :, 0]
            band = tiles["band"].to_numpy()
            clique = tiles["clique"].to_numpy()
            candidates = []
            for pairs in _iter_pair_batches(tiles):
                pairs = pairs[:, np.not_equal(*clique[pairs])]
                # Process each pair only in its first matching band to avoid duplicates.
                pairs = pairs[
                    :, np.equal(*bands[pairs]).argmax(axis=1) == band[pairs[0]]
                ]
                matches = 0
                for chunk, cutoff in steps:
                    matches += np.equal(*signatures[pairs, chunk]).sum(axis=1)
                    pairs = pairs[:, matches >= cutoff]
                    matches = matches[matches >= cutoff]
                candidates.append(pairs)
            rows, (left, right) = np.unique_inverse(np.concatenate(candidates, axis=1))
            tile = tiles["tile"].to_numpy()[rows]
            node = tiles["node"].to_numpy()[rows]
            tile_pos = concat_ranges(0, find_runs(tile)[1])
            partners = list_array(left, tile_pos[right], len(rows))
            yield pa.record_batch(
                dict(tile=tile, place=tile_pos, node=node, partners=partners)
            )

    def verify(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Verify candidate pairs by the exact Jaccard similarity of their shingle sets."""
        for tiles in rebatch_by_key(batches, "tile", "text", MEBIBYTE // 2):
            tiles = tiles.take(
                find_runs(tiles["tile"].to_numpy(), tiles["place"].to_numpy())[0]
            )
            hashes, sizes = self.shingles(TextBatch.of(tiles["text"]))
            offsets = lengths_to_offsets(sizes)
            partners = tiles["partners"].combine_chunks()
            pair_offsets = partners.offsets.to_numpy()
            tile_pos = tiles["place"].to_numpy()
            left = segment_ids(np.diff(pair_offsets))
            right = left - tile_pos[left] + partners.flatten().to_numpy()
            common = np.empty_like(left)
            for start, count in zip(*find_runs(tiles["tile"].to_numpy())):
                stop = start + count
                chunk = slice(pair_offsets[start], pair_offsets[start + count])
                sets = hashes[offsets[start] : offsets[stop]], sizes[start:stop]
                common[chunk] = _intersection_sizes(
                    *sets, tile_pos[left[chunk]], tile_pos[right[chunk]]
                )
            similar = common / (sizes[left] + sizes[right] - common) >= self.threshold
            accumulator = LinkAccumulator(tiles)
            accumulator.add(left[similar], right[similar])
            yield accumulator.findings()


def _iter_pair_batches(tiles: pa.Table) -> Iterator[np.ndarray]:
    """Yield the row index pairs to compare within each tile, in bounded batches."""
    side, (_, sizes) = tiles["side"].to_numpy(), find_runs(tiles["tile"].to_numpy())
    _, blocks = find_runs(segment_ids(sizes), side)
    tile_end = np.repeat(np.cumsum(sizes), sizes)
    block_end = np.repeat(np.cumsum(blocks), blocks)
    right_starts = np.where(side == OWN_BLOCK, np.arange(len(side)) + 1, block_end)
    counts = tile_end - right_starts
    for rows in chunk_slices(counts, _PAIRS_PER_BATCH):
        yield np.array(
            [
                segment_ids(counts[rows]) + rows.start,
                concat_ranges(right_starts[rows], counts[rows]),
            ]
        )


def _intersection_sizes(
    hashes: np.ndarray, sizes: np.ndarray, left: np.ndarray, right: np.ndarray
) -> np.ndarray:
    """Return each pair's intersection size, using bitmaps of the shingles in multiple sets."""
    _, codes = encode(hashes)
    is_shared = np.bincount(codes) > 1
    shared_mask = is_shared[codes]
    bit = (np.cumsum(is_shared) - 1)[codes[shared_mask]]
    bitmaps = np.zeros((len(sizes), is_shared.sum() // 64 + 1), np.uint64)
    word = segment_ids(sizes)[shared_mask] * bitmaps.shape[1] + (bit >> 6)
    np.add.at(bitmaps.ravel(), word, 1 << (bit & 63).view(np.uint64))
    common = np.empty_like(left)
    for chunk in chunk_slices(np.full_like(left, bitmaps[0].nbytes), MEBIBYTE):
        common[chunk] = np.bitwise_count(
            bitmaps[left[chunk]] & bitmaps[right[chunk]]
        ).sum(axis=1)
    return common


def _shared_bands(
    nodes: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    """Return one row per node and shared band, with its bucket's ``size`` and ``total`` load."""
    width = similarity.band_width
    keys = F.transform(
        F.sequence(F.lit(0), F.lit(similarity.bands - 1)),
        lambda band: F.xxhash64(
            band, F.substring("signature", band * width + 1, F.lit(width))
        ),
    )
    load = F.least(F.greatest("n_bytes", F.lit(_MIN_BYTES)), F.lit(block_bytes))
    entries = nodes.select(
        "node", load.alias("load"), F.posexplode(keys).alias("band", "bucket")
    )
    totals = F.count("*").alias("size"), F.sum("load").alias("total")
    shared_buckets = materialize(
        entries.groupBy("bucket").agg(*totals).filter("size > 1")
    )
    return materialize(entries.join(broadcast_if_small(shared_buckets), "bucket"))


def _find_hot_bucket_cliques(
    hot_buckets: DataFrame,
    nodes: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
) -> DataFrame:
    hot_nodes = nodes.join(hot_buckets.select("node").distinct(), "node")
    hot_nodes = broadcast_if_small(
        materialize(hot_nodes.select("node", "copies", *_TEXT_KEY))
    )
    texts = materialize(texts.join(hot_nodes, _TEXT_KEY).drop(*_TEXT_KEY).distinct())
    return find_cliques(hot_buckets, texts, similarity.shingles, similarity.threshold)


def _build_band_tiles(
    bands: DataFrame, nodes: DataFrame, cliques: DataFrame, block_bytes: int
) -> DataFrame:
    """Group the signatures of nodes that share a band into tiles.

    A bucket's largest clique fills its last blocks, which are compared only with the other blocks.
    """
    clique_loads = (
        bands.join(cliques, "node")
        .groupBy("bucket", "clique")
        .agg(F.sum("load").alias("load"))
    )
    largest = clique_loads.groupBy("bucket").agg(
        F.max(F.struct("load", "clique")).alias("largest")
    )
    largest_load = F.zeroifnull("largest.load")
    clique_blocks = F.ceil(largest_load / block_bytes)
    other_blocks = F.ceil((F.col("total") - largest_load) / block_bytes)
    members = (
        bands.join(broadcast_if_small(materialize(largest)), "bucket", "left")
        .filter(other_blocks > 0)
        .join(nodes.select("node", "signature"), "node")
        .join(cliques, "node", "left")
    )
    in_largest = F.col("clique") == F.col("largest.clique")
    block_id = F.when(in_largest, other_blocks + assign_block(clique_blocks)).otherwise(
        assign_block(other_blocks)
    )
    blocks = other_blocks + F.when(in_largest, 0).otherwise(clique_blocks)
    # Treat a node without a clique as a singleton clique.
    clique = F.coalesce("clique", "node").alias("clique")
    tiles = in_tiles(members, block_id, blocks, "bucket")
    return tiles.select("tile", "side", "node", clique, "band", "signature")


def _compute_clusters(
    docs: DataFrame, similarity: SimilarityConfig, block_bytes: int
) -> DataFrame:
    texts = docs.select(F.col("doc_id").cast("long").alias("id"), "text")
    texts = texts.withColumn("text_hash", F.xxhash64("text"))
    sketches = annotate_batches(
        texts, similarity.sketch, _SKETCH_SCHEMA, MEBIBYTE // 2, dropped=["text"]
    )
    is_comparable = F.col("id").isNotNull() & (F.length("fingerprint") > 0)
    fingerprint = F.when(is_comparable, F.col("fingerprint"))
    sketches = materialize(sketches.withColumn("fingerprint", fingerprint))

    first_doc = F.min(
        F.struct(F.col("id").alias("first_id"), "text_hash", "n_bytes", "signature")
    )
    nodes = sketches.filter("fingerprint IS NOT NULL").groupBy("fingerprint")
    nodes = nodes.agg(first_doc.alias("first"), F.count("*").alias("copies"))
    node = F.monotonically_increasing_id().alias("node")
    nodes = materialize(nodes.select(node, "fingerprint", "copies", "first.*"))

    texts = texts.withColumnRenamed("id", "first_id")
    with eager_shuffle_cleanup(docs.sparkSession):
        bands = _shared_bands(nodes, similarity, block_bytes)
        hot_buckets = bands.filter(F.col("size") * _MIN_BYTES > block_bytes)
        cliques = _find_hot_bucket_cliques(hot_buckets, nodes, texts, similarity)

    tiles = _build_band_tiles(bands, nodes, cliques, block_bytes).repartition("tile")
    candidates = tiles.sortWithinPartitions("tile", "side", "node")
    candidates = candidates.mapInArrow(similarity.prune, _CANDIDATE_SCHEMA)
    candidates = candidates.join(
        nodes.select("node", "copies", *_TEXT_KEY), "node"
    ).join(texts, _TEXT_KEY)
    candidates = candidates.repartition("tile").sortWithinPartitions("tile", "place")
    links = candidates.mapInArrow(similarity.verify, LINK_SCHEMA).union(
        clique_links(cliques)
    )
    return assign_clusters(sketches, nodes, ["fingerprint"], links).withColumnRenamed(
        "id", "doc_id"
    )


def cluster_by_jaccard(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_bytes: int = MEBIBYTE,
) -> DataFrame:
    """Cluster documents, returning ``doc_id``, ``n_links``, ``class_id`` and ``kept`` per row.

    ``n_links`` counts the other rows whose ``text`` is similar. ``class_id`` is the smallest id
    in the connected component, and ``kept`` is true if that is the row's own id.

    Words are split on ASCII whitespace, with A-Z lower-cased. A text with too few words forms a
    single shingle. Rows without words or with a null id have no links. Rows with duplicate ids are
    compared like any others. ``block_bytes`` sets how much text is compared at a time and does not
    affect the result.
    """
    return _compute_clusters(docs, similarity, block_bytes).select(
        "doc_id", "n_links", "class_id", "kept"
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Keep the document with the smallest id in each cluster, deduplicated by id and text."""
    key = F.struct(F.col("doc_id").cast("long").alias("doc_id"), "text_hash").alias(
        "key"
    )
    canonical_keys = (
        _compute_clusters(docs, similarity, MEBIBYTE).filter("kept").select(key)
    )
    rows = docs.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), F.struct("*").alias("row")
    )
    tiebreaker = F.col("row").dropFields("text").cast("string")
    deduplicated = deduplicate(rows.select(key, "row"), ["key"], [tiebreaker])
    return deduplicated.join(canonical_keys, "key", "left_semi").select("row.*")
