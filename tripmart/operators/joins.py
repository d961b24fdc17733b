"""Joins between a large table and one that is usually, but not always, small."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, BinaryType, StringType, StructField

from tripmart.functions.values import all_of
from tripmart.sources.scratch import materialize

MAX_BROADCAST_BYTES = 32 << 20
MAX_FILTER_BYTES = 32 << 20
# Per-row overhead in a join's hash table, excluding field data.
_ROW_BYTES = 48
# A Bloom filter block is a row of eight 64-bit words; a key sets one bit in each word.
_WORDS = [f"_word{i}" for i in range(8)]
# This load gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32


def _estimate_field_bytes(field: StructField) -> Column:
    """Estimate a field's in-memory size. Nested values count as twice their JSON size."""
    value = F.col(f"`{field.name}`")
    if isinstance(field.dataType, StringType | BinaryType):
        return 16 + F.zeroifnull(F.octet_length(value)).cast("long")
    if isinstance(field.dataType, AtomicType):
        return F.lit(8)
    return 16 + 2 * F.zeroifnull(F.octet_length(F.to_json(value))).cast("long")


def fits_broadcast(side: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES) -> bool:
    """Check whether a stored or checkpointed table fits within ``max_bytes`` in memory."""
    total_bytes = F.sum(sum(map(_estimate_field_bytes, side.schema), F.lit(_ROW_BYTES)))
    return (side.agg(total_bytes).first()[0] or 0) <= max_bytes


def broadcast_if_small(
    side: DataFrame, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored or checkpointed table if it fits within ``max_bytes``.

    Larger tables get a sort-merge join hint, where adaptive execution handles skewed keys. The
    hint also prevents auto-broadcast, which relies on the much smaller compressed file size.
    """
    return F.broadcast(side) if fits_broadcast(side, max_bytes) else side.hint("merge")


def _bloom_word_masks() -> dict[str, Column]:
    """Return the bit mask that ``_hash`` sets in each word of its Bloom filter block."""
    return {
        word: F.expr(f"shiftleft(1L, int(shiftright(_hash, {6 * i}) & 63))")
        for i, word in enumerate(_WORDS)
    }


class KeySet:
    """Materialized join keys for filtering a much larger table without shuffling all of it.

    Keys that fit within ``max_bytes`` are broadcast. Otherwise a size-bounded Bloom filter is
    broadcast, and rows that pass it are verified by a shuffle join. A saturated filter sends more
    false positives to that join but never changes the result. As in any join, nulls never match.
    """

    def __init__(self, keys: DataFrame, max_bytes: int | None = None):
        is_small = fits_broadcast(
            keys, MAX_BROADCAST_BYTES if max_bytes is None else max_bytes
        )
        self._names, self._filter = keys.columns, None
        self._keys = F.broadcast(keys) if is_small else keys.hint("merge")
        if not is_small:
            max_blocks = MAX_FILTER_BYTES // (_ROW_BYTES + 8 * (1 + len(_WORDS)))
            self._blocks = max(1, min(keys.count() // _KEYS_PER_BLOCK, max_blocks))
            hashes = self._hashed(keys).select("_hash").repartition(self._block())
            words = (
                F.bit_or(mask).alias(word) for word, mask in _bloom_word_masks().items()
            )
            self._filter = F.broadcast(
                hashes.groupBy(self._block().alias("_block")).agg(*words)
            )

    def candidates(self, rows: DataFrame) -> DataFrame:
        """Return all matching rows, possibly with false positives, without a shuffle."""
        return (
            self._joined(rows, "left_semi")
            if self._filter is None
            else self._sifted(rows, True)
        )

    def matching(self, rows: DataFrame) -> DataFrame:
        """Return exactly the rows whose key is in the set (semi join)."""
        return self._joined(
            rows if self._filter is None else self.candidates(rows), "left_semi"
        )

    def others(self, rows: DataFrame) -> DataFrame:
        """Return the rows whose key is not in the set (anti join). May scan ``rows`` twice."""
        if self._filter is None:
            return self._joined(rows, "left_anti")
        return self._sifted(rows, False).union(
            self._joined(self.candidates(rows), "left_anti")
        )

    def mark(self, rows: DataFrame, name: str) -> DataFrame:
        """Add a boolean column flagging rows whose key is in the set. Keys must be distinct.

        Rows that need a shuffle join are materialized, so reading the result needs no shuffle.
        """

        def add_match_flag(df: DataFrame) -> DataFrame:
            joined = df.join(
                self._keys.withColumn(name, F.lit(True)), self._names, "left"
            )
            return joined.select(*rows.columns, F.isnotnull(name).alias(name))

        if self._filter is None:
            return add_match_flag(rows)
        unmatched = self._sifted(rows, False).withColumn(name, F.lit(False))
        return unmatched.union(materialize(add_match_flag(self.candidates(rows))))

    def _joined(self, rows: DataFrame, how: str) -> DataFrame:
        return rows.join(self._keys, self._names, how).select(rows.columns)

    def _hashed(self, rows: DataFrame) -> DataFrame:
        """Add ``_hash``, casting to the key set's types first because hashes depend on type."""
        key_columns = (
            F.col(field.name).try_cast(field.dataType) for field in self._keys.schema
        )
        return rows.withColumn("_hash", F.xxhash64(*key_columns))

    def _block(self) -> Column:
        return F.pmod(F.xxhash64("_hash"), F.lit(self._blocks))

    def _sifted(self, rows: DataFrame, keep_hits: bool) -> DataFrame:
        is_hit = all_of(
            F.col(word).bitwiseAND(mask) != 0
            for word, mask in _bloom_word_masks().items()
        )
        probed = self._hashed(rows).join(
            self._filter, self._block() == F.col("_block"), "left"
        )
        return probed.filter(F.coalesce(is_hit, F.lit(False)) == keep_hits).select(
            rows.columns
        )


def find_new_rows(
    incoming: DataFrame, stored: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Return the incoming rows whose key is not in ``stored``.

    An anti join can only broadcast its right side, which is the large one here. Finding the
    matches first lets Spark broadcast a small batch, so that ``stored`` is scanned, not shuffled.
    For a larger batch, the shuffle is mostly limited to the keys and the matching rows.
    """
    key = list(key)
    if fits_broadcast(incoming.select(key)):
        existing_keys = stored.select(key).join(
            F.broadcast(incoming.select(key)), key, "left_semi"
        )
        return incoming.join(existing_keys, key, "left_anti").select(incoming.columns)
    existing_keys = materialize(
        KeySet(incoming.select(key)).matching(stored.select(key))
    )
    return KeySet(existing_keys).others(incoming)
