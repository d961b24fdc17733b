"""Burrows-Wheeler indexes over the integer symbols of one shard, with vectorized queries."""

from __future__ import annotations

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from tripmart.llm.arrays import lengths_to_offsets, find_runs, stable_argsort


def suffix_array(text: np.ndarray) -> np.ndarray:
    """Build the suffix array of non-negative symbols by prefix doubling, re-sorting only ties."""
    size = len(text)
    rank = np.append(text.astype(np.int64) + 1, 0)
    suffixes = np.arange(size)
    tied = np.arange(size)
    depth = 1
    while len(tied):
        starts = suffixes[tied]
        next_rank = rank.take(starts + depth, mode="clip")
        keys = rank[starts] * (next_rank.max() + 1) + next_rank
        order = stable_argsort(keys)
        suffixes[tied] = starts = starts[order]
        run_starts, run_lengths = find_runs(keys[order])
        rank[starts] = np.repeat(tied[run_starts] + 1, run_lengths)
        tied = tied[np.repeat(run_lengths > 1, run_lengths)]
        depth = 2 * depth
    return suffixes


class BitVector:
    """Bit vector with constant-time rank queries."""

    def __init__(self, bits: np.ndarray):
        packed = np.packbits(bits, bitorder="little")
        self._words = np.pad(packed, (0, 8 - len(packed) % 8)).view("<u8")
        self._before = lengths_to_offsets(np.bitwise_count(self._words))

    def get(self, positions: np.ndarray) -> np.ndarray:
        return self._words[positions >> 6] >> (positions & 63).view(np.uint64) & 1 == 1

    def rank(self, positions: np.ndarray) -> np.ndarray:
        """Count the set bits before each position."""
        word = positions >> 6
        mask = (1 << (positions & 63).view(np.uint64)) - 1
        return self._before[word] + np.bitwise_count(self._words[word] & mask)


class WaveletTree:
    """Wavelet matrix for rank queries over a large alphabet, with one bit vector per level."""

    def __init__(self, symbols: np.ndarray):
        self._levels = []
        for level in range(int(symbols.max()).bit_length()):
            bits = symbols & (1 << level) != 0
            zeros = symbols.compress(~bits)
            self._levels.append((BitVector(bits), len(zeros)))
            symbols = np.concatenate([zeros, symbols.compress(bits)])
        leaves, _ = find_runs(symbols)
        self._leaf_start = np.zeros(symbols.max() + 1, np.int64)
        self._leaf_start[symbols[leaves]] = leaves

    def rank(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count each symbol's occurrences before its position. Symbols must exist in the tree."""
        for level, (bits, zeros) in enumerate(self._levels):
            ones = bits.rank(positions)
            positions = np.where(symbols >> level & 1, zeros + ones, positions - ones)
        return positions - self._leaf_start[symbols]

    def read(self, positions: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the symbol and its rank at each position."""
        symbols = np.zeros_like(positions)
        for level, (bits, zeros) in enumerate(self._levels):
            is_set = bits.get(positions)
            ones = bits.rank(positions)
            symbols += is_set * (1 << level)
            positions = np.where(is_set, zeros + ones, positions - ones)
        return symbols, positions - self._leaf_start[symbols]


class FMIndex:
    """FM-index for phrase search in a text of positive symbols (Ferragina and Manzini, 2000)."""

    def __init__(self, symbols: np.ndarray, sample_every: int = 8):
        text = np.append(symbols, 0).astype(np.int32)
        suffixes = suffix_array(text)
        self._transform = WaveletTree(text[suffixes - 1])
        self._first_row = lengths_to_offsets(np.bincount(text))
        sampled = suffixes % sample_every == 0
        self._sampled = BitVector(sampled)
        self._samples = suffixes[sampled]

    def search(self, phrases: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the first index row and match count for each zero-padded row of symbols."""
        bounds = np.tile([0, self._first_row[-1]], (len(phrases), 1))
        for column in phrases.T[::-1]:
            active = np.flatnonzero((column > 0) & (bounds[:, 0] < bounds[:, 1]))
            symbols = column[active, None]
            bounds[active] = self._first_row[symbols] + self._transform.rank(
                symbols, bounds[active]
            )
        return bounds[:, 0], bounds[:, 1] - bounds[:, 0]

    def locate(self, rows: np.ndarray) -> np.ndarray:
        """Return the text position of each index row by LF-mapping back to a sampled row."""
        positions = np.empty_like(rows)
        pending = np.arange(len(rows))
        steps = 0
        while len(rows):
            sampled = self._sampled.get(rows)
            positions[pending[sampled]] = (
                self._samples[self._sampled.rank(rows[sampled])] + steps
            )
            symbols, ranks = self._transform.read(rows[~sampled])
            rows = self._first_row[symbols] + ranks
            pending = pending[~sampled]
            steps = steps + 1
        return positions


class RunLengthIndex:
    """Run-length encoded BWT that samples the suffix array only at both ends of each run.

    This is the r-index of Gagie, Navarro and Prezza (2018), queried as in Boucher et al. (2021).
    The text consists of positive symbols, with a zero terminating each segment.
    """

    def __init__(self, text: np.ndarray):
        suffixes = suffix_array(text)
        bwt = text[suffixes - 1]
        starts, lengths = find_runs(bwt)
        self._text, self._heads = text, bwt[starts]
        self._run_ends = BitVector(bwt[:-1] != bwt[1:])
        by_symbol = stable_argsort(self._heads)
        starts = starts[by_symbol]
        lengths = lengths[by_symbol]
        self._directory = self._heads[by_symbol].astype(np.int64) << 32 | by_symbol
        # LF-mapping sends each run to consecutive rows, in this order.
        lf_offsets = lengths_to_offsets(lengths)
        self._step = np.empty_like(starts)
        self._step[by_symbol] = lf_offsets[:-1] - starts
        # The first and last row of each run after LF-mapping, and their text positions.
        self._end_rows = np.column_stack([lf_offsets[:-1], lf_offsets[1:] - 1]).ravel()
        self._samples = (
            suffixes[np.column_stack([starts, starts + lengths - 1]).ravel()] - 1
        )

    def matching_statistics(
        self, pattern: np.ndarray, starts: np.ndarray, lengths: np.ndarray, limit: int
    ) -> np.ndarray:
        """Return the longest match length starting at each pattern position, capped at ``limit``.

        The given segments of ``pattern`` are scanned right to left, vectorized across segments.
        """
        text_windows = sliding_window_view(np.pad(self._text, (0, limit)), limit)
        pattern_windows = sliding_window_view(np.pad(pattern, (0, limit)), limit)
        statistics = np.zeros(len(pattern), np.int32)
        pos = (starts + lengths)[np.argsort(-lengths)]
        row = np.zeros_like(pos)
        match_len = np.zeros_like(pos)
        for n_active in len(pos) - np.cumsum(np.bincount(lengths))[:-1]:
            pos, row = pos[:n_active] - 1, row[:n_active]
            run = self._run_ends.rank(row)
            row = row + self._step[run]
            match_len = np.minimum(match_len[:n_active] + 1, limit)
            if len(mismatches := np.flatnonzero(self._heads[run] != pattern[pos])):
                ends = self._nearest_run_ends(pattern[pos[mismatches]], run[mismatches])
                equal = (
                    text_windows[self._samples[ends]]
                    == pattern_windows[pos[mismatches]]
                )
                lcp = np.where(equal.all(axis=2), limit, equal.argmin(axis=2))
                row[mismatches] = self._end_rows[np.where(lcp[0] > lcp[1], *ends)]
                match_len[mismatches] = np.minimum(
                    match_len[mismatches], lcp.max(axis=0)
                )
            statistics[pos] = np.maximum(statistics[pos], match_len)
        return statistics

    def _nearest_run_ends(self, symbols: np.ndarray, run: np.ndarray) -> np.ndarray:
        """Return each symbol's nearest sampled run boundaries above and below ``run``."""
        below = 2 * np.searchsorted(
            self._directory, symbols.astype(np.int64) << 32 | run
        )
        return np.array([below - 1, np.minimum(below, len(self._samples) - 1)])
