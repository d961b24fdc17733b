"""Vectorised fuzzy matching of words against a lexicon, within a maximum edit distance."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tripmart.llm.arrays import (
    lengths_to_offsets,
    segment_ids,
    chunk_slices,
    concat_ranges,
    find_runs,
)

# Automaton states use one of 64 bits per word prefix, so terms must leave headroom for edits.
MAX_TERM_CHARS = 48


def _code_points(words: Sequence[str]) -> np.ndarray:
    return np.frombuffer("".join(words).encode("utf-32-le"), "<u4")


class LexiconTrie:
    """A trie of terms, with nodes numbered breadth-first so that siblings are contiguous."""

    def __init__(self, terms: Sequence[str]):
        if not all(0 < len(term) <= MAX_TERM_CHARS for term in terms):
            raise ValueError(f"a term has 1 to {MAX_TERM_CHARS} characters")
        prefixes = {term[:end] for term in terms for end in range(1, len(term) + 1)}
        prefixes = ["", *sorted(prefixes, key=lambda prefix: (len(prefix), prefix))]
        node_ids = {prefix: i for i, prefix in enumerate(prefixes)}
        parents = np.array([node_ids[prefix[:-1]] for prefix in prefixes[1:]], np.int64)
        self._n_children = np.bincount(parents, minlength=len(node_ids))
        self._first_child = lengths_to_offsets(self._n_children) + 1
        last_chars = _code_points(["\0", *(prefix[-1] for prefix in prefixes[1:])])
        self._alphabet, self._letter = np.unique_inverse(last_chars)
        self._term = np.full(len(node_ids), -1)
        self._lengths_below = np.zeros(len(node_ids), np.uint64)
        for term_idx, term in reversed(list(enumerate(terms))):
            self._term[node_ids[term]] = term_idx
            self._lengths_below[
                [node_ids[term[:n]] for n in range(len(term) + 1)]
            ] |= 1 << len(term)

    def nearest(
        self, words: Sequence[str], max_edits: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the index of each word's closest term (-1 if none) and its edit distance.

        An edit is an insertion, deletion, substitution or adjacent transposition. Ties go to the
        first term.
        """
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        candidates = np.flatnonzero(lengths <= MAX_TERM_CHARS + max_edits)
        terms = np.full(len(words), -1)
        distances = np.zeros(len(words), np.int64)
        for chunk in chunk_slices(
            np.full_like(candidates, len(self._alphabet)), 1 << 16
        ):
            indices = candidates[chunk]
            chars = _code_points([words[i] for i in indices.tolist()])
            matches = self._walk(chars, lengths[indices], max_edits)
            term, distance, word = matches[:, np.lexsort(matches)]
            best, _ = find_runs(word)
            terms[indices[word[best]]], distances[indices[word[best]]] = (
                term[best],
                distance[best],
            )
        return terms, distances

    def _walk(
        self, chars: np.ndarray, lengths: np.ndarray, max_edits: int
    ) -> np.ndarray:
        """Traverse the trie with each word's Levenshtein automaton; return (term, distance, word).

        Bit ``i`` of ``state[e]`` is set if the current path is within ``e`` edits of the word's
        first ``i`` characters (Wu and Manber, 1992). A branch is pruned when no bits are set.
        """
        char_masks = np.zeros((len(lengths), len(self._alphabet)), np.uint64)
        known = np.isin(chars, self._alphabet)
        cell = segment_ids(lengths) * char_masks.shape[1] + np.searchsorted(
            self._alphabet, chars
        )
        np.add.at(
            char_masks.ravel(),
            cell[known],
            1 << concat_ranges(1, lengths)[known].view(np.uint64),
        )
        accept_bit = 1 << lengths.view(np.uint64)
        length_masks = (accept_bit << max_edits + 1) - np.maximum(
            accept_bit >> max_edits, 1
        )

        word = np.arange(len(lengths))
        node = np.zeros(len(lengths), np.int64)
        state = np.array(
            [(2 << edits) - 1 & 2 * accept_bit - 1 for edits in range(max_edits + 1)]
        )
        pending_swaps = np.zeros_like(state[1:])
        results = []
        while len(word):
            parent = segment_ids(self._n_children[node])
            word = word[parent]
            node = concat_ranges(self._first_child[node], self._n_children[node])
            matches = char_masks.take(word * char_masks.shape[1] + self._letter[node])
            prev_state = state.take(parent, axis=1)
            state = prev_state << 1 & matches
            state[1:] |= prev_state[:-1] | prev_state[:-1] << 1
            state[1:] |= pending_swaps.take(parent, axis=1) & matches << 1
            for edits in range(max_edits):
                state[edits + 1] |= state[edits] << 1
            active = (state[-1] != 0) & (
                self._lengths_below[node] & length_masks[word] != 0
            )
            active = np.flatnonzero(active)
            word = word[active]
            node = node[active]
            state = state.take(active, axis=1)
            pending_swaps = prev_state[:-1].take(active, axis=1) << 2 & matches[active]
            accepted = np.flatnonzero(
                (self._term[node] >= 0) & (state[-1] & accept_bit[word] != 0)
            )
            distance = (state[:, accepted] & accept_bit[word[accepted]] == 0).sum(
                axis=0
            )
            results.append([self._term[node[accepted]], distance, word[accepted]])
        return np.concatenate(results, axis=1)
