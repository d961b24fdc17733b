"""Score abusive language with a learned lexicon, fuzzy matching and the context of each match.

1. A seed lexicon is extended with words that are far more frequent in toxic than in clean examples.
2. Levenshtein automata match every corpus word against the lexicon trie. A misspelling inherits
   part of its term's weight, unless clean examples show that it is a distinct word.
3. Context cues determine whether a match is directed at someone or only quoted or reported.
4. Logistic regression converts each text's aggregated evidence to a probability. Unambiguous terms
   get a separate feature, so that one is sufficient even when other terms have benign meanings.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    encode,
    lengths_to_offsets,
    lookup_indices,
    find_runs,
    sigmoid,
)
from tripmart.llm.batches import MEBIBYTE, annotate_batches, text_batches
from tripmart.llm.examples import sample_rows
from tripmart.llm.expressions import sanitize_utf8
from tripmart.llm.levenshtein import MAX_TERM_CHARS, LexiconTrie
from tripmart.llm.text import ALPHANUMERIC, TextBatch, normalize_text
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

# Common English insults that initialize the lexicon before training.
SEED_TERMS = tuple(
    "asshole bastard bitch cretin dumbass idiot imbecile jerk loser moron scumbag stupid".split()
)
# Context cues: words that direct an insult at the reader, and words that report or discuss one.
SECOND_PERSON_WORDS = (
    "you your yourself dich dein deine toi tu vous tú eres usted".split()
)
REPORTED_SPEECH_WORDS = (
    "called means quote quoted said says slur term word wrote "
    "nannte sagte wort zitat dit mot traité dijo llamó palabra"
).split()

_LEETSPEAK_TABLE = bytes.maketrans(b"013457", b"oieast")
_CONTEXT_WORDS = 5
_QUOTE_BYTES = 300
# Base log odds that a match is abusive, followed by the adjustment for each context cue.
_PLAIN = 2.5
_ADDRESSED = 1.5
_REPORTED = -3.5
_QUOTED = -6.0
# Assumed fraction of texts containing an abusive term that are labelled toxic.
_TERM_PRECISION = 0.97
# The same fraction for terms without and with a benign meaning.
_UNEQUIVOCAL_PRECISION = 0.995
_AMBIGUOUS_PRECISION = 0.9
# Prior log odds of having no benign meaning, for seed terms and for all other matches.
_SEED_UNEQUIVOCAL, _OTHER_UNEQUIVOCAL = 3.0, -3.0
_SEED_LOG_ODDS = 8.0
_EDIT_PENALTY = 0.5
_MIN_FUZZY_CHARS = 4
# Feature names and their prior coefficients, which apply when there are no labels.
_DEFAULT_COEFFICIENTS = {
    "constant": -4.0,
    "strongest_match": 6.0,
    "unequivocal_match": 3.0,
    "all_matches": 4.0,
    "misspelt_matches": 0.0,
}
_COEFFICIENT_PRIOR_STD = 2.0


@dataclass(frozen=True)
class TrainingConfig:
    """Size limits and hyperparameters for training.

    Training samples about ``examples`` labelled texts and assumes their vocabulary contains
    ``expected_terms`` abusive words. The model keeps the ``max_terms`` most likely terms, plus the
    ``max_spellings`` most frequent words within edit distance ``max_edits`` of them.
    """

    examples: int = 30_000
    expected_terms: int = 100
    max_terms: int = 2_000
    max_spellings: int = 100_000
    max_edits: int = 1


class _TokenizedBatch:
    """A batch of texts tokenized into lowercase words, with leetspeak digits mapped to letters."""

    def __init__(self, column: pa.Array):
        self.texts = TextBatch.of(normalize_text(column))
        self.words = self.texts.words(ALPHANUMERIC)
        normalized = np.frombuffer(
            self.words.data.tobytes().translate(_LEETSPEAK_TABLE), np.uint8
        )
        vocabulary, self.codes = encode(
            replace(self.words, data=normalized).spellings()
        )
        self.vocabulary, self.rows = vocabulary.cast(pa.string()), self.words.rows()

    def abuse_chances(self, positions: np.ndarray) -> np.ndarray:
        """Estimate from context the probability that the word at each position is abusive."""
        is_addressed = self._near(positions, SECOND_PERSON_WORDS)
        is_reported = self._near(positions, REPORTED_SPEECH_WORDS)
        cue_log_odds = (
            _ADDRESSED * is_addressed
            + _REPORTED * is_reported
            + _QUOTED * self._quoted(positions)
        )
        return sigmoid(_PLAIN + cue_log_odds)

    def _near(self, positions: np.ndarray, cues: list[str]) -> np.ndarray:
        cue_cumsum = lengths_to_offsets(
            (lookup_indices(self.vocabulary, pa.array(cues)) >= 0)[self.codes]
        )
        bounds = lengths_to_offsets(self.words.counts)
        row_ids = self.rows[positions]
        start = np.maximum(positions - _CONTEXT_WORDS, bounds[row_ids])
        return (
            cue_cumsum[np.minimum(positions + _CONTEXT_WORDS + 1, bounds[row_ids + 1])]
            > cue_cumsum[start]
        )

    def _quoted(self, positions: np.ndarray) -> np.ndarray:
        """Flag words on a line starting with ``>`` or enclosed in nearby quotation marks."""
        data = self.texts.data
        starts = self.words.starts[positions]
        line_starts = np.union1d(
            self.texts.offsets, np.flatnonzero(data == ord("\n")) + 1
        )
        line_ids = np.searchsorted(line_starts, starts, "right") - 1
        quote_offsets = np.append(np.flatnonzero(data == ord('"')), len(data))
        next_quote = np.searchsorted(quote_offsets, starts)
        is_open = (
            next_quote - np.searchsorted(quote_offsets, line_starts[line_ids])
        ) % 2 == 1
        closes_nearby = quote_offsets[next_quote] < np.minimum(
            line_starts[line_ids + 1], starts + _QUOTE_BYTES
        )
        return is_open & closes_nearby | (data[line_starts[line_ids]] == ord(">"))


def _count_word_usage(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield toxic and clean document counts per word, and the distinct bigrams of toxic texts."""
    for batch in text_batches(batches, 4 * MEBIBYTE):
        tokens = _TokenizedBatch(batch["text"])
        is_toxic = batch["toxic"].to_numpy() == 1
        vocab, codes = tokens.vocabulary, tokens.codes
        doc_word_keys = np.sort(tokens.rows << 32 | codes)
        row_ids, word_ids = np.divmod(
            doc_word_keys[find_runs(doc_word_keys)[0]], 1 << 32
        )
        doc_freq = np.bincount(
            2 * word_ids + is_toxic[row_ids], minlength=2 * len(vocab)
        )
        counts = [
            vocab,
            pa.nulls(len(vocab), "string"),
            doc_freq[1::2].copy(),
            doc_freq[::2].copy(),
        ]
        pairs = np.unique((np.roll(codes, 1) << 32 | codes)[is_toxic[tokens.rows]])
        bigrams = [
            vocab.take(pairs & 0xFFFFFFFF),
            vocab.take(pairs >> 32),
            0 * pairs,
            0 * pairs,
        ]
        for columns in (counts, bigrams):
            yield pa.record_batch(columns, ["word", "previous", "toxic", "clean"])


def _label_log_likelihood_ratios(
    precision: float, baseline_precision: float
) -> np.ndarray:
    """Return the (clean, toxic) label log-likelihood ratios for ``precision`` vs. the baseline."""
    return np.log(
        [(1 - precision) / (1 - baseline_precision), precision / baseline_precision]
    )


@dataclass(frozen=True)
class ToxicityModel:
    trie: LexiconTrie
    # Prior log odds of each term, and the log-likelihood ratio from the training examples.
    term_priors: np.ndarray
    term_evidence: np.ndarray
    # (clean, toxic) document counts per word, and the log odds added by one example of each label.
    word_votes: Mapping[str, tuple[int, int]]
    vote_evidence: np.ndarray
    example_bytes: float
    max_edits: int
    coefficients: np.ndarray

    def matches(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each word's term ID (or -1) and edit distance. Short words must match exactly."""
        term_ids, edits = self.trie.nearest(words, self.max_edits)
        term_ids[
            [i for i in np.flatnonzero(edits) if len(words[i]) < _MIN_FUZZY_CHARS]
        ] = -1
        return term_ids, edits

    def features(
        self, column: pa.Array, labels: np.ndarray | None = None
    ) -> np.ndarray:
        """Build a feature matrix with one column per text.

        Pass ``labels`` for training examples to exclude each example's own label from the word
        counts (leave-one-out).
        """
        tokens = _TokenizedBatch(column)
        vocab = tokens.vocabulary.to_pylist()
        term_ids, edits = self.matches(vocab)
        label_counts = np.zeros((len(vocab), 2))
        for word_id in np.flatnonzero(term_ids >= 0):
            label_counts[word_id] = self.word_votes.get(vocab[word_id], 0)

        positions = np.flatnonzero(term_ids[tokens.codes] >= 0)
        word_ids = tokens.codes[positions]
        row_ids = tokens.rows[positions]
        matched_terms = term_ids[word_ids]
        is_fuzzy = edits[word_ids] > 0
        term_prob = sigmoid(self.term_priors + self.term_evidence)[matched_terms]
        term_prob = np.clip(
            term_prob * _EDIT_PENALTY ** edits[word_ids], 1e-9, 1 - 1e-9
        )
        prior = np.where(
            is_fuzzy,
            np.log(term_prob / (1 - term_prob)),
            self.term_priors[matched_terms],
        )
        counts = np.maximum(
            label_counts[word_ids]
            - (0 if labels is None else np.eye(2)[labels[row_ids]]),
            0,
        )
        # Penalize longer texts, which are more likely to contain a borderline word by chance.
        length_penalty = np.log(
            0.25 + np.diff(tokens.texts.offsets) / self.example_bytes
        )[row_ids]
        weights = sigmoid(
            prior + counts @ self.vote_evidence - length_penalty
        ) * tokens.abuse_chances(positions)
        is_seed = lookup_indices(tokens.vocabulary, pa.array(SEED_TERMS))[word_ids] >= 0
        unambiguous_llr = counts @ _label_log_likelihood_ratios(
            _UNEQUIVOCAL_PRECISION, _AMBIGUOUS_PRECISION
        )
        unambiguous_prob = sigmoid(
            np.where(is_seed, _SEED_UNEQUIVOCAL, _OTHER_UNEQUIVOCAL) + unambiguous_llr
        )

        # Deduplicate words within each text, keeping the highest-weighted occurrence.
        match_keys, inverse = np.unique_inverse(
            row_ids << 33 | word_ids << 1 | is_fuzzy
        )
        max_weights = np.zeros(len(match_keys))
        aggregates = np.zeros((4, len(column)))
        np.maximum.at(max_weights, inverse, weights)
        np.maximum.at(aggregates[0], match_keys >> 33, max_weights)
        np.maximum.at(aggregates[1], row_ids, weights * unambiguous_prob)
        np.add.at(aggregates[2], match_keys >> 33, max_weights)
        np.add.at(aggregates[3], match_keys >> 33, max_weights * (match_keys & 1))
        return np.array(
            [np.ones(len(column)), *aggregates[:2], *np.log1p(aggregates[2:])]
        )


def _compute_word_evidence(examples: DataFrame, label_llr: np.ndarray) -> DataFrame:
    """Compute each word's ``clean`` and ``toxic`` document counts and abuse log-likelihood ratio.

    The toxic count is capped at the number of distinct preceding words, so that duplicates of one
    toxic text do not inflate the evidence for all of its words.
    """
    usage = examples.mapInArrow(
        _count_word_usage, "word string, previous string, toxic long, clean long"
    )
    toxic = F.least(F.sum("toxic"), F.count_distinct("previous"))
    clean = F.sum("clean")
    evidence = (clean * label_llr[0] + toxic * label_llr[1]).alias("evidence")
    label_counts = clean.alias("clean"), toxic.alias("toxic")
    return materialize(usage.groupBy("word").agg(evidence, *label_counts))


def _learn_lexicon(examples: DataFrame, config: TrainingConfig) -> ToxicityModel:
    size = F.octet_length("text")
    toxic_size, mean_size = examples.agg(
        F.avg(size * F.col("toxic")), F.avg(size)
    ).first()
    # A neutral word occurs in toxic texts in proportion to their share of the total bytes.
    base_rate = float(np.clip((toxic_size or 0) / (mean_size or 1), 0.01, 0.9))
    label_llr = _label_log_likelihood_ratios(_TERM_PRECISION, base_rate)
    word_stats = _compute_word_evidence(examples, label_llr)
    doc_freq = F.col("clean") + F.col("toxic")

    prior = np.log(
        config.expected_terms / (word_stats.count() + 100 * config.expected_terms)
    )
    candidates = (F.col("evidence") + prior > -2) & (doc_freq > 1)
    candidates = word_stats.filter(candidates & (F.length("word") <= MAX_TERM_CHARS))
    candidates = candidates.orderBy(F.desc("evidence"), "word").take(config.max_terms)
    priors = {row.word: prior for row in candidates} | dict.fromkeys(
        SEED_TERMS, _SEED_LOG_ODDS
    )
    trie = LexiconTrie(list(priors))
    max_edits = config.max_edits

    def matches_lexicon(batch: pa.RecordBatch) -> list:
        return [trie.nearest(batch["text"].to_pylist(), max_edits)[0] >= 0]

    variants = annotate_batches(
        word_stats.withColumnRenamed("word", "text"), matches_lexicon, "near boolean"
    ).filter("near")
    variants = variants.orderBy(doc_freq.desc(), "text").take(config.max_spellings)
    label_counts = {row.text: (row.clean, row.toxic) for row in variants}
    label_counts |= {row.word: (row.clean, row.toxic) for row in candidates}
    return ToxicityModel(
        trie,
        np.array(list(priors.values())),
        np.array([label_counts.get(term, (0, 0)) for term in priors]) @ label_llr,
        label_counts,
        label_llr,
        mean_size or 1000.0,
        max_edits,
        np.array(list(_DEFAULT_COEFFICIENTS.values())),
    )


def _fit_coefficients(features: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Fit logistic regression by damped Newton steps, with a Gaussian prior around the defaults."""
    prior_mean = np.array(list(_DEFAULT_COEFFICIENTS.values()))
    precision = _COEFFICIENT_PRIOR_STD**-2
    coefficients = prior_mean
    for _ in range(100):
        probs = sigmoid(features @ coefficients)
        gradient = features.T @ (probs - labels) + precision * (
            coefficients - prior_mean
        )
        hessian = features.T * (probs * (1 - probs)) @ features
        step = np.linalg.solve(hessian + precision * np.eye(len(prior_mean)), gradient)
        coefficients = coefficients - step / max(1, np.abs(step).max())
    return coefficients


def fit_toxicity(
    docs: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> ToxicityModel:
    """Train on a sample of the ``docs`` whose ``doc_id`` has a ``toxic`` label of 0 or 1.

    Conflicting labels resolve to toxic. With no labels, the model uses only the seed terms.
    """
    label = F.col("toxic").cast("int")
    labels = (
        labels.filter(label.isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max(label).alias("toxic"))
    )
    labels = materialize(sample_rows(labels, config.examples, "doc_id"))
    examples = docs.select("doc_id", "text").join(broadcast_if_small(labels), "doc_id")
    examples = materialize(examples.select("toxic", sanitize_utf8()))
    model = _learn_lexicon(examples, config)

    def extract_features(batch: pa.RecordBatch) -> list:
        return list(model.features(batch["text"], batch["toxic"].to_numpy()))

    feature_schema = ", ".join(f"{name} double" for name in _DEFAULT_COEFFICIENTS)
    table = annotate_batches(
        examples, extract_features, feature_schema, 4 * MEBIBYTE, dropped=["text"]
    ).toArrow()
    features = np.column_stack(
        [table[name].to_numpy() for name in _DEFAULT_COEFFICIENTS]
    )
    return replace(
        model, coefficients=_fit_coefficients(features, table["toxic"].to_numpy())
    )


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add a ``score`` column with the probability that ``text`` is toxic, without a shuffle.

    Only ``text`` is used, and nulls are treated as empty. An existing ``score`` is replaced.
    """

    def score_batch(batch: pa.RecordBatch) -> list:
        return [sigmoid(model.coefficients @ model.features(batch["text"]))]

    inputs = docs.drop("score").select(F.struct("*").alias("row"), sanitize_utf8())
    scored = annotate_batches(
        inputs, score_batch, "score double", 4 * MEBIBYTE, dropped=["text"]
    )
    return scored.select("row.*", "score")
