"""Detect licence notices with a paragraph classifier and confirm them against templates.

A multinomial logistic regression over the word 1- to 3-grams of known notices predicts a
paragraph's licence family, or ``unknown``. It is trained on augmented notices embedded in corpus
text, with corpus paragraphs and hard negatives as the unknown class. The temperature and the
unknown-class bias are calibrated on a holdout set. A prediction is confirmed if the paragraph
contains most of the bigrams of one of the family's templates.
"""

from __future__ import annotations

import random
from collections.abc import Sequence
from dataclasses import dataclass, replace
from itertools import cycle, islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import (
    splitmix64,
    lookup_indices,
    chunk_slices,
    find_runs,
    softmax,
)
from tripmart.llm.batches import MEBIBYTE, annotate_batches
from tripmart.llm.examples import uniform_hash, sample_rows
from tripmart.llm.expressions import sanitize_utf8
from tripmart.llm.license_notices import HARD_NEGATIVES, TEMPLATES
from tripmart.llm.text import ALPHANUMERIC, TextBatch, list_array

UNKNOWN = "unknown"
_NOTICE_FIELDS = {
    "family": "string",
    "probability": "double",
    "similarity": "double",
    "confirmed": "boolean",
    "start": "long",
    "end": "long",
}
_WRAPPED_LINE_BYTES = 100
_EXAMPLE_CHARS = 2000
_EXAMPLES_PER_FAMILY = 120


def split_paragraphs(texts: TextBatch) -> TextBatch:
    """Split texts at newlines, except after hard-wrapped lines (short, with no end punctuation)."""
    data = texts.data
    breaks = np.flatnonzero(data == ord("\n"))
    starts = np.union1d(texts.offsets, breaks + 1)
    ends = breaks - (data[breaks - 1] == ord("\r"))
    length = ends - starts[np.searchsorted(starts, breaks, "right") - 1]
    wrapped = (
        (length > 0)
        & (length < _WRAPPED_LINE_BYTES)
        & ~np.isin(data[ends - 1], list(b".!?"))
    )
    return TextBatch(data, np.union1d(texts.offsets, breaks[~wrapped] + 1))


def _ngrams(texts: TextBatch) -> list[tuple[np.ndarray, np.ndarray]]:
    """Return (row indices, hashes) for word unigrams, bigrams and trigrams."""
    words = texts.words(ALPHANUMERIC)
    rows, hashes = words.rows(), words.hashes()
    ngrams, rolling_hashes = [(rows, hashes)], hashes
    for shift in (1, 2):
        rolling_hashes = splitmix64(rolling_hashes[:-1]) + hashes[shift:]
        same_row = rows[shift:] == rows[:-shift]
        ngrams.append((rows[shift:][same_row], rolling_hashes[same_row]))
    return ngrams


@dataclass(frozen=True)
class _FeatureMatrix:
    """A sparse binary text-by-n-gram matrix in coordinate (COO) format, sorted by row."""

    rows: np.ndarray
    columns: np.ndarray
    shape: tuple[int, int]

    @classmethod
    def of(cls, texts: TextBatch, vocabulary: np.ndarray) -> _FeatureMatrix:
        rows, hashes = map(np.concatenate, zip(*_ngrams(texts)))
        columns = lookup_indices(hashes, vocabulary)
        cells = np.sort((rows * len(vocabulary) + columns)[columns >= 0])
        shape = len(texts), len(vocabulary)
        return cls(*np.divmod(cells[find_runs(cells)[0]], len(vocabulary)), shape)

    def transposed(self) -> _FeatureMatrix:
        order = np.argsort(self.columns, kind="stable")
        return _FeatureMatrix(self.columns[order], self.rows[order], self.shape[::-1])

    def __matmul__(self, matrix: np.ndarray) -> np.ndarray:
        product, (starts, _) = np.zeros(
            (self.shape[0], matrix.shape[1]), "f4"
        ), find_runs(self.rows)
        product[self.rows[starts]] = np.add.reduceat(
            matrix.take(self.columns, axis=0), starts
        )
        return product

    def dense(self, rows: np.ndarray) -> np.ndarray:
        """Return the given rows as a dense matrix. ``rows`` must be in ascending order."""
        matrix = np.zeros((len(rows), self.shape[1]), "f4")
        mask = np.isin(self.rows, rows)
        matrix[np.searchsorted(rows, self.rows[mask]), self.columns[mask]] = 1
        return matrix


@dataclass(frozen=True)
class LicenseModel:
    """Classifier parameters and template bigrams. The first family is ``unknown``."""

    families: tuple[str, ...]
    vocabulary: np.ndarray
    weights: np.ndarray
    biases: np.ndarray
    template_pairs: np.ndarray
    template_families: np.ndarray

    def probabilities(self, features: _FeatureMatrix) -> np.ndarray:
        return softmax(features @ self.weights + self.biases)

    def notices(self, texts: TextBatch, min_similarity: float) -> pa.Array:
        """Return, for each text, the paragraphs classified as a known licence family."""
        paragraphs = split_paragraphs(texts)
        features = _FeatureMatrix.of(paragraphs, self.vocabulary)
        probs = self.probabilities(features)
        matches = np.flatnonzero(probs.argmax(axis=1))
        family = probs[matches].argmax(axis=1)
        similarity = np.zeros(len(matches))
        bigrams = self.template_pairs.astype(np.float32)
        for chunk in chunk_slices(np.ones_like(matches), 1024):
            overlap = (
                features.dense(matches[chunk])
                @ bigrams.T
                / bigrams.sum(axis=1, dtype=np.float64)
            )
            similarity[chunk] = (
                overlap * (self.template_families == family[chunk, None])
            ).max(axis=1)
        rows = texts.rows_at(paragraphs.offsets[matches])
        start, end = paragraphs.offsets[[matches, matches + 1]] - texts.offsets[rows]
        score_fields = [
            probs[matches, family],
            similarity,
            similarity >= min_similarity,
        ]
        fields = [pa.array(self.families).take(family), *score_fields, start, end]
        return list_array(
            rows, pa.StructArray.from_arrays(fields, list(_NOTICE_FIELDS)), len(texts)
        )


def _augment_notice(notice: str, background: Sequence[str], rng: random.Random) -> str:
    """Randomly drop a word, prepend a copyright line and surround the notice with other text."""
    words = notice.split()
    if len(words) > 5 and rng.random() < 0.3:
        del words[rng.randrange(len(words))]
    if rng.random() < 0.2:
        words.insert(0, f"Copyright (c) {rng.randint(1990, 2030)}")
    prefix, suffix = (
        rng.choice(background) if rng.random() < 0.3 else "" for _ in range(2)
    )
    return " ".join([prefix, *words, suffix])


def _train(
    features: _FeatureMatrix, labels: np.ndarray, n_families: int
) -> tuple[np.ndarray, ...]:
    """Fit an L2-regularised softmax regression with AdaGrad and return its weights and biases."""
    weights = np.zeros((features.shape[1], n_families), "f4")
    biases = np.zeros(n_families)
    accumulators = [np.full_like(weights, 1e-6), np.full_like(biases, 1e-6)]
    transposed = features.transposed()
    targets = np.eye(n_families)[labels]
    for _ in range(120):
        errors = (softmax(features @ weights + biases) - targets).astype("f4") / len(
            labels
        )
        gradients = transposed @ errors + 1e-4 * weights, errors.sum(axis=0)
        for params, gradient, sum_squares in zip(
            (weights, biases), gradients, accumulators
        ):
            sum_squares += gradient**2
            params -= 0.5 * gradient / np.sqrt(sum_squares)
    return weights, biases


def _calibrate(
    model: LicenseModel, features: _FeatureMatrix, labels: np.ndarray
) -> LicenseModel:
    """Grid-search the temperature and unknown-class bias to maximise holdout log-likelihood."""
    logits = features @ model.weights + model.biases
    is_unknown = np.eye(len(model.families))[0]

    def log_likelihood(params: tuple[float, float]) -> float:
        probs = softmax(params[0] * logits + params[1] * is_unknown)
        return np.log(probs[np.arange(len(labels)), labels] + 1e-12).sum()

    param_grid = [(2 ** (a / 4), b / 2) for a in range(-4, 7) for b in range(-6, 7)]
    scale, shift = max(param_grid, key=log_likelihood)
    biases = scale * model.biases + shift * is_unknown
    return replace(model, weights=scale * model.weights, biases=biases)


def _sample_paragraphs(docs: DataFrame, size: int) -> list[str]:
    sample = sample_rows(docs.select("text"), size, "text")
    lines = sample.select(F.explode(F.split(sanitize_utf8(), "\n")).alias("line"))
    lines = lines.filter(F.length("line") <= _EXAMPLE_CHARS).distinct()
    return [row.line for row in lines.orderBy(uniform_hash("line")).take(size)]


def fit_license_model(
    docs: DataFrame,
    templates: Sequence[tuple[str, str]] = TEMPLATES,
    background_size: int = 1500,
) -> LicenseModel:
    """Train on (family, text) ``templates`` and ``background_size`` paragraphs of ``docs``."""

    def to_text_batch(strings: Sequence[str]) -> TextBatch:
        return TextBatch.of(pa.array(strings, pa.string()))

    families = (UNKNOWN, *sorted({family for family, _ in templates}))
    template_texts = to_text_batch([text for _, text in templates])
    ngrams = [hashes for _, hashes in _ngrams(template_texts)]
    vocabulary = np.unique(np.concatenate(ngrams))
    bigrams = _FeatureMatrix.of(template_texts, vocabulary).dense(
        np.arange(len(templates))
    )
    bigrams *= np.isin(vocabulary, ngrams[1])

    # Use corpus paragraphs as unknown-class examples, excluding those similar to a template.
    sample = _sample_paragraphs(docs, background_size)
    overlap = (
        _FeatureMatrix.of(to_text_batch(sample), vocabulary)
        @ bigrams.T.copy()
        / bigrams.sum(axis=1)
    )
    background = [
        "",
        *(text for text, score in zip(sample, overlap.max(axis=1)) if score < 0.6),
    ]
    rng = random.Random(0)
    examples = [(0, text) for text in background]
    for label, family in enumerate(families):
        base_texts = [text for name, text in templates if name == family] or [
            "",
            *HARD_NEGATIVES,
        ]
        notices = islice(cycle(base_texts), _EXAMPLES_PER_FAMILY * (1 if label else 4))
        examples += [
            (label, _augment_notice(notice, background, rng)) for notice in notices
        ]
    rng.shuffle(examples)

    def encode_examples(
        subset: list[tuple[int, str]],
    ) -> tuple[_FeatureMatrix, np.ndarray]:
        labels, strings = zip(*subset)
        return _FeatureMatrix.of(to_text_batch(strings), vocabulary), np.array(labels)

    n_holdout = len(examples) // 4
    weights, biases = _train(*encode_examples(examples[n_holdout:]), len(families))
    template_families = np.array([families.index(family) for family, _ in templates])
    model = LicenseModel(
        families, vocabulary, weights, biases, bigrams > 0, template_families
    )
    return _calibrate(model, *encode_examples(examples[:n_holdout]))


def scan_licenses(
    docs: DataFrame, model: LicenseModel, min_similarity: float = 0.75
) -> DataFrame:
    """Classify each paragraph of ``text`` without a shuffle and add the following columns.

    - ``notices``: one entry per detected notice, with its ``family``, ``probability``, best
      template ``similarity``, ``confirmed`` flag, and UTF-8 byte offsets ``start`` and ``end``;
    - ``licenses``: the confirmed families, sorted;
    - ``license``: the most probable confirmed family (ties broken by name), or ``unknown``.

    Existing columns of the same name are replaced. Rows are classified independently, and null
    text is treated as empty.
    """
    notice_schema = ", ".join(
        f"{name}: {dtype}" for name, dtype in _NOTICE_FIELDS.items()
    )
    scanned = annotate_batches(
        docs,
        lambda batch: [model.notices(TextBatch.of(batch["text"]), min_similarity)],
        f"notices array<struct<{notice_schema}>>",
        MEBIBYTE // 2,
    )
    confirmed = F.filter("notices", lambda notice: notice.confirmed)
    best = F.array_min(
        F.transform(confirmed, lambda n: F.struct(-n.probability, n.family))
    )
    return scanned.withColumns(
        {
            "licenses": F.array_sort(F.array_distinct(confirmed.family)),
            "license": F.coalesce(best.family, F.lit(UNKNOWN)),
        }
    )
