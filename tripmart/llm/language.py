"""Identify page languages by combining text and metadata signals with Bayes' rule.

    P(language | page) ~ P(text | language) P(declaration | language) P(suffix | language)
                         P(language | host)

The text likelihood comes from a byte trigram model. The host prior is a leave-one-out estimate,
smoothed hierarchically towards the domain, the top-level domain (suffix) and the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tripmart.llm.arrays import lengths_to_offsets, lookup_indices, softmax
from tripmart.llm.batches import annotate_batches, text_batches
from tripmart.llm.examples import uniform_hash
from tripmart.llm.expressions import bind, sanitize_utf8
from tripmart.llm.text import TextBatch, normalize_text, build_byte_class_table
from tripmart.operators.joins import broadcast_if_small
from tripmart.sources.scratch import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 256
# Country-code TLDs, grouped by their dominant language.
LANGUAGE_SUFFIXES = {
    "de": "at de li",
    "en": "au ie nz uk us",
    "es": "ar cl es mx pe uy ve",
    "fr": "fr mc sn",
    "it": "it sm",
    "ja": "jp",
    "nl": "nl",
    "pl": "pl",
    "pt": "br pt",
    "ru": "ru",
    "zh": "cn tw",
}

_LETTERS = build_byte_class_table(rb"[a-z\x80-\xFF]")
_FEATURE_BITS = 16
_NUM_FEATURES = 1 << _FEATURE_BITS
# Uniform smoothing weight, to allow for arbitrary trigrams from names, code and quotations.
_NOISE = 0.02
_RESULT_COLUMNS = ("language", "confidence", "accepted")


def _trigrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashed byte trigrams of all padded words and the trigram count per text."""
    words = TextBatch.of(normalize_text(texts)).words(_LETTERS)
    offsets = lengths_to_offsets(words.ends - words.starts)
    letters = words.data[words.inside].astype(np.uint32)
    prev_bytes = np.roll(letters, 1)
    next_bytes = np.roll(letters, -1)
    prev_bytes[offsets[:-1]] = next_bytes[offsets[1:] - 1] = 0
    features = (
        prev_bytes << 16 | letters << 8 | next_bytes
    ) * 0x9E3779B1 >> 32 - _FEATURE_BITS
    return features.astype(np.int64), np.diff(offsets[lengths_to_offsets(words.counts)])


def _count_trigrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in text_batches(batches):
        features, counts = _trigrams(batch["text"])
        cells = np.repeat(batch["label"].to_numpy(), counts) * _NUM_FEATURES + features
        yield pa.record_batch(list(np.unique_counts(cells)), ["cell", "n"])


@dataclass(frozen=True)
class TextModel:
    """Trigram log probabilities per language. The last language (``und``) is uniform."""

    languages: tuple[str, ...]
    log_chances: np.ndarray

    def log_likelihoods(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return a text-by-language score matrix and a mask of the texts that contain letters.

        Scores are divided by 3 because overlapping trigrams count each letter three times.
        """
        features, counts = _trigrams(texts)
        starts = lengths_to_offsets(counts)[:-1]
        scores = np.zeros((len(counts), len(self.languages)))
        for language_idx, log_probs in enumerate(self.log_chances):
            sums = np.add.reduceat(
                log_probs[features], starts[counts > 0], dtype=np.float64
            )
            scores[counts > 0, language_idx] = sums / 3
        return scores, counts > 0


def fit_text_model(docs: DataFrame, examples_per_language: int = 2000) -> TextModel:
    """Fit a trigram model on about ``examples_per_language`` distinct texts per non-null ``lang``."""
    labelled = docs.select("lang", "text").filter(F.col("lang") != UNDETERMINED)
    doc_counts = (
        labelled.groupBy("lang").count().orderBy("lang").take(MAX_LANGUAGES + 1)
    )
    if len(doc_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"lang has over {MAX_LANGUAGES} values; is it a column of language codes?"
        )
    languages = [language for language, _ in doc_counts]
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    doc_count = F.get(
        F.lit([n for _, n in doc_counts]).cast("array<long>"), label.cast("int")
    )
    examples = labelled.filter(uniform_hash("text") * doc_count < examples_per_language)
    examples = examples.select(label.alias("label"), sanitize_utf8()).distinct()
    cells = examples.mapInArrow(_count_trigrams, "cell long, n long")
    cells = cells.groupBy("cell").agg(F.sum("n").alias("n")).toArrow()

    counts = np.zeros((len(languages) + 1, _NUM_FEATURES))
    counts.ravel()[cells["cell"].to_numpy()] = cells["n"].to_numpy()
    counts[counts.sum(axis=1) == 0] = 1
    probs = (1 - _NOISE) * counts / counts.sum(
        axis=1, keepdims=True
    ) + _NOISE / _NUM_FEATURES
    return TextModel((*languages, UNDETERMINED), np.log(probs).astype(np.float32))


def visible_text(html: Column) -> Column:
    """Strip comments, scripts, styles, navigation, tags and character references from HTML."""
    hidden_pattern = r"(?is)<!--.*?(?:-->|\z)|<(script|style|nav)\b.*?(?:</\1\s*>|\z)"
    return F.regexp_replace(
        F.regexp_replace(html, hidden_pattern, " "), r"<[^<>]*>|&#?\w+;", " "
    )


def declared_language(html: Column) -> Column:
    """Extract the language from ``<html lang>``, or else a content-language meta tag, if any."""
    value = r"""\s*=\s*["']?\s*([a-z]{2,3})(?![a-z])"""
    prefixes = (
        r"<html\b[^<>]*?[\s:]lang",
        r"<meta\b(?=[^<>]*content-language)[^<>]*?\scontent",
    )
    matches = [
        F.nullif(F.regexp_extract(html, f"(?i){p}{value}", 1), F.lit(""))
        for p in prefixes
    ]
    return F.lower(F.coalesce(*matches))


def extract_host(url: Column) -> Column:
    host = F.regexp_extract(
        url, r"^\s*(?:[\w+.-]*:?//)?(?:[^/?#@]*@)?([^/?#:\s]*[^/?#:\s.])", 1
    )
    return F.nullif(F.lower(host), F.lit(""))


def _suffix(host: Column) -> Column:
    return F.substring_index(host, ".", -1)


def _domain(host: Column) -> Column:
    """Return the host's last two labels, or three under a public suffix such as co.uk."""
    has_two_part_suffix = host.rlike(r"\.(ac|co|com|edu|gov|net|org)\.\w\w$")
    return F.when(has_two_part_suffix, F.substring_index(host, ".", -3)).otherwise(
        F.substring_index(host, ".", -2)
    )


@dataclass(frozen=True)
class FusionConfig:
    """Signal weights and confidence threshold for language identification.

    A declaration or TLD multiplies the odds of its language by the given factor. ``smoothing`` is
    the pseudo-count, in pages, given to the parent distribution at each level of the host prior.
    """

    declaration_odds: float = 20.0
    suffix_odds: float = 5.0
    smoothing: float = 5.0
    min_confidence: float = 0.5


def _row_likelihoods(
    signals: DataFrame, model: TextModel, config: FusionConfig
) -> DataFrame:
    """Compute normalised language likelihoods from each row's text, declaration and TLD."""
    odds = {"declared": config.declaration_odds, "regional": config.suffix_odds}

    def score_batch(batch: pa.RecordBatch) -> list:
        scores, has_letters = model.log_likelihoods(batch["text"])
        for signal, factor in odds.items():
            language_idx = lookup_indices(batch[signal], pa.array(model.languages))
            scores[language_idx >= 0, language_idx[language_idx >= 0]] += np.log(factor)
        offsets = np.arange(len(scores) + 1, dtype=np.int32) * scores.shape[1]
        return [pa.ListArray.from_arrays(offsets, softmax(scores).ravel()), has_letters]

    suffixes = [
        (tld, lang) for lang, tlds in LANGUAGE_SUFFIXES.items() for tld in tlds.split()
    ]
    suffix_map = F.create_map(*(F.lit(part) for entry in suffixes for part in entry))
    signals = signals.withColumn(
        "regional", F.try_element_at(suffix_map, _suffix(F.col("host")))
    )
    added_schema = "evidence array<double>, has_letters boolean"
    return annotate_batches(signals, score_batch, added_schema, dropped=["text", *odds])


def _aggregate_host_evidence(
    evidence: DataFrame, n_languages: int
) -> tuple[DataFrame, list[float]]:
    """Return each host's evidence totals at host, domain and TLD level, and the corpus totals."""

    def sum_arrays(column: str) -> Column:
        return F.array(*(F.sum(F.col(column)[i]) for i in range(n_languages)))

    hosts = (
        evidence.filter("has_letters")
        .groupBy("host")
        .agg(sum_arrays("evidence").alias("of_host"))
    )
    host = F.col("host")
    hosts = materialize(
        hosts.withColumns({"domain": _domain(host), "suffix": _suffix(host)})
    )
    host_totals = hosts
    for level in ("domain", "suffix"):
        totals = hosts.groupBy(level).agg(sum_arrays("of_host").alias(f"of_{level}"))
        host_totals = host_totals.join(
            broadcast_if_small(materialize(totals)), level
        ).drop(level)
    return materialize(host_totals), [
        n or 0.0 for n in hosts.agg(sum_arrays("of_host")).first()[0]
    ]


def _normalized(weights: Column) -> Column:
    def divide_by_sum(values: Column) -> Column:
        sum_expr = F.aggregate(values, F.lit(0.0), lambda acc, x: acc + x)
        return bind(
            sum_expr, lambda total: F.transform(values, lambda value: value / total)
        )

    return bind(weights, divide_by_sum)


def _posterior(corpus_totals: list[float], smoothing: float) -> Column:
    """Compute a row's posterior using a hierarchically smoothed, leave-one-out prior."""
    evidence = F.col("evidence")

    def update_prior(parent_prior: Column, totals: Column) -> Column:
        others = F.zip_with(
            F.coalesce(totals, evidence),
            evidence,
            lambda a, b: F.greatest(a - b, F.lit(0.0)),
        )
        return _normalized(
            F.zip_with(others, parent_prior, lambda n, prob: n + smoothing * prob)
        )

    levels = F.array(F.lit(corpus_totals), "of_suffix", "of_domain", "of_host")
    prior = F.aggregate(
        levels, F.lit([1 / len(corpus_totals)] * len(corpus_totals)), update_prior
    )
    return _normalized(F.zip_with(evidence, prior, lambda a, b: a * b))


def identify_languages(
    df: DataFrame,
    model: TextModel,
    text: Column,
    host: Column,
    declared: Column,
    keep: Sequence[str] = ("*",),
    config: FusionConfig = FusionConfig(),
) -> DataFrame:
    """Return the ``keep`` columns plus ``language``, its posterior ``confidence`` and ``accepted``.

    A row is rejected if its confidence is too low or its language is undetermined (``und``),
    meaning its text is null, has no letters or matches no language in the model. Null hosts and
    declarations, and languages unknown to the model, contribute no evidence. Ties are broken by
    language name. Duplicate rows reinforce each other's priors. Result columns replace any
    ``keep`` columns of the same name.
    """
    passthrough = F.struct(*keep).dropFields(*_RESULT_COLUMNS).alias("row")
    signals = [
        host.cast("string").alias("host"),
        declared.cast("string").alias("declared"),
    ]
    signals = df.select(passthrough, sanitize_utf8(text), *signals)
    evidence = materialize(_row_likelihoods(signals, model, config))
    host_totals, corpus_totals = _aggregate_host_evidence(
        evidence, len(model.languages)
    )
    scored = evidence.join(broadcast_if_small(host_totals), "host", "left")

    posterior = F.col("posterior")
    has_letters = F.col("has_letters")
    scored = scored.withColumn("posterior", _posterior(corpus_totals, config.smoothing))
    best = F.array_position(posterior, F.array_max(posterior)).cast("int")
    language = F.element_at(
        F.lit(list(model.languages)), F.when(has_letters, best).otherwise(-1)
    )
    confidence = F.when(has_letters, F.array_max(posterior)).otherwise(0.0)
    accepted = (language != UNDETERMINED) & (confidence >= config.min_confidence)
    results = zip((language, confidence, accepted), _RESULT_COLUMNS)
    return scored.select("row.*", *(value.alias(name) for value, name in results))
