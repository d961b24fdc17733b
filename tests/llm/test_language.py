"""Tests for language identification. All pages and hosts are synthetic."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import SYLLABLES, collect_by_id, random_text, table
from tripmart.llm import language

SIGNAL_SCHEMA = "doc_id long, text string, host string, declared string"


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(15)
    rows = [
        (f"{random_text(rng, 50, lang)} xyx", lang)
        for lang in SYLLABLES
        for _ in range(100)
    ]
    rows += [(None, "en"), ("no label", None)]
    return language.fit_text_model(table(spark, rows, "text string, lang string"), 40)


def identify(docs, model):
    return language.identify_languages(
        docs, model, *map(F.col, ("text", "host", "declared"))
    )


def test_identifies_unseen_texts_despite_wrong_declared_language(spark, model):
    rng = random.Random(16)
    labels = rng.choices(list(SYLLABLES), k=200)
    rows = [
        (n, random_text(rng, 12, lang).upper(), "mixed.de", "en")
        for n, lang in enumerate(labels)
    ]
    rows[0] = (
        0,
        random_text(rng, 100, "de") + random_text(rng, 100_000, labels[0]),
        None,
        None,
    )
    predictions = collect_by_id(identify(table(spark, rows, SIGNAL_SCHEMA), model))
    assert [predictions[n].language for n in range(200)] == labels
    assert all(row.accepted for row in predictions.values())


def test_each_metadata_signal_resolves_ambiguous_text(spark, model):
    rng = random.Random(17)
    signals = {
        "fr": (None, "fr"),
        "de": ("alone.example.at", None),
        "es": ("www.hola.example", None),
        "en": ("new.hello.example", None),
    }
    rows = [(n, "xyx", *signal) for n, signal in enumerate(signals.values())]
    hosts = {
        "es": "www.hola.example",
        "en": "www.hello.example",
        "fr": None,
        "de": None,
    }
    rows += [
        (-1, random_text(rng, 30, lang), host, None) for lang, host in hosts.items()
    ] * 20
    predictions = collect_by_id(
        identify(table(spark, [*rows, (9, "xyx", None, "zz")], SIGNAL_SCHEMA), model)
    )
    assert [(predictions[n].language, predictions[n].accepted) for n in range(4)] == [
        (code, True) for code in signals
    ]
    assert not predictions[9].accepted


def test_rejects_texts_with_unknown_language(spark, model):
    texts = [None, "", "12 + 3 …", "это совсем другой язык"]
    docs = table(
        spark, [(n, text, "a.de", "de") for n, text in enumerate(texts)], SIGNAL_SCHEMA
    )
    docs = docs.withColumns({"language": F.lit(1), "prior": F.lit("own")})
    predictions = identify(docs, model).select("language", "accepted", "prior")
    assert predictions.collect() == [("und", False, "own")] * 4
    assert identify(docs.limit(0), model).collect() == []
    empty_model = language.fit_text_model(table(spark, [], "text string, lang string"))
    assert identify(docs, empty_model).filter("accepted").collect() == []


def test_extracts_signals_from_html_and_url(spark):
    pages = [
        (
            "HTTPS://me@Blog.Example.DE.:80/a",
            '<HTML LANG="de-AT"><script>"</p>"</script>a&amp;b',
        ),
        (
            "example.org",
            "<meta content=fr http-equiv='Content-Language'><!-- <p>x -->c<nav>d",
        ),
        ("", "<html><p lang=es>1 < 2"),
        (None, None),
    ]
    url, html = F.col("url"), F.col("html")
    text = F.trim(F.regexp_replace(language.visible_text(html), " +", " "))
    signals = table(spark, pages, "url string, html string").select(
        language.extract_host(url), language.declared_language(html), text
    )
    assert signals.collect() == [
        ("blog.example.de", "de", "a b"),
        ("example.org", "fr", "c"),
        (None, None, "1 < 2"),
        (None, None, None),
    ]
