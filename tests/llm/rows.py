"""Helpers for building small test DataFrames. All text is synthetic."""

from __future__ import annotations

import random
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, Row, SparkSession

from tripmart.sources.inline import inline_table

TEXT_SCHEMA = "doc_id long, text string"
# Syllables for four synthetic languages.
SYLLABLES = {
    "en": "th he in er an re on at nd ing wh sh ble ly".split(),
    "de": "sch ung keit ich ver ge be tz pf ä ö ü ß ein".split(),
    "fr": "eau eux é è ê oi ou que ment elle ç ier ai".split(),
    "es": "ción ñ os as ado ll rr ez í ó ue ja ga".split(),
}


def words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[language], k=rng.randint(1, 4)))
        for _ in range(count)
    ]


def random_text(rng: random.Random, count: int, language: str = "en") -> str:
    return " ".join(words(rng, count, language))


def table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str = TEXT_SCHEMA
) -> DataFrame:
    return inline_table(spark, rows, schema)


def collect_by_id(df: DataFrame, id_col: str = "doc_id") -> dict[int, Row]:
    return {row[id_col]: row for row in df.collect()}


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
