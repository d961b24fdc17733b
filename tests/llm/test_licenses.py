"""Tests for license detection. All copyright holders are fictional."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import random_text, table
from tripmart.llm.license_notices import TEMPLATES
from tripmart.llm.licenses import fit_license_model, scan_licenses

HELD_OUT_NOTICES = [
    (
        "MIT",
        "This project is made available under the MIT license; see the file COPYING.",
    ),
    ("Apache", "The code is licensed under Apache License, Version 2.0"),
    ("CC-BY-NC-SA", "Photos licensed under CC BY-NC-SA 4.0 unless noted."),
    ("CC-BY", "Text is available under CC BY 4.0!"),
    ("Proprietary", "© 2021 Example Widgets Ltd. ALL RIGHTS RESERVED"),
    ("GPL", "// SPDX-License-Identifier: GPL-2.0-or-later"),
    (
        "LGPL",
        "# This library is free software; you can redistribute it and/or\r\n"
        "# modify it under the terms of the GNU Lesser General Public\r\n"
        "# License as published by the Free Software Foundation.",
    ),
    ("unknown", "Licensed under the Artistic License."),
    (
        "unknown",
        "Taxis are licensed under city rules, and some rights are reserved to all.",
    ),
    ("unknown", "The MIT campus is open to the general public."),
]


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(20)
    texts = [
        f"{random_text(rng, 30)} under the and of.\nAll rights reserved."
        for _ in range(300)
    ]
    return fit_license_model(table(spark, enumerate([*texts, None])))


@pytest.mark.parametrize(
    "examples", [TEMPLATES, HELD_OUT_NOTICES], ids=["templates", "unseen"]
)
def test_classifies_notices_by_license_family(spark, model, examples):
    scanned = scan_licenses(table(spark, examples, "family string, text string"), model)
    assert scanned.filter("license != family").collect() == []


def test_finds_all_notices_and_offsets_in_long_text(spark, model):
    notices = ["Released under the MIT License.\n", "Tous droits réservés."]
    text = f"{random_text(random.Random(21), 100_000, 'fr')}.\n{notices[0]}Sure.\n\n{notices[1]}"
    row = scan_licenses(table(spark, [(1, text)]), model).first()
    assert row.licenses == ["MIT", "Proprietary"]
    assert [
        text.encode()[notice.start : notice.end].decode() for notice in row.notices
    ] == notices


def test_license_is_unknown_when_no_template_confirms_prediction(spark, model):
    row = scan_licenses(table(spark, [(1, "Mozilla Public License")]), model).first()
    assert [(notice.family, notice.confirmed) for notice in row.notices] == [
        ("MPL", False)
    ]
    assert (row.license, row.licenses) == ("unknown", [])


def test_handles_nulls_duplicates_column_collisions_and_empty_input(spark):
    docs = table(
        spark, [(None, None), (1, ""), (2, "\n"), *[(3, "All rights reserved.")] * 2]
    )
    empty_corpus_model = fit_license_model(docs.limit(0))
    scanned = scan_licenses(
        docs.withColumns({"license": F.lit(1), "notices": F.lit(2)}), empty_corpus_model
    )
    assert [row.license for row in scanned.collect()] == ["unknown"] * 3 + [
        "Proprietary"
    ] * 2
    assert scan_licenses(docs.limit(0), empty_corpus_model).collect() == []
