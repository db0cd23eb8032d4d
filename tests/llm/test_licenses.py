"""Licence scans against a word-by-word search, and licence expressions worked out by hand."""

import re

import pytest
from hypothesis import given
from hypothesis import strategies as st

from ordermart.llm.licenses import NOTICES, evaluate, scan, scan_licences

#: Texts made up for the test.
TEXTS = [
    "", "Released under the MIT License.", "mit\n\tLicense, MIT-license; mit licensee Mit  LICENSE",
    "GNU Lesser General Public License and the Apache license", "é MIT license x ü", "General public General Public License" * 3,
]


def plain_places(text):
    lowered = "".join(c.lower() if "A" <= c <= "Z" else c for c in text)
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    found = [(i, label) for phrase, label in NOTICES.items() for i in range(len(words)) if words[i : i + len(phrase.split())] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(found), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


@pytest.mark.parametrize("text", TEXTS)
def test_places_match_a_plain_search(text):
    assert scan(text)[:5] == plain_places(text)


@pytest.mark.parametrize(
    ("expression", "value", "labels"),
    [
        ("MIT", 0.25, {"mit"}),
        ("GPL-2.0-only OR MIT AND CC-BY-NC-4.0", 0.75, {"gpl", "mit", "cc-by-nc"}),
        ("(GPL-2.0-only OR MIT) AND LGPL-3.0", 0.5, {"gpl", "mit", "lgpl"}),
        ("GPL-2.0-only WITH Classpath-exception-2.0", 0.5, {"gpl"}),
        ("MIT OR", 1.0, {"mit"}),
        ("(MIT", 1.0, {"mit"}),
        ("", 1.0, set()),
        ("Some-Own-Terms", 1.0, set()),
    ],
)
def test_expressions(expression, value, labels):
    assert evaluate(expression) == (value, labels)


@pytest.mark.parametrize(
    ("text", "labels", "score"),
    [
        # Beginnings of well-known licence texts, and notices made up for the test.
        ("All rights reserved. Redistribution and use in source and binary forms, with or without", "bsd", 0.25),
        ("under the terms of the GNU Lesser General Public License", "gpl,lgpl", 0.5),
        ("GNU Lesser General Public License, or the GNU General Public License", "gpl,lgpl", 0.75),
        ("MIT License. All rights reserved.", "mit,proprietary", 1.0),
        ("All rights reserved.", "proprietary", 1.0),
        ("Creative Commons Attribution-NonCommercial 4.0", "cc-by-nc", 1.0),
        ("/* SPDX-License-Identifier: MIT */ All rights reserved", "mit", 0.25),
        ("License-Expression: MIT AND (Apache-2.0 OR GPL-2.0-only)\r\nName: x", "apache,gpl,mit", 0.25),
        ("# spdx-license-identifier: ISC\n# SPDX-License-Identifier: MPL-2.0", "isc,mpl", 0.5),
        ("SPDX-License-Identifier", "", 0.0),
    ],
)
def test_the_binding_notice_sets_the_score(text, labels, score):
    assert scan(text)[5:] == (labels, score)


@given(st.lists(st.sampled_from(["MIT", "license", "General", "public", "apache", "é", "-", "\n", "licensed", "cc0"]), max_size=60))
def test_places_match_a_plain_search_on_any_words(words):
    assert scan(" ".join(words))[:5] == plain_places(" ".join(words))


def test_a_very_long_text():
    text = "word, " * 300_000 + "MIT License" + " word" * 300_000
    assert scan(text)[:4] == (600_002, 1, 300_000, 300_000)


def test_tags_and_tables(spark):
    rows = [(1, "# SPDX-License-Identifier: GPL-3.0-or-later OR MIT\ncode", 9), (2, None, 9), (2, None, 9)]
    found = {r.doc_id: r for r in scan_licences(spark.createDataFrame(rows, "doc_id long, text string, score int")).collect()}
    assert (found[1].labels, found[1].score, found[1].n_base) == ("gpl,mit", 0.25, 0)
    assert (found[2].n_words, found[2].first_word, found[2].labels, found[2].score) == (0, None, "", 0.0)
    assert scan_licences(spark.createDataFrame([], "doc_id long, text string")).count() == 0
