"""Licence scans against a plain search of word sequences."""

from __future__ import annotations

import random
import re

import pytest

from encore.llm.licences import BASE_PHRASES, evaluate, scan_licences, scan_text
from tests.llm.texts import ODD_TEXTS, documents


def plain(text: str):
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text))
    found = [(i, label) for phrase, label in BASE_PHRASES.items() for i in range(len(words)) if words[i:i + phrase.count(" ") + 1] == phrase.split()]
    places = [i for i, _ in found]
    return len(words), len(places), min(places, default=None), max(places, default=None), ",".join(sorted({x for _, x in found}))


def test_places_of_phrases(spark):
    rng = random.Random(1)
    parts = ["mit", "MIT ", "license", " License", "apache", "general", "public", " ", "\n", "-", "é", "\xa0", "　", "x", ", ", "lesser "]
    texts = ODD_TEXTS + ["".join(rng.choice(parts) + rng.choice(["", " "]) for _ in range(rng.randrange(16))) for _ in range(3_000)]
    rows = scan_licences(documents(spark, texts)).collect()
    assert len(rows) == len(texts)
    for r in rows:
        text = texts[r.doc_id - 1] or ""
        assert tuple(r)[1:6] == plain(text), text
        assert set(filter(None, r.base_labels.split(","))) <= set(r.labels.split(",")) and 0 <= r.score <= 1
    assert scan_licences(documents(spark, texts[:1]).limit(0)).count() == 0


@pytest.mark.parametrize("expression, labels, freedom", [
    ("MIT", {"mit"}, 1.0),
    ("MIT OR GPL-2.0-only AND Apache-2.0", {"mit", "gpl", "apache"}, 1.0),
    ("(MIT OR GPL-2.0-only) AND GPL-3.0+", {"mit", "gpl"}, 0.3),
    ("GPL-2.0-only WITH Classpath-exception-2.0", {"gpl"}, 0.6),
    ("((ISC))", {"isc"}, 1.0),
    ("Unheard-Of-1.0 AND MIT", {"unheard", "mit"}, 0.1),
])
def test_expressions(expression, labels, freedom):
    assert evaluate(expression) == (labels, freedom)


@pytest.mark.parametrize("expression", ["", "MIT OR", "AND MIT", "(MIT", "MIT)", "()", "MIT MIT", "MIT OR (", "***"])
def test_malformed_expressions(expression):
    assert evaluate(expression) is None


def test_tags_add_labels():
    found = scan_text("/* SPDX-License-Identifier: MIT OR Apache-2.0 */\nReleased under the BSD license.")
    assert (found.labels, found.base_labels, found.score) == ("apache,bsd,mit", "", 1.0)
