"""Licence scans: notices and identifier tags by Aho-Corasick, expressions by a shunting yard.

One automaton finds notice phrases among the words of a text, whatever stands between the words;
another finds tags that announce a licence expression. An expression such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND Apache-2.0`` is then evaluated: its
licences become labels, and its value is how freely the text may be used.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from typing import NamedTuple

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from encore.llm.tables import read_table
from encore.llm.textblocks import text_array

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {"mit license": "mit", "apache license": "apache", "general public license": "gpl"}

#: Further notices.
NOTICE_PHRASES = {
    "affero general public license": "agpl",
    "lesser general public license": "lgpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "permission is hereby granted free of charge": "mit",
    "isc license": "isc",
    "creative commons": "cc",
    "licensed under cc by": "cc",
    "creative commons zero": "cc0",
    "dedicated to the public domain": "unlicense",
    "all rights reserved": "proprietary",
}

#: What announces a licence expression, up to the end of its line.
TAGS = ("spdx-license-identifier:", "license-expression:")

#: How freely a text under a licence may be used; others count as UNKNOWN.
FREEDOM = {"mit": 1.0, "apache": 1.0, "bsd": 1.0, "isc": 1.0, "cc0": 1.0, "unlicense": 1.0, "cc": 0.7,
           "lgpl": 0.6, "mpl": 0.6, "epl": 0.6, "gpl": 0.3, "agpl": 0.2, "proprietary": 0.0}
UNKNOWN = 0.1
#: An exception frees the use of a licence at least to this.
EXCEPTION = 0.6

# Every ASCII byte but letters and digits separates words; A-Z are lowered.
_WORDS = bytes(b + 32 if 65 <= b <= 90 else b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
_LOWERED = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_BINDING = {"or": 1, "and": 2, "with": 3}


class Terms(NamedTuple):
    """The licences that an expression names, and how freely it lets a text be used."""

    labels: frozenset[str]
    freedom: float


def _licence(identifier: str) -> Terms:
    family = identifier.rstrip("+").split("-")[0]
    return Terms(frozenset([family]), FREEDOM.get(family, UNKNOWN))


def _apply(operator: str, left: Terms, right: Terms) -> Terms:
    if operator == "with":  # the right side names an exception, not a licence
        return Terms(left.labels, max(left.freedom, EXCEPTION))
    choose = max if operator == "or" else min
    return Terms(left.labels | right.labels, choose(left.freedom, right.freedom))


def evaluate(expression: str) -> Terms | None:
    """The terms of a licence expression in any case, or None if it is not well formed.

    ``with`` binds closest, then ``and``, then ``or``; equal operators apply from the left.
    """
    values: list[Terms] = []
    waiting: list[str] = []

    def settle(binding: int) -> None:
        while waiting and _BINDING.get(waiting[-1], 0) >= binding:
            right, left = values.pop(), values.pop()
            values.append(_apply(waiting.pop(), left, right))

    operand_next = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if operand_next != (token == "(" or token not in _BINDING and token != ")"):
            return None
        if token == "(":
            waiting.append(token)
        elif token == ")":
            settle(1)
            if not waiting:
                return None
            waiting.pop()
        elif token in _BINDING:
            settle(_BINDING[token])
            waiting.append(token)
            operand_next = True
        elif re.fullmatch(r"[a-z0-9.:+-]*[a-z0-9][a-z0-9.:+-]*", token):
            values.append(_licence(token))
            operand_next = False
        else:
            return None
    if operand_next:
        return None
    settle(1)
    return None if waiting else values[0]


class Scan(NamedTuple):
    n_words: int
    n_base: int
    first_word: int | None
    last_word: int | None
    base_labels: str
    labels: str
    score: float


@lru_cache(maxsize=1)
def _automata() -> tuple[ahocorasick.Automaton, ahocorasick.Automaton]:
    phrases, tags = ahocorasick.Automaton(), ahocorasick.Automaton()
    for phrase, label in (BASE_PHRASES | NOTICE_PHRASES).items():
        phrases.add_word(f" {phrase} ", (len(phrase), label, phrase in BASE_PHRASES))
    for tag in TAGS:
        tags.add_word(tag, tag)
    phrases.make_automaton()
    tags.make_automaton()
    return phrases, tags


def scan_text(text: str) -> Scan:
    """All licence notices of one text. Words are runs of letters, digits and non-ASCII characters."""
    phrases, tags = _automata()
    raw = text.encode()
    words = raw.translate(_WORDS).split()
    joined = b" %b " % b" ".join(words)
    places, base, labels, freedom = [], set(), set(), []
    counted, at = 0, 0
    for end, (size, label, is_base) in phrases.iter(joined.decode("latin-1")):
        start = end - size - 1
        if is_base:
            # Base phrases end in order, so each blank is counted once.
            blanks = joined.count(b" ", at, end)
            counted, at = counted + blanks, end
            places.append(counted - joined.count(b" ", start, end))
            base.add(label)
        labels.add(label)
        freedom.append(FREEDOM[label])
    lowered = raw.translate(_LOWERED).decode("latin-1")
    for end, _ in tags.iter(lowered):
        line_end = lowered.find("\n", end)
        line = lowered[end + 1:line_end if line_end >= 0 else len(lowered)]
        terms = evaluate(line.rstrip().removesuffix("*/").removesuffix("-->"))
        if terms:
            labels |= terms.labels
            freedom.append(terms.freedom)
    return Scan(len(words), len(places), min(places, default=None), max(places, default=None),
                ",".join(sorted(base)), ",".join(sorted(labels)), min(freedom, default=0.0))


def scan_licences(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text) its licence notices.

    ``n_words`` counts words; ``n_base`` the places of the base phrases, the smallest and largest of
    which are ``first_word`` and ``last_word`` (words from 0, null without any). ``base_labels`` and
    ``labels`` are sorted and joined by commas. ``score`` is how freely the text may be used, by
    its strictest notice: 1 without conditions, 0 not at all or without any notice. Malformed
    expressions give no labels. Null texts count as empty ones; repeated rows are each returned,
    an empty table gives no rows, other columns are not read.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]
        for batch in batches:
            found = [scan_text(t.as_py()) for t in text_array(batch["text"])]
            columns = zip(*found) if found else [[]] * len(kinds)
            yield pa.record_batch([batch["doc_id"], *(pa.array(c, k) for c, k in zip(columns, kinds))], ["doc_id", *Scan._fields])

    return documents.select("doc_id", "text").mapInArrow(
        scan, "doc_id long, n_words long, n_base long, first_word long, last_word long, "
              "base_labels string, labels string, score double")


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices of the documents table."""
    return scan_licences(read_table(spark, data_dir, "documents"))
