"""Quality scores by held-out accuracy, and rules against plain counts and exact bounds."""

from __future__ import annotations

import random
import re
from collections import Counter
from itertools import pairwise, product
from math import comb

import numpy as np
import pyarrow as pa
import pytest

from encore.llm import line_quality, quality_rules
from encore.llm.textblocks import blocks
from tests.llm.texts import ODD_TEXTS, documents, sentence


def text(rng: random.Random, good: bool) -> str:
    lines = [sentence(rng, rng.randrange(5, 15)).capitalize() + "." for _ in range(rng.randrange(2, 9))]
    if not good:  # made-up junk: marks behind words, shouting, one word over and over
        spoil = rng.choice([lambda s: s.replace(" ", "$$$ "), lambda s: s.upper().replace(" ", "!! "), lambda s: " ".join([s.split()[0]] * 12)])
        first = rng.randrange(len(lines))
        lines[first:] = map(spoil, lines[first:])
    return "\n".join(lines)


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(8)
    marks = [rng.random() < 0.7 for _ in range(900)]
    docs = documents(spark, [text(rng, m) for m in marks] + ODD_TEXTS).cache()
    labels = spark.createDataFrame([(k, int(m), 0) for k, m in enumerate(marks, 1)] + [(None, 1, 0), (5, None, 0), (99_999, 1, 1)],
                                   "doc_id long, quality int, toxic int")
    return docs, labels, dict(enumerate(marks, 1))


def test_scores_of_held_out_documents(corpus):
    docs, labels, marks = corpus
    rows = line_quality.score_quality(docs, labels).collect()
    assert len(rows) == docs.count() and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.7) for r in rows)
    tested = [r for r in rows if r.held_out and r.doc_id in marks]
    assert len(tested) > 150 and np.mean([r.predicted == marks[r.doc_id] for r in tested]) > 0.9
    kept = line_quality.keep_good(docs, labels)
    assert kept.columns == docs.columns and {r.doc_id for r in kept.collect()} == {r.doc_id for r in rows if r.predicted}


def test_labels_of_held_out_documents_do_not_matter(corpus):
    docs, labels, _ = corpus
    turned = labels.selectExpr("doc_id", "case when crc32(cast(cast(doc_id as string) as binary)) % 4 = 2 then 1 - quality else quality end as quality")
    a, b = ({r.doc_id: r.score for r in line_quality.score_quality(docs.limit(50), x).collect()} for x in (labels, turned))
    assert a == b


def test_marginals_equal_the_sum_over_all_labelings():
    rng = np.random.default_rng(4)
    energies, tie = rng.normal(size=6), 0.8
    weights = {y: np.exp(sum(e for e, on in zip(energies, y) if on) + tie * sum(a == b for a, b in pairwise(y))) for y in product((0, 1), repeat=6)}
    total = sum(weights.values())
    good, equal = line_quality.marginals(energies, np.array([0, 6]), tie)
    assert np.allclose(good, [sum(w for y, w in weights.items() if y[t]) / total for t in range(6)])
    assert np.isclose(equal, sum(w * sum(a == b for a, b in pairwise(y)) for y, w in weights.items()) / total)


def test_no_labels_and_no_documents(corpus):
    docs, labels, _ = corpus
    assert {r.score for r in line_quality.score_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert line_quality.score_quality(docs.limit(0), labels).count() == 0
    rows = quality_rules.judge(docs, labels.limit(0)).collect()
    assert all(r.kept != r.base_failed for r in rows)
    assert quality_rules.judge(docs.limit(0), labels).count() == 0


def plain_counts(text: str) -> tuple[int, ...]:
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    often = Counter(windows)
    repeated = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 8)}
    lines = text.split("\n")
    copies = sum(line in lines[:i] for i, line in enumerate(lines) if re.search(r"[^\x20\x09-\x0D]", line))
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), copies, len(repeated)


def test_counts_equal_plain_ones():
    rng = random.Random(6)
    texts = [t or "" for t in ODD_TEXTS] + ["".join(rng.choices(["a", "b ", " ", "\n", "#", "é", "\t", "a b\n"], k=rng.randrange(120))) for _ in range(400)]
    got = np.concatenate([quality_rules.text_counts(b) for _, _, b in blocks(pa.array(texts), 500)])
    assert [tuple(r) for r in got.tolist()] == [plain_counts(t) for t in texts]


@pytest.mark.parametrize("k, n, p", [(0, 10, 0.1), (3, 10, 0.1), (9, 10, 0.5), (10, 10, 0.5), (40, 1000, 0.05)])
def test_binomial_tail(k, n, p):
    assert np.isclose(quality_rules.chance_of_at_most(k, n, p), sum(comb(n, i) * p**i * (1 - p)**(n - i) for i in range(k + 1)))


def test_cutoffs_keep_their_guarantee():
    """Where every cutoff would lose too many good documents, one may be chosen by chance only."""
    rng, wrong = np.random.default_rng(7), 0
    for _ in range(200):
        good, bad = rng.integers(0, 100, 3_000), rng.integers(60, 100, 3_000)
        rows = [("en", 0, int(v), True, int(n)) for v, n in zip(*np.unique(good, return_counts=True))]
        rows += [("en", 0, int(v), False, int(n)) for v, n in zip(*np.unique(bad, return_counts=True))]
        cut = quality_rules.select_cutoffs(rows, 1, risk=0.2).get("en", [99])[0]
        wrong += (99 - min(cut, 99)) / 100 > 0.2 / len(quality_rules.RULES)
    assert wrong <= 200 * quality_rules.ERROR


def test_rules_reject_what_labels_show_to_be_bad():
    rows = [("en", 0, 0, True, 2_000), ("en", 0, 50, False, 300), ("fr", 0, 0, True, 30), ("fr", 0, 50, False, 30)]
    cutoffs = quality_rules.select_cutoffs(rows, 2)
    assert 0 <= cutoffs["en"][0] < 50 and "fr" not in cutoffs  # too few labels prove nothing
