"""Web archives by exact round trips."""

from __future__ import annotations

import gzip
import hashlib

import pytest

from encore.llm import web_archive
from encore.llm.tables import Scratch

PAGES = [(1, "http://a.test/x y\r\nInjected: 1", "x" * 2_000), (2, "u", "x" * 2_000), (5, None, "x" * 2_000), (3, "é", None), (4, "u", ""),
         (6, "u", "short"), (7, "u", "short"), (None, "u", "x" * 2_000), (2, "u", "x" * 2_000), (8, "u", "\r\n\r\né" * 400), (9, "u", "y" * 999), (10, "u", "y" * 999)]


@pytest.fixture(scope="module")
def pages(spark):
    return spark.createDataFrame([(*p, "extra") for p in PAGES], "page_id long, url string, html string, digest string")


def test_every_page_comes_back(pages):
    got = sorted((tuple(r)[:5] for r in web_archive.archive_round_trip(pages).collect()), key=str)
    want = []
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        copy = len(payload) == 2_000 and page_id in (1, 2)
        want.append((page_id, len(payload), hashlib.sha1(payload).hexdigest(), "revisit" if copy else "response", 5 if copy else None))
    assert got == sorted(want, key=str)


def test_records_can_be_read_one_by_one_and_as_plain_gzip(spark, pages):
    scratch = Scratch(spark, "archive-test")
    index = scratch.save(web_archive.write_archives(pages, f"{scratch.folder}/archives"), "index")
    some = web_archive.read_records(index.where("page_id in (5, 8)")).collect()
    assert {r.page_id: r.payload.decode() for r in some} == {5: "x" * 2_000, 8: "\r\n\r\né" * 400}
    for (file,) in index.select("file").distinct().collect():
        with gzip.open(file.removeprefix("file://")) as whole:
            text = whole.read()
        assert text.startswith(b"WARC/1.1\r\n") and text.count(b"WARC/1.1\r\n") == index.where(index.file == file).count()
        assert b"\nInjected" not in text


def test_neighbouring_ranges_are_read_together():
    rows = [("a", 0, 10), ("a", 10, 5), ("a", 100, 5), ("a", 10_000_000, 5), ("b", 0, 5)]
    assert [(f, a, b, len(r)) for f, a, b, r in web_archive._ranges(iter(rows))] == [("a", 0, 105, 3), ("a", 10_000_000, 10_000_005, 1), ("b", 0, 5, 1)]


def test_empty_table(pages):
    assert web_archive.archive_round_trip(pages.limit(0)).count() == 0
