"""Token counts, byte-level BPE and packing against the tokenizer libraries."""

from __future__ import annotations

import base64
import hashlib
import random
import zlib
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from tokenizers import Tokenizer

from encore.llm import bpe, byte_bpe, bytelevel, packing, token_counts
from encore.llm.bytelevel import PATTERN, load_vocabulary, tokenizer_file
from tests.llm.texts import ODD_TEXTS, TWINS, documents, sentence

JSON, RANKS = tokenizer_file("byte_bpe_50k.json"), tokenizer_file("byte_bpe_multi_50k.tiktoken")


@pytest.fixture(scope="module")
def texts():
    rng = random.Random(3)
    pieces = ["'s", "'ll", " ", "  ", "\n", "\t", "\r\n", "é", "ß", "東", "a", "The", " the", "ing", "!", "$$", "9", "\xa0", " ", "<|endoftext|>", "😀"]
    return ODD_TEXTS + TWINS + ["".join(rng.choices(pieces, k=rng.randrange(1, 60))) for _ in range(300)] + [sentence(rng, 900)] * 2


def test_counts_of_every_prefix(spark, texts):
    library = Tokenizer.from_file(JSON)
    docs = documents(spark, texts)
    rows = {r.doc_id: r for r in token_counts.token_counts(docs, JSON, limit=9, keep_prefixes=True).collect()}
    assert len(rows) == len(texts)
    for k, text in enumerate(texts, 1):
        text, row = text or "", rows[k]
        count = len(library.encode(text, add_special_tokens=False).ids)
        assert (row.n_bytes, row.n_tokens, row.over_limit) == (len(text.encode()), count, count > 9)
        sums = np.cumsum(np.frombuffer(row.prefix_steps, np.int8))
        if len(text) < 200 and "<|" not in text:
            assert sums.tolist() == [len(library.encode(text[:n], add_special_tokens=False).ids) for n in range(1, len(text) + 1)]
            assert row.fitting_chars == max([n for n, c in enumerate(sums, 1) if c <= 9], default=0)


def test_encoding_equals_the_library_and_decodes_back(spark, texts):
    with open(RANKS, "rb") as lines:
        ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, lines)}
    library = tiktoken.Encoding("test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    rows = {r.doc_id: tuple(r)[1:] for r in byte_bpe.round_trip_digests(documents(spark, texts), RANKS).collect()}
    for k, text in enumerate(texts, 1):
        ids = library.encode_ordinary(text or "")
        assert rows[k] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256((text or "").encode()).hexdigest())


def test_merge_queue_equals_the_library_and_decodes_back(spark, texts):
    library = Tokenizer.from_file(JSON)
    docs = documents(spark, texts)
    rows = {r.doc_id: tuple(r)[1:] for r in bpe.round_trip_digests(docs, JSON).collect()}
    for k, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids
        decoded = library.decode(ids, skip_special_tokens=False)
        assert rows[k] == (len(ids), hashlib.sha256(",".join(map(str, ids)).encode()).hexdigest(), hashlib.sha256(decoded.encode()).hexdigest())
    lists = [None, [], [50256, 220], [255, 255], [10**6, 40], [None, 40]]
    decoded = bpe.decode(spark.createDataFrame(list(enumerate(lists)), "doc_id long, ids array<int>"), JSON).orderBy("doc_id").collect()
    known = [[i for i in ids or [] if i is not None and i < 50257] for ids in lists]
    assert [r.decoded for r in decoded] == [library.decode(ids, skip_special_tokens=False) for ids in known]


def test_words_of_one_hash_are_told_apart(monkeypatch):
    monkeypatch.setattr("encore.llm.bytelevel.span_hashes", lambda points, starts, ends: (ends - starts).astype(np.uint64) % np.uint64(3))
    table = bpe.MergeTable(JSON)
    words = bytelevel.WordIds(lambda new: [table.encode(w) for w in new])
    text = "some words of one length more or less, some words again"
    (_, _, cut), = bytelevel.pretoken_blocks(pa.array([text]))
    rows = words.look_up(cut)
    assert [i for r in rows for i in words.ids[words.first[r]:words.first[r] + words.count[r]]] == Tokenizer.from_file(JSON).encode(text).ids


def test_perfect_hash_gives_every_token_a_slot_of_its_own():
    words = byte_bpe.WholeWords(load_vocabulary(RANKS).ranks)
    assert sorted(words.slot(words.keys).tolist()) == list(range(len(words.keys)))


@pytest.mark.parametrize("window", [16, 100])
def test_packing_holds_every_id_once(spark, texts, window):
    library = Tokenizer.from_file(JSON)
    rows = packing.pack(documents(spark, texts), JSON, window=window, keep_ids=True).collect()
    held, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        held[r.doc_id].append(r)
        sequences[r.sequence_id].append(r)
        assert zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32 and len(r.ids) == r.length
    total = 0
    for k, text in enumerate(texts, 1):
        ids = library.encode(text or "", add_special_tokens=False).ids + [1]
        pieces = sorted(held[k], key=lambda r: r.start)
        assert [i for r in pieces for i in r.ids] == ids and all(r.doc_tokens == len(ids) for r in pieces)
        total += len(ids)
    for pieces in sequences.values():
        end = 0
        for r in sorted(pieces, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= window
    assert len(sequences) <= total / window * 1.05 + 2


def test_least_squares_fill_windows_exactly():
    rng = np.random.default_rng(0)
    histogram = np.zeros(101, np.int64)
    np.add.at(histogram, rng.integers(1, 101, 5_000), 1)
    places = packing.plan(histogram, 100)
    assert np.array_equal(np.bincount(places[:, 0], places[:, 2] - places[:, 1], 101).astype(int), histogram)
    sequences = int((places[:, 3] + places[:, 2] - places[:, 1]).max())
    assert sequences <= (histogram * np.arange(101)).sum() / 100 * 1.01 + 2


def test_empty_tables(spark):
    none = documents(spark, ["x"]).limit(0)
    assert token_counts.token_counts(none, JSON).count() == 0
    assert byte_bpe.round_trip_digests(none, RANKS).count() == 0
    assert bpe.round_trip_digests(none, JSON).count() == 0
    assert packing.pack(none, JSON).count() == 0
