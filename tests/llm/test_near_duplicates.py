"""Near duplicates against a comparison of all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
from pyspark.sql import functions as F

from encore.llm import near_duplicates as nd
from tests.llm.texts import ODD_TEXTS, TWINS, documents, sentence


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def expected(texts: dict) -> dict:
    sets, root = {k: shingles(t) for k, t in texts.items()}, {k: k for k in texts}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k
    for a in sets:
        for b in sets:
            if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                x, y = sorted((find(a), find(b)))
                root[y] = x
    return {k: (len(sets[k]), find(k), find(k) == k) for k in texts}


def corpus(seed=5):
    rng, texts = random.Random(seed), ODD_TEXTS + TWINS
    for _ in range(12):
        base = sentence(rng, rng.choice([6, 30, 120])).split()
        texts.append(" ".join(base))
        for _ in range(rng.randrange(6)):  # copies with more and more changed words
            base = list(base)
            base[rng.randrange(len(base))] = "changed"
            texts.append(" ".join(base).upper() if rng.random() < 0.3 else "  ".join(base))
    return texts + texts[-5:]


def test_groups_equal_those_of_all_pairs(spark):
    docs = documents(spark, corpus())
    texts = {r.doc_id: r.text for r in docs.collect()}
    got = {r.doc_id: tuple(r)[1:] for r in nd.near_duplicates(docs).collect()}
    assert got == expected(texts)
    assert sum(not kept for _, _, kept in got.values()) > 10


def test_repeated_rows_null_ids_and_empty_tables(spark):
    docs = documents(spark, ["a b c d e f g", "a b c d e f g", None])
    docs = docs.union(docs.where("doc_id = 2")).union(docs.selectExpr("cast(null as long)", *docs.columns[1:]).limit(1))
    rows = sorted(tuple(r) for r in nd.near_duplicates(docs).where("doc_id is not null").collect())
    assert rows == [(1, 3, 1, True), (2, 3, 1, False), (2, 3, 1, False), (3, 0, 3, True)]
    assert nd.near_duplicates(docs.limit(0)).count() == 0


def test_one_document_of_each_group_stays_with_its_columns(spark):
    docs = documents(spark, ["a b c d e f g", "a b c d e f g", "h i", None])
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == [1, 3, 4]


def test_posterior_keeps_pairs_at_the_threshold():
    rng = np.random.default_rng(1)
    equal = rng.random((20_000, nd.SIGNATURE)) < 0.75
    ones = np.ones(nd.SIGNATURE, np.uint8)
    assert (nd._alike(equal.astype(np.uint8), ones) < 0).mean() < 1e-3
    unlike = rng.random((2_000, nd.SIGNATURE)) < 0.4
    assert (nd._alike(unlike.astype(np.uint8), ones) < 0).mean() > 0.999


def test_a_split_bucket_loses_no_member():
    import pyarrow as pa
    rng = np.random.default_rng(2)
    n = 2 * nd.BLOCK + 10
    digests = [int(i).to_bytes(16, "big") for i in range(n)]
    signatures = [rng.integers(0, 256, nd.SIGNATURE, dtype=np.uint8).tobytes() for _ in range(n)]
    batch = pa.record_batch([pa.array([7] * n), pa.array(digests, pa.binary()), pa.array(signatures, pa.binary())], ["bucket", "digest", "signature"])
    pairs = next(nd._propose(iter([batch])))
    assert set(pairs["a"].to_pylist()) == set(digests)


def test_small_partitions_cut_no_bucket_apart(spark):
    rng, n = random.Random(3), 700
    texts = [sentence(rng, 40) for _ in range(n)]
    # What a table far larger than a partition meets: joins by shuffle, and partitions above the advisory size.
    large = {"spark.sql.adaptive.advisoryPartitionSizeInBytes": "32k", "spark.sql.adaptive.coalescePartitions.enabled": "false",
             "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.files.openCostInBytes": "1k"}
    before = {k: spark.conf.get(k) for k in large}
    try:
        for k, v in large.items():
            spark.conf.set(k, v)
        got = {r.doc_id: r.component_id for r in nd.near_duplicates(documents(spark, texts + [t + " end" for t in texts])).collect()}
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    assert [k for k in range(1, n + 1) if got[k + n] != k] == []


def test_a_bucket_in_several_parts_is_compared_in_blocks(spark):
    n = 5 * nd.BLOCK
    placed = spark.range(n).selectExpr("7L as bucket", "cast(cast(id as string) as binary) as digest", "binary('s') as signature", "100L as n_shingles",
                                       "binary(if(id = 5, 'other', 'most')) as part")
    blocks = nd._with_callers(nd._split_buckets(placed)).groupBy("block").agg(
        F.count_if(~F.col("calls")).alias("members"), F.count_if("calls").alias("callers")).collect()
    assert len(blocks) == 5 and sum(b.members for b in blocks) == n
    assert max(b.members for b in blocks) < 1.2 * nd.BLOCK
    assert {b.callers for b in blocks} == {1}


def test_blocks_find_the_groups_of_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(nd, "BLOCK", 2)
    monkeypatch.setattr(nd, "ANCHORS", 0)
    docs = documents(spark, corpus(6))
    texts = {r.doc_id: r.text for r in docs.collect()}
    assert {r.doc_id: tuple(r)[1:] for r in nd.near_duplicates(docs).collect()} == expected(texts)


def test_dropping_keeps_all_columns_and_one_of_each_group(spark):
    texts = ["a b c d e f g"] * 3 + ["h i j k l m"] * 2 + [None, None]
    docs = documents(spark, texts).withColumns({"kept_id": F.lit(7), "row_key": F.lit("k"), "text_hash": F.lit(0)})
    docs = docs.union(docs.where("doc_id = 1")).withColumn("doc_id", F.when(~F.col("doc_id").isin(4, 5), F.col("doc_id")))
    kept = nd.drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(kept.select("doc_id", "text").collect(), key=str) == sorted([(1, texts[0]), (None, texts[3]), (6, None), (7, None)], key=str)
    assert nd.drop_near_duplicates(docs.limit(0)).count() == 0
