"""The corpus pipeline over a small data folder."""

from __future__ import annotations

import random

import corpus_pipeline
from tests.llm.texts import ODD_TEXTS, documents, sentence


def test_stages_drop_copies_and_junk_and_keep_the_rest(spark, scratch_dir):
    rng = random.Random(3)
    clean = ["\n".join(sentence(rng, 12).capitalize() + "." for _ in range(4)) for _ in range(60)]
    junk = [t.upper().replace(" ", "!!! ") for t in clean[:40]]  # made-up junk
    docs = documents(spark, clean + clean[:10] + junk + ODD_TEXTS).select("doc_id", "text", "lang", "source", "n_chars")
    docs.write.parquet(f"{scratch_dir}/documents.parquet")
    spark.createDataFrame([(k, int(k <= 70), 0) for k in range(1, 111)], "doc_id long, quality int, toxic int").write.parquet(f"{scratch_dir}/labels.parquet")
    packed = corpus_pipeline.run(spark, scratch_dir)
    ids = {r.doc_id for r in packed.select("doc_id").distinct().collect()}
    assert set(range(1, 61)) <= ids and not ids & set(range(61, 111))
    assert packed.where("offset + length > 2048 or size(ids) <> length").count() == 0
