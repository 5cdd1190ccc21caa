"""The whole pipeline on small made-up documents."""

from __future__ import annotations

import corpus_pipeline
from slotlens.llm.storage import BATCH_BYTES, BATCH_SETTING, small_batches
from tests.llm.helpers import DOCS, odd_docs


def test_stages_take_effect(spark, scratch_dir):
    folder = f"{scratch_dir}/corpus"
    abuse = "you are an idiot and a worthless clown and pathetic scum "  # made up for this test
    rows = odd_docs() + [(200 + i, abuse + f"number {i} " + "more words " * (i % 5), "en", "a", None) for i in range(20)]
    spark.createDataFrame(rows, DOCS).write.parquet(f"{folder}/documents.parquet")
    labels = [(r[0], int(r[0] >= 200)) for r in rows if r[0] % 3]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    for _, stage in corpus_pipeline.STAGES[:3]:
        docs = stage(spark, docs, folder)
        assert docs.columns == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"] for r in docs.select("doc_id").collect()}
    assert kept == {r[0] for r in rows} - {1, 2, 3, 4, 7, 8} - set(range(200, 220))
    packed = corpus_pipeline.run(spark, folder)
    assert {r["doc_id"] for r in packed.select("doc_id").collect()} <= kept


def test_batch_limit_of_the_session_stays(spark):
    for before, after in [(None, str(BATCH_BYTES)), ("1000000", "1000000")]:
        own = spark.newSession()
        own.conf.unset(BATCH_SETTING) if before is None else own.conf.set(BATCH_SETTING, before)
        small_batches(own)
        assert own.conf.get(BATCH_SETTING) == after
