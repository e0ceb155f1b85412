"""The corpus pipeline on a small folder with known bad documents. All texts and credentials are made up."""

from __future__ import annotations

import math

import corpus_pipeline as p
from frames import documents, prose


def test_each_stage_takes_effect(spark, tmp_path):
    item = prose(50, 30)
    texts = [prose(i, 150) for i in range(8)]
    texts += [texts[0], texts[1] + " more", prose(20, 80) + item + prose(21, 80), prose(22, 120) + " password=abcdefgh1234",
              "# " * 40, None, ""]
    docs = documents(spark, texts, source=["a", "b", None] * 5)
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    stage_docs = docs
    for name, stage in p.STAGES[:-1]:
        stage_docs = stage(spark, stage_docs, str(tmp_path))
        assert stage_docs.columns == docs.columns, name
    rows = p.run(spark, str(tmp_path)).collect()
    assert sorted({r.doc_id for r in rows}) == [*range(8), 11]
    for source in ("a", "b", None):
        own = [r for r in rows if r.source == source]
        assert sum(len(r.text.split()) for r in own) == math.floor(own[0].target)
    assert all(0 < r.taken <= 2 * r["size"] for r in rows)
    assert all(r.n_chars == len(r.text) for r in rows)
    masked = next(r for r in rows if r.doc_id == 11 and r.copy == 0)
    assert masked.text.endswith(" [SECRET]") and masked.n_chars == len(masked.text)


def test_empty_corpus(spark, tmp_path):
    documents(spark, []).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    assert p.run(spark, str(tmp_path)).collect() == []
