"""The corpus pipeline over the odd copies of the tables: every stage keeps the documents' columns."""

from __future__ import annotations

import random

import corpus_pipeline


def test_pipeline_packs_what_it_keeps(spark, odd_dir):
    docs = spark.read.parquet(f"{odd_dir}/documents.parquet")
    kept = docs
    for _, stage in corpus_pipeline.STAGES[:-1]:
        rest = stage(spark, kept, odd_dir)
        assert rest.columns == docs.columns
        assert 0.5 * kept.count() < rest.count() <= kept.count()
        kept = rest
    packed = corpus_pipeline.run(spark, odd_dir)
    assert {r.doc_id for r in packed.select("doc_id").distinct().collect()} == {r.doc_id for r in kept.select("doc_id").distinct().collect()}


def test_rows_are_judged_one_by_one(spark):
    draw = random.Random(3)
    texts = [" ".join("".join(draw.choices("adeinorst", k=draw.randint(2, 9))) for _ in range(60)) for _ in range(150)]
    rows = [*enumerate(texts), (0, texts[0]), (1, "too short"), (None, "too short"), (None, texts[2]), (None, texts[3] + " x")]
    docs = spark.createDataFrame([(i, text, "en", "web") for i, text in rows], "doc_id long, text string, lang string, source string")
    usual = corpus_pipeline.usual_statistics(spark, docs, "")
    assert sorted(r.text for r in usual.collect()) == sorted(text for _, text in rows if text != "too short")
    assert sorted((r.doc_id, r.text) for r in corpus_pipeline.one_of_each(spark, usual, "").collect()) == list(enumerate(texts))
