"""Bounded samples of labelled texts, and rows left out before a join. All rows are made up for the tests."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.llm import prefilter, samples


def test_labelled_texts(spark):
    docs = [(i, f"text {i}") for i in range(300)] + [(5, "a second text"), (7, None), (None, "no id")]
    labels = [(i, int(i % 3 == 0)) for i in range(300)] + [(6, 0), (9, None), (None, 1), (999, 1)]
    docs = spark.createDataFrame(docs, "doc_id long, text string").withColumn("label", F.lit("clash"))
    labels = spark.createDataFrame(labels, "doc_id long, label int")
    every = {r.doc_id: (r.label, r.text) for r in samples.labelled_texts(docs, labels, 1000).collect()}
    assert len(every) == 300 and every[5] == (0, "a second text") and every[6] == (1, "text 6")
    few = [tuple(r) for r in samples.labelled_texts(docs, labels, 20).collect()]
    assert 39 <= len(few) <= 40  # the labelled id without a document may be among those drawn
    assert all(every[i] == (label, text) for i, label, text in few)
    assert sorted(few) == sorted(tuple(r) for r in samples.labelled_texts(docs, labels, 20).collect())


def test_no_known_key_is_left_out(spark, monkeypatch):
    rows = spark.range(20_000).selectExpr("id as doc", "cast(id as string) as text")
    keys = spark.range(0, 20_000, 100).withColumnRenamed("id", "doc")
    kept = {r.doc for r in prefilter.only_likely(rows, keys, "doc").collect()}
    assert set(range(0, 20_000, 100)) <= kept and len(kept) < 1_000
    assert prefilter.only_likely(rows, keys.limit(0), "doc").count() == 0
    monkeypatch.setattr(prefilter, "MOST_BITS", 1 << 16)
    assert prefilter.only_likely(rows, rows.select("doc"), "doc").count() == 20_000
