"""Labelled examples of bounded number, read without moving the other texts."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_PLACES = 1 << 40


def labelled_texts(docs: DataFrame, labels: DataFrame, size: int) -> DataFrame:
    """Return (``doc_id``, ``label``, ``text``) of up to ``size`` documents of each label 0 and 1.

    They are chosen by a hash of the id, from ``labels`` (``doc_id``, ``label``) alone.
    At most twice ``size`` ids are then broadcast to where the texts lie, so only chosen
    texts are shuffled.  An id labelled more than once counts with its larger label, and
    an id with several texts with the first of them.  Rows without id, label or text are
    left out.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("label").cast("int").alias("label")).where("doc_id is not null and label is not null")
    known = known.groupBy("doc_id").agg(F.max("label").alias("label")).withColumn("place", F.pmod(F.xxhash64("doc_id"), F.lit(_PLACES)))
    counts = {r["label"]: r["count"] for r in known.groupBy("label").count().collect()}
    parts = []
    for label in (0, 1):
        share = min(1.0, 1.5 * size / max(1, counts.get(label, 0)))  # leaves few rows for the sort
        parts.append(known.where((F.col("label") == label) & (F.col("place") < int(share * _PLACES))).orderBy("place", "doc_id").limit(size))
    chosen = reduce(DataFrame.unionByName, parts).drop("place")
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).where("text is not null")
    return texts.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
