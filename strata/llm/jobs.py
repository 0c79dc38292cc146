"""Jobs that apply each corpus operator to the tables of a folder.

Each takes a session and the folder, and returns one row per document, page or hit.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import extraction, jaccard, mixing, neighbours, personal, pieces, quality, repeats, rules, samples, shards, toxicity, whitening

PIECE_MODEL = "piece_bpe_32k.model"
#: Labelled documents of each label that the models are fitted on, at most.
QUALITY_EXAMPLES, TOXICITY_EXAMPLES = 8_000, 6_000


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def _fold(folds: int) -> Column:
    """Fold of a document, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % folds


def _labelled(docs: DataFrame, labels: DataFrame, label: str, training: Column, size: int) -> DataFrame:
    """Up to ``size`` texts of each label, from the training folds only."""
    return samples.labelled_texts(docs, labels.where(training).select("doc_id", F.col(label).alias("label")), size)


def _verdict(scored: DataFrame, score: str, held_out: Column) -> DataFrame:
    return scored.select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(score).alias("score"), (F.col(score) >= 0.5).cast("int").alias("predicted"))


def page_texts(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every page, with its length in characters."""
    return extraction.main_text(_table(spark, folder, "pages")).withColumn("n_chars", F.length("text").cast("long"))


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Words removed from each document because a window of 20 words holding them occurs earlier, and a digest of the rest."""
    rows = repeats.remove_repeats(_table(spark, folder, "documents"), min_words=20)
    return rows.select("doc_id", "n_words", "n_removed", F.sha2("kept_text", 256).alias("kept_sha256"))


def encoded_pieces(spark: SparkSession, folder: str, model_file: str | None = None) -> DataFrame:
    """Every document as subword pieces, with the next best segmentations and whether decoding gives the text back."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    vocabulary = pieces.weigh(docs, pieces.Vocabulary.load(model_file or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))
    rows = pieces.decode(pieces.encode(docs, vocabulary), vocabulary)
    exact = F.col("decoded") == F.coalesce("text", F.lit(""))
    return rows.select("doc_id", F.size("pieces").cast("long").alias("n_pieces"), "score", "pieces", "others", exact.alias("decodes_exactly"))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is of good quality, learnt from two folds of the labels."""
    docs, held_out = _table(spark, folder, "documents"), _fold(3) == 1
    model = quality.fit(_labelled(docs, _table(spark, folder, "labels"), "quality", ~held_out, QUALITY_EXAMPLES), docs)
    return _verdict(quality.score(docs.select("doc_id", "text"), model), "quality", held_out)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Probability that each document is toxic, learnt from four folds of the labels, with the nearest examples."""
    docs, held_out = _table(spark, folder, "documents"), _fold(5) == 0
    model = toxicity.fit(_labelled(docs, _table(spark, folder, "labels"), "toxic", ~held_out, TOXICITY_EXAMPLES), docs)
    return _verdict(toxicity.score(docs.select("doc_id", "text"), model), "toxicity", held_out)


def similar_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose sets of 4-word n-grams have a Jaccard similarity of 0.85 or more."""
    return jaccard.near_duplicates(_table(spark, folder, "documents"), length=4, percent=85)


def quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Rule counts of each document, and whether it passes the base rules and resembles its language."""
    return rules.apply_rules(_table(spark, folder, "documents")).drop("lang")


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How many words the training mix takes of each document, when, and at which places in the order of training."""
    mixed = mixing.mix_sources(_table(spark, folder, "documents"))
    return mixing.with_places(mixed.select("doc_id", "size", "source_size", "target", "taken", "positions"))


def shard_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Shard and slot of each document, for 16 shards of nearly equal bytes."""
    rows = shards.assign_shards(_table(spark, folder, "documents").select("doc_id", "text"), shards=16)
    checksum = F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary"))
    return rows.select("doc_id", "size", checksum.alias("text_crc32"), F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 10 nearest vectors of every hundredth one."""
    vectors = _table(spark, folder, "embeddings")
    return neighbours.nearest(neighbours.build_index(vectors), vectors.where("vec_id % 100 = 0"), k=10)


def whitened_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every usable vector on the eight components of largest variance, one row for each component."""
    vectors = _table(spark, folder, "embeddings")
    model = whitening.fit(vectors, components=8)
    rows = whitening.whiten(vectors, model)
    error = whitening.identity_error(rows, len(model.variances))
    explained = F.array(*map(F.lit, model.explained.tolist())).cast("array<double>")
    return rows.select("vec_id", "deviation", F.posexplode("whitened").alias("at", "whitened")).select(
        "vec_id", (F.col("at") + 1).alias("component"), F.lit(model.rows).cast("long").alias("n"), F.expr("try_cast(deviation as long)").alias("deviation"),
        "whitened", F.get(explained, F.col("at")).alias("explained"), F.lit(error).alias("identity_error"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Where each document holds personal data, with counts and a digest of what the patterns alone find."""
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    found = personal.find_personal_data(docs, personal.fit(docs))
    base = F.filter("spans", lambda s: s["by_pattern"])

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter(base, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    return found.select("doc_id", *map(count, personal.KINDS), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
