"""From raw documents to a training order of subword pieces, in five stages.

Each stage takes (session, documents, folder of the tables) and returns documents,
which are written as Parquet and read again before the next stage.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.llm import jaccard, mixing, pieces, repeats, samples, toxicity
from strata.llm.graph import use_checkpoints, written
from strata.llm.jobs import PIECE_MODEL, TOXICITY_EXAMPLES


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Leave out documents that are likelier toxic than not, judged by the folder's labelled examples."""
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").select("doc_id", F.col("toxic").alias("label"))
    model = toxicity.fit(samples.labelled_texts(docs, labels, TOXICITY_EXAMPLES), docs)
    return toxicity.score(docs, model).where("toxicity < 0.5").select(*docs.columns)


def with_row(docs: DataFrame) -> DataFrame:
    """Add ``_row``, which tells rows apart by id and text.

    It is the id itself, unless that is null or stands for several texts.  Such rows get
    a number from a hash of both, which sorts after usual ids.
    """
    text = F.xxhash64("text")
    shared = docs.where("doc_id is not null").groupBy("doc_id").agg(F.min(text).alias("low"), F.max(text).alias("high")).where("low <> high")
    own = F.xxhash64("doc_id", "text").bitwiseAND((1 << 62) - 1) + F.lit(1 << 62)
    rows = docs.join(written(shared.select("doc_id", F.lit(True).alias("_shared"))), "doc_id", "left")
    return rows.withColumn("_row", F.when(F.col("doc_id").isNull() | F.col("_shared"), own).otherwise(F.col("doc_id").cast("long"))).drop("_shared")


def keep_one_of_similar(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each group whose 5-word n-grams agree to 80 % or more, and each repeated row once."""
    rows = with_row(docs)
    groups = written(jaccard.near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), length=5, percent=80).withColumnRenamed("doc_id", "_row"))
    firsts = rows.join(written(groups.where("component_id <> _row").select("_row").distinct()), "_row", "left_anti")
    repeated = written(groups.groupBy("_row").count().where("count > 1").select("_row"))
    once = firsts.join(repeated, "_row", "left_anti")  # only the others are shuffled with their texts
    some = firsts.join(repeated, "_row", "left_semi").withColumn("_hash", F.xxhash64("text")).dropDuplicates(["_row", "_hash"])
    return once.unionByName(some.drop("_hash")).select(*docs.columns)


def cut_repeats(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut passages of 50 words or more that occur earlier; documents left without a word go.

    Texts without such a passage keep their white space.
    """
    rows = with_row(docs)
    found = repeats.remove_repeats(rows.select(F.col("_row").alias("doc_id"), "text"), min_words=50).where("n_removed > 0")
    found = found.select(F.col("doc_id").alias("_row"), F.col("kept_text").alias("_kept"), "n_removed", "n_words").dropDuplicates(["_row"])
    rows = rows.join(found, "_row", "left").where("n_removed is null or n_removed < n_words")
    rows = rows.withColumn("text", F.coalesce("_kept", "text")).withColumn("n_chars", F.length("text").cast("long"))
    return rows.select(*docs.columns)


def mix_to_weights(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their weights, in order of training."""
    return mixing.in_training_order(mixing.mix_sources(docs)).select(*docs.columns)


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode each text as subword pieces, weighed by how often they occur in all texts; null and empty texts stay, as one piece."""
    vocabulary = pieces.weigh(docs, pieces.Vocabulary.load(os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)))
    return pieces.encode(docs, vocabulary, n_best=2).drop("text")


STAGES = [
    ("toxicity", drop_toxic),
    ("similar documents", keep_one_of_similar),
    ("repeated passages", cut_repeats),
    ("source mix", mix_to_weights),
    ("pieces", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table; results lie in a new folder below the checkpoint folder."""
    use_checkpoints(spark)
    folder = f"{spark.sparkContext.getCheckpointDir()}/corpus-{uuid.uuid4().hex}"
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
