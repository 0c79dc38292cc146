"""Connected components of large graphs, and the folder that their rounds are kept in."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def use_checkpoints(spark: SparkSession) -> None:
    """Let ``checkpoint()`` write to the shared folder in ``spark.checkpoint.dir``.

    Only a session on a single machine may go without that setting; it then gets
    a new temporary folder.
    """
    context = spark.sparkContext
    if context.getCheckpointDir():
        return
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not context.master.startswith("local[") and context.master != "local":
            raise ValueError("set spark.checkpoint.dir to a folder that every executor can reach")
        folder = tempfile.mkdtemp(prefix="run-")
    context.setCheckpointDir(folder)


def written(rows: DataFrame) -> DataFrame:
    """The same rows, kept as Parquet in the checkpoint folder; joins then know their size, and broadcast them only if small."""
    use_checkpoints(rows.sparkSession)
    path = f"{rows.sparkSession.sparkContext.getCheckpointDir()}/rows-{uuid.uuid4().hex}"
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_least(edges: DataFrame) -> DataFrame:
    """Add ``least``, the smallest neighbour of ``a`` or ``a`` itself.

    A hub's edges are reduced before the shuffle, and the join may split them between tasks.
    """
    least = edges.groupBy("a").agg(F.min("b").alias("least"), F.max("b").alias("_most"))
    return edges.join(least.select("a", F.least("a", "least").alias("least"), "_most"), "a")


def components(edges: DataFrame) -> DataFrame:
    """Return (``node``, ``root``): each node with the smallest other node that it reaches.

    ``edges`` has two long columns.  Nodes that are themselves the smallest of
    their component don't appear, nor do edges from a node to itself.  Stars are
    drawn around larger and smaller neighbours in turn until nothing changes, so
    a hub's neighbours are never gathered in one row and the number of rounds
    grows with the logarithm of the longest path.
    """
    use_checkpoints(edges.sparkSession)
    a, b = (F.col(c).cast("long") for c in edges.columns)
    edges = edges.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct().checkpoint()
    before = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _with_least(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a <> b").distinct()
        stars = _with_least(large)
        small = stars.select("a", F.col("least").alias("b")).unionByName(stars.select(F.col("b").alias("a"), F.col("least").alias("b")))
        edges = small.where("a <> b").distinct().checkpoint()
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before = now
