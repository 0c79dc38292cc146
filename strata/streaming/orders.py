"""Structured Streaming jobs over the order feed.

* Appends (``fct_orders``, ``fct_orders_extended``, bronze ingest) use the
  Parquet file sink.  Its commit log makes every micro-batch land exactly
  once, so a stop at any point and a restart from the checkpoint neither
  loses nor repeats rows, and a run with no new input adds nothing.
* Stateful aggregates (gold statistics, daily feed volume) run in update
  mode.  ``foreachBatch`` writes each micro-batch's changed groups to a
  folder named after its batch id, overwriting it, so a replayed batch
  replaces its own output instead of adding to it.  The current table is
  the newest version of every group (``latest_versions``).  No watermark is
  set: late orders must still update months long past, so state keeps every
  group (use the RocksDB state store provider for large state).
* Every query is run with ``trigger(availableNow=True)``: it drains what is
  there, possibly in several micro-batches, and stops.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from strata.functions.cleaning import VALID_AMOUNT_RULE, valid_amount
from strata.operators import layers, rules
from strata.session import use_utc

log = logging.getLogger(__name__)

BATCH_COLUMN = "_batch_id"


def stream_scan(
    spark: SparkSession,
    folder: str,
    schema: T.StructType,
    file_glob: str | None = None,
    fmt: str = "parquet",
    max_files_per_trigger: int | None = None,
    **options: str,
) -> DataFrame:
    """Read the files of ``folder`` as a stream; only files not yet seen are new."""
    use_utc(spark)
    reader = spark.readStream.format(fmt).schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load(folder)


def drain(query: StreamingQuery) -> list:
    """Wait for an ``availableNow`` query to finish; return its micro-batch progress."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return [p for p in query.recentProgress]


def append_to_folder(df: DataFrame, path: str, checkpoint: str, name: str | None = None) -> list:
    """Append a stream to a Parquet folder, exactly once per micro-batch."""
    writer = (
        df.writeStream.format("parquet")
        .option("path", path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
    )
    if name:
        writer = writer.queryName(name)
    return drain(writer.start())


def for_each_batch(df: DataFrame, take: Callable[[DataFrame, int], None], checkpoint: str, mode: str = "append") -> list:
    """Hand each micro-batch and its id to ``take``, which must bear being called twice with the same batch."""
    query = (
        df.writeStream.outputMode(mode)
        .option("checkpointLocation", checkpoint)
        .foreachBatch(take)
        .trigger(availableNow=True)
        .start()
    )
    return drain(query)


def upsert_versions(df: DataFrame, path: str, checkpoint: str) -> list:
    """Run a streaming aggregate in update mode, one overwritten folder per batch id."""

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{path}/{BATCH_COLUMN}={batch_id}")

    return for_each_batch(df, write_batch, checkpoint, "update")


def latest_versions(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame:
    """The newest version of every group written by ``upsert_versions``.

    NULL key values form their own groups.  Partial aggregation keeps one
    candidate per group and map task, so repeated updates of a hot group do
    not pile up in one task.
    """
    versions = spark.read.parquet(path)
    values = [c for c in versions.columns if c not in keys and c != BATCH_COLUMN]
    newest = F.max_by(F.struct(*values), F.col(BATCH_COLUMN)).alias("_v")
    return versions.groupBy(*keys).agg(newest).select(*keys, *[F.col(f"_v.{c}").alias(c) for c in values])


def rule_drops(progress: list, rule: str = VALID_AMOUNT_RULE) -> list[dict]:
    """Per micro-batch input and dropped row counts of a rule, from query progress."""
    out = []
    for p in progress:
        metrics = (p.observedMetrics or {}).get(rule)
        if metrics is not None:
            values = metrics.asDict() if hasattr(metrics, "asDict") else dict(metrics)
            out.append({"batch_id": p.batchId, **values})
    return out


# --- the order feed ------------------------------------------------------------


def fct_orders_stream(bronze: DataFrame) -> DataFrame:
    """The fct_orders transform on a stream, with rule valid_amount counted per micro-batch."""
    checked, _ = rules.expect_or_drop(bronze, VALID_AMOUNT_RULE, valid_amount("amount"))
    return layers.fct_orders(checked)


def fct_orders_extended_stream(
    facts: DataFrame, customers: DataFrame, hot_customers: DataFrame | None = None
) -> DataFrame:
    """Stream-static left join: each micro-batch sees the dimension as it stands then."""
    return layers.fct_orders_extended(facts, customers, hot_customers)


def gold_stream(extended: DataFrame) -> DataFrame:
    """Stateful gold aggregate: count and unrounded sum per month, country and customer."""
    return layers.agg_customer_monthly_stats(extended)


def newest_order_versions(bronze: DataFrame) -> DataFrame:
    """Stateful: each order id with its newest row, ``current``, whatever order the rows arrive in.

    The latest arrival wins; of rows that arrived together, the greatest by amount,
    customer, status and date text does (NULL lowest, NaN highest).
    """
    version = F.struct("loaded_at", "amount", "customer_id", "status", "order_dt")
    return bronze.groupBy("order_id").agg(F.max(version).alias("current"))


def daily_feed_volume(bronze: DataFrame) -> DataFrame:
    """Rows received, kept and dropped by the amount rule, and kept revenue, per arrival day."""
    keep = valid_amount("amount")
    return bronze.groupBy(F.to_date("loaded_at").alias("arrival_date")).agg(
        F.count(F.lit(1)).alias("input_rows"),
        F.count_if(keep).alias("kept_rows"),
        F.count_if(~keep).alias("dropped_rows"),
        F.sum(F.when(keep, F.col("amount"))).alias("kept_amount"),
    )


def ingest_csv_feed(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    path: str,
    checkpoint: str,
    multi_line: bool = False,
) -> list:
    """Append headed CSV files landing in ``landing`` to a bronze folder, each file once.

    Empty fields read as NULL; spaces around values are kept; quoted fields
    may hold commas and doubled quotes.  Files stay splittable (several tasks
    per large file) unless ``multi_line`` allows line breaks inside values.
    """
    feed = stream_scan(
        spark,
        landing,
        schema,
        fmt="csv",
        header="true",
        ignoreLeadingWhiteSpace="false",
        ignoreTrailingWhiteSpace="false",
        escape='"',
        multiLine="true" if multi_line else "false",
    )
    return append_to_folder(feed, path, checkpoint)
