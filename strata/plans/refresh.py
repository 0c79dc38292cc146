"""Incremental refresh of the layered tables, and the streaming jobs it is made of.

``refresh_layers`` is the pipeline's entry point.  One call:

1. rebuilds ``silver.dim_customers`` from all profiles (batch overwrite);
2. drains new bronze order rows into ``silver.fct_orders`` (stream, append);
3. drains new fact rows into ``silver.fct_orders_extended``, joined to the
   dimension written in step 1 (stream-static join, append);
4. adds the new extended facts to ``golden.agg_customer_monthly_stats`` and the
   two diamond tables, rewriting only the months that they touch (stream).

Steps run strictly in this order, so the dimension is never rewritten while
a stream reads it.  Streams resume from their checkpoints, so a second call
without new input leaves every table as it was, and a call that dies half
way is completed by the next one without loss or repeats.  The dimension is
rebuilt only if the profiles have changed.

The store keeps a ledger of its runs: how many rows each took up and dropped, and
how many months it opened or revised (``run_ledger``).
"""

from __future__ import annotations

import logging
from functools import reduce
from pathlib import Path

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from strata.functions.cleaning import valid_amount
from strata.operators import joins, layers, refunds, requests, semantic, trends
from strata.plans.pipeline import run_store
from strata.sources.tables import (
    DIAMOND,
    GOLD,
    RAW_ORDER_SCHEMA,
    SILVER,
    LayeredStore,
    read_table,
    table_path,
)
from strata.streaming import orders as S

log = logging.getLogger(__name__)

ORDERS = "raw_order_transactions"

FCT_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_date", T.DateType()),
    ]
)
EXT_SCHEMA = T.StructType(
    FCT_SCHEMA.fields
    + [
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
    ]
)


class OrderFeed:
    """Where the bronze order rows come from: a folder of Parquet files, optionally glob-filtered."""

    def __init__(self, folder: str, file_glob: str | None = None):
        self.folder = folder
        self.file_glob = file_glob

    def stream(self, spark: SparkSession) -> DataFrame:
        return S.stream_scan(spark, self.folder, RAW_ORDER_SCHEMA, self.file_glob)


def raw_order_feed(folder: str) -> OrderFeed:
    """The bronze order table of a raw-table folder, read as a stream; the table is one file or a folder of part files."""
    parent, name = table_path(folder, ORDERS).rsplit("/", 1)
    return OrderFeed(f"{parent}/{{{name}}}")  # streams take a single file only by a pattern


def drain_fct_orders(spark: SparkSession, feed: OrderFeed, store: LayeredStore) -> DataFrame:
    """Append new bronze rows to silver.fct_orders; per-batch rule drops are logged."""
    progress = S.append_to_folder(
        S.fct_orders_stream(feed.stream(spark)),
        store.path(SILVER, "fct_orders"),
        store.checkpoint("fct_orders"),
    )
    for drops in S.rule_drops(progress):
        log.info("fct_orders micro-batch %s", drops)
    store.register(SILVER, "fct_orders", layers.FCT_ORDERS_COMMENT)
    return store.read(SILVER, "fct_orders")


def rebuild_dim_customers(spark: SparkSession, profiles: DataFrame, store: LayeredStore) -> DataFrame:
    """Rewrite silver.dim_customers from all profiles (batch)."""
    return store.materialize(
        layers.dim_customers(profiles), SILVER, "dim_customers", layers.DIM_CUSTOMERS_COMMENT
    )


def drain_fct_orders_extended(spark: SparkSession, store: LayeredStore) -> DataFrame:
    """Append new fact rows, enriched with the dimension as it stands now.

    Customers holding 1% or more of the facts so far are salted in the
    stream-static join, so their new orders are spread over many tasks.
    """
    facts = S.stream_scan(spark, store.path(SILVER, "fct_orders"), FCT_SCHEMA)
    customers = store.read(SILVER, "dim_customers")
    hot = joins.frequent_keys(store.read(SILVER, "fct_orders"), "customer_id")
    S.append_to_folder(
        S.fct_orders_extended_stream(facts, customers, hot),
        store.path(SILVER, "fct_orders_extended"),
        store.checkpoint("fct_orders_extended"),
    )
    store.register(SILVER, "fct_orders_extended", layers.FCT_ORDERS_EXTENDED_COMMENT)
    return store.read(SILVER, "fct_orders_extended")


MONTH_PARTITION = ("order_month",)


GOLD_SCHEMA = (
    "order_month timestamp, country string, customer_id string, customer_name string, "
    "total_order_count long, total_order_amount double"
)
SEM_CUSTOMER_SCHEMA = (
    "customer_id string, customer_name string, country string, order_month timestamp, "
    "total_order_count long, total_order_amount double, avg_order_value double"
)
SEM_REGIONAL_SCHEMA = "country string, order_month timestamp, total_order_count long, total_order_amount double, aov double"

# The ledger: feed rows counted per micro-batch, months touched per micro-batch, and one row per run.
LEDGER = "_ledger"
FEED_SCHEMA = "new_rows long, dropped_rows long, batch long"
MONTHS_SCHEMA = "order_month timestamp, fact_rows long, batch long"
RUN_COUNTS = ["new_rows", "dropped_rows", "fact_rows", "new_months", "revised_months"]
RUN_SCHEMA = "new_rows long, dropped_rows long, fact_rows long, new_months long, revised_months long, profiles string, feed_batch long, fact_batch long, run_no int"


def count_feed(feed: DataFrame, store: LayeredStore) -> None:
    """Note how many new bronze rows there are, and how many of them fail the amount rule."""

    def take(rows: DataFrame, batch: int) -> None:
        counts = rows.agg(
            F.count(F.lit(1)).alias("new_rows"), F.count_if(~valid_amount("amount")).alias("dropped_rows")
        )
        counts.write.mode("overwrite").parquet(f"{store.path(LEDGER, 'feed')}/batch={batch}")

    S.for_each_batch(feed.select("amount"), take, store.checkpoint("feed_counts"))


def publish_months(gold: DataFrame, store: LayeredStore) -> None:
    """Put complete months of the gold table in place, with the diamond rows that follow from them."""
    sem, regional = layers.sem_customer_transaction_summary(gold), layers.sem_regional_monthly_aov(gold)
    for df, layer, table, comment in (
        (gold, GOLD, "agg_customer_monthly_stats", layers.GOLD_COMMENT),
        (sem, DIAMOND, "sem_customer_transaction_summary", layers.SEM_CUSTOMER_COMMENT),
        (regional, DIAMOND, "sem_regional_monthly_aov", layers.SEM_REGIONAL_COMMENT),
    ):
        store.replace_partitions(df, layer, table, comment, MONTH_PARTITION)


def _merged_months(new: DataFrame, store: LayeredStore) -> DataFrame:
    """All gold rows of the months in ``new``: what is published, plus the new sums."""
    labels = [r.m for r in new.select(F.date_format("order_month", "yyyy-MM-dd").alias("m")).distinct().collect()]
    month = F.col("order_month")
    touched = month.isin(*[F.to_timestamp(F.lit(m)) for m in labels if m]) if any(labels) else F.lit(False)
    if None in labels:
        touched = touched | month.isNull()
    published = store.read_or_empty(GOLD, "agg_customer_monthly_stats", GOLD_SCHEMA).where(touched)
    sums = [F.sum(c).alias(c) for c in ("total_order_count", "total_order_amount")]
    return published.unionByName(new.drop("fact_rows")).groupBy(*layers.GOLD_KEYS).agg(*sums)


def drain_months(spark: SparkSession, store: LayeredStore) -> None:
    """Add new extended facts to gold and diamond, rewriting only the months they touch.

    Only the new facts and the gold rows of their months are read.  The merged months
    are first written aside and noted in the ledger, then put in place.  If the job
    stops in between, the repeated micro-batch finds the note and only puts them in
    place again, so no order is added twice.
    """

    def take(facts: DataFrame, batch: int) -> None:
        notes, aside = store.path(LEDGER, "months"), store.path(LEDGER, f"gold_aside_{batch % 2}")
        if store.read_or_empty(LEDGER, "months", MONTHS_SCHEMA).where(F.col("batch") == batch).isEmpty():
            sums = store.path(LEDGER, "new_sums")
            layers.agg_customer_monthly_stats(facts, F.count(F.lit(1)).alias("fact_rows")).write.mode("overwrite").parquet(sums)
            new = spark.read.schema(f"{GOLD_SCHEMA}, fact_rows long").parquet(sums)
            _merged_months(new, store).write.mode("overwrite").parquet(aside)
            counts = new.groupBy("order_month").agg(F.sum("fact_rows").alias("fact_rows"))
            counts.coalesce(1).write.mode("overwrite").parquet(f"{notes}/batch={batch}")
        publish_months(spark.read.schema(GOLD_SCHEMA).parquet(aside), store)

    facts = S.stream_scan(spark, store.path(SILVER, "fct_orders_extended"), EXT_SCHEMA)
    S.for_each_batch(facts, take, store.checkpoint("gold_months"))


def _profiles_mark(profiles: DataFrame) -> str:
    """A text that changes when the profiles do, whatever their order."""
    row = F.xxhash64(*profiles.columns).cast("decimal(38,0)")
    return str(profiles.agg(F.count(F.lit(1)), F.sum(row)).first())


def _last_run(store: LayeredStore) -> Row | None:
    return store.read_or_empty(LEDGER, "runs", RUN_SCHEMA).orderBy(F.desc("run_no")).first()


def _note_run(store: LayeredStore, last: Row | None, profiles: str) -> None:
    """Sum up what happened since the last noted run, stopped runs included."""
    feed_batch, fact_batch = (last.feed_batch, last.fact_batch) if last else (-1, -1)
    feed = store.read_or_empty(LEDGER, "feed", FEED_SCHEMA)
    new = feed.where(F.col("batch") > feed_batch).agg(
        F.coalesce(F.sum("new_rows"), F.lit(0)).alias("new_rows"),
        F.coalesce(F.sum("dropped_rows"), F.lit(0)).alias("dropped_rows"),
        F.coalesce(F.max("batch"), F.lit(feed_batch)).cast("long").alias("feed_batch"),
    )
    months = store.read_or_empty(LEDGER, "months", MONTHS_SCHEMA).groupBy("order_month").agg(
        F.sum("fact_rows").alias("rows"), F.min("batch").alias("opened"), F.max("batch").alias("revised")
    )
    touched = months.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).alias("fact_rows"),
        F.count_if(F.col("opened") > fact_batch).alias("new_months"),
        F.count_if((F.col("opened") <= fact_batch) & (F.col("revised") > fact_batch)).alias("revised_months"),
        F.coalesce(F.max("revised"), F.lit(fact_batch)).cast("long").alias("fact_batch"),
    )
    run = new.crossJoin(touched).withColumn("profiles", F.lit(profiles))  # one row each
    run.write.mode("overwrite").parquet(f"{store.path(LEDGER, 'runs')}/run_no={last.run_no + 1 if last else 1}")


def run_ledger(store: LayeredStore) -> DataFrame:
    """One row per finished refresh of the store.

    ``new_rows`` bronze rows were taken up and ``dropped_rows`` of them failed the amount
    rule; ``fact_rows`` were in the order fact afterwards.  ``new_months`` got their first
    orders in this run, ``revised_months`` had some before; orders without a date count as
    one month.
    """
    return store.read_or_empty(LEDGER, "runs", RUN_SCHEMA).select("run_no", *RUN_COUNTS)


def refresh_layers(
    spark: SparkSession, profiles: DataFrame, feed: OrderFeed, store: LayeredStore
) -> dict[str, DataFrame]:
    """One refresh of all six tables in dependency order (see the module docstring)."""
    last, mark = _last_run(store), _profiles_mark(profiles)
    if last and last.profiles == mark:
        dim = store.read(SILVER, "dim_customers")
    else:
        dim = rebuild_dim_customers(spark, profiles, store)
    count_feed(feed.stream(spark), store)
    fct = drain_fct_orders(spark, feed, store)
    ext = drain_fct_orders_extended(spark, store)
    drain_months(spark, store)
    _note_run(store, last, mark)
    return {
        "dim_customers": dim,
        "fct_orders": fct,
        "fct_orders_extended": ext,
        "agg_customer_monthly_stats": store.read_or_empty(GOLD, "agg_customer_monthly_stats", GOLD_SCHEMA),
        "sem_customer_transaction_summary": store.read_or_empty(
            DIAMOND, "sem_customer_transaction_summary", SEM_CUSTOMER_SCHEMA
        ),
        "sem_regional_monthly_aov": store.read_or_empty(DIAMOND, "sem_regional_monthly_aov", SEM_REGIONAL_SCHEMA),
    }


def drain_current_orders(spark: SparkSession, feed: OrderFeed, store: LayeredStore) -> DataFrame:
    """Take in new order rows and publish silver.current_orders, one row per order.

    Rows without an order id can't be told to correct each other, so each stays an order
    of its own; they bypass the state.
    """
    versions, loose = store.path(SILVER, "order_versions"), store.path(SILVER, "orders_without_id")
    has_id = F.col("order_id").isNotNull()
    newest = S.newest_order_versions(feed.stream(spark).where(has_id))
    S.upsert_versions(newest, versions, store.checkpoint("order_versions"))
    S.append_to_folder(feed.stream(spark).where(~has_id), loose, store.checkpoint("orders_without_id"))
    orders = S.latest_versions(spark, versions, ["order_id"]).select("order_id", "current.*")
    orders = orders.unionByName(store.read_or_empty(SILVER, "orders_without_id", RAW_ORDER_SCHEMA))
    return store.materialize(
        layers.current_orders(orders), SILVER, "current_orders", layers.CURRENT_ORDERS_COMMENT
    )


def stream_gold(spark: SparkSession, store: LayeredStore) -> DataFrame:
    """Keep gold current with a stateful aggregate over the extended facts stream."""
    ext = S.stream_scan(spark, store.path(SILVER, "fct_orders_extended"), EXT_SCHEMA)
    versions = store.path(GOLD, "agg_customer_monthly_stats_versions")
    S.upsert_versions(S.gold_stream(ext), versions, store.checkpoint("agg_customer_monthly_stats"))
    return S.latest_versions(spark, versions, layers.GOLD_KEYS).select(
        *layers.GOLD_KEYS, "total_order_count", "total_order_amount"
    )


def stream_daily_feed_volume(spark: SparkSession, feed: OrderFeed, store: LayeredStore) -> DataFrame:
    """Feed volume per arrival day, kept current by a stateful streaming aggregate."""
    versions = store.path(SILVER, "daily_feed_volume_versions")
    S.upsert_versions(S.daily_feed_volume(feed.stream(spark)), versions, store.checkpoint("daily_feed_volume"))
    return S.latest_versions(spark, versions, ["arrival_date"])


__all__ = [
    "EXT_SCHEMA",
    "FCT_SCHEMA",
    "OrderFeed",
    "drain_fct_orders",
    "drain_fct_orders_extended",
    "rebuild_dim_customers",
    "run_ledger",
    "refresh_layers",
    "raw_order_feed",
    "stream_daily_feed_volume",
    "stream_gold",
]


# --- jobs over a raw-table folder -----------------------------------------------


def _profiles(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "raw_customer_profile")


def _store(spark: SparkSession, root: str | None) -> LayeredStore:
    """The store under ``root``, where earlier runs are continued, or a new one."""
    return LayeredStore(spark, root) if root else run_store(spark)


def layered_refresh(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Refresh all six tables from the raw folder; returns the regional AOV table.

    Like the other jobs here, it continues from the last run if given the same ``root``.
    """
    tables = refresh_layers(spark, _profiles(spark, folder), raw_order_feed(folder), _store(spark, root))
    return tables["sem_regional_monthly_aov"]


def fct_orders_stream_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """silver.fct_orders maintained incrementally from the bronze feed."""
    return drain_fct_orders(spark, raw_order_feed(folder), _store(spark, root))


def fct_orders_extended_stream_job(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """silver.fct_orders_extended maintained incrementally with the current dimension."""
    store = _store(spark, root)
    rebuild_dim_customers(spark, _profiles(spark, folder), store)
    drain_fct_orders(spark, raw_order_feed(folder), store)
    return drain_fct_orders_extended(spark, store)


def stream_customer_monthly_stats(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Gold statistics kept current by a stateful streaming aggregate, and published as the gold table."""
    store = _store(spark, root)
    fct_orders_extended_stream_job(spark, folder, store.root)
    return store.materialize(
        stream_gold(spark, store), GOLD, "agg_customer_monthly_stats", layers.GOLD_COMMENT, MONTH_PARTITION
    )


def daily_feed_volume_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Feed volume and rule drops per arrival day, aggregated as the feed streams."""
    return stream_daily_feed_volume(spark, raw_order_feed(folder), _store(spark, root))


def current_orders_stream(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """One current row per order, however often the feed repeats or corrects it."""
    return drain_current_orders(spark, raw_order_feed(folder), _store(spark, root))


def revenue_restatement(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each month's orders and revenue as published, and as they are once every order counts once."""
    store = _store(spark, root)
    published = drain_fct_orders(spark, raw_order_feed(folder), store)
    return trends.revenue_restatement(published, drain_current_orders(spark, raw_order_feed(folder), store))


def net_revenue_after_refunds(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Each customer's monthly revenue net of refunds, published with the refunds that match no order set aside."""
    store = _store(spark, root)
    orders = drain_current_orders(spark, raw_order_feed(folder), store)
    matched = store.materialize(
        refunds.refunds_by_order(read_table(spark, folder, "order_refunds"), orders),
        SILVER, "order_refunds", refunds.ORDER_REFUNDS_COMMENT,
    )
    store.materialize(
        matched.where("not has_order").drop("customer_id", "order_month", "has_order"),
        SILVER, "unmatched_refunds", refunds.UNMATCHED_REFUNDS_COMMENT,
    )
    net = refunds.customer_net_revenue(orders, matched)
    return store.materialize(net, DIAMOND, "customer_net_revenue", refunds.NET_REVENUE_COMMENT, MONTH_PARTITION)


def tool_requests_answered(spark: SparkSession, folder: str, root: str | None = None) -> DataFrame:
    """Bring the published tables up to date, and answer every logged customer and regional request from them."""
    tables = refresh_layers(spark, _profiles(spark, folder), raw_order_feed(folder), _store(spark, root))
    return requests.answer_requests(
        read_table(spark, folder, "tool_calls"), tables["sem_customer_transaction_summary"], tables["sem_regional_monthly_aov"]
    )


def semantic_model_metrics(
    spark: SparkSession, folder: str, model_file: str | None = None, root: str | None = None
) -> DataFrame:
    """Every metric that the semantic model declares, along every dimension, from the published tables.

    The model comes from ``model_file`` or, without one, from the file beside this module.
    """
    model = semantic.read_model(Path(model_file or Path(__file__).with_name("semantic_model.yml")).read_text("utf-8"))
    tables = refresh_layers(spark, _profiles(spark, folder), raw_order_feed(folder), _store(spark, root))
    return reduce(DataFrame.unionByName, [semantic.metrics_by_member(tables[t.name], t) for t in model.values()])
