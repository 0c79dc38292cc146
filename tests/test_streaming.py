"""Streamed layers fed in arrival waves end equal to the batch result, and reruns add nothing."""

from __future__ import annotations

import datetime as dt
import math
from pathlib import Path

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.operators import layers
from strata.plans.refresh import (
    OrderFeed,
    drain_current_orders,
    drain_fct_orders,
    rebuild_dim_customers,
    refresh_layers,
    run_ledger,
    stream_daily_feed_volume,
    stream_gold,
)
from strata.sources.tables import RAW_CUSTOMER_PROFILE_SCHEMA, RAW_ORDER_SCHEMA, LayeredStore, read_table
from strata.streaming import orders as S
from tests.compare import assert_same_rows
from tests.conftest import data_dir


def table_files(store: LayeredStore) -> list[str]:
    return sorted(str(f) for layer in ("silver", "golden", "diamond") for f in Path(store.root, layer).rglob("*.parquet"))


def assert_same_multiset(a: DataFrame, b: DataFrame) -> None:
    """Equal as multisets; money may differ by a cent where summation order moves a half cent."""
    assert_same_rows(a.collect(), b.select(*a.columns).collect())


@pytest.fixture(scope="module")
def waves(spark):
    folder = data_dir("sf0.01")
    orders = read_table(spark, folder, "raw_order_transactions")
    cuts = orders.selectExpr("percentile_approx(loaded_at, array(0.4, 0.8))").first()[0]
    return folder, orders, [
        orders.filter(F.col("loaded_at") < cuts[0]),
        orders.filter((F.col("loaded_at") >= cuts[0]) & (F.col("loaded_at") < cuts[1])),
        orders.filter(F.col("loaded_at") >= cuts[1]),
    ]


def test_refresh_in_waves_equals_batch(spark, waves, workdir):
    folder, orders, parts = waves
    profiles = read_table(spark, folder, "raw_customer_profile")
    landing = f"{workdir}/landing"
    store = LayeredStore(spark, f"{workdir}/tables")
    feed = OrderFeed(landing)
    for part in parts:
        part.write.mode("append").parquet(landing)
        out = refresh_layers(spark, profiles, feed, store)
    batch = layers.build_layers(profiles, orders)
    for name in ("fct_orders", "fct_orders_extended", "agg_customer_monthly_stats", "sem_regional_monthly_aov"):
        assert_same_multiset(out[name], batch[name])

    runs = [r.asDict() for r in run_ledger(store).orderBy("run_no").collect()]
    assert [r["new_rows"] for r in runs] == [p.count() for p in parts]
    kept = [p.filter("coalesce(amount > 0, false)") for p in parts]
    assert [r["dropped_rows"] for r in runs] == [p.count() - k.count() for p, k in zip(parts, kept)]
    months = [{r[0] for r in layers.fct_orders(k).select(F.date_format("order_date", "yyyy-MM")).distinct().collect()} for k in kept]
    assert [r["new_months"] for r in runs] == [len(m - set().union(*months[:i])) for i, m in enumerate(months)]
    assert [r["revised_months"] for r in runs] == [len(m & set().union(*months[:i])) for i, m in enumerate(months)]

    files = set(table_files(store))
    before = {k: v.count() for k, v in out.items()}
    again = refresh_layers(spark, profiles, feed, store)
    assert {k: v.count() for k, v in again.items()} == before
    assert_same_multiset(again["sem_regional_monthly_aov"], batch["sem_regional_monthly_aov"])
    assert set(table_files(store)) == files  # a run without new rows writes no table
    idle = run_ledger(store).where("run_no = 4").first()
    assert tuple(idle) == (4, 0, 0, before["fct_orders"], 0, 0)


def test_new_rows_rewrite_only_their_months(spark, workdir):
    """Two deliveries made up for the test: the second revises one month and opens another."""
    schema = "order_id string, customer_id string, amount double, status string, order_dt string, loaded_at timestamp"

    def deliver(*rows):
        data = [(f"O{i}", "C1", amount, "completed", day, dt.datetime(2025, 1, 1)) for i, (amount, day) in enumerate(rows)]
        spark.createDataFrame(data, schema).write.mode("append").parquet(f"{workdir}/landing")
        return refresh_layers(spark, profiles, OrderFeed(f"{workdir}/landing"), store)

    profiles = spark.createDataFrame([("C1", "Ann", "a@b.c", "tw", "2024/1/1 8:00")], RAW_CUSTOMER_PROFILE_SCHEMA)
    store = LayeredStore(spark, f"{workdir}/tables")
    deliver((10.0, "2025-01-05"), (20.0, "2025-02-05"), (5.0, "n/a"))
    january = [f for f in table_files(store) if "order_month=2025-01" in f]
    out = deliver((1.0, "2025-02-07"), (2.0, "2025-03-01"), (3.0, None), (-1.0, "2025-01-09"))
    assert [f for f in table_files(store) if "order_month=2025-01" in f] == january
    got = {(r.m, r.total_order_count, r.total_order_amount) for r in out["sem_regional_monthly_aov"].withColumn("m", F.date_format("order_month", "yyyy-MM")).collect()}
    assert got == {("2025-01", 1, 10.0), ("2025-02", 2, 21.0), ("2025-03", 1, 2.0), (None, 2, 8.0)}
    assert tuple(run_ledger(store).where("run_no = 2").first()) == (2, 4, 1, 6, 1, 2)


def test_repeated_micro_batch_adds_nothing(spark, waves, workdir):
    """A stop after the gold months were replaced, but before their micro-batch was committed."""
    folder, orders, parts = waves
    profiles = read_table(spark, folder, "raw_customer_profile")
    store = LayeredStore(spark, f"{workdir}/tables")
    orders.write.parquet(f"{workdir}/landing")
    before = refresh_layers(spark, profiles, OrderFeed(f"{workdir}/landing"), store)["sem_regional_monthly_aov"].collect()
    commits = Path(store.checkpoint("gold_months"), "commits")
    for file in list(commits.glob("*")):  # their hidden checksums too
        file.unlink()
    again = refresh_layers(spark, profiles, OrderFeed(f"{workdir}/landing"), store)
    assert_same_rows(again["sem_regional_monthly_aov"].collect(), before)


@pytest.mark.parametrize("turn", [0, 1, 2])
def test_current_orders_for_any_arrival_order(spark, workdir, turn):
    """Versions made up for the test: a correction, a withdrawal, ties, and rows without an id."""
    at = [dt.datetime(2025, 1, d) for d in (1, 2, 3)]
    rows = [
        [("A", "C1", 5.0, "pending", "2025-01-01", at[0]), ("B", "C1", 7.0, "completed", "2025/01/02", at[0]), (None, "C1", 1.0, None, None, at[0])],
        [("A", "C1", 6.0, "completed", "n/a", at[1]), ("B", "C1", -7.0, "cancelled", "2025/01/02", at[2]), (None, "C1", 1.0, None, None, at[0])],
        [("A", "C1", 4.0, "completed", "2025-01-01", at[1]), ("B", "C1", 9.0, "completed", "2025/01/02", at[1]), ("C", None, math.nan, None, None, at[0]), ("C", None, 3.0, None, None, at[0])],
    ]
    for part in rows[turn:] + rows[:turn]:
        spark.createDataFrame(part, RAW_ORDER_SCHEMA).write.mode("append").parquet(f"{workdir}/landing")
        for _ in range(2):  # a restart without new rows changes nothing
            got = drain_current_orders(spark, OrderFeed(f"{workdir}/landing"), LayeredStore(spark, f"{workdir}/tables"))
    assert sorted((r.order_id or "", str(r.amount), r.order_date) for r in got.collect()) == [
        ("", "1.0", None), ("", "1.0", None), ("A", "6.0", None), ("C", "nan", None)]


def test_stateful_gold_and_daily_volume(spark, waves, workdir):
    folder, orders, parts = waves
    profiles = read_table(spark, folder, "raw_customer_profile")
    landing = f"{workdir}/landing"
    store = LayeredStore(spark, f"{workdir}/tables")
    feed = OrderFeed(landing)
    for part in parts:
        part.write.mode("append").parquet(landing)
        refresh_layers(spark, profiles, feed, store)
        gold = stream_gold(spark, store)
        daily = stream_daily_feed_volume(spark, feed, store)
    batch = layers.build_layers(profiles, orders)
    assert_same_multiset(gold, batch["agg_customer_monthly_stats"])
    assert_same_multiset(daily, S.daily_feed_volume(orders))
    assert stream_gold(spark, store).count() == gold.count()


def test_rule_drops_reported_per_batch(spark, waves, workdir):
    folder, orders, parts = waves
    landing = f"{workdir}/landing"
    parts[0].write.mode("append").parquet(landing)
    progress = S.append_to_folder(
        S.fct_orders_stream(OrderFeed(landing).stream(spark)), f"{workdir}/fct", f"{workdir}/ck"
    )
    drops = S.rule_drops(progress)
    assert sum(d["input_rows"] for d in drops) == parts[0].count()
    assert sum(d["dropped_rows"] for d in drops) == parts[0].filter("NOT coalesce(amount > 0, false)").count()


def test_refresh_completes_after_a_stop_mid_run(spark, waves, workdir):
    folder, orders, parts = waves
    profiles = read_table(spark, folder, "raw_customer_profile")
    landing = f"{workdir}/landing"
    store = LayeredStore(spark, f"{workdir}/tables")
    feed = OrderFeed(landing)
    parts[0].write.mode("append").parquet(landing)
    refresh_layers(spark, profiles, feed, store)
    parts[1].write.mode("append").parquet(landing)
    # A run that stops after draining the fact stream, before enrichment and gold.
    rebuild_dim_customers(spark, profiles, store)
    drain_fct_orders(spark, feed, store)
    parts[2].write.mode("append").parquet(landing)
    out = refresh_layers(spark, profiles, feed, store)
    batch = layers.build_layers(profiles, orders)
    for name in ("fct_orders", "fct_orders_extended", "sem_customer_transaction_summary"):
        assert_same_multiset(out[name], batch[name])
