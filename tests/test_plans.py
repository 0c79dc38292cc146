"""Physical plan shapes the design relies on, and the row orders queries promise."""

from __future__ import annotations

import contextlib
import io

import pytest

from strata.operators import joins, layers, serving
from strata.plans import pipeline, refresh
from strata.sources.tables import LayeredStore, read_table
from tests.conftest import data_dir


def plan_text(df, mode: str = "formatted") -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode)
    return out.getvalue()


@pytest.fixture(scope="module")
def folder():
    return data_dir("sf0.01")


def test_dimension_keeps_top_one_before_the_shuffle(spark, folder):
    text = plan_text(pipeline.lazy_layers(spark, folder)["dim_customers"])
    assert "WindowGroupLimit" in text and "Partial" in text


def test_single_row_answers_use_top_k_not_a_full_sort(spark, folder):
    for job in (pipeline.top_spender_in_month, pipeline.country_with_highest_aov):
        assert "TakeOrderedAndProject" in plan_text(job(spark, folder))


def test_repeated_ids_use_hash_aggregation(spark, folder):
    text = plan_text(pipeline.repeated_order_ids(spark, folder))
    assert "HashAggregate" in text and "SortAggregate" not in text


def test_month_filter_prunes_published_partitions(spark, folder, workdir):
    store = LayeredStore(spark, f"{workdir}/tables")
    out = refresh.refresh_layers(spark, read_table(spark, folder, "raw_customer_profile"), refresh.raw_order_feed(folder), store)
    q = serving.customer_summary(out["sem_customer_transaction_summary"], months=["2025-03"])
    text = plan_text(q)
    assert "PartitionFilters: [isnotnull(order_month" in text and "2025-04-01" in text


def test_column_pruning_reaches_the_scan(spark, folder):
    text = plan_text(pipeline.valid_amount_rule_metrics(spark, folder))
    assert "ReadSchema: struct<amount:double>" in text


def test_serving_orders(spark, folder):
    rows = pipeline.regional_aov_all_months(spark, folder).collect()
    keys = [(r.country is not None, r.country or "", r.order_month is not None, r.order_month or "") for r in rows]
    assert keys == sorted(keys)
    amounts = [r.total_order_amount for r in pipeline.customer_summary_all_time(spark, folder).collect()]
    finite = [a for a in amounts if a == a]
    assert finite == sorted(finite, reverse=True)
    trend = pipeline.regional_aov_quarter_trend(spark, folder).collect()
    assert [r.month for r in trend] == sorted(r.month for r in trend)


def test_salted_enrichment_broadcasts_only_the_hot_list(spark, folder):
    profiles, orders = pipeline.raw_inputs(spark, folder)
    facts = layers.fct_orders(orders)
    hot = joins.frequent_keys(facts, "customer_id")
    assert hot.count() <= 100
    text = plan_text(layers.fct_orders_extended(facts, layers.dim_customers(profiles), hot))
    assert "_salt" in text and "BroadcastExchange" in text
