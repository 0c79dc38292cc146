"""Sketch estimates stay within their stated error; chart data equals a plain-Python version."""

from __future__ import annotations

import math

import pytest
from pyspark.sql import functions as F

from strata.operators import logs
from strata.plans import assistant, pipeline
from tests.conftest import data_dir


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_distinct_customers_within_bounds(spark, scale):
    folder = data_dir(scale)
    ext = pipeline.lazy_layers(spark, folder)["fct_orders_extended"]
    exact = ext.groupBy("country", F.date_format("order_date", "yyyy-MM").alias("order_month")).agg(
        F.count(F.lit(1)).alias("rows"), F.countDistinct("customer_id").alias("exact")
    )
    est = pipeline.approx_active_customers_by_country_month(spark, folder)
    joined = est.join(
        exact,
        est["country"].eqNullSafe(exact["country"]) & est["order_month"].eqNullSafe(exact["order_month"]),
    ).collect()
    assert len(joined) == est.count() == exact.count()
    errors = [abs(r.active_customers - r.exact) for r in joined]
    for r, e in zip(joined, errors):
        assert r.order_rows == r.rows
        assert e <= max(2, 0.10 * r.exact)
    within5 = sum(e <= max(2, 0.05 * r.exact) for r, e in zip(joined, errors))
    assert within5 >= 0.99 * len(joined)


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_approx_quantiles_within_rank_error(spark, scale):
    folder = data_dir(scale)
    ext = pipeline.lazy_layers(spark, folder)["fct_orders_extended"]
    amounts = {}
    for r in ext.select("country", "amount").collect():
        if r.amount is not None and not math.isnan(r.amount):
            amounts.setdefault(r.country, []).append(r.amount)
    got = {r.country: r for r in pipeline.approx_order_amount_quantiles(spark, folder).collect()}
    assert set(got) == set(amounts)
    for country, values in amounts.items():
        values.sort()
        n = len(values)
        row = got[country]
        assert row.order_rows == n
        assert row.p50 <= row.p90 <= row.p99
        for q, v in ((0.5, row.p50), (0.9, row.p90), (0.99, row.p99)):
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - q * n) for r in ranks) <= 0.01 * n + 1


def _records(spark, folder):
    flat = assistant.flatten_tool_results(spark, folder)
    runs = {}
    for r in flat.select("*", F.map_keys("record").alias("keys")).collect():
        runs.setdefault(r.run_id, []).append((r.seq, r.record_no, [(k, r.record[k]) for k in r.keys]))
    for v in runs.values():
        v.sort(key=lambda t: (t[0], t[1]))
    return flat, runs


def _num(v):
    try:
        return float(v)
    except (TypeError, ValueError):
        return None


def py_bars(records):
    if any(any(k == "order_month" for k, _ in rec) for _, _, rec in records):
        return []
    keys_any = {k for _, _, rec in records for k, _ in rec}
    label = next((k for k in ("country", "customer_name", "customer_id") if k in keys_any), None)
    if label is None and records and records[0][2]:
        label = records[0][2][0][0]
    value = next((k for k in logs.BAR_VALUE_KEYS if k in keys_any), None)
    if value is None:
        order = []
        for _, _, rec in records:
            for k, _ in rec:
                if k not in order:
                    order.append(k)
        for k in order:
            vals = [v for _, _, rec in records for kk, v in rec if kk == k and v is not None]
            if vals and all(_num(v) is not None for v in vals):
                value = k
                break
    if label is None or value is None:
        return []
    out = []
    for _, _, rec in records:
        d = dict(rec)
        if d.get(label) is not None and _num(d.get(value)) is not None:
            out.append((d[label], _num(d[value])))
    return out[:15]


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chart_bars(spark, scale):
    flat, runs = _records(spark, data_dir(scale))
    want = {(run, i + 1): bar for run, recs in runs.items() for i, bar in enumerate(py_bars(recs))}
    got = {(r.run_id, r.rank): (r.label, r.value) for r in logs.chart_bar_data(flat).collect()}
    assert got == want


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_chart_time_series(spark, scale):
    flat, runs = _records(spark, data_dir(scale))
    want = {}
    for run, recs in runs.items():
        keys_any = {k for _, _, rec in recs for k, _ in rec}
        if "order_month" not in keys_any:
            continue
        value = next((k for k in logs.TIME_VALUE_KEYS if k in keys_any), None)
        series = next((k for k in logs.SERIES_KEYS if k in keys_any), None)
        if value is None:
            continue
        for seq, no, rec in recs:
            d = dict(rec)
            if series is not None and d.get(series) is None:
                continue
            want[(run, seq, no)] = (d.get(series) if series else None, _num(d.get(value)))
    got = {(r.run_id, r.seq, r.record_no): (r.series, r.value) for r in logs.chart_time_series_data(flat).collect()}
    assert got == want
    months = {r.month for r in logs.chart_time_series_data(flat).collect()}
    assert all(m is None or (m.day == 1 or m.hour == 0) for m in months)
