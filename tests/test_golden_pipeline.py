"""A hand-sized pipeline case whose expected tables were worked out by hand.

The customers and orders below are made up for the test.  They cover a
customer with two profile versions, an email without '@', an empty email,
padded and aliased countries, an unpadded order date (no month), a NULL
order id (count 0), zero, negative and NULL amounts, and an order whose
customer has no profile.
"""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from strata.operators import layers, semantic, serving
from strata.sources.tables import RAW_CUSTOMER_PROFILE_SCHEMA, RAW_ORDER_SCHEMA

PROFILES = [
    ("K1", "Ada", "ada@old.test", "tw", "2025/3/9 7:05"),
    ("K1", "Ada", "ada@new.test", "JP", "2025/3/10 7:05"),
    ("K2", "Bo", "bo.test", "USA", "2025/1/2 10:00"),
    ("K3", "Cy", None, " tw", "2025/1/3 10:00"),
    ("K4", "Di", "di@x.test", "Japan", "2025/1/4 10:00"),
]

LOADED = dt.datetime(2025, 3, 1)
ORDERS = [
    ("ord1", "K1", 100.00, "completed", "2025-01-05", LOADED),
    ("ord2", "K1", 50.01, "cancelled", "2025/01/20", LOADED),
    ("ord3", "K1", 30.00, "completed", "20250203", LOADED),
    ("ord4", "K4", 10.00, "completed", "2025-01-31", LOADED),
    ("ord5", "K2", 0.0, "completed", "2025-01-06", LOADED),
    ("ord6", "K2", -5.0, "completed", "2025-01-06", LOADED),
    ("ord7", "K2", None, "completed", "2025-01-06", LOADED),
    ("ord8", "K2", 20.00, "completed", "2025/1/7", LOADED),
    ("ord9", "K9", 40.00, "completed", "2025-01-08", LOADED),
    (None, "K3", 15.00, "completed", "2025-02-09", LOADED),
]


@pytest.fixture(scope="module")
def tables(spark):
    profiles = spark.createDataFrame(PROFILES, RAW_CUSTOMER_PROFILE_SCHEMA)
    orders = spark.createDataFrame(ORDERS, RAW_ORDER_SCHEMA)
    return layers.build_layers(profiles, orders)


def _month(ts):
    return None if ts is None else ts.strftime("%Y-%m")


def test_dimension(tables):
    got = {r.customer_id: (r.email, r.country) for r in tables["dim_customers"].collect()}
    assert got == {
        "K1": ("ada@new.test", "Japan"),
        "K2": ("Unknown", "United States"),
        "K3": ("Unknown", "Unknown"),
        "K4": ("di@x.test", "Japan"),
    }


def test_fact_drops_invalid_amounts(tables):
    ids = sorted((r.order_id or "") for r in tables["fct_orders"].collect())
    assert ids == ["", "ord1", "ord2", "ord3", "ord4", "ord8", "ord9"]
    assert tables["fct_orders_extended"].count() == 7


def test_customer_summary_table(tables):
    got = {
        (r.customer_id, _month(r.order_month)): (r.customer_name, r.country, r.total_order_count,
                                                 round(r.total_order_amount, 2), r.avg_order_value)
        for r in tables["sem_customer_transaction_summary"].collect()
    }
    assert got == {
        ("K1", "2025-01"): ("Ada", "Japan", 2, 150.01, 75.01),
        ("K1", "2025-02"): ("Ada", "Japan", 1, 30.0, 30.0),
        ("K2", None): ("Bo", "United States", 1, 20.0, 20.0),
        ("K3", "2025-02"): ("Cy", "Unknown", 0, 15.0, None),
        ("K4", "2025-01"): ("Di", "Japan", 1, 10.0, 10.0),
        ("K9", "2025-01"): (None, None, 1, 40.0, 40.0),
    }


def test_regional_table(tables):
    got = {
        (r.country, _month(r.order_month)): (r.total_order_count, r.total_order_amount, r.aov)
        for r in tables["sem_regional_monthly_aov"].collect()
    }
    assert got == {
        ("Japan", "2025-01"): (3, 160.01, 53.34),
        ("Japan", "2025-02"): (1, 30.0, 30.0),
        ("United States", None): (1, 20.0, 20.0),
        ("Unknown", "2025-02"): (0, 15.0, None),
        (None, "2025-01"): (1, 40.0, 40.0),
    }


def test_all_time_summary_order_and_filters(tables):
    sem = tables["sem_customer_transaction_summary"]
    rows = serving.customer_summary_all_time(sem).collect()
    assert [r.customer_id for r in rows] == ["K1", "K9", "K2", "K3", "K4"]
    k1 = rows[0]
    assert (k1.order_month, k1.total_order_count, k1.total_order_amount, k1.avg_order_value) == ("ALL", 3, 180.01, 60.0)
    both = serving.customer_summary_all_time(sem, ["K1"], ["Bo"]).collect()
    assert sorted(r.customer_id for r in both) == ["K1", "K2"]
    assert serving.customer_summary(sem, months=["2025-13", "bad"]).count() == 0


def test_declared_average_differs_from_ratio(tables):
    sem = tables["sem_customer_transaction_summary"]
    jan = serving.month_filter(["2025-01"])
    ratio = semantic.metric_query(sem, semantic.CUSTOMER_SUMMARY, ["country"], ["avg_order_value"], [jan])
    avg = semantic.metric_query(
        sem, semantic.CUSTOMER_SUMMARY, ["country"], ["avg_order_value"], [jan], {"avg_order_value": "avg"}
    )
    japan = F.col("country") == "Japan"
    assert ratio.filter(japan).first().avg_order_value == 53.34
    assert avg.filter(japan).first().avg_order_value == pytest.approx(42.51, abs=0.005)


def test_regional_filters_and_trend(tables):
    regional = tables["sem_regional_monthly_aov"]
    rows = serving.regional_aov(regional, ["Japan"], ["2025-01", "2025-02"]).collect()
    assert [(r.country, r.order_month, r.aov) for r in rows] == [("Japan", "2025-01", 53.34), ("Japan", "2025-02", 30.0)]
    top = serving.country_with_highest_aov(regional).collect()
    assert [(r.country, r.aov) for r in top] == [("Japan", 47.5)]
    trend = serving.regional_aov_trend(regional, ["2025-01", "2025-02"]).collect()
    assert [r.series for r in trend] == ["Japan", "Japan", "Unknown"]
