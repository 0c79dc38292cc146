"""Guarded SQL on published tables, parameterized SQL, and stacking results by name."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.operators.results import union_results
from strata.plans import refresh
from strata.sources.tables import LayeredStore, read_table
from tests.conftest import data_dir


@pytest.fixture(scope="module")
def published(spark, tmp_path_factory):
    folder = data_dir("sf0.01")
    store = LayeredStore(spark, str(tmp_path_factory.mktemp("published")))
    refresh.refresh_layers(spark, read_table(spark, folder, "raw_customer_profile"), refresh.raw_order_feed(folder), store)
    return store


def test_union_results_widens_conflicting_columns(spark):
    # Two result shapes made up for the test: months as labels and as timestamps.
    a = spark.createDataFrame([("K1", "ALL", 3)], "customer_id string, order_month string, total_order_count int")
    b = spark.createDataFrame(
        [("Japan", dt.datetime(2025, 1, 1), 2.5), ("Japan", dt.datetime(2025, 1, 1), 2.5)],
        "country string, order_month timestamp, total_order_count double",
    )
    out = union_results([a, b])
    assert dict(out.dtypes) == {
        "customer_id": "string", "order_month": "string", "total_order_count": "double", "country": "string",
    }
    rows = out.collect()
    assert len(rows) == 3
    assert rows[0].order_month == "ALL" and rows[1].order_month.startswith("2025-01-01")
    assert rows[1].customer_id is None and rows[0].country is None
