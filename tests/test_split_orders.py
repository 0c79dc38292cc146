"""Jobs on the order feed read a table of several part files like one of a single file."""

from __future__ import annotations

import datetime as dt

import pytest

from strata.plans import refresh
from strata.sources.tables import RAW_CUSTOMER_PROFILE_SCHEMA, RAW_ORDER_SCHEMA

ORDERS = [
    ("O1", "C00000000001", 10.0, "completed", "2025-01-05", dt.datetime(2025, 1, 6)),
    ("O2", "C00000000001", 30.0, "completed", "2025-01-20", dt.datetime(2025, 1, 21)),
]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    """Made-up tables of one customer with two orders, which lie in a file each."""
    root = str(tmp_path_factory.mktemp("tables"))
    for row in ORDERS:
        spark.createDataFrame([row], RAW_ORDER_SCHEMA).coalesce(1).write.mode("append").parquet(f"{root}/raw_order_transactions.parquet")
    tables = {
        "raw_customer_profile": ([("C00000000001", "Ada", "ada@example.test", "Japan", "2025/1/1 10:00")], RAW_CUSTOMER_PROFILE_SCHEMA),
        "order_refunds": ([(1, "O1", "refund", 4.0, dt.datetime(2025, 2, 1))], "refund_id long, order_id string, kind string, amount double, refunded_at timestamp"),
        "tool_calls": ([(1, 1, 1, "regional_aov", '{"countries": ["Japan"], "months": ["2025-01"]}', "[]", dt.datetime(2025, 3, 1))],
                       "run_id long, iteration int, seq int, tool string, args string, result string, called_at timestamp"),
        "sql_statements": ([(1, 1, dt.datetime(2025, 3, 1), "SELECT sum(amount) AS total FROM silver.fct_orders")], "statement_id long, run_id long, created_at timestamp, sql string"),
    }
    for name, (rows, schema) in tables.items():
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/{name}.parquet")
    return root


def test_metrics_of_orders_in_several_files(spark, folder, workdir):
    rows = refresh.semantic_model_metrics(spark, folder, root=workdir).where("table_name = 'sem_customer_transaction_summary' and dimension = 'country'")
    assert {(r.member, r.metric): r.value for r in rows.collect()} == {
        ("Japan", "total_order_count"): 2.0, ("Japan", "total_order_amount"): 40.0, ("Japan", "avg_order_value"): 20.0}
