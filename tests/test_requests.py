"""Many requests answered at once equal the same requests answered one by one. Requests and rows are made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from strata.operators import requests, serving

IDS, NAMES = ["C1", "C2", "C3", None], ["Ann", "Bo", None]


@pytest.fixture(scope="module")
def tables(spark):
    months = [dt.datetime(2025, m, 1) for m in (1, 2, 3)] + [None]
    rows = [
        (IDS[i % 4], NAMES[i % 3], ["Taiwan", "Japan", None][i % 5 % 3], months[i % 7 % 4], i % 3, i * 1.37)
        for i in range(60)
    ]
    sem = spark.createDataFrame(rows, "customer_id string, customer_name string, country string, order_month timestamp, total_order_count long, total_order_amount double")
    return sem.cache(), sem.drop("customer_id", "customer_name")


CUSTOMERS = [
    {}, {"months": ["2025-01"]}, {"months": ["2025-02", "2025-01", "2025-01"]}, {"customer_ids": ["C1"]},
    {"customer_ids": ["C1", "C9"], "customer_names": ["Ann"], "months": ["2025-03"]}, {"customer_names": ["Ann", "Bo"], "customer_ids": []},
    {"customer_ids": None, "months": None}, {"customer_ids": ["' OR 1=1 --", "*", ""]}, {"months": ["ALL"]}, {"months": [None, "2025-01"]},
]
REGIONS = [{}, {"countries": ["Japan"]}, {"countries": ["Japan", "Taiwan", "Japan"], "months": ["2025-01", "2025-02"]}, {"months": ["2025-03"]}, {"countries": ["*", ""]}]


def test_answers_equal_single_requests(spark, tables):
    sem, regional = tables
    calls = [("customer_summary", json.dumps(a)) for a in CUSTOMERS] + [("regional_aov", json.dumps(a)) for a in REGIONS]
    junk = [("ask_sql", "{}"), ("customer_summary", "[]"), ("customer_summary", "{"), ("regional_aov", "null"), ("regional_aov", "7")]
    got = {}
    for r in requests.answer_requests(spark.createDataFrame(calls * 2 + junk, "tool string, args string"), sem, regional).collect():
        got.setdefault((r.tool, r.args), []).append(tuple(r)[2:])
    want = {}
    for tool, args in calls:
        lists = {k: [v for v in given if v is not None] for k, given in json.loads(args).items() if given}
        if tool == "customer_summary":
            rows = [tuple(r) for r in serving.customer_summary(sem, **lists).collect()]
        else:
            rows = [(None, None, *r) for r in serving.regional_aov(regional, **lists).collect()]
        if rows:
            want[tool, args] = rows
    assert got.keys() == want.keys()
    for request, rows in want.items():
        assert sorted(got[request], key=str) == sorted(rows, key=str), request


def test_plan_reads_no_raw_orders(spark, tables, tmp_path):
    """Answers come from what was published."""
    sem, regional = tables
    for name, df in (("sem", sem), ("regional", regional)):
        df.write.parquet(f"{tmp_path}/{name}")
    calls = spark.createDataFrame([("customer_summary", "{}")], "tool string, args string")
    answers = requests.answer_requests(calls, spark.read.parquet(f"{tmp_path}/sem"), spark.read.parquet(f"{tmp_path}/regional"))
    assert {f.rsplit("/", 2)[1] for f in answers.inputFiles()} == {"sem", "regional"}
