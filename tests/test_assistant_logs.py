"""Log and text jobs against straightforward Python versions of the same rules."""

from __future__ import annotations

import ast
import csv
import io
import json
import time

import pytest
from pyspark.sql import functions as F
from strata.operators import logs
from strata.plans import assistant
from tests.conftest import data_dir

SCALES = ["sf0.01", "odd"]

CHART = ["chart", "graph", "plot", "visual", "visualize", "趨勢圖", "圖表", "圖", "グラフ", "可視化", "チャート"]
REPORT = ["report", "pdf", "export", "報告", "匯出", "レポート", "エクスポート"]


def _rows(spark, folder, table):
    return spark.read.parquet(f"{folder}/{table}.parquet").collect()


# Statements made up for the test: text, cleaned text, reason of refusal ("" if allowed).
GUARD_CASES = [
    ("SELECT 1", "SELECT 1", ""),
    ("  with a as (select 1) select * from a  ", "with a as (select 1) select * from a", ""),
    ("```sql\nSELECT 1\n```", "SELECT 1", ""),
    ("```SQL SELECT 1```", "SELECT 1", ""),
    ("```\nSELECT 1;\n```\n", "SELECT 1;", ""),
    ("SELECT updated_at, created FROM t", "SELECT updated_at, created FROM t", ""),
    ("SELECT 'drop it'", "SELECT 'drop it'", "Forbidden keyword: DROP"),
    ("WITH a AS (SELECT 1) DELETE FROM t", "WITH a AS (SELECT 1) DELETE FROM t", "Forbidden keyword: DELETE"),
    ("SELECT 1; SELECT 2;", "SELECT 1; SELECT 2;", "Multi-statement SQL is not allowed"),
    ("DROP TABLE t", "DROP TABLE t", "SQL must start with SELECT or WITH"),
    ("-- note\nSELECT 1", "-- note\nSELECT 1", "SQL must start with SELECT or WITH"),
    ("", "", "SQL must start with SELECT or WITH"),
    (None, None, "SQL must start with SELECT or WITH"),
]

# Grader replies made up for the test: reply, verdict, feedback.
VERDICT_CASES = [
    ('{"verdict": "FAIL", "feedback": "add months"}', "FAIL", "add months"),
    ('Sure:\n```json\n{"verdict":"PASS","feedback":""}\n```', "PASS", ""),
    ('{"verdict": "pass"}', "pass", ""),
    ('{"feedback": "no verdict"}', "PASS", "no verdict"),
    ('{"verdict": null, "feedback": 3}', None, "3"),
    ('{"verdict":"FAIL","verdict":"FAIL"}', "FAIL", ""),
    ('{"verdict": "FAIL", }', "PASS", ""),
    ('{"verdict":"FAIL"} {"verdict":"FAIL"}', "PASS", ""),
    ("Looks good to me", "PASS", ""),
    ("", "PASS", ""),
    (None, "PASS", ""),
]

# Logged tool results made up for the test, with the records they hold: position and values by key.
RESULT_CASES = [
    ('[{"country": "Japan", "aov": 12.5}, {"country": null, "aov": 7}]', [(0, {"country": "Japan", "aov": "12.5"}), (1, {"country": None, "aov": "7"})]),
    ('{"generated_sql": "SELECT 1", "row_count": 1, "data": [{"n": "01"}]}', [(0, {"n": "01"})]),
    ('[{"type": "text", "text": "[{\\"a\\": true, \\"b\\": [1, 2]}]"}]', [(0, {"a": "true", "b": "[1,2]"})]),
    ("[{'a': None, 'b': 'x'}]", [(0, {"a": None, "b": "x"})]),
    ('[1, {"a": 1}, "x"]', [(1, {"a": "1"})]),
    ('[{"a": 1, "a": 2, "b": null}]', [(0, {"a": "2", "b": None})]),
    ('[{"type": "text", "text": "[{\\"a\\": 1, \\"a\\": null}]"}]', [(0, {"a": None})]),
    ('[{"run_id": "r", "": "no name"}]', [(0, {"run_id": "r", "": "no name"})]),
    ('{"error": "no such table"}', []),
    ('{"data": 3}', []),
    ('[{"a": 1}', []),
    ('[{"a": 1}] [{"a": 2}]', []),
    ("[]", []),
    ("", []),
    (None, []),
]


@pytest.mark.parametrize("scale", SCALES)
def test_intent_flags(spark, scale):
    folder = data_dir(scale)
    want = {
        r.message_id: (
            any(k in (r.text or "").lower() for k in CHART),
            any(k in (r.text or "").lower() for k in REPORT),
        )
        for r in _rows(spark, folder, "chat_messages")
    }
    got = {r.message_id: (r.wants_chart, r.wants_report) for r in assistant.message_intent_flags(spark, folder).collect()}
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_titles_and_plain_answers(spark, scale):
    folder = data_dir(scale)
    want = {}
    for r in _rows(spark, folder, "chat_messages"):
        t = r.text
        want[r.message_id] = None if t is None else (t if len(t) <= 70 else t[:70] + "…")
    assert {r.message_id: r.title for r in assistant.chart_titles(spark, folder).collect()} == want
    runs = _rows(spark, folder, "agent_runs")
    want2 = sorted(
        (r.run_id, r.iteration, None if r.think_answer is None else r.think_answer.replace("*", "").replace("`", "")[:3000])
        for r in runs
    )
    got2 = sorted(tuple(r) for r in assistant.answer_plain_text(spark, folder).collect())
    assert got2 == want2


def test_sql_guard(spark):
    rows = spark.createDataFrame([(i, c[0]) for i, c in enumerate(GUARD_CASES)], "statement_id long, sql string")
    got = {r.statement_id: (r.clean_sql, r.is_valid, r.reason) for r in logs.sql_guard_audit(rows).collect()}
    assert got == {i: (clean, reason == "", reason) for i, (_, clean, reason) in enumerate(GUARD_CASES)}


@pytest.mark.parametrize("scale", SCALES)
def test_guard_reasons_cover_every_statement(spark, scale):
    folder = data_dir(scale)
    counts = {r.reason: r.statements for r in assistant.sql_guard_reason_counts(spark, folder).collect()}
    assert sum(counts.values()) == len(_rows(spark, folder, "sql_statements"))


def _graded(spark, folder):
    """(run, iteration) to (complete, final answer), as the verdict job gives them."""
    return {(r.run_id, r.iteration): (r.is_complete, r.final_answer) for r in assistant.judge_verdicts(spark, folder).collect()}


@pytest.mark.parametrize("scale", SCALES)
def test_judge_verdicts_and_run_stats(spark, scale):
    folder = data_dir(scale)
    graded = _graded(spark, folder)
    runs = {(r.run_id, r.iteration): r for r in _rows(spark, folder, "agent_runs")}
    assert graded.keys() == runs.keys()
    for key, (complete, answer) in graded.items():
        assert complete or key[1] < 3
        assert answer == (runs[key].think_answer if complete else "")
    for s in assistant.run_stats(spark, folder).collect():
        own = sorted(i for run, i in graded if run == s.run_id)
        assert (s.iterations, s.completed) == (own[-1], graded[s.run_id, own[-1]][0])
        assert s.final_answer == next((graded[s.run_id, i][1] for i in own if graded[s.run_id, i][0]), "")


def test_flatten_tool_results(spark):
    calls = [(1, i, "ask_sql", text) for i, (text, _) in enumerate(RESULT_CASES)]
    flat = logs.flatten_tool_results(spark.createDataFrame(calls, "run_id long, seq int, tool string, result string"))
    # Collected maps become unordered dicts, so the key order is read with map_keys.
    got = sorted((r.seq, r.record_no, [(k, r.record[k]) for k in r.keys]) for r in flat.select("*", F.map_keys("record").alias("keys")).collect())
    assert got == [(i, at, list(record.items())) for i, (_, records) in enumerate(RESULT_CASES) for at, record in records]


def _without_records(spark, folder):
    """(run_id, seq) of the calls that returned no record."""
    filled = {(r.run_id, r.seq) for r in assistant.flatten_tool_results(spark, folder).select("run_id", "seq").distinct().collect()}
    return {(r.run_id, r.seq) for r in _rows(spark, folder, "tool_calls")} - filled


@pytest.mark.parametrize("scale", SCALES)
def test_evidence_and_usage(spark, scale):
    folder = data_dir(scale)
    calls = _rows(spark, folder, "tool_calls")
    want = {}
    for r in calls:
        res = r.result
        cut = res is not None and len(res) > 8000
        want[(r.run_id, r.seq)] = (res[:8000] + "\n... (truncated)" if cut else res, cut)
    got = {(r.run_id, r.seq): (r.evidence, r.truncated) for r in assistant.tool_result_evidence(spark, folder).collect()}
    assert got == want
    usage = assistant.tool_usage_by_month(spark, folder).collect()
    assert sum(r.calls for r in usage) == len(calls)
    assert all(r.empty_calls >= r.error_calls for r in usage)
    assert sum(r.empty_calls for r in usage) == len(_without_records(spark, folder))


@pytest.mark.parametrize("scale", SCALES)
def test_answered_questions(spark, scale):
    folder = data_dir(scale)
    runs = _rows(spark, folder, "agent_runs")
    graded = _graded(spark, folder)
    messages = {r.message_id: r.text for r in _rows(spark, folder, "chat_messages")}
    by_run = {}
    for r in runs:
        by_run.setdefault(r.run_id, {})[r.iteration] = r
    want = {}
    for run_id, its in by_run.items():
        last = max(its)
        done = [i for i in sorted(its) if graded[(run_id, i)][0]]
        answer = graded[(run_id, done[0])][1] if done else ""
        mid = its[last].message_id
        text = messages.get(mid)
        want[run_id] = (
            mid,
            text,
            any(k in (text or "").lower() for k in CHART),
            any(k in (text or "").lower() for k in REPORT),
            last,
            its[last].tool_calls,
            None if answer is None else answer.replace("*", "").replace("`", "")[:3000],
        )
    got = {
        r.run_id: (r.message_id, r.question, r.wants_chart, r.wants_report, r.iterations, r.tool_calls, r.answer)
        for r in assistant.answered_questions(spark, folder).collect()
    }
    assert got == want


@pytest.mark.parametrize("scale", SCALES)
def test_tool_usage_by_month(spark, scale):
    folder = data_dir(scale)
    want, bare = {}, _without_records(spark, folder)
    for r in _rows(spark, folder, "tool_calls"):
        key = (r.tool, r.called_at.strftime("%Y-%m"))
        calls, runs, errors, empty = want.get(key, (0, set(), 0, 0))
        try:
            v = json.loads(r.result)
        except (TypeError, ValueError):
            try:
                v = ast.literal_eval(r.result)
            except (ValueError, SyntaxError, TypeError, MemoryError, RecursionError):
                v = None
        is_error = isinstance(v, dict) and "error" in v
        want[key] = (calls + 1, runs | {r.run_id}, errors + is_error, empty + ((r.run_id, r.seq) in bare))
    want = {k: (c, len(rs), e, m) for k, (c, rs, e, m) in want.items()}
    got = {
        (r.tool, r.month): (r.calls, r.runs, r.error_calls, r.empty_calls)
        for r in assistant.tool_usage_by_month(spark, folder).collect()
    }
    assert got == want


def test_merged_results_and_exports(spark):
    folder = data_dir("sf0.01")
    merged = assistant.merged_tool_results(spark, folder)
    flat = {
        (r.run_id, r.seq, r.record_no): r.record
        for r in assistant.flatten_tool_results(spark, folder).collect()
    }
    columns = [c for c in merged.columns if c not in ("run_id", "seq", "record_no")]
    assert set(columns) == {k for rec in flat.values() for k in rec}
    for r in merged.collect():
        rec = flat[(r.run_id, r.seq, r.record_no)]
        assert all(r[c] == rec.get(c) for c in columns)
    assert merged.count() == len(flat)
