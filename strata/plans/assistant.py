"""Jobs over the assistant's logs (messages, generated SQL, grader replies, tool calls).

Each takes a session and the folder holding the raw tables and returns a
lazy ``DataFrame``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from strata.operators import evidence, logs
from strata.plans.pipeline import run_store
from strata.sources.tables import read_table

MESSAGES, STATEMENTS, RUNS, CALLS = "chat_messages", "sql_statements", "agent_runs", "tool_calls"


def message_intent_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Chart and report wishes of every chat message."""
    return logs.message_intent_flags(read_table(spark, folder, MESSAGES))


def chart_titles(spark: SparkSession, folder: str) -> DataFrame:
    """Chart titles for every chat message."""
    return logs.chart_titles(read_table(spark, folder, MESSAGES))


def strip_sql_code_fences(spark: SparkSession, folder: str) -> DataFrame:
    """Every generated statement with fences and padding removed."""
    return logs.strip_sql_code_fences(read_table(spark, folder, STATEMENTS))


def sql_guard_audit(spark: SparkSession, folder: str) -> DataFrame:
    """The read-only guard's decision for every generated statement."""
    return logs.sql_guard_audit(read_table(spark, folder, STATEMENTS))


def sql_guard_reason_counts(spark: SparkSession, folder: str) -> DataFrame:
    """How often each guard outcome occurs, to watch how much generated SQL is blocked."""
    return logs.sql_guard_reason_counts(sql_guard_audit(spark, folder))


def judge_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Grader verdicts and completion for every logged run iteration."""
    return logs.judge_verdicts(read_table(spark, folder, RUNS))


def run_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Per question run: iterations, tool calls made and the accepted answer."""
    return logs.run_stats(read_table(spark, folder, RUNS))


def answer_plain_text(spark: SparkSession, folder: str) -> DataFrame:
    """Plain-text answers for reports."""
    return logs.answer_plain_text(read_table(spark, folder, RUNS))


def answered_questions(spark: SparkSession, folder: str) -> DataFrame:
    """Per run: the question, its chart and report wishes, the effort spent and the plain answer."""
    return logs.answered_questions(run_stats(spark, folder), read_table(spark, folder, MESSAGES))


def tool_result_evidence(spark: SparkSession, folder: str) -> DataFrame:
    """Tool results bounded to the grader's evidence limit."""
    return logs.tool_result_evidence(read_table(spark, folder, CALLS))


def flatten_tool_results(spark: SparkSession, folder: str) -> DataFrame:
    """One row per record returned by a logged tool call."""
    return logs.flatten_tool_results(read_table(spark, folder, CALLS))


def tool_usage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Calls, runs, errors and empty results per tool and month."""
    return logs.tool_usage_by_month(read_table(spark, folder, CALLS))


def flattened_once(spark: SparkSession, folder: str) -> DataFrame:
    """Flattened records written once as a table in the shared folder.

    The chart and merge jobs read the records several times (per-run key
    choices, then the records themselves); writing them parses each logged
    result once and cuts the lineage before those branches.
    """
    return run_store(spark).materialize(flatten_tool_results(spark, folder), "work", "tool_records")


def chart_time_series_data(spark: SparkSession, folder: str) -> DataFrame:
    """Chart series for questions whose results carry a month."""
    return logs.chart_time_series_data(flattened_once(spark, folder))


def chart_bar_data(spark: SparkSession, folder: str) -> DataFrame:
    """Chart bars for questions whose results carry no month."""
    return logs.chart_bar_data(flattened_once(spark, folder))


def merged_tool_results(spark: SparkSession, folder: str) -> DataFrame:
    """All records of each question's tool calls as one wide table, one column per record key.

    The column list is the set of distinct record keys, a schema-sized
    result; it is the only thing brought to the driver.
    """
    flat = flattened_once(spark, folder)
    columns = [r.key for r in logs.record_columns(flat).collect()]
    return logs.merged_tool_results(flat, columns)


def answer_number_check(spark: SparkSession, folder: str) -> DataFrame:
    """Numbers of each accepted answer, and whether the question's tool results support them."""
    return evidence.answer_number_check(run_stats(spark, folder), flatten_tool_results(spark, folder))
