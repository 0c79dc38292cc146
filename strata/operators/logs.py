"""Jobs over the assistant's logs: messages, generated SQL, grader replies and tool calls.

Per-run results are aggregations keyed by ``run_id``; per-run choices (which
key names the chart's label or value) are computed once per run with a
``groupBy`` and joined back, so a run with many records never has to sit in
one window partition.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions import records as R
from strata.functions import text as X


def message_intent_flags(messages: DataFrame) -> DataFrame:
    """Per message: whether it asks for a chart and whether it asks for a report."""
    chart, report = X.intent_flags("text")
    return messages.select("message_id", chart.alias("wants_chart"), report.alias("wants_report"))


def chart_titles(messages: DataFrame, n: int = 70) -> DataFrame:
    """Per message: a chart title, the text cut to ``n`` characters with an ellipsis when cut."""
    return messages.select("message_id", X.truncate_text("text", n, X.CUT_MARKER_TITLE).alias("title"))


def strip_sql_code_fences(statements: DataFrame) -> DataFrame:
    """Per statement: the SQL text without surrounding white space and Markdown fences."""
    return statements.select("statement_id", X.strip_code_fences("sql").alias("clean_sql"))


def sql_guard_audit(statements: DataFrame) -> DataFrame:
    """Per statement: the cleaned SQL, whether the read-only guard passes it, and why not."""
    cleaned = strip_sql_code_fences(statements)
    ok, reason = X.audit_sql("clean_sql")
    return cleaned.select("statement_id", "clean_sql", ok.alias("is_valid"), reason.alias("reason"))


def sql_guard_reason_counts(audit: DataFrame) -> DataFrame:
    """Statements per guard reason and their share of all statements.

    The per-reason table has one row per distinct reason (a handful), so the
    grand total is taken with a window over that small result.
    """
    from pyspark.sql import Window

    counts = audit.groupBy("reason").agg(F.count(F.lit(1)).alias("statements"))
    total = F.sum("statements").over(Window.partitionBy())
    return counts.select("reason", "statements", (F.col("statements") / total).alias("share"))


def judge_verdicts(runs: DataFrame) -> DataFrame:
    """Per run iteration: the grader's verdict, whether the run is complete, feedback and answer."""
    verdict, feedback = R.verdict_fields("judge_response")
    graded = runs.select(
        "run_id", "iteration", "think_answer", verdict.alias("verdict"), feedback.alias("_feedback")
    )
    complete = F.coalesce(F.col("verdict") == "PASS", F.lit(False)) | (F.col("iteration") >= 3)
    return graded.select(
        "run_id",
        "iteration",
        "verdict",
        complete.alias("is_complete"),
        F.when(complete, F.lit("")).otherwise(F.col("_feedback")).alias("feedback"),
        F.when(complete, F.col("think_answer")).otherwise(F.lit("")).alias("final_answer"),
    )


def run_stats(runs: DataFrame) -> DataFrame:
    """One row per run: last iteration, its running tool-call total and completion,
    and the answer of the earliest complete iteration ('' when none)."""
    graded = judge_verdicts(runs).join(
        runs.select("run_id", "iteration", "message_id", "tool_calls").dropDuplicates(["run_id", "iteration"]),
        on=["run_id", "iteration"],
    )
    return graded.groupBy("run_id").agg(
        F.max("message_id").alias("message_id"),
        F.max("iteration").alias("iterations"),
        F.max_by("tool_calls", "iteration").alias("tool_calls"),
        F.max_by("is_complete", "iteration").alias("completed"),
        F.when(
            F.max(F.col("is_complete").cast("int")) == 1,
            F.min_by("final_answer", F.when(F.col("is_complete"), F.col("iteration"))),
        )
        .otherwise(F.lit(""))
        .alias("final_answer"),
    )


def answer_plain_text(runs: DataFrame) -> DataFrame:
    """Per run iteration: the answer without Markdown emphasis or code marks, cut for reports."""
    return runs.select("run_id", "iteration", X.strip_markdown("think_answer").alias("plain_answer"))


def answered_questions(stats: DataFrame, messages: DataFrame) -> DataFrame:
    """Each run with its question text, the question's intent flags and the plain answer."""
    chart, report = X.intent_flags("text")
    msg = messages.select(
        "message_id", F.col("text").alias("question"), chart.alias("_chart"), report.alias("_report")
    )
    return stats.join(msg, on="message_id", how="left").select(
        "run_id",
        "message_id",
        "question",
        F.coalesce("_chart", F.lit(False)).alias("wants_chart"),
        F.coalesce("_report", F.lit(False)).alias("wants_report"),
        "iterations",
        "tool_calls",
        X.strip_markdown("final_answer").alias("answer"),
    )


def tool_result_evidence(calls: DataFrame, n: int = 8000) -> DataFrame:
    """Per tool call: the logged result bounded in length, as grading evidence."""
    return calls.select(
        "run_id",
        "seq",
        X.truncate_text("result", n, X.CUT_MARKER_EVIDENCE).alias("evidence"),
        F.coalesce(F.char_length("result") > n, F.lit(False)).alias("truncated"),
    )


def _parsed_calls(calls: DataFrame) -> DataFrame:
    """Tool calls with ``_json`` (result as JSON text), ``_parsed`` (its VARIANT) and ``_elements``."""
    with_json = R.with_json_text(calls, "result", "_json", "_parsed")
    return R.with_record_elements(with_json, "_json", parsed_col="_parsed")


def flatten_tool_results(calls: DataFrame) -> DataFrame:
    """One row per returned record, with its 0-based position and key/value map."""
    return (
        _parsed_calls(calls)
        # explode_outer: a plain explode would make the optimizer add a
        # size(...) > 0 filter that re-evaluates the whole parse chain.
        .select("run_id", "seq", F.explode_outer("_elements").alias("_e"))
        .filter(F.col("_e").isNotNull())
        .select(
            "run_id",
            "seq",
            F.col("_e.pos").cast("int").alias("record_no"),
            R.record_map(F.col("_e.obj")).alias("record"),
        )
    )


def tool_usage_by_month(calls: DataFrame) -> DataFrame:
    """Calls, distinct runs, error results and record-less results per tool and month."""
    parsed = _parsed_calls(calls)
    v = F.col("_parsed")
    is_error = F.coalesce(
        F.schema_of_variant(v).startswith("OBJECT")
        & F.try_variant_get(v, "$.error", "variant").isNotNull(),
        F.lit(False),
    )
    return parsed.groupBy("tool", F.date_format("called_at", "yyyy-MM").alias("month")).agg(
        F.count(F.lit(1)).alias("calls"),
        F.countDistinct("run_id").alias("runs"),
        F.count_if(is_error).alias("error_calls"),
        F.count_if(F.size("_elements") == 0).alias("empty_calls"),
    )


# --- chart data ------------------------------------------------------------

SERIES_KEYS = ("country", "customer_name")
TIME_VALUE_KEYS = ("aov", "avg_order_value", "total_order_amount")
LABEL_KEYS = ("country", "customer_name", "customer_id")
BAR_VALUE_KEYS = ("aov", "avg_order_value", "total_order_amount", "total_order_count")


def _first_present(flags: dict[str, str], keys) -> F.Column:
    out = None
    for k in keys:
        cond = F.col(flags[k])
        out = F.when(cond, F.lit(k)) if out is None else out.when(cond, F.lit(k))
    return out


def _run_keys(flat: DataFrame, keys) -> tuple[DataFrame, dict[str, str]]:
    names = {k: f"_has_{k}" for k in keys}
    per_run = flat.groupBy("run_id").agg(
        *[F.max(F.map_contains_key("record", k).cast("int")).cast("boolean").alias(n) for k, n in names.items()]
    )
    return per_run, names


def _as_double(c: F.Column) -> F.Column:
    return c.try_cast("double")


def chart_time_series_data(flat: DataFrame) -> DataFrame:
    """Series, month and value per record of runs whose records carry ``order_month``."""
    keys = ("order_month",) + SERIES_KEYS + TIME_VALUE_KEYS
    per_run, has = _run_keys(flat, keys)
    choice = per_run.filter(F.col(has["order_month"])).select(
        "run_id",
        _first_present(has, TIME_VALUE_KEYS).alias("_value_key"),
        _first_present(has, SERIES_KEYS).alias("_series_key"),
    ).filter(F.col("_value_key").isNotNull())
    rec = flat.join(choice, on="run_id")
    series = F.when(F.col("_series_key").isNotNull(), F.element_at("record", F.col("_series_key")))
    m = F.element_at("record", F.lit("order_month"))
    month = F.coalesce(
        F.when(m.rlike(r"^[0-9]{4}-[0-9]{2}$"), F.try_to_timestamp(m, F.lit("yyyy-MM"))),
        F.when(m.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"), F.try_to_timestamp(m, F.lit("yyyy-MM-dd"))),
        F.when(m.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}"), F.try_to_timestamp(m)),
    )
    return rec.filter(F.col("_series_key").isNull() | series.isNotNull()).select(
        "run_id",
        "seq",
        "record_no",
        series.alias("series"),
        month.alias("month"),
        _as_double(F.element_at("record", F.col("_value_key"))).alias("value"),
    )


def chart_bar_data(flat: DataFrame, n: int = 15) -> DataFrame:
    """Up to ``n`` labelled values per run whose records carry no ``order_month``.

    Fallback keys come from the key order of the run's records: the first
    key of its first record for the label, and the first key by appearance
    whose non-null values are all numbers for the value.
    """
    from pyspark.sql import Window

    keys = ("order_month",) + LABEL_KEYS + BAR_VALUE_KEYS
    per_run, has = _run_keys(flat, keys)
    runs = per_run.filter(~F.col(has["order_month"]))
    # Key order per run: position of each key's first appearance, and whether all its values are numeric.
    entries = flat.join(runs.select("run_id"), on="run_id", how="left_semi").select(
        "run_id", "seq", "record_no", F.posexplode("record").alias("kpos", "key", "val")
    )
    key_stats = entries.groupBy("run_id", "key").agg(
        F.min(F.struct("seq", "record_no", "kpos")).alias("_first"),
        F.count_if(F.col("val").isNotNull() & _as_double(F.col("val")).isNull()).alias("_non_numeric"),
        F.count_if(F.col("val").isNotNull()).alias("_values"),
    )
    first_record = entries.groupBy("run_id").agg(F.min(F.struct("seq", "record_no")).alias("_r0"))
    fallback = key_stats.join(first_record, on="run_id").groupBy("run_id").agg(
        F.min_by(
            "key",
            F.when(
                (F.col("_first.seq") == F.col("_r0.seq")) & (F.col("_first.record_no") == F.col("_r0.record_no")),
                F.col("_first.kpos"),
            ),
        ).alias("_first_key"),
        F.min_by("key", F.when((F.col("_non_numeric") == 0) & (F.col("_values") > 0), F.col("_first"))).alias(
            "_numeric_key"
        ),
    )
    choice = runs.join(fallback, on="run_id", how="left").select(
        "run_id",
        F.coalesce(_first_present(has, LABEL_KEYS), F.col("_first_key")).alias("_label_key"),
        F.coalesce(_first_present(has, BAR_VALUE_KEYS), F.col("_numeric_key")).alias("_value_key"),
    ).filter(F.col("_value_key").isNotNull() & F.col("_label_key").isNotNull())
    label = F.element_at("record", F.col("_label_key"))
    value = _as_double(F.element_at("record", F.col("_value_key")))
    usable = flat.join(choice, on="run_id").select("run_id", "seq", "record_no", label.alias("label"), value.alias("value"))
    usable = usable.filter(F.col("label").isNotNull() & F.col("value").isNotNull())
    w = Window.partitionBy("run_id").orderBy("seq", "record_no")
    return (
        usable.withColumn("rank", F.row_number().over(w).cast("int"))
        .filter(F.col("rank") <= n)
        .select("run_id", "rank", "label", "value")
    )


def merged_tool_results(flat: DataFrame, columns: list[str]) -> DataFrame:
    """Records stacked by column name into one wide table; missing columns are NULL."""
    return flat.select(
        "run_id", "seq", "record_no", *[F.element_at("record", F.lit(c)).alias(c) for c in columns]
    )


def record_columns(flat: DataFrame) -> DataFrame:
    """Distinct record keys in order of first appearance (the wide table's schema)."""
    return (
        flat.select("run_id", "seq", "record_no", F.posexplode("record").alias("kpos", "key", "val"))
        .groupBy("key")
        .agg(F.min(F.struct("run_id", "seq", "record_no", "kpos")).alias("_first"))
        .orderBy("_first")
        .select("key")
    )
