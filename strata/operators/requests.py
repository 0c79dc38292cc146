"""Answers to many logged requests at once, from the published customer and regional tables.

A request's argument lists are data, never SQL: they become join keys.  Requests that ask
for the same thing in other words (order or repeats in a list, null or no list) share one
answer.  A list that is absent, null or empty matches everything.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleaning import month_label, ratio, round_money
from strata.functions.records import single_json
from strata.operators.serving import ALL_MONTHS

CUSTOMER_TOOL, REGIONAL_TOOL = "customer_summary", "regional_aov"
LISTS = ("customer_ids", "customer_names", "countries", "months")
ANSWER_COLUMNS = [
    "customer_id", "customer_name", "country", "order_month",
    "total_order_count", "total_order_amount", "avg_order_value",
]


def requests(tool_calls: DataFrame) -> DataFrame:
    """Distinct (``tool``, ``args``) of both tools with their argument lists, sorted and without repeats.

    Arguments that aren't a JSON object are left out.  An argument that isn't a list counts as absent.
    """
    parsed = single_json(F.col("args"))

    def values(name: str) -> Column:
        found = F.try_variant_get("_json", f"$.{name}", "array<string>")
        return F.coalesce(F.array_sort(F.array_distinct(F.array_compact(found))), F.array().cast("array<string>"))

    rows = tool_calls.where(F.col("tool").isin(CUSTOMER_TOOL, REGIONAL_TOOL)).select("tool", "args").distinct()
    rows = rows.withColumn("_json", parsed).where(F.schema_of_variant("_json").startswith("OBJECT"))
    return rows.select("tool", "args", *[values(name).alias(name) for name in LISTS])


def _distinct_needs(asked: DataFrame, names: tuple[str, ...]) -> DataFrame:
    return asked.select(*names).distinct().withColumn("need", F.xxhash64(*names))


def _in_months(rows: DataFrame) -> DataFrame:
    """Rows whose month is listed, or all if no month is."""
    return rows.where((F.size("months") == 0) | F.array_contains("months", month_label("order_month")))


def customer_answers(asked: DataFrame, summary: DataFrame) -> DataFrame:
    """Each customer request with its rows: customers by id or name, by month if months are listed, else over all time."""
    names = ("customer_ids", "customer_names", "months")
    needs = _distinct_needs(asked, names)
    some = (F.size("customer_ids") > 0) | (F.size("customer_names") > 0)
    by_id = needs.select("*", F.explode("customer_ids").alias("customer_id")).join(summary, "customer_id")
    by_name = needs.select("*", F.explode("customer_names").alias("customer_name")).join(summary, "customer_name")
    by_name = by_name.where(~F.coalesce(F.array_contains("customer_ids", F.col("customer_id")), F.lit(False)))
    picked = [_in_months(rows) for rows in (by_id, by_name)]
    # Requests for all customers: by month through the months they list, and once for all time.
    everyone = needs.where(~some)
    by_month = everyone.select("*", F.explode("months").alias("_m")).join(
        summary.withColumn("_m", month_label("order_month")), "_m")
    columns = ["need", F.when(F.size("months") > 0, month_label("order_month")).otherwise(ALL_MONTHS).alias("label"), *summary.columns]
    rows = reduce(DataFrame.unionByName, [r.select(*columns) for r in (*picked, by_month)])
    keys = ["customer_id", "customer_name", "country"]
    sums = [F.sum("total_order_count").alias("count"), F.sum("total_order_amount").alias("amount")]
    all_time = summary.groupBy(*keys).agg(*sums).withColumns({"label": F.lit(ALL_MONTHS), "_all": F.lit(True)})
    no_lists = everyone.where(F.size("months") == 0).select("need", F.lit(True).alias("_all"))  # one row at most
    all_time = all_time.join(F.broadcast(no_lists), "_all")
    found = rows.groupBy("need", "label", *keys).agg(*sums).unionByName(all_time.drop("_all"))
    return _attach(asked, names, found)


def regional_answers(asked: DataFrame, regional: DataFrame) -> DataFrame:
    """Each regional request with its rows, one per country and month."""
    names = ("countries", "months")

    def wanted(values: str) -> Column:
        """The listed values, or one that stands for any."""
        listed = F.transform(values, lambda v: F.struct(F.lit(False).alias("any"), v.alias("value")))
        return F.explode(F.when(F.size(values) > 0, listed).otherwise(F.array(F.struct(F.lit(True).alias("any"), F.lit("").alias("value")))))

    def offered(value: str) -> Column:
        """A row answers to its own value, and to any."""
        return F.explode(F.array(
            F.struct(F.lit(False).alias("any"), F.col(value).alias("value")), F.struct(F.lit(True).alias("any"), F.lit("").alias("value"))))

    keys = ["c.any", "c.value", "m.any", "m.value"]
    flat = [F.col(k).alias(f"k{i}") for i, k in enumerate(keys)]
    needs = _distinct_needs(asked, names).select("need", "months", wanted("countries").alias("c")).select("need", "c", wanted("months").alias("m"))
    rows = regional.groupBy("country", month_label("order_month").alias("label")).agg(
        F.sum("total_order_count").alias("count"), F.sum("total_order_amount").alias("amount"))
    rows = rows.select("*", offered("country").alias("c")).select("*", offered("label").alias("m"))
    nobody = [F.lit(None).cast("string").alias(c) for c in ("customer_id", "customer_name")]
    found = needs.select("need", *flat).join(rows.select("label", "country", "count", "amount", *flat), ["k0", "k1", "k2", "k3"])
    found = found.select("need", "label", *nobody, "country", "count", "amount")
    return _attach(asked, names, found)


def _attach(asked: DataFrame, names: tuple[str, ...], found: DataFrame) -> DataFrame:
    """Give every request the rows of what it needs."""
    answers = found.select(
        "need", "customer_id", "customer_name", "country", F.col("label").alias("order_month"),
        F.col("count").alias("total_order_count"), round_money("amount").alias("total_order_amount"),
        ratio("amount", "count").alias("avg_order_value"))
    return asked.select("tool", "args", F.xxhash64(*names).alias("need")).join(answers, "need").select("tool", "args", *ANSWER_COLUMNS)


def answer_requests(tool_calls: DataFrame, summary: DataFrame, regional: DataFrame) -> DataFrame:
    """All logged customer and regional requests with the rows they ask for; requests that match nothing have none."""
    asked = requests(tool_calls)
    return customer_answers(asked.where(F.col("tool") == CUSTOMER_TOOL), summary).unionByName(
        regional_answers(asked.where(F.col("tool") == REGIONAL_TOOL), regional))
