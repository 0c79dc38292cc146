"""The six pipeline tables: silver dimension and facts, gold roll-up, diamond semantics.

All functions are pure ``DataFrame -> DataFrame`` transforms.  The fact
functions contain no aggregation or ordering, so the very same code runs on a
batch scan and on a streaming scan.

Scale notes
-----------
* ``dim_customers`` keeps the newest row per key with ``row_number() == 1``;
  Spark plans this as a partial ``WindowGroupLimit`` before the shuffle, so
  only one candidate row per key and map task crosses the network.
* ``fct_orders_extended`` is the only join.  It is a left equi-join on
  ``customer_id`` with no broadcast hint: the dimension grows with the
  customer base, so the planner broadcasts it only when its measured size is
  under ``spark.sql.autoBroadcastJoinThreshold`` (adaptive execution checks
  the real size after the dimension's shuffle) and falls back to a
  sort-merge join beyond it.  Given a list of hot customers, the join spreads
  their orders over salt buckets (``joins.salted_left_join``); without one, a hot
  customer's orders meet in one task.  The dimension side holds one row per key.
* ``customer_monthly_stats`` sums orders per customer and month before it joins
  the dimension, so no task receives a hot customer's single orders.
* The gold and diamond aggregates are additive, so partial aggregation
  collapses hot keys on the map side before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import (
    clean_email,
    month_start,
    parse_order_date,
    parse_profile_ts,
    ratio,
    round_money,
    standardize_country,
    valid_amount,
)
from strata.operators.joins import salted_left_join

DIM_CUSTOMERS_COMMENT = (
    "Customer dimension: country names standardized, newest profile kept per customer"
)
FCT_ORDERS_COMMENT = (
    "Order facts: rows with amount <= 0 dropped by rule valid_amount, mixed date text parsed"
)
CURRENT_ORDERS_COMMENT = "One row per order: its newest version, if valid"
FCT_ORDERS_EXTENDED_COMMENT = "Order facts widened with the customer dimension"
GOLD_COMMENT = "Monthly order count and revenue per month, country and customer"
SEM_CUSTOMER_COMMENT = "Per-customer monthly order count, revenue and average order value"
SEM_REGIONAL_COMMENT = "Regional monthly order count, revenue and average order value (AOV)"

ORDER_COLUMNS = ["order_id", "customer_id", "amount", "status", "order_date"]
EXTENDED_COLUMNS = ORDER_COLUMNS + ["customer_name", "email", "country"]
GOLD_KEYS = ["order_month", "country", "customer_id", "customer_name"]


def latest_per_key(
    df: DataFrame, keys: list[str], order_by: list, tie_break: list | None = None
) -> DataFrame:
    """Keep one whole row per key: the first by ``order_by`` (then ``tie_break``).

    NULL sort values rank last, so a parsed time always beats an unparsed one.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by, *(tie_break or []))
    return df.withColumn("_rn", F.row_number().over(w)).filter("_rn = 1").drop("_rn")


def dim_customers(raw: DataFrame) -> DataFrame:
    """Silver customer dimension: cleaned email and country, newest profile per id.

    Ties on the newest time are broken on the remaining columns so reruns pick
    the same whole row.
    """
    cleaned = raw.select(
        "customer_id",
        "customer_name",
        clean_email("email").alias("email"),
        standardize_country("country").alias("country"),
        parse_profile_ts("created_ts").alias("created_ts"),
    )
    return latest_per_key(
        cleaned,
        ["customer_id"],
        [F.col("created_ts").desc_nulls_last()],
        [F.col(c).asc_nulls_first() for c in ("customer_name", "email", "country")],
    )


def fct_orders(raw: DataFrame) -> DataFrame:
    """Silver order fact: the valid_amount rule, then one strict date parse.

    No status filter and no de-duplication: repeats and corrections stay.
    """
    return raw.filter(valid_amount("amount")).select(
        "order_id",
        "customer_id",
        "amount",
        "status",
        parse_order_date("order_dt").alias("order_date"),
    )


def fct_orders_extended(
    orders: DataFrame, customers: DataFrame, hot_customers: DataFrame | None = None
) -> DataFrame:
    """Left equi-join of facts to the dimension; unmatched orders keep NULLs.

    With ``hot_customers`` (a small table of customer ids, see
    ``joins.frequent_keys``) those customers' orders are spread over salt
    buckets instead of relying on run-time skew splitting alone.
    """
    dim = customers.select("customer_id", "customer_name", "email", "country")
    if hot_customers is not None:
        return salted_left_join(orders, dim, "customer_id", hot_customers).select(*EXTENDED_COLUMNS)
    return orders.join(dim, on="customer_id", how="left").select(*EXTENDED_COLUMNS)


def current_orders(newest: DataFrame) -> DataFrame:
    """Orders in their newest version, with the same rules as the fact but the arrival time kept.

    An order corrected to an invalid amount is left out, even if an earlier version was valid.
    """
    return newest.filter(valid_amount("amount")).select(
        "order_id", "customer_id", "amount", "status", parse_order_date("order_dt").alias("order_date"), "loaded_at"
    )


def agg_customer_monthly_stats(extended: DataFrame, *more: Column) -> DataFrame:
    """Gold: order count (non-NULL ids) and unrounded revenue per month, country and customer, and ``more`` sums."""
    return (
        extended.withColumn("order_month", month_start("order_date"))
        .groupBy(*GOLD_KEYS)
        .agg(
            F.count("order_id").alias("total_order_count"),
            F.sum("amount").alias("total_order_amount"),
            *more,
        )
    )


def customer_monthly_stats(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """The same gold rows from the fact and the dimension, with orders summed before the join.

    A customer has one dimension row, so summing first changes nothing but the
    size of the join: a customer's orders shrink to one row per month inside the
    tasks that read them, however many they are.
    """
    monthly = orders.groupBy("customer_id", month_start("order_date").alias("order_month")).agg(
        F.count("order_id").alias("total_order_count"),
        F.sum("amount").alias("total_order_amount"),
    )
    dim = customers.select("customer_id", "customer_name", "country")
    return monthly.join(dim, on="customer_id", how="left").select(*GOLD_KEYS, "total_order_count", "total_order_amount")


def sem_customer_transaction_summary(gold: DataFrame) -> DataFrame:
    """Diamond: each gold row plus its average order value (NULL for a zero count)."""
    return gold.select(
        "customer_id",
        "customer_name",
        "country",
        "order_month",
        "total_order_count",
        "total_order_amount",
        ratio("total_order_amount", "total_order_count").alias("avg_order_value"),
    )


def sem_regional_monthly_aov(gold: DataFrame) -> DataFrame:
    """Diamond: per country and month, summed count and amount; AOV as a ratio of sums."""
    return (
        gold.groupBy("country", "order_month")
        .agg(
            F.sum("total_order_count").alias("_count"),
            F.sum("total_order_amount").alias("_amount"),
        )
        .select(
            "country",
            "order_month",
            F.col("_count").alias("total_order_count"),
            round_money("_amount").alias("total_order_amount"),
            ratio("_amount", "_count").alias("aov"),
        )
    )


def build_layers(raw_profiles: DataFrame, raw_orders: DataFrame) -> dict[str, DataFrame]:
    """All six tables as lazy plans over the two bronze inputs."""
    dim = dim_customers(raw_profiles)
    fct = fct_orders(raw_orders)
    ext = fct_orders_extended(fct, dim)
    gold = customer_monthly_stats(fct, dim)
    return {
        "dim_customers": dim,
        "fct_orders": fct,
        "fct_orders_extended": ext,
        "agg_customer_monthly_stats": gold,
        "sem_customer_transaction_summary": sem_customer_transaction_summary(gold),
        "sem_regional_monthly_aov": sem_regional_monthly_aov(gold),
    }
