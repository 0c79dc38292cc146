"""Jobs over the two bronze tables: the layered tables, their quality reports and serving answers.

Each job takes a session and the folder holding the raw Parquet tables and
returns a lazy ``DataFrame``.  Jobs that publish a table write it under a
fresh run folder inside the cluster's shared folder (``spark.checkpoint.dir``)
and return a scan of what was written.
"""

from __future__ import annotations

import logging
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from strata.functions.cleaning import VALID_AMOUNT_RULE, valid_amount
from strata.operators import approx, history, identity, joins, layers, quality, rules, semantic, serving, trends
from strata.session import shared_dir
from strata.sources.tables import DIAMOND, GOLD, SILVER, LayeredStore, read_table

log = logging.getLogger(__name__)

PROFILES, ORDERS = "raw_customer_profile", "raw_order_transactions"


def run_store(spark: SparkSession, root: str | None = None) -> LayeredStore:
    """A store in a new folder of its own under the shared folder (or under ``root``)."""
    base = shared_dir(spark, root)
    return LayeredStore(spark, f"{base}/strata/run-{uuid.uuid4().hex[:12]}")


def raw_inputs(spark: SparkSession, folder: str) -> tuple[DataFrame, DataFrame]:
    """The two bronze tables of a raw folder: profiles and orders."""
    return read_table(spark, folder, PROFILES), read_table(spark, folder, ORDERS)


def lazy_layers(spark: SparkSession, folder: str) -> dict[str, DataFrame]:
    """The six layered tables as lazy plans over a raw folder (nothing is written)."""
    return layers.build_layers(*raw_inputs(spark, folder))


# --- layer builders: each publishes its table with a description -------------


def dim_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Publish silver.dim_customers: one cleaned, newest profile per customer id."""
    profiles, _ = raw_inputs(spark, folder)
    return run_store(spark).materialize(
        layers.dim_customers(profiles), SILVER, "dim_customers", layers.DIM_CUSTOMERS_COMMENT
    )


def fct_orders(spark: SparkSession, folder: str) -> DataFrame:
    """The order fact; rule valid_amount's drop count is logged once the table is written."""
    _, orders = raw_inputs(spark, folder)
    checked, obs = rules.expect_or_drop(orders, VALID_AMOUNT_RULE, valid_amount("amount"))
    out = run_store(spark).materialize(
        layers.fct_orders(checked), SILVER, "fct_orders", layers.FCT_ORDERS_COMMENT
    )
    log.info("rule %s: %s", VALID_AMOUNT_RULE, obs.get)
    return out


def fct_orders_extended(spark: SparkSession, folder: str) -> DataFrame:
    """The enriched fact, with customers holding 1% or more of the orders spread over salt buckets."""
    profiles, orders = raw_inputs(spark, folder)
    facts = layers.fct_orders(orders)
    hot = joins.frequent_keys(facts, "customer_id")
    return run_store(spark).materialize(
        layers.fct_orders_extended(facts, layers.dim_customers(profiles), hot),
        SILVER,
        "fct_orders_extended",
        layers.FCT_ORDERS_EXTENDED_COMMENT,
    )


def agg_customer_monthly_stats(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the gold table: count and revenue per month, country and customer."""
    lz = lazy_layers(spark, folder)
    return run_store(spark).materialize(
        lz["agg_customer_monthly_stats"], GOLD, "agg_customer_monthly_stats", layers.GOLD_COMMENT
    )


def sem_customer_transaction_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the diamond customer table: gold rows with their average order value."""
    lz = lazy_layers(spark, folder)
    return run_store(spark).materialize(
        lz["sem_customer_transaction_summary"],
        DIAMOND,
        "sem_customer_transaction_summary",
        layers.SEM_CUSTOMER_COMMENT,
    )


def sem_regional_monthly_aov(spark: SparkSession, folder: str) -> DataFrame:
    """Publish the diamond regional table: count, revenue and AOV per country and month."""
    lz = lazy_layers(spark, folder)
    return run_store(spark).materialize(
        lz["sem_regional_monthly_aov"],
        DIAMOND,
        "sem_regional_monthly_aov",
        layers.SEM_REGIONAL_COMMENT,
    )


# --- rule and quality reports ------------------------------------------------


def valid_amount_rule_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Rows kept and dropped by rule valid_amount."""
    return rules.rule_metrics(read_table(spark, folder, ORDERS))


def unparsed_order_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Valid-amount orders whose date text is in no accepted format."""
    return quality.unparsed_order_dates(read_table(spark, folder, ORDERS))


def orphan_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders whose customer id has no dimension row."""
    lz = lazy_layers(spark, folder)
    return quality.orphan_orders(lz["fct_orders"], lz["dim_customers"])


def repeated_order_ids(spark: SparkSession, folder: str) -> DataFrame:
    """Order ids delivered more than once, and whether the copies agree."""
    return quality.repeated_order_ids(read_table(spark, folder, ORDERS))


def repeated_customer_profiles(spark: SparkSession, folder: str) -> DataFrame:
    """Customers with several profile rows, and whether their newest version is tied."""
    return quality.repeated_customer_profiles(read_table(spark, folder, PROFILES))


def country_spelling_map(spark: SparkSession, folder: str) -> DataFrame:
    """Every raw country spelling with its standard country and frequency."""
    return quality.country_spelling_map(read_table(spark, folder, PROFILES))


def data_quality_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Rows failing each data-quality check on the two bronze tables."""
    profiles, orders = raw_inputs(spark, folder)
    return quality.data_quality_summary(profiles, orders, layers.dim_customers(profiles))


def late_order_arrivals(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders, and their revenue, that landed in a later month than their own."""
    return history.late_order_arrivals(read_table(spark, folder, ORDERS))


def orders_enriched_as_of_arrival(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders with the profile that was current when each arrived.

    Customers holding 1% or more of the valid orders are salted in the range join.
    """
    profiles, orders = raw_inputs(spark, folder)
    hot = joins.frequent_keys(orders.filter(valid_amount("amount")), "customer_id")
    return history.orders_enriched_as_of_arrival(orders, profiles, hot)


def customer_country_splits(spark: SparkSession, folder: str) -> DataFrame:
    """Customers whose orders carry several countries because their profile changed."""
    return history.customer_country_splits(orders_enriched_as_of_arrival(spark, folder))


def regional_aov_refresh_waves(spark: SparkSession, folder: str) -> DataFrame:
    """Regional AOV with each order's country fixed as of its arrival."""
    return history.regional_aov_as_of_arrival(orders_enriched_as_of_arrival(spark, folder))


def approx_active_customers_by_country_month(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated distinct active customers per country and month."""
    return approx.approx_active_customers(lazy_layers(spark, folder)["fct_orders_extended"])


def approx_order_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimated median, 90th and 99th percentile amount per country."""
    return approx.approx_amount_quantiles(lazy_layers(spark, folder)["fct_orders_extended"])


# --- serving answers over the diamond tables ---------------------------------

HOT_CUSTOMER, SECOND_CUSTOMER = "C00000000007", "C00000000015"
FIRST_QUARTER = ["2025-01", "2025-02", "2025-03"]
SECOND_QUARTER = ["2025-04", "2025-05", "2025-06"]


def _sem(spark, folder):
    return lazy_layers(spark, folder)["sem_customer_transaction_summary"]


def _regional(spark, folder):
    return lazy_layers(spark, folder)["sem_regional_monthly_aov"]


def customer_summary_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Two customers over the first quarter of 2025, one row per customer and month."""
    return serving.customer_summary_by_month(
        _sem(spark, folder), [HOT_CUSTOMER, SECOND_CUSTOMER], None, FIRST_QUARTER
    )


def customer_summary_all_time(spark: SparkSession, folder: str) -> DataFrame:
    """All-time count, revenue and AOV per customer, highest revenue first."""
    return serving.customer_summary_all_time(_sem(spark, folder))


def customer_all_time_by_id(spark: SparkSession, folder: str) -> DataFrame:
    """The hot customer's all-time count, revenue and AOV, looked up by id."""
    return serving.customer_summary_all_time(_sem(spark, folder), [HOT_CUSTOMER])


def customers_by_spend_in_month(spark: SparkSession, folder: str, month: str = "2025-03") -> DataFrame:
    """Every customer's count, revenue and AOV in one month, highest spender first."""
    return serving.customer_summary_by_month(_sem(spark, folder), None, None, [month])


def top_spender_in_month(spark: SparkSession, folder: str, month: str = "2025-03") -> DataFrame:
    """The customer with the highest revenue in one month."""
    by_spend = customers_by_spend_in_month(spark, folder, month)
    return serving.top_k(by_spend, "total_order_amount", 1, serving.CUSTOMER_KEYS)


def named_customers_compared(spark: SparkSession, folder: str) -> DataFrame:
    """All-time totals of every customer sharing a name with two given customers."""
    lz = lazy_layers(spark, folder)
    return serving.customers_named_like(
        lz["sem_customer_transaction_summary"], lz["dim_customers"], [HOT_CUSTOMER, SECOND_CUSTOMER]
    )


def regional_aov(spark: SparkSession, folder: str) -> DataFrame:
    """Count, revenue and AOV for Taiwan and Japan over the first quarter of 2025."""
    return serving.regional_aov(_regional(spark, folder), ["Taiwan", "Japan"], FIRST_QUARTER)


def regional_aov_all_months(spark: SparkSession, folder: str) -> DataFrame:
    """Count, revenue and AOV for every country and month."""
    return serving.regional_aov(_regional(spark, folder))


def regional_aov_quarter_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's AOV over the second quarter of 2025 as chart series."""
    return serving.regional_aov_trend(_regional(spark, folder), SECOND_QUARTER)


def country_with_highest_aov(spark: SparkSession, folder: str) -> DataFrame:
    """The country with the highest all-months AOV."""
    return serving.country_with_highest_aov(_regional(spark, folder))


def customers_over_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Customers who spent more than 5,000 in 2025."""
    return serving.customers_over_threshold(_sem(spark, folder), 2025, 5000)


def semantic_metric_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Declared metrics per country over calendar 2025."""
    out = semantic.metric_query(
        _sem(spark, folder),
        semantic.CUSTOMER_SUMMARY,
        ["country"],
        ["total_order_count", "total_order_amount", "avg_order_value"],
        filters=[serving.year_filter(2025)],
    )
    return out.withColumn("total_order_count", F.col("total_order_count").cast("bigint"))


def declared_avg_aov_by_country(spark: SparkSession, folder: str) -> DataFrame:
    """Average of per-customer-month AOVs per country (the model's declared avg)."""
    return semantic.declared_avg_by(_sem(spark, folder), "country")


# --- trend and mix views --------------------------------------------------------


def regional_aov_month_over_month(spark: SparkSession, folder: str) -> DataFrame:
    """Each country's monthly AOV and revenue against the previous month's."""
    return trends.regional_aov_month_over_month(_regional(spark, folder))


def order_status_mix_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Valid orders and revenue per month and order status."""
    return trends.order_status_mix_by_month(lazy_layers(spark, folder)["fct_orders"])


def customer_order_recency(spark: SparkSession, folder: str) -> DataFrame:
    """Each customer's first and last order dates and active months."""
    return trends.customer_order_recency(lazy_layers(spark, folder)["fct_orders_extended"])


def customer_retention_cohorts(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each month's new customers who order again in later months."""
    _, orders = raw_inputs(spark, folder)
    return trends.customer_retention_cohorts(layers.fct_orders(orders))


def customer_profile_history(spark: SparkSession, folder: str) -> DataFrame:
    """Every version of each customer's profile with the time span in which it held."""
    profiles, _ = raw_inputs(spark, folder)
    return history.customer_profile_history(profiles)


def customer_identity_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Which customer ids belong to one person, with each id's order rows and revenue."""
    profiles, orders = raw_inputs(spark, folder)
    store = run_store(spark)

    def keep(rows: DataFrame, name: str) -> DataFrame:
        path = store.path("work", f"identity_{name}")
        rows.write.parquet(path)
        return spark.read.schema(rows.schema).parquet(path)

    return identity.customer_identity_groups(profiles, orders, layers.fct_orders(orders), keep)
