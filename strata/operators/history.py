"""Arrival-time views of the order feed: late orders and as-of-arrival enrichment.

The streamed fact is enriched with the dimension as it stands at each
refresh, so an order keeps the profile that was current when it arrived.
``orders_enriched_as_of_arrival`` reproduces that result in one batch job as
an as-of join: each profile version becomes a validity interval
``[valid_from, valid_to)`` per customer, and orders join the interval that
holds their ``loaded_at``.  Intervals of one customer never overlap, so each
order matches at most one; the join is an equi-join on ``customer_id`` with a
range condition, which Spark runs as a sort-merge (or, for a small measured
profile side, broadcast) join.  Customers holding a large share of the
orders are salted: their orders spread over buckets and their few profile
versions are replicated per bucket, so no task ever holds a whole hot
customer's orders (adaptive skew handling covers the plain path too).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import (
    clean_email,
    month_label,
    parse_order_date,
    parse_profile_ts,
    standardize_country,
    valid_amount,
)
from strata.operators import joins
from strata.operators.layers import (
    ORDER_COLUMNS,
    agg_customer_monthly_stats,
    sem_regional_monthly_aov,
)


def late_order_arrivals(raw_orders: DataFrame) -> DataFrame:
    """Valid, dated orders that landed one or more calendar months after their own month."""
    d = parse_order_date("order_dt")
    months_late = (F.year("loaded_at") * 12 + F.month("loaded_at")) - (
        F.year(d) * 12 + F.month(d)
    )
    return (
        raw_orders.filter(valid_amount("amount"))
        .select(
            "amount",
            month_label(d).alias("order_month"),
            months_late.cast("int").alias("months_late"),
        )
        .filter(F.col("order_month").isNotNull() & (F.col("months_late") >= 1))
        .groupBy("order_month", "months_late")
        .agg(F.count(F.lit(1)).alias("order_rows"), F.sum("amount").alias("amount"))
    )


def customer_profile_history(raw_profiles: DataFrame) -> DataFrame:
    """Every version of each customer's cleaned profile, with the span in which it held.

    A version holds from ``valid_from`` until just before ``valid_to``, the time of the
    next one.  Rows without a readable time are the customer's oldest version, with a NULL
    ``valid_from``.  Of rows that share id and time one is kept whole.  NULL ids count as
    one customer.
    """
    values = ["customer_name", "email", "country"]
    rows = raw_profiles.select(
        "customer_id",
        parse_profile_ts("created_ts").alias("valid_from"),
        F.struct(
            "customer_name", clean_email("email").alias("email"), standardize_country("country").alias("country")
        ).alias("profile"),
    )
    versions = rows.groupBy("customer_id", "valid_from").agg(F.max("profile").alias("profile"))
    per_customer = Window.partitionBy("customer_id").orderBy(F.col("valid_from").asc_nulls_first())
    valid_to = F.lead("valid_from").over(per_customer)
    return versions.withColumn("valid_to", valid_to).select(
        "customer_id", *[f"profile.{v}" for v in values], "valid_from", "valid_to", F.isnull("valid_to").alias("is_current")
    )


def profile_validity(raw_profiles: DataFrame) -> DataFrame:
    """Cleaned profile versions with the interval during which each was the newest.

    Versions without a parsed time never become current.  Of versions sharing
    a time, one is kept whole (ties broken on the remaining columns).
    """
    versions = raw_profiles.select(
        "customer_id",
        "customer_name",
        clean_email("email").alias("email"),
        standardize_country("country").alias("country"),
        parse_profile_ts("created_ts").alias("valid_from"),
    ).filter(F.col("customer_id").isNotNull() & F.col("valid_from").isNotNull())
    per_time = Window.partitionBy("customer_id", "valid_from").orderBy(
        F.col("customer_name").desc_nulls_last(),
        F.col("email").desc_nulls_last(),
        F.col("country").desc_nulls_last(),
    )
    one_per_time = (
        versions.withColumn("_rn", F.row_number().over(per_time)).filter("_rn = 1").drop("_rn")
    )
    per_customer = Window.partitionBy("customer_id").orderBy("valid_from")
    return one_per_time.withColumn("valid_to", F.lead("valid_from").over(per_customer))


def enrich_as_of(
    orders: DataFrame,
    validity: DataFrame,
    time_col: str = "loaded_at",
    hot_customers: DataFrame | None = None,
    buckets: int = 32,
) -> DataFrame:
    """Join each order to the profile version current at ``time_col``; none gives NULLs.

    With ``hot_customers`` those customers' orders are spread over salt
    buckets and their (few) profile versions replicated once per bucket, so
    the range join never puts a hot customer's orders in one task.  Each
    order still meets every version of its customer, so the result is the
    same.
    """
    v = validity.select(
        F.col("customer_id").alias("_cid"),
        "valid_from",
        "valid_to",
        "customer_name",
        "email",
        "country",
    )
    t = F.col(time_col)
    cond = (
        (F.col("customer_id") == F.col("_cid"))
        & (t >= F.col("valid_from"))
        & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
    )
    if hot_customers is not None:
        hot = hot_customers.select(F.col("customer_id").alias("_cid"))
        orders = joins.salt_rows(orders, "customer_id", hot_customers, buckets, "_salt")
        v = joins.replicate_rows(v, "_cid", hot, buckets, "_vsalt")
        cond = cond & (F.col("_salt") == F.col("_vsalt"))
        return orders.join(v, cond, "left").drop("_cid", "valid_from", "valid_to", "_salt", "_vsalt")
    return orders.join(v, cond, "left").drop("_cid", "valid_from", "valid_to")


def orders_enriched_as_of_arrival(
    raw_orders: DataFrame, raw_profiles: DataFrame, hot_customers: DataFrame | None = None
) -> DataFrame:
    """Valid orders with the cleaned profile that was newest when each order arrived."""
    kept = raw_orders.filter(valid_amount("amount")).select(
        "order_id",
        "customer_id",
        "amount",
        "status",
        parse_order_date("order_dt").alias("order_date"),
        "loaded_at",
    )
    return enrich_as_of(kept, profile_validity(raw_profiles), hot_customers=hot_customers).select(
        *ORDER_COLUMNS, "loaded_at", "customer_name", "email", "country"
    )


def customer_country_splits(enriched: DataFrame) -> DataFrame:
    """Customers whose orders carry two or more countries.

    The country list per customer is bounded by the number of standard
    countries, so collecting it is safe even for the hottest customer.
    """
    return (
        enriched.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("order_rows"),
            F.array_sort(F.collect_set("country")).alias("countries"),
        )
        .withColumn("country_count", F.size("countries").cast("int"))
        .filter(F.col("country_count") >= 2)
        .select("customer_id", "country_count", "order_rows", "countries")
    )


def regional_aov_as_of_arrival(enriched: DataFrame) -> DataFrame:
    """Regional monthly AOV over orders whose country is fixed as of arrival."""
    return sem_regional_monthly_aov(agg_customer_monthly_stats(enriched))
