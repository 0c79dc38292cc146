"""Data-quality reports over the bronze tables.

Every report is an aggregation; where rows have to be compared whole, the
table is first grouped by all of its columns (NULL equal to NULL, NaN equal
to NaN, as Spark's grouping does), which also gives each distinct row its
multiplicity.  All later counts are sums over that already reduced table,
so each report is one or two shuffles, with partial aggregation absorbing
hot keys before they reach the network.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleaning import (
    UNKNOWN,
    clean_email,
    parse_order_date,
    parse_profile_ts,
    standardize_country,
    valid_amount,
)
from strata.operators.layers import ORDER_COLUMNS


def country_spelling_map(raw_profiles: DataFrame) -> DataFrame:
    """Every raw country spelling, its standard country and its number of rows."""
    return (
        raw_profiles.groupBy(F.col("country").alias("raw_country"))
        .agg(F.count(F.lit(1)).alias("profile_rows"))
        .select(
            "raw_country",
            standardize_country("raw_country").alias("country"),
            "profile_rows",
        )
    )


def unparsed_order_dates(raw_orders: DataFrame) -> DataFrame:
    """Valid-amount rows whose date text gives no date; all columns unchanged."""
    return raw_orders.filter(valid_amount("amount") & parse_order_date("order_dt").isNull())


def orphan_orders(orders: DataFrame, customers: DataFrame) -> DataFrame:
    """Fact rows whose customer id is NULL or has no dimension row (repeats kept)."""
    ids = customers.select("customer_id")
    return orders.join(ids, on="customer_id", how="left_anti").select(*ORDER_COLUMNS)


def _with_multiplicity(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))


def repeated_order_ids(raw_orders: DataFrame) -> DataFrame:
    """Order ids delivered two or more times, and whether all copies agree.

    Copies agree when the id has a single distinct (customer, amount,
    status, date text) version; Spark's grouping treats NULL as equal to
    NULL and NaN as equal to NaN.  Both steps are hash aggregations with
    map-side partial aggregation, so a much-repeated id is combined before
    it reaches the network.
    """
    versions = (
        raw_orders.filter(F.col("order_id").isNotNull())
        .groupBy("order_id", "customer_id", "amount", "status", "order_dt")
        .agg(
            F.count(F.lit(1)).alias("_n"),
            F.min("loaded_at").alias("_first"),
            F.max("loaded_at").alias("_last"),
        )
    )
    return (
        versions.groupBy("order_id")
        .agg(
            F.sum("_n").alias("row_count"),
            F.count(F.lit(1)).alias("_versions"),
            F.min("_first").alias("first_loaded_at"),
            F.max("_last").alias("last_loaded_at"),
        )
        .filter(F.col("row_count") >= 2)
        .select(
            "order_id",
            "row_count",
            (F.col("_versions") == 1).alias("identical"),
            "first_loaded_at",
            "last_loaded_at",
        )
    )


def repeated_customer_profiles(raw_profiles: DataFrame) -> DataFrame:
    """Customers with several profile rows, how many differ, and whether the newest is tied."""
    distinct_rows = _with_multiplicity(raw_profiles).withColumn(
        "_ts", parse_profile_ts("created_ts")
    )
    per_time = distinct_rows.groupBy("customer_id", "_ts").agg(
        F.sum("_n").alias("_rows"), F.count(F.lit(1)).alias("_distinct")
    )
    per_customer = (
        per_time.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.sum("_rows").alias("row_count"),
            F.sum("_distinct").alias("distinct_rows"),
            F.max("_ts").alias("newest_created_ts"),
            F.max_by("_distinct", "_ts").alias("_at_newest"),
        )
        .filter(F.col("row_count") >= 2)
    )
    tied = F.when(F.col("newest_created_ts").isNull(), F.col("distinct_rows") >= 2).otherwise(
        F.col("_at_newest") >= 2
    )
    return per_customer.select(
        "customer_id",
        "row_count",
        "distinct_rows",
        "newest_created_ts",
        tied.alias("newest_tied"),
    )


def _long(df: DataFrame, table: str, checks: list[str]) -> DataFrame:
    pairs = ", ".join(f"'{c}', `{c}`" for c in checks)
    return df.selectExpr(
        f"'{table}' AS table_name",
        f"stack({len(checks)}, {pairs}) AS (check_name, failing_rows)",
        "total_rows",
    ).select("table_name", "check_name", "failing_rows", "total_rows")


def data_quality_summary(
    raw_profiles: DataFrame, raw_orders: DataFrame, customers: DataFrame
) -> DataFrame:
    """Rows failing each check on the two bronze tables, next to the table's row count."""
    p = _with_multiplicity(raw_profiles)
    n = F.col("_n")

    def failing(cond):
        return F.sum(F.when(cond, n).otherwise(0)).cast("bigint")

    profile_checks = p.agg(
        F.sum(n).cast("bigint").alias("total_rows"),
        failing(F.col("customer_id").isNull()).alias("null_customer_id"),
        failing(parse_profile_ts("created_ts").isNull()).alias("unparsed_created_ts"),
        failing(clean_email("email") == UNKNOWN).alias("unknown_email"),
        failing(standardize_country("country") == UNKNOWN).alias("unknown_country"),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_row"),
    )
    known = customers.select("customer_id").withColumn("_known", F.lit(True))
    o = _with_multiplicity(raw_orders).join(known, on="customer_id", how="left")
    order_checks = o.agg(
        F.sum(n).cast("bigint").alias("total_rows"),
        failing(F.col("order_id").isNull()).alias("null_order_id"),
        failing(F.col("customer_id").isNull()).alias("null_customer_id"),
        failing(~valid_amount("amount")).alias("invalid_amount"),
        failing(parse_order_date("order_dt").isNull()).alias("unparsed_order_dt"),
        failing(F.col("customer_id").isNotNull() & F.col("_known").isNull()).alias(
            "orphan_customer"
        ),
        (F.sum(n) - F.count(F.lit(1))).cast("bigint").alias("repeated_row"),
    )
    return _long(
        profile_checks,
        "raw_customer_profile",
        ["null_customer_id", "unparsed_created_ts", "unknown_email", "unknown_country", "repeated_row"],
    ).unionByName(
        _long(
            order_checks,
            "raw_order_transactions",
            [
                "null_order_id",
                "null_customer_id",
                "invalid_amount",
                "unparsed_order_dt",
                "orphan_customer",
                "repeated_row",
            ],
        )
    )
