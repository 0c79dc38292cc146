"""Bounded-error sketches for dashboards over large facts.

Both aggregates keep a fixed-size sketch per group (HyperLogLog++ for
distinct counts, a Greenwald-Khanna summary for quantiles) that merges
partially on the map side, so memory per group stays constant however many
rows a hot group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from strata.functions.cleaning import month_label

# HyperLogLog++ relative standard deviation: 1% keeps 99% of estimates within 3%.
DISTINCT_RSD = 0.01
# Quantile summary accuracy: rank error at most n / 10000.
QUANTILE_ACCURACY = 10000
QUANTILES = (0.5, 0.9, 0.99)


def approx_active_customers(extended: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Estimated distinct customers and exact rows per country and ``yyyy-MM`` month."""
    return extended.groupBy(
        "country", month_label("order_date").alias("order_month")
    ).agg(
        F.count(F.lit(1)).alias("order_rows"),
        F.approx_count_distinct("customer_id", rsd).alias("active_customers"),
    )


def approx_amount_quantiles(
    extended: DataFrame, accuracy: int = QUANTILE_ACCURACY
) -> DataFrame:
    """Median, 90th and 99th percentile amount per country (NaN amounts left out)."""
    q = F.percentile_approx("amount", list(QUANTILES), accuracy)
    return (
        extended.filter(F.col("amount").isNotNull() & ~F.isnan("amount"))
        .groupBy("country")
        .agg(F.count(F.lit(1)).alias("order_rows"), q.alias("_q"))
        .select(
            "country",
            "order_rows",
            F.col("_q")[0].alias("p50"),
            F.col("_q")[1].alias("p90"),
            F.col("_q")[2].alias("p99"),
        )
    )
