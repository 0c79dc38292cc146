"""Trend and mix views over the published tables.

* ``regional_aov_month_over_month`` sets each country's month next to the
  same country's previous calendar month (a join on the month shifted by
  one, not a window, so a gap in the months is a gap, not a neighbour).
* ``order_status_mix_by_month`` shows how order statuses (cancellations,
  refunds, ...) split each month's valid orders and revenue.
* ``customer_order_recency`` gives each customer's first and last order
  dates and how many distinct months they ordered in.

* ``customer_retention_cohorts`` follows the customers who first ordered in a month
  through the months after it.
* ``revenue_restatement`` shows what repeated and corrected deliveries of orders add to
  each month.

All are aggregations with map-side partial aggregation, over results whose size is
bounded by countries x months or by customers.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from strata.functions.cleaning import month_label, month_start

UNKNOWN_STATUS = "unknown"


def regional_aov_month_over_month(regional: DataFrame) -> DataFrame:
    """Per country and month: AOV and revenue, the previous calendar month's, and the changes."""
    cur = regional.filter(F.col("order_month").isNotNull())
    prev = cur.select(
        F.col("country").alias("_pc"),
        F.add_months(F.col("order_month"), 1).alias("_pm"),
        F.col("aov").alias("prev_aov"),
        F.col("total_order_amount").alias("prev_total_order_amount"),
    )
    joined = cur.join(
        prev,
        F.col("country").eqNullSafe(F.col("_pc")) & (F.col("order_month") == F.col("_pm")),
        "left",
    )
    return joined.select(
        "country",
        month_label("order_month").alias("order_month"),
        "total_order_count",
        "total_order_amount",
        "aov",
        "prev_aov",
        F.round(F.col("aov") - F.col("prev_aov"), 2).alias("aov_change"),
        F.round(
            F.try_divide(F.col("total_order_amount") - F.col("prev_total_order_amount"), F.col("prev_total_order_amount"))
            * 100,
            2,
        ).alias("revenue_change_pct"),
    )


def normalized_status(c: str = "status"):
    """Status trimmed and lower-cased; NULL or blank becomes 'unknown'."""
    s = F.lower(F.trim(F.col(c)))
    return F.when(s.isNull() | (s == ""), F.lit(UNKNOWN_STATUS)).otherwise(s)


def order_status_mix_by_month(orders: DataFrame) -> DataFrame:
    """Valid orders per month label and normalized status: rows, revenue and share of the month's rows."""
    per_status = orders.groupBy(
        month_label(month_start("order_date")).alias("order_month"), normalized_status().alias("status")
    ).agg(F.count(F.lit(1)).alias("order_rows"), F.sum("amount").alias("amount"))
    # The grouped table has one row per month and status, so the window is small.
    month_rows = F.sum("order_rows").over(Window.partitionBy("order_month"))
    return per_status.select(
        "order_month",
        "status",
        "order_rows",
        "amount",
        F.round(F.col("order_rows") / month_rows, 6).alias("share_of_month_rows"),
    )


def customer_order_recency(extended: DataFrame) -> DataFrame:
    """Per customer id: first and last order date, active months, order rows and revenue."""
    return (
        extended.filter(F.col("customer_id").isNotNull())
        .groupBy("customer_id")
        .agg(
            F.max("customer_name").alias("customer_name"),
            F.max("country").alias("country"),
            F.min("order_date").alias("first_order_date"),
            F.max("order_date").alias("last_order_date"),
            F.countDistinct(month_label(month_start("order_date"))).cast("int").alias("active_months"),
            F.count(F.lit(1)).alias("order_rows"),
            F.sum("amount").alias("total_order_amount"),
        )
    )


def customer_retention_cohorts(orders: DataFrame) -> DataFrame:
    """How many customers who first ordered in a month order again, by whole months since.

    A customer's orders shrink to the set of months they fall in before the shuffle, so
    even the busiest customer sends a few numbers.  Orders without a customer or a date
    don't count.
    """
    day = F.col("order_date")
    months = (
        orders.where(F.col("customer_id").isNotNull() & day.isNotNull())
        .groupBy("customer_id")
        .agg(F.collect_set(F.year(day) * 12 + F.month(day) - 1).alias("months"))
        .select(F.array_min("months").alias("first"), F.explode("months").alias("month"))
    )
    active = months.groupBy("first", (F.col("month") - F.col("first")).alias("months_since")).agg(
        F.count(F.lit(1)).alias("active_customers")
    )
    starters = F.max(F.when(F.col("months_since") == 0, F.col("active_customers"))).over(Window.partitionBy("first"))
    label = F.format_string("%04d-%02d", F.floor(F.col("first") / 12), F.col("first") % 12 + 1)
    return active.withColumn("cohort_customers", starters).select(
        label.alias("cohort_month"),
        "months_since",
        "cohort_customers",
        "active_customers",
        (F.col("active_customers") / F.col("cohort_customers")).alias("retention"),
    )


def revenue_restatement(published: DataFrame, current: DataFrame) -> DataFrame:
    """Order rows and revenue per month: every delivery of an order, beside its newest version alone.

    Orders without a date form one row with a NULL month.
    """
    def side(orders: DataFrame, is_current: bool) -> DataFrame:
        return orders.select(month_label("order_date").alias("order_month"), "amount", F.lit(is_current).alias("current"))

    both = side(published, False).unionByName(side(current, True))
    now = F.col("current")
    return both.groupBy("order_month").agg(
        F.count_if(~now).alias("published_rows"),
        F.sum(F.when(now, 0.0).otherwise(F.col("amount"))).alias("published_amount"),
        F.count_if(now).alias("current_rows"),
        F.sum(F.when(now, F.col("amount")).otherwise(0.0)).alias("current_amount"),
    )
