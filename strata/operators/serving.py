"""Serving queries over the diamond tables: filtered roll-ups, rankings and answers.

Filters are plain ``Column`` predicates applied before grouping.  Month
filters add a range on ``order_month`` next to the exact label match, so a
diamond table partitioned or sorted by month is pruned at the scan.  Nothing
is collected: every function returns a lazy ``DataFrame``.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from strata.functions.cleaning import month_label, ratio, round_money

ALL_MONTHS = "ALL"
CUSTOMER_KEYS = ["customer_id", "customer_name", "country"]
SUMMARY_COLUMNS = CUSTOMER_KEYS + [
    "order_month",
    "total_order_count",
    "total_order_amount",
    "avg_order_value",
]
_MONTH_LABEL = re.compile(r"^([0-9]{4})-([0-9]{2})$")


def _month_bounds(months: Sequence[str]) -> tuple[dt.date, dt.date] | None:
    """First day of the earliest valid label and of the month after the latest."""
    starts = []
    for m in months:
        hit = _MONTH_LABEL.match(m) if isinstance(m, str) else None
        if hit and 1 <= int(hit.group(2)) <= 12:
            starts.append(dt.date(int(hit.group(1)), int(hit.group(2)), 1))
    if not starts:
        return None
    lo, hi = min(starts), max(starts)
    hi = dt.date(hi.year + hi.month // 12, hi.month % 12 + 1, 1)
    return lo, hi


def month_filter(months: Sequence[str] | None, column: str = "order_month") -> Column | None:
    """Rows whose month, written yyyy-MM, is listed; NULL months never match.

    ``None`` or an empty list means no filter.  A malformed label matches
    nothing.  The range predicate is redundant with the label test but lets
    the scan skip files and row groups.
    """
    if not months:
        return None
    bounds = _month_bounds(months)
    if bounds is None:
        return F.lit(False)
    c = F.col(column)
    lo, hi = (F.to_timestamp(F.lit(d.isoformat())) for d in bounds)
    return (c >= lo) & (c < hi) & month_label(c).isin(*months)


def year_filter(year: int, column: str = "order_month") -> Column:
    """Rows whose month lies in one calendar year (a pushable range)."""
    c = F.col(column)
    lo = F.to_timestamp(F.lit(f"{year:04d}-01-01"))
    hi = F.to_timestamp(F.lit(f"{year + 1:04d}-01-01"))
    return (c >= lo) & (c < hi)


def filter_in(df: DataFrame, column: str, values: Sequence | None) -> DataFrame:
    """Exact, case-sensitive IN filter; ``None`` or ``[]`` leaves ``df`` unchanged."""
    return df.filter(F.col(column).isin(*values)) if values else df


def customer_filter(
    customer_ids: Sequence[str] | None, customer_names: Sequence[str] | None
) -> Column | None:
    """``id IN (...) OR name IN (...)`` over whichever lists are given."""
    conds = []
    if customer_ids:
        conds.append(F.col("customer_id").isin(*customer_ids))
    if customer_names:
        conds.append(F.col("customer_name").isin(*customer_names))
    if not conds:
        return None
    return conds[0] if len(conds) == 1 else conds[0] | conds[1]


def _apply(df: DataFrame, *conds: Column | None) -> DataFrame:
    for c in conds:
        if c is not None:
            df = df.filter(c)
    return df


def sort_by_revenue(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Highest rounded revenue first; the keys make the order total."""
    return df.orderBy(
        F.col("total_order_amount").desc_nulls_last(),
        *[F.col(k).asc_nulls_first() for k in keys],
    )


def sort_by_country_month(df: DataFrame) -> DataFrame:
    """Ascending by country, then month label, NULLs first."""
    return df.orderBy(F.col("country").asc_nulls_first(), F.col("order_month").asc_nulls_first())


def _customer_rollup(df: DataFrame, month: Column) -> DataFrame:
    return (
        df.groupBy(*CUSTOMER_KEYS, month.alias("order_month"))
        .agg(
            F.sum("total_order_count").alias("_count"),
            F.sum("total_order_amount").alias("_amount"),
        )
        .select(
            *CUSTOMER_KEYS,
            "order_month",
            F.col("_count").alias("total_order_count"),
            round_money("_amount").alias("total_order_amount"),
            ratio("_amount", "_count").alias("avg_order_value"),
        )
    )


def customer_summary(
    sem: DataFrame,
    customer_ids: Sequence[str] | None = None,
    customer_names: Sequence[str] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Per-customer count, revenue and AOV from ``sem_customer_transaction_summary``.

    With ``months`` the result has one row per customer and ``yyyy-MM`` label;
    without, months collapse (NULL months included) and are labelled 'ALL'.
    AOV is recomputed from the unrounded sums.  Highest revenue first.
    """
    filtered = _apply(sem, customer_filter(customer_ids, customer_names), month_filter(months))
    month = month_label("order_month") if months else F.lit(ALL_MONTHS)
    out = _customer_rollup(filtered, month)
    return sort_by_revenue(out, CUSTOMER_KEYS + ["order_month"])


def customer_summary_by_month(sem, customer_ids=None, customer_names=None, months=None):
    """``customer_summary`` with one row per customer and month label."""
    return customer_summary(sem, customer_ids, customer_names, months)


def customer_summary_all_time(sem, customer_ids=None, customer_names=None):
    """``customer_summary`` with months collapsed into 'ALL'."""
    return customer_summary(sem, customer_ids, customer_names, None)


def customers_named_like(
    sem: DataFrame, dim: DataFrame, customer_ids: Sequence[str]
) -> DataFrame:
    """All-time summaries for every customer sharing a name with the given ids.

    The names come from the dimension, which holds one row per id, so the
    lookup side has at most ``len(customer_ids)`` rows and is broadcast.
    """
    names = (
        dim.filter(F.col("customer_id").isin(*customer_ids) & F.col("customer_name").isNotNull())
        .select("customer_name")
        .distinct()
    )
    picked = sem.join(F.broadcast(names), on="customer_name", how="left_semi")
    return customer_summary(picked)


def regional_aov(
    regional: DataFrame,
    countries: Sequence[str] | None = None,
    months: Sequence[str] | None = None,
) -> DataFrame:
    """Per country and ``yyyy-MM`` label: count, revenue and AOV; months never collapse.

    Reads ``sem_regional_monthly_aov``, whose amounts are already rounded;
    the AOV divides that summed rounded amount.  Ordered by country, month.
    """
    filtered = _apply(
        regional,
        F.col("country").isin(*countries) if countries else None,
        month_filter(months),
    )
    out = (
        filtered.groupBy("country", month_label("order_month").alias("order_month"))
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
    return sort_by_country_month(out)


def top_k(df: DataFrame, metric: str, k: int, tie_keys: Sequence[str] = ()) -> DataFrame:
    """The ``k`` rows with the greatest ``metric``; NULL and NaN never win."""
    c = F.col(metric)
    ranked = df.filter(c.isNotNull() & ~F.isnan(c))
    return ranked.orderBy(c.desc(), *[F.col(t).asc_nulls_first() for t in tie_keys]).limit(k)


def country_with_highest_aov(regional: DataFrame) -> DataFrame:
    """The country whose all-months AOV (ratio of summed amount to summed count) is highest."""
    per_country = (
        regional.filter(F.col("country").isNotNull())
        .groupBy("country")
        .agg(
            F.sum("total_order_count").alias("total_order_count"),
            F.sum("total_order_amount").alias("_amount"),
        )
        .select(
            "country",
            "total_order_count",
            round_money("_amount").alias("total_order_amount"),
            ratio("_amount", "total_order_count").alias("aov"),
        )
    )
    return top_k(per_country, "aov", 1, ["country"])


def customers_over_threshold(sem: DataFrame, year: int, min_amount: float) -> DataFrame:
    """Customers whose unrounded spend in ``year`` is strictly above ``min_amount``."""
    yearly = (
        sem.filter(year_filter(year) & F.col("customer_id").isNotNull())
        .groupBy(*CUSTOMER_KEYS)
        .agg(
            F.sum("total_order_count").alias("total_order_count"),
            F.sum("total_order_amount").alias("_amount"),
        )
    )
    amount = F.col("_amount")
    return yearly.filter((amount > F.lit(float(min_amount))) & ~F.isnan(amount)).select(
        *CUSTOMER_KEYS, "total_order_count", round_money(amount).alias("total_order_amount")
    )


def chart_series(df: DataFrame, series: str, value: str) -> DataFrame:
    """Chart-ready (series, month, value) rows from a ``yyyy-MM`` labelled result."""
    return df.filter(F.col(series).isNotNull()).select(
        F.col(series).alias("series"),
        F.to_timestamp(F.concat(F.col("order_month"), F.lit("-01"))).alias("month"),
        F.col(value).alias("value"),
    )


def regional_aov_trend(regional: DataFrame, months: Sequence[str]) -> DataFrame:
    """Each country's AOV over the given months, as chart series ordered by month."""
    trend = chart_series(regional_aov(regional, None, months), "country", "aov")
    return trend.orderBy("month", "series")
