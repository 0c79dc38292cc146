"""A declarative metric layer over the diamond tables.

The model names each table's dimensions and metrics.  A metric declares how
it rolls up: ``sum``, ``avg`` (an average of the stored per-row values) or
``ratio`` (sum of one column over sum of another, recomputed from the parts).
``metric_query`` turns a request for some dimensions and metrics into one
``groupBy().agg()``; everything additive aggregates partially on the map side.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

import yaml
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Metric:
    name: str
    aggregation: str  # "sum", "avg" or "ratio"
    column: str | None = None
    numerator: str | None = None
    denominator: str | None = None
    scale: int | None = None
    description: str = ""


@dataclass(frozen=True)
class SemanticTable:
    name: str
    dimensions: tuple[str, ...]
    metrics: Mapping[str, Metric] = field(default_factory=dict)
    description: str = ""


# The customer and regional semantic tables.  Average order value is declared
# as a ratio of sums, which is what both tables' descriptions define.
CUSTOMER_SUMMARY = SemanticTable(
    name="sem_customer_transaction_summary",
    dimensions=("customer_id", "customer_name", "country", "order_month"),
    metrics={
        "total_order_count": Metric("total_order_count", "sum", "total_order_count"),
        "total_order_amount": Metric("total_order_amount", "sum", "total_order_amount"),
        "avg_order_value": Metric(
            "avg_order_value",
            "ratio",
            numerator="total_order_amount",
            denominator="total_order_count",
            scale=2,
        ),
    },
    description="Per-customer monthly order count and revenue",
)

REGIONAL_AOV = SemanticTable(
    name="sem_regional_monthly_aov",
    dimensions=("country", "order_month"),
    metrics={
        "total_order_count": Metric("total_order_count", "sum", "total_order_count"),
        "total_order_amount": Metric("total_order_amount", "sum", "total_order_amount"),
        "aov": Metric(
            "aov",
            "ratio",
            numerator="total_order_amount",
            denominator="total_order_count",
            scale=2,
        ),
    },
    description="Regional monthly order count, revenue and AOV",
)

MODEL = {t.name: t for t in (CUSTOMER_SUMMARY, REGIONAL_AOV)}


def _partials(m: Metric) -> list[Column]:
    if m.aggregation == "sum":
        return [F.sum(m.column).alias(f"_{m.name}")]
    if m.aggregation == "avg":
        return [F.avg(m.column).alias(f"_{m.name}")]
    if m.aggregation == "ratio":
        return [
            F.sum(m.numerator).alias(f"_{m.name}_num"),
            F.sum(m.denominator).alias(f"_{m.name}_den"),
        ]
    raise ValueError(f"unknown aggregation {m.aggregation!r} for metric {m.name}")


def _final(m: Metric) -> Column:
    if m.aggregation == "ratio":
        out = F.try_divide(F.col(f"_{m.name}_num"), F.col(f"_{m.name}_den"))
        return (F.round(out, m.scale) if m.scale is not None else out).alias(m.name)
    out = F.col(f"_{m.name}")
    return (F.round(out, m.scale) if m.scale is not None else out).alias(m.name)


def metric_query(
    df: DataFrame,
    table: SemanticTable,
    dimensions: Sequence[str],
    metrics: Sequence[str] | None = None,
    filters: Sequence[Column] = (),
    overrides: Mapping[str, str] | None = None,
) -> DataFrame:
    """Roll declared metrics up to a subset of declared dimensions.

    ``filters`` may test any column, declared dimension or not.
    ``overrides`` swaps a metric's aggregation by name (say, ``{"avg_order_value":
    "avg"}`` to average the stored per-row values instead of a ratio).
    """
    unknown = [d for d in dimensions if d not in table.dimensions]
    if unknown:
        raise ValueError(f"{table.name} declares no dimension {unknown}")
    names = list(metrics) if metrics else list(table.metrics)
    chosen = []
    for n in names:
        if n not in table.metrics:
            raise ValueError(f"{table.name} declares no metric {n!r}")
        m = table.metrics[n]
        if overrides and n in overrides:
            m = Metric(m.name, overrides[n], column=m.name, scale=None)
        chosen.append(m)
    for f in filters:
        df = df.filter(f)
    partials = [p for m in chosen for p in _partials(m)]
    grouped = df.groupBy(*dimensions).agg(*partials) if dimensions else df.agg(*partials)
    return grouped.select(*dimensions, *[_final(m) for m in chosen])


def declared_avg_by(sem: DataFrame, dimension: str = "country") -> DataFrame:
    """Average of the stored per-row ``avg_order_value`` per dimension value (not a ratio)."""
    return sem.groupBy(dimension).agg(
        F.count(F.lit(1)).alias("rows"), F.avg("avg_order_value").alias("avg_order_value")
    )


def read_model(text: str) -> dict[str, SemanticTable]:
    """Tables declared in a YAML model, by name; raises ``ValueError`` for an unknown aggregation.

    Each has ``name``, ``dimensions`` and ``metrics``.  A metric has ``name``,
    ``aggregation`` (sum or avg) and, unless it is the name, ``column``.
    """
    tables = {}
    for declared in yaml.safe_load(text)["tables"]:
        metrics = {}
        for m in declared.get("metrics") or []:
            if m["aggregation"] not in ("sum", "avg"):
                raise ValueError(f"unknown aggregation {m['aggregation']!r} for metric {m['name']}")
            metrics[m["name"]] = Metric(m["name"], m["aggregation"], m.get("column", m["name"]), description=m.get("description", ""))
        dimensions = tuple(declared.get("dimensions") or [])
        tables[declared["name"]] = SemanticTable(declared["name"], dimensions, metrics, declared.get("description", ""))
    return tables


def metrics_by_member(df: DataFrame, table: SemanticTable) -> DataFrame:
    """Every metric of ``table`` for every value of each of its dimensions, in one pass over ``df``.

    Grouping sets read the rows once for all dimensions.  ``member`` is the value as
    text, months as yyyy-MM-dd; NULL is a member of its own.
    """
    schema = "table_name string, dimension string, member string, metric string, value double"
    if not table.dimensions or not table.metrics:
        return df.sparkSession.createDataFrame([], schema)
    names = [f"d{i}" for i in range(len(table.dimensions))]
    types = dict(df.dtypes)
    members = [
        (F.date_format(F.col(d), "yyyy-MM-dd") if types[d].startswith(("timestamp", "date")) else F.col(d).cast("string")).alias(n)
        for d, n in zip(table.dimensions, names)
    ]
    values = [F.col(m.column).cast("double").alias(f"m{i}") for i, m in enumerate(table.metrics.values())]
    totals = [getattr(F, m.aggregation)(f"m{i}").alias(f"m{i}") for i, m in enumerate(table.metrics.values())]
    sets = [[F.col(n)] for n in names]
    place = F.grouping_id(*names).alias("place")
    grouped = df.select(*members, *values).groupingSets(sets, *names).agg(*totals, place)
    # The grouping id has one bit for each dimension, 0 for the one that a row is grouped by.
    every = 2 ** len(names) - 1
    chosen = [(every - 2 ** (len(names) - 1 - i), F.lit(d), F.col(n)) for i, (d, n) in enumerate(zip(table.dimensions, names))]
    dimension = F.coalesce(*[F.when(F.col("place") == bits, d) for bits, d, _ in chosen])
    member = F.coalesce(*[F.when(F.col("place") == bits, n) for bits, _, n in chosen])
    metrics = F.array(*[F.struct(F.lit(m).alias("metric"), F.col(f"m{i}").alias("value")) for i, m in enumerate(table.metrics)])
    return grouped.select(F.lit(table.name).alias("table_name"), dimension.alias("dimension"), member.alias("member"), F.inline(metrics))


__all__ = [
    "CUSTOMER_SUMMARY",
    "MODEL",
    "Metric",
    "REGIONAL_AOV",
    "SemanticTable",
    "declared_avg_by",
    "metric_query",
    "metrics_by_member",
    "read_model",
]
