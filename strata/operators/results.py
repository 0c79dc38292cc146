"""Combining query results for export and charts."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_NUMERIC = (T.ByteType, T.ShortType, T.IntegerType, T.LongType, T.FloatType, T.DoubleType, T.DecimalType)


def _common_types(dfs: Sequence[DataFrame]) -> dict[str, T.DataType]:
    seen: dict[str, list[T.DataType]] = {}
    for df in dfs:
        for f in df.schema.fields:
            seen.setdefault(f.name, []).append(f.dataType)
    out = {}
    for name, types in seen.items():
        distinct = {t.simpleString() for t in types}
        if len(distinct) == 1:
            out[name] = types[0]
        elif all(isinstance(t, _NUMERIC) for t in types):
            out[name] = T.DoubleType()
        else:
            out[name] = T.StringType()
    return out


def union_results(dfs: Sequence[DataFrame]) -> DataFrame:
    """Stack results by column name; missing columns are NULL and duplicates are kept.

    Columns whose types disagree are widened: numbers to DOUBLE, anything
    else (say a month as 'ALL' in one result and a timestamp in another) to
    STRING, so that no value is lost.
    """
    if not dfs:
        raise ValueError("union_results needs at least one result")
    types = _common_types(dfs)
    cast = [
        df.select(*[F.col(f"`{c}`").cast(types[c]).alias(c) for c in df.columns]) for df in dfs
    ]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), cast)
