"""Leaving out most rows that a join would drop anyway, before it shuffles them."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Largest table of bits that is broadcast: 32 MB.
MOST_BITS = 1 << 28
BITS_PER_KEY = 32


def only_likely(rows: DataFrame, keys: DataFrame, column: str) -> DataFrame:
    """Keep each row whose ``column`` occurs in ``keys``, and a few others.

    One bit is set for each key, in a table of up to MOST_BITS bits.  With 32 bits a key
    3 % of the other rows stay.  Beyond 8 million keys the share grows, but no row whose
    key is known is ever left out, so an exact join must follow and stays right.
    """
    bits = 1 << 16
    count = keys.count()
    while bits < min(MOST_BITS, BITS_PER_KEY * count):
        bits *= 2
    place = F.pmod(F.xxhash64(column), F.lit(bits))
    found = keys.select(place.alias("place")).groupBy(F.shiftright("place", 6).alias("word")).agg(
        F.bit_or(F.expr("shiftleft(1L, cast(place % 64 as int))")).alias("bits")).toArrow()
    table = np.zeros(bits // 64, np.int64)
    table[found["word"].to_numpy()] = found["bits"].to_numpy()
    known = rows.sparkSession.sparkContext.broadcast(table)

    def likely(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.column(len(batch.columns) - 1).to_numpy()
            keep = (known.value[at >> 6] >> (at & 63)) & 1
            yield batch.filter(pa.array(keep.astype(bool))).select(range(len(batch.columns) - 1))

    return rows.withColumn("_place", place).mapInArrow(likely, rows.schema)
