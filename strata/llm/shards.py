"""Sharding by sampled splitters into ranges of a text hash.

Records are sampled in proportion to their size, quantiles of the sample split the
key space into many small ranges, and the ranges are measured.  Overfull ones are
subdivided by a sample of their own, down to single documents of one text.  Runs of
neighbouring ranges then make up the shards.  Equal texts share a key and stay
together unless they alone overfill a range.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Ranges per shard at least, and bytes per range at most, on average.
RANGES_PER_SHARD, RANGE_BYTES = 64, 128_000_000
SAMPLES_PER_RANGE = 30
#: A range is overfull when it holds more than this many times the average.
OVERFULL = 2.0
FIRST, LAST = -(2**63), 2**63 - 1


def range_of(splits: np.ndarray, key: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """For each (key, doc), the number of splitters at or below it."""
    low, high = (np.searchsorted(splits["key"], key, side) for side in ("left", "right"))
    for k in np.unique(key[high > low]):  # splitters' own keys: few
        a, b = np.searchsorted(splits["key"], k, "left"), np.searchsorted(splits["key"], k, "right")
        low[key == k] = a + np.searchsorted(splits["doc"][a:b], doc[key == k], "right")
    return low.astype(np.int32)


def _quantiles(sample: pd.DataFrame, count: int) -> np.ndarray:
    """Splitters at equal steps through a sample.

    A key with the samples of half a range is set apart from the keys after it, and one
    with those of more than a range is parted by document; other keys stay whole.
    """
    sample = sample.sort_values(["key", "doc"])
    some = sample.iloc[np.unique(np.arange(1, count) * len(sample) // max(1, count))] if len(sample) else sample
    drawn = sample["key"].value_counts()
    splits = [(k, FIRST) for k in some["key"]]
    splits += [(min(k + 1, LAST), FIRST) for k in some["key"].unique().tolist() if 2 * drawn[k] > SAMPLES_PER_RANGE]
    splits += [(k, d) for k, d in zip(some["key"], some["doc"]) if drawn[k] > SAMPLES_PER_RANGE]
    return np.unique(np.array(splits, [("key", np.int64), ("doc", np.int64)]))


def assign_shards(docs: DataFrame, shards: int = 16) -> DataFrame:
    """Add ``size``, ``shard`` (from 0) and ``slot``, a gapless number from 0 within the shard.

    A document's size is its UTF-8 bytes plus one; null texts count as empty.
    Shards come out nearly equal in bytes.  Documents are ordered by a hash of
    their text, then by id, nulls first.  Rows that repeat both are never parted and
    may swap slots.  Columns of ``docs`` with one of the added names are replaced.
    """
    docs = docs.drop("size", "shard", "slot").withColumns({
        "size": F.coalesce(F.octet_length("text"), F.lit(0)).cast("long") + 1,
        "_key": F.xxhash64("text"), "_id": F.coalesce(F.col("doc_id").cast("long"), F.lit(FIRST + 1))})
    total = docs.agg(F.sum("size")).first()[0] or 0
    ranges = max(RANGES_PER_SHARD * shards, total // RANGE_BYTES)
    draw = F.shiftrightunsigned(F.xxhash64("_key", "_id", F.lit("draw")), 11) / float(2**53)

    def sample(rows: DataFrame, per_byte: float) -> pd.DataFrame:
        times = F.floor(F.col("size") * per_byte + draw)  # large documents are drawn more than once
        drawn = rows.select(F.col("_key").alias("key"), F.col("_id").alias("doc"), times.alias("times")).where("times > 0").toPandas()
        return drawn.loc[drawn.index.repeat(drawn["times"]), ["key", "doc"]]

    def ranged(splits: np.ndarray) -> DataFrame:
        @F.pandas_udf("int")
        def find(key: pd.Series, doc: pd.Series) -> pd.Series:
            return pd.Series(range_of(splits, key.to_numpy(), doc.to_numpy()))

        return docs.withColumn("_range", find("_key", "_id"))

    splits = _quantiles(sample(docs, ranges * SAMPLES_PER_RANGE / max(1, total)), ranges)
    while True:
        measured = ranged(splits).groupBy("_range").agg(F.sum("size").alias("bytes"), F.count("*").alias("rows"), F.min(F.struct("_key", "_id")) != F.max(F.struct("_key", "_id")))
        measured = measured.toPandas().set_axis(["range", "bytes", "rows", "mixed"], axis=1).sort_values("range")
        full = measured[(measured["bytes"] > OVERFULL * total / ranges) & (measured["rows"] > 1) & measured["mixed"]]
        if full.empty:
            break
        more = sample(ranged(splits).where(F.col("_range").isin(full["range"].tolist())), ranges * SAMPLES_PER_RANGE / max(1, total))
        more["range"] = range_of(splits, more["key"].to_numpy(), more["doc"].to_numpy())
        finer = np.unique(np.concatenate([splits, *(_quantiles(own, 1 + len(own) // SAMPLES_PER_RANGE) for _, own in more.groupby("range"))]))
        if len(finer) == len(splits):  # what is left can't be parted: ``measured`` still holds for these splitters
            break
        splits = finer

    middle = measured["bytes"].cumsum() - measured["bytes"] / 2
    measured["shard"] = np.minimum(middle * shards // max(1, total), shards - 1).astype(int)
    measured["first"] = measured.groupby("shard")["rows"].cumsum() - measured["rows"]
    plan = docs.sparkSession.createDataFrame(measured[["range", "shard", "first"]].astype("int64"), "_range int, shard int, _first long")
    number = F.row_number().over(Window.partitionBy("_range").orderBy("_key", "_id", "size"))
    return ranged(splits).withColumn("_number", number).join(plan, "_range").withColumn("slot", F.col("_first") + F.col("_number") - 1).drop("_range", "_key", "_id", "_number", "_first")
