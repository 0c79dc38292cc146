"""Skew-safe equi-joins: find hot keys, spread their rows over salt buckets.

Adaptive execution splits an oversized sort-merge partition at run time.
These helpers do the same explicitly, so a key holding a large share of
the rows (one customer with a third of all orders) never lands in a single
task even when that run-time splitting is off or cannot apply.

* ``frequent_keys`` estimates, on a sample, the keys holding at least
  ``min_share`` of the rows.  At most ``1 / min_share`` keys can each hold
  that share, so the result is small by construction and is broadcast.
* ``salted_left_join`` gives each row of a hot key a salt bucket from a hash
  of its own content (the same on every retry, unlike a random number) and
  replicates only the hot keys' rows of the other side once per bucket.
  Cold keys keep bucket 0, so nothing else is replicated.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SALT = "_salt"


def frequent_keys(
    df: DataFrame,
    key: str,
    min_share: float = 0.01,
    sample_fraction: float = 0.01,
    seed: int = 17,
    min_count: int = 10,
) -> DataFrame:
    """Keys holding at least ``min_share`` of ``df``'s rows, judged on a sample.

    A key also needs ``min_count`` sampled rows, so a tiny sample does not
    mark chance repeats as hot.  One small action counts the sample.  The
    returned table has at most ``floor(1 / min_share)`` rows.
    """
    sample = df.select(key).filter(F.col(key).isNotNull()).sample(fraction=sample_fraction, seed=seed)
    total = sample.count()
    if total == 0:
        return df.sparkSession.createDataFrame([], df.select(key).schema)
    limit = math.floor(1 / min_share)
    return (
        sample.groupBy(key)
        .agg(F.count(F.lit(1)).alias("_n"))
        .filter(F.col("_n") >= F.lit(max(min_share * total, min_count)))
        .select(key)
        .limit(limit)
    )


def _flags(hot: DataFrame, key: str) -> DataFrame:
    return F.broadcast(hot.select(F.col(key).alias("_hot_key")).distinct().withColumn("_hot", F.lit(True)))


def salt_rows(df: DataFrame, key: str, hot: DataFrame, buckets: int = 32, salt: str = SALT) -> DataFrame:
    """Add ``salt``: a bucket from a hash of the row for hot keys, 0 for all others."""
    row_hash = F.xxhash64(*[F.col(f"`{c}`") for c in df.columns])
    return (
        df.join(_flags(hot, key), F.col(key) == F.col("_hot_key"), "left")
        .withColumn(salt, F.when(F.col("_hot"), F.pmod(row_hash, F.lit(buckets))).otherwise(F.lit(0)))
        .drop("_hot_key", "_hot")
    )


def replicate_rows(df: DataFrame, key: str, hot: DataFrame, buckets: int = 32, salt: str = SALT) -> DataFrame:
    """Add ``salt``: hot keys' rows once per bucket 0..buckets-1, all other rows once with 0."""
    return (
        df.join(_flags(hot, key), F.col(key) == F.col("_hot_key"), "left")
        .withColumn(
            salt,
            F.explode(
                F.when(F.col("_hot"), F.sequence(F.lit(0), F.lit(buckets - 1))).otherwise(F.array(F.lit(0)))
            ),
        )
        .drop("_hot_key", "_hot")
    )


def salted_left_join(
    left: DataFrame, right: DataFrame, key: str, hot: DataFrame, buckets: int = 32
) -> DataFrame:
    """``left LEFT JOIN right USING (key)``, with hot keys spread over ``buckets`` tasks.

    ``right`` must hold at most one row per key for the result to equal the
    plain join row for row (true for a dimension).  ``hot`` is a small table
    of key values (see ``frequent_keys``).
    """
    salted_left = salt_rows(left, key, hot, buckets)
    salted_right = replicate_rows(right, key, hot, buckets)
    return salted_left.join(salted_right, on=[key, SALT], how="left").drop(SALT)
