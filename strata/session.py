"""Session helpers: time zone and the shared work folder."""

from __future__ import annotations

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def use_utc(spark: SparkSession) -> None:
    """Pin the session time zone to UTC.

    Profile times, order months and arrival days are all defined in UTC, so
    every job that parses or formats a timestamp calls this first.
    """
    spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession, root: str | None = None) -> str:
    """Return the folder that tables, checkpoints and exports live under.

    An explicit ``root`` wins.  Otherwise the cluster's shared checkpoint
    folder (``spark.checkpoint.dir``) is used, so every executor sees the same
    files.  There is no fallback to a machine-local folder.
    """
    if root:
        return root.rstrip("/")
    configured = spark.conf.get(CHECKPOINT_CONF, None)
    if not configured:
        configured = spark.sparkContext.getCheckpointDir()
    if not configured:
        raise ValueError(
            "no shared folder: pass root= or set spark.checkpoint.dir to a "
            "folder every executor can reach"
        )
    return configured.rstrip("/")
