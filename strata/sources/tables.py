"""Table scans and the layered table store.

Raw inputs are Parquet tables in one folder, one ``<name>.parquet`` each.
Derived tables are written as Parquet under ``<root>/<layer>/<table>`` and
registered in the session catalog as ``<layer>.<table>`` with a description,
so that ad-hoc SQL can name them the way users do.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from strata.session import use_utc

# Layer names of the medallion layout; gold tables live in a schema called "golden".
BRONZE, SILVER, GOLD, DIAMOND = "bronze", "silver", "golden", "diamond"

RAW_CUSTOMER_PROFILE_SCHEMA = T.StructType(
    [
        T.StructField("customer_id", T.StringType()),
        T.StructField("customer_name", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("country", T.StringType()),
        T.StructField("created_ts", T.StringType()),
    ]
)

RAW_ORDER_SCHEMA = T.StructType(
    [
        T.StructField("order_id", T.StringType()),
        T.StructField("customer_id", T.StringType()),
        T.StructField("amount", T.DoubleType()),
        T.StructField("status", T.StringType()),
        T.StructField("order_dt", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ]
)


def table_path(folder: str, name: str) -> str:
    """Path of a raw table's Parquet file in ``folder``."""
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Batch scan of one raw Parquet table from ``folder``."""
    use_utc(spark)
    return spark.read.parquet(table_path(folder, name))


def table_scan(spark: SparkSession, name: str) -> DataFrame:
    """Batch read of a catalog table (a snapshot for a streamed table)."""
    return spark.read.table(name)


class LayeredStore:
    """Names, writes and reads the silver, gold and diamond tables under one root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, layer: str, table: str) -> str:
        return f"{self.root}/{layer}/{table}"

    def checkpoint(self, name: str) -> str:
        return f"{self.root}/_checkpoints/{name}"

    def _register(self, layer: str, table: str, comment: str | None, partitioned: bool = False) -> None:
        """Point the catalog entry ``layer.table`` at the table's folder.

        Entries are external (dropping one never deletes data).  A partitioned
        table's entry is re-created and its partitions recovered on every
        publish, so months that disappeared are not left behind.
        """
        spark = self.spark
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {layer}")
        spark.catalog.refreshByPath(self.path(layer, table))
        exists = spark.catalog.tableExists(f"{layer}.{table}")
        if exists and partitioned:
            spark.sql(f"DROP TABLE {layer}.{table}")
            exists = False
        if exists:
            location = [
                r.data_type
                for r in spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{table}").collect()
                if r.col_name == "Location"
            ]
            if not location or not location[0].endswith(self.path(layer, table)):
                spark.sql(f"DROP TABLE {layer}.{table}")
                exists = False
        if not exists:
            spark.sql(
                f"CREATE TABLE {layer}.{table} USING parquet "
                f"LOCATION '{self.path(layer, table)}'"
            )
        if partitioned:
            spark.sql(f"ALTER TABLE {layer}.{table} RECOVER PARTITIONS")
        if comment:
            quoted = comment.replace("\\", "\\\\").replace("'", "\\'")
            spark.sql(f"COMMENT ON TABLE {layer}.{table} IS '{quoted}'")
        spark.sql(f"REFRESH TABLE {layer}.{table}")

    def materialize(
        self,
        df: DataFrame,
        layer: str,
        table: str,
        comment: str | None = None,
        partition_by: tuple[str, ...] = (),
    ) -> DataFrame:
        """Create or replace a table with its description; returns a scan of it.

        ``partition_by`` writes one folder per value (month-partitioned gold
        and diamond tables let month filters skip whole folders).  The rows
        are rebalanced on those columns first: adaptive execution merges
        small values into one file and splits an oversized value over several
        tasks, so neither tiny files nor one huge task result.
        """
        if partition_by:
            df = df.hint("rebalance", *partition_by)
        writer = df.write.mode("overwrite")
        if partition_by:
            writer = writer.partitionBy(*partition_by)
        writer.parquet(self.path(layer, table))
        self._register(layer, table, comment, partitioned=bool(partition_by))
        # The written schema, not partition-value inference, types the columns read back.
        return self.spark.read.schema(df.schema).parquet(self.path(layer, table)).select(*df.columns)

    def replace_partitions(
        self, df: DataFrame, layer: str, table: str, comment: str | None, partition_by: tuple[str, ...]
    ) -> None:
        """Rewrite only the partitions that ``df`` has rows of; all others keep their files.

        ``df`` must hold all rows of those partitions.  Repeating the call changes nothing.
        """
        rows = df.hint("rebalance", *partition_by)
        rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by).parquet(
            self.path(layer, table)
        )
        self._register(layer, table, comment, partitioned=True)

    def register(self, layer: str, table: str, comment: str | None = None) -> None:
        """Register a folder written by a stream as a catalog table."""
        self._register(layer, table, comment)

    def read(self, layer: str, table: str) -> DataFrame:
        return self.spark.read.parquet(self.path(layer, table))

    def read_or_empty(self, layer: str, table: str, schema: T.StructType | str) -> DataFrame:
        """The table with the given columns, or no rows where nothing has been written yet."""
        path = self.path(layer, table)
        empty = self.spark.createDataFrame([], schema)
        try:
            return self.spark.read.schema(empty.schema).parquet(path).select(*empty.columns)
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
            return empty
