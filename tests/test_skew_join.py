"""Salting hot keys changes how a join is spread over tasks, never its result."""

from __future__ import annotations

from pyspark.sql import functions as F

from strata.operators import joins
from strata.plans import pipeline
from tests.conftest import data_dir


def test_salted_join_equals_plain_join_on_skewed_rows(spark):
    # Orders made up for the test: one customer holds 40% of the rows; NULL and unknown ids too.
    n = 20000
    orders = spark.range(n).select(
        F.col("id").alias("order_no"),
        F.when(F.col("id") % 5 < 2, F.lit("HOT"))
        .when(F.col("id") % 97 == 0, F.lit(None))
        .when(F.col("id") % 89 == 0, F.lit("NOPROFILE"))
        .otherwise(F.concat(F.lit("C"), (F.col("id") % 500).cast("string")))
        .alias("customer_id"),
        (F.col("id") % 13).cast("double").alias("amount"),
    )
    dim = spark.range(500).select(
        F.concat(F.lit("C"), F.col("id").cast("string")).alias("customer_id"),
        F.concat(F.lit("name"), F.col("id").cast("string")).alias("customer_name"),
    ).unionByName(spark.createDataFrame([("HOT", "hot name")], "customer_id string, customer_name string"))

    hot = joins.frequent_keys(orders, "customer_id", min_share=0.01, sample_fraction=0.2)
    hot_ids = {r.customer_id for r in hot.collect()}
    assert "HOT" in hot_ids and len(hot_ids) <= 100

    salted = joins.salted_left_join(orders, dim, "customer_id", hot, buckets=8)
    plain = orders.join(dim, "customer_id", "left")
    assert salted.count() == plain.count() == n
    assert salted.exceptAll(plain.select(*salted.columns)).count() == 0

    # With a shuffled join and no run-time coalescing, the hot customer's rows
    # land in several join partitions instead of one.
    saved = {k: spark.conf.get(k) for k in ("spark.sql.adaptive.enabled", "spark.sql.autoBroadcastJoinThreshold")}
    try:
        spark.conf.set("spark.sql.adaptive.enabled", "false")
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")

        def partitions_of_hot(df):
            return df.filter(F.col("customer_id") == "HOT").select(F.spark_partition_id()).distinct().count()

        assert partitions_of_hot(joins.salted_left_join(orders, dim, "customer_id", hot, buckets=8)) > 1
        assert partitions_of_hot(orders.join(dim, "customer_id", "left")) == 1
    finally:
        for k, v in saved.items():
            spark.conf.set(k, v)


def test_enriched_fact_job_matches_lazy_plan(spark):
    folder = data_dir("sf0.01")
    job = pipeline.fct_orders_extended(spark, folder)
    lazy = pipeline.lazy_layers(spark, folder)["fct_orders_extended"]
    assert job.count() == lazy.count()
    assert job.exceptAll(lazy).count() == 0 and lazy.exceptAll(job).count() == 0
