"""The semantic model's file decides what is evaluated. Models and rows are made up for the test."""

from __future__ import annotations

import pytest

from strata.operators import semantic
from strata.plans import pipeline_sql, refresh
from tests.compare import assert_same_rows, duck
from tests.conftest import data_dir

MODEL = """
tables:
  - name: sales
    dimensions: [shop, day]
    metrics:
      - {name: pieces, aggregation: sum}
      - {name: mean_price, aggregation: avg, column: price}
"""


def test_model_file_decides(spark):
    rows = spark.sql("SELECT * FROM VALUES ('a', DATE'2025-01-01', 2, 1.5), ('a', NULL, 3, NULL), (NULL, NULL, NULL, NULL) AS t(shop, day, pieces, price)")
    found = semantic.metrics_by_member(rows, semantic.read_model(MODEL)["sales"]).collect()
    assert sorted(map(tuple, found), key=str) == sorted([
        ("sales", "shop", "a", "pieces", 5.0), ("sales", "shop", "a", "mean_price", 1.5),
        ("sales", "shop", None, "pieces", None), ("sales", "shop", None, "mean_price", None),
        ("sales", "day", "2025-01-01", "pieces", 2.0), ("sales", "day", "2025-01-01", "mean_price", 1.5),
        ("sales", "day", None, "pieces", 3.0), ("sales", "day", None, "mean_price", None)], key=str)
    shorter = MODEL.replace("[shop, day]", "[day]").replace("      - {name: pieces, aggregation: sum}\n", "")
    again = semantic.metrics_by_member(rows, semantic.read_model(shorter)["sales"]).collect()
    assert {(r.dimension, r.metric) for r in again} == {("day", "mean_price")}
    with pytest.raises(ValueError, match="median"):
        semantic.read_model(MODEL.replace("avg", "median"))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_published_metrics_match_sql(spark, scale):
    folder = data_dir(scale)
    got = refresh.semantic_model_metrics(spark, folder).collect()
    assert_same_rows(got, duck(folder).execute(pipeline_sql.SEMANTIC_MODEL_METRICS_SQL).fetchall())
