"""Repeated rows by fingerprint, correlations in one pass, first gaps and samples. All rows are made up for the tests."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from tablewash.operators import charts, profile


def test_correlations_equal_pandas(spark):
    rng = np.random.default_rng(9)
    x = rng.normal(size=700)
    table = pd.DataFrame({"a": 4.1e12 + x, "b": x * 2 + rng.normal(size=700), "c": rng.normal(size=700), "d": 3.5, "e": np.nan, "f": -x})
    for c, share in (("a", 0.1), ("b", 0.3), ("c", 0.6)):
        table.loc[rng.random(700) < share, c] = np.nan
    table.loc[3, "f"] = np.inf
    rows = [tuple(None if v != v else float(v) for v in r) for r in table.itertuples(index=False)]
    df = spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], "row_id long, a double, b double, c double, d double, e double, f double").repartition(4)
    found = {(r.column_x, r.column_y): r.corr for r in charts.correlation_matrix(df).collect()}
    expected = table[["a", "b", "c"]].sub([4.1e12, 0, 0]).corr()  # so that pandas keeps its digits
    assert len(found) == 36
    for (p, q), value in found.items():
        if {p, q} <= {"a", "b", "c"}:
            assert abs(value - expected.loc[p, q]) < 1e-9
        elif "f" not in (p, q):
            assert value is None
    assert found["f", "f"] is None and charts.correlation_matrix(df.limit(0)).where("corr is not null").count() == 0


def test_first_gaps_of_all_columns(spark):
    df = spark.createDataFrame([(i * 3, None if i % 2 else i, None if i > 17 else "x", 1) for i in range(20)], "row_id long, a long, b string, c int").repartition(4)
    found = [tuple(r) for r in profile.missing_values_analysis(df).collect()]
    assert found == [("a", 10, 50.0, "2, 4, 6, 8, 10... (+5)", 1), ("b", 2, 10.0, "19, 20", 2)]


def test_sample_is_the_same_after_the_threshold(spark):
    df = spark.range(30_000).select(F.col("id").alias("row_id"), F.col("id").cast("double").alias("x"), F.lit(1.0).alias("y"))
    key = F.xxhash64(F.lit(17), "row_id")
    expected = {r.row_id for r in df.orderBy(key).limit(500).collect()}
    assert {r.row_id for r in charts.scatter_sample(df, "x", "y", 500).collect()} == expected
    assert charts.scatter_sample(df.limit(40), "x", "y", 500).count() == 40
