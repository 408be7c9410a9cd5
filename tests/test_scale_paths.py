"""Whole-table order in many small buckets, and exact quantiles, against plain versions."""

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tablewash.functions import ordering, quantiles
from tablewash.functions.quantiles import column_quantiles, long_values, quantiles_table


def _frame(spark, n=400, parts=6):
    rng = np.random.default_rng(7)
    rows = []
    for i in range(n):
        g = 0 if i % 3 else int(rng.integers(1, 6))  # group 0 holds two thirds of the rows
        v = None if rng.random() < 0.2 else float(rng.integers(0, 30))
        rows.append((int(i * 3 + rng.integers(0, 3)), g, v))
    return spark.createDataFrame(rows, "row_id long, g long, v double").repartition(parts)


BUCKETS = [5, 40, 1_000]  # rows in a bucket: many buckets, some, one


@pytest.fixture(params=BUCKETS)
def bucketed(request, monkeypatch):
    monkeypatch.setattr(ordering, "BUCKET_ROWS", request.param)


def test_numbering_in_buckets(spark, bucketed):
    df = _frame(spark)
    got = {r.row_id: r.pos for r in ordering.number_rows(df, [F.col("row_id")], "pos").collect()}
    assert got == {row_id: i for i, row_id in enumerate(sorted(got), 1)} and len(got) == 400


def test_numbering_by_several_keys_with_nulls_and_text(spark, bucketed):
    df = _frame(spark).withColumn("t", F.when(F.col("v") > 3, F.concat(F.lit('é"\\'), F.col("v").cast("string"))))
    rows = ordering.number_rows(df, [F.col("t").isNull(), F.col("t"), -F.col("row_id")], "pos").collect()
    expected = sorted(rows, key=lambda r: (r.t is None, (r.t or "").encode(), -r.row_id))
    assert [r.pos for r in expected] == list(range(1, 401))


@pytest.mark.parametrize("groups", [[], ["g"]])
def test_previous_value_in_buckets(spark, bucketed, groups):
    df = _frame(spark).withColumn("g", F.when(F.col("g") != 2, F.col("g")))  # one group without a key
    df = df.withColumn("v", F.when((F.col("g") != 0) | (F.col("row_id") % 50 == 0), F.col("v")))  # long gaps
    seen, expected = {}, {}
    for r in sorted(df.collect(), key=lambda r: r.row_id):
        key = tuple(r[g] for g in groups)
        expected[r.row_id] = seen.get(key)
        if r.v is not None:
            seen[key] = r.v
    got = ordering.previous_non_null(df, "v", [F.col("row_id")], "prev", partition_by=groups).collect()
    assert {r.row_id: r.prev for r in got} == expected


def test_order_of_an_empty_table(spark):
    df = _frame(spark).limit(0)
    assert ordering.number_rows(df, [F.col("row_id")]).count() == 0
    assert ordering.previous_non_null(df, "v", [F.col("row_id")], "p", partition_by=["g"]).count() == 0


def _numpy_quantile(values, p):
    a = np.sort(np.array(values, dtype=float))
    r = p * (len(a) - 1)
    lo, hi = math.floor(r), math.ceil(r)
    t = r - lo
    if t == 0 or a[lo] == a[hi]:
        return a[lo]
    d = a[hi] - a[lo]
    return a[hi] - d * (1 - t) if t >= 0.5 else a[lo] + d * t


finite = st.floats(allow_nan=False, allow_infinity=False, min_value=-1e12, max_value=1e12)
special = st.sampled_from([0.0, -0.0, 1e-300, -1e-300, 5e-324, 1.5, float("inf"), float("-inf")])


@settings(max_examples=12, deadline=None)
@given(st.lists(st.one_of(finite, special, st.none()), min_size=1, max_size=60))
def test_quantiles_match_numpy(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "x double")
    probs = [0.0, 0.25, 0.5, 0.75, 1.0]
    got = column_quantiles(df, ["x"], probs)["x"]
    present = [v for v in values if v is not None]
    if not present:
        assert got == [None] * 5
        return
    for g, p in zip(got, probs):
        want = _numpy_quantile(present, p)
        if isinstance(want, float) and math.isnan(want):
            assert g is None
        else:
            assert g == want or math.isclose(g, want, rel_tol=1e-12, abs_tol=1e-300)


def test_quantiles_of_narrowed_brackets(spark, monkeypatch):
    rng = np.random.default_rng(5)
    infinities = np.array([np.inf, -np.inf])
    columns = {
        "even": rng.random(5_000),
        "skewed": np.exp(rng.normal(0, 8, 5_000)) * rng.choice([-1, 1], 5_000),
        "ties": np.where(rng.random(5_000) < 0.6, 3.0, rng.normal(0, 5, 5_000)),
        "infinite": np.concatenate((rng.normal(0, 1, 3_000), rng.choice(infinities, 2_000))),
        "whole": rng.integers(0, 1 << 60, 5_000).astype(float),
    }
    rows = [tuple(map(float, r)) for r in zip(*columns.values())]
    df = spark.createDataFrame(rows, ", ".join(f"{c} double" for c in columns)).repartition(5)
    probs = [0.0, 0.1, 0.25, 0.5, 0.75, 0.999, 1.0]
    for accuracy in (20, 500):
        monkeypatch.setattr(quantiles, "ACCURACY", accuracy)
        monkeypatch.setattr(quantiles, "MOST_INSIDE", 30)
        got = column_quantiles(df, list(columns), probs)
        for c, values in columns.items():
            assert got[c] == [_numpy_quantile(values, p) for p in probs], (accuracy, c)


def test_grouped_quantiles_match_numpy(spark):
    rng = np.random.default_rng(3)
    rows = [(int(rng.integers(0, 4)) if i % 5 else None, float(np.round(rng.normal(50, 20), 2))) for i in range(3000)]
    df = spark.createDataFrame(rows, "g long, x double")
    got = {(r.g, r.column): (r.n, r.q0, r.q1) for r in quantiles_table(long_values(df, ["x"], ["g"]), ["g", "column"], [0.25, 0.75]).collect()}
    for key in {r[0] for r in rows}:
        vals = [x for g, x in rows if g == key]
        n, q0, q1 = got[(key, "x")]
        assert n == len(vals)
        assert math.isclose(q0, _numpy_quantile(vals, 0.25)) and math.isclose(q1, _numpy_quantile(vals, 0.75))
