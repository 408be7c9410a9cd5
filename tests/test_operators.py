"""Operators on small inline tables with exact expected values.

Each table gets a ``row_id`` 1..n in the order the values are listed.
"""

import math

import pytest

from tablewash.operators import charts, profile


def table(spark, schema, *columns):
    rows = [(i + 1, *vals) for i, vals in enumerate(zip(*columns))]
    return spark.createDataFrame(rows, "row_id long, " + schema)


def col_values(df, name):
    return [r[name] for r in df.orderBy("row_id").collect()]


def close(a, b):
    return all((x is None and y is None) or (x is not None and y is not None and math.isclose(x, y, abs_tol=1e-9)) for x, y in zip(a, b)) and len(a) == len(b)


# Cleaning -------------------------------------------------------------------


# Filters ----------------------------------------------------------------------


# Transforms -----------------------------------------------------------------


# Profiles ---------------------------------------------------------------------


def test_overview(spark):
    df = table(spark, "A long, B string", [1, 2, 3], ["x", "y", "z"])
    got = {r.metric: r.value for r in profile.dataset_overview(df).collect()}
    assert got["Rows"] == 3 and got["Columns"] == 2
    assert got["Numeric columns"] == 1 and got["Non-numeric columns"] == 1
    assert got["Missing values"] == 0 and got["Duplicate rows"] == 0


def test_missing_values(spark):
    df = table(spark, "A double, B long", [1.0, None, 3.0], [4, 5, 6])
    rows = profile.missing_values_analysis(df).collect()
    assert [(r.column, r.missing, r.missing_pct, r.row_numbers) for r in rows] == [("A", 1, 33.33, "2")]
    full = table(spark, "A long, B long", [1, 2, 3], [4, 5, 6])
    assert profile.missing_values_analysis(full).count() == 0
    seven = table(spark, "A double", [None] * 7)
    r = profile.missing_values_analysis(seven).first()
    assert (r.missing, r.missing_pct, r.row_numbers) == (7, 100.0, "1, 2, 3, 4, 5... (+2)")


def test_missing_values_no_columns(spark):
    empty = spark.createDataFrame([], "row_id long")
    out = profile.missing_values_analysis(empty)
    assert out.count() == 0 and len(out.columns) == 5


def test_numeric_summary(spark):
    df = table(spark, "A long, B long", [1, 2, 3], [4, 5, 6])
    rows = [tuple(r) for r in profile.numeric_summary(df).collect()]
    assert rows == [
        ("A", 3, 0, 2.0, 1.0, 1.0, 1.5, 2.0, 2.5, 3.0),
        ("B", 3, 0, 5.0, 1.0, 4.0, 4.5, 5.0, 5.5, 6.0),
    ]
    assert profile.numeric_summary(table(spark, "A string", ["x", "y", "z"])).count() == 0


def test_categorical_summary(spark):
    df = table(spark, "Category string", ["A", "A", "B"])
    got = [(r.value, r.frequency, r.percentage) for r in profile.categorical_summary(df, "Category").collect()]
    assert sorted(got) == [("A", 2, 66.67), ("B", 1, 33.33)]
    m = table(spark, "A string", ["Missing", None, "a"])
    got = sorted((r.value, r.frequency, r.percentage, r.freq_rank) for r in profile.categorical_summary(m, "A").collect())
    assert got == [("Missing", 2, 66.67, 1), ("a", 1, 33.33, 2)]


def test_outlier_summary(spark):
    df = table(spark, "A long", [1, 2, 3, 4, 100])
    assert [tuple(r) for r in profile.outlier_summary(df).collect()] == [("A", 1, 20.0, -1.0, 7.0)]


def test_quality_score(spark):
    clean = table(spark, "A long, B long", [1, 2, 3, 4, 5], [10, 20, 30, 40, 50])
    assert profile.data_quality_score(clean).first().quality_score == 100.0
    one = table(spark, "A long", [1, 2, 3, 4, 100])
    assert profile.data_quality_score(one).first().quality_score == 94.0
    empty = spark.createDataFrame([], "row_id long, A long")
    assert profile.data_quality_score(empty).first().quality_score == 0.0


def test_headline(spark):
    df = table(spark, "A long", [1, 1, None])
    r = profile.headline_metrics(df).first()
    assert (r.n_rows, r.n_columns, r.missing, r.duplicates) == (3, 1, 1, 1)


def test_bounds_and_distinct(spark):
    df = table(spark, "A double, S string", [3.0, None, -1.0], ["b", None, "a"])
    assert tuple(profile.column_bounds(df, "A").first()) == (-1.0, 3.0)
    empty = spark.createDataFrame([], "row_id long, A double")
    assert tuple(profile.column_bounds(empty, "A").first()) == (0.0, 0.0)
    nulls = table(spark, "A double", [None])
    assert tuple(profile.column_bounds(nulls, "A").first()) == (None, None)
    got = [tuple(r) for r in profile.distinct_values(df, "S").orderBy("ordinal").collect()]
    assert got == [("b", 1, 1), ("a", 3, 2)]


def test_table_size(spark):
    df = table(spark, "A long, S string, B boolean", [1, None], ["é", None], [True, None])
    got = {r.column: (r.non_null, r.bytes) for r in profile.table_size(df).collect()}
    assert got == {"A": (1, 8), "S": (1, 2), "B": (1, 1)}


# Charts ------------------------------------------------------------------------


def test_histogram(spark):
    df = table(spark, "A double", [0.0, 1.0, 2.0, 3.0, float("inf"), None])
    rows = charts.histogram_table(df, "A", bins=3).orderBy("bin").collect()
    assert [(r.bin, r.bin_start, r.bin_end, r["count"]) for r in rows] == [(1, 0.0, 1.0, 1), (2, 1.0, 2.0, 1), (3, 2.0, 3.0, 2)]
    const = table(spark, "A double", [2.0, 2.0])
    assert [tuple(r) for r in charts.histogram_table(const, "A").collect()] == [(1, 2.0, 2.0, 2)]


def test_bar_and_pie(spark):
    values = [f"v{i:02d}" for i in range(25)] + ["v00", None, None]
    df = table(spark, "A string", values)
    bars = charts.bar_table(df, "A").orderBy("bar_rank").collect()
    assert len(bars) == 20 and bars[0].value == "nan" and bars[0]["count"] == 2 and bars[1].value == "v00"
    assert all(b.truncated for b in bars)
    pie = charts.pie_table(df, "A").collect()
    assert math.isclose(sum(p.share for p in pie), 1.0)


def test_box(spark):
    df = table(spark, "A long", [1, 2, 3, 4, 5, 100])
    r = charts.box_table(df, "A").first()
    assert (r.q1, r.median, r.q3, r.whisker_low, r.whisker_high, r.outliers) == (2.25, 3.5, 4.75, 1.0, 5.0, 1)
    assert [tuple(p) for p in charts.box_outlier_points(df, "A").collect()] == [(6, 100.0)]


def test_correlation(spark):
    df = table(spark, "A double, B double, C double", [1.0, 2.0, 3.0, None], [2.0, 4.0, 7.0, 1.0], [5.0, 5.0, 5.0, 5.0])
    got = {(r.column_x, r.column_y): r.corr for r in charts.correlation_matrix(df).collect()}
    assert got[("A", "A")] == 1.0 and got[("A", "C")] is None and got[("C", "C")] is None
    assert math.isclose(got[("A", "B")], got[("B", "A")]) and math.isclose(got[("A", "B")], 0.9933992677987828)


def test_line_and_scatter(spark):
    df = table(spark, "X long, Y double", [3, None, 1, 3], [1.0, 2.0, None, 4.0])
    line = [(r.row_id, r.point_no) for r in charts.line_table(df, "X", "Y").collect()]
    assert sorted(line, key=lambda t: t[1]) == [(3, 1), (1, 2), (4, 3), (2, 4)]
    assert sorted(r.row_id for r in charts.scatter_table(df, "X", "Y").collect()) == [1, 4]
    sample = charts.scatter_sample(df, "X", "Y", n=1).collect()
    assert len(sample) == 1 and sample[0].row_id in (1, 4)


def test_validate_table(spark):
    ok = table(spark, "A long", [1])
    assert tuple(profile.validate_table(ok).first()) == (True, "OK")
    empty = spark.createDataFrame([], "A long")
    assert tuple(profile.validate_table(empty).first()) == (False, "Dataset is empty")
    unnamed = spark.createDataFrame([(1, 2)], "`Unnamed: 1` long, b long")
    assert tuple(profile.validate_table(unnamed).first()) == (False, "Found 1 unnamed columns")
