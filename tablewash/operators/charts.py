"""The tables behind charts: histogram, bar, pie, scatter, line, box, heatmap.

Spark computes what a chart would draw; drawing is left to the caller. A
missing column or one of the wrong kind gives an empty table with the usual
columns. Top-k cuts use ``orderBy(...).limit(k)``, which Spark runs as a
bounded top-k in every task.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.core import ROW_ID, col, has_numeric_column, numeric_columns
from tablewash.functions.moments import pair_sums
from tablewash.functions.ordering import number_rows
from tablewash.functions.quantiles import column_quantiles
from tablewash.functions.text import python_text

MAX_CATEGORIES = 20  # bars and slices shown
HISTOGRAM_BINS = 30
NULL_TEXT = "nan"  # how a missing value reads once a column is taken as text

_INF = float("inf")


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def histogram_table(df: DataFrame, column: str, bins: int = HISTOGRAM_BINS) -> DataFrame:
    """``(bin, bin_start, bin_end, count)``: equal-width bins over the finite
    values, left-closed with the last bin closed on both ends; empty bins are
    0. A constant column gives one bin."""
    schema = "bin int, bin_start double, bin_end double, count long"
    if not has_numeric_column(df, column):
        return _empty(df, schema)
    x = col(column).cast("double")
    finite = x.isNotNull() & (F.abs(x) != F.lit(_INF))
    row = df.where(finite).agg(
        F.min(x).alias("lo"), F.max(x).alias("hi"), F.count(x).alias("n")
    ).first()
    if row["n"] == 0:
        return _empty(df, schema)
    lo, hi = float(row["lo"]), float(row["hi"])
    spark = df.sparkSession
    if lo == hi:
        return spark.createDataFrame([(1, lo, lo, int(row["n"]))], schema)
    width = (hi - lo) / bins
    b = F.least(F.floor((x - F.lit(lo)) / F.lit(width)) + 1, F.lit(bins)).cast("int")
    counts = df.where(finite).groupBy(b.alias("bin")).agg(F.count(F.lit(1)).alias("count"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (
        edges.join(F.broadcast(counts), "bin", "left")
        .select(
            "bin",
            (F.lit(lo) + (F.col("bin") - 1) * F.lit(width)).alias("bin_start"),
            (F.lit(lo) + F.col("bin") * F.lit(width)).alias("bin_end"),
            F.coalesce(F.col("count"), F.lit(0)).cast("long").alias("count"),
        )
    )


def _top_values(df: DataFrame, column: str, top: int) -> tuple[DataFrame, bool]:
    dtype = df.schema[column].dataType
    text = F.coalesce(python_text(col(column), dtype), F.lit(NULL_TEXT))
    freq = df.groupBy(text.alias("value")).agg(F.count(F.lit(1)).alias("count"))
    n_values = freq.count()
    top_rows = freq.orderBy(F.col("count").desc(), F.col("value").asc()).limit(top)
    return top_rows, n_values > top


def bar_table(df: DataFrame, column: str, top: int = MAX_CATEGORIES) -> DataFrame:
    """``(value, count, bar_rank, truncated)``: counts of the values as text
    (NULL as ``nan``), the ``top`` most frequent, ties by text ascending;
    ``truncated`` tells whether values were cut off."""
    schema = "value string, count long, bar_rank int, truncated boolean"
    if column not in df.columns:
        return _empty(df, schema)
    rows, truncated = _top_values(df, column, top)
    w = Window.orderBy(F.col("count").desc(), F.col("value").asc())
    return rows.select(
        "value",
        "count",
        F.row_number().over(w).cast("int").alias("bar_rank"),
        F.lit(truncated).alias("truncated"),
    )


def pie_table(df: DataFrame, column: str, top: int = MAX_CATEGORIES) -> DataFrame:
    """``(value, count, share)``: the slices of :func:`bar_table`, each as a
    share of the counts that are shown."""
    schema = "value string, count long, share double"
    if column not in df.columns:
        return _empty(df, schema)
    rows, _ = _top_values(df, column, top)
    kept = rows.collect()
    total = sum(r["count"] for r in kept)
    out = [(r["value"], r["count"], r["count"] / total) for r in kept]
    return df.sparkSession.createDataFrame(out, schema)


def scatter_table(df: DataFrame, x: str, y: str, order_col: str = ROW_ID) -> DataFrame:
    """``(row_id, x, y)`` for every row where both numeric columns have a
    value; repeated rows stay separate points."""
    schema = f"{order_col} long, x double, y double"
    if not (has_numeric_column(df, x) and has_numeric_column(df, y)):
        return _empty(df, schema)
    return df.where(col(x).isNotNull() & col(y).isNotNull()).select(
        col(order_col), col(x).cast("double").alias("x"), col(y).cast("double").alias("y")
    )


def scatter_sample(
    df: DataFrame, x: str, y: str, n: int = 10_000, seed: int = 17, order_col: str = ROW_ID
) -> DataFrame:
    """A uniform sample of ``n`` scatter points without replacement.

    Every eligible row gets a pseudo-random key from a hash of its order value
    and the seed, and the ``n`` smallest keys are kept, reproducible whatever the
    partitioning. Keys above a threshold that leaves slightly more than ``n`` rows are
    dropped first, so the final cut sees about ``n`` rows at any input size.
    """
    points = scatter_table(df, x, y, order_col)
    key = F.xxhash64(F.lit(seed), col(order_col))
    share = (n + 10 * math.sqrt(n) + 100) / max(1, points.count())  # ten deviations above n
    if share < 1:
        points = points.where(key < int((share - 0.5) * 2**64))
    return points.orderBy(key, col(order_col)).limit(n)


def line_table(df: DataFrame, x: str, y: str, order_col: str = ROW_ID) -> DataFrame:
    """``(row_id, x, y, point_no)``: every row, numbered by ``x`` ascending with
    NULL last and ties by the order column; ``y`` must be numeric."""
    if x not in df.columns or not has_numeric_column(df, y):
        return _empty(df, f"{order_col} long, x string, y double, point_no long")
    points = df.select(col(order_col), col(x).alias("x"), col(y).cast("double").alias("y"))
    return number_rows(
        points, [F.col("x").isNull(), F.col("x"), col(order_col)], "point_no"
    )


def box_fences(df: DataFrame, column: str, k: float = 1.5):
    """``(q1, median, q3, lo, hi)`` of a numeric column, or None if all are null
    or infinities leave a quartile undefined."""
    q = column_quantiles(df, [column], [0.25, 0.5, 0.75])[column]
    if None in q:
        return None
    q1, med, q3 = q
    iqr = q3 - q1
    return q1, med, q3, q1 - k * iqr, q3 + k * iqr


def box_table(df: DataFrame, column: str) -> DataFrame:
    """One row ``(q1, median, q3, whisker_low, whisker_high, outliers)``:
    whiskers at the furthest values within 1.5 iqr, and the count of values
    beyond them. An all-null column gives no row."""
    schema = (
        "q1 double, median double, q3 double, whisker_low double, whisker_high double, "
        "outliers long"
    )
    if not has_numeric_column(df, column):
        return _empty(df, schema)
    fences = box_fences(df, column)
    if fences is None:
        return _empty(df, schema)
    q1, med, q3, lo, hi = fences
    x = col(column).cast("double")
    row = df.agg(
        F.min(F.when(x >= F.lit(lo), x)).alias("wl"),
        F.max(F.when(x <= F.lit(hi), x)).alias("wh"),
        F.count_if((x < F.lit(lo)) | (x > F.lit(hi))).alias("o"),
    ).first()
    return df.sparkSession.createDataFrame(
        [(q1, med, q3, row["wl"], row["wh"], int(row["o"]))], schema
    )


def box_outlier_points(df: DataFrame, column: str, order_col: str = ROW_ID) -> DataFrame:
    """``(row_id, value)`` for each value beyond the box plot's fences."""
    schema = f"{order_col} long, value double"
    if not has_numeric_column(df, column):
        return _empty(df, schema)
    fences = box_fences(df, column)
    if fences is None:
        return _empty(df, schema)
    _, _, _, lo, hi = fences
    x = col(column).cast("double")
    return df.where((x < F.lit(lo)) | (x > F.lit(hi))).select(col(order_col), x.alias("value"))


def correlation_matrix(df: DataFrame, order_col: str | None = ROW_ID) -> DataFrame:
    """``(column_x, column_y, corr)``: Pearson correlation of every ordered
    pair of numeric columns over rows where both have a value. NULL with
    fewer than 2 such rows, a constant column or an infinite value. One pass sums the
    products of all pairs."""
    schema = "column_x string, column_y string, corr double"
    cols = numeric_columns(df, order_col)
    if len(cols) < 2:
        return _empty(df, schema)
    pairs = pair_sums(df, cols)
    out = []
    for i, cx in enumerate(cols):
        for j, cy in enumerate(cols):
            x, y = pairs.get((i, j)), pairs.get((j, i))
            value = None
            if x and x["n"] >= 2 and not x["infinite"] and x["low"] < x["high"] and y["low"] < y["high"]:
                sxx = x["squares"] - x["total"] ** 2 / x["n"]
                syy = y["squares"] - y["total"] ** 2 / y["n"]
                sxy = x["products"] - x["total"] * y["total"] / x["n"]
                if sxx > 0 and syy > 0:
                    value = 1.0 if i == j else max(-1.0, min(1.0, sxy / (math.sqrt(sxx) * math.sqrt(syy))))
            out.append((cx, cy, None if value is None or math.isnan(value) else value))
    return df.sparkSession.createDataFrame(out, schema)
