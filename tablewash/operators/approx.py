"""Approximate profiles for very large tables.

Quartiles come from ``percentile_approx`` (a mergeable quantile sketch of
bounded size per column, rank error at most ``n / accuracy``) and distinct
counts from HyperLogLog++ (``approx_count_distinct``). Everything else stays
exact. A column whose estimated distinct count is small gets an exact
``count(DISTINCT ...)`` afterwards, which is cheap because it has few values.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.core import ROW_ID, col, numeric_columns
from tablewash.functions.moments import exact_mean, sample_stddevs
from tablewash.operators.profile import round_py

ACCURACY = 10_000  # rank error at most n / ACCURACY
EXACT_BELOW = 150  # estimates up to this get an exact distinct count
RELATIVE_SD = 0.0125  # 2**13 registers: standard error about 1.2%


def approx_numeric_summary(
    df: DataFrame, order_col: str | None = ROW_ID, accuracy: int = ACCURACY
) -> DataFrame:
    """As :func:`tablewash.operators.profile.numeric_summary`, with quartiles
    from one sketch per column instead of exact selection."""
    schema = (
        "column string, count long, missing long, mean double, std_dev double, min double, "
        "p25 double, median double, p75 double, max double"
    )
    cols = numeric_columns(df, order_col)
    if not cols:
        return df.sparkSession.createDataFrame([], schema)
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = []
    for i, c in enumerate(cols):
        x = col(c).cast("double")
        aggs += [
            F.count(x).alias(f"n{i}"),
            F.count_if(x.isNull()).alias(f"m{i}"),
            exact_mean(col(c), types[c]).alias(f"a{i}"),
            F.min(x).alias(f"lo{i}"),
            F.max(x).alias(f"hi{i}"),
            F.percentile_approx(x, [0.25, 0.5, 0.75], accuracy).alias(f"q{i}"),
        ]
    row = df.agg(*aggs).first()
    stds = sample_stddevs(df, cols, {c: row[f"a{i}"] for i, c in enumerate(cols)})
    out = []
    for i, c in enumerate(cols):
        q = row[f"q{i}"] or [None, None, None]
        out.append(
            (
                c,
                int(row[f"n{i}"]),
                int(row[f"m{i}"]),
                round_py(row[f"a{i}"], 3),
                round_py(stds[c], 3),
                round_py(row[f"lo{i}"], 3),
                *q,  # values of the column, as they are
                round_py(row[f"hi{i}"], 3),
            )
        )
    return df.sparkSession.createDataFrame(out, schema)


def approx_outlier_summary(
    df: DataFrame, order_col: str | None = ROW_ID, k: float = 1.5, accuracy: int = ACCURACY
) -> DataFrame:
    """``(column, non_null, outliers, lower_bound, upper_bound)`` with fences
    from approximate quartiles and exact counts against those fences."""
    schema = "column string, non_null long, outliers long, lower_bound double, upper_bound double"
    cols = numeric_columns(df, order_col)
    spark = df.sparkSession
    if not cols:
        return spark.createDataFrame([], schema)
    aggs = []
    for i, c in enumerate(cols):
        x = col(c).cast("double")
        aggs += [F.count(x).alias(f"n{i}"), F.percentile_approx(x, [0.25, 0.75], accuracy).alias(f"q{i}")]
    row = df.agg(*aggs).first()
    fences = {}
    for i, c in enumerate(cols):
        q = row[f"q{i}"]
        if row[f"n{i}"] == 0 or q is None or q[0] is None:
            continue
        q1, q3 = q
        iqr = q3 - q1
        if iqr != iqr or iqr == 0:
            continue
        fences[c] = (q1 - k * iqr, q3 + k * iqr, int(row[f"n{i}"]))
    if not fences:
        return spark.createDataFrame([], schema)
    names = list(fences)
    counted = df.agg(
        *[
            F.count_if((col(c).cast("double") < F.lit(fences[c][0])) | (col(c).cast("double") > F.lit(fences[c][1]))).alias(f"o{i}")
            for i, c in enumerate(names)
        ]
    ).first()
    out = [
        (c, fences[c][2], int(counted[f"o{i}"]), fences[c][0], fences[c][1])
        for i, c in enumerate(names)
    ]
    return spark.createDataFrame(out, schema)


def approx_distinct_counts(df: DataFrame, rsd: float = RELATIVE_SD) -> DataFrame:
    """``(column, non_null, distinct_approx)`` for every column: HyperLogLog++
    estimates, made exact for columns with few distinct values."""
    schema = "column string, non_null long, distinct_approx long"
    cols = df.columns
    # One sketch per column over a stacked (column, hash) projection keeps
    # each aggregate buffer to a single sketch.
    stacked = df.select(
        F.inline(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column"), F.xxhash64(col(c)).alias("h"), col(c).isNotNull().alias("present"))
                    for c in cols
                ]
            )
        )
    ).where("present")
    found = {
        r["column"]: (int(r["n"]), int(r["d"]))
        for r in stacked.groupBy("column")
        .agg(F.count(F.lit(1)).alias("n"), F.approx_count_distinct("h", rsd).alias("d"))
        .collect()
    }
    estimates = {c: found.get(c, (0, 0))[1] for c in cols}
    small = [c for c in cols if estimates[c] <= EXACT_BELOW]
    if small:
        exact = df.agg(*[F.count_distinct(col(c)).alias(f"e{i}") for i, c in enumerate(small)]).first()
        for i, c in enumerate(small):
            estimates[c] = int(exact[f"e{i}"])
    out = [(c, found.get(c, (0, 0))[0], estimates[c]) for c in cols]
    return df.sparkSession.createDataFrame(out, schema)
