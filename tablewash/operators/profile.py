"""Profiling reports: overview, sizes, gaps, summaries, outliers, quality.

Reports are small DataFrames with fixed columns. Where there is nothing to
report the result is an empty DataFrame with the same columns. Statistics of
all columns are fused into as few aggregate jobs as possible: one pass for
counts, sums and extremes, the quantile passes, and one pass for outlier
counts against the collected fences.
"""

from __future__ import annotations

import math
from decimal import ROUND_HALF_EVEN, Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.core import (
    ROW_ID,
    col,
    data_columns,
    has_numeric_column,
    lookup,
    non_numeric_columns,
    numeric_columns,
    round_half_even,
    written,
)
from tablewash.functions.ordering import number_rows, positions_of
from tablewash.functions.moments import exact_mean, sample_stddevs
from tablewash.functions.quantiles import column_quantiles
from tablewash.functions.repeats import count_repeats
from tablewash.functions.text import python_text
from tablewash.operators.cleaning import Fences, iqr_fences

MISSING_LABEL = "Missing"


def round_py(x: float | None, places: int) -> float | None:
    """Round half to even on the decimal value, as the Spark reports do."""
    if x is None or math.isnan(x) or math.isinf(x):
        return x
    q = Decimal(repr(x)).quantize(Decimal(1).scaleb(-places), rounding=ROUND_HALF_EVEN)
    return float(q) + 0.0


def _empty(df: DataFrame, schema: str) -> DataFrame:
    return df.sparkSession.createDataFrame([], schema)


def cell_size(c: Column, dtype: T.DataType) -> Column:
    """Logical stored bytes of one non-null cell: UTF-8 length for text and
    binary, 1 for a boolean, 8 for anything else; 0 for NULL."""
    if isinstance(dtype, (T.StringType, T.BinaryType)):
        size = F.octet_length(c)
    elif isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        size = F.octet_length(F.to_json(c))
    elif isinstance(dtype, T.BooleanType):
        size = F.lit(1)
    else:
        size = F.lit(8)
    return F.when(c.isNull(), F.lit(0)).otherwise(size).cast("long")


def _table_facts(df: DataFrame, cols: list[str]) -> dict:
    """Rows, NULL cells per column and logical bytes per column, one job."""
    types = {f.name: f.dataType for f in df.schema.fields}
    aggs = [F.count(F.lit(1)).alias("rows")]
    for i, c in enumerate(cols):
        aggs.append(F.count_if(col(c).isNull()).alias(f"m{i}"))
        aggs.append(F.sum(cell_size(col(c), types[c])).alias(f"b{i}"))
    row = df.agg(*aggs).first()
    return {
        "rows": int(row["rows"]),
        "missing": {c: int(row[f"m{i}"]) for i, c in enumerate(cols)},
        "bytes": {c: int(row[f"b{i}"] or 0) for i, c in enumerate(cols)},
    }


def dataset_overview(df: DataFrame, order_col: str | None = ROW_ID) -> DataFrame:
    """``(metric, value)`` rows: Rows, Columns, Numeric columns, Non-numeric
    columns, Missing values, Duplicate rows, Size (MB)."""
    cols = data_columns(df, order_col)
    facts = _table_facts(df, cols)
    rows = facts["rows"]
    dups = count_repeats(df, cols)
    size_mb = round_py(sum(facts["bytes"].values()) / 1048576, 2)
    metrics = [
        ("Rows", float(rows)),
        ("Columns", float(len(cols))),
        ("Numeric columns", float(len(numeric_columns(df, order_col)))),
        ("Non-numeric columns", float(len(non_numeric_columns(df, order_col)))),
        ("Missing values", float(sum(facts["missing"].values()))),
        ("Duplicate rows", float(dups)),
        ("Size (MB)", float(size_mb)),
    ]
    return df.sparkSession.createDataFrame(metrics, "metric string, value double")


def table_size(df: DataFrame, order_col: str | None = ROW_ID) -> DataFrame:
    """``(column, non_null, bytes)`` per data column: the logical stored size,
    the distributed stand-in for an in-memory size figure."""
    cols = data_columns(df, order_col)
    facts = _table_facts(df, cols)
    out = [
        (c, facts["rows"] - facts["missing"][c], facts["bytes"][c]) for c in cols
    ]
    return df.sparkSession.createDataFrame(out, "column string, non_null long, bytes long")


def missing_values_analysis(
    df: DataFrame, order_col: str = ROW_ID, shown: int = 5
) -> DataFrame:
    """``(column, missing, missing_pct, row_numbers, report_rank)`` for each
    data column with gaps, most missing first (ties by column position).

    ``row_numbers`` lists the 1-based positions of the first ``shown`` NULL
    rows, then ``"... (+N)"``. One scan finds them for all columns: each task passes
    on at most ``shown`` rows per column.
    """
    schema = "column string, missing long, missing_pct double, row_numbers string, report_rank int"
    cols = data_columns(df, order_col)
    if not cols:
        return _empty(df, schema)
    facts = _table_facts(df, cols)
    rows = facts["rows"]
    gaps = [c for c in cols if facts["missing"][c] > 0]
    if rows == 0 or not gaps:
        return _empty(df, schema)
    missing = F.array_compact(F.array(*[F.when(col(c).isNull(), i) for i, c in enumerate(gaps)]))
    cells = df.select(col(order_col).alias("_id"), F.explode(missing).alias("gap"))
    place = F.row_number().over(Window.partitionBy("gap").orderBy("_id"))
    found: dict[str, list[int]] = {c: [] for c in gaps}
    for r in cells.withColumn("place", place).where(F.col("place") <= shown).collect():
        found[gaps[r["gap"]]].append(r["_id"])
    pos = positions_of(df, order_col, [i for ids in found.values() for i in ids])
    ranked = sorted(gaps, key=lambda c: (-facts["missing"][c], cols.index(c)))
    out = []
    for rank, c in enumerate(ranked, start=1):
        m = facts["missing"][c]
        nums = ", ".join(str(pos[i]) for i in sorted(found[c]))
        if m > shown:
            nums += f"... (+{m - shown})"
        out.append((c, m, round_py(m / rows * 100, 2), nums, rank))
    return df.sparkSession.createDataFrame(out, schema)


def numeric_summary(df: DataFrame, order_col: str | None = ROW_ID, columns=None) -> DataFrame:
    """Per numeric column: count, missing, mean, sample std, min, quartiles and
    max, rounded to 3 places half to even. Undefined statistics are NULL."""
    schema = (
        "column string, count long, missing long, mean double, std_dev double, min double, "
        "p25 double, median double, p75 double, max double"
    )
    cols = list(columns) if columns is not None else numeric_columns(df, order_col)
    if not cols:
        return _empty(df, schema)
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
        ]
    row = df.agg(*aggs).first()
    counts = {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}
    stds = sample_stddevs(df, cols, {c: row[f"a{i}"] for i, c in enumerate(cols)})
    qs = column_quantiles(df, cols, [0.25, 0.5, 0.75])
    out = []
    for i, c in enumerate(cols):
        q = qs[c]
        out.append(
            (
                c,
                counts[c],
                int(row[f"m{i}"]),
                round_py(row[f"a{i}"], 3),
                round_py(stds[c], 3),
                round_py(row[f"lo{i}"], 3),
                round_py(q[0], 3),
                round_py(q[1], 3),
                round_py(q[2], 3),
                round_py(row[f"hi{i}"], 3),
            )
        )
    return df.sparkSession.createDataFrame(out, schema)


def categorical_summary(df: DataFrame, column: str) -> DataFrame:
    """``(value, frequency, percentage, freq_rank)``: the frequency table of a
    column of any type, NULL labelled ``Missing`` (merging with a literal
    ``Missing``), most frequent first, ties by value in binary order."""
    schema = "value string, frequency long, percentage double, freq_rank int"
    if column not in df.columns:
        return _empty(df, schema)
    dtype = df.schema[column].dataType
    value = F.coalesce(python_text(col(column), dtype), F.lit(MISSING_LABEL))
    freq = written(df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("frequency")))
    n_rows = freq.agg(F.sum("frequency")).first()[0]
    if not n_rows:
        return _empty(df, schema)
    ranked = number_rows(freq, [-F.col("frequency"), F.col("value")], "freq_rank")
    return ranked.select(
        "value",
        "frequency",
        round_half_even(F.col("frequency") / F.lit(float(n_rows)) * 100, 2).alias("percentage"),
        F.col("freq_rank").cast("int"),
    )


def categorical_summary_all_columns(df: DataFrame, order_col: str | None = ROW_ID) -> DataFrame:
    """``(column, value, frequency, percentage)`` for every non-numeric data
    column. Each column is read and counted by tasks of its own, which so hold the values
    of one column only."""
    schema = "column string, value string, frequency long, percentage double"
    cols = non_numeric_columns(df, order_col)
    n_rows = df.count()
    if not cols or n_rows == 0:
        return _empty(df, schema)
    types = {f.name: f.dataType for f in df.schema.fields}

    def counted(c: str) -> DataFrame:
        value = F.coalesce(python_text(col(c), types[c]), F.lit(MISSING_LABEL))
        freq = df.groupBy(value.alias("value")).agg(F.count(F.lit(1)).alias("frequency"))
        return freq.select(F.lit(c).alias("column"), "value", "frequency")

    return reduce(DataFrame.union, map(counted, cols)).select(
        "column",
        "value",
        "frequency",
        round_half_even(F.col("frequency") / F.lit(float(n_rows)) * 100, 2).alias("percentage"),
    )


def _outlier_counts(df: DataFrame, fences: dict[str, Fences]) -> dict[str, int]:
    if not fences:
        return {}
    names = list(fences)
    aggs = []
    for i, c in enumerate(names):
        f = fences[c]
        x = col(c).cast("double")
        aggs.append(F.count_if((x < F.lit(f.lo)) | (x > F.lit(f.hi))).alias(f"o{i}"))
    row = df.agg(*aggs).first()
    return {c: int(row[f"o{i}"]) for i, c in enumerate(names)}


def _numeric_counts(df: DataFrame, cols: list[str]) -> tuple[int, dict[str, int]]:
    row = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count(col(c)).alias(f"n{i}") for i, c in enumerate(cols)],
    ).first()
    return int(row["rows"]), {c: int(row[f"n{i}"]) for i, c in enumerate(cols)}


def outlier_summary(
    df: DataFrame, order_col: str | None = ROW_ID, multiplier: float = 1.5
) -> DataFrame:
    """``(column, outliers, outlier_pct, lower_bound, upper_bound)`` per
    numeric column with values and a non-zero iqr; percent of non-null values
    and bounds rounded to 2 places (counts use the unrounded fences)."""
    schema = (
        "column string, outliers long, outlier_pct double, lower_bound double, upper_bound double"
    )
    cols = numeric_columns(df, order_col)
    if not cols:
        return _empty(df, schema)
    _, counts = _numeric_counts(df, cols)
    fences = _usable_fences(df, cols, counts, multiplier, min_values=1)
    outliers = _outlier_counts(df, fences)
    out = [
        (
            c,
            outliers[c],
            round_py(outliers[c] / counts[c] * 100, 2),
            round_py(fences[c].lo, 2),
            round_py(fences[c].hi, 2),
        )
        for c in cols
        if c in fences
    ]
    return df.sparkSession.createDataFrame(out, schema)


def _usable_fences(
    df: DataFrame, cols: list[str], counts: dict[str, int], k: float, min_values: int
) -> dict[str, Fences]:
    eligible = [c for c in cols if counts[c] >= min_values]
    fences = iqr_fences(df, eligible, k)
    return {
        c: f
        for c, f in fences.items()
        if f is not None and f.iqr == f.iqr and f.iqr != 0
    }


def _quality(rows: int, n_cols: int, missing: int, dups: int, shares: list[float]) -> float:
    if rows == 0 or n_cols == 0:
        return 0.0
    penalty_missing = 40 * missing / (rows * n_cols)
    penalty_dups = 30 * dups / rows
    penalty_outliers = 30 * (sum(shares) / len(shares)) if shares else 0.0
    score = 100 - penalty_missing - penalty_dups - penalty_outliers
    return float(max(0.0, min(100.0, round_py(score, 1))))


def quality_facts(df: DataFrame, order_col: str | None = ROW_ID, distinct: int | None = None) -> dict:
    """The figures behind the quality score, computed once. ``distinct`` is the number of
    different rows, if it is known already."""
    cols = data_columns(df, order_col)
    num = numeric_columns(df, order_col)
    aggs = [F.count(F.lit(1)).alias("rows")]
    aggs += [F.count_if(col(c).isNull()).alias(f"m{i}") for i, c in enumerate(cols)]
    aggs += [F.count(col(c)).alias(f"n{i}") for i, c in enumerate(num)]
    row = df.agg(*aggs).first()
    rows = int(row["rows"])
    missing = sum(int(row[f"m{i}"]) for i in range(len(cols)))
    counts = {c: int(row[f"n{i}"]) for i, c in enumerate(num)}
    dups = count_repeats(df, cols) if distinct is None else rows - distinct
    shares: list[float] = []
    if rows:
        fences = _usable_fences(df, num, counts, 1.5, min_values=4)
        outliers = _outlier_counts(df, fences)
        shares = [outliers[c] / counts[c] for c in num if c in fences]
    return {
        "rows": rows,
        "columns": len(cols),
        "missing": missing,
        "duplicates": dups,
        "quality_score": _quality(rows, len(cols), missing, dups, shares),
    }


def data_quality_score(df: DataFrame, order_col: str | None = ROW_ID) -> DataFrame:
    """One row ``(quality_score)``: 100 minus 40 x the missing-cell share,
    30 x the duplicate-row share and 30 x the mean outlier share of numeric
    columns with at least 4 values and a non-zero iqr; 1 decimal, 0 to 100."""
    facts = quality_facts(df, order_col)
    return df.sparkSession.createDataFrame(
        [(facts["quality_score"],)], "quality_score double"
    )


def headline_metrics(df: DataFrame, order_col: str | None = ROW_ID, distinct: int | None = None) -> DataFrame:
    """One row ``(n_rows, n_columns, missing, duplicates, quality_score)``; ``distinct``
    as in :func:`quality_facts`."""
    f = quality_facts(df, order_col, distinct)
    return df.sparkSession.createDataFrame(
        [(f["rows"], f["columns"], f["missing"], f["duplicates"], f["quality_score"])],
        "n_rows long, n_columns int, missing long, duplicates long, quality_score double",
    )


def column_bounds(df: DataFrame, column: str) -> DataFrame:
    """One row ``(min_value, max_value)`` as doubles: 0.0 for both on an empty
    table, NULL for both when every value is NULL."""
    schema = "min_value double, max_value double"
    if not has_numeric_column(df, column):
        return _empty(df, schema)
    x = col(column).cast("double")
    row = df.agg(F.count(F.lit(1)).alias("n"), F.min(x).alias("lo"), F.max(x).alias("hi")).first()
    if row["n"] == 0:
        return df.sparkSession.createDataFrame([(0.0, 0.0)], schema)
    return df.sparkSession.createDataFrame([(row["lo"], row["hi"])], schema)


def distinct_values(df: DataFrame, column: str, order_col: str = ROW_ID) -> DataFrame:
    """``(value, first_row, ordinal)``: the distinct non-null values in order of
    first appearance, with the 1-based position of that first row."""
    firsts = written(
        df.where(col(column).isNotNull())
        .groupBy(col(column).alias("value"))
        .agg(F.min(col(order_col)).alias("_first"))
    )
    numbered = number_rows(df.select(col(order_col).alias("_first")), [F.col("_first")], "first_row")
    places = lookup(number_rows(firsts.select("_first"), [F.col("_first")], "ordinal"))  # short rows, whatever the values
    located = numbered.join(places, "_first")
    return firsts.join(located, "_first").select("value", "first_row", F.col("ordinal").cast("int"))


def validate_table(df: DataFrame) -> DataFrame:
    """One row ``(ok, message)`` for a loaded table; the first failing check
    wins: no rows, no columns, columns named ``Unnamed...``, two names equal
    ignoring case (Spark resolves names without case)."""
    schema = "ok boolean, message string"
    spark = df.sparkSession
    names = df.columns
    if df.isEmpty():
        return spark.createDataFrame([(False, "Dataset is empty")], schema)
    if not names:
        return spark.createDataFrame([(False, "No columns found")], schema)
    unnamed = [c for c in names if c.startswith("Unnamed")]
    if unnamed:
        return spark.createDataFrame([(False, f"Found {len(unnamed)} unnamed columns")], schema)
    if len({c.lower() for c in names}) < len(names):
        return spark.createDataFrame([(False, "Duplicate column names detected")], schema)
    return spark.createDataFrame([(True, "OK")], schema)
