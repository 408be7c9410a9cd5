"""Profiles computed separately for every group of a key (file, site, ...).

Nothing here collects a group: per-group quartiles come from the grouped
radix selection, outlier counts from a join of the values with the per-group
fences (broadcast when the fence table is small, a shuffle join with adaptive
skew handling otherwise), and distinct rows from a ``distinct`` over the key
and the data columns. A group holding a third of the table costs no more than
its share of the scans.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.core import BROADCAST_ROWS, col, numeric_columns, quote, round_half_even
from tablewash.functions.quantiles import long_values, quantiles_table


def _null_safe_on(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> list[Column]:
    return [left[quote(k)].eqNullSafe(right[quote(k)]) for k in keys]


def grouped_fences(
    df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    k: float = 1.5,
    min_values: int = 1,
) -> DataFrame:
    """Per group and column: ``n`` non-null values and the fences ``lo``/``hi``,
    for groups with at least ``min_values`` values and ``q3 != q1``."""
    keys = list(keys)
    values = long_values(df, columns, keys)
    q = quantiles_table(values, keys + ["column"], [0.25, 0.75])
    iqr = F.col("q1") - F.col("q0")
    return q.where((F.col("n") >= min_values) & (iqr != 0) & ~F.isnan(iqr)).select(
        *keys,
        "column",
        "n",
        (F.col("q0") - F.lit(k) * iqr).alias("lo"),
        (F.col("q1") + F.lit(k) * iqr).alias("hi"),
    )


def grouped_outliers(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], k: float = 1.5, min_values: int = 1
) -> DataFrame:
    """``keys`` + ``column``, ``n``, ``outliers``, ``lo``, ``hi`` per group and
    column with usable fences."""
    keys = list(keys)
    fences = grouped_fences(df, keys, columns, k, min_values)
    n_fences = fences.count()
    values = long_values(df, columns, keys)
    f = F.broadcast(fences) if n_fences <= BROADCAST_ROWS else fences
    joined = values.alias("v").join(
        f.alias("f"),
        [F.col(f"v.{quote(c)}").eqNullSafe(F.col(f"f.{quote(c)}")) for c in keys]
        + [F.col("v.column") == F.col("f.column")],
    )
    counted = joined.groupBy(
        *[F.col(f"f.{quote(c)}").alias(c) for c in keys],
        F.col("f.column").alias("column"),
        F.col("f.n").alias("n"),
        F.col("f.lo").alias("lo"),
        F.col("f.hi").alias("hi"),
    ).agg(F.count_if((F.col("v.value") < F.col("f.lo")) | (F.col("v.value") > F.col("f.hi"))).alias("outliers"))
    return counted


def outlier_summary_by_group(
    df: DataFrame, key: str, column: str, k: float = 1.5
) -> DataFrame:
    """``(key, n_values, outliers, lower_bound, upper_bound)`` per group with a
    non-null value and ``q3 != q1``; a NULL key forms its own group."""
    out = grouped_outliers(df, [key], [column], k, 1)
    return out.select(
        col(key),
        F.col("n").alias("n_values"),
        "outliers",
        F.col("lo").alias("lower_bound"),
        F.col("hi").alias("upper_bound"),
    )


def quality_by_group(df: DataFrame, key: str, order_col: str | None) -> DataFrame:
    """``(key, n_rows, missing, duplicates, quality_score)`` per group, with the
    quality score of :func:`tablewash.operators.profile.data_quality_score`
    computed inside each group over the data columns (all but the key and the
    order column)."""
    data = [c for c in df.columns if c not in (key, order_col)]
    numeric = [c for c in numeric_columns(df, order_col) if c != key]
    nulls = F.lit(0)
    for c in data:
        nulls = nulls + F.when(col(c).isNull(), 1).otherwise(0)
    base = df.groupBy(col(key)).agg(
        F.count(F.lit(1)).alias("n_rows"), F.sum(nulls).cast("long").alias("missing")
    )
    distinct = (
        df.select(col(key), *[col(c) for c in data])
        .distinct()
        .groupBy(col(key))
        .agg(F.count(F.lit(1)).alias("n_distinct"))
    )
    shares = (
        grouped_outliers(df, [key], numeric, 1.5, 4)
        .groupBy(col(key))
        .agg(F.avg(F.col("outliers") / F.col("n")).alias("p"))
    )
    b = base.alias("b")
    d = distinct.alias("d")
    s = shares.alias("s")
    joined = b.join(d, F.col(f"b.{quote(key)}").eqNullSafe(F.col(f"d.{quote(key)}"))).join(
        s, F.col(f"b.{quote(key)}").eqNullSafe(F.col(f"s.{quote(key)}")), "left"
    )
    n = F.col("b.n_rows")
    dups = n - F.col("d.n_distinct")
    raw = (
        F.lit(100.0)
        - F.lit(40.0) * F.col("b.missing") / (n * F.lit(len(data)))
        - F.lit(30.0) * dups / n
        - F.lit(30.0) * F.coalesce(F.col("s.p"), F.lit(0.0))
    )
    score = F.greatest(F.lit(0.0), F.least(F.lit(100.0), round_half_even(raw, 1)))
    return joined.select(
        F.col(f"b.{quote(key)}").alias(key),
        n.alias("n_rows"),
        F.col("b.missing").alias("missing"),
        dups.cast("long").alias("duplicates"),
        score.alias("quality_score"),
    )
