"""Repeat an interquartile cleaning step until it stops changing the data.

Each round recomputes the fences on the previous round's result. The rounds
are driven from the driver, but the driver only ever holds a few numbers per
round (counts and fences); the data stays a lazy plan. Removal rounds stack
filters over literals, which Catalyst merges into one predicate on the scan.
Capping rounds compose: clipping an already clipped value is again a single
clip with adjusted bounds, so the plan does not grow with the rounds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewash.core import col, has_numeric_column
from tablewash.functions.quantiles import column_quantiles
from tablewash.operators.cleaning import clip

MAX_CAP_ROUNDS = 50


def _counts(df: DataFrame, column: str) -> tuple[int, int]:
    row = df.agg(F.count(F.lit(1)).alias("rows"), F.count(col(column)).alias("n")).first()
    return int(row["rows"]), int(row["n"])


def remove_outliers_until_stable(
    df: DataFrame, column: str, multiplier: float = 1.5
) -> tuple[DataFrame, int]:
    """Drop rows outside the fences (and rows missing the value) round after
    round until a round keeps every row. Returns the rows and the number of
    rounds run, the last one included."""
    if not has_numeric_column(df, column):
        return df, 1
    current = df
    rows, n = _counts(current, column)
    rounds = 0
    x = col(column).cast("double")
    while True:
        rounds += 1
        if n == 0:
            break
        q1, q3 = column_quantiles(current, [column], [0.25, 0.75])[column]
        iqr = None if None in (q1, q3) else q3 - q1  # infinities can leave a quartile undefined
        if not iqr or iqr != iqr:
            break
        lo, hi = q1 - multiplier * iqr, q3 + multiplier * iqr
        nxt = current.where(x.between(F.lit(lo), F.lit(hi)))
        next_rows, next_n = _counts(nxt, column)
        current = nxt
        if next_rows == rows:
            break
        rows, n = next_rows, next_n
    return current, rounds


def cap_until_stable(
    df: DataFrame, column: str, multiplier: float = 1.5, max_rounds: int = MAX_CAP_ROUNDS
) -> tuple[DataFrame, int]:
    """Clip to the fences round after round until a round changes no value
    (or ``max_rounds``). Returns the table with the clipped column, as double,
    and the number of rounds run."""
    if not has_numeric_column(df, column):
        return df, 1
    x = col(column).cast("double")
    _, n = _counts(df, column)
    lo_all, hi_all = float("-inf"), float("inf")
    rounds = 0
    while rounds < max_rounds:
        rounds += 1
        if n == 0:
            break
        current = df.select(clip(x, lo_all, hi_all).alias("_v"))
        q1, q3 = column_quantiles(current, ["_v"], [0.25, 0.75])["_v"]
        iqr = None if None in (q1, q3) else q3 - q1  # infinities can leave a quartile undefined
        if not iqr or iqr != iqr:
            break
        lo, hi = q1 - multiplier * iqr, q3 + multiplier * iqr
        changed = current.agg(
            F.count_if((F.col("_v") < F.lit(lo)) | (F.col("_v") > F.lit(hi))).alias("c")
        ).first()["c"]
        if changed == 0:
            break
        lo_all = min(max(lo_all, lo), hi)
        hi_all = min(max(hi_all, lo), hi)
    capped = clip(x, lo_all, hi_all) if (lo_all, hi_all) != (float("-inf"), float("inf")) else x
    return df.withColumn(column, capped), rounds
