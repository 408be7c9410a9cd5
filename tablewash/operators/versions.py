"""Reduce re-sent and corrected records to one version per key.

Both reductions are one partially aggregated ``groupBy`` on the key with
``max_by``/``min_by``: no window, and a key's versions never need to meet in one
place before the map-side combine. Numbers and times are picked column by column,
which Spark aggregates by hash. Tables with other columns are picked as whole structs,
which takes a sort.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.core import col

_FIXED_WIDTH = (T.NumericType, T.BooleanType, T.DateType, T.TimestampType, T.TimestampNTZType)


def _pick(df: DataFrame, key: str, version_col: str, latest: bool) -> DataFrame:
    others = [c for c in df.columns if c != key]
    agg = F.max_by if latest else F.min_by
    if others and all(isinstance(df.schema[c].dataType, _FIXED_WIDTH) for c in others):
        # Every column compares the same versions in the same order, so all come from one row.
        return df.groupBy(col(key)).agg(*[agg(col(c), col(version_col)).alias(c) for c in others]).select(*[col(c) for c in df.columns])
    row = F.struct(*[col(c) for c in others])
    picked = df.groupBy(col(key)).agg(agg(row, col(version_col)).alias("_row"))
    return picked.select(col(key), *[F.col("_row").getField(c).alias(c) for c in others]).select(
        *[col(c) for c in df.columns]
    )


def latest_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the one with the greatest ``version_col``."""
    return _pick(df, key, version_col, latest=True)


def first_versions(df: DataFrame, key: str, version_col: str) -> DataFrame:
    """One row per ``key``: the one with the smallest ``version_col``."""
    return _pick(df, key, version_col, latest=False)
