"""Compare a Spark result with DuckDB SQL run over the same Parquet tables."""

from __future__ import annotations

import datetime
import decimal
import glob
import math
import os
from collections import Counter

import duckdb


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for path in glob.glob(os.path.join(data_dir, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()


def norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if math.isinf(v):
            return v
        return float(f"{v:.9g}") + 0.0
    if isinstance(v, (datetime.datetime, datetime.date)):
        return v.isoformat()
    return v


def _sort_key(row):
    out = []
    for v in row:
        v = norm(v)
        if isinstance(v, float) and math.isfinite(v):
            v = float(f"{v:.6g}")
        out.append((v is None, str(type(v)), v if v is not None else 0))
    return out


def _close(a, b) -> bool:
    a, b = norm(a), norm(b)
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    return a == b


def same_rows(spark_rows, spark_cols, duck_rows, duck_cols) -> list[str]:
    """Differences between the two results as multisets of rows (column order
    taken from the Spark side). Floats agree to 9 significant digits, or
    within 1e-12 near zero where cancellation leaves fewer digits."""
    problems = []
    if list(spark_cols) != list(duck_cols):
        problems.append(f"columns differ: {spark_cols} vs {duck_cols}")
        return problems
    if len(spark_rows) != len(duck_rows):
        problems.append(f"row counts differ: {len(spark_rows)} vs {len(duck_rows)}")
        return problems
    a = sorted((tuple(r) for r in spark_rows), key=_sort_key)
    b = sorted((tuple(r) for r in duck_rows), key=_sort_key)
    bad = [(x, y) for x, y in zip(a, b) if not all(_close(u, v) for u, v in zip(x, y))]
    if bad:
        problems.append(f"{len(bad)} rows differ; e.g. {bad[:3]}")
    return problems
