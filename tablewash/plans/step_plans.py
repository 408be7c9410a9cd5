"""Saved cleaning plans: ordered steps applied to a table, one plan per run.

A plan is a list of rows ``(plan_id, step_no, operation, target_column,
multiplier, bins, min_value, max_value, value_list, ascending)``. Plans are a
small, fixed catalogue, so they are read to the driver; the table they apply
to never is. Each step is an operator call whose statistics come from the
previous step's output. Plans that begin alike share those steps: together they form
a tree, and every step in it is applied once. Results of steps that shuffle (dedupe,
rank, growth) are written if other steps follow, so later statistics do not recompute
them, and removed once those steps are done. The branches of the tree are followed from
a few driver threads, which keeps the cluster busy while one of them waits on a statistic.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext
from itertools import pairwise

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from tablewash.core import ROW_ID, col, data_columns, held, numeric_columns, spread
from tablewash.operators import cleaning, filters, transforms

DEFAULT_MULTIPLIER = 1.5
DEFAULT_BINS = 5
WORKERS = 8  # branches followed at once
_WIDE = {"remove_duplicates", "rank", "growth"}

# Ending of the column that a transform adds.
ADDED = {
    "normalize": "normalized",
    "standardize": "standardized",
    "log": "log",
    "bin": "binned",
    "pct_of_total": "pct",
    "rank": "rank",
    "growth": "growth",
}


def apply_step(df: DataFrame, step: Row, order_col: str = ROW_ID) -> DataFrame:
    """Apply one plan step; an unknown operation or a missing column leaves
    the table unchanged."""
    op = step["operation"]
    c = step["target_column"]
    k = step["multiplier"] if step["multiplier"] is not None else DEFAULT_MULTIPLIER
    if op == "remove_duplicates":
        return cleaning.remove_duplicates(df, order_col)
    if op == "drop_missing_rows":
        return filters.drop_missing_rows(df, order_col)
    if op == "fill_mean":
        return cleaning.fill_numeric_with_mean(df, order_col)
    if op == "fill_median":
        return cleaning.fill_numeric_with_median(df, order_col)
    if op == "remove_outliers":
        return cleaning.remove_outliers_iqr(df, c, k)
    if op == "cap_outliers":
        return cleaning.cap_outliers_iqr(df, c, k)
    if op == "normalize":
        return transforms.normalize_column(df, c)
    if op == "standardize":
        return transforms.standardize_column(df, c)
    if op == "log":
        return transforms.log_transform(df, c)
    if op == "bin":
        bins = step["bins"] if step["bins"] is not None else DEFAULT_BINS
        return transforms.bin_column(df, c, bins)
    if op == "pct_of_total":
        return transforms.percentage_of_total(df, c)
    if op == "rank":
        asc = step["ascending"] if step["ascending"] is not None else True
        return transforms.rank_column(df, c, asc)
    if op == "growth":
        return transforms.calculate_growth(df, c, order_col)
    if op == "filter_range":
        return filters.filter_numeric_range(df, c, step["min_value"], step["max_value"])
    if op == "filter_values":
        return filters.filter_include_values(df, c, step["value_list"])
    if op == "exclude_values":
        return filters.filter_exclude_values(df, c, step["value_list"])
    return df


class _Step:
    """A step after particular earlier steps: a node of the tree of all plans."""

    def __init__(self, step: Row | None, df: DataFrame | None = None):
        self.step = step
        self.df = df
        self.rows = 0
        self.gaps: dict[str, int] = {}  # NULL cells of each data column
        self.next: dict[str, _Step] = {}
        self.ends: list[int] = []  # plans that this step completes


def _parallel(work: Callable, items: Iterable) -> list:
    with ThreadPoolExecutor(max_workers=WORKERS) as pool:
        return list(pool.map(work, items))


def _follow(df: DataFrame, plans: DataFrame, order_col: str, visit: Callable[[_Step, _Step | None], None]) -> dict[int, list[_Step]]:
    """The steps of every plan, after the untouched table.

    Steps that several plans begin with are applied once. ``visit`` is called with each
    step and the one before it, while the table that the step leaves can be read.
    """
    root = _Step(None)
    followed: dict[int, list[_Step]] = {}
    for row in plans.dropDuplicates(["plan_id", "step_no"]).orderBy("plan_id", "step_no").collect():
        path = followed.setdefault(row["plan_id"], [root])
        what = str([value for name, value in row.asDict().items() if name not in ("plan_id", "step_no")])
        path.append(path[-1].next.setdefault(what, _Step(row)))
    for plan_id, path in followed.items():
        path[-1].ends.append(plan_id)

    def apply(before: _Step, after: _Step) -> None:
        result = apply_step(before.df, after.step, order_col)
        reused = after.next and after.step["operation"] in _WIDE and result is not before.df
        with held(result) if reused else nullcontext(result) as after.df:
            visit(after, before)
            for later in after.next.values():
                apply(after, later)

    wide = spread(df)
    with nullcontext(df) if wide is df else held(wide) as root.df:
        visit(root, None)
        _parallel(lambda first: apply(root, first), root.next.values())
    return followed


def _count(node: _Step, before: _Step | None, order_col: str) -> None:
    """Count rows and gaps, where the step can have changed them."""
    columns = data_columns(node.df, order_col)
    operation = node.step and node.step["operation"]
    if before and (node.df is before.df or operation == "cap_outliers"):
        node.rows, node.gaps = before.rows, before.gaps
        return
    if operation in ADDED:
        changed = [added_column(node)]
    elif operation in ("fill_mean", "fill_median"):
        changed = [c for c in numeric_columns(node.df, order_col) if before.gaps[c]]
    elif before:  # rows were dropped, so that a column without gaps still has none
        changed = [c for c in columns if before.gaps[c]]
    else:
        changed = columns
    found = node.df.agg(F.count("*"), *[F.count_if(col(c).isNull()) for c in changed]).first()
    node.rows = found[0]
    node.gaps = {c: before.gaps[c] if before and c not in changed else found[1 + changed.index(c)] for c in columns}


def added_column(node: _Step) -> str | None:
    """The column that the step adds, if the table has it afterwards."""
    suffix = ADDED.get(node.step["operation"])
    name = f"{node.step['target_column']}_{suffix}"
    return name if suffix and name in node.df.columns else None


def run_plans(df: DataFrame, plans: DataFrame, out_dir: str, order_col: str = ROW_ID) -> DataFrame:
    """Run every plan of ``plans`` on ``df``; each result is written to
    ``out_dir/plan_id=<id>``. Returns one summary row per plan."""
    spark = df.sparkSession
    summaries = []

    def write(node: _Step, before: _Step | None) -> None:
        for plan_id in node.ends:
            path = os.path.join(out_dir, f"plan_id={plan_id}")
            node.df.write.mode("errorifexists").option("compression", "zstd").parquet(path)
            summaries.append((plan_id, spark.read.parquet(path).count(), len(node.df.columns), path))

    followed = _follow(df, plans, order_col, write)
    rows = [(plan_id, len(followed[plan_id]) - 1, *found) for plan_id, *found in sorted(summaries)]
    return spark.createDataFrame(rows, "plan_id long, steps int, rows long, columns int, path string")


def plan_log(df: DataFrame, plans: DataFrame, order_col: str = ROW_ID) -> DataFrame:
    """What each step of every plan did to ``df``: rows before and after, NULL cells and
    data columns left, and the column it added, if any."""
    log = [
        (
            plan_id,
            number,
            after.step["operation"],
            before.rows,
            after.rows,
            sum(after.gaps.values()),
            len(after.gaps),
            added_column(after),
        )
        for plan_id, path in _follow(df, plans, order_col, lambda after, before: _count(after, before, order_col)).items()
        for number, (before, after) in enumerate(pairwise(path), 1)
    ]
    return df.sparkSession.createDataFrame(
        log,
        "plan_id long, step_no int, operation string, rows_before long, rows_after long, missing_after long, columns_after int, added_column string",
    )
