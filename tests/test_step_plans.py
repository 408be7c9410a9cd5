"""Saved plans: the log of each step, and the written results. All rows are made up for the tests."""

from pathlib import Path

from pyspark.sql import functions as F

from tablewash.core import checkpoint_dir
from tablewash.plans.step_plans import _count, _Step, apply_step, plan_log, run_plans

PLAN = "plan_id long, step_no int, operation string, target_column string, multiplier double, bins int, min_value double, max_value double, value_list array<string>, ascending boolean"


def made_up(spark):
    rows = [(i * 2, float(i % 7) if i % 5 else None, "ab c"[i % 4], 5 if i % 9 else None) for i in range(40)]
    rows += [(100 + r[0], *r[1:]) for r in rows[:6]] + [(300, 900.0, None, 5), (301, -3.0, "a", 5)]
    return spark.createDataFrame(rows, "row_id long, x double, t string, n long").repartition(3)


def steps(spark, *plans):
    names = [field.split()[0] for field in PLAN.split(", ")]
    rows = [{"plan_id": p, "step_no": n, "operation": operation} | more for p, plan in enumerate(plans, 1) for n, (operation, more) in enumerate(plan, 1)]
    return spark.createDataFrame([tuple(row.get(name) for name in names) for row in rows], PLAN)


def test_log_of_a_plan(spark):
    rows = [(1, 1.0, "a"), (2, None, "a"), (3, 3.0, None), (4, 1.0, "a"), (5, 5.0, "b")]
    plan = [
        ("remove_duplicates", {}),
        ("log", {"target_column": "x"}),
        ("fill_mean", {}),
        ("rank", {"target_column": "t"}),
        ("bin", {"target_column": "x", "bins": 1}),
        ("filter_values", {"target_column": "t", "value_list": ["a", None]}),
        ("normalize", {"target_column": "nowhere"}),
        ("drop_missing_rows", {}),
    ]
    df = spark.createDataFrame(rows, "row_id long, x double, t string")
    found = [tuple(r)[1:] for r in plan_log(df, steps(spark, plan)).orderBy("step_no").collect()]
    assert found == [
        (1, "remove_duplicates", 5, 4, 2, 2, None),
        (2, "log", 4, 4, 3, 3, "x_log"),
        (3, "fill_mean", 4, 4, 1, 3, None),
        (4, "rank", 4, 4, 1, 3, None),
        (5, "bin", 4, 4, 1, 3, None),
        (6, "filter_values", 4, 3, 1, 3, None),
        (7, "normalize", 3, 3, 1, 3, None),
        (8, "drop_missing_rows", 3, 2, 0, 3, None),
    ]


def test_shared_steps_equal_plans_run_alone(spark, tmp_path):
    df = made_up(spark)
    start = [("remove_duplicates", {}), ("remove_outliers", {"target_column": "x"})]
    x = {"target_column": "x"}
    plans = steps(
        spark,
        [*start, ("standardize", x), ("growth", x), ("growth", x), ("fill_median", {}), ("cap_outliers", x | {"multiplier": 0.5})],
        [*start, ("fill_mean", {}), ("pct_of_total", x), ("exclude_values", {"target_column": "t", "value_list": ["b"]}), ("rank", x | {"ascending": False})],
        [start[0]],
        [("filter_range", x | {"min_value": 2.0}), ("log", x), ("normalize", x), ("bin", x), ("filter_values", {"target_column": "t", "value_list": []})],
    )
    log = {(r.plan_id, r.step_no): r for r in plan_log(df, plans).collect()}
    results = {r.plan_id: r for r in run_plans(df, plans, str(tmp_path / "plans")).collect()}
    rows = plans.orderBy("plan_id", "step_no").collect()
    assert len(log) == len(rows) and len(results) == 4
    for plan_id, result in results.items():
        current = df
        for step in (r for r in rows if r.plan_id == plan_id):
            before, current = current, apply_step(current, step)
            r = log[plan_id, step.step_no]
            left = current.drop("row_id")
            gaps = left.select(sum(F.col(c).isNull().cast("int") for c in left.columns).alias("n")).agg(F.sum("n")).first()[0]
            assert (r.rows_before, r.rows_after, r.missing_after, r.columns_after) == (before.count(), current.count(), gaps, len(left.columns)), r
            added = set(current.columns) - set(before.columns)
            assert not added or added == {r.added_column}
        assert sorted(map(str, spark.read.parquet(result.path).collect())) == sorted(map(str, current.collect()))
        assert (result.rows, result.columns) == (current.count(), len(current.columns))


def test_tables_between_steps_are_removed(spark, tmp_path):
    x = {"target_column": "x"}
    plans = steps(spark, [("growth", x), ("remove_duplicates", {}), ("log", x)], [("growth", x), ("rank", x), ("fill_mean", {})])
    kept = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(kept.iterdir())
    assert run_plans(made_up(spark), plans, str(tmp_path / "plans")).count() == 2
    left = [p for p in set(kept.iterdir()) - before if "t" in spark.read.parquet(str(p)).columns]  # whole rows
    assert left == []


def test_columns_without_gaps_are_not_read_after_a_filter(spark):
    (step,) = steps(spark, [("filter_values", {"target_column": "n", "value_list": ["5"]})]).collect()
    unread = made_up(spark).withColumn("t", F.raise_error(F.lit("read")).cast("string"))
    before, after = _Step(None, made_up(spark)), _Step(step, unread.where("n = 5"))
    before.gaps = {"x": 9, "t": 0, "n": 5}
    _count(after, before, "row_id")
    assert (after.rows, after.gaps) == (42, {"x": 8, "t": 0, "n": 0})
