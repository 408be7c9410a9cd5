"""Jobs over whole tables hold and write no more than they need. All rows are made up for the tests."""

import os
from pathlib import Path

from tablewash.core import checkpoint_dir
from tablewash.operators.profile import categorical_summary_all_columns
from tablewash.plans.pipeline import clean_and_export
from tablewash.sources.exports import write_csv


def test_frequencies_read_one_column_at_a_time(spark, tmp_path, capsys):
    rows = [(1, "a", True), (2, None, None), (3, "Missing", True), (4, "a", False)]
    spark.createDataFrame(rows, "row_id long, t string, b boolean").write.parquet(str(tmp_path / "table"))
    found = categorical_summary_all_columns(spark.read.parquet(str(tmp_path / "table")))
    assert sorted(map(tuple, found.collect())) == [
        ("b", "False", 1, 25.0),
        ("b", "Missing", 1, 25.0),
        ("b", "True", 2, 50.0),
        ("t", "Missing", 2, 50.0),
        ("t", "a", 2, 50.0),
    ]
    found.explain()
    plan = capsys.readouterr().out
    assert "ReadSchema: struct<t:string>" in plan and "ReadSchema: struct<b:boolean>" in plan


def test_cleaning_run_keeps_no_second_copy_of_its_csv(spark, tmp_path):
    rows = [(i, float(i % 5), 10.0 * i, float(i % 7) if i % 3 else None, f'say "{i}"') for i in range(30, 0, -1)]
    df = spark.createDataFrame(rows, "row_id long, weight_kg double, distance_km double, cost double, notes string")
    kept = Path(checkpoint_dir(spark).removeprefix("file:"))
    before = set(kept.rglob("rdd-*"))
    table = clean_and_export(df, str(tmp_path / "cleaned"))
    assert set(kept.rglob("rdd-*")) == before
    folder = tmp_path / "cleaned" / "csv"
    text = "".join((folder / name).read_text() for name in sorted(os.listdir(folder)) if name.startswith("part-"))
    lines = write_csv(table, str(tmp_path / "again")).orderBy("line_no").collect()
    assert text.splitlines() == [r.line for r in lines] and len(lines) == 31
