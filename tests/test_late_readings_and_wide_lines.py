"""Readings that arrive after months, CSV lines with many fields, and undefined quartiles."""

import os
from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tablewash.operators.charts import box_table
from tablewash.operators.iterative import cap_until_stable, remove_outliers_until_stable
from tablewash.operators.versions import latest_versions
from tablewash.sources.uploads import split_fields
from tablewash.streaming.meters import current_hourly_consumption, start_hourly_consumption

SCHEMA = "reading_id long, meter_id long, read_at timestamp_ntz, received_at timestamp_ntz, kwh double, unit string"
JANUARY, JUNE = datetime(2024, 1, 1, 5, 15), datetime(2024, 6, 1, 9)


def test_readings_count_however_late_and_across_restarts(spark, tmp_path):
    deliveries = [
        [(1, 7, JANUARY, JANUARY, 1.0, "kWh"), (2, 7, JUNE, JUNE, 500.0, "Wh")],
        [(3, 7, JANUARY + timedelta(minutes=15), JUNE + timedelta(days=30), 2.0, "kWh")],
        [(1, 7, JANUARY, JUNE + timedelta(days=90), None, "kWh")],
    ]
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    os.mkdir(landing)
    for rows in deliveries:  # the query is stopped and started again for each
        spark.createDataFrame(rows, SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_hourly_consumption(spark.readStream.schema(SCHEMA).parquet(landing), out, checkpoint).awaitTermination()
    found = sorted(map(tuple, current_hourly_consumption(spark, out).collect()), key=str)
    assert found == [(7, datetime(2024, 1, 1, 5), 2, 2.0, 1), (7, datetime(2024, 6, 1, 9), 1, 0.5, 0)]


def test_a_correction_moves_a_reading_to_another_hour(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    os.mkdir(landing)
    for read_at, received_at in ((JANUARY, JANUARY), (JANUARY + timedelta(hours=2), JUNE)):
        spark.createDataFrame([(1, 7, read_at, received_at, 3.0, "kWh")], SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        start_hourly_consumption(spark.readStream.schema(SCHEMA).parquet(landing), out, checkpoint).awaitTermination()
    assert [tuple(r) for r in current_hourly_consumption(spark, out).collect()] == [(7, datetime(2024, 1, 1, 7), 1, 3.0, 0)]


def test_versions_of_numbers_and_times_are_picked_without_a_sort(spark):
    rows = [(1, 1, JANUARY, JUNE, None), (1, 2, JUNE, JANUARY, 5.0), (2, 3, JUNE, JUNE, 6.0)]
    df = spark.createDataFrame(rows, "reading_id long, meter_id long, read_at timestamp_ntz, received_at timestamp_ntz, kwh double")
    latest = latest_versions(df, "reading_id", "received_at")
    assert sorted(map(tuple, latest.collect())) == [rows[0], rows[2]]
    assert "SortAggregate" not in latest._jdf.queryExecution().toString()


def test_lines_split_at_commas_outside_quoted_fields(spark):
    lines = ['a,5" pipe,3', '"x, ""y""",,z', "", ",", '"open,b', ",".join(['"v,v"'] * 50_000)]
    fields = [r[0] for r in spark.createDataFrame([(line,) for line in lines], "line string").select(split_fields(F.col("line"))).collect()]
    assert fields[:5] == [["a", '5" pipe', "3"], ['x, "y"', "", "z"], [""], ["", ""], ['"open', "b"]]
    assert fields[5] == ["v,v"] * 50_000


def test_undefined_quartiles_give_no_fences(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (3, float("inf"))], "row_id long, v double")
    assert box_table(df, "v").count() == 0
    assert remove_outliers_until_stable(df, "v")[0].count() == 3
    assert cap_until_stable(df, "v")[0].select("v").collect() == df.select("v").collect()
