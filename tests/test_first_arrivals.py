"""First arrivals of readings, with one state for many of them. All readings are made up for the tests."""

import os
from datetime import datetime, timedelta

from tablewash.streaming.meters import READING_SCHEMA, SEEN_GROUPS, start_first_arrivals


def test_many_readings_share_a_state(spark, tmp_path):
    day = datetime(2024, 3, 1)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "out", "checkpoint"))
    os.mkdir(landing)
    first = [(i, 1, day, day + timedelta(hours=h), float(h), None, "kWh", None) for i in range(400) for h in (2, 1)]
    again = [(i, 1, day, day + timedelta(days=9), 9.0, None, "kWh", None) for i in range(300, 500)]
    for rows in (first, again):  # the query is stopped and started again
        spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        query = start_first_arrivals(spark.readStream.schema(READING_SCHEMA).parquet(landing), out, checkpoint)
        query.awaitTermination()
        assert 0 < query.lastProgress["stateOperators"][0]["numRowsTotal"] <= SEEN_GROUPS
    found = sorted((r.reading_id, r.kwh) for r in spark.read.parquet(out).collect())
    assert found == [(i, 1.0 if i < 400 else 9.0) for i in range(500)]
