"""Headline figures over arriving readings. All readings are made up for the test."""

from datetime import datetime

from tablewash.operators import profile
from tablewash.operators.profile import headline_metrics
from tablewash.streaming.meters import READING_SCHEMA, current_headline, start_headline_refresh


def test_rows_repeated_in_later_batches(spark, tmp_path, monkeypatch):
    def reading(i, day, kwh=1.5):
        received = day and datetime(2024, 3, day)
        return (i, i % 3, datetime(2024, 3, 1), received, kwh, None, "kWh", None)

    batches = [
        [reading(i, 2) for i in range(6)] + [reading(1, 2), reading(7, None)],
        [reading(3, 2), reading(3, 2), reading(3, 2, 9.0), reading(8, 4), reading(8, 4), reading(7, None)],
        [reading(8, 4, float("nan")), reading(8, 4, None), reading(9, 5), reading(1, 2)],
    ]
    whole = []
    real = profile.count_repeats
    monkeypatch.setattr(profile, "count_repeats", lambda df, columns: whole.append(1) or real(df, columns))
    for rows in batches:
        spark.createDataFrame(rows, READING_SCHEMA).coalesce(1).write.mode("append").parquet(str(tmp_path / "in"))
        stream = spark.readStream.schema(READING_SCHEMA).parquet(str(tmp_path / "in"))
        start_headline_refresh(stream, str(tmp_path / "out"), str(tmp_path / "checkpoint")).awaitTermination()
    assert len(whole) == 1  # later batches count on
    found = current_headline(spark, str(tmp_path / "out")).collect()
    delivered = spark.createDataFrame([r for rows in batches for r in rows], READING_SCHEMA).replace(float("nan"), None)
    assert found == headline_metrics(delivered, order_col=None).collect()
