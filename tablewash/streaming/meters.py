"""Structured Streaming jobs over arriving meter readings.

The input is any streaming DataFrame with the ``meter_reads`` columns, read
in arrival (``received_at``) order, for instance a landing folder of Parquet
files read with ``spark.readStream``. Every job keeps its progress in a
checkpoint folder, so a stopped job restarts where it left off:

* :func:`start_first_arrivals` keeps the first arrival of each reading. The
  state holds the ids seen with their ``read_at``, many ids to a group: the
  watermark trails the newest ``read_at`` by the 60-day arrival horizon, and an
  id is dropped once no copy of its reading can still arrive.
* :func:`start_hourly_consumption` merges each batch into a kept table of
  current readings and computes the hours of the months it touches anew, however
  late a reading arrives. The current figures are the latest ones of each month.
* :func:`start_headline_refresh` keeps the delivered rows and refreshes the
  headline quality figures after every batch.

Sinks are written per batch id with overwrite, so a batch replayed after a
failure replaces its own output instead of adding to it.
"""

from __future__ import annotations

import os

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupStateTimeout

from tablewash.operators.profile import headline_metrics
from tablewash.streaming.merge import merge_batch

ARRIVAL_HORIZON = "60 days"  # a reading arrives at most this long after read_at
SEEN_GROUPS = 128  # reading ids are dealt to so many groups, each with one state

READING_SCHEMA = T.StructType(
    [
        T.StructField("reading_id", T.LongType()),
        T.StructField("meter_id", T.LongType()),
        T.StructField("read_at", T.TimestampNTZType()),
        T.StructField("received_at", T.TimestampNTZType()),
        T.StructField("kwh", T.DoubleType()),
        T.StructField("temperature_c", T.DoubleType()),
        T.StructField("unit", T.StringType()),
        T.StructField("quality_flag", T.StringType()),
    ]
)


def micros(ts_ntz: Column) -> Column:
    """Microseconds since 1970-01-01 of a wall-clock timestamp, whatever the
    session time zone."""
    return F.timestamp_diff("MICROSECOND", F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"), ts_ntz)


def with_event_time(stream: DataFrame) -> DataFrame:
    """Add ``event_us`` (micros of ``read_at``) and ``event_time`` (the same
    instant as a TIMESTAMP, which watermarks require), with the 60-day
    arrival horizon as the watermark delay."""
    out = stream.withColumn("event_us", micros(F.col("read_at")))
    out = out.withColumn("event_time", F.timestamp_micros("event_us"))
    return out.withWatermark("event_time", ARRIVAL_HORIZON)


def _first_arrivals(key, batches, state):
    """The first rows of readings that the group's state does not hold yet."""
    ids, times = (np.frombuffer(held, np.int64) for held in (state.get if state.exists else (b"", b"")))
    new = None
    if not state.hasTimedOut:
        rows = pd.concat(list(batches), ignore_index=True)
        new = rows.sort_values("received_at", kind="stable").drop_duplicates("reading_id")
        new = new[~new["reading_id"].isin(ids)]
        ids, times = np.append(ids, new["reading_id"]), np.append(times, new["event_us"] // 1000)
    awaited = times >= state.getCurrentWatermarkMs()
    if awaited.any():
        state.update((ids[awaited].tobytes(), times[awaited].tobytes()))
        state.setTimeoutTimestamp(int(times.max()))
    elif state.exists:
        state.remove()
    if new is not None and len(new):
        yield new[READING_SCHEMA.names]


def start_first_arrivals(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Append the first arrival of every reading to Parquet at ``out_path``;
    later copies and corrections are dropped."""
    state_schema = T.StructType([T.StructField("ids", T.BinaryType()), T.StructField("times", T.BinaryType())])
    cleaned = stream.withColumn("kwh", F.nanvl("kwh", F.lit(None).cast("double"))).withColumn(
        "temperature_c", F.nanvl("temperature_c", F.lit(None).cast("double"))
    )
    firsts = (
        with_event_time(cleaned)
        .withColumn("group", F.pmod(F.xxhash64("reading_id"), F.lit(SEEN_GROUPS)))
        .groupBy("group")
        .applyInPandasWithState(
            _first_arrivals, READING_SCHEMA, state_schema, "append", GroupStateTimeout.EventTimeTimeout
        )
    )
    return (
        firsts.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def kwh_value(kwh, unit):
    """Consumption in kWh: watt-hours are divided by 1000."""
    return F.when(unit == "Wh", kwh / 1000.0).otherwise(kwh)


def hourly_consumption(readings: DataFrame) -> DataFrame:
    """Readings, kWh and missing values per meter and hour, from current readings in kWh."""
    hour = F.date_trunc("hour", F.col("read_at")).cast("timestamp_ntz")
    return readings.groupBy("meter_id", hour.alias("hour_start")).agg(
        F.count("*").alias("readings"), F.sum("kwh").alias("kwh_sum"), F.count_if(F.col("kwh").isNull()).alias("null_kwh")
    )


def start_hourly_consumption(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Keep hourly kWh per meter current, however late a reading arrives.

    Each batch is merged into a kept table of current readings, which holds only what the
    figures need. The hours of the months that it touches are computed anew into
    ``out_path/hours/batch_id=N/month=M``. Running a batch again writes the same. Read the
    result with :func:`current_hourly_consumption`.
    """
    kept_path = os.path.join(out_path, "readings")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        kwh = kwh_value(F.nanvl("kwh", F.lit(None).cast("double")), F.col("unit"))
        merge_batch(batch.select("reading_id", "meter_id", "read_at", "received_at", kwh.alias("kwh")), batch_id, kept_path)
        months = batch.sparkSession.read.parquet(os.path.join(kept_path, "data", f"batch_id={batch_id}"))
        hours = hourly_consumption(months).withColumn("month", F.date_format("hour_start", "yyyy-MM"))
        hours.write.mode("overwrite").partitionBy("month").parquet(os.path.join(out_path, "hours", f"batch_id={batch_id}"))

    return (
        stream.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_hourly_consumption(spark, out_path: str) -> DataFrame:
    """The figures per (meter_id, hour_start): those of the last batch that touched the month."""
    hours = spark.read.parquet(os.path.join(out_path, "hours"))
    latest = hours.groupBy("month").agg(F.max("batch_id").alias("batch_id"))
    return hours.join(F.broadcast(latest), ["month", "batch_id"]).drop("month", "batch_id")


def _new_rows(kept: DataFrame, batch_id: int) -> int:
    """Different rows of a batch that no earlier batch holds. Equal rows were received at
    the same time, so only earlier rows from the batch's span of time are compared."""
    batch = kept.where(F.col("batch_id") == batch_id).drop("batch_id")
    time = F.col("received_at")
    first, last = (F.lit(t).cast("timestamp_ntz") for t in batch.agg(F.min(time).cast("string"), F.max(time).cast("string")).first())
    earlier = kept.where((F.col("batch_id") < batch_id) & (time.between(first, last) | time.isNull()))
    return batch.subtract(earlier.drop("batch_id")).count()


def start_headline_refresh(stream: DataFrame, out_path: str, checkpoint: str) -> StreamingQuery:
    """Keep every delivered row under ``out_path/rows`` and, after each
    batch, write the headline figures of all rows so far to
    ``out_path/figures/batch_id=N``. Different rows are counted on from the figures before."""
    rows_path = os.path.join(out_path, "rows")
    figures_path = os.path.join(out_path, "figures")

    def refresh(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        batch.write.mode("overwrite").parquet(os.path.join(rows_path, f"batch_id={batch_id}"))
        kept = spark.read.parquet(rows_path).where(F.col("batch_id") <= batch_id)
        kept = kept.withColumn("kwh", F.nanvl("kwh", F.lit(None).cast("double"))).withColumn(
            "temperature_c", F.nanvl("temperature_c", F.lit(None).cast("double"))
        )
        distinct = None
        if batch_id:
            last = spark.read.parquet(os.path.join(figures_path, f"batch_id={batch_id - 1}")).first()
            distinct = last["n_rows"] - last["duplicates"] + _new_rows(kept, batch_id)
        figures = headline_metrics(kept.drop("batch_id"), order_col=None, distinct=distinct)
        figures.write.mode("overwrite").parquet(os.path.join(figures_path, f"batch_id={batch_id}"))

    return (
        stream.writeStream.foreachBatch(refresh)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def current_headline(spark, out_path: str) -> DataFrame:
    """The figures written after the latest batch."""
    figures = spark.read.parquet(os.path.join(out_path, "figures"))
    last = figures.agg(F.max("batch_id")).first()[0]
    return figures.where(F.col("batch_id") == last).drop("batch_id")
