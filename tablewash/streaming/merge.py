"""Upsert arriving meter readings into a kept table, restartably.

The kept table holds one row per ``reading_id``: the version with the
greatest ``received_at``. It is partitioned by the month of ``read_at``;
since a reading arrives at most 60 days after it was taken, a batch touches
only the few months it carries, and only those are rewritten.

Layout under ``target``:

* ``data/batch_id=N/month=M`` - the months rewritten by batch ``N``;
* ``manifest/batch_id=N`` - for every month, the batch holding its current
  rows, written last.

Batch ``N`` reads the manifest of the latest batch before ``N``, so running
a batch twice (after a stop between its writes and the stream's commit)
rewrites the same folders with the same rows: re-running changes nothing.
The stream's checkpoint records which batches are merged.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.operators.versions import latest_versions

KEY = "reading_id"
VERSION = "received_at"


def _month(c) -> "F.Column":
    return F.date_format(c, "yyyy-MM")


def _manifest(spark, target: str, before: int | None = None) -> DataFrame | None:
    try:
        m = spark.read.parquet(os.path.join(target, "manifest"))
    except AnalysisException:
        return None
    if before is not None:
        m = m.where(F.col("batch_id") < before)
    last = m.agg(F.max("batch_id")).first()[0]
    if last is None:
        return None
    return m.where(F.col("batch_id") == last).select("month", F.col("data_batch"))


def _month_paths(target: str, manifest_rows) -> list[str]:
    return [
        os.path.join(target, "data", f"batch_id={r['data_batch']}", f"month={r['month']}")
        for r in manifest_rows
    ]


def merge_batch(batch: DataFrame, batch_id: int, target: str) -> None:
    """Merge one batch of readings into the kept table under ``target``."""
    spark = batch.sparkSession
    columns = batch.columns
    incoming = batch.withColumn("month", _month(F.col("read_at")))
    months = [r["month"] for r in incoming.select("month").distinct().collect()]
    manifest = _manifest(spark, target, before=batch_id)
    current = {r["month"]: r["data_batch"] for r in manifest.collect()} if manifest is not None else {}
    touched_old = [
        os.path.join(target, "data", f"batch_id={current[m]}", f"month={m}") for m in months if m in current
    ]
    merged_in = incoming.select(*columns)
    if touched_old:
        old = spark.read.parquet(*touched_old).select(*columns)
        merged_in = old.unionByName(merged_in)
    merged = latest_versions(merged_in, KEY, VERSION).withColumn("month", _month(F.col("read_at")))
    merged.write.mode("overwrite").partitionBy("month").parquet(
        os.path.join(target, "data", f"batch_id={batch_id}")
    )
    for m in months:
        current[m] = batch_id
    rows = sorted(current.items())
    spark.createDataFrame(rows, "month string, data_batch long").write.mode("overwrite").parquet(
        os.path.join(target, "manifest", f"batch_id={batch_id}")
    )


def start_merge(stream: DataFrame, target: str, checkpoint: str) -> StreamingQuery:
    """Merge every arriving batch of readings into the kept table."""
    return (
        stream.writeStream.foreachBatch(lambda df, bid: merge_batch(df, bid, target))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def kept_table(spark, target: str) -> DataFrame:
    """The kept table as of the latest merged batch."""
    manifest = _manifest(spark, target)
    if manifest is None:
        raise FileNotFoundError(f"nothing merged into {target} yet")
    paths = _month_paths(target, manifest.collect())
    return spark.read.option("basePath", os.path.join(target, "data")).parquet(*paths).drop(
        "batch_id", "month"
    )
