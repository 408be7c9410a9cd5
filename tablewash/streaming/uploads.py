"""Streams of uploads: a verdict for every new file, and incremental ingest.

Uploads arrive as a stream of manifest rows (in ``uploaded_at`` order). The
files' contents - CSV lines and workbook cells - are looked up when a file
arrives:

* :func:`start_upload_verdicts` is a stateless stream-static join with the
  per-file facts, written to a Parquet sink: the checkpoint makes every file
  judged exactly once across restarts.
* :func:`start_csv_ingest` loads the accepted CSV files of each batch into a
  cells table. Every output of batch ``N`` goes to a ``batch_id=N`` folder
  written with overwrite, and files already recorded as processed in earlier
  batches are skipped, so a replayed batch neither loses nor repeats a file.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tablewash.core import lookup, written
from tablewash.sources import uploads as up


def start_upload_verdicts(
    upload_stream: DataFrame, facts: DataFrame, out_path: str, checkpoint: str
) -> StreamingQuery:
    """Append ``(file_id, ok, message)`` for every arriving upload."""
    files = upload_stream.select("file_id", "file_name", "size_bytes")
    verdicts = up.verdict_columns(files, facts)
    return (
        verdicts.writeStream.format("parquet")
        .option("path", out_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
        .trigger(availableNow=True)
        .start()
    )


def _earlier(spark, path: str, batch_id: int) -> DataFrame | None:
    try:
        done = spark.read.parquet(path)
    except AnalysisException:
        return None
    return done.where(F.col("batch_id") < batch_id).drop("batch_id")


def start_csv_ingest(
    upload_stream: DataFrame,
    csv_lines: DataFrame,
    sheet_cells: DataFrame,
    target: str,
    checkpoint: str,
) -> StreamingQuery:
    """Validate and load the CSV files of each arriving batch of uploads.

    Under ``target``: ``cells`` (the loaded cells), ``verdicts`` (every new
    file's verdict), ``rejected`` (refused CSV files with the reason) and
    ``processed`` (file ids done, for restarts), each partitioned by
    ``batch_id``.
    """

    def ingest(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        part = f"batch_id={batch_id}"
        files = batch.select("file_id", "file_name", "size_bytes").dropDuplicates(["file_id"])
        done = _earlier(spark, os.path.join(target, "processed"), batch_id)
        if done is not None:
            files = files.join(done, "file_id", "left_anti")
        files = files.persist()
        ids = lookup(files.select("file_id"))
        # The tables hold the contents of all files: each is scanned once for a batch.
        own_lines, own_cells = (written(table.join(ids, "file_id", "left_semi")) for table in (csv_lines, sheet_cells))
        csv = up.CsvUploads(files, own_lines, own_cells)
        csv.verdicts.write.mode("overwrite").parquet(os.path.join(target, "verdicts", part))
        csv.rejected().write.mode("overwrite").parquet(os.path.join(target, "rejected", part))
        csv.cells().write.mode("overwrite").parquet(os.path.join(target, "cells", part))
        ids.write.mode("overwrite").parquet(os.path.join(target, "processed", part))
        files.unpersist()

    return (
        upload_stream.writeStream.foreachBatch(ingest)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


def ingested_cells(spark, target: str) -> DataFrame:
    """All cells loaded so far."""
    return spark.read.parquet(os.path.join(target, "cells")).drop("batch_id")
