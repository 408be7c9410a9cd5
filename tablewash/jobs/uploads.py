"""Jobs over uploaded files: verdicts, encodings, loaded cells and profiles.

Reads ``uploads`` (the manifest), ``csv_lines`` (raw CSV lines) and
``sheet_cells`` (decoded workbook cells). Jobs that load files write their
result tables (and the rejected files with their reasons) to a fresh folder
under the session's output folder and return the written table.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.core import new_output_dir, table_path
from tablewash.sources import csv_tables, exports
from tablewash.sources import uploads as up


def _tables(spark: SparkSession, data_dir: str):
    def read(name: str) -> DataFrame:
        return spark.read.parquet(table_path(data_dir, name))

    return read("uploads"), read("csv_lines"), read("sheet_cells")


def _write(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.parquet(path)


def upload_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load verdict of every upload; verdicts and rejected files are written."""
    uploads, lines, cells = _tables(spark, data_dir)
    out = new_output_dir(spark, "upload-verdicts")
    verdicts = _write(up.validate_uploads(uploads, lines, cells), os.path.join(out, "verdicts"))
    rejected = verdicts.where(~F.col("ok")).join(uploads.select("file_id", "file_name"), "file_id")
    rejected.write.parquet(os.path.join(out, "rejected"))
    return verdicts


def csv_encodings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per CSV upload: UTF-8 or ISO-8859-1, with line and bad-line counts."""
    uploads, lines, _ = _tables(spark, data_dir)
    csv_ids = uploads.where(up.is_csv_name(F.col("file_name"))).select("file_id")
    mine = lines.join(csv_ids, "file_id", "left_semi")
    return up.file_encodings(mine)


def load_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of every accepted CSV upload; rejected files are quarantined."""
    uploads, lines, cells = _tables(spark, data_dir)
    csv = up.CsvUploads(uploads, lines, cells)
    out = new_output_dir(spark, "csv-ingest")
    csv.rejected().write.parquet(os.path.join(out, "quarantine"))
    return _write(csv.cells(), os.path.join(out, "cells"))


def load_csv_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Accepted CSV uploads as typed tables, one for each header, with their headline
    figures. The typed rows and the columns of all tables are written."""
    tables = csv_tables.by_header(up.CsvUploads(*_tables(spark, data_dir)))
    out = new_output_dir(spark, "csv-tables")
    tables.rows.write.parquet(os.path.join(out, "rows"))
    tables.columns.write.parquet(os.path.join(out, "columns"))
    return tables.headlines().select(
        F.col("table_id").alias("first_file_id"), "column_names", "files", "n_rows", "numeric_columns", "missing", "duplicates", "quality_score"
    )


def clean_csv_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each accepted CSV upload loaded typed, freed of repeated rows, its numeric gaps
    filled with medians, and written as a CSV file of its own; returns all lines."""
    uploads, lines, cells = _tables(spark, data_dir)
    tables = csv_tables.by_file(up.CsvUploads(uploads, lines, cells)).without_repeats().with_medians()
    names = uploads.select(F.col("file_id").alias("table_id"), up.export_name(F.col("file_name")).alias("export_name"))
    written = exports.write_csv_files(tables, names, os.path.join(new_output_dir(spark, "cleaned-csv"), "csv"))
    return written.withColumnRenamed("table_id", "file_id")


def csv_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """Inferred type and missing cells of each column of each accepted CSV."""
    uploads, lines, cells = _tables(spark, data_dir)
    return up.CsvUploads(uploads, lines, cells).column_types()


def csv_upload_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells and duplicate rows of each accepted CSV."""
    uploads, lines, cells = _tables(spark, data_dir)
    return up.CsvUploads(uploads, lines, cells).profiles()


def load_workbook_uploads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cells of the first sheet of every accepted workbook; rejected files are
    quarantined."""
    uploads, lines, cells = _tables(spark, data_dir)
    out = new_output_dir(spark, "workbook-ingest")
    verdicts = _write(up.validate_uploads(uploads, lines, cells), os.path.join(out, "verdicts"))
    wb = uploads.where(up.is_workbook_name(F.col("file_name"))).select("file_id", "file_name")
    wb.join(verdicts.where(~F.col("ok")), "file_id").write.parquet(os.path.join(out, "quarantine"))
    return _write(up.workbook_cells(uploads, cells, verdicts), os.path.join(out, "cells"))
