"""The full cleaning run as a batch job.

Steps apply in order and each takes its statistics from the previous step's
output, so they do not commute: dedupe, fill gaps with medians, cap cost,
standardize weight, keep plausible distances, then export. The deduplicated
table is written because every later statistic reads it; the cleaned table
is written once (Parquet, for reuse, and CSV, the export) and returned from
the written copy.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame

from tablewash.core import ROW_ID, written
from tablewash.operators import cleaning, filters, transforms
from tablewash.sources.exports import write_csv_text


def clean_table(df: DataFrame, order_col: str = ROW_ID) -> DataFrame:
    """Dedupe, median fill, cap ``cost``, standardize ``weight_kg``, keep
    ``0 <= distance_km <= 5000`` (or missing)."""
    step = written(cleaning.remove_duplicates(df, order_col))
    step = cleaning.fill_numeric_with_median(step, order_col)
    step = cleaning.cap_outliers_iqr(step, "cost", 1.5)
    step = transforms.standardize_column(step, "weight_kg")
    return filters.filter_numeric_range(step, "distance_km", 0.0, 5000.0)


def clean_and_export(df: DataFrame, out_dir: str, order_col: str = ROW_ID) -> DataFrame:
    """Run :func:`clean_table`, write the result as Parquet and as CSV (header,
    row order kept) under ``out_dir``, and return the written table."""
    cleaned = clean_table(df, order_col)
    table_path = os.path.join(out_dir, "table")
    cleaned.write.mode("errorifexists").option("compression", "zstd").parquet(table_path)
    stored = df.sparkSession.read.parquet(table_path)
    write_csv_text(stored, os.path.join(out_dir, "csv"), order_col)
    return stored
