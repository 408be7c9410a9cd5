"""Jobs over ``meter_reads``: energy meter readings as delivered.

A reading may be delivered more than once (exact resends) and may be
corrected later (same ``reading_id``, later ``received_at``, new value). The
current table keeps, per reading, the version received last.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.core import read_table, table_path
from tablewash.operators import charts, profile, transforms
from tablewash.operators.versions import latest_versions

HOT_METER = 8800000000000001  # the meter present in every delivery


def load_meter_reads(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "meter_reads"))


def current_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per reading: the version received last."""
    return latest_versions(load_meter_reads(spark, data_dir), "reading_id", "received_at")


def consumption_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reading-over-reading change of kwh per meter in read_at order."""
    latest = current_readings(spark, data_dir)
    grown = transforms.calculate_growth(
        latest,
        "kwh",
        partition_by=["meter_id"],
        order=[F.col("read_at"), F.col("reading_id")],
    )
    return grown.select("reading_id", "meter_id", "read_at", "kwh", "kwh_growth")


def meter_reads_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline quality figures of the readings as delivered (all 8 columns
    are data columns)."""
    return profile.headline_metrics(load_meter_reads(spark, data_dir), order_col=None)


def meter_reads_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary of kwh and temperature_c as delivered."""
    return profile.numeric_summary(
        load_meter_reads(spark, data_dir), order_col=None, columns=["kwh", "temperature_c"]
    )


def hot_meter_line(spark: SparkSession, data_dir: str) -> DataFrame:
    """kwh of the busiest meter over read_at, current versions only."""
    latest = current_readings(spark, data_dir).where(F.col("meter_id") == F.lit(HOT_METER))
    return charts.line_table(latest, "read_at", "kwh", order_col="reading_id")


def quality_flag_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of quality_flag as delivered, NULL labelled Missing:
    shows the spelling variants ('ok', 'ok ', 'OK') a cleaning step must fold."""
    return profile.categorical_summary(load_meter_reads(spark, data_dir), "quality_flag")


def current_readings_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of the current readings with gaps, in reading_id order."""
    return profile.missing_values_analysis(current_readings(spark, data_dir), order_col="reading_id")


def current_readings_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of the numeric columns of the current readings."""
    return charts.correlation_matrix(current_readings(spark, data_dir), order_col="reading_id")
