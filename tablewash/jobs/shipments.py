"""Jobs over the ``shipments`` table: profiling, cleaning, transforms, charts.

Each job takes a Spark session and the folder holding the Parquet tables and
returns a DataFrame. ``shipments`` is ordered by ``row_id``; every other column
is a data column. NaN counts as missing and is read as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tablewash.core import ROW_ID, read_table, table_path
from tablewash.operators import charts, cleaning, filters, profile, transforms


def load_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, table_path(data_dir, "shipments"))


# Profiling -----------------------------------------------------------------


def shipments_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns by kind, missing cells, duplicate rows and logical size."""
    return profile.dataset_overview(load_shipments(spark, data_dir))


def shipments_table_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Logical stored bytes and non-null cells of every column."""
    return profile.table_size(load_shipments(spark, data_dir))


def shipments_missing_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns with gaps, how many, and where the first five are."""
    return profile.missing_values_analysis(load_shipments(spark, data_dir))


def shipments_numeric_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, gaps, mean, sample std, extremes and exact quartiles per numeric column."""
    return profile.numeric_summary(load_shipments(spark, data_dir))


def carrier_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency table of the carrier text, NULL labelled Missing."""
    return profile.categorical_summary(load_shipments(spark, data_dir), "carrier")


def shipments_value_frequencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Frequency tables of every non-numeric column, in one job."""
    return profile.categorical_summary_all_columns(load_shipments(spark, data_dir))


def shipments_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile outlier counts and fences of every numeric column."""
    return profile.outlier_summary(load_shipments(spark, data_dir))


def shipments_quality_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 0-100 quality score of the table."""
    return profile.data_quality_score(load_shipments(spark, data_dir))


def shipments_headline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, columns, missing cells, duplicates and quality score in one row."""
    return profile.headline_metrics(load_shipments(spark, data_dir))


def cost_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest and largest cost: the default limits of a range filter."""
    return profile.column_bounds(load_shipments(spark, data_dir), "cost")


def status_choices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct status texts in order of first appearance."""
    return profile.distinct_values(load_shipments(spark, data_dir), "status")


# Cleaning ------------------------------------------------------------------


def dedupe_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop rows repeating an earlier row in every data column."""
    return cleaning.remove_duplicates(load_shipments(spark, data_dir))


def shipments_duplicate_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many rows repeat an earlier row, and where the first ten are."""
    return cleaning.duplicate_report(load_shipments(spark, data_dir))


def fill_shipments_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of numeric columns filled with the column mean."""
    return cleaning.fill_numeric_with_mean(load_shipments(spark, data_dir))


def fill_shipments_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps of numeric columns filled with the column median."""
    return cleaning.fill_numeric_with_median(load_shipments(spark, data_dir))


def cap_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cost clipped to its interquartile fences (k = 1.5)."""
    return cleaning.cap_outliers_iqr(load_shipments(spark, data_dir), "cost", 1.5)


def drop_weight_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose weight lies outside its interquartile fences are dropped."""
    return cleaning.remove_outliers_iqr(load_shipments(spark, data_dir), "weight_kg", 1.5)


def complete_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with no missing value in any data column."""
    return filters.drop_missing_rows(load_shipments(spark, data_dir))


def distance_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows with 10 <= distance_km <= 2000, keeping rows without a distance."""
    return filters.filter_numeric_range(load_shipments(spark, data_dir), "distance_km", 10.0, 2000.0)


def chosen_carriers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows of three chosen carriers, matched exactly."""
    return filters.filter_include_values(
        load_shipments(spark, data_dir), "carrier", ["Swyftlane", "Kestrova Freight", "Missing"]
    )


def without_cancelled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose status is not a cancelled or lost status; missing status kept."""
    return filters.filter_exclude_values(
        load_shipments(spark, data_dir), "status", ["cancelled", "canceled", "lost"]
    )


def numeric_shipment_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """row_id and the numeric columns only."""
    return filters.select_by_kind(load_shipments(spark, data_dir), numeric=True)


def weight_with_derived(spark: SparkSession, data_dir: str) -> DataFrame:
    """weight_kg next to its normalized, log and binned copies."""
    df = load_shipments(spark, data_dir)
    df = transforms.normalize_column(df, "weight_kg")
    df = transforms.log_transform(df, "weight_kg")
    df = transforms.bin_column(df, "weight_kg", 5)
    return filters.select_derived(df, "weight_kg")


# Transforms ----------------------------------------------------------------


def normalize_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """weight_kg scaled to 0-1."""
    return transforms.normalize_column(load_shipments(spark, data_dir), "weight_kg")


def standardize_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """cost as a z-score with the sample standard deviation."""
    return transforms.standardize_column(load_shipments(spark, data_dir), "cost")


def log_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """ln(1 + weight_kg), unless a weight is negative."""
    return transforms.log_transform(load_shipments(spark, data_dir), "weight_kg")


def bin_weight(spark: SparkSession, data_dir: str) -> DataFrame:
    """weight_kg labelled with one of five equal-width bins."""
    return transforms.bin_column(load_shipments(spark, data_dir), "weight_kg", 5)


def items_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row's items as a percentage of all items."""
    return transforms.percentage_of_total(load_shipments(spark, data_dir), "items")


def rank_cost(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of cost, largest first."""
    return transforms.rank_column(load_shipments(spark, data_dir), "cost", ascending=False)


def cost_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-over-row percentage change of cost in row order."""
    return transforms.calculate_growth(load_shipments(spark, data_dir), "cost", ROW_ID)


def cost_growth_with_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-over-row percentage change of cost where a missing cost stays a gap."""
    return transforms.calculate_growth(load_shipments(spark, data_dir), "cost", ROW_ID, carry_gaps=False)


def number_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row_id with its gap-free 1-based position."""
    from tablewash.operators.ordering import with_row_number

    return with_row_number(load_shipments(spark, data_dir).select(ROW_ID), ROW_ID)


def preview_shipments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The first 25 rows, numbered from 1."""
    from tablewash.operators.ordering import preview

    return preview(load_shipments(spark, data_dir), 25, ROW_ID)


# Charts --------------------------------------------------------------------


def weight_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts behind a 30-bin histogram of weight_kg."""
    return charts.histogram_table(load_shipments(spark, data_dir), "weight_kg")


def warehouse_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent warehouse texts."""
    return charts.bar_table(load_shipments(spark, data_dir), "warehouse")


def status_pie(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 most frequent status texts and their shares among them."""
    return charts.pie_table(load_shipments(spark, data_dir), "status")


def distance_cost_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every (distance_km, cost) point."""
    return charts.scatter_table(load_shipments(spark, data_dir), "distance_km", "cost")


def distance_cost_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """10,000 (distance_km, cost) points chosen uniformly at random."""
    return charts.scatter_sample(load_shipments(spark, data_dir), "distance_km", "cost", 10_000)


def cost_over_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """cost ordered by shipped_at, missing times last."""
    return charts.line_table(load_shipments(spark, data_dir), "shipped_at", "cost")


def delivery_days_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quartiles, whiskers and outlier count of delivery_days."""
    return charts.box_table(load_shipments(spark, data_dir), "delivery_days")


def delivery_days_box_points(spark: SparkSession, data_dir: str) -> DataFrame:
    """The delivery_days values drawn beyond the box plot whiskers."""
    return charts.box_outlier_points(load_shipments(spark, data_dir), "delivery_days")


def shipments_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pearson correlation of every pair of numeric columns."""
    return charts.correlation_matrix(load_shipments(spark, data_dir))


# Grouped, approximate and iterative profiles -------------------------------


def quality_per_upload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, gaps, duplicates and quality score of each source file."""
    from tablewash.operators.grouped import quality_by_group

    return quality_by_group(load_shipments(spark, data_dir), "file_id", ROW_ID)


def cost_outliers_per_warehouse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Interquartile fences and outlier counts of cost within each warehouse."""
    from tablewash.operators.grouped import outlier_summary_by_group

    return outlier_summary_by_group(load_shipments(spark, data_dir), "warehouse", "cost")


def shipments_approx_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Numeric summary with sketched quartiles."""
    from tablewash.operators.approx import approx_numeric_summary

    return approx_numeric_summary(load_shipments(spark, data_dir))


def shipments_approx_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outlier counts against fences from sketched quartiles."""
    from tablewash.operators.approx import approx_outlier_summary

    return approx_outlier_summary(load_shipments(spark, data_dir))


def shipments_distinct_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimated distinct values of every column."""
    from tablewash.operators.approx import approx_distinct_counts

    return approx_distinct_counts(load_shipments(spark, data_dir))


def cost_outliers_removed_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows left after removing cost outliers until a round removes nothing."""
    from pyspark.sql import functions as F

    from tablewash.operators.iterative import remove_outliers_until_stable

    kept, rounds = remove_outliers_until_stable(load_shipments(spark, data_dir), "cost", 1.5)
    return kept.withColumn("rounds", F.lit(rounds).cast("int"))


def weight_capped_until_stable(spark: SparkSession, data_dir: str) -> DataFrame:
    """weight_kg capped at its fences until capping changes nothing."""
    from pyspark.sql import functions as F

    from tablewash.operators.iterative import cap_until_stable

    capped, rounds = cap_until_stable(load_shipments(spark, data_dir), "weight_kg", 1.5)
    return capped.select(ROW_ID, "weight_kg", F.lit(rounds).cast("int").alias("rounds"))
