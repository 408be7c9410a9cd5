"""Uploaded CSV files as typed tables.

Uploads differ in their columns, so their rows share one table of typed rows:
``(table_id, file_id, row_id, cells)``. ``cells`` holds the text of each typed value
as an export writes it, so equal values have equal text (``+5`` and ``5`` in a column
of whole numbers, ``1.50`` and ``1.5``). ``columns`` tells the names and kinds of each
table. All tables are typed, cleaned and profiled together, in the same few jobs,
however many there are. :meth:`TypedRows.table` gives one of them as an ordinary
DataFrame with typed columns, for every operator of this library.

A table is one file (``by_file``), or all files with the same header (``by_header``).
"""

from __future__ import annotations

from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewash.core import ROW_ID, lookup, round_half_even, written
from tablewash.functions.ordering import number_rows
from tablewash.functions.quantiles import quantiles_table
from tablewash.functions.text import python_float_text
from tablewash.operators.grouped import grouped_outliers
from tablewash.sources.uploads import CsvUploads, inferred_type, value_facts

NUMERIC = ("long", "double")
LINE_BITS = 28  # an accepted file has fewer than 2^28 bytes, so fewer lines


def typed_text(value: Column, kind: Column) -> Column:
    """Text of a cell's typed value: ``5``, ``5.0``, ``True``, or the text itself."""
    number = F.trim(value).try_cast("double")
    return (
        F.when(kind == "long", F.trim(value).try_cast("bigint").cast("string"))
        .when(kind == "double", python_float_text(number))
        .when(kind == "boolean", F.initcap(value))
        .otherwise(value)
    )


@dataclass(frozen=True)
class TypedRows:
    """Typed rows of many tables.

    ``rows``: ``(table_id, file_id, row_id, cells)``; ``row_id`` rises with the file,
    then the line. ``columns``: ``(table_id, column_names, kinds)``, where a kind is
    ``long``, ``double``, ``boolean`` or ``string``.
    """

    rows: DataFrame
    columns: DataFrame

    def table(self, table_id: int, order_col: str = ROW_ID) -> DataFrame:
        """One table with its typed columns and ``order_col``, which defines its row order."""
        columns = self.columns.where(F.col("table_id") == table_id).first()
        cells = [F.col("cells")[i].cast(kind).alias(name) for i, (name, kind) in enumerate(zip(columns["column_names"], columns["kinds"], strict=True))]
        return self.rows.where(F.col("table_id") == table_id).select(F.col("row_id").alias(order_col), *cells)

    def without_repeats(self) -> TypedRows:
        """Keep the first of the rows of a table that are equal in every column."""
        first = self._keyed().groupBy("table_id", "key").agg(F.min_by(F.struct("file_id", "row_id", "cells"), "row_id").alias("first"))
        return replace(self, rows=written(first.select("table_id", "first.*")))

    def _keyed(self) -> DataFrame:
        """The rows with ``key``, which is equal where all typed values are: zero has two texts."""
        kinds = self.columns.select("table_id", "kinds")
        key = F.zip_with("cells", "kinds", lambda cell, kind: F.when((kind == "double") & (cell == "-0.0"), "0.0").otherwise(cell))
        return self.rows.join(kinds, "table_id").withColumn("key", key)

    def numbers(self) -> DataFrame:
        """``(table_id, pos, value)`` of every cell of a numeric column, gaps included."""
        kinds = lookup(self.columns.select("table_id", F.posexplode("kinds").alias("pos", "kind")).where(F.col("kind").isin(*NUMERIC)).drop("kind"))
        cells = self.rows.select("table_id", F.posexplode("cells").alias("pos", "value"))
        return cells.join(kinds, ["table_id", "pos"]).select("table_id", "pos", F.col("value").try_cast("double").alias("value"))

    def with_medians(self) -> TypedRows:
        """Fill the gaps of each numeric column with the median of its table's values."""
        numbers = self.numbers()
        gaps = lookup(numbers.where("value is null").select("table_id", "pos").distinct())
        medians = quantiles_table(numbers.where("value is not null").join(gaps, ["table_id", "pos"], "left_semi"), ["table_id", "pos"], [0.5])
        by_table = medians.groupBy("table_id").agg(F.map_from_entries(F.collect_list(F.struct("pos", python_float_text(F.col("q0"))))).alias("medians"))
        filled = F.transform("cells", lambda cell, i: F.coalesce(cell, F.try_element_at("medians", i)))
        rows = self.rows.join(lookup(by_table), "table_id", "left")
        return replace(self, rows=rows.withColumn("cells", F.when(F.col("medians").isNull(), F.col("cells")).otherwise(filled)).drop("medians"))

    def headlines(self) -> DataFrame:
        """Per table: ``files``, ``n_rows``, ``numeric_columns``, ``missing``,
        ``duplicates`` and ``quality_score``, by the rules of
        :func:`tablewash.operators.profile.headline_metrics`."""
        gaps = F.size(F.filter("cells", lambda cell: cell.isNull()))
        by_file = self.rows.groupBy("table_id", "file_id").agg(F.count("*").alias("n"), F.sum(gaps).alias("gaps"))
        sizes = by_file.groupBy("table_id").agg(F.count("*").alias("files"), F.sum("n").alias("n_rows"), F.sum("gaps").alias("missing"))
        distinct = self._keyed().select("table_id", "key").distinct().groupBy("table_id").agg(F.count("*").alias("distinct_rows"))
        outliers = grouped_outliers(self.numbers(), ["table_id", "pos"], ["value"], 1.5, 4)
        shares = outliers.groupBy("table_id").agg(F.avg(F.col("outliers") / F.col("n")).alias("share"))
        facts = self.columns.join(sizes, "table_id").join(distinct, "table_id").join(shares, "table_id", "left")
        numeric = F.size(F.filter("kinds", lambda kind: kind.isin(*NUMERIC)))
        repeats = F.col("n_rows") - F.col("distinct_rows")
        score = (
            F.lit(100.0)
            - F.lit(40.0) * F.col("missing") / (F.col("n_rows") * F.size("kinds"))
            - F.lit(30.0) * repeats / F.col("n_rows")
            - F.lit(30.0) * F.coalesce("share", F.lit(0.0))
        )
        score = F.greatest(F.lit(0.0), round_half_even(score, 1))
        return facts.select("table_id", "column_names", "files", "n_rows", numeric.alias("numeric_columns"), "missing", repeats.alias("duplicates"), score.alias("quality_score"))


def _typed(csv: CsvUploads, tables: DataFrame) -> TypedRows:
    """Type the rows of ``csv``, given ``(file_id, table_id, file_no, column_names)`` of its files."""
    rows = csv.rows().join(lookup(tables.select("file_id", "table_id", "file_no")), "file_id")
    facts = rows.select("table_id", F.posexplode("row").alias("pos", "value")).groupBy("table_id", "pos").agg(*value_facts(F.col("value")))
    words = (F.col("present") > 0) & (F.col("bools") == F.col("present"))
    kind = F.when(words, "boolean").when((inferred_type() == "long") & (F.col("fitting") < F.col("present")), "double").otherwise(inferred_type())
    listed = F.array_sort(F.collect_list(F.struct("pos", kind.alias("kind"))))
    kinds = facts.groupBy("table_id").agg(F.transform(listed, lambda c: c["kind"]).alias("kinds"))
    names = tables.groupBy("table_id").agg(F.first("column_names").alias("column_names"))
    columns = lookup(names.join(kinds, "table_id"))
    row_id = F.shiftleft("file_no", LINE_BITS) + F.col("row_no")
    cells = F.zip_with("row", "kinds", typed_text)
    typed = rows.join(columns.drop("column_names"), "table_id").select("table_id", "file_id", row_id.alias("row_id"), cells.alias("cells"))
    return TypedRows(written(typed), columns)


def _files(csv: CsvUploads) -> DataFrame:
    """``(file_id, file_no, column_names)`` of the accepted files, numbered by id."""
    listed = F.array_sort(F.collect_list(F.struct("col_no", "column_name")))
    names = csv.headers.groupBy("file_id").agg(F.transform(listed, lambda c: c["column_name"]).alias("column_names"))
    return number_rows(written(names), [F.col("file_id")], "file_no")


def by_file(csv: CsvUploads) -> TypedRows:
    """Each accepted file as a table of its own; ``table_id`` is its ``file_id``."""
    return _typed(csv, _files(csv).withColumn("table_id", F.col("file_id")))


def by_header(csv: CsvUploads) -> TypedRows:
    """Files with the same column names in the same order as one table;
    ``table_id`` is its smallest ``file_id``."""
    files = written(_files(csv))
    tables = files.groupBy("column_names").agg(F.min("file_id").alias("table_id"))
    return _typed(csv, files.join(tables, "column_names"))
