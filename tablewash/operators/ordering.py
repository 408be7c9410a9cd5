"""Order-based views: row numbers and the numbered preview."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tablewash.core import ROW_ID, col
from tablewash.functions.ordering import number_rows


def with_row_number(df: DataFrame, order_col: str = ROW_ID, out: str = "row_number") -> DataFrame:
    """Add the 1-based, gap-free position of each row in order-column order."""
    return number_rows(df, [col(order_col)], out)


def preview(df: DataFrame, n: int = 25, order_col: str = ROW_ID) -> DataFrame:
    """The first ``n`` rows in order, every column, plus ``row_number`` 1..n.
    A bounded top-n; only those rows are numbered."""
    head = df.orderBy(col(order_col).asc()).limit(n)
    w = Window.orderBy(col(order_col).asc())
    return head.withColumn("row_number", F.row_number().over(w).cast("long"))
