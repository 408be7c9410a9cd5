"""Exports: CSV text in row order, the overview report, sharded workbooks.

CSV lines are rendered with Spark expressions (pandas' text forms, quoting
only fields that need it) after one range-partitioned sort, so the part files,
concatenated in name order, are the file. Workbooks are built on
the executors, one per shard of at most 1,048,575 data rows (a sheet's row
limit), from groups of known, bounded size.
"""

from __future__ import annotations

import io
import os
import zipfile
from collections.abc import Sequence
from xml.sax.saxutils import escape

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tablewash.core import ROW_ID, checkpoint_dir, col, lookup
from tablewash.functions.ordering import number_rows, split_number
from tablewash.functions.text import python_float_text, timestamp_text
from tablewash.sources.csv_tables import TypedRows

SHEET_ROW_LIMIT = 1_048_575  # data rows that fit one sheet under its header row
ROWS_PER_WORKBOOK = 250_000  # default shard: within the limit, and small enough to spread the work


def quote_field(text: Column) -> Column:
    """A CSV field: quoted, with inner quotes doubled, when it holds a comma,
    a quote, a carriage return or a newline."""
    needs = F.instr(text, ",") + F.instr(text, '"') + F.instr(text, "\r") + F.instr(text, "\n") > 0
    return F.when(needs, F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))).otherwise(text)


def _fraction_columns(df: DataFrame) -> dict[str, bool]:
    ts = [f.name for f in df.schema.fields if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType))]
    if not ts:
        return {}
    row = df.agg(
        *[
            F.max(F.when(F.date_format(col(c), "SSSSSS") != "000000", 1).otherwise(0)).alias(f"f{i}")
            for i, c in enumerate(ts)
        ]
    ).first()
    return {c: bool(row[f"f{i}"]) for i, c in enumerate(ts)}


def field_raw_text(c: Column, dtype: T.DataType, with_fraction: bool = False) -> Column:
    """Text of one value as pandas writes it, before quoting; NULL stays NULL."""
    if isinstance(dtype, T.BooleanType):
        return F.when(c, "True").when(~c, "False")
    if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
        return timestamp_text(c, with_fraction)
    if isinstance(dtype, (T.DoubleType, T.FloatType)):
        return python_float_text(c.cast("double"))
    if isinstance(dtype, T.DateType):
        return F.date_format(c, "yyyy-MM-dd")
    if isinstance(dtype, (T.ArrayType, T.MapType, T.StructType)):
        return F.to_json(c)
    return c.cast("string")


def _header(names: Sequence[str]) -> str:
    return ",".join('"' + name.replace('"', '""') + '"' if set(name) & set(',"\r\n') else name for name in names)


def write_lines(lines: DataFrame, path: str) -> None:
    """Write a short table of ``(line_no, line)`` as text in line order."""
    lines.orderBy("line_no").select("line").write.mode("errorifexists").text(path)


def write_csv(df: DataFrame, path: str, order_col: str = ROW_ID, columns: Sequence[str] | None = None) -> DataFrame:
    """Export ``columns`` (all by default) as UTF-8 CSV with a header, rows in order.

    The files in ``path``, one after the other by name, are the CSV text. Returns its
    lines as ``(line_no, line)``. The rows are sorted once: the sorted text is kept in
    the checkpoint folder, and both the files and the line numbers come from it.
    """
    spark = df.sparkSession
    checkpoint_dir(spark)
    head, body = _csv_lines(df, order_col, columns)
    body = body.checkpoint()
    head.select("line").union(body.select("line")).write.mode("errorifexists").text(path)
    before, total = [], 2
    for part, rows in sorted(map(tuple, body.groupBy("part").count().collect())):
        before.append((part, total))
        total += rows
    offsets = spark.createDataFrame(before, "part long, before long")
    numbered = body.join(F.broadcast(offsets), "part")
    return head.unionByName(numbered.select((F.col("before") + F.col("place")).alias("line_no"), "line"))


def write_csv_text(df: DataFrame, path: str, order_col: str = ROW_ID, columns: Sequence[str] | None = None) -> None:
    """Write the files of :func:`write_csv` alone: without line numbers, no copy of the text is kept."""
    head, body = _csv_lines(df, order_col, columns)
    head.select("line").union(body.select("line")).write.mode("errorifexists").text(path)


def _csv_lines(df: DataFrame, order_col: str, columns: Sequence[str] | None) -> tuple[DataFrame, DataFrame]:
    """The header as ``(line_no, line)``, and the sorted rows as ``(part, place, line)``."""
    names = list(columns) if columns is not None else df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    fractions = _fraction_columns(df.select(*[col(c) for c in names]))
    staged = df.orderBy(col(order_col)).select(*[col(c).alias(f"_v{i}") for i, c in enumerate(names)])
    # Each field's text is its own column first, so quoting refers to it
    # rather than re-evaluating it.
    staged = staged.withColumns({f"_t{i}": field_raw_text(F.col(f"_v{i}"), types[c], fractions.get(c, False)) for i, c in enumerate(names)})
    line = F.concat_ws(",", *[F.coalesce(quote_field(F.col(f"_t{i}")), F.lit("")) for i in range(len(names))])
    place = F.monotonically_increasing_id()  # the part in the high bits, the place in it in the low 33
    body = staged.select(F.shiftright(place, 33).alias("part"), place.bitwiseAND((1 << 33) - 1).alias("place"), line.alias("line"))
    head = df.sparkSession.createDataFrame([(1, _header(names))], "line_no long, line string").coalesce(1)
    return head, body


def write_csv_files(tables: TypedRows, names: DataFrame, path: str) -> DataFrame:
    """Write each table of ``tables`` as a CSV file of its own, named by ``names``
    (``table_id``, ``export_name``): ``path/table_id=.../export_name=.../``. Equal names
    stay apart. Returns ``(table_id, line_no, export_name, line)``.

    A table is one upload here, so its size has a limit. Rows are sorted once, by table
    and line, which is the order that both the files and the numbers need.
    """
    checkpoint_dir(names.sparkSession)
    head = tables.columns.select("table_id", F.lit(-1).cast("long").alias("row_id"), F.col("column_names").alias("fields"))
    rows = head.union(tables.rows.select("table_id", "row_id", "cells")).join(lookup(names), "table_id")
    line = F.array_join(F.transform("fields", lambda f: F.coalesce(quote_field(f), F.lit(""))), ",")
    place = F.row_number().over(Window.partitionBy("table_id", "export_name").orderBy("row_id"))
    lines = rows.select("table_id", place.cast("long").alias("line_no"), "export_name", line.alias("line")).checkpoint()
    ordered = lines.sortWithinPartitions("table_id", "export_name", "line_no")
    ordered.select("table_id", "export_name", "line").write.partitionBy("table_id", "export_name").text(path)
    return lines


def overview_csv_lines(overview: DataFrame) -> DataFrame:
    """The overview report as ``Metric,Value`` CSV lines, rows in report
    order."""
    order = [
        "Rows", "Columns", "Numeric columns", "Non-numeric columns",
        "Missing values", "Duplicate rows", "Size (MB)",
    ]
    rank = F.array_position(F.array(*[F.lit(m) for m in order]), F.col("metric"))
    body = overview.select(
        (rank + 1).cast("long").alias("line_no"),
        F.concat_ws(",", quote_field(F.col("metric")), python_float_text(F.col("value"))).alias("line"),
    )
    head = overview.sparkSession.createDataFrame([(1, "Metric,Value")], "line_no long, line string")
    return head.unionByName(body)


# Workbooks -----------------------------------------------------------------


def _column_letter(i: int) -> str:
    s = ""
    i += 1
    while i:
        i, r = divmod(i - 1, 26)
        s = chr(65 + r) + s
    return s


def _xml_text(v) -> str:
    return escape(str(v))


_XML_INVALID = "[\\x00-\\x08\\x0B\\x0C\\x0E-\\x1F]"  # characters XML 1.0 cannot carry


def cell_xml(c: Column, dtype: T.DataType) -> Column:
    """The ``<c>`` element of one sheet cell as a Spark expression. Numbers
    are stored as numbers, booleans as booleans and everything else as inline
    text. Cells carry no reference: a missing value is an empty ``<c/>``,
    which keeps the next cells in their columns."""
    open_ = F.lit("<c")
    if isinstance(dtype, T.BooleanType):
        xml = F.concat(open_, F.lit(' t="b"><v>'), F.when(c, "1").otherwise("0"), F.lit("</v></c>"))
    elif isinstance(dtype, T.NumericType):
        x = c.cast("double") if isinstance(dtype, (T.FloatType, T.DoubleType)) else c
        text = F.concat(open_, F.lit(' t="inlineStr"><is><t>'), F.when(x > 0, "inf").otherwise("-inf"), F.lit("</t></is></c>"))
        number = F.concat(open_, F.lit("><v>"), x.cast("string"), F.lit("</v></c>"))
        if isinstance(dtype, (T.FloatType, T.DoubleType)):
            xml = F.when(F.abs(x) == F.lit(float("inf")), text).otherwise(number)
        else:
            xml = number
    else:
        if isinstance(dtype, (T.TimestampType, T.TimestampNTZType)):
            raw = timestamp_text(c)
        else:
            raw = c.cast("string")
        safe = F.regexp_replace(raw, _XML_INVALID, "")
        safe = F.replace(F.replace(F.replace(safe, F.lit("&"), F.lit("&amp;")), F.lit("<"), F.lit("&lt;")), F.lit(">"), F.lit("&gt;"))
        xml = F.concat(open_, F.lit(' t="inlineStr"><is><t xml:space="preserve">'), safe, F.lit("</t></is></c>"))
    return F.coalesce(F.when(c.isNotNull(), xml), F.lit("<c/>"))


def sheet_bytes(row_xml: list[str], columns: list[str], sheet_name: str = "Sheet1") -> bytes:
    """A one-sheet .xlsx workbook from ready ``<row>`` elements (data rows
    numbered from 2) and the header names."""
    header = "".join(
        f'<c t="inlineStr"><is><t xml:space="preserve">{_xml_text(c)}</t></is></c>' for c in columns
    )
    sheet = (
        '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
        '<worksheet xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"><sheetData>'
        + f"<row>{header}</row>"
        + "".join(row_xml)
        + "</sheetData></worksheet>"
    )
    return _package(sheet, sheet_name)


def _package(sheet: str, sheet_name: str) -> bytes:
    """Zip one worksheet into a workbook."""
    name = (sheet_name or "Sheet1")[:31]
    parts = {
        "[Content_Types].xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Types xmlns="http://schemas.openxmlformats.org/package/2006/content-types">'
            '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
            '<Default Extension="xml" ContentType="application/xml"/>'
            '<Override PartName="/xl/workbook.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.sheet.main+xml"/>'
            '<Override PartName="/xl/worksheets/sheet1.xml" ContentType="application/vnd.openxmlformats-officedocument.spreadsheetml.worksheet+xml"/>'
            "</Types>"
        ),
        "_rels/.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/officeDocument" Target="xl/workbook.xml"/>'
            "</Relationships>"
        ),
        "xl/workbook.xml": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<workbook xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main" '
            'xmlns:r="http://schemas.openxmlformats.org/officeDocument/2006/relationships">'
            f'<sheets><sheet name="{escape(name)}" sheetId="1" r:id="rId1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": (
            '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
            '<Relationships xmlns="http://schemas.openxmlformats.org/package/2006/relationships">'
            '<Relationship Id="rId1" Type="http://schemas.openxmlformats.org/officeDocument/2006/relationships/worksheet" Target="worksheets/sheet1.xml"/>'
            "</Relationships>"
        ),
        "xl/worksheets/sheet1.xml": sheet,
    }
    buf = io.BytesIO()
    with zipfile.ZipFile(buf, "w", zipfile.ZIP_DEFLATED) as z:
        for part, text in parts.items():
            z.writestr(part, text)
    return buf.getvalue()


def export_workbooks(
    df: DataFrame,
    out_dir: str,
    order_col: str = ROW_ID,
    rows_per_sheet: int = ROWS_PER_WORKBOOK,
    sheet_name: str = "Sheet1",
) -> DataFrame:
    """Write ``df`` as workbooks of at most ``rows_per_sheet`` data rows each,
    in order, and return the manifest ``(shard, file_name, rows, first_id,
    last_id, path)``.

    The order column alone decides where shards begin. The rows are then dealt to
    their shards (groups of bounded size) once, as they are; a shard's sheet XML,
    many times their size, is rendered and zipped in the task that holds it. Workbook bytes are kept in a Parquet table under
    ``out_dir/content`` so the export works on any file system; on a local or
    mounted file system the ``.xlsx`` files are written next to it.
    """
    if rows_per_sheet > SHEET_ROW_LIMIT:
        raise ValueError(f"a sheet holds at most {SHEET_ROW_LIMIT} data rows")
    columns = df.columns
    types = {f.name: f.dataType for f in df.schema.fields}
    cells = [cell_xml(col(c), types[c]) for c in columns]
    numbered = number_rows(df.select(col(order_col).alias("_id")), [F.col("_id")], "_pos")
    starts = numbered.where((F.col("_pos") > 1) & ((F.col("_pos") - 1) % rows_per_sheet == 0)).select("_id")
    dealt = df.withColumn("_shard", split_number(df, [col(order_col)], starts).cast("long")).repartition("_shard")
    rows = dealt.sortWithinPartitions("_shard", col(order_col)).select(
        "_shard", col(order_col).alias("_id"), F.concat(F.lit("<row>"), *cells, F.lit("</row>")).alias("_xml")
    )

    def build(pdf: pd.DataFrame) -> pd.DataFrame:
        shard_no = int(pdf["_shard"].iloc[0])
        content = sheet_bytes(pdf["_xml"].tolist(), columns, sheet_name)
        return pd.DataFrame(
            {
                "shard": [shard_no],
                "file_name": [f"part-{shard_no:05d}.xlsx"],
                "rows": [len(pdf)],
                "first_id": [int(pdf["_id"].iloc[0])],
                "last_id": [int(pdf["_id"].iloc[-1])],
                "content": [content],
            }
        )

    schema = "shard long, file_name string, rows long, first_id long, last_id long, content binary"
    books = rows.groupBy("_shard").applyInPandas(build, schema)
    content_path = os.path.join(out_dir, "content")
    books.write.mode("errorifexists").parquet(content_path)
    stored = df.sparkSession.read.parquet(content_path)
    local = out_dir.startswith("file:") or "://" not in out_dir
    if local:
        target = out_dir[len("file:"):] if out_dir.startswith("file:") else out_dir

        def save(part) -> None:
            os.makedirs(target, exist_ok=True)
            for r in part:
                with open(os.path.join(target, r["file_name"]), "wb") as fh:
                    fh.write(r["content"])

        stored.select("file_name", "content").foreachPartition(save)
    return stored.select(
        "shard", "file_name", "rows", "first_id", "last_id",
        F.concat(F.lit(out_dir.rstrip("/") + "/"), F.col("file_name")).alias("path"),
    )
