"""Read a folder of uploaded files into the upload tables.

Real uploads are files: CSV text in some encoding and .xlsx workbooks. This
module turns a folder (or glob) of them into the three tables the upload
jobs read, so the same verdict, parsing and profiling code serves both:

* ``uploads`` - one row per file: ``file_id`` (a 64-bit hash of the path),
  ``file_name``, ``size_bytes``, ``uploaded_at`` (modification time);
* ``csv_lines`` - the raw bytes of every line of every ``.csv`` file, split on
  ``\\n`` with a trailing ``\\r`` removed (bytes are kept as they are, so the
  encoding is still decided per file later);
* ``sheet_cells`` - every non-blank cell of every sheet of every ``.xlsx``
  workbook, decoded on the executors (one workbook per task at a time) with
  ``zipfile`` and ``xml.etree``.

Files over the upload size limit are listed but never read: the binary file
source only loads the content of files that pass the length filter.
"""

from __future__ import annotations

import datetime
import io
import re
import zipfile
from xml.etree import ElementTree

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewash.sources.uploads import MAX_UPLOAD_BYTES, is_csv_name

_NS = {"m": "http://schemas.openxmlformats.org/spreadsheetml/2006/main"}
_REL = "{http://schemas.openxmlformats.org/officeDocument/2006/relationships}id"
# Built-in number formats that display dates (ECMA-376 part 1, 18.8.30).
_DATE_FORMAT_IDS = {14, 15, 16, 17, 18, 19, 20, 21, 22, 45, 46, 47}
_EXCEL_EPOCH = datetime.datetime(1899, 12, 30)

SHEET_CELLS_SCHEMA = (
    "file_id long, sheet_no int, sheet_name string, row_no int, col_no int, kind string, "
    "text_value string, num_value double, bool_value boolean, date_value timestamp_ntz"
)


def _files(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(path)


def read_uploads(spark: SparkSession, path: str) -> DataFrame:
    """The manifest of the files under ``path`` (contents are not read)."""
    files = _files(spark, path).select("path", "length", "modificationTime")
    return files.select(
        F.xxhash64("path").alias("file_id"),
        F.regexp_extract("path", r"([^/]*)$", 1).alias("file_name"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("uploaded_at"),
        F.lit(None).cast("string").alias("uploader"),
    )


def read_csv_lines(spark: SparkSession, path: str) -> DataFrame:
    """``(file_id, line_no, raw)`` for the ``.csv`` files under ``path``."""
    files = _files(spark, path).where(F.col("length") <= F.lit(MAX_UPLOAD_BYTES))
    name = F.regexp_extract("path", r"([^/]*)$", 1)
    files = files.where(is_csv_name(name))
    # ISO-8859-1 maps every byte to one character and back, so splitting the
    # decoded text and encoding each line again gives the original bytes.
    text = F.decode("content", "ISO-8859-1")
    pieces = F.split(text, "\n", -1)
    last = F.element_at(pieces, -1)
    pieces = F.when(F.size(pieces) > 1, F.when(last == "", F.slice(pieces, 1, F.size(pieces) - 1)).otherwise(pieces)).otherwise(pieces)
    lines = files.select(F.xxhash64("path").alias("file_id"), F.posexplode(pieces).alias("pos", "line"))
    lines = lines.where(~((F.col("pos") == 0) & (F.col("line") == "")))
    return lines.select(
        "file_id",
        (F.col("pos") + 1).cast("long").alias("line_no"),
        F.encode(F.regexp_replace("line", "\r$", ""), "ISO-8859-1").alias("raw"),
    )


def _col_index(ref: str) -> int:
    letters = re.match(r"[A-Z]+", ref).group(0)
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n


def _is_date_format(code: str) -> bool:
    cleaned = re.sub(r'"[^"]*"|\[[^\]]*\]|\\.', "", code.lower())
    return any(ch in cleaned for ch in "ymdhs") and "general" not in cleaned


def decode_workbook(file_id: int, content: bytes) -> list[tuple]:
    """Every non-blank cell of every sheet of one .xlsx workbook, as rows of
    the ``sheet_cells`` table. An unreadable workbook gives no rows."""
    try:
        z = zipfile.ZipFile(io.BytesIO(content))
        names = set(z.namelist())
        shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            for si in ElementTree.fromstring(z.read("xl/sharedStrings.xml")).findall("m:si", _NS):
                shared.append("".join(t.text or "" for t in si.iter(f"{{{_NS['m']}}}t")))
        date_styles: set[int] = set()
        if "xl/styles.xml" in names:
            styles = ElementTree.fromstring(z.read("xl/styles.xml"))
            custom = {
                int(f.get("numFmtId")): f.get("formatCode", "")
                for f in styles.findall("m:numFmts/m:numFmt", _NS)
            }
            for i, xf in enumerate(styles.findall("m:cellXfs/m:xf", _NS)):
                fid = int(xf.get("numFmtId", "0"))
                if fid in _DATE_FORMAT_IDS or (fid in custom and _is_date_format(custom[fid])):
                    date_styles.add(i)
        book = ElementTree.fromstring(z.read("xl/workbook.xml"))
        targets = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ElementTree.fromstring(z.read("xl/_rels/workbook.xml.rels")):
                targets[rel.get("Id")] = rel.get("Target", "").lstrip("/").removeprefix("xl/")
        rows_out = []
        for sheet_no, sheet in enumerate(book.findall("m:sheets/m:sheet", _NS)):
            target = targets.get(sheet.get(_REL), f"worksheets/sheet{sheet_no + 1}.xml")
            root = ElementTree.fromstring(z.read("xl/" + target))
            for r_i, row in enumerate(root.iter(f"{{{_NS['m']}}}row"), start=1):
                row_no = int(row.get("r", r_i))
                col_no = 0
                for c in row.findall("m:c", _NS):
                    ref = c.get("r")
                    col_no = _col_index(ref) if ref else col_no + 1
                    kind = c.get("t", "n")
                    v = c.find("m:v", _NS)
                    text = None if v is None else v.text
                    out = None
                    if kind == "s" and text is not None:
                        out = ("s", shared[int(text)], None, None, None)
                    elif kind == "inlineStr":
                        t = "".join(x.text or "" for x in c.iter(f"{{{_NS['m']}}}t"))
                        out = ("s", t, None, None, None)
                    elif kind == "str" and text is not None:
                        out = ("s", text, None, None, None)
                    elif kind == "b" and text is not None:
                        out = ("b", None, None, text.strip() == "1", None)
                    elif kind == "e" and text is not None:
                        out = ("e", text, None, None, None)
                    elif text is not None:
                        number = float(text)
                        if int(c.get("s", "0")) in date_styles:
                            out = ("d", None, None, None, _EXCEL_EPOCH + datetime.timedelta(days=number))
                        else:
                            out = ("n", None, number, None, None)
                    if out is not None:
                        rows_out.append((file_id, sheet_no, sheet.get("name"), row_no, col_no, *out))
        return rows_out
    except (zipfile.BadZipFile, KeyError, ElementTree.ParseError, ValueError, IndexError):
        return []


def read_sheet_cells(spark: SparkSession, path: str) -> DataFrame:
    """``sheet_cells`` rows for the ``.xlsx`` workbooks under ``path``."""
    files = _files(spark, path).where(F.col("length") <= F.lit(MAX_UPLOAD_BYTES))
    name = F.lower(F.regexp_extract("path", r"([^/]*)$", 1))
    books = files.where(F.endswith(name, F.lit(".xlsx"))).select(
        F.xxhash64("path").alias("file_id"), "content"
    )
    columns = [c.split()[0] for c in SHEET_CELLS_SCHEMA.split(", ")]

    def decode(batches):
        for pdf in batches:
            rows = []
            for fid, content in zip(pdf["file_id"], pdf["content"]):
                rows.extend(decode_workbook(int(fid), bytes(content)))
            yield pd.DataFrame(rows, columns=columns)

    return books.mapInPandas(decode, SHEET_CELLS_SCHEMA)


def read_upload_folder(spark: SparkSession, path: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """``(uploads, csv_lines, sheet_cells)`` for the files under ``path``."""
    return read_uploads(spark, path), read_csv_lines(spark, path), read_sheet_cells(spark, path)
