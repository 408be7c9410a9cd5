"""Reading real files: CSV bytes in two encodings, and workbooks written by
the export read back cell by cell."""

import os
import tempfile

import pandas as pd
from pyspark.sql import functions as F

from tablewash.core import read_table
from tablewash.sources import exports, files, uploads


def test_csv_folder_to_cells(spark):
    folder = tempfile.mkdtemp(prefix="uploads-")
    # Made-up uploads for the test: a UTF-8 file, a Latin-1 file, a file with a
    # blank header name, one with row labels, one with a too-wide row and an unsupported suffix.
    blobs = {
        "orders.csv": 'id,city,note\n1,Rīga,"a, b"\n2,NA,"say ""hi"""\r\n',
        "latin.CSV": None,
        "blank.csv": "a,,b\n1,2,3\n",
        "labelled.csv": "a,b\nx,2,3\ny,4\n",
        "wide.csv": "a,b\n1,2\n1,2,3\n",
        "notes.txt": "x\n",
    }
    for name, text in blobs.items():
        with open(os.path.join(folder, name), "wb") as fh:
            fh.write(text.encode("utf-8") if text is not None else b"c\ncaf\xe9\n")
    manifest, lines, cells = files.read_upload_folder(spark, folder)
    verdicts = {
        r.file_name: r.message
        for r in uploads.validate_uploads(manifest, lines, cells).join(manifest, "file_id").collect()
    }
    assert verdicts == {
        "orders.csv": "OK",
        "latin.CSV": "OK",
        "blank.csv": "Found 1 unnamed columns",
        "labelled.csv": "OK",
        "wide.csv": "Couldn't read CSV file. Try saving as UTF-8.",
        "notes.txt": "Unsupported format. Allowed: csv, xlsx, xls",
    }
    got = uploads.CsvUploads(manifest, lines, cells).cells().join(manifest.select("file_id", "file_name"), "file_id")
    rows = sorted((r.file_name, r.row_no, r.column_name, r.value) for r in got.collect())
    assert rows == [
        ("labelled.csv", 1, "a", "2"),
        ("labelled.csv", 1, "b", "3"),
        ("labelled.csv", 2, "a", "4"),
        ("latin.CSV", 1, "c", "café"),
        ("orders.csv", 1, "city", "Rīga"),
        ("orders.csv", 1, "id", "1"),
        ("orders.csv", 1, "note", "a, b"),
        ("orders.csv", 2, "id", "2"),
        ("orders.csv", 2, "note", 'say "hi"'),
    ]


def test_workbook_export_reads_back(spark, sf0001):
    df = read_table(spark, os.path.join(sf0001, "shipments.parquet"))
    out = tempfile.mkdtemp(prefix="books-")
    manifest = exports.export_workbooks(df, out, "row_id", rows_per_sheet=1000).orderBy("shard").collect()
    total = df.count()
    assert sum(m.rows for m in manifest) == total and all(m.rows <= 1000 for m in manifest)
    cells = files.read_sheet_cells(spark, os.path.join(out, "*.xlsx")).toPandas()
    assert set(cells.sheet_name) == {"Sheet1"}
    src = df.orderBy("row_id").toPandas()
    columns = list(src.columns)
    by_name = {os.path.basename(m.path): m for m in manifest}
    names = files.read_uploads(spark, os.path.join(out, "*.xlsx")).toPandas().set_index("file_id")["file_name"]
    seen = 0
    for fid, part in cells.groupby("file_id"):
        m = by_name[names[fid]]
        header = part[part.row_no == 1].sort_values("col_no").text_value.tolist()
        assert header == columns
        body = part[part.row_no > 1]
        rows = src.iloc[m.shard * 1000 : m.shard * 1000 + m.rows].reset_index(drop=True)
        for r in body.itertuples():
            want = rows.iloc[r.row_no - 2][columns[r.col_no - 1]]
            if r.kind == "n":
                assert float(want) == r.num_value
            elif r.kind == "b":
                assert bool(want) == r.bool_value
            else:
                assert str(want) == r.text_value or pd.Timestamp(want).strftime("%Y-%m-%d %H:%M:%S") in r.text_value
        present = src.iloc[m.shard * 1000 : m.shard * 1000 + m.rows][columns].notna().sum().sum()
        assert len(body) == present
        seen += m.rows
    assert seen == total
