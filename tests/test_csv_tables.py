"""Typed tables of uploaded CSV files against a plain reader of one file at a time."""

import csv
import glob
import os
import re
from collections import defaultdict
from statistics import median

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tablewash.jobs import uploads as jobs
from tablewash.sources import csv_tables, exports, uploads

TOKENS = set(uploads.MISSING_TOKENS)


def plain_files(lines):
    """Header and data rows (None: missing) of each file, without row labels."""
    found = {}
    for file_id, part in lines.sort_values("line_no").groupby("file_id"):
        raw = [bytes(r) for r in part["raw"]]
        try:
            text = [r.decode("utf-8") for r in raw]
        except UnicodeDecodeError:
            text = [r.decode("iso-8859-1") for r in raw]
        head, *body = [next(csv.reader([t]), [""]) for t in text]
        labels = max(0, len(body[0]) - len(head)) if body else 0
        names, seen = [], defaultdict(int)
        for i, name in enumerate(head):
            name = name or f"Unnamed: {i}"
            names.append(f"{name}.{seen[name]}" if seen[name] else name)
            seen[name] += 1
        rows = [[None if v in TOKENS else v for v in row[labels:]] for row in body]
        found[file_id] = tuple(names), [row + [None] * (len(names) - len(row)) for row in rows]
    return found


def plain_kind(values):
    present = [v for v in values if v is not None]
    if present and all(v in uploads.TRUTH_WORDS for v in present):
        return "boolean"
    if present and len(present) == len(values) and all(re.fullmatch(r"[+-]?\d+", v.strip(" ")) for v in present):
        return "long"
    number = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?|-?inf"
    return "double" if all(re.fullmatch(number, v.strip(" ")) for v in present) else "string"


def typed(rows):
    kinds = [plain_kind(column) for column in zip(*rows)]
    read = {"boolean": lambda v: v.lower() == "true", "long": int, "double": float, "string": str}
    return kinds, [tuple(None if v is None else read[k](v) for v, k in zip(row, kinds)) for row in rows]


def plain_score(kinds, rows):
    gaps = sum(v is None for row in rows for v in row)
    repeats = len(rows) - len(set(rows))
    shares = []
    for kind, column in zip(kinds, zip(*rows)):
        values = np.array([v for v in column if v is not None], dtype=float) if kind in ("long", "double") else []
        if len(values) >= 4:
            low, high = np.quantile(values, [0.25, 0.75])
            if high != low:
                width = 1.5 * (high - low)
                shares.append(np.mean((values < low - width) | (values > high + width)))
    score = 100 - 40 * gaps / (len(rows) * len(kinds)) - 30 * repeats / len(rows) - 30 * (np.mean(shares) if shares else 0)
    return gaps, repeats, score


@pytest.fixture(scope="module")
def accepted(spark, sf001):
    verdicts = jobs.upload_verdicts(spark, sf001)
    ok = {r.file_id for r in verdicts.where("ok").collect()}
    files = plain_files(pd.read_parquet(os.path.join(sf001, "csv_lines.parquet")))
    return {file_id: file for file_id, file in files.items() if file_id in ok}


def test_tables_of_all_headers(spark, sf001, accepted):
    groups = defaultdict(list)
    for file_id, (names, rows) in sorted(accepted.items()):
        groups[names].append((file_id, rows))
    found = {tuple(r.column_names): r for r in jobs.load_csv_tables(spark, sf001).collect()}
    assert found.keys() == groups.keys()
    for names, files in groups.items():
        kinds, rows = typed([row for _, file in files for row in file])
        gaps, repeats, score = plain_score(kinds, rows)
        r = found[names]
        numeric = sum(kind in ("long", "double") for kind in kinds)
        assert (r.first_file_id, r.files, r.n_rows, r.numeric_columns, r.missing, r.duplicates) == (files[0][0], len(files), len(rows), numeric, gaps, repeats)
        assert abs(r.quality_score - score) <= 0.05 + 1e-9


def plain_text(value):
    text = "" if value is None else repr(value) if isinstance(value, float) else str(value)
    return '"' + text.replace('"', '""') + '"' if set(text) & set(',"\r\n') else text


def test_cleaned_and_exported_files(spark, sf001, accepted):
    result = jobs.clean_csv_uploads(spark, sf001)
    found = defaultdict(list)
    for r in result.orderBy("file_id", "line_no").collect():
        found[r.file_id].append(r.line)
        assert r.line_no == len(found[r.file_id])
    assert found.keys() == accepted.keys()
    for file_id, (names, rows) in accepted.items():
        kinds, rows = typed(rows)
        rows = list(dict.fromkeys(rows))
        fills = [None] * len(kinds)
        for i, kind in enumerate(kinds):
            values = [row[i] for row in rows if row[i] is not None]
            if kind == "double" and values:
                fills[i] = float(median(values))
        expected = [names] + [[fill if v is None else v for v, fill in zip(row, fills)] for row in rows]
        assert found[file_id] == [",".join(map(plain_text, row)) for row in expected]


def made_up(spark, files):
    """Upload tables of made-up files: ``{file_id: (name, text)}``."""
    manifest = [(i, name, len(text)) for i, (name, text) in files.items()]
    lines = [(i, n, bytearray(line.encode())) for i, (_, text) in files.items() for n, line in enumerate(text.splitlines(), 1)]
    cells = "file_id long, sheet_no int, sheet_name string, row_no int, col_no int, kind string, text_value string, num_value double, bool_value boolean, date_value timestamp_ntz"
    return (
        spark.createDataFrame(manifest, "file_id long, file_name string, size_bytes long"),
        spark.createDataFrame(lines, "file_id long, line_no long, raw binary").repartition(3),
        spark.createDataFrame([], cells),
    )


def test_files_with_equal_names_stay_apart(spark, tmp_path):
    text = "a,b\n" + "".join(f"{i},é{i}\n" for i in range(2_000))
    manifest, lines, cells = made_up(spark, {1: (" my file.v2.CSV", text), 2: (" my file.v2.CSV", "a\n1\n"), 3: (".csv", "a\n\n")})
    names = manifest.select(F.col("file_id").alias("table_id"), uploads.export_name(F.col("file_name")).alias("export_name"))
    assert [r.export_name for r in names.orderBy("table_id").collect()] == ["my_file.v2_export.csv"] * 2 + ["dataset_export.csv"]
    tables = csv_tables.by_file(uploads.CsvUploads(manifest, lines, cells))
    exports.write_csv_files(tables, names, str(tmp_path / "out"))
    for file_id, name, expected in ((1, "my_file.v2_export.csv", text), (2, "my_file.v2_export.csv", "a\n1\n"), (3, "dataset_export.csv", "a\n\n")):
        (part,) = glob.glob(f"{tmp_path}/out/table_id={file_id}/export_name={name}/part-*")
        assert open(part, encoding="utf-8").read() == expected
