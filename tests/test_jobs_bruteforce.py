"""Jobs without fixed SQL, checked against brute-force versions in pandas
and NumPy on the smallest tables."""

import csv
import io
import math
import os

import numpy as np
import pandas as pd
import pytest

from tablewash.jobs import shipments as ship
from tablewash.jobs import uploads as upload_jobs


@pytest.fixture(scope="module")
def shipments_pdf(sf0001):
    df = pd.read_parquet(os.path.join(sf0001, "shipments.parquet"))
    for c in ("weight_kg", "distance_km", "cost"):
        df[c] = df[c].astype(float)
    return df.sort_values("row_id").reset_index(drop=True)


def _q(a, p):
    return float(np.quantile(np.asarray(a, dtype=float), p))


def test_iterative_removal(spark, sf0001, shipments_pdf):
    cur = shipments_pdf
    rounds = 0
    while True:
        rounds += 1
        vals = cur["cost"].dropna()
        if vals.empty:
            break
        q1, q3 = _q(vals, 0.25), _q(vals, 0.75)
        if q3 == q1:
            break
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        nxt = cur[(cur["cost"] >= lo) & (cur["cost"] <= hi)]
        done = len(nxt) == len(cur)
        cur = nxt
        if done:
            break
    got = ship.cost_outliers_removed_until_stable(spark, sf0001).select("row_id", "rounds").collect()
    assert sorted(r.row_id for r in got) == sorted(cur["row_id"].tolist())
    assert {r.rounds for r in got} == {rounds}


def test_iterative_capping(spark, sf0001, shipments_pdf):
    w = shipments_pdf["weight_kg"].copy()
    rounds = 0
    while rounds < 50:
        rounds += 1
        vals = w.dropna()
        q1, q3 = _q(vals, 0.25), _q(vals, 0.75)
        if q3 == q1:
            break
        lo, hi = q1 - 1.5 * (q3 - q1), q3 + 1.5 * (q3 - q1)
        if not ((vals < lo) | (vals > hi)).any():
            break
        w = w.clip(lower=lo, upper=hi)
    got = {r.row_id: (r.weight_kg, r.rounds) for r in ship.weight_capped_until_stable(spark, sf0001).collect()}
    for rid, want in zip(shipments_pdf["row_id"], w):
        value, r = got[rid]
        assert r == rounds
        assert (value is None and pd.isna(want)) or math.isclose(value, want, rel_tol=1e-12)


def test_approx_summaries_within_bounds(spark, sf0001, shipments_pdf):
    numeric = ["file_id", "weight_kg", "distance_km", "cost", "items", "pallets", "delivery_days"]
    rows = {r.column: r for r in ship.shipments_approx_summary(spark, sf0001).collect()}
    for c in numeric:
        vals = np.sort(shipments_pdf[c].dropna().astype(float).to_numpy())
        n = len(vals)
        for p, got in ((0.25, rows[c].p25), (0.5, rows[c].median), (0.75, rows[c].p75)):
            exact_rank = p * (n - 1) + 1
            ranks = np.nonzero(np.isclose(vals, got, rtol=0, atol=5e-4))[0] + 1
            assert len(ranks) and np.min(np.abs(ranks - exact_rank)) <= 0.01 * n + 1
    distinct = {r.column: r for r in ship.shipments_distinct_estimates(spark, sf0001).collect()}
    for c in shipments_pdf.columns:
        exact = shipments_pdf[c].dropna().nunique()
        got = distinct[c].distinct_approx
        assert got == exact if exact <= 100 else abs(got - exact) <= 0.05 * exact


def _text(lines):
    raw = [bytes(r) for r in lines]
    try:
        return "\n".join(b.decode("utf-8") for b in raw)
    except UnicodeDecodeError:
        return "\n".join(b.decode("iso-8859-1") for b in raw)


def _pandas_file(lines):
    return pd.read_csv(io.StringIO(_text(lines)), dtype=str, skip_blank_lines=False)


def test_csv_cells_match_pandas(spark, sf0001):
    lines = pd.read_parquet(os.path.join(sf0001, "csv_lines.parquet")).sort_values(["file_id", "line_no"])
    cells = upload_jobs.load_csv_uploads(spark, sf0001).toPandas()
    verdicts = {r.file_id: r for r in upload_jobs.upload_verdicts(spark, sf0001).collect()}
    for fid, part in lines.groupby("file_id"):
        if not verdicts[fid].ok:
            continue
        frame = _pandas_file(part["raw"])
        want = set()
        for j, name in enumerate(frame.columns, start=1):
            for i, v in enumerate(frame[name], start=1):
                if not pd.isna(v):
                    want.add((i, j, name, v))
        mine = cells[cells.file_id == fid]
        got = set(zip(mine.row_no, mine.col_no, mine.column_name, mine.value))
        assert got == want, fid


def test_csv_verdicts_match_pandas(spark, sf0001):
    lines = pd.read_parquet(os.path.join(sf0001, "csv_lines.parquet")).sort_values(["file_id", "line_no"])
    uploads = pd.read_parquet(os.path.join(sf0001, "uploads.parquet")).set_index("file_id")
    verdicts = {r.file_id: r.message for r in upload_jobs.upload_verdicts(spark, sf0001).collect()}
    for fid, part in lines.groupby("file_id"):
        if uploads.loc[fid, "size_bytes"] > 200 * 1024 * 1024:
            continue
        widths = [len(row) for row in csv.reader(io.StringIO(_text(part["raw"])))]
        if max(widths[2:], default=0) > max(widths[:2]):
            # Fields beyond the header are row labels if the first data line has them.
            assert verdicts[fid] == "Couldn't read CSV file. Try saving as UTF-8."
            continue
        try:
            frame = _pandas_file(part["raw"])
        except pd.errors.ParserError:
            assert verdicts[fid] == "Couldn't read CSV file. Try saving as UTF-8."
            continue
        unnamed = [c for c in frame.columns if str(c).startswith("Unnamed")]
        lowered = [str(c).lower() for c in frame.columns]
        if len(frame) == 0:
            want = "Dataset is empty"
        elif unnamed:
            want = f"Found {len(unnamed)} unnamed columns"
        elif len(set(lowered)) < len(lowered):
            want = "Duplicate column names detected"
        else:
            want = "OK"
        assert verdicts[fid] == want, fid


def test_encodings(spark, sf0001):
    lines = pd.read_parquet(os.path.join(sf0001, "csv_lines.parquet"))
    got = {r.file_id: (r.encoding, r.lines, r.bad_lines) for r in upload_jobs.csv_encodings(spark, sf0001).collect()}
    for fid, part in lines.groupby("file_id"):
        bad = 0
        for raw in part["raw"]:
            try:
                bytes(raw).decode("utf-8")
            except UnicodeDecodeError:
                bad += 1
        if fid in got:
            assert got[fid] == ("utf-8" if bad == 0 else "iso-8859-1", len(part), bad)


def test_made_up_latin1_file_and_unnamed_header(spark):
    # Made-up upload rows for the test: one Latin-1 CSV, one with a blank header name.
    from tablewash.sources import uploads as up

    manifest = spark.createDataFrame(
        [(1, "a.csv", 10), (2, "b.CSV", 10), (3, "c.txt", 10), (4, None, 10), (5, "d.xlsx", 300 * 1024 * 1024)],
        "file_id long, file_name string, size_bytes long",
    )
    lines = spark.createDataFrame(
        [(1, 1, bytearray(b"c")), (1, 2, bytearray(b"caf\xe9")), (2, 1, bytearray(b"a,,b")), (2, 2, bytearray(b"1,2,3"))],
        "file_id long, line_no long, raw binary",
    )
    cells = spark.createDataFrame([], "file_id long, sheet_no int, sheet_name string, row_no int, col_no int, kind string, text_value string, num_value double, bool_value boolean, date_value timestamp_ntz")
    verdicts = {r.file_id: r.message for r in up.validate_uploads(manifest, lines, cells).collect()}
    assert verdicts == {
        1: "OK",
        2: "Found 1 unnamed columns",
        3: "Unsupported format. Allowed: csv, xlsx, xls",
        4: "No file provided.",
        5: "File too large (300.00 MB). Max: 200 MB",
    }
    got = [tuple(r) for r in up.CsvUploads(manifest, lines, cells).cells().collect()]
    assert got == [(1, 1, 1, "c", "café")]
