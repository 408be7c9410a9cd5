"""Uploaded files: verdicts, encodings, CSV parsing and workbook cells.

Uploads arrive as three tables: a manifest (one row per file), the raw lines
of CSV files, and the decoded non-blank cells of workbooks. Every decision a
single-file loader makes is re-expressed per file with grouped aggregates:

* **Encoding** - a file is UTF-8 only if *every* line is valid UTF-8; one bad
  line sends the whole file to ISO-8859-1 (which accepts every byte).
* **Parsing** - a line is split on commas outside double quotes; a quoted
  field loses its quotes and ``""`` becomes ``"``. The 19 usual missing-value
  tokens are missing and short rows are padded with missing cells. If the first
  data line has n fields more than the header, the first n fields of every data
  line are row labels, not cells. A data line that is wider still makes the file
  unreadable.
* **Header** - line 1 (or workbook row 1) names the columns; a blank name is
  ``Unnamed: i`` (0-based position) and a repeated name gets ``.1``, ``.2``.

Results are long tables of cells ``(file_id, row_no, col_no, column_name,
value)`` so files of any width and any size share one table. Per-file tables
(encodings, verdicts) are written once and joined back by broadcast when their
number of rows allows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewash.core import lookup, written
from tablewash.functions.text import python_float_text

MAX_UPLOAD_BYTES = 200 * 1024 * 1024  # uploads above 200 MB are refused
ALLOWED_SUFFIXES = (".csv", ".xlsx", ".xls")
WORKBOOK_SUFFIXES = (".xlsx", ".xls")

# Text read as a missing value in CSV fields (the usual pandas defaults).
MISSING_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND",
    "1.#QNAN", "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# Text that makes a column boolean, whole or decimal.
TRUTH_WORDS = ("True", "False", "true", "false", "TRUE", "FALSE")
WHOLE_NUMBER = r"^[+-]?[0-9]+$"
NUMBER = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?$"

# Verdict messages, as a loader reports them.
MSG_NO_FILE = "No file provided."
MSG_UNSUPPORTED = "Unsupported format. Allowed: csv, xlsx, xls"
MSG_BAD_CSV = "Couldn't read CSV file. Try saving as UTF-8."
MSG_BAD_WORKBOOK = "Couldn't read Excel file"
MSG_EMPTY = "Dataset is empty"
MSG_DUPLICATE_NAMES = "Duplicate column names detected"
MSG_OK = "OK"

# A comma and the field after it; only a quote right after the comma opens a quoted field.
_FIELD = r',("(?:[^"]++|"")*+"|[^,]*+)'


def is_csv_name(name: Column) -> Column:
    return F.endswith(F.lower(name), F.lit(".csv"))


def is_workbook_name(name: Column) -> Column:
    low = F.lower(name)
    return F.endswith(low, F.lit(".xlsx")) | F.endswith(low, F.lit(".xls"))


def export_name(name: Column) -> Column:
    """Name of the CSV file that an upload is exported as."""
    stem = F.regexp_replace(F.regexp_replace(name, r"\.[^.]*$", ""), r"^\s+|\s+$", "")
    return F.concat(F.when(stem == "", "dataset").otherwise(F.replace(stem, F.lit(" "), F.lit("_"))), F.lit("_export.csv"))


def size_text(size_bytes: Column) -> Column:
    """Size in MB with 2 decimals, rounded half to even on the exact value,
    computed in integers: ``size * 100 / 2**20``."""
    scaled = size_bytes * 100
    q = F.floor(scaled / F.lit(1048576)).cast("long")
    r = scaled - q * 1048576
    up = (F.lit(2) * r > F.lit(1048576)) | ((F.lit(2) * r == F.lit(1048576)) & (q % 2 == 1))
    q = q + F.when(up, 1).otherwise(0)
    return F.format_string("%d.%02d", (q / 100).cast("long"), q % 100)


# Encodings and parsing -----------------------------------------------------


def file_encodings(lines: DataFrame) -> DataFrame:
    """``(file_id, encoding, lines, bad_lines)``: ``utf-8`` when every line is
    valid UTF-8, else ``iso-8859-1``."""
    per_file = lines.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count_if(~F.is_valid_utf8("raw")).alias("bad_lines"),
    )
    return per_file.select(
        "file_id",
        F.when(F.col("bad_lines") == 0, F.lit("utf-8")).otherwise(F.lit("iso-8859-1")).alias("encoding"),
        "lines",
        "bad_lines",
    )


def split_fields(text: Column) -> Column:
    """Fields of one CSV line, unquoted."""
    raw = F.regexp_extract_all(F.concat(F.lit(","), text), F.lit(_FIELD), F.lit(1))
    return F.transform(
        raw,
        lambda f: F.when(
            F.startswith(f, F.lit('"')) & F.endswith(f, F.lit('"')) & (F.length(f) >= 2),
            F.regexp_replace(f.substr(F.lit(2), F.length(f) - 2), '""', '"'),
        ).otherwise(f),
    )


def is_missing_token(value: Column) -> Column:
    return value.isin(list(MISSING_TOKENS))


def row_labels(lines: DataFrame) -> DataFrame:
    """``(file_id, labels)`` for files whose first data line has ``labels`` fields more than the header."""
    width = F.size(split_fields(F.decode("raw", "ISO-8859-1")))  # commas and quotes are the same in both encodings
    first = lines.where(F.col("line_no") <= 2).select("file_id", "line_no", width.alias("width"))
    extra = F.max(F.when(F.col("line_no") == 2, F.col("width"))) - F.max(F.when(F.col("line_no") == 1, F.col("width")))
    return first.groupBy("file_id").agg(extra.alias("labels")).where("labels > 0")


def parsed_lines(lines: DataFrame, encodings: DataFrame) -> DataFrame:
    """``(file_id, line_no, fields)``: each line decoded with its file's
    encoding and split into unquoted fields, without row labels."""
    per_file = encodings.select("file_id", "encoding").join(row_labels(lines), "file_id", "left")
    joined = lines.join(lookup(per_file), "file_id")
    text = F.when(F.col("encoding") == "utf-8", F.decode("raw", "UTF-8")).otherwise(
        F.decode("raw", "ISO-8859-1")
    )
    split = joined.select("file_id", "line_no", "labels", split_fields(text).alias("fields"))
    cells = F.slice("fields", F.col("labels") + 1, F.greatest(F.size("fields") - F.col("labels"), F.lit(0)))
    labelled = F.col("labels").isNotNull() & (F.col("line_no") > 1)
    return split.select("file_id", "line_no", F.when(labelled, cells).otherwise(F.col("fields")).alias("fields"))


def mangle_names(names: DataFrame, keys: list[str]) -> DataFrame:
    """Blank names become ``Unnamed: i``; a repeated name gets ``.1``, ``.2``
    in column order. ``names`` has ``keys`` + ``col_no`` + ``name``."""
    named = names.withColumn(
        "name",
        F.when(
            F.col("name").isNull() | (F.col("name") == ""),
            F.concat(F.lit("Unnamed: "), (F.col("col_no") - 1).cast("string")),
        ).otherwise(F.col("name")),
    )
    w = Window.partitionBy(*keys, "name").orderBy("col_no")
    seen = F.row_number().over(w) - 1
    return named.select(
        *keys,
        "col_no",
        F.when(seen == 0, F.col("name"))
        .otherwise(F.concat(F.col("name"), F.lit("."), seen.cast("string")))
        .alias("column_name"),
    )


def csv_headers(parsed: DataFrame) -> DataFrame:
    """``(file_id, col_no, column_name)`` from line 1 of each file."""
    head = parsed.where(F.col("line_no") == 1).select(
        "file_id", F.posexplode("fields").alias("pos", "name")
    )
    return mangle_names(head.select("file_id", (F.col("pos") + 1).cast("int").alias("col_no"), "name"), ["file_id"])


def csv_shapes(parsed: DataFrame) -> DataFrame:
    """Per file: ``n_lines``, ``n_columns`` (header fields), ``n_rows`` (data
    lines) and ``max_fields`` of the data lines."""
    n = F.size("fields")
    return parsed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.max(F.when(F.col("line_no") == 1, n)).alias("n_columns"),
        F.count_if(F.col("line_no") > 1).alias("n_rows"),
        F.max(F.when(F.col("line_no") > 1, n)).alias("max_fields"),
    )


def header_checks(headers: DataFrame) -> DataFrame:
    """Per file: ``unnamed`` names and whether two names are equal ignoring
    case (``dup_names``)."""
    return headers.groupBy("file_id").agg(
        F.count_if(F.startswith(F.col("column_name"), F.lit("Unnamed"))).alias("unnamed"),
        (F.count(F.lit(1)) > F.count_distinct(F.lower("column_name"))).alias("dup_names"),
    )


# Types -----------------------------------------------------------------------


def value_facts(value: Column) -> list[Column]:
    """Aggregates over a column's cells that decide its type: how many are missing,
    and how many read as whole numbers, as numbers and as true/false words."""
    text = F.trim(value)  # spaces around a number are ignored, around a true/false word they are not
    return [
        F.count(value).alias("present"),
        F.count_if(value.isNull()).alias("missing"),
        F.count_if(text.rlike(WHOLE_NUMBER)).alias("longs"),
        F.count_if(text.rlike(NUMBER) | text.isin("inf", "-inf")).alias("doubles"),
        F.count_if(value.isin(*TRUTH_WORDS)).alias("bools"),
        F.count(text.try_cast("bigint")).alias("fitting"),
    ]


def inferred_type() -> Column:
    """``long``, ``double``, ``boolean`` or ``string``, from :func:`value_facts`. Only
    a column without gaps can be ``long`` or ``boolean``; an empty one is ``double``."""
    every, full = F.col("present"), F.col("missing") == 0
    return (
        F.when(every == 0, "double")
        .when((F.col("longs") == every) & full, "long")
        .when(F.col("doubles") == every, "double")
        .when((F.col("bools") == every) & full, "boolean")
        .otherwise("string")
    )


# Workbooks -----------------------------------------------------------------


def cell_text(kind: Column) -> Column:
    """Text of a workbook cell value, by kind."""
    return (
        F.when(kind.isin("s", "e"), F.col("text_value"))
        .when(kind == "n", python_float_text(F.col("num_value")))
        .when(kind == "b", F.when(F.col("bool_value"), F.lit("true")).when(~F.col("bool_value"), F.lit("false")))
        .when(kind == "d", F.date_format("date_value", "yyyy-MM-dd HH:mm:ss"))
    )


def header_text(kind: Column) -> Column:
    """Text of a workbook cell that names a column: ``2024``, ``2.5``, ``True``."""
    return (
        F.when(kind == "n", F.regexp_replace(python_float_text(F.col("num_value")), r"\.0$", ""))
        .when(kind == "b", F.initcap(F.col("bool_value").cast("string")))
        .otherwise(cell_text(kind))
    )


def first_sheet_cells(sheet_cells: DataFrame) -> DataFrame:
    """Cells with a value on the first sheet (lowest ``sheet_no``) of each
    workbook, with their ``value`` text; cells of row 1 have the text of a header."""
    has_value = (
        F.col("text_value").isNotNull()
        | F.col("num_value").isNotNull()
        | F.col("bool_value").isNotNull()
        | F.col("date_value").isNotNull()
    )
    cells = sheet_cells.where(has_value)
    first = cells.groupBy("file_id").agg(F.min("sheet_no").alias("sheet_no"))
    kept = cells.join(first, ["file_id", "sheet_no"])
    value = F.when(F.col("row_no") == 1, header_text(F.col("kind"))).otherwise(cell_text(F.col("kind")))
    return kept.select("file_id", "row_no", "col_no", "kind", value.alias("value"))


def workbook_headers(cells: DataFrame) -> DataFrame:
    """``(file_id, col_no, column_name)`` for columns 1 .. widest column used."""
    width = cells.groupBy("file_id").agg(F.max("col_no").alias("width"))
    cols = width.select("file_id", F.explode(F.sequence(F.lit(1), F.col("width"))).alias("col_no"))
    head = cells.where(F.col("row_no") == 1).select("file_id", "col_no", F.col("value").alias("name"))
    names = cols.join(head, ["file_id", "col_no"], "left")
    return mangle_names(names, ["file_id"])


def workbook_shapes(cells: DataFrame) -> DataFrame:
    return cells.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("n_cells"),
        F.count_distinct(F.when(F.col("row_no") > 1, F.col("row_no"))).alias("n_rows"),
    )


# Verdicts --------------------------------------------------------------------


def upload_facts(csv_lines: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """Per file id: what the verdict needs to know about its CSV lines
    (``c_*``) and its workbook cells (``w_*``). Files without lines or cells
    have NULLs on that side."""
    return facts_from_parsed(written(parsed_lines(csv_lines, file_encodings(csv_lines))), sheet_cells)


def facts_from_parsed(parsed: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """:func:`upload_facts` from already parsed CSV lines."""
    csv_facts = csv_shapes(parsed).join(header_checks(csv_headers(parsed)), "file_id", "left")
    cells = first_sheet_cells(sheet_cells)
    wb_facts = workbook_shapes(cells).join(header_checks(workbook_headers(cells)), "file_id", "left")
    csv_side = csv_facts.select(
        "file_id",
        F.lit(True).alias("c_present"),
        (F.coalesce(F.col("max_fields"), F.lit(0)) > F.col("n_columns")).alias("c_too_wide"),
        F.col("n_rows").alias("c_rows"),
        F.col("unnamed").alias("c_unnamed"),
        F.col("dup_names").alias("c_dup"),
    )
    wb_side = wb_facts.select(
        "file_id",
        F.lit(True).alias("w_present"),
        F.col("n_rows").alias("w_rows"),
        F.col("unnamed").alias("w_unnamed"),
        F.col("dup_names").alias("w_dup"),
    )
    return csv_side.join(wb_side, "file_id", "full")


def verdict_columns(files: DataFrame, facts: DataFrame) -> DataFrame:
    """``(file_id, ok, message)`` for the upload rows ``files`` (file_id,
    file_name, size_bytes) given the per-file ``facts``. A plain left join,
    so ``files`` may be a stream."""
    j = files.join(facts, "file_id", "left")
    name = F.col("file_name")
    is_csv = is_csv_name(name)
    rows = F.when(is_csv, F.col("c_rows")).otherwise(F.col("w_rows"))
    unnamed = F.when(is_csv, F.col("c_unnamed")).otherwise(F.col("w_unnamed"))
    dup = F.when(is_csv, F.col("c_dup")).otherwise(F.col("w_dup"))
    message = (
        F.when(name.isNull(), F.lit(MSG_NO_FILE))
        .when(
            F.col("size_bytes") > F.lit(MAX_UPLOAD_BYTES),
            F.concat(F.lit("File too large ("), size_text(F.col("size_bytes")), F.lit(" MB). Max: 200 MB")),
        )
        .when(~(is_csv | is_workbook_name(name)), F.lit(MSG_UNSUPPORTED))
        .when(is_csv & (F.col("c_present").isNull() | F.col("c_too_wide")), F.lit(MSG_BAD_CSV))
        .when(~is_csv & F.col("w_present").isNull(), F.lit(MSG_BAD_WORKBOOK))
        .when(F.coalesce(rows, F.lit(0)) == 0, F.lit(MSG_EMPTY))
        .when(unnamed > 0, F.concat(F.lit("Found "), unnamed.cast("string"), F.lit(" unnamed columns")))
        .when(dup, F.lit(MSG_DUPLICATE_NAMES))
        .otherwise(F.lit(MSG_OK))
    )
    return j.select("file_id", (message == MSG_OK).alias("ok"), message.alias("message"))


def validate_uploads(uploads: DataFrame, csv_lines: DataFrame, sheet_cells: DataFrame) -> DataFrame:
    """``(file_id, ok, message)`` per upload; the first failing check wins:
    no name, too large, unsupported suffix, unreadable CSV or workbook, no
    data rows, unnamed columns, names equal ignoring case."""
    files = uploads.select("file_id", "file_name", "size_bytes")
    csv_ids = files.where(is_csv_name(F.col("file_name"))).select("file_id")
    wb_ids = files.where(is_workbook_name(F.col("file_name"))).select("file_id")
    facts = upload_facts(
        csv_lines.join(csv_ids, "file_id", "left_semi"),
        sheet_cells.join(wb_ids, "file_id", "left_semi"),
    )
    return verdict_columns(files, facts)


def accepted_ids(verdicts: DataFrame, uploads: DataFrame, workbook: bool) -> DataFrame:
    pick = is_workbook_name(F.col("file_name")) if workbook else is_csv_name(F.col("file_name"))
    ok = verdicts.where("ok").select("file_id")
    return uploads.where(pick).select("file_id").join(ok, "file_id", "left_semi")


# Loaded tables ---------------------------------------------------------------


class CsvUploads:
    """The CSV side of a set of uploads, parsed once and shared by the
    verdict, cell, type and profile tables."""

    def __init__(
        self,
        uploads: DataFrame,
        csv_lines: DataFrame,
        sheet_cells: DataFrame,
        verdicts: DataFrame | None = None,
    ):
        self.uploads = uploads
        files = uploads.select("file_id", "file_name", "size_bytes")
        csv_ids = files.where(is_csv_name(F.col("file_name"))).select("file_id")
        lines = csv_lines.join(csv_ids, "file_id", "left_semi")
        self.encodings = file_encodings(lines)
        # Lines are split once and shared by the verdicts, cells, types and profiles.
        parsed_all = written(parsed_lines(lines, self.encodings))
        if verdicts is None:
            wb_ids = files.where(is_workbook_name(F.col("file_name"))).select("file_id")
            facts = facts_from_parsed(parsed_all, sheet_cells.join(wb_ids, "file_id", "left_semi"))
            verdicts = verdict_columns(files, facts)
        self.verdicts = written(verdicts)
        self.accepted = lookup(accepted_ids(self.verdicts, uploads, workbook=False))
        self.parsed = parsed_all.join(self.accepted, "file_id", "left_semi")
        self.headers = csv_headers(self.parsed)
        self.shapes = csv_shapes(self.parsed)

    def cells(self) -> DataFrame:
        """``(file_id, row_no, col_no, column_name, value)`` for every
        non-missing cell of the accepted files."""
        data = self.parsed.where(F.col("line_no") > 1).select(
            "file_id",
            (F.col("line_no") - 1).alias("row_no"),
            F.posexplode("fields").alias("pos", "value"),
        )
        data = data.where(~is_missing_token(F.col("value"))).select(
            "file_id", "row_no", (F.col("pos") + 1).cast("int").alias("col_no"), "value"
        )
        return data.join(self.headers, ["file_id", "col_no"]).select(
            "file_id", "row_no", "col_no", "column_name", "value"
        )

    def rows(self) -> DataFrame:
        """``(file_id, row_no, row)``: the cells of every data line, one for each
        column, with missing ones as NULL."""
        data = self.parsed.where(F.col("line_no") > 1).join(self.shapes.select("file_id", "n_columns"), "file_id")
        cells = F.transform("fields", lambda f: F.when(~is_missing_token(f), f))
        padding = F.array_repeat(F.lit(None).cast("string"), F.col("n_columns") - F.size("fields"))
        return data.select("file_id", (F.col("line_no") - 1).alias("row_no"), F.concat(cells, padding).alias("row"))

    def rejected(self) -> DataFrame:
        """CSV uploads that were not accepted, with the reason."""
        csv = self.uploads.where(is_csv_name(F.col("file_name"))).select("file_id", "file_name")
        return csv.join(self.verdicts.where(~F.col("ok")), "file_id").select("file_id", "file_name", "message")

    def column_types(self) -> DataFrame:
        """``(file_id, col_no, column_name, type, missing)``: the type a loader
        would infer for each column, and its missing cells (padding included)."""
        facts = self.rows().select("file_id", F.posexplode("row").alias("pos", "value")).groupBy("file_id", "pos").agg(*value_facts(F.col("value")))
        found = facts.select("file_id", (F.col("pos") + 1).alias("col_no"), inferred_type().alias("type"), "missing")
        return self.headers.join(found, ["file_id", "col_no"]).select("file_id", "col_no", "column_name", "type", "missing")

    def profiles(self) -> DataFrame:
        """``(file_id, n_rows, n_columns, missing, duplicates)`` per accepted
        file; rows compare as their field texts after missing tokens become
        NULL and short rows are padded."""
        rows = self.rows()
        per_file = rows.groupBy("file_id").agg(
            F.count(F.lit(1)).alias("rows"),
            F.sum(F.size(F.filter("row", lambda x: x.isNull()))).alias("missing"),
        )
        distinct = rows.select("file_id", "row").distinct().groupBy("file_id").agg(F.count(F.lit(1)).alias("distinct_rows"))
        out = self.shapes.select("file_id", "n_rows", "n_columns").join(per_file, "file_id", "left").join(
            distinct, "file_id", "left"
        )
        return out.select(
            "file_id",
            F.col("n_rows").cast("long"),
            F.col("n_columns").cast("int"),
            F.coalesce(F.col("missing"), F.lit(0)).cast("long").alias("missing"),
            (F.col("n_rows") - F.coalesce(F.col("distinct_rows"), F.lit(0))).cast("long").alias("duplicates"),
        )


def workbook_cells(uploads: DataFrame, sheet_cells: DataFrame, verdicts: DataFrame) -> DataFrame:
    """``(file_id, row_no, col_no, column_name, kind, value)`` for every data
    cell of the first sheet of each accepted workbook."""
    ids = accepted_ids(verdicts, uploads, workbook=True)
    cells = first_sheet_cells(sheet_cells.join(ids, "file_id", "left_semi"))
    headers = workbook_headers(cells)
    data = cells.where(F.col("row_no") > 1).select(
        "file_id", (F.col("row_no") - 1).cast("int").alias("row_no"), "col_no", "kind", "value"
    )
    return data.join(headers, ["file_id", "col_no"]).select(
        "file_id", "row_no", "col_no", "column_name", "kind", "value"
    )
