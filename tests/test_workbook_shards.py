"""Where workbooks begin, and the order of their rows. All rows are made up for the tests."""

import io
import zipfile

from tablewash.functions import ordering
from tablewash.sources import exports


def test_workbooks_are_cut_by_the_order_column_alone(spark, tmp_path, monkeypatch):
    numbered = []

    def number_rows(df, *more):
        numbered.append(df.columns)
        return ordering.number_rows(df, *more)

    monkeypatch.setattr(exports, "number_rows", number_rows)
    df = spark.createDataFrame([(i * 3, f"t{i}") for i in range(10)], "row_id long, t string").repartition(3)
    books = exports.export_workbooks(df, str(tmp_path / "books"), rows_per_sheet=4).orderBy("shard").collect()
    assert numbered == [["_id"]]
    assert [(b.shard, b.rows, b.first_id, b.last_id) for b in books] == [(0, 4, 0, 9), (1, 4, 12, 21), (2, 2, 24, 27)]
    for b in books:
        with open(b.path, "rb") as f, zipfile.ZipFile(io.BytesIO(f.read())) as z:
            sheet = z.read("xl/worksheets/sheet1.xml").decode()
        places = [sheet.index(f">t{i}<") for i in range(b.first_id // 3, b.last_id // 3 + 1)]
        assert places == sorted(places)
