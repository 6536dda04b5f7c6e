"""CSV export lines bound by position under a declared schema."""

from __future__ import annotations

from pyspark.sql import types as T

from valuator.sources.csv_lines import bad_cell_counts, parse_lines

SCHEMA = T.StructType(
    [T.StructField("a", T.LongType()), T.StructField("b", T.DoubleType()), T.StructField("c", T.IntegerType())]
)


def _lines(spark, lines):
    rows = [("f.csv", i + 1, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "file_name string, line_no int, line string")


def test_cells_bind_by_position(spark):
    lines = ['"A","B","C"', "2,3.%0,4", "3,1e3,4.0", "4", "", "5,1,2,9", "6, NaN ,+7", "x,,"]
    out = parse_lines(_lines(spark, lines), SCHEMA).orderBy("line_no").collect()
    got = [(r["a"], r["b"], r["c"]) for r in out]
    assert got[:4] == [(2, None, 4), (3, 1000.0, None), (4, None, None), (5, 1.0, 2)]
    assert got[4][0] == 6 and got[4][1] != got[4][1] and got[4][2] == 7
    assert got[5] == (None, None, None)
    assert [r["line_no"] for r in out] == [2, 3, 4, 6, 7, 8]


def test_bad_cells(spark):
    lines = ["h", "2,3.%0,4", "3,1e3,4.0", "4", "x,,"]
    rows = bad_cell_counts(_lines(spark, lines), SCHEMA).collect()
    got = {(r["column_name"]): (r["bad_cells"], r["data_lines"]) for r in rows}
    assert got == {"a": (1, 4), "b": (1, 4), "c": (1, 4)}


def test_csv_files_through_spark_reader(spark, tmp_path):
    path = tmp_path / "sales.csv"
    path.write_text("a,b,c\n2,3.%0,4\n3,1e3,4.0\n4\n5,1,2,9\n")
    from valuator.sources.csv_lines import read_csv_files

    rows = read_csv_files(spark, str(path), SCHEMA).orderBy("a").collect()
    assert [(r["a"], r["b"], r["c"]) for r in rows] == [(2, None, 4), (3, 1000.0, None), (4, None, None), (5, 1.0, 2)]
