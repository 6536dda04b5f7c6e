"""Typed sales rows from CSV export files, given either as files or as a table of raw lines.

Cells bind by position to the fixed 21-column schema: a short line leaves the missing fields
null, extra cells are dropped, an empty cell is null, and a cell that does not parse as its
column type is null while the row stays.  Integers must be plain digit strings (``4.0`` is
not an integer); doubles accept decimals, exponents and ``NaN``; the date stays text.
Parsing is a single projection over the lines, so it runs at scan speed with no shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator.functions.numbers import cell_value
from valuator.schema import SALES_SCHEMA

_CELLS = "_cells"


def read_csv_files(spark: SparkSession, path: str, schema: T.StructType = SALES_SCHEMA) -> DataFrame:
    """Headed CSV files under a declared schema with Spark's own reader (bad cells become null)."""
    return spark.read.schema(schema).option("header", True).option("mode", "PERMISSIVE").csv(path)


def data_lines(lines: DataFrame, line_no: str = "line_no", line: str = "line") -> DataFrame:
    """Lines after each file's header (line 1, whatever its text) that are not blank."""
    return lines.where((F.col(line_no) > 1) & (F.trim(F.col(line)) != ""))


def _cells(line: str) -> Column:
    return F.split(F.col(line), ",", -1)


def _cell(i: int) -> Column:
    return F.get(F.col(_CELLS), i)


def parse_lines(
    lines: DataFrame,
    schema: T.StructType = SALES_SCHEMA,
    keep: tuple[str, ...] = ("file_name", "line_no"),
    line_no: str = "line_no",
    line: str = "line",
) -> DataFrame:
    """One typed row per data line: ``keep`` columns, then the schema's columns by position."""
    split = data_lines(lines, line_no, line).select(*keep, _cells(line).alias(_CELLS))
    typed = [cell_value(_cell(i), f.dataType).alias(f.name) for i, f in enumerate(schema.fields)]
    return split.select(*keep, *typed)


def bad_cell_counts(
    lines: DataFrame,
    schema: T.StructType = SALES_SCHEMA,
    file_col: str = "file_name",
    line_no: str = "line_no",
    line: str = "line",
) -> DataFrame:
    """Per (file, column): cells holding text that did not parse, and the file's data lines.

    One aggregation per file over all columns at once, then one row per column with at
    least one bad cell.
    """
    split = data_lines(lines, line_no, line).select(file_col, _cells(line).alias(_CELLS))
    bad = []
    for i, f in enumerate(schema.fields):
        text = _cell(i)
        is_bad = text.isNotNull() & (text != "") & cell_value(text, f.dataType).isNull()
        bad.append(F.count_if(is_bad).alias(f"_b{i}"))
    per_file = split.groupBy(file_col).agg(F.count(F.lit(1)).alias("data_lines"), *bad)
    per_column = F.array(
        *[F.struct(F.lit(f.name).alias("column_name"), F.col(f"_b{i}").alias("bad_cells")) for i, f in enumerate(schema.fields)]
    )
    return (
        per_file.select(file_col, "data_lines", F.inline(per_column))
        .where(F.col("bad_cells") > 0)
        .select(file_col, "column_name", "bad_cells", "data_lines")
    )
