"""Ingest jobs: CSV export lines to typed sales, and JSON request bodies to request rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from valuator.operators import exports
from valuator.operators.ranking import label_value
from valuator.plans import duck_fragments as duck
from valuator.schema import LABEL, SALES_SCHEMA
from valuator.session import fresh_dir
from valuator.sources import csv_lines, json_bodies
from valuator.sources.tables import BODIES, CSV_LINES, SALES, read_table


def csv_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """Typed sales rows from CSV export lines, bound by position; bad cells are null."""
    return csv_lines.parse_lines(read_table(spark, base_dir, CSV_LINES))


def ingest_sales_csv(spark: SparkSession, base_dir: str) -> DataFrame:
    """Parse CSV export lines and write them as a typed Parquet sales table; return that table."""
    path = fresh_dir(spark, "ingested-sales")
    csv_scan(spark, base_dir).write.parquet(path)
    return spark.read.parquet(path)


def csv_bad_cells(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per file and column, cells holding text that did not parse as their type."""
    return csv_lines.bad_cell_counts(read_table(spark, base_dir, CSV_LINES))


def merge_sales_exports(spark: SparkSession, base_dir: str, folder: str | None = None) -> DataFrame:
    """Merge export files into the sales table: per sale its price, whether it was kept, replaced or added,
    and the line it came from.

    The new table is written in ``folder`` under sales, and lines that name no sale under quarantine.
    """
    folder = folder or fresh_dir(spark, "merged-sales")
    rows, table = csv_scan(spark, base_dir), read_table(spark, base_dir, SALES)
    exports.merged_sales(table, rows).write.parquet(f"{folder}/merge")
    merged = spark.read.parquet(f"{folder}/merge")
    exports.sales_table(merged, table).write.parquet(f"{folder}/sales")
    exports.unusable_lines(rows).write.parquet(f"{folder}/quarantine")
    return merged.select("id", "sale_date", label_value(LABEL).alias(LABEL), "status", "file_name", "line_no")


def _decoded(spark: SparkSession, base_dir: str) -> DataFrame:
    return json_bodies.decode_bodies(read_table(spark, base_dir, BODIES))


def json_records_scan(spark: SparkSession, base_dir: str) -> DataFrame:
    """One all-text row per request object of every decodable JSON body."""
    return json_bodies.records_of(_decoded(spark, base_dir))


def json_body_rejects(spark: SparkSession, base_dir: str) -> DataFrame:
    """Request bodies that do not decode, with the reason and their length."""
    return json_bodies.rejects_of(_decoded(spark, base_dir))


def schema_conform(spark: SparkSession, base_dir: str) -> DataFrame:
    """Decoded request rows aligned by name to the 21 training columns."""
    return json_bodies.conform_to_schema(json_records_scan(spark, base_dir))


# Reference SQL (DuckDB dialect, tables as views under their names) stating what the CSV
# jobs above return; tests compare each job with its statement.

_DUCK_DECIMAL = duck.DECIMAL


def _duck_cell(i: int, field: T.StructField) -> str:
    c = f"c[{i + 1}]"
    t = f"trim({c})"
    if isinstance(field.dataType, T.StringType):
        return f"(CASE WHEN {c} <> '' THEN {c} END)"
    if isinstance(field.dataType, (T.IntegerType, T.LongType)):
        sql_type = "BIGINT" if isinstance(field.dataType, T.LongType) else "INTEGER"
        return f"(CASE WHEN regexp_full_match({t}, '[+-]?[0-9]+') THEN TRY_CAST({t} AS {sql_type}) END)"
    return f"(CASE WHEN regexp_full_match({t}, '{_DUCK_DECIMAL}') OR {t} = 'NaN' THEN TRY_CAST({t} AS DOUBLE) END)"


_DUCK_LINES = """
WITH l AS (SELECT file_name, line_no, string_split(line, ',') AS c FROM sale_csv_lines
           WHERE line_no > 1 AND trim(line) <> '')
"""

TYPED_CSV_ROWS_SQL = (
    _DUCK_LINES
    + "SELECT file_name, line_no,\n  "
    + ",\n  ".join(f"{_duck_cell(i, f)} AS {f.name}" for i, f in enumerate(SALES_SCHEMA.fields))
    + "\nFROM l"
)

BAD_CSV_CELLS_SQL = (
    _DUCK_LINES
    + ", b AS (\n"
    + "\nUNION ALL\n".join(
        f"  SELECT file_name, '{f.name}' AS column_name, "
        f"count(*) FILTER (WHERE c[{i + 1}] IS NOT NULL AND c[{i + 1}] <> '' AND {_duck_cell(i, f)} IS NULL) AS bad_cells, "
        f"count(*) AS data_lines FROM l GROUP BY file_name"
        for i, f in enumerate(SALES_SCHEMA.fields)
    )
    + ")\nSELECT file_name, column_name, bad_cells, data_lines FROM b WHERE bad_cells > 0"
)

MERGED_SALES_SQL = f"""
WITH f AS (
  SELECT *, CAST({duck.SALE_TS} AS DATE) AS sale_date, {duck.LABEL} AS label FROM ({TYPED_CSV_ROWS_SQL})
  WHERE id IS NOT NULL AND {duck.DATE_OK}
  QUALIFY row_number() OVER (PARTITION BY id, CAST({duck.SALE_TS} AS DATE) ORDER BY file_name DESC, line_no DESC) = 1),
t AS (
  SELECT id, CAST({duck.SALE_TS} AS DATE) AS sale_date, {duck.LABEL} AS label FROM house_sales WHERE {duck.DATE_OK}
  QUALIFY row_number() OVER (PARTITION BY id, CAST({duck.SALE_TS} AS DATE) ORDER BY loaded_at DESC, {duck.LABEL} DESC NULLS LAST) = 1)
SELECT id, sale_date, CASE WHEN f.file_name IS NULL THEN t.label ELSE f.label END AS price,
  CASE WHEN f.file_name IS NULL THEN 'kept' WHEN t.sale_date IS NULL THEN 'added' ELSE 'replaced' END AS status, file_name, line_no
FROM t FULL JOIN f USING (id, sale_date)
"""
