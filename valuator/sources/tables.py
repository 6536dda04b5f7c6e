"""Read the stored Parquet tables of a data folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

SALES = "house_sales"
CSV_LINES = "sale_csv_lines"
REQUESTS = "price_requests"
BODIES = "request_bodies"


def table_path(base_dir: str, name: str) -> str:
    return f"{base_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Lazily scan ``<base_dir>/<name>.parquet``; later projections and filters reach the scan.

    The scan's own partitions are kept: no shuffle comes before the first operator.
    """
    return spark.read.parquet(table_path(base_dir, name))
