"""Stored tables that the text jobs read."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from valuator.sources.tables import table_path


def stored(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan ``<base_dir>/<name>.parquet`` in the partitions that the files give."""
    return spark.read.parquet(table_path(base_dir, name))
