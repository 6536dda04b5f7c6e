"""Exploration tables: label mean per category, per ordinal level, and per-column profiles.

Each is one scan with partial aggregation before the shuffle, so a hot category (one
zipcode may hold a large share of all sales) adds no more shuffle data than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator.operators.ranking import label_value


def group_mean(df: DataFrame, key: str = "zipcode", label: str = "price") -> DataFrame:
    """Per key (null is its own group): rows, labelled (usable labels) and mean_price."""
    return (
        df.select(key, label_value(label).alias("_y"))
        .groupBy(key)
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("_y").alias("labelled"),
            F.avg("_y").alias("mean_price"),
        )
    )


def level_means(df: DataFrame, features: list[str], label: str = "price") -> DataFrame:
    """Per (feature, level) of integer-coded features: rows and mean_price; null is a level.

    The features are unpivoted in the scan (Expand) and aggregated in one pass.
    """
    narrow = df.select(*[F.col(f).cast(T.IntegerType()).alias(f) for f in features], label_value(label).alias("_y"))
    long = narrow.unpivot(ids=["_y"], values=features, variableColumnName="feature", valueColumnName="level")
    return long.groupBy("feature", "level").agg(F.count(F.lit(1)).alias("rows"), F.avg("_y").alias("mean_price"))


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Per numeric column: rows, nulls, nans, zeros, and min/max/mean over non-null, non-NaN values.

    The columns are unpivoted inside the scan (Expand) and aggregated by column name, so each
    task ships one partial row per column to the final aggregation.
    """
    fractional = [c for c in columns if isinstance(df.schema[c].dataType, (T.DoubleType, T.FloatType))]
    narrow = df.select(*[F.col(c).cast(T.DoubleType()).alias(c) for c in columns])
    long = narrow.unpivot(ids=[], values=columns, variableColumnName="column_name", valueColumnName="_x")
    x = F.col("_x")
    v = F.when(~F.isnan(x), x)
    is_fractional = F.col("column_name").isin(fractional) if fractional else F.lit(False)
    return long.groupBy("column_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(x.isNull()).alias("nulls"),
        F.count_if(is_fractional & F.isnan(x)).alias("nans"),
        F.count_if(x == 0).alias("zeros"),
        F.min(v).alias("min_value"),
        F.max(v).alias("max_value"),
        F.avg(v).alias("mean_value"),
    )


def approx_quartiles(df: DataFrame, key: str = "zipcode", label: str = "price", accuracy: int = 10_000) -> DataFrame:
    """Per non-null key with a usable label: labelled count and approximate p25, p50, p75.

    ``percentile_approx`` keeps a mergeable sketch per key, so a hot key is summarised by
    every task before the shuffle; each returned value is one of the key's labels.
    """
    y = label_value(label)
    q = F.percentile_approx("_y", [0.25, 0.5, 0.75], accuracy)
    return (
        df.where(F.col(key).isNotNull())
        .select(key, y.alias("_y"))
        .where(F.col("_y").isNotNull())
        .groupBy(key)
        .agg(F.count(F.lit(1)).alias("labelled"), q.alias("_q"))
        .select(
            key,
            "labelled",
            F.col("_q")[0].alias("p25"),
            F.col("_q")[1].alias("p50"),
            F.col("_q")[2].alias("p75"),
        )
    )


def approx_distinct_per_key(
    df: DataFrame, key: str = "zipcode", counted: str = "id", rsd: float = 0.01
) -> DataFrame:
    """Per key (null included): exact rows and an HyperLogLog++ estimate of distinct ``counted``.

    The estimate is capped at the row count, which it can never truly exceed.
    """
    return (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.approx_count_distinct(counted, rsd).alias("_est"))
        .select(key, "rows", F.least(F.col("_est"), F.col("rows")).alias("houses"))
    )
