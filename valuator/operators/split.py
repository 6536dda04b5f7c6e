"""Deterministic training/held-out split and cross-validation folds, both derived from the key.

Deriving both from the house id (never from a random draw) keeps every sale of one house on
one side and in one fold, and makes the split independent of partitioning and reruns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

HOLDOUT_MODULUS = 5
NUM_FOLDS = 3


def is_holdout(key: str = "id") -> Column:
    """True for held-out rows (key divisible by 5)."""
    return F.pmod(F.col(key), F.lit(HOLDOUT_MODULUS)) == 0


def split_label(key: str = "id") -> Column:
    return F.when(is_holdout(key), F.lit("holdout")).otherwise(F.lit("train"))


def fold_of(key: str = "id", folds: int = NUM_FOLDS) -> Column:
    """Cross-validation fold 0..folds-1 of a row, from its key."""
    return F.pmod(F.col(key), F.lit(folds)).cast(T.IntegerType())


def training_rows(df: DataFrame, key: str = "id") -> DataFrame:
    return df.where(~is_holdout(key))


def holdout_rows(df: DataFrame, key: str = "id") -> DataFrame:
    return df.where(is_holdout(key))


def labelled(df: DataFrame, label: str = "price") -> DataFrame:
    """Rows whose label is usable: neither null nor NaN (0 is a value)."""
    return df.where(F.col(label).isNotNull() & ~F.isnan(F.col(label)))
