"""Saveable expression stages that append the sale timestamp and the two building ages.

Each stage is a stock ``SQLTransformer`` whose statement appends one column to ``__THIS__``;
Spark collapses the three stacked projections into one, and the stages save and load with
ordinary Spark ML persistence.  The expressions come from ``valuator.functions.dates``.
"""

from __future__ import annotations

from pyspark.ml.feature import SQLTransformer

from valuator import schema as S
from valuator.functions import dates


def _append(expr_sql: str, out: str) -> SQLTransformer:
    return SQLTransformer(statement=f"SELECT *, {expr_sql} AS `{out}` FROM __THIS__")


def sale_timestamp_stage(date_col: str = S.DATE, out: str = S.SALE_TS) -> SQLTransformer:
    """Append the UTC sale timestamp (null for a missing or invalid date)."""
    return _append(dates.sale_ts_sql(date_col), out)


def construction_age_stage(
    date_col: str = S.DATE, built_col: str = "yr_built", out: str = S.CONSTRUCTION_AGE
) -> SQLTransformer:
    """Append sale year minus construction year."""
    return _append(dates.construction_age_sql(date_col, built_col), out)


def renovation_age_stage(
    date_col: str = S.DATE,
    built_col: str = "yr_built",
    renovated_col: str = "yr_renovated",
    out: str = S.RENOVATION_AGE,
) -> SQLTransformer:
    """Append sale year minus the later of construction and (non-zero) renovation year."""
    return _append(dates.renovation_age_sql(date_col, built_col, renovated_col), out)


def derived_column_stages() -> list[SQLTransformer]:
    """The three derivation stages, in pipeline order."""
    return [sale_timestamp_stage(), construction_age_stage(), renovation_age_stage()]
