"""Sale-date validation and the two building ages derived from it.

A sale date is valid when it is exactly 15 characters: ``yyyyMMdd``, ``T`` or ``t``, then
``HHmmss``, naming a real calendar day and a time up to 23:59:59.  Anything else (leading
spaces, other separators, 30 February, hour 24, short forms) is invalid and parses to null.
The timestamp is always taken as UTC and the sale year is read from the validated text, so
neither depends on the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_SHAPE = "^[0-9]{8}[Tt][0-9]{6}$"


def sale_ts_sql(date_col: str = "date") -> str:
    """SQL for the UTC timestamp named by a sale-date text, null when invalid."""
    d = f"`{date_col}`"
    return (
        f"CASE WHEN length({d}) = 15 AND {d} RLIKE '{_SHAPE}' THEN try_to_timestamp("
        f"concat(substr({d}, 1, 8), 'T', substr({d}, 10, 6), 'Z'), "
        f"'yyyyMMdd''T''HHmmssX') END"
    )


def sale_year_sql(date_col: str = "date") -> str:
    """SQL for the sale year of a valid sale date, null when the date is invalid."""
    d = f"`{date_col}`"
    return f"CASE WHEN ({sale_ts_sql(date_col)}) IS NOT NULL THEN CAST(substr({d}, 1, 4) AS INT) END"


def construction_age_sql(date_col: str = "date", built_col: str = "yr_built") -> str:
    """SQL for sale year minus construction year; negative when sold before completion.

    Null when the difference is out of the integer range.
    """
    return f"try_subtract({sale_year_sql(date_col)}, `{built_col}`)"


def renovation_age_sql(
    date_col: str = "date", built_col: str = "yr_built", renovated_col: str = "yr_renovated"
) -> str:
    """SQL for sale year minus the later of construction and renovation year.

    A renovation year of 0 means "never renovated" and counts as missing; ``greatest`` skips
    missing years, so the age is null only when both years are missing.
    """
    return (
        f"try_subtract({sale_year_sql(date_col)}, greatest(`{built_col}`, nullif(`{renovated_col}`, 0)))"
    )


def sale_ts(date_col: str = "date") -> Column:
    """UTC timestamp of a sale-date text column, null when invalid."""
    return F.expr(sale_ts_sql(date_col))


def sale_year(date_col: str = "date") -> Column:
    return F.expr(sale_year_sql(date_col))


def construction_age(date_col: str = "date", built_col: str = "yr_built") -> Column:
    return F.expr(construction_age_sql(date_col, built_col))


def renovation_age(
    date_col: str = "date", built_col: str = "yr_built", renovated_col: str = "yr_renovated"
) -> Column:
    return F.expr(renovation_age_sql(date_col, built_col, renovated_col))
