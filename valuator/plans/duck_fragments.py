"""Shared pieces of the DuckDB reference statements that sit beside the jobs.

They restate the column rules of ``valuator.functions`` in DuckDB's dialect so each job's
reference statement can say what the job returns independently of Spark.
"""

from __future__ import annotations

# A sale date is valid when it has the 15-character shape and names a real time; DuckDB's
# parser wants an upper-case T, so the text is upper-cased after the shape check.
DATE_OK = (
    "(regexp_full_match(date, '[0-9]{8}[Tt][0-9]{6}') "
    "AND try_strptime(upper(date), '%Y%m%dT%H%M%S') IS NOT NULL)"
)
SALE_YEAR = f"(CASE WHEN {DATE_OK} THEN CAST(substr(date, 1, 4) AS INTEGER) END)"
SALE_TS = f"(CASE WHEN {DATE_OK} THEN strptime(upper(date), '%Y%m%dT%H%M%S') END)"
# The label when usable: neither null nor NaN.
LABEL = "(CASE WHEN NOT isnan(price) THEN price END)"
# A decimal or exponent literal of ASCII digits.
DECIMAL = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
