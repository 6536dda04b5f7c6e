"""Rules that turn loosely typed text into numbers.

Two dialects exist because the two inputs differ:

* request fields (``request_*``): a value is valid when, trimmed of spaces, it is a plain
  decimal or exponent literal of ASCII digits and finite as a double; integer fields keep
  the value truncated toward zero and must fit 32 bits.
* export-file cells (``cell_*``): integers must be plain digit strings (``4.0`` is not an
  integer), doubles accept decimals, exponents and ``NaN``.

All rules are JVM-side expressions (``rlike`` and ``try_cast``), so they stay inside
whole-stage code generation and never throw under ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

# A decimal or exponent literal: optional sign, digits with an optional point (or a point
# and digits), optional exponent.
DECIMAL_LITERAL = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?\z"
INTEGER_LITERAL = r"^[+-]?[0-9]+\z"


def _col(c) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _finite(x: Column) -> Column:
    return ~F.isnan(x) & (F.abs(x) != F.lit(float("inf")))


def request_double(c) -> Column:
    """Typed double of a request field, null when missing, unparseable or not finite."""
    t = F.trim(_col(c))
    parsed = t.try_cast(T.DoubleType())
    return F.when(t.rlike(DECIMAL_LITERAL) & _finite(parsed), parsed)


def request_int(c) -> Column:
    """Typed int of a request field: the valid double truncated toward zero, null outside 32 bits."""
    return request_double(c).try_cast(T.IntegerType())


def request_value(c, data_type: T.DataType) -> Column:
    """Typed request field for an int or double target type."""
    if isinstance(data_type, T.IntegerType):
        return request_int(c)
    if isinstance(data_type, T.DoubleType):
        return request_double(c)
    raise TypeError(f"request fields are int or double, not {data_type.simpleString()}")


def request_key(c) -> Column:
    """Parsed 64-bit key: trimmed, optional sign and ASCII digits, null otherwise."""
    t = F.trim(_col(c))
    return F.when(t.rlike(INTEGER_LITERAL), t.try_cast(T.LongType()))


def key_reject_reason(c) -> Column:
    """Why a key is rejected: 'missing' (null, empty or spaces), 'not_integer', or null when accepted."""
    raw = _col(c)
    return (
        F.when(raw.isNull() | (F.trim(raw) == ""), F.lit("missing"))
        .when(request_key(raw).isNull(), F.lit("not_integer"))
    )


def cell_value(c, data_type: T.DataType) -> Column:
    """Typed value of one export-file cell; empty or unparseable cells are null."""
    raw = _col(c)
    if isinstance(data_type, T.StringType):
        return F.when(raw != "", raw)
    t = F.trim(raw)
    if isinstance(data_type, (T.IntegerType, T.LongType)):
        return F.when(t.rlike(INTEGER_LITERAL), t.try_cast(data_type))
    if isinstance(data_type, T.DoubleType):
        return F.when(t.rlike(DECIMAL_LITERAL) | (t == "NaN"), t.try_cast(T.DoubleType()))
    raise TypeError(f"unsupported cell type {data_type.simpleString()}")
