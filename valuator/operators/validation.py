"""Request validation: key check, typing, date check, per-field warnings and merged warnings.

A request row arrives with every field as text.  The row is accepted when its house id is
an integer; each of the date and the 18 attributes is typed, and a field that is missing or
invalid becomes null and earns one warning.  One rule decides both, so a field is null after
typing exactly when it is warned.  Everything is a projection (no shuffle), except the
optional merge of warnings per house id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator import schema as S
from valuator.functions import dates, numbers

WARNED_FIELDS = [S.DATE] + list(S.ATTRIBUTES)


def check_key(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Append id_text (raw), the parsed key (bigint, replacing the text), accepted and reason."""
    raw = F.col(key)
    return df.withColumn("id_text", raw).withColumns(
        {
            key: numbers.request_key(raw),
            "accepted": numbers.key_reject_reason(raw).isNull(),
            "reason": numbers.key_reject_reason(raw),
        }
    )


def valid_date(date_col: str = S.DATE) -> Column:
    """The date text when it names a valid sale time, else null."""
    return F.when(dates.sale_ts(date_col).isNotNull(), F.col(date_col))


def type_attributes(df: DataFrame, fields: list[str] | None = None) -> DataFrame:
    """Replace each attribute text column by its typed value (int or double per the schema)."""
    chosen = list(S.ATTRIBUTES) if fields is None else fields
    return df.withColumns({f: numbers.request_value(F.col(f), S.SALES_SCHEMA[f].dataType) for f in chosen})


def warning_flags(df_typed_cols: dict[str, Column]) -> Column:
    """Array of warnings from a mapping field -> typed value (null means warned), in field order."""
    msgs = []
    for field, typed in df_typed_cols.items():
        text = S.DATE_WARNING if field == S.DATE else S.field_warning(field)
        msgs.append(F.when(typed.isNull(), F.lit(text)))
    return F.array_compact(F.array(*msgs))


def validate_requests(df: DataFrame, key: str = S.KEY) -> DataFrame:
    """Key-check, type and warn every request row in one projection.

    Output keeps the input's other columns and adds: id (bigint), id_text, accepted, reason,
    date (valid text or null), the 18 typed attributes, and warnings (array, empty when clean).
    The warnings are computed from the typed values, so a field is null exactly when warned.
    """
    typed = type_attributes(check_key(df, key)).withColumn(S.DATE, valid_date(S.DATE))
    return typed.withColumn("warnings", warning_flags({f: F.col(f) for f in WARNED_FIELDS}))


def warned_fields(df_validated: DataFrame) -> Column:
    """Names of the warned fields of a validated row, in field order."""
    return F.array_compact(F.array(*[F.when(F.col(f).isNull(), F.lit(f)) for f in WARNED_FIELDS]))


def warnings_by_key(
    warned: DataFrame,
    key: str = S.KEY,
    order: tuple[str, ...] = ("received_at", "request_id", "seq"),
) -> DataFrame:
    """Per key: rows, and the concatenation of its rows' warnings in ``order`` (repeats kept).

    One aggregation: the row count combines partially before the shuffle, and only rows that
    carry warnings are collected (``collect_list`` skips the nulls of clean rows), each as
    (order keys, warnings), then sorted per key.
    """
    o = [F.col(c) for c in order]
    item = F.when(F.size("warnings") > 0, F.struct(*o, F.col("warnings").alias("_w")))
    return (
        warned.groupBy(key)
        .agg(F.count(F.lit(1)).alias("rows"), F.array_sort(F.collect_list(item)).alias("_items"))
        .select(key, "rows", F.flatten(F.col("_items._w")).alias("warnings"))
    )
