"""Merge newer export files into the sales table, sale by sale.

A sale is a house and the calendar day it was sold on.  Both sides are first reduced to one row per
sale by partial aggregation, so repeats of one sale never travel together, and then joined once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from valuator import schema as S
from valuator.operators.market import sale_date
from valuator.operators.ranking import label_value

KEPT, REPLACED, ADDED = "kept", "replaced", "added"
_SALE = ["id", "sale_date"]


def unusable_lines(rows: DataFrame) -> DataFrame:
    """Typed export lines that name no sale: file_name, line_no and reason."""
    reason = F.when(F.col("id").isNull(), "no_id").when(F.col("date").isNull(), "no_date").when(sale_date().isNull(), "invalid_date")
    return rows.select("file_name", "line_no", reason.alias("reason")).where(F.col("reason").isNotNull())


def _one_per_sale(rows: DataFrame, order: Column, values: list[str], name: str) -> DataFrame:
    dated = rows.withColumn("sale_date", sale_date()).where("id is not null and sale_date is not null")
    return dated.groupBy(*_SALE).agg(F.max_by(F.struct(*values), order).alias(name))


def merged_sales(table: DataFrame, rows: DataFrame) -> DataFrame:
    """One row per sale of ``table`` (stored sales) or ``rows`` (typed export lines).

    Columns: id, sale_date, the other training columns, status, and file_name and line_no of the line
    taken.  The last line of a sale, by file name and line number, replaces the table's version whole;
    a sale that only the table has keeps its last loaded row, then the dearest one.
    """
    values = [c for c in S.SALES_COLUMNS if c != S.KEY]
    theirs = _one_per_sale(table, F.struct("loaded_at", label_value(S.LABEL)), [*values, "loaded_at"], "_old")
    ours = _one_per_sale(rows, F.struct("file_name", "line_no"), [*values, "file_name", "line_no"], "_new")
    both = theirs.join(ours, _SALE, "full")
    new = F.col("_new").isNotNull()
    status = F.when(new & F.col("_old").isNotNull(), REPLACED).when(new, ADDED).otherwise(KEPT)
    return both.select(
        *_SALE,
        *(F.when(new, F.col(f"_new.{c}")).otherwise(F.col(f"_old.{c}")).alias(c) for c in values),
        F.when(~new, F.col("_old.loaded_at")).alias("loaded_at"),
        status.alias("status"),
        "_new.file_name",
        "_new.line_no",
    )


def sales_table(merged: DataFrame, table: DataFrame) -> DataFrame:
    """The new sales table: all merged sales, and the rows of ``table`` whose date names no day, as they are.

    Export files do not say when they were loaded, so loaded_at is null in the rows they give.
    """
    undated = table.where(sale_date().isNull())
    return merged.select(*S.SALES_COLUMNS, "loaded_at").unionByName(undated.select(*S.SALES_COLUMNS, "loaded_at"))
