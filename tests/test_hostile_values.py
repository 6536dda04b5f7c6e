"""Single odd values, made up for these tests, never stop a job or pass as valid."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from valuator.functions.dates import construction_age_sql, renovation_age_sql, sale_ts
from valuator.functions.numbers import DECIMAL_LITERAL, INTEGER_LITERAL
from valuator.sources.tables import read_table


def test_date_followed_by_a_newline_is_invalid(spark):
    rows = spark.createDataFrame([("20210304T000000",), ("20210304T000000\n",)], "date string")
    assert [r[0] is None for r in rows.select(sale_ts()).collect()] == [False, True]


def test_numbers_followed_by_a_newline_are_not_numbers(spark):
    row = spark.range(1).select(*[F.lit("12\n").rlike(p) for p in (DECIMAL_LITERAL, INTEGER_LITERAL)]).first()
    assert tuple(row) == (False, False)


def test_ages_out_of_range_are_null(spark):
    rows = spark.createDataFrame([("20210304T000000", -(2**31), 0)], "date string, yr_built int, yr_renovated int")
    row = rows.select(F.expr(construction_age_sql()), F.expr(renovation_age_sql())).first()
    assert tuple(row) == (None, None)


def test_table_reads_have_no_exchange(spark, sf0001):
    plan = read_table(spark, sf0001, "price_requests")._jdf.queryExecution().executedPlan().toString()
    assert "Exchange" not in plan
