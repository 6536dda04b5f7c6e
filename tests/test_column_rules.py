"""Date, number and key rules on small hand-built rows, including odd ones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F
from pyspark.sql import types as T

from valuator.functions import dates, numbers


def _one_col(spark, values, name="v"):
    return spark.createDataFrame([(v,) for v in values], T.StructType([T.StructField(name, T.StringType())]))


def test_sale_dates(spark):
    texts = [
        "20190617T000000",
        "20210304t000000",
        " 20210304T000000",
        "20200230T000000",
        "202011T000000",
        "20200102T240000",
        "2021-03-04",
        "20220403T00000&7x",
        "",
        None,
        "20200229T235959",
    ]
    rows = _one_col(spark, texts, "date").select("date", dates.sale_ts().alias("ts"), dates.sale_year().alias("y")).collect()
    got = {r["date"]: (r["ts"], r["y"]) for r in rows}
    assert got["20190617T000000"] == (dt.datetime(2019, 6, 17), 2019)
    assert got["20210304t000000"] == (dt.datetime(2021, 3, 4), 2021)
    assert got["20200229T235959"] == (dt.datetime(2020, 2, 29, 23, 59, 59), 2020)
    for bad in [" 20210304T000000", "20200230T000000", "202011T000000", "20200102T240000", "2021-03-04", "20220403T00000&7x", "", None]:
        assert got[bad] == (None, None), bad


def test_sale_year_ignores_session_time_zone(spark):
    df = _one_col(spark, ["20150101T000000"], "date")
    spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
    try:
        row = df.select(dates.sale_year().alias("y"), F.unix_timestamp(dates.sale_ts()).alias("s")).first()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert row["y"] == 2015
    assert row["s"] == int(dt.datetime(2015, 1, 1, tzinfo=dt.timezone.utc).timestamp())


def test_renovation_age_examples(spark):
    schema = "date string, yr_built int, yr_renovated int"
    data = [("20140601T000000", None, 0), ("20140601T000000", 1950, None), ("20140601T000000", None, 2000), ("20140601T000000", 2015, 0), ("bad", 1950, 0)]
    rows = spark.createDataFrame(data, schema).select(
        dates.renovation_age().alias("r"), dates.construction_age().alias("c")
    ).collect()
    assert [r["r"] for r in rows] == [None, 64, 14, -1, None]
    assert [r["c"] for r in rows] == [None, 64, None, -1, None]


def test_request_numbers(spark):
    bad = ["3.%0", "", None, "nan", "inf", "1e999", "3d", "1_000", "３", "3,5", "n/a"]
    good = {"1e3": 1000.0, "-2.5": -2.5, "  3  ": 3.0, "+4": 4.0, ".5": 0.5, "7.": 7.0}
    df = _one_col(spark, bad + list(good))
    rows = df.select("v", numbers.request_double("v").alias("d")).collect()
    got = {r["v"]: r["d"] for r in rows}
    for b in bad:
        assert got[b] is None, b
    for text, value in good.items():
        assert got[text] == value


def test_request_integers_truncate_and_stay_in_range(spark):
    df = _one_col(spark, ["3.7", "-3.7", "3000000000", "7.0", "2147483647", "-2147483648"])
    got = [r[0] for r in df.select(numbers.request_int("v")).collect()]
    assert got == [3, -3, None, 7, 2147483647, -2147483648]


def test_keys(spark):
    texts = ["1041032765", " 12 ", "+5", "1.5", "12ab", "x", "", "   ", None, "99999999999999999999"]
    df = _one_col(spark, texts)
    rows = df.select(numbers.request_key("v").alias("k"), numbers.key_reject_reason("v").alias("r")).collect()
    assert [r["k"] for r in rows] == [1041032765, 12, 5, None, None, None, None, None, None, None]
    assert [r["r"] for r in rows] == [None, None, None, "not_integer", "not_integer", "not_integer", "missing", "missing", "missing", "not_integer"]
