"""Request validation laws: a field is null exactly when warned; merged warnings per id."""

from __future__ import annotations

from pyspark.sql import functions as F

from valuator import schema as S
from valuator.operators import validation
from valuator.plans.requests import requests

FIELDS = ["request_id", "seq", "received_at", "id", "date"] + list(S.ATTRIBUTES)


def _request(spark, rows):
    cols = ", ".join(f"{c} string" for c in ["id", "date"] + list(S.ATTRIBUTES))
    schema = f"request_id bigint, seq int, received_at timestamp, {cols}"
    return spark.createDataFrame(rows, schema)


def _clean(**over):
    # Field values of a made-up request row; keyword arguments replace single fields.
    base = {"id": "1000000001", "date": "20190315T000000"}
    base.update({a: "1" for a in S.ATTRIBUTES})
    base.update(over)
    return [base[c] for c in ["id", "date"] + list(S.ATTRIBUTES)]


def test_null_exactly_when_warned(spark, sf001):
    v = validation.validate_requests(requests(spark, sf001)).where("accepted")
    mismatch = v.select(
        F.size("warnings").alias("n"),
        sum((F.col(f).isNull()).cast("int") for f in validation.WARNED_FIELDS).alias("nulls"),
    ).where("n <> nulls")
    assert mismatch.count() == 0


def test_warning_texts_and_order(spark):
    import datetime as dt

    t = dt.datetime(2024, 1, 1)
    # Request rows made up for the test: one clean, one with a bad date and two bad fields.
    rows = [
        (1, 0, t, *_clean()),
        (1, 1, t, *_clean(date="20220403T00000&7x", sqft_lot=None, grade="n/a")),
    ]
    out = validation.validate_requests(_request(spark, rows)).orderBy("seq").collect()
    assert out[0]["warnings"] == []
    assert out[1]["warnings"] == [S.DATE_WARNING, S.field_warning("sqft_lot"), S.field_warning("grade")]


def test_merged_warnings_follow_arrival_order_and_keep_repeats(spark):
    import datetime as dt

    t1, t2 = dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 2)
    rows = [
        (2, 0, t2, *_clean(grade="x")),
        (1, 0, t1, *_clean(view="?")),
        (1, 0, t1, *_clean(view="?")),
        (3, 0, t1, *_clean()),
        (3, 1, t1, *_clean(id="42")),
    ]
    merged = {r["id"]: (r["rows"], r["warnings"]) for r in validation.warnings_by_key(validation.validate_requests(_request(spark, rows))).collect()}
    assert merged[1000000001] == (4, [S.field_warning("view"), S.field_warning("view"), S.field_warning("grade")])
    assert merged[42] == (1, [])
