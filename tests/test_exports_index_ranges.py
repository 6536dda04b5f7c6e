"""Merged exports, the repeat-sales index and price ranges, on small rows made up for the tests."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuator import schema as S
from valuator.operators import price_index, split
from valuator.plans import ingest


def test_merging_again_changes_nothing(spark, sf0001, tmp_path):
    first, again = str(tmp_path / "first"), str(tmp_path / "again")
    report = ingest.merge_sales_exports(spark, sf0001, first)
    assert {r["status"] for r in report.select("status").distinct().collect()} <= {"kept", "replaced", "added"}
    spark.read.parquet(f"{first}/sales").write.parquet(f"{tmp_path}/next/house_sales.parquet")
    spark.read.parquet(f"{sf0001}/sale_csv_lines.parquet").write.parquet(f"{tmp_path}/next/sale_csv_lines.parquet")
    ingest.merge_sales_exports(spark, f"{tmp_path}/next", again)
    before, after = (spark.read.parquet(f"{p}/sales").fillna(-1.0) for p in (first, again))
    assert before.columns == [*S.SALES_COLUMNS, "loaded_at"]
    assert before.exceptAll(after).count() == 0 and after.exceptAll(before).count() == 0
    lines, set_aside = ingest.csv_scan(spark, sf0001), spark.read.parquet(f"{first}/quarantine")
    assert set_aside.count() == lines.where(F.col("id").isNull() | ingest.exports.sale_date().isNull()).count() > 0
    assert set_aside.where("file_name is null or line_no is null or reason is null").count() == 0


def test_index_of_a_few_houses(spark):
    rows = [
        (1, "20210105T000000", 200.0, 1),
        (1, "20210305T000000", 999.0, 1),
        (1, "20210305T000000", 220.0, 2),  # a correction
        (2, "20210306T000000", 100.0, 1),
        (2, "20210307T000000", 150.0, 1),  # the same month: no pair
        (2, "20210401T000000", 300.0, 1),
        (3, "20200101T000000", 0.0, 1),
        (4, "20220101T000000", 10.0, 1),
        (4, "20220201T000000", 20.0, 1),
    ]
    frame = spark.createDataFrame(rows, "id long, date string, price double, loaded_at long")
    found = price_index.fit_levels([tuple(r) for r in price_index.month_pairs(frame).collect()])
    day = dt.date
    want = [(day(2021, 1, 1), 1, 100.0), (day(2021, 3, 1), 2, 110.0), (day(2021, 4, 1), 1, 220.0), (day(2022, 1, 1), 1, None), (day(2022, 2, 1), 1, None)]
    assert [(m, n, i and round(i, 9)) for m, n, i in found] == want
    assert price_index.fit_levels([]) == []


def test_levels_are_least_squares():
    rng = np.random.default_rng(1)
    moves = [(a, b, 1, float(rng.normal())) for a in range(9) for b in range(a + 1, 9)]
    design = np.array([[(m == b) - (m == a) for m in range(1, 9)] for a, b, _, _ in moves], float)
    want = np.linalg.lstsq(design, np.array([m[3] for m in moves]), rcond=None)[0]
    assert [math.log(i / 100) for _, _, i in price_index.fit_levels(moves)] == pytest.approx([0.0, *want])
