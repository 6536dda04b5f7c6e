"""Metrics and profile tables on small hand-built rows."""

from __future__ import annotations

import math

from pyspark.ml.feature import Imputer

from valuator.operators import profile


def test_imputer_truncates_integer_means(spark):
    df = spark.createDataFrame([(1, 1.0), (2, 2.0), (2, float("nan")), (None, None)], "i int, d double")
    out = Imputer(inputCols=["i", "d"], outputCols=["i", "d"], strategy="mean").fit(df).transform(df).collect()
    assert out[3]["i"] == 1 and math.isclose(out[3]["d"], 1.5) and math.isclose(out[2]["d"], 1.5)


def test_column_profile_counts(spark):
    df = spark.createDataFrame([(0.0, 1), (float("nan"), None), (None, 0), (4.0, 3)], "x double, n int")
    rows = {r["column_name"]: r for r in profile.column_profile(df, ["x", "n"]).collect()}
    assert (rows["x"]["nulls"], rows["x"]["nans"], rows["x"]["zeros"], rows["x"]["max_value"], rows["x"]["mean_value"]) == (1, 1, 1, 4.0, 2.0)
    assert (rows["n"]["nulls"], rows["n"]["nans"], rows["n"]["zeros"], rows["n"]["min_value"]) == (1, 0, 1, 0.0)


def test_quartiles_are_labels_and_ordered(spark):
    rows = [(1, float(v)) for v in range(1, 101)] + [(2, float("nan")), (None, 5.0)]
    out = profile.approx_quartiles(spark.createDataFrame(rows, "zipcode int, price double")).collect()
    assert len(out) == 1
    r = out[0]
    assert r["labelled"] == 100 and r["p25"] <= r["p50"] <= r["p75"]
    assert abs(r["p50"] - 50) <= 2


def test_distinct_estimate_never_exceeds_rows(spark):
    rows = [(1, i % 40) for i in range(200)] + [(None, 1), (None, 1)]
    out = {r["zipcode"]: r for r in profile.approx_distinct_per_key(spark.createDataFrame(rows, "zipcode int, id long")).collect()}
    assert out[1]["rows"] == 200 and abs(out[1]["houses"] - 40) <= 4
    assert out[None]["rows"] == 2 and out[None]["houses"] == 1
