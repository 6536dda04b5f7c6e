"""The tree learner behind the forest, against a brute-force split search."""

from __future__ import annotations

import math

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import functions as F

from valuator.operators import split
from valuator.plans import exploration


def test_one_split_on_grade_matches_exhaustive_search(spark, sf0001):
    rows = split.labelled(exploration.sales(spark, sf0001)).where(F.col("grade").isNotNull())
    data = VectorAssembler(inputCols=["grade"], outputCol="features").transform(rows.withColumn("grade", F.col("grade").cast("double")))
    forest = RandomForestRegressor(
        labelCol="price", numTrees=1, maxDepth=1, bootstrap=False, subsamplingRate=1.0, featureSubsetStrategy="all", seed=1
    ).fit(data.select("features", "price"))
    tree = forest.trees[0]
    pdf = rows.select("grade", "price").toPandas()
    levels = sorted(pdf["grade"].unique())
    best = None
    for lo, hi in zip(levels, levels[1:]):
        threshold = (lo + hi) / 2
        left, right = pdf[pdf["grade"] <= threshold]["price"], pdf[pdf["grade"] > threshold]["price"]
        sse = ((left - left.mean()) ** 2).sum() + ((right - right.mean()) ** 2).sum()
        if best is None or sse < best[0]:
            best = (sse, threshold, left.mean(), right.mean())
    threshold, left_mean, right_mean = (float(v) for v in best[1:])
    # The fitted stump predicts the left mean just below the threshold and the right mean above it.
    probe = spark.createDataFrame([(threshold - 0.25,), (threshold + 0.25,)], "grade double")
    preds = [r["prediction"] for r in forest.transform(VectorAssembler(inputCols=["grade"], outputCol="features").transform(probe)).collect()]
    assert tree.depth == 1
    assert math.isclose(preds[0], left_mean, rel_tol=1e-9) and math.isclose(preds[1], right_mean, rel_tol=1e-9)
