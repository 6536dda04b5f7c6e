"""Forests that are grown and kept in parts."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import functions as F

from valuator.operators import training as tr
from valuator.operators.large_forest import LargeForestModel, LargeForestRegressor


@pytest.fixture(scope="module")
def rows(spark):
    """1,200 rows of three inputs, of which the label follows two."""
    rng = np.random.default_rng(3)
    x = rng.integers(0, 30, (1200, 3)).astype(float)
    frame = spark.createDataFrame([(i, *map(float, r), float(10 * r[0] + r[1] ** 2)) for i, r in enumerate(x)], "id int, a double, b double, c double, price double")
    return VectorAssembler(inputCols=["a", "b", "c"], outputCol="features").transform(frame).repartition(3, "id").sortWithinPartitions("id").persist()


def _forest(rows, **params) -> LargeForestModel:
    return LargeForestRegressor(labelCol="price", **{"numTrees": 4} | params).fit(rows)


def _predicted(model, rows) -> dict:
    return {r["id"]: r["prediction"] for r in model.transform(rows).collect()}


def test_trees_do_not_depend_on_how_they_are_cut_into_parts(rows):
    whole, parts = _forest(rows), _forest(rows, taskRows=60)
    assert not whole.splits and len(parts.splits) > 20 and parts.subtrees.count() > 20
    assert whole.tree_sizes() == parts.tree_sizes()
    assert _predicted(parts, rows) == pytest.approx(_predicted(whole, rows))
    assert np.allclose(whole.tree_importances(), parts.tree_importances())


def test_one_split_is_the_best_of_all(rows):
    model = _forest(rows.select("price", F.expr("features")), numTrees=1, maxDepth=1, subsamplingRate=8.0)
    tree = model.subtrees.first()
    assert model.tree_sizes() == [(0, 1, 3)]
    used, cut = np.frombuffer(tree["feature"], np.int8)[0], model.thresholds[0][np.frombuffer(tree["cut"], np.uint8)[0]]
    found = rows.toPandas()
    x, y = found["abc"[used]], found["price"]
    error = {c: sum(((p - p.mean()) ** 2).sum() for p in (y[x <= c], y[x > c])) for c in range(29)}
    assert error[int(cut)] <= 1.05 * min(error.values())  # the sample's best cut, measured on all rows
    left, right = np.frombuffer(tree["value"])
    assert left == pytest.approx(y[x <= cut].mean(), rel=0.05) and right == pytest.approx(y[x > cut].mean(), rel=0.05)


def test_first_trees_are_the_smaller_forest_and_survive_saving(rows, tmp_path):
    small, large = _forest(rows, numTrees=2), _forest(rows, taskRows=200)
    large.write().save(f"{tmp_path}/forest")
    saved = LargeForestModel.load(f"{tmp_path}/forest")
    assert _predicted(saved, rows) == _predicted(large, rows)
    first = {r["id"]: r["two"] for r in saved.transform_sizes(rows, {"two": 2, "four": 4}).collect()}
    assert first == pytest.approx(_predicted(small, rows))


@pytest.fixture
def in_parts(monkeypatch):
    """Even forests of few rows are kept in parts."""
    monkeypatch.setattr(tr, "DRIVER_DRAWS", 1000)
