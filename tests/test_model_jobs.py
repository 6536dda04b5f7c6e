"""Model jobs: chosen inputs, estimators, promotion, backtests and explanations."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from valuator import schema as S
from valuator.operators import features as feat
from valuator.operators import split
from valuator.operators import training as tr
from valuator.plans import exploration, featurize
from valuator.plans.requests import warnings_by_key


@pytest.fixture(scope="module")
def small(spark, sf0001, tmp_path_factory):
    """A folder with a third of the smallest sales table, so that forests are quick to fit."""
    folder = str(tmp_path_factory.mktemp("sales"))
    exploration.sales(spark, sf0001).where("id % 3 = 0").coalesce(1).write.parquet(f"{folder}/house_sales.parquet")
    return folder


def _prices(model, rows) -> list:
    return sorted((r["id"], r["prediction"]) for r in tr.predict(model, rows, ["id"]).collect())


def test_feature_stages_on_a_few_rows(spark, tmp_path):
    base = {f.name: None for f in S.SALES_SCHEMA.fields}
    rng = np.random.default_rng(5)
    rows = []
    for i in range(1, 41):
        numbers = {c: float(rng.integers(1, 50)) for c in S.DOUBLE_ATTRIBUTES} | {c: int(rng.integers(1, 9)) for c in S.INT_ATTRIBUTES}
        rows.append(base | numbers | {"id": i, "date": "20200105T000000", "price": float(i), "yr_built": 1990 + i % 20, "yr_renovated": 0})
    rows[4] |= {"bedrooms": None, "grade": None, "date": "never"}  # id 5 is held out
    rows[9]["floors"] = float("nan")
    frame = spark.createDataFrame([tuple(r.values()) for r in rows], S.SALES_SCHEMA).withColumn("loaded_at", F.timestamp_seconds("id"))
    frame.coalesce(1).write.parquet(f"{tmp_path}/house_sales.parquet")
    base_dir, train = str(tmp_path), [r for r in rows if r["id"] % 5]
    held = {r["id"]: r for r in featurize.impute_apply(spark, base_dir).collect()}
    assert held[5]["bedrooms"] == pytest.approx(np.mean([r["bedrooms"] for r in train]))
    assert held[5]["grade"] == int(np.mean([r["grade"] for r in train])) and held[5]["construction_age"] == int(np.mean([2020 - r["yr_built"] for r in train]))
    assert held[15]["bedrooms"] == rows[14]["bedrooms"] and not np.isnan(held[10]["floors"])
    vectors = {r["id"]: r["vector"] for r in featurize.vector_assemble(spark, base_dir).collect()}
    assert np.isnan(vectors[5][0]) and vectors[1][:16] == [rows[0][c] for c in S.MODEL_INPUTS[:16]] and vectors[1][16:] == [2020 - rows[0]["yr_built"]] * 2
    whole = {r["id"]: r for r in featurize.featurize_fit(spark, base_dir).collect()}
    inputs = np.array([whole[r["id"]]["vector"] for r in train])
    spread = inputs.std(axis=0, ddof=1)
    for i in (1, 5, 10):
        scaled = np.divide(np.array(whole[i]["vector"]) - inputs.mean(axis=0), spread, out=np.zeros(18), where=spread > 0)
        assert np.allclose(whole[i]["scaled"], scaled)
        assert np.sum(np.square(whole[i]["features"])) <= np.sum(scaled**2) * (1 + 1e-9)
    assert [r["feature"] for r in exploration.feature_select(spark, base_dir).orderBy("position").collect()] == S.MODEL_INPUTS


def test_unread_ranks_are_not_fitted(spark, sf0001):
    model = feat.fit_feature_pipeline(exploration.sales(spark, sf0001), k=None)
    assert not [s for s in model.stages if isinstance(s, feat.MeanTargetRankModel)]
