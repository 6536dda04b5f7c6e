"""Feature stages and forests on the smallest tables: numerics, quality floors and round trips."""

from __future__ import annotations

import math

import numpy as np
from pyspark.ml.functions import vector_to_array
from pyspark.sql import functions as F

from valuator.operators import features as feat
from valuator.operators import split
from valuator.operators import training as tr
from valuator.plans import exploration, featurize
from valuator.plans.requests import requests
from valuator.operators import validation


def test_components_match_numpy(spark, sf0001):
    train = split.training_rows(exploration.sales(spark, sf0001))
    model = feat.fit_feature_pipeline(train, k=13)
    scaled = np.array(
        [r[0] for r in feat.apply_skipping_unused_rank(model, train).select(vector_to_array(feat.SCALED)).collect()]
    )
    values, vectors = np.linalg.eigh(np.cov(scaled, rowvar=False))
    order = np.argsort(values)[::-1]
    values, vectors = values[order], vectors[:, order]
    pcs = {r["component"]: r for r in featurize.pca_fit(spark, sf0001).collect()}
    for j in range(13):
        assert math.isclose(pcs[j + 1]["explained_share"], values[j] / values.sum(), rel_tol=1e-6, abs_tol=1e-9)
    # The first component is well separated: equal up to sign.
    first = np.array(pcs[1]["loadings"])
    assert min(np.abs(first - vectors[:, 0]).max(), np.abs(first + vectors[:, 0]).max()) < 1e-6


def test_cumulative_variance_ends_at_one(spark, sf0001):
    rows = sorted(featurize.cumulative_variance(spark, sf0001).collect(), key=lambda r: r["component"])
    assert len(rows) == 18 and math.isclose(rows[-1]["cumulative"], 1.0)
    k = featurize.choose_pca_k(spark, sf0001).first()
    assert rows[k["k"] - 1]["cumulative"] >= 0.95 and (k["k"] == 1 or rows[k["k"] - 2]["cumulative"] < 0.95)


def test_projection_never_grows_the_norm(spark, sf0001):
    df = featurize.pca_project(spark, sf0001)
    scaled = featurize.scale_apply(spark, sf0001)
    joined = df.join(scaled, ["id", "loaded_at"]).select(
        F.aggregate("features", F.lit(0.0), lambda a, x: a + x * x).alias("f"),
        F.aggregate("scaled", F.lit(0.0), lambda a, x: a + x * x).alias("s"),
    )
    assert joined.where("f > s * (1 + 1e-9) + 1e-9").count() == 0


def test_scoring_plan_has_no_shuffle_or_python(spark, sf0001, capsys):
    from valuator.plans import registry

    model = registry.load_or_train_price_model(spark, exploration.sales(spark, sf0001))
    plan_df = tr.predict(model, validation.validate_requests(requests(spark, sf0001)), ["request_id", "seq", "id", "warnings"])
    plan_df.explain(mode="formatted")
    plan = capsys.readouterr().out
    assert "Exchange" not in plan and "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan
