"""Fitted statistics depend only on the rows they are fitted on."""

from __future__ import annotations

from pyspark.sql import functions as F

from valuator.operators import features as feat
from valuator.operators import split
from valuator.operators import training as tr
from valuator.operators.ranking import MeanTargetRanker
from valuator.plans import exploration


def _ranks(df):
    model = MeanTargetRanker().fit(df)
    return {r["zipcode"]: (r["zipcode_price_rank"], r["mean_label"]) for r in model.ranks.collect()}


def test_rank_flag_adds_the_rank_as_nineteenth_input():
    assert len(feat.model_inputs()) == 18
    assert feat.model_inputs(with_rank=True)[-1] == "zipcode_price_rank" and len(feat.model_inputs(True)) == 19


def test_held_out_labels_do_not_change_training_fits(spark, sf0001):
    sales = exploration.sales(spark, sf0001)
    changed = sales.withColumn("price", F.when(split.is_holdout("id"), F.lit(1e9)).otherwise(F.col("price")))
    assert _ranks(split.training_rows(sales)) == _ranks(split.training_rows(changed))


def test_validation_fold_labels_do_not_reach_its_ranks(spark, sf0001):
    rows = tr.labelled_training_rows(exploration.sales(spark, sf0001))
    for fold in range(3):
        changed = rows.withColumn("price", F.when(F.col(tr.FOLD) == fold, F.lit(1.0)).otherwise(F.col("price")))
        fitted_on = lambda df: df.where(F.col(tr.FOLD) != fold)
        assert _ranks(fitted_on(rows)) == _ranks(fitted_on(changed))


def test_featurize_with_rank_packs_nineteen_inputs(spark, sf0001):
    from valuator.plans import featurize

    row = featurize.featurize_fit_with_rank(spark, sf0001).first()
    assert len(row["vector"]) == 19 and len(row["features"]) == 13
