"""Mean-label ranks: order, ties, nulls, unseen keys, persistence and partition independence."""

from __future__ import annotations

import tempfile
from collections import defaultdict

from valuator.operators.ranking import MeanTargetRanker, MeanTargetRankModel, fit_mean_ranks

SCHEMA = "k int, y double"


def _ranker():
    return MeanTargetRanker(inputCol="k", labelCol="y", outputCol="rank")


def _ranks(model):
    return {r["k"]: r["rank"] for r in model.ranks.collect()}


def test_order_ties_and_unlabelled_last(spark):
    df = spark.createDataFrame([(1, 10.0), (1, 30.0), (2, 20.0), (3, 50.0), (4, None), (5, float("nan")), (6, 20.0)], SCHEMA)
    assert _ranks(_ranker().fit(df)) == {3: 0, 1: 1, 2: 2, 6: 3, 4: 4, 5: 5}


def test_null_keys_are_not_ranked_and_unseen_keys_get_null(spark):
    train = spark.createDataFrame([(1, 10.0), (None, 99.0), (2, 5.0)], SCHEMA)
    model = _ranker().fit(train)
    assert _ranks(model) == {1: 0, 2: 1}
    applied = model.transform(spark.createDataFrame([(9, 1.0), (None, 2.0), (1, 3.0), (1, 3.0)], SCHEMA))
    assert applied.columns == ["k", "y", "rank"]
    assert sorted((r["k"] or 0, r["rank"] if r["rank"] is not None else -1) for r in applied.collect()) == [
        (0, -1), (1, 0), (1, 0), (9, -1)
    ]


def test_ranks_do_not_depend_on_partitioning(spark):
    rows = [(k % 97, float((k * 7919) % 1000)) for k in range(3000)]
    df = spark.createDataFrame(rows, SCHEMA)
    one = _ranks(_ranker().fit(df.repartition(1)))
    many = _ranks(_ranker().fit(df.repartition(13)))
    assert one == many
    assert sorted(one.values()) == list(range(97))


def test_save_and_load_estimator_and_model(spark):
    root = tempfile.mkdtemp(prefix="rank-")
    _ranker().write().save(f"{root}/est")
    est = MeanTargetRanker.load(f"{root}/est")
    assert est.getInputCol() == "k"
    df = spark.createDataFrame([(1, 10.0), (None, 3.0), (2, 20.0)], SCHEMA)
    model = est.fit(df)
    model.write().save(f"{root}/model")
    loaded = MeanTargetRankModel.load(f"{root}/model")
    assert _ranks(loaded) == _ranks(model) == {2: 0, 1: 1}
    assert loaded.getOutputCol() == "rank"


def test_numbering_across_partitions_equals_a_plain_sort(spark):
    rows = [(k % 997, float((k * 7919) % 1000)) for k in range(20000)] + [(None, 1.0), (5000, None)]
    labels = defaultdict(list)
    for k, y in rows[:-2]:
        labels[k].append(y)
    order = sorted(labels, key=lambda k: (-sum(labels[k]) / len(labels[k]), k)) + [5000]
    ranks, count = fit_mean_ranks(spark.createDataFrame(rows, SCHEMA).repartition(7), "k", "y", "rank")
    assert count == 998
    assert {r["k"]: r["rank"] for r in ranks.collect()} == {k: rank for rank, k in enumerate(order)}


def test_a_table_without_keys_has_no_ranks(spark):
    ranks, count = fit_mean_ranks(spark.createDataFrame([(None, 1.0)], SCHEMA), "k", "y", "rank")
    assert (count, ranks.count()) == (0, 0)
