"""Conversation tree, periodic runs and quality ranking, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import random
from collections import defaultdict

import numpy as np
import pytest

from valuator.llm.conversation_trie import conversation_trie
from valuator.llm.periodic_runs import find_periodic_runs, longest_run, runs_of_words
from valuator.llm.quality_ranking import CUT, SHAPES, fit_quality, score_quality
from valuator.llm.wordbytes import mix

TURNS = "conv_id long, turn long, role string, text string, depth string, a string"  # two clash with names used inside


def _tree(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    """Every node by a plain walk over all prefixes."""
    members, ends = defaultdict(list), defaultdict(list)
    for c, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].append(c)
        ends[tuple(turns)].append(str(c))
    out = set()
    for node, own in members.items():
        below = [m for m in members if m[: len(node)] == node]
        leaves = sum(not any(len(x) == len(m) + 1 and x[: len(m)] == m for x in below) for m in below)
        saved = sum((len(members[m]) - 1) * len(m[-1][1].encode()) for m in below if m)
        children = sum(len(m) == len(node) + 1 for m in below)
        digest = hashlib.sha256(",".join(ends.get(node, [])).encode()).hexdigest()
        out.add((own[0], len(node), members[node[:-1]][0] if node else None, len(own), children, leaves, saved, digest))
    return out


def test_tree_equals_a_walk_over_all_prefixes(spark):
    rng = random.Random(2)
    talks = {i: [("user", rng.choice(["hi", "é?", ""])) for _ in range(rng.randint(1, 4))] for i in range(0, 60, 2)}
    talks[7] = [("user", f"turn {i % 3}") for i in range(150)]  # spans partitions
    talks[9] = talks[7][:100] + [("user", "bye")]
    rows = [(c, i, role, text or None, "x", "x") for c, turns in talks.items() for i, (role, text) in enumerate(turns)]
    rng.shuffle(rows)
    frame = spark.createDataFrame([*rows, (None, 1, "user", "no id", "x", "x")], TURNS).repartition(3)
    more = spark.createDataFrame([(101,), (2,), (None,)], "conv_id long")
    got = [tuple(r) for r in conversation_trie(frame, more).collect()]
    want = _tree({**talks, 101: []})
    assert len(got) == len(want) and set(got) == want


def test_tree_orders_turns_without_a_number_first(spark):
    rows = [(1, 0, "b", "last"), (1, None, "b", "x"), (1, None, None, "y"), (1, None, "b", "x"), (1, 0, "a", "z")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    order = [("", "y"), ("b", "x"), ("b", "x"), ("a", "z"), ("b", "last")]
    twin = spark.createDataFrame([(2, i, role, text) for i, (role, text) in enumerate(order)], frame.schema)
    assert {r["n_convs"] for r in conversation_trie(frame.union(twin)).collect()} == {2}
    assert conversation_trie(frame.limit(0)).count() == 0


def _runs(words: list, shortest: int) -> set[tuple[int, int, int]]:
    found: dict = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            if end + period - start >= max(shortest, 2 * period):
                found.setdefault((start, end + period), period)
            start = end + 1
    return {(*span, period) for span, period in found.items()}


@pytest.mark.parametrize("shortest", [1, 12])
def test_runs_equal_a_search_of_every_period(shortest):
    rng = random.Random(shortest)
    for _ in range(1500):
        words: list = []
        while len(words) < rng.randint(0, 70):
            root = [rng.randrange(rng.choice([1, 2, 3])) for _ in range(rng.randint(1, 12))]
            words += (root * rng.randint(1, 5))[: rng.randint(1, 40)]
        found = runs_of_words(mix(np.array(words, np.uint64) + np.uint64(9)), shortest)
        assert {tuple(r) for r in found.tolist()} == _runs(words, shortest)


def test_collapsed_texts_keep_one_round(spark):
    once = "one two three four five"
    texts = {1: f"start {' '.join([once] * 4)} end", 2: None, 3: "", 4: "x " * 11, 5: "y\n" * 12, 6: " ".join(map(str, range(50_000)))}
    frame = spark.createDataFrame([(i, t, "x") for i, t in texts.items()], "doc_id long, text string, runs string")
    found = {r["doc_id"]: r for r in find_periodic_runs(frame).withColumn("best", longest_run()).collect()}
    assert found[1]["collapsed"] == f"start {once} end" and tuple(found[1]["best"]) == (1, 20, 5)
    assert (found[2]["runs"], found[2]["collapsed"], found[2]["best"], found[3]["n_words"]) == ([], "", None, 0)
    assert found[4]["runs"] == [] and found[5]["collapsed"] == "y" and found[6]["collapsed"] == texts[6]
    assert find_periodic_runs(frame.limit(0)).count() == 0


def test_runs_stay_within_their_text(spark):
    frame = spark.createDataFrame([(i % 2, "a b a b a b") for i in range(8)], "doc_id long, text string").coalesce(1)
    assert all(r["runs"] == [] for r in find_periodic_runs(frame).collect())


def test_unseen_documents_are_ranked_by_preference(spark):
    def text(i: int, good: bool) -> str:
        rng = random.Random(i)
        words = ["".join(rng.choice(["ta", "ri", "né"]) for _ in range(rng.randint(1, 4))) for _ in range(rng.randint(20, 90))]
        return " ".join(w if good or rng.random() < 0.5 else w + "!!" for w in words) + "."

    schema = "doc_id long, text string, score string"
    docs = spark.createDataFrame([(i, text(i, i % 5 > 0), "x") for i in range(400)], schema)
    labels = spark.createDataFrame([(i, int(i % 5 > 0)) for i in range(400)] + [(None, 1), (3, None), (9999, 0)], "doc_id long, good int")
    model = fit_quality(docs, labels)
    new = spark.createDataFrame([(i, text(i, i % 2 > 0), "x") for i in range(1000, 1100)] + [(1, None, "x"), (2, "", "x"), (None, "one", "x")], schema)
    scores = {r["doc_id"]: r["score"] for r in score_quality(new, model).collect()}
    assert all((scores[i] >= CUT) == (i % 2 > 0) for i in range(1000, 1100))
    assert len(scores) == 103 and all(0 <= s <= 1 for s in scores.values()) and scores[1] == scores[2]
    one_class = fit_quality(docs, labels.where("good = 1"))
    assert {round(r["score"], 9) for r in score_quality(new, one_class).collect()} == {CUT}
    assert score_quality(new.limit(0), model).count() == 0


def test_every_label_counts_in_the_quality_model(spark):
    # Made-up texts: only the last few good ones are written in capitals, and few documents fit into a group.
    kinds = {0: "ab!! cd!!", 1: "ab cd", 2: "AB CD"}
    kind = lambda i: 2 if i >= 392 else i % 2
    docs = spark.createDataFrame([(i, " ".join([kinds[kind(i)]] * (3 + i % 7))) for i in range(400)], "doc_id long, text string")
    labels = spark.createDataFrame([(i, int(kind(i) > 0)) for i in range(400)], "doc_id long, good int")
    models = [fit_quality(docs, labels.where(f"doc_id < {end}"), group_documents=50) for end in (392, 400)]
    capitals = [np.abs(m.weights[:SHAPES]) > 0.01 for m in models]
    assert (capitals[1] & ~capitals[0]).sum() == 1
    scores = {r["doc_id"]: r["score"] for r in score_quality(docs, models[1]).collect()}
    assert all((scores[i] >= CUT) == (kind(i) > 0) for i in range(400))
