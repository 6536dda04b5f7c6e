"""The benchmark search against a plain scan that scores every item on every passage."""

from __future__ import annotations

import math
import random
from collections import Counter

import pyarrow as pa

from valuator.llm import decontamination
from valuator.llm.decontamination import build_index, find_leaks
from valuator.llm.wordbytes import split_words

WORDS = ["".join(random.Random(i).choices("bcdfglmnprst", k=2 + i % 5)) + "aeiou"[i % 5] for i in range(400)]


def _text(rng: random.Random, count: int) -> str:
    return " ".join(WORDS[min(int(rng.paretovariate(0.6)), 400) - 1] for _ in range(count))


def _made_up() -> tuple[list[tuple], list[tuple]]:
    """Items and texts made up for the test; some texts hold an item, whole, changed or in two parts."""
    rng = random.Random(11)
    items = [(i, _text(rng, rng.randint(1, 60)), _text(rng, rng.randint(0, 9))) for i in range(150)]
    texts = [(1000, None), (1001, ""), (1002, "one"), (None, _text(rng, 50)), (1003, _text(rng, 9000))]
    for i, question, answer in items[::3]:
        changed = [w if rng.random() > 0.08 else "changed" for w in question.split()]
        for whole in ([question, answer], [*changed, answer], [question, _text(rng, 12), answer]):
            texts.append((i, " ".join([_text(rng, rng.randint(0, 90)), *whole, _text(rng, rng.randint(0, 90))])))
    return items, [*texts, texts[-1]]


def _shingles(words: list[str], size: int) -> set[tuple]:
    return {tuple(words[k : k + size]) for k in range(len(words) - size + 1)}


def _plain_scan(items: list[tuple], texts: list[tuple]) -> list[tuple]:
    """(doc_id, item_id, rounded best score) of each verified match, without any index."""
    parts = sorted((([q.split(), a.split(), q.split() + a.split()], i) for i, q, a in items), key=lambda p: (len(p[0][2]), p[1]))
    spread = Counter(w for p, _ in parts for w in set(p[2]))
    mean = sum(len(p[2]) for p, _ in parts) / len(parts)
    found = []
    for doc_id, text in texts:
        words = (text or "").split()
        for at, (own, item_id) in enumerate(parts):
            weights = {}
            for word, times in Counter(own[2]).items():
                rarity = math.log1p((len(parts) - spread[word] + 0.5) / (spread[word] + 0.5))
                weights[word] = rarity * times * 2.2 / (times + 1.2 * (0.25 + 0.75 * len(own[2]) / mean))
            step, best = len(parts[min(at // 32 * 32 + 31, len(parts) - 1)][0][2]), 0.0
            for begin in range(0, max(step, len(words) - step) if words else 0, step):
                passage = words[begin : begin + 2 * step]
                score = sum(weights.get(w, 0) for w in set(passage)) / sum(weights.values())
                if score < 0.7 or score <= best:
                    continue
                shares = []
                for part in own:
                    size = min(5, max(1, (len(part) + 1) // 6))
                    wanted = _shingles(part, size)
                    shares.append(len(wanted & _shingles(passage, size)) / len(wanted) if wanted else 1.0)
                if shares[2] >= 0.8 or min(shares[:2]) >= 0.8:
                    best = score
            if best:
                found.append((doc_id or -1, item_id, round(best, 3)))
    return sorted(found)


def test_search_equals_a_scan_of_all_passages(spark):
    items, texts = _made_up()
    frame = spark.createDataFrame([(*t, "x") for t in texts], "doc_id long, text string, item_id string").repartition(3)
    leaks = find_leaks(frame, spark.createDataFrame(items, "item_id long, question string, answer string"))
    want = _plain_scan(items, texts)
    assert len(want) > 150
    assert sorted((r["doc_id"] or -1, r["item_id"], round(r["score"], 3)) for r in leaks.collect()) == want


def test_search_in_small_steps_finds_the_same(monkeypatch):
    items, texts = _made_up()
    index = build_index([dict(zip(("item_id", "question", "answer"), i, strict=True)) for i in items], 0.7)

    def search() -> list[dict]:
        chunks = split_words(pa.array([t for _, t in texts]), lower=True, bare=True)
        return [decontamination._leaks(index, words.hashes(), words.first, 0.7, 0.8) for _, words in chunks]

    whole = search()
    monkeypatch.setattr(decontamination, "STEP_POSTINGS", 500)
    assert sum(map(len, whole)) > 150 and search() == whole
