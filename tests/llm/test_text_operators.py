"""Each text operator against a plain version of the same rule, on small rows made up for the tests."""

from __future__ import annotations

import math
import os
import random
import re
import zlib
from collections import Counter
from itertools import pairwise

import numpy as np
import pytest
import tiktoken

from corpus_pipeline import drop_benchmark_leaks, drop_toxic, keep_one_of_each_group
from valuator.llm import text_model
from valuator.llm.compressed_ids import TOKENIZER, read_token_ids, write_token_ids
from valuator.llm.decontamination import find_leaks
from valuator.llm.huffman import Code, code_lengths
from valuator.llm.near_duplicates import near_duplicate_classes
from valuator.llm.repeated_passages import remove_repeats
from valuator.llm.secret_scan import find_secrets, redact
from valuator.llm.text_model import score_texts
from valuator.llm.toxicity import fit_toxicity, score_toxicity
from valuator.llm.url_filter import judge_urls
from valuator.llm.vector_search import top_matches
from valuator.llm.word_encoding import RANKS, SPLIT, decode_documents, encode_documents, token_bytes

# "key", "ids", "score", "band" and "bucket" clash with names the operators use inside.
SCHEMA = "doc_id long, text string, key string, ids string, score string, band string, bucket string"


def _words(seed: int, count: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choice(["ta", "ri", "mo", "ke", "né", "su"]) for _ in range(rng.randint(1, 4))) for _ in range(count))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    shared = _words(1, 60)
    return {
        1: None,
        2: "",
        3: "one",
        4: shared,
        5: shared,
        6: _words(2, 40) + "\n" + shared + " " + _words(3, 20),
        7: _words(4, 200) + " end",
        8: _words(4, 200) + " stop",
        9: " ".join(["again"] * 80),
        10: _words(5, 30_000),
        11: " \t\n",
    }


@pytest.fixture(scope="module")
def documents(spark, texts):
    return spark.createDataFrame([(i, t, *["x"] * 5) for i, t in texts.items()], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def test_codes_are_short_enough_and_decode():
    rng = np.random.default_rng(3)
    for symbols in (1, 2, 700):
        counts = rng.zipf(1.2, symbols).clip(1, 10**9)
        lengths = code_lengths(counts, 12)
        assert lengths.max() <= 12 and (0.5**lengths).sum() <= 1
        ids = rng.integers(0, symbols, 5000)
        code = Code(lengths)
        assert (code.decode(*code.encode(ids), len(ids)) == ids).all()


def test_stored_ids_equal_the_tokenizers(spark, documents, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER)
    library = Tokenizer.from_file(path)
    with open(path, encoding="utf-8") as file:
        write_token_ids(documents, str(tmp_path / "ids"), file.read())
    found, start = {r["doc_id"]: r for r in read_token_ids(spark, str(tmp_path / "ids")).collect()}, 0
    for doc_id, text in sorted(texts.items()):
        want = [*library.encode(text or "", add_special_tokens=False).ids, 2]
        assert (found[doc_id]["start"], found[doc_id]["ids"]) == (start, want)
        start += len(want)


def test_byte_bpe_equals_the_library_and_decodes(spark, documents, texts, empty):
    ranks = dict(token_bytes(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS)))
    library = tiktoken.Encoding("test", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
    found = {r["doc_id"]: r for r in decode_documents(encode_documents(documents)).collect()}
    for doc_id, text in texts.items():
        assert found[doc_id]["ids"] == library.encode_ordinary(text or "")
        assert found[doc_id]["decoded"].decode() == (text or "")
    assert encode_documents(empty).count() == 0


def test_repeats_are_removed_as_by_counting_all_windows(documents, texts, empty):
    words = {i: (t or "").split() for i, t in texts.items()}
    counts = Counter(tuple(w[k : k + 35]) for w in words.values() for k in range(len(w) - 34))
    found = {r["doc_id"]: r for r in remove_repeats(documents).collect()}
    for doc_id, own in words.items():
        gone = {k + j for k in range(len(own) - 34) if counts[tuple(own[k : k + 35])] > 1 for j in range(35)}
        assert found[doc_id]["kept"] == " ".join(w for k, w in enumerate(own) if k not in gone)
        assert (found[doc_id]["n_words"], found[doc_id]["n_removed"]) == (len(own), len(gone))
    assert remove_repeats(empty).count() == 0


def test_near_duplicates_share_a_class(documents, empty):
    found = {r["doc_id"]: r["class_id"] for r in near_duplicate_classes(documents).collect()}
    assert found == {1: 1, 2: 1, 3: 3, 4: 4, 5: 4, 6: 6, 7: 7, 8: 7, 9: 9, 10: 10, 11: 1}
    assert near_duplicate_classes(empty).count() == 0


def test_repeated_lines_do_not_keep_near_duplicates_apart(spark):
    rows = []
    for i in range(0, 40, 2):
        text = _words(200 + i, 100)
        rows += [(i, text), (i + 1, text + (" " + " ".join(text.split()[-10:])) * 40)]
    found = near_duplicate_classes(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r["doc_id"]: r["class_id"] for r in found} == {i: i - i % 2 for i in range(40)}


def test_leaks_are_found_whole_and_clean_texts_are_not(spark, documents, texts, empty):
    items = [(1, _words(1, 60), ""), (2, _words(4, 30), _words(77, 8)), (3, "", None), (4, _words(90, 40), "")]
    items = spark.createDataFrame(items, "item_id long, question string, answer string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(documents, items).collect()}
    assert found == {(4, 1), (5, 1), (6, 1)}
    assert find_leaks(empty, items).count() == 0 and find_leaks(documents, items.limit(0)).count() == 0


def test_items_with_one_changed_word_are_found(spark):
    question, answer = _words(300, 30), _words(301, 4)
    words, rest = (question + " " + answer).split(), _words(302, 25)
    rows = [(i, " ".join([rest, *words[:i], "changed", *words[i + 1 :], rest])) for i in range(len(words))]
    rows.append((100, rest))
    items = spark.createDataFrame([(1, question, answer)], "item_id long, question string, answer string")
    found = {(r["doc_id"], r["item_id"]) for r in find_leaks(spark.createDataFrame(rows, "doc_id long, text string"), items).collect()}
    assert found == {(i, 1) for i in range(len(words))}


def test_known_and_random_secrets(spark, empty):
    # All credentials here are made up for the test.
    texts = {
        1: 'é Token: "abcDEF12345" and secret=short',
        2: "AKIA" + "Q7" * 8 + " AKIASHORT " + "0af3" * 8,
        3: "zK8qLw3Rt9XvB2nM5pYc7 and 123e4567-e89b-12d3-a456-426614174000",
        4: None,
        5: "averyveryverylongordinaryword",
    }
    frame = spark.createDataFrame([(i, t, *["x"] * 5) for i, t in texts.items()], SCHEMA)
    found = {r["doc_id"]: [tuple(s) for s in r["secrets"]] for r in find_secrets(frame).collect()}
    assert found == {1: [("assign", 2, 21)], 2: [("access", 0, 20), ("hex", 31, 63)], 3: [("entropy", 0, 21)], 4: [], 5: []}
    assert redact(texts[2]) == "[REDACTED] AKIASHORT [REDACTED]"
    assert find_secrets(empty).count() == 0


def test_sample_words_do_not_excuse_a_key_beside_them():
    # All credentials here are made up for the test.
    key = "zK8qLw3Rt9XvB2nM5pYc7"
    for before in ("your_key=", "files/example/", "placeholder-"):
        assert key not in redact(f"see {before}{key} here") and "[REDACTED]" in redact(before + key)
    for sample in ("zK8qLw3Rt9XvEXAMPLEKEY", "files/example/some-page_2024", "your_key_goes_here_1234"):
        assert redact(sample) == sample


def test_best_matches_equal_a_full_sort(spark):
    rng = random.Random(5)
    rows = [(i, [rng.choice([-0.5, 0.0, 0.25, 0.3]) for _ in range(6)]) for i in range(60)]
    rows += [(100, None), (101, [0.1, None]), (102, [float("nan")]), (103, [float("inf")]), (104, []), (None, [1.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    whole = {i: [int(np.floor(256 * x)) for x in v] + [0] * (6 - len(v)) for i, v in [*rows[:60], (104, [])]}
    want = set()
    for query in (0, 20, 104):
        scores = sorted((-sum(a * b for a, b in zip(whole[query], v, strict=True)), i) for i, v in whole.items() if i != query)
        want |= {(query, rank, i, -score) for rank, (score, i) in enumerate(scores[:5], 1)}
    assert {tuple(r) for r in top_matches(frame, frame.where("vec_id in (0, 20, 102, 104)")).collect()} == want
    assert top_matches(frame, frame.limit(0)).count() == 0


def test_query_rows_that_share_an_id_are_ranked_apart(spark):
    rows = [(i, [float(i), 1.0]) for i in range(10)] + [(0, [0.0, 1.0]), (0, [-1.0, 0.0])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = sorted((r["rank"], r["vec_id"]) for r in top_matches(frame, frame.where("vec_id = 0")).collect())
    assert found == sorted([(k, k) for k in range(1, 6)] * 3)


def test_rules_decide_urls_before_the_model(spark):
    urls = {
        1: "http://a.Example.NET/en/1",
        2: "https://example.net/fr/1?x=/en/",
        3: "ftp://www.example.com/de/#top",
        4: "http://notexample.com/de/1",
        5: "http://x.org/fr/2",
        6: None,
        7: "no scheme",
        8: "http://example.net",
    }
    pages = spark.createDataFrame(list(urls.items()), "page_id long, url string")
    found = {r["page_id"]: r for r in judge_urls(pages).collect()}
    assert [found[i]["rule"] for i in urls] == ["example.net/en/", "net/", "example.com/de/", None, "org/fr/", None, None, None]
    assert (found[1]["host"], found[2]["path"], found[8]["path"], found[6]["host"]) == ("a.example.net", "/fr/1", "", "")
    assert {found[i]["verdict"] for i in (1, 5)} == {"allow"} and {found[i]["verdict"] for i in (2, 3)} == {"block"}
    assert all(r["verdict"] in ("allow", "block") for r in found.values())
    assert judge_urls(pages.limit(0)).count() == 0


def test_toxic_sentences_are_learned_from_document_labels(spark, documents, empty):
    rows = [(i, _words(i, 30) + ". " + (_words(i + 5000, 2) + " grumblesnark. " if i % 4 == 0 else "") + _words(i + 999, 20) + ".", int(i % 4 == 0)) for i in range(400)]
    model = fit_toxicity(spark.createDataFrame(rows, "doc_id long, text string, toxic int"))
    new = [(1, _words(5000, 40) + ". Such a grumblesnark! " + _words(5001, 9)), (2, _words(5002, 60)), (3, None)]
    found = {r["doc_id"]: r for r in score_toxicity(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert found[1]["score"] > 0.5 > max(found[2]["score"], found[3]["score"])
    assert "grumblesnark" in found[1]["worst_sentence"] and found[2]["worst_sentence"] is None
    assert score_toxicity(documents, model).count() == 11
    assert score_toxicity(documents, fit_toxicity(empty.selectExpr("doc_id", "text", "1 as toxic"))).where("score > 0.5").count() == 0


def test_every_telling_word_is_used_and_copies_count_once(spark):
    rows = [(i, _words(i, 20) + (" grumblesnark" if i % 10 == 0 else ""), int(i % 10 == 0)) for i in range(300)]
    long = " ".join(f"{i:x}zq" for i in range(6000))
    schema = "doc_id long, text string, toxic int"
    model = fit_toxicity(spark.createDataFrame(rows + [(1000 + i, f"{long} {i}", 1) for i in range(40)], schema))
    new = spark.createDataFrame([(1, _words(5000, 20) + " grumblesnark"), (2, _words(5001, 20))], "doc_id long, text string")
    scores = {r["doc_id"]: r["score"] for r in score_toxicity(new, model).collect()}
    assert len(model.weights) > 6000 and scores[1] > 0.5 > scores[2]
    once, often = (fit_toxicity(spark.createDataFrame(rows + [(1000 + i, long, 1) for i in range(n)], schema)) for n in (1, 40))
    assert (once.slots == often.slots).all()


def test_model_comes_near_the_entropy_of_held_out_texts(spark, documents):
    frame = spark.createDataFrame([(i, _words(i, 80)) for i in range(300)], "doc_id long, text string")
    rows = score_texts(frame).collect()
    held = [r for r in rows if r["held_out"]]
    assert held and all(r["n_tokens"] == 81 for r in rows)
    entropy = np.log10(4) + 2.5 * np.log10(6)  # a word is one to four of six syllables
    assert sum(r["score"] for r in held) > -1.15 * entropy * sum(r["n_tokens"] for r in held)
    assert {r["doc_id"] for r in score_texts(documents).where("n_tokens = 1").collect()} == {1, 2, 11}


def test_model_beats_word_counts_where_words_follow_from_each_other(spark):
    rng, names, rows = random.Random(8), _words(12, 40).split(), []
    for i in range(300):
        at, text = rng.randrange(40), []
        for _ in range(80):
            text.append(names[at])
            at = (at + rng.choice([1, 7])) % 40
        rows.append((i, " ".join(text)))
    held = [r for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string")).collect() if r["held_out"]]
    assert sum(r["score"] for r in held) > 0.5 * sum(r["base_score"] for r in held)


def test_model_learns_from_every_training_document(spark, monkeypatch):
    monkeypatch.setattr(text_model, "FIRST_DOCUMENTS", 20)
    texts = {i: f"{_words(i, 40)} {i * 7919}" for i in range(400)}
    tokens = token_bytes(spark, os.path.join(os.environ["TOKENIZER_DIR"], text_model.RANKS))
    end, encoder = max(rank for _, rank in tokens) + 1, text_model._encoder(tokens)
    frame = spark.createDataFrame([(i, t, i % 4 == 0) for i, t in texts.items()], "doc_id long, text string, held_out boolean")
    model = text_model.fit_text_model(text_model._encode(frame, tokens, end), frame.where("not held_out"), tokens, end)
    counts = Counter(i for d, t in texts.items() if d % 4 for i in encoder.encode_ordinary(t))
    frequent = {i for i in range(end) if model.outputs[i] != text_model.OUTPUTS - 1}
    rare = {i: n for i, n in counts.items() if i not in frequent}
    assert rare and min(counts[i] for i in frequent if i < end) >= max(rare.values())
    assert model.followed.sum() == sum(rare.values())
    pairs = Counter(p for d, t in texts.items() if d % 4 for p in pairwise([end, *encoder.encode_ordinary(t), end]))
    (before, after), _ = pairs.most_common(1)[0]
    row = np.exp(model.attention.p["table"][model.inputs[before]])
    total = sum(n for (b, _), n in pairs.items() if b == before)
    assert abs(row[model.outputs[after]] * (total + 5) - pairs[before, after]) <= 5


def test_plain_score_equals_a_count_of_all_words(spark, documents, texts, empty):
    rows = [*texts.items(), (20, "Word word  other"), (20, "Word word  other"), (None, "word"), *((i, _words(i, 30)) for i in range(30, 60))]
    split = [(i, re.findall(r"[^ \t-\r]+", "".join(c.lower() if c < "\x7f" else c for c in t or ""))) for i, t in rows]
    held = [zlib.crc32(("" if i is None else str(i)).encode()) % 10 == 0 for i, _ in split]
    counts = Counter(w for (_, words), out in zip(split, held, strict=True) if not out for w in [*words, None])
    total = sum(counts.values()) + 0.1 * (len(counts) + 1)
    want = []
    for (i, words), out in zip(split, held, strict=True):
        score = sum(math.log10((counts[w] + 0.1) / total) for w in [*words, None])
        want.append((i or 0, out, len(words) + 1, sum(w in counts for w in [*words, None]), sum(counts.values()), round(score, 6)))
    frame = spark.createDataFrame([(i, t, "x") for i, t in rows], "doc_id long, text string, score string")
    found = [(r[0] or 0, *r[1:5], round(r["base_score"], 6)) for r in score_texts(frame).collect()]
    assert any(held) and sorted(found) == sorted(want)
    assert score_texts(empty).count() == 0


def test_stages_judge_rows_without_an_id_or_with_a_shared_one(spark, tmp_path):
    item, copy = _words(400, 40) + ". " + _words(401, 9), _words(402, 50)
    spark.createDataFrame([(1, item)], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    spark.createDataFrame([(i, int(i % 4 == 0)) for i in range(400)], "doc_id long, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    clean = [(i, _words(i, 30) + (" grumblesnark" if i % 4 == 0 else "")) for i in range(400)]
    odd = [(None, _words(500, 30) + " grumblesnark"), (None, item), (7001, item), (7001, copy), (7000, copy), (7000, copy), (None, copy), (7001, _words(501, 30))]
    docs = spark.createDataFrame(odd, "doc_id long, text string")
    kept = lambda frame: sorted(((r["doc_id"] or 0, r["text"]) for r in frame.collect()))
    rest = lambda gone: sorted((i or 0, t) for k, (i, t) in enumerate(odd) if k not in gone)
    assert kept(drop_benchmark_leaks(spark, docs, str(tmp_path))) == rest({1, 2})
    assert kept(keep_one_of_each_group(spark, docs, str(tmp_path))) == rest({1, 3, 5, 6})
    both = docs.union(spark.createDataFrame(clean, docs.schema))
    assert kept(drop_toxic(spark, both, str(tmp_path)).where("doc_id is null or doc_id >= 7000")) == rest({0})
