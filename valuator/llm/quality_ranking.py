"""Rank documents by quality with a Bradley-Terry model learned from preference pairs.

A labelled good document is preferred to a labelled poor one.  The chance of that preference is the
logistic function of the difference of the two documents' scores, and a score is linear in features
of the text, so fitting is logistic regression on feature differences.  Features describe how a text
is written, not what it says: which shapes its words have (letters, capitals, digits and the marks
between them), how much it repeats itself, and how long its words and sentences are.

The cut between good and poor is a quantile of the fitted documents' scores, the one that leaves the
most of them on their label's side.  Scores are shifted so that the cut lies at ``CUT``.

Every label is used.  Labelled documents are dealt into groups that fit into a task; each group learns
weights from its own pairs, and the model has their mean.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.tables import stored
from valuator.llm.wordbytes import Words, mix, split_words
from valuator.operators.joins import DEFAULT_BROADCAST_ROWS
from valuator.operators.running import running_totals
from valuator.session import written

CUT = 0.7
SHAPES = 4096
MEASURES = 8
HELD_OUT_FOLDS, HELD_OUT_FOLD = 4, 2

_LETTER, _CAPITAL, _DIGIT = 97, 65, 48
_SHAPE = np.arange(256, dtype=np.uint8)
_SHAPE[97:123] = _SHAPE[128:] = _LETTER
_SHAPE[65:91] = _CAPITAL
_SHAPE[48:58] = _DIGIT


@dataclass(frozen=True)
class QualityModel:
    """Weights of the features and the raw score that separates good documents from poor ones."""

    weights: np.ndarray
    cut: float


def _word_shapes(words: Words) -> np.ndarray:
    """Bucket of each word's shape: its kinds of characters in order, repeats written once."""
    kinds = _SHAPE[words.data]
    new = np.append(True, kinds[1:] != kinds[:-1])[: len(kinds)]
    new[words.starts] = True
    place = np.append(0, np.cumsum(new))
    short = Words(kinds[new], words.text_starts, place[words.starts], place[words.ends], words.first)
    return (mix(short.hashes()) % np.uint64(SHAPES)).astype(np.int64)


def text_features(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sparse features of consecutive texts: (text, feature, value), by text.

    The first ``SHAPES`` features are the square roots of the shares of words of each shape; the rest
    are ``MEASURES`` numbers from 0 to about 1 for the whole text.
    """
    count, text = np.diff(words.first), words.text_of_word()
    some = np.maximum(count, 1)
    pairs, times = np.unique(text * SHAPES + _word_shapes(words), return_counts=True)
    row, shape = pairs // SHAPES, pairs % SHAPES

    def share(marked: np.ndarray) -> np.ndarray:
        return np.bincount(text, marked, minlength=words.texts) / some

    hashes = words.hashes()
    order = np.lexsort((hashes, text))
    known = np.zeros(len(text), bool)
    known[order[1:]] = (hashes[order[1:]] == hashes[order[:-1]]) & (text[order[1:]] == text[order[:-1]])
    back = [np.append(np.zeros(k, bool), (hashes[k:] == hashes[:-k]) & (text[k:] == text[:-k]))[-len(text) :] for k in (1, 2)]
    length = (words.ends - words.starts).astype(float)
    last = words.data[words.ends - 1]
    measures = [
        share(back[0]) if len(text) > 1 else share(np.zeros(len(text))),
        share(back[1]) if len(text) > 2 else share(np.zeros(len(text))),
        share(known),
        np.minimum(share(length) / 10, 3),
        share(np.isin(last, [33, 46, 63])),
        share(length > 30),
        np.log1p(count) / 10,
        (count == 0).astype(float),
    ]
    rows = np.concatenate([row, np.repeat(np.arange(words.texts), MEASURES)])
    features = np.concatenate([shape, np.tile(SHAPES + np.arange(MEASURES), words.texts)])
    values = np.concatenate([np.sqrt(times / some[row]), np.stack(measures, 1).ravel()])
    order = np.argsort(rows, kind="stable")
    return rows[order], features[order], values[order]


def _bags(texts: DataFrame) -> DataFrame:
    """Per labelled document: its label and packed features."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            good, features, values = batch["good"].to_pylist(), [], []
            for _, words in split_words(batch["text"]):
                row, feature, value = text_features(words)
                edges = np.searchsorted(row, np.arange(words.texts + 1))
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    features.append(feature[a:b].astype(np.int32).tobytes())
                    values.append(value[a:b].astype(np.float32).tobytes())
            arrays = [pa.array(good, pa.int32()), pa.array(features, pa.binary()), pa.array(values, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["good", "features", "values"])

    return texts.select("good", "text").mapInArrow(pack, "good int, features binary, values binary")


def fit_quality(
    documents: DataFrame, labels: DataFrame, group_documents: int = 40_000, steps: int = 400, penalty: float = 1e-4
) -> QualityModel:
    """Fit to ``documents`` (doc_id, text) marked 1 (good) or 0 (poor) by ``labels`` (doc_id, good).

    There is a group for every ``group_documents`` labels.  A class with fewer documents than half of that
    takes part in every group, so each of them has pairs.  Labels without an id are left out; a document
    marked both ways counts as good.  Without labels of both classes every document scores ``CUT``.
    """
    marks = labels.where(F.col("doc_id").isNotNull() & F.col("good").isin(0, 1)).groupBy("doc_id").agg(F.max("good").cast("int").alias("good"))
    marked = marks.count()
    marks = F.broadcast(marks) if marked <= DEFAULT_BROADCAST_ROWS else marks
    bags = _bags(documents.select("doc_id", "text").join(marks, "doc_id")).withColumn("place", F.monotonically_increasing_id())
    bags = written(bags, "quality-features")
    sizes = {r["good"]: r["count"] for r in bags.groupBy("good").count().collect()}
    if len(sizes) < 2:
        return QualityModel(np.zeros(SHAPES + MEASURES), 0.0)
    groups = math.ceil(sum(sizes.values()) / group_documents)
    everywhere = F.col("good").isin([good for good, size in sizes.items() if 2 * size <= group_documents])
    own = F.array(F.pmod(F.xxhash64("place"), F.lit(groups)))
    dealt = bags.withColumn("group", F.explode(F.when(everywhere, F.sequence(F.lit(0).cast("long"), F.lit(groups - 1).cast("long"))).otherwise(own)))

    def fit(group: pa.Table) -> pa.Table:
        weights = _fit_pairs(group.sort_by("place").to_pylist(), steps, penalty)
        return pa.table({"weights": pa.array([weights.tobytes()], pa.binary())})

    fitted = dealt.groupBy("group").applyInArrow(fit, "weights binary").collect()  # one row a group
    weights = np.mean([np.frombuffer(r["weights"]) for r in fitted], axis=0)
    return QualityModel(weights, _cut(_fitted_scores(bags, weights), sizes))


def _fit_pairs(bags: list, steps: int, penalty: float, pairs: int = 4096) -> np.ndarray:
    """Adam on the logistic loss of ``pairs`` preference pairs a step, drawn anew each time."""
    good = np.array([b["good"] for b in bags]) == 1
    feature = [np.frombuffer(b["features"], np.int32) for b in bags]
    value = np.concatenate([np.frombuffer(b["values"], np.float32) for b in bags])
    row = np.repeat(np.arange(len(bags)), [len(f) for f in feature])
    column, size = np.concatenate(feature), SHAPES + MEASURES
    better, worse = np.flatnonzero(good), np.flatnonzero(~good)
    rng = np.random.default_rng(7)
    w, m, v = np.zeros(size), np.zeros(size), np.zeros(size)
    for step in range(1, steps + 1):
        score = np.bincount(row, value * w[column], minlength=len(bags))
        a, b = rng.choice(better, pairs), rng.choice(worse, pairs)
        doubt = 1 / (1 + np.exp(np.clip(score[a] - score[b], -50, 50)))
        pull = np.bincount(b, doubt, minlength=len(bags)) - np.bincount(a, doubt, minlength=len(bags))
        grad = np.bincount(column, value * pull[row], minlength=size) / pairs + penalty * w
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        w -= 0.1 * (1 - step / (steps + 1)) * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return w


def _fitted_scores(bags: DataFrame, weights: np.ndarray) -> DataFrame:
    """Label and raw score of every fitted document."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            feature = [np.frombuffer(f, np.int32) for f in batch["features"].to_pylist()]
            value = [np.frombuffer(v, np.float32) for v in batch["values"].to_pylist()]
            row = np.repeat(np.arange(len(feature)), [len(f) for f in feature])
            scores = np.bincount(row, np.concatenate(value) * weights[np.concatenate(feature)]) if feature else np.zeros(0)
            yield pa.RecordBatch.from_arrays([batch["good"], pa.array(scores)], ["good", "score"])

    return bags.select("good", "features", "values").mapInArrow(run, "good int, score double")


def _cut(scores: DataFrame, sizes: dict[int, int]) -> float:
    """Middle between the two neighbouring scores that leave the largest share of each class on its side."""
    count = {"poor": F.count_if(F.col("good") == 0), "fine": F.count_if(F.col("good") == 1)}
    counted = scores.groupBy(F.lit(1).alias("all"), "score").agg(*(c.alias(n) for n, c in count.items()))
    placed = written(running_totals(counted, ["all"], "score", list(count)), "quality-scores")
    below = {name: F.col(f"before_{name}") + F.col(name) for name in count}
    right = below["poor"] / F.lit(sizes[0]) + 1 - below["fine"] / F.lit(sizes[1])
    last = placed.agg(F.max("score")).first()[0]
    best = placed.where(F.col("score") < last).orderBy(right.desc(), "score").first()
    if best is None:  # all scores are equal
        return last
    return (best["score"] + placed.where(F.col("score") > best["score"]).agg(F.min("score")).first()[0]) / 2


def score_quality(documents: DataFrame, model: QualityModel) -> DataFrame:
    """Per row: doc_id and score, from 0 to 1; ``CUT`` or more means good.

    A null or empty text has no words and is scored by that; repeated rows and rows without an id are
    scored like any other, and further columns are left out.
    """
    shift = math.log(CUT / (1 - CUT))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = np.zeros(batch.num_rows)
            for first, words in split_words(batch["text"]):
                row, feature, value = text_features(words)
                scores[first : first + words.texts] = np.bincount(row, value * model.weights[feature], minlength=words.texts)
            over = np.clip(scores - model.cut, -30, 30)
            # At the cut itself rounding must not put a document below it.
            chance = np.where(over >= 0, np.maximum(CUT, 1 / (1 + np.exp(-over - shift))), 1 / (1 + np.exp(-over - shift)))
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(chance)], ["doc_id", "score"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, score double")


def held_out(doc_id: str = "doc_id") -> Column:
    """True for the rows kept out of training: crc32 of the id as text, modulo 4, is 2."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % HELD_OUT_FOLDS == HELD_OUT_FOLD


def document_quality(spark: SparkSession, base_dir: str) -> DataFrame:
    """Quality of every document: held_out, score and predicted (1 for a score of ``CUT`` or more)."""
    documents = stored(spark, base_dir, "documents")
    labels = stored(spark, base_dir, "labels").select("doc_id", F.col("quality").alias("good"))
    model = fit_quality(documents, labels.where(~held_out()))
    return score_quality(documents, model).select("doc_id", held_out().alias("held_out"), "score", (F.col("score") >= CUT).cast("int").alias("predicted"))
