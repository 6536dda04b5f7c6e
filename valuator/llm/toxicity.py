"""Toxic documents and the sentences that make them so, learned from document labels alone.

Multiple-instance learning: each sentence gets a logistic score from its words and word
beginnings, a document's score is the noisy-or of its sentences (1 minus the product of
1 - score), and the weights are fitted to document labels only.  At most ``MAX_LABELS`` labels are
used, toxic ones first, so that the table of labels can be sent to the documents and no text is moved
to meet its label.  Every feature that points to toxic documents by its counts over those texts is
used; equal texts count once there, so copies of one document do not make its words evidence.  The
weights are then fitted on at most ``max_fit_documents`` documents, chosen by a hash of the id.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.tables import stored
from valuator.llm.wordbytes import Words, distinct, mix, split_words
from valuator.session import materialize

BUCKETS = 1 << 20
PREFIXES = (None, 4, 5, 6, 7, 8)
HELD_OUT_FOLDS = 5
MAX_LABELS = 200_000

_ENDS = np.zeros(256, bool)
_ENDS[[10, 33, 46, 63]] = True


@dataclass
class ToxicityModel:
    """``slots`` maps a feature bucket to its weight (the last weight, zero, is for all others)."""

    slots: np.ndarray
    weights: np.ndarray
    bias: float


def word_features(words: Words) -> np.ndarray:
    """Feature buckets of each word: the lower-cased word and its first 4 to 8 bytes."""
    kinds = [words.hashes(p) + np.uint64(k * 0x51ED27) for k, p in enumerate(PREFIXES)]
    return np.stack([(mix(h) >> np.uint64(44)).astype(np.int32) for h in kinds], 1)


def sentence_of_word(words: Words) -> np.ndarray:
    """Running number of the sentence that holds each word; texts never share a sentence."""
    ended = np.concatenate([[0], np.cumsum(_ENDS[words.data])])
    places = ended[words.starts] + words.text_of_word()
    return np.cumsum(np.diff(places, prepend=places[:1]) > 0) if len(places) else places


def _pairs(rows: np.ndarray, features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct (row, feature) pairs."""
    keys = distinct(rows.astype(np.int64) * BUCKETS + features)
    return keys // BUCKETS, keys % BUCKETS


def feature_counts(labelled: DataFrame) -> DataFrame:
    """Per feature bucket, the labelled documents of either class that hold it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False)
            for row, words in split_words(batch["text"], lower=True):
                texts = np.repeat(words.text_of_word(), len(PREFIXES))
                text, feature = _pairs(texts, word_features(words).ravel())
                for label in (0, 1):
                    counts[label] += np.bincount(feature[toxic[row + text] == label], minlength=BUCKETS)
        seen = np.flatnonzero(counts.sum(0))
        for part in np.array_split(seen, len(seen) // 100_000 + 1):
            yield pa.RecordBatch.from_arrays(
                [pa.array(part), pa.array(counts[0][part]), pa.array(counts[1][part])], ["feature", "clean", "toxic"]
            )

    per_task = labelled.mapInArrow(count, "feature long, clean long, toxic long")
    return per_task.groupBy("feature").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))


def _bags(labelled: DataFrame, slots: np.ndarray, none: int) -> DataFrame:
    """Per document: its label, number of sentences, and (sentence, chosen feature) pairs."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic, out = batch["toxic"].to_pylist(), []
            for row, words in split_words(batch["text"], lower=True):
                sentences = sentence_of_word(words)
                known = slots[word_features(words)]
                for i in range(words.texts):
                    span = slice(words.first[i], words.first[i + 1])
                    own = sentences[span] - (sentences[span][:1] if span.stop > span.start else 0)
                    word, kind = np.nonzero(known[span] != none)
                    pairs = distinct(own[word].astype(np.int64) << 32 | known[span][word, kind])
                    out.append((toxic[row + i], int(own[-1]) + 1 if len(own) else 1, pairs.tobytes()))
            columns = list(zip(*out, strict=True)) or [(), (), ()]
            types = [pa.int32(), pa.int64(), pa.binary()]
            arrays = [pa.array(c, t) for c, t in zip(columns, types, strict=True)]
            yield pa.RecordBatch.from_arrays(arrays, ["toxic", "sentences", "pairs"])

    return labelled.mapInArrow(pack, "toxic int, sentences long, pairs binary")


def fit_toxicity(
    labelled: DataFrame, max_fit_documents: int = 40_000, steps: int = 200, penalty: float = 0.02
) -> ToxicityModel:
    """Fit sentence weights to ``labelled`` (doc_id, text, toxic 0 or 1; other labels are left out).

    With no document of one class, every score is 0.
    """
    labelled = materialize(
        labelled.where(F.col("toxic").isin(0, 1)).select(
            "doc_id", F.coalesce("text", F.lit("")).alias("text"), F.col("toxic").cast("int").alias("toxic")
        ).withColumn("row", F.monotonically_increasing_id())
    )
    once = materialize(labelled.groupBy("toxic", F.md5("text").alias("digest")).agg(F.min("row").alias("row"), F.count("*").alias("copies")))
    sizes = once.groupBy("toxic").agg(F.sum("copies").alias("documents"), F.count("*").alias("texts")).collect()
    texts = {r["toxic"]: r["texts"] for r in sizes}
    none = np.full(BUCKETS, 0, np.int32)
    if len(texts) < 2:
        return ToxicityModel(none, np.zeros(1, np.float32), -50.0)
    odds = F.log((F.col("toxic") + 0.5) * (texts[0] + 1) / ((F.col("clean") + 0.5) * (texts[1] + 1)))
    first = once.select("row")
    first = F.broadcast(first) if sum(texts.values()) <= MAX_LABELS else first
    telling = feature_counts(labelled.join(first, "row", "left_semi").select("text", "toxic")).where(
        (F.col("toxic") >= 3) & (odds > 1) & (F.col("toxic") * odds > 5)
    )
    chosen = np.sort(telling.select("feature").toArrow()["feature"].to_numpy())
    count = len(chosen)
    slots = np.full(BUCKETS, count, np.int32)
    slots[chosen] = np.arange(count)
    share = min(1.0, max_fit_documents / sum(r["documents"] for r in sizes))
    sample = labelled.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(share * 1_000_000))
    bags = _bags(sample, slots, count).collect()
    weights, bias = _fit_noisy_or(bags, count, steps, penalty)
    return ToxicityModel(slots, np.append(weights, 0).astype(np.float32), bias)


def _fit_noisy_or(bags: list, features: int, steps: int, penalty: float) -> tuple[np.ndarray, float]:
    """Minimise the mean log loss of noisy-or scores by Adam; sentences without features share one term."""
    label = np.array([b["toxic"] for b in bags])
    pairs = [np.frombuffer(b["pairs"], np.int64) for b in bags]
    bag = np.repeat(np.arange(len(bags)), [len(p) for p in pairs])
    flat = np.concatenate(pairs) if pairs else np.zeros(0, np.int64)
    column = flat & 0xFFFFFFFF
    place = np.stack([bag, flat >> 32], 1)
    change = np.any(np.diff(place, axis=0, prepend=-1) != 0, axis=1) if len(place) else np.zeros(0, bool)
    sentence = np.cumsum(change) - 1
    bag_of = bag[change]
    plain = np.array([b["sentences"] for b in bags]) - np.bincount(bag_of, minlength=len(bags))
    theta, m, v = np.zeros(features + 1), np.zeros(features + 1), np.zeros(features + 1)
    theta[-1] = -4.0
    for step in range(1, steps + 1):
        z = theta[-1] + np.bincount(sentence, theta[column], minlength=len(bag_of))
        total = np.bincount(bag_of, np.logaddexp(0, z), minlength=len(bags)) + plain * np.logaddexp(0, theta[-1])
        slope = np.where(label == 1, -1 / np.expm1(np.clip(total, 1e-6, 500)), 1.0)
        active = slope[bag_of] / (1 + np.exp(-z))
        grad = np.append(np.bincount(column, active[sentence], minlength=features), 0) / len(bags)
        grad[-1] = (active.sum() + (slope * plain).sum() / (1 + np.exp(-theta[-1]))) / len(bags)
        grad[:-1] += penalty * theta[:-1] / len(bags)
        m, v = 0.9 * m + 0.1 * grad, 0.99 * v + 0.01 * grad**2
        theta -= 0.1 * (m / (1 - 0.9**step)) / (np.sqrt(v / (1 - 0.99**step)) + 1e-8)
    return theta[:-1], float(theta[-1])


def _scores(texts: pa.Array, model: ToxicityModel) -> tuple[np.ndarray, list[str | None]]:
    """Score of each text, and its worst sentence if that alone scores 0.5 or more."""
    scores, worst = np.zeros(len(texts)), [None] * len(texts)
    for row, words in split_words(texts, lower=True):
        sentences, slot = sentence_of_word(words), model.slots[word_features(words)]
        begins = np.flatnonzero(np.diff(sentences, prepend=-1))
        word, kind = np.nonzero(slot != len(model.weights) - 1)
        pairs = distinct(sentences[word].astype(np.int64) << 32 | slot[word, kind])
        z = model.bias + np.bincount(pairs >> 32, model.weights[pairs & 0xFFFFFFFF], minlength=len(begins))
        text = words.text_of_word()[begins]
        total = np.bincount(text, np.logaddexp(0, z), minlength=words.texts)
        total[np.diff(words.first) == 0] = np.logaddexp(0, model.bias)
        scores[row : row + words.texts] = -np.expm1(-total)
        finish = np.append(begins[1:], len(sentences)) - 1
        top = np.flatnonzero(z >= 0)
        for s in top[np.argsort(z[top], kind="stable")]:  # the highest score is written last
            span = words.starts[begins[s]], words.ends[finish[s]]
            worst[row + text[s]] = tuple(int(x - words.text_starts[text[s]]) for x in span)
    for i, span in enumerate(worst):
        if span:
            worst[i] = texts[i].as_py().encode()[slice(*span)].decode()
    return scores, worst


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """Per row: doc_id, score (0 to 1), worst_sentence (its text if it alone scores 0.5 or more).

    A null or empty text counts as one sentence without words.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores, worst = _scores(batch["text"], model)
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array(scores), pa.array(worst, pa.string())], ["doc_id", "score", "worst_sentence"]
            )

    return documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).mapInArrow(
        score, "doc_id long, score double, worst_sentence string"
    )


def without_toxic(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """The rows of ``documents`` that score under 0.5, each judged by its own text."""

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield batch.filter(pa.array(_scores(batch["text"], model)[0] < 0.5))

    return documents.mapInArrow(keep, documents.schema)


def held_out(doc_id: str = "doc_id", folds: int = HELD_OUT_FOLDS):
    """True for the rows kept out of training: crc32 of the id as text, modulo ``folds``, is 0."""
    return F.crc32(F.coalesce(F.col(doc_id).cast("string"), F.lit("")).cast("binary")) % folds == 0


def fit_on_labels(documents: DataFrame, labels: DataFrame, max_labels: int = MAX_LABELS) -> ToxicityModel:
    """Fit on the labelled documents outside the held-out fold, using at most about ``max_labels`` labels.

    Half of them may be toxic, or more if clean ones are few; a hash of the id decides which are used.
    """
    usable = labels.where(F.col("doc_id").isNotNull() & F.col("toxic").isin(0, 1) & ~held_out())
    marks = usable.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    sizes = {0: 0, 1: 0} | {r["toxic"]: r["count"] for r in marks.groupBy("toxic").count().collect()}
    shares = {k: min(1.0, max(max_labels // 2, max_labels - sizes[1 - k]) / max(1, sizes[k])) for k in (0, 1)}
    limit = F.when(F.col("toxic") == 1, int(shares[1] * 1_000_000)).otherwise(int(shares[0] * 1_000_000))
    chosen = marks.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < limit)
    return fit_toxicity(documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id"))


def document_toxicity(spark: SparkSession, base_dir: str) -> DataFrame:
    """Toxicity of every document: held_out, score, predicted (score of 0.5 or more), worst_sentence."""
    documents = stored(spark, base_dir, "documents")
    model = fit_on_labels(documents, stored(spark, base_dir, "labels"))
    return score_toxicity(documents, model).select(
        "doc_id",
        held_out().alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "worst_sentence",
    )
