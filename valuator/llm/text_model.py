"""Score whole texts with a causal self-attention model over subword ids, beside a word-count score.

All training documents teach the attention model, which predicts the most frequent subwords and the
end of the text one by one: chunks of documents each train the same first weights further, and the
results are averaged.  Rarer subwords share one symbol; which of them it was is predicted from how
often each followed the two subwords before it in all training documents, and where these say little,
from what followed the last subword.  The counts, and those of the plain score's words, are gathered
in buckets: every chunk of documents sends its distinct keys, each once, and gets per-document sums back.
"""

from __future__ import annotations

import math
import os
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.attention import TRAINED, AttentionModel, train, untrained
from valuator.llm.packing import pack, ranges, unpack
from valuator.llm.tables import stored
from valuator.llm.toxicity import held_out
from valuator.llm.word_encoding import RANKS, SPLIT, token_bytes
from valuator.llm.wordbytes import mix, split_words
from valuator.session import materialize

INPUTS, OUTPUTS = 2048, 128
SMOOTHING = 0.1
# What is known from a shorter context weighs as much as this many sightings after the longer one.
SHARE_WEIGHT, PAIR_WEIGHT = 30.0, 10.0
FIRST_DOCUMENTS = 2000  # about so many give the weights from which all documents train further
SEND_BYTES = 8 << 20  # texts of about this size are encoded, train and share their distinct keys together
_WHOLE, _WORDS, _PIECES, _CONTEXTS = 0, 1, 2, 3
_ENCODED = "chunk long, doc_ids array<long>, held array<boolean>, sizes binary, ids binary"
_SENT = "chunk long, bucket int, kind int, keys binary, trained binary, pairs binary, docs binary, times binary"
_DOCS = "doc_ids array<long>, held array<boolean>, scores array<double>, words array<long>"
_BACK = f"chunk long, kind int, docs binary, sums binary, known binary, tokens long, kinds long, {_DOCS}"


def _encoder(tokens: list[tuple[bytes, int]]) -> tiktoken.Encoding:
    return tiktoken.Encoding("subwords", pat_str=SPLIT, mergeable_ranks=dict(tokens), special_tokens={})


def _sequences(encoder: tiktoken.Encoding, texts: list[str], end: int) -> tuple[np.ndarray, np.ndarray]:
    """The ids of all texts, each closed by ``end``, and where each text begins."""
    ids = [np.array([*encoder.encode_ordinary(text), end], np.int32) for text in texts]
    return np.concatenate(ids), np.cumsum([0, *map(len, ids)])


def _before(ids: np.ndarray, bounds: np.ndarray, end: int) -> np.ndarray:
    """The id before each place; a text starts from ``end``."""
    before = np.roll(ids, 1)
    before[bounds[:-1]] = end
    return before


def _encode(texts: DataFrame, tokens: list[tuple[bytes, int]], end: int) -> DataFrame:
    """The ids of all texts, each closed by ``end``, in one row for each chunk of documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, chunk, waiting, size = _encoder(tokens), TaskContext.get().partitionId() << 32, [], 0

        def row() -> pa.RecordBatch:
            doc_ids, held, ids = zip(*waiting, strict=True)
            return _record([(chunk, doc_ids, held, pack(np.array([len(i) for i in ids])), pack(np.concatenate(ids)))], _ENCODED)

        for batch in batches:
            for doc_id, text, held in zip(*(batch[c] for c in ("doc_id", "text", "held_out")), strict=True):
                text = text.as_py() or ""
                waiting.append((doc_id.as_py(), held.as_py(), np.array([*encoder.encode_ordinary(text), end], np.int32)))
                size += len(text)
                if size >= SEND_BYTES:
                    yield row()
                    chunk, waiting, size = chunk + 1, [], 0
        if waiting:
            yield row()

    return texts.select("doc_id", "text", "held_out").mapInArrow(run, _ENCODED)


def _training_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The ids of each chunk's training documents, and where each text begins."""
    for batch in batches:
        for held, sizes, ids in zip(*(batch[c] for c in ("held", "sizes", "ids")), strict=True):
            chosen, sizes = ~np.array(held.as_py(), bool), unpack(sizes.as_py()).astype(np.int64)
            yield unpack(ids.as_py()).astype(np.int64)[np.repeat(chosen, sizes)], np.append(0, np.cumsum(sizes[chosen]))


def _count(encoded: DataFrame, size: int, places: Callable[[np.ndarray, np.ndarray], np.ndarray]) -> np.ndarray:
    """How often ``places`` gives each number below ``size`` for the training documents."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size, np.int64)
        for ids, bounds in _training_texts(batches):
            total += np.bincount(places(ids, bounds), minlength=size)
        here = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(here), pa.array(total[here])], ["place", "times"])

    found = encoded.mapInArrow(run, "place long, times long").groupBy("place").agg(F.sum("times").alias("times")).toArrow()
    out = np.zeros(size, np.int64)
    out[found["place"].to_numpy()] = found["times"].to_numpy()
    return out


@dataclass(frozen=True)
class TextModel:
    """The attention model and the input and output symbol of each subword id.

    ``share`` holds each rarer subword's share of all of them, ``followed`` how many came after each subword.
    """

    attention: AttentionModel
    inputs: np.ndarray
    outputs: np.ndarray
    share: np.ndarray
    followed: np.ndarray


def fit_text_model(encoded: DataFrame, training: DataFrame, tokens: list[tuple[bytes, int]], end: int) -> TextModel:
    """Fit on all training documents; ``encoded`` has their ids and ``training`` their texts.

    Symbol 0 is the end of a text; the last symbol stands for all rarer ids.
    """
    counts = _count(encoded, end + 1, lambda ids, bounds: ids)
    documents, counts[end] = counts[end], 0
    frequent = np.argsort(-counts, kind="stable")

    def symbols(number: int) -> np.ndarray:
        of_id = np.full(end + 1, number - 1, np.int32)
        of_id[frequent[: number - 2]] = np.arange(1, number - 1)
        of_id[end] = 0
        return of_id

    inputs, outputs = symbols(INPUTS), symbols(OUTPUTS)
    rare = outputs == OUTPUTS - 1

    def followers(ids: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        before = _before(ids, bounds, end)
        return np.concatenate([inputs[before] * OUTPUTS + outputs[ids], INPUTS * OUTPUTS + before[rare[ids]]])

    pairs, followed = np.split(_count(encoded, INPUTS * OUTPUTS + end + 1, followers), [INPUTS * OUTPUTS])
    share = (counts + SMOOTHING) * rare
    chosen = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < math.ceil(FIRST_DOCUMENTS / max(1, documents) * 1_000_000)
    texts = [r["text"] or "" for r in training.where(chosen).select("text").toLocalIterator()] or [""]
    ids, bounds = _sequences(_encoder(tokens), texts, end)
    first = untrained(pairs.reshape(INPUTS, OUTPUTS))
    first = train(first, inputs[_before(ids, bounds, end)], outputs[ids], bounds, least_steps=300, fastest=0.01)
    model = TextModel(first, inputs, outputs, share / max(share.sum(), SMOOTHING), followed)
    return replace(model, attention=_trained_by_all(encoded, model))


def _trained_by_all(encoded: DataFrame, model: TextModel) -> AttentionModel:
    """The mean of the weights that each chunk of documents reaches from those of ``model``, by its length."""
    weights, end = model.attention.p, len(model.outputs) - 1

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for ids, bounds in _training_texts(batches):
            if len(ids):
                own = train(model.attention, model.inputs[_before(ids, bounds, end)], model.outputs[ids], bounds).p
                values = np.concatenate([own[name].ravel() for name in TRAINED]).astype(np.float64)
                columns = [np.arange(len(values)), values * len(ids), np.full(len(values), len(ids))]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["place", "value", "length"])

    trained = encoded.mapInArrow(run, "place long, value double, length long")
    mean = trained.groupBy("place").agg((F.sum("value") / F.sum("length")).alias("value")).toArrow().sort_by("place")
    if not mean.num_rows:
        return model.attention
    parts = np.split(mean["value"].to_numpy().astype(np.float32), np.cumsum([weights[name].size for name in TRAINED])[:-1])
    return AttentionModel(weights | {name: part.reshape(weights[name].shape) for name, part in zip(TRAINED, parts, strict=True)})


def _pack_keys(keys: np.ndarray) -> bytes:
    """Ascending keys as the steps between them."""
    return pack(np.diff(keys.view(np.int64), prepend=0))


def _unpack_keys(data: bytes) -> np.ndarray:
    return np.cumsum(unpack(data).astype(np.int64)).view(np.uint64)


def _pairs(kind: int, chunk: int, keys: np.ndarray, docs: np.ndarray, bucket: np.ndarray, training: np.ndarray) -> list[tuple]:
    """Rows per bucket: distinct keys, how often training documents hold them, and (key, document, times)."""
    order = np.lexsort((docs, keys, bucket))
    keys, docs, bucket = keys[order], docs[order], bucket[order]
    new_key = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
    new = np.flatnonzero(new_key | np.append(True, docs[1:] != docs[:-1])[: len(keys)])
    times, number = np.diff(np.append(new, len(keys))), (np.cumsum(new_key) - 1)[new]
    distinct, docs, bucket = keys[new_key], docs[new], bucket[new_key]
    trained = np.bincount(number, times * training[docs], minlength=len(distinct)).astype(np.int64)
    sizes = np.bincount(number, minlength=len(distinct))
    edges, ends, rows = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1)), np.append(0, np.cumsum(sizes)), []
    for a, b in zip(edges[:-1], edges[1:], strict=True):
        span = slice(ends[a], ends[b])
        packed = (_pack_keys(distinct[a:b]), *map(pack, (trained[a:b], sizes[a:b], docs[span], times[span])))
        rows.append((chunk, int(bucket[a]), kind, *packed, None, None, None, None))
    return rows


def _record(rows: list[tuple], schema: str) -> pa.RecordBatch:
    kinds = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "boolean": pa.bool_(), "double": pa.float64()}
    fields = [part.split() for part in schema.split(", ")]
    types = [pa.list_(kinds[k[6:-1]]) if k.startswith("array") else kinds[k] for _, k in fields]
    columns = zip(*rows, strict=True) if rows else [[]] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], [n for n, _ in fields])


def _chunk_rows(chunk: int, parts: list[tuple], buckets: int, symbols: int) -> pa.RecordBatch:
    """What the buckets are to count for some documents, and one row with the documents themselves."""
    ids, held, scores, counts, *keyed = zip(*parts, strict=True)
    first = np.cumsum([0, *map(len, counts)])
    held, rows = np.concatenate(held), []
    words, of_word, pieces, of_piece = keyed
    contexts = [p // np.uint64(symbols) for p in pieces]
    for kind, keys, docs in ((_WORDS, words, of_word), (_PIECES, pieces, of_piece), (_CONTEXTS, contexts, of_piece)):
        keys, docs = np.concatenate(keys), np.concatenate([d + start for d, start in zip(docs, first, strict=False)])
        # A subword and the one before it stay together, whatever came before both.
        spread = keys if kind == _WORDS else mix(keys % np.uint64(symbols**2))
        bucket = (spread >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)
        rows += _pairs(kind, chunk, keys, docs, bucket.astype(np.int64), ~held)
    whole = [i for part in ids for i in part], held, np.concatenate(scores), np.concatenate(counts)
    return _record([*rows, (chunk, chunk % buckets, _WHOLE, *[None] * 5, *whole)], f"{_SENT}, {_DOCS}")


def _texts(ids: np.ndarray, bounds: np.ndarray, tokens: list[tuple[bytes, int]], end: int) -> pa.Array:
    """The texts that the ids stand for."""
    parts = [b""] * (end + 1)
    for part, rank in tokens:
        parts[rank] = part
    sizes = np.array([len(part) for part in parts])
    data = np.frombuffer(b"".join(parts), np.uint8)[ranges((np.cumsum(sizes) - sizes)[ids], sizes[ids])]
    offsets = np.append(0, np.cumsum(sizes[ids]))[bounds]
    return pa.Array.from_buffers(pa.large_string(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def _score(encoded: DataFrame, model: TextModel, tokens: list, buckets: int) -> DataFrame:
    """One pass over the texts: model scores per document, and what the buckets are to count."""
    end, symbols = len(model.outputs) - 1, len(model.outputs)

    def parts(doc_ids: list, held: np.ndarray, bounds: np.ndarray, all_ids: np.ndarray) -> Iterator[tuple]:
        for row, words in split_words(_texts(all_ids, bounds, tokens, end), lower=True):
            own = slice(row, row + words.texts)
            starts = bounds[row : row + words.texts + 1]
            ids, starts = all_ids[starts[0] : starts[-1]], starts - starts[0]
            before, output = _before(ids, starts, end), model.outputs[ids]
            text = np.repeat(np.arange(words.texts), np.diff(starts))
            logs = model.attention.log_probabilities(model.inputs[before], output, starts)
            scores = np.bincount(text, logs, minlength=words.texts) / math.log(10)
            rare = np.flatnonzero(output == OUTPUTS - 1)
            pieces = np.zeros(len(rare), np.uint64)
            for part in (_before(before, starts, end), before, ids):
                pieces = pieces * np.uint64(symbols) + part[rare].astype(np.uint64)
            keys = np.concatenate([words.hashes(), np.zeros(words.texts, np.uint64)])  # key 0: the end of a text
            of_key = np.concatenate([words.text_of_word(), np.arange(words.texts)])
            yield doc_ids[own], held[own], scores, np.diff(words.first) + 1, keys, of_key, pieces, text[rare]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                chunk, doc_ids, held, sizes, ids = (column[row].as_py() for column in batch.columns)
                bounds = np.append(0, np.cumsum(unpack(sizes).astype(np.int64)))
                own = list(parts(doc_ids, np.array(held, bool), bounds, unpack(ids).astype(np.int64)))
                yield _chunk_rows(chunk, own, buckets, symbols)

    return encoded.mapInArrow(run, f"{_SENT}, {_DOCS}")


def _piece_logs(keys: np.ndarray, count: np.ndarray, model: TextModel) -> np.ndarray:
    """log10 of how much speaks for each rarer subword after the two before it; ``keys`` hold all three.

    Less the log10 of what speaks for any of them after these two, it is the subword's share.
    """
    symbols = len(model.share)
    pair = keys.astype(np.int64) % symbols**2
    before, ids = pair // symbols, pair % symbols
    _, place = np.unique(pair, return_inverse=True)
    after = np.bincount(place, count)[place] + SHARE_WEIGHT * model.share[ids]
    return np.log10(count + PAIR_WEIGHT * after / (model.followed[before] + SHARE_WEIGHT))


def _counter(model: TextModel) -> Callable[[pa.Table], pa.Table]:
    """Totals the keys of one bucket; gives each chunk the sums of its documents' log10 counts and shares."""

    def run(table: pa.Table) -> pa.Table:
        out = []
        rows = table.to_pylist()
        for kind in (_WORDS, _PIECES, _CONTEXTS):
            own = [r for r in rows if r["kind"] == kind]
            if not own:
                continue
            keys = [_unpack_keys(r["keys"]) for r in own]
            distinct, place = np.unique(np.concatenate(keys), return_inverse=True)
            count = np.bincount(place, np.concatenate([unpack(r["trained"]) for r in own]), minlength=len(distinct))
            if kind == _PIECES:
                logs = _piece_logs(distinct, count, model)
            else:
                logs = np.log10(count + SMOOTHING) if kind == _WORDS else -np.log10(count + PAIR_WEIGHT)
            tokens, kinds, at = int(count.sum()), int((count > 0).sum()), 0
            for r, k in zip(own, keys, strict=True):
                of_pair = np.repeat(place[at : at + len(k)], unpack(r["pairs"]))
                docs, times = unpack(r["docs"]).astype(np.int64), unpack(r["times"])
                here = np.flatnonzero(np.bincount(docs))
                sums, known = np.bincount(docs, times * logs[of_pair])[here], None
                if kind == _WORDS:
                    known = pack(np.bincount(docs, times * (count[of_pair] > 0))[here].astype(np.int64))
                else:
                    sums = sums.astype(np.float32)
                out.append((r["chunk"], kind, pack(here), pack(sums), known, tokens, kinds, *[None] * len(_DOCS.split(", "))))
                at, tokens, kinds = at + len(k), 0, 0
        docs = [field.split()[0] for field in _DOCS.split(", ")]
        out += [(r["chunk"], _WHOLE, None, None, None, 0, 0, *(r[c] for c in docs)) for r in rows if r["kind"] == _WHOLE]
        return pa.Table.from_batches([_record(out, _BACK)])

    return run


def score_texts(documents: DataFrame, folds: int = 10, ranks: str | None = None) -> DataFrame:
    """Per row: doc_id, held_out, n_tokens, n_known, train_tokens, base_score and score (log10 probabilities).

    Documents whose crc32 of the id, modulo ``folds``, is 0 are held out; all counts and the model
    come from the others.  A null or empty text is just its end.  Words are A-Z lower-cased.
    Every row is scored for itself, also if its id is null (then it is held out) or occurs again; an empty table
    gives no rows.
    """
    spark = documents.sparkSession
    tokens = token_bytes(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("held_out", held_out(folds=folds))
    end = max(rank for _, rank in tokens) + 1
    encoded = materialize(_encode(texts, tokens, end))
    model = fit_text_model(encoded, texts.where(~F.col("held_out")), tokens, end)
    sent = _score(encoded, model, tokens, buckets).repartition(buckets, "bucket")
    counted = materialize(sent.groupBy("bucket").applyInArrow(_counter(model), _BACK))
    totals = counted.where(F.col("kind") == _WORDS).agg(F.sum("tokens").alias("tokens"), F.sum("kinds").alias("kinds")).first()
    train_tokens = int(totals["tokens"] or 0)
    word_total = math.log10(train_tokens + SMOOTHING * (int(totals["kinds"] or 0) + 1))
    result = "doc_id long, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, score double"

    def combine(table: pa.Table) -> pa.Table:
        rows = table.to_pylist()
        whole = next(r for r in rows if r["kind"] == _WHOLE)
        count = len(whole["doc_ids"])
        sums, known = np.zeros((4, count)), np.zeros(count, np.int64)
        for r in rows:
            if r["kind"] != _WHOLE:
                docs = unpack(r["docs"])
                sums[r["kind"], docs] += unpack(r["sums"])
                if r["kind"] == _WORDS:
                    known[docs] += unpack(r["known"]).astype(np.int64)
        words = np.array(whole["words"])
        base = sums[_WORDS] - words * word_total
        score = np.array(whole["scores"]) + sums[_PIECES] + sums[_CONTEXTS]
        columns = [whole["doc_ids"], whole["held"], words, known, np.full(count, train_tokens), base, score]
        return pa.Table.from_batches([_record(list(zip(*columns, strict=True)), result)])

    return counted.groupBy("chunk").applyInArrow(combine, result)


def document_scores(spark: SparkSession, base_dir: str) -> DataFrame:
    """Language-model scores of every document."""
    return score_texts(stored(spark, base_dir, "documents"))
