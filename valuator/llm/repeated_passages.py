"""Remove word passages that occur more than once anywhere in a collection.

A window is a fixed number of consecutive words of one document.  Consecutive windows that share
a minimiser (the smallest hash of a few consecutive words inside them) travel as one packed
string to the minimiser's bucket, so equal windows always meet there, whatever surrounds them.
In the bucket, sorting the windows' 128-bit hashes counts them.

Windows that repeat inside one chunk of text are settled before the shuffle and only their first
copy is sent, so a passage held by a third of all documents costs a bucket one copy a chunk.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.tables import stored
from valuator.llm.wordbytes import mix, split_words

WINDOW_WORDS = 35
MINIMISER_WORDS = 5
_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)


def _window_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Two 64-bit hashes of the ``size`` words from each place on (places x 2)."""
    out = np.empty((max(0, len(words) - size + 1), 2), np.uint64)
    for k, base in enumerate(_BASES if len(out) else ()):
        up, down = (np.full(len(words), b, np.uint64) for b in (base, pow(base, -1, 1 << 64)))
        up[0] = down[0] = 1
        sums = np.zeros(len(words) + 1, np.uint64)
        np.cumsum(mix(words + np.uint64(k)) * np.cumprod(up, dtype=np.uint64), out=sums[1:])
        out[:, k] = (sums[size:] - sums[:-size]) * np.cumprod(down, dtype=np.uint64)[: len(out)]
    return mix(out)


def _minimisers(words: np.ndarray, size: int, short: int) -> np.ndarray:
    """For each window, the smallest hash of ``short`` consecutive words in it."""
    low = mix(words[: len(words) - short + 1] + np.uint64(short))
    for k in range(1, short):
        low = mix(low * np.uint64(_BASES[0]) + words[k : len(words) - short + 1 + k])
    width, span = size - short + 1, 1
    while 2 * span <= width:
        low, span = np.minimum(low[:-span], low[span:]), 2 * span
    return np.minimum(low[: len(low) - (width - span)], low[width - span :])


def _copies(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each window: does it occur twice or more here, and is it the first such place."""
    order = np.argsort(hashes[:, 0], kind="stable")
    same = np.all(hashes[order[1:]] == hashes[order[:-1]], axis=1)
    repeated, later = np.zeros(len(hashes), bool), np.zeros(len(hashes), bool)
    repeated[order[1:][same]] = repeated[order[:-1][same]] = later[order[1:][same]] = True
    return repeated, ~later


def _runs(flags: np.ndarray, group: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Start and length of each run of set flags within one group."""
    places = np.flatnonzero(flags)
    new = np.append(True, (np.diff(places) != 1) | (np.diff(group[places]) != 0))[: len(places)]
    starts = np.flatnonzero(new)
    return places[starts], np.diff(np.append(starts, len(places)))


def _packed(array: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(array).tobytes(), 1)


def _unpacked(value: bytes, columns: int) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(value), np.int64).reshape(columns, -1)


_PACKED = ["bucket", "strings", "places", "spans"]


def _send(texts: DataFrame, size: int, buckets: int) -> DataFrame:
    """Packed strings per chunk and bucket, with their places, and the spans settled in the chunk."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = batch["key"].to_numpy()
            for row, words in split_words(batch["text"]):
                text, hashes = words.text_of_word(), words.hashes()
                if len(hashes) < size:
                    continue
                whole = np.flatnonzero(text[size - 1 :] == text[: len(text) - size + 1])
                if not len(whole):
                    continue
                low = _minimisers(hashes, size, min(MINIMISER_WORDS, size))[whole]
                repeated, first = _copies(_window_hashes(hashes, size)[whole])
                key, place = keys[row + text[whole]], whole - words.first[text[whole]]
                at, length = _runs(repeated, text[whole])
                spans = np.stack([key[at], place[at], place[at] + length + size - 1])
                # Strings: consecutive first copies with one minimiser.
                group = np.cumsum(np.append(0, (low[1:] != low[:-1]) | (text[whole[1:]] != text[whole[:-1]])))
                at, length = _runs(first, group)
                bucket = (mix(low[at]) % np.uint64(buckets)).astype(np.int64)
                order = np.argsort(bucket, kind="stable")
                at, length, bucket = at[order], length[order], bucket[order]
                begin, end = words.starts[whole[at]].tolist(), words.ends[whole[at] + length + size - 2].tolist()
                data = words.data.tobytes()
                strings = [data[a:b] for a, b in zip(begin, end, strict=True)]
                edges = np.flatnonzero(np.diff(bucket, prepend=-1, append=-1))
                rows = []
                for a, b in zip(edges[:-1], edges[1:], strict=True):
                    places = np.stack([key[at[a:b]], place[at[a:b]], length[a:b]])
                    rows.append((int(bucket[a]), zstandard.compress(b" ".join(strings[a:b]), 1), _packed(places), None))
                rows.append((int(key[0] % buckets), None, None, _packed(spans)))
                types = [pa.int32(), pa.binary(), pa.binary(), pa.binary()]
                arrays = [pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)]
                yield pa.RecordBatch.from_arrays(arrays, _PACKED)

    return texts.mapInArrow(run, "bucket int, strings binary, places binary, spans binary")


def _count(sent: DataFrame, size: int) -> DataFrame:
    """Spans (key, first word, end word) covered by windows that occur more than once."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes, places, spans = [], [], []
        for batch in batches:
            for packed, place, span in zip(*(batch[c].to_pylist() for c in _PACKED[1:]), strict=True):
                if span is not None:
                    spans.append(_unpacked(span, 3))
                    continue
                keys, begin, length = _unpacked(place, 3)
                skip = np.cumsum(length + size - 1) - (length + size - 1)
                order = np.arange(length.sum()) - np.repeat(np.cumsum(length) - length, length)
                column = pa.array([zstandard.decompress(packed)], pa.binary()).view(pa.string())
                (_, words), = split_words(column)
                hashes.append(_window_hashes(words.hashes(), size)[np.repeat(skip, length) + order])
                places.append(np.stack([keys, begin, length]))
        if hashes:
            keys, begin, length = np.concatenate(places, 1)
            repeated, _ = _copies(np.concatenate(hashes))
            string = np.repeat(np.arange(len(keys)), length)
            at, run_length = _runs(repeated, string)
            start = begin[string[at]] + at - (np.cumsum(length) - length)[string[at]]
            spans.append(np.stack([keys[string[at]], start, start + run_length + size - 1]))
        for part in spans:
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in part], ["key", "begin", "end"])

    return sent.mapInArrow(run, "key long, begin long, end long")


def remove_repeats(documents: DataFrame, window_words: int = WINDOW_WORDS, buckets: int | None = None) -> DataFrame:
    """Per row: doc_id, n_words, n_removed and the kept text (words joined by one space).

    Every word covered by a window that also starts elsewhere, in the same document or another,
    is removed; a null text has no words.  ``buckets`` (default: the session's shuffle
    partitions) should leave each bucket about 100 MB of text at most.
    """
    buckets = buckets or int(documents.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    texts = texts.withColumn("key", F.xxhash64("doc_id", "text"))
    sent = _send(texts.select("key", "text"), window_words, buckets).repartition(buckets, "bucket")
    spans = _count(sent, window_words).groupBy("key").agg(F.collect_list(F.struct("begin", "end")).alias("spans"))

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            total, removed, kept = [], [], []
            lists = batch["spans"].to_pylist()
            for row, words in split_words(batch["text"]):
                data = words.data.tobytes()
                for i in range(words.texts):
                    a, b = words.first[i], words.first[i + 1]
                    stay = np.ones(b - a, bool)
                    for span in lists[row + i] or ():
                        stay[span["begin"] : span["end"]] = False
                    here = a + np.flatnonzero(stay)
                    parts = [data[x:y] for x, y in zip(words.starts[here].tolist(), words.ends[here].tolist(), strict=True)]
                    total.append(b - a)
                    removed.append(b - a - len(here))
                    kept.append(b" ".join(parts).decode())
            arrays = [batch["doc_id"], pa.array(total, pa.int64()), pa.array(removed, pa.int64()), pa.array(kept, pa.string())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "n_words", "n_removed", "kept"])

    joined = texts.join(spans, "key", "left").select("doc_id", "text", "spans")
    return joined.mapInArrow(keep, "doc_id long, n_words long, n_removed long, kept string")


def documents_without_repeats(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: words, removed words and the SHA-256 of the kept text."""
    kept = remove_repeats(stored(spark, base_dir, "documents"))
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept").cast("binary"), 256).alias("kept_sha256"))
