"""Find stretches of text in which the same words come round again and again, and cut them to one round.

A run is a stretch of consecutive words that equals itself shifted by its period, holds at least two
rounds, and cannot be made longer.  They are found with a dictionary of basic factors: for each
length 1, 2, 4, ... every place gets the name of the factor (the word sequence) starting there,
built from two names of half that length.  Where a factor of length L occurs again within 2 L words,
the distance is a candidate for a period from L to 2 L.  Occurrences closer than L / 2 form
arithmetic progressions, so a place is compared with the first members of the next progressions and
a last member with their last ones; that is enough to propose every run.  Each candidate is then
extended both ways by comparing names, longest factors first.

The work needs no shuffle: a document is one row, however long, and takes memory for about
``log2`` of its longest repeated passage names a word.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuator.llm.wordbytes import Words, mix, split_words

SHORTEST_RUN = 12
_TURN = np.uint64(0x9E3779B97F4A7C15)
_RUN = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])
_FOUND = "doc_id long, n_words long, runs array<struct<start:long,length:long,period:long>>, collapsed string"


def _candidates(name: np.ndarray, places: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(place, distance) pairs proposed by factors of one length.

    ``places`` lists the factors' places, grouped by name and ascending in each group.
    """
    names = name[places]
    apart = np.append(True, (names[1:] != names[:-1]) | (2 * np.diff(places) > length))
    first = np.flatnonzero(apart)
    last = np.append(first[1:], len(places)) - 1
    group = np.cumsum(apart) - 1
    at, distance = [], []
    for step in (1, 2, 3):  # progressions lie more than length / 2 apart, so a fourth is out of reach
        mine = np.flatnonzero(group < len(first) - step)
        other = first[group[mine] + step]
        ends = last[: max(0, len(last) - step)]
        for a, b in ((mine, other), (ends, last[step:])):
            gap = places[b] - places[a]
            good = (names[a] == names[b]) & (gap >= length) & (gap < 2 * length)
            at.append(places[a[good]])
            distance.append(gap[good])
    return np.concatenate(at), np.concatenate(distance)


def _shared(levels: list[np.ndarray], at: np.ndarray, distance: np.ndarray, back: bool) -> np.ndarray:
    """How many words from ``at`` on (or, with ``back``, before it) equal those ``distance`` later."""
    total = np.zeros(len(at), np.int64)
    for k in range(len(levels) - 1, -1, -1):
        begin = at - total - (1 << k) if back else at + total
        inside = np.flatnonzero((begin >= 0) & (begin + distance < len(levels[k])))
        same = levels[k][begin[inside]] == levels[k][begin[inside] + distance[inside]]
        total[inside[same]] += 1 << k
    return total


def runs_of_words(words: np.ndarray, shortest: int = SHORTEST_RUN) -> np.ndarray:
    """Start, end and smallest period of every run in a sequence of word hashes, by start, then period."""
    name, length, levels, found = words, 1, [], []
    places = np.arange(len(words))
    while len(places):
        places = places[np.argsort(name[places], kind="stable")]
        same = name[places[1:]] == name[places[:-1]]
        if not same.any():
            break
        levels.append(name)
        found.append(_candidates(name, places, length))
        again = np.append(False, same) | np.append(same, False)
        places = np.sort(places[again])  # a longer factor can only recur where this one does
        name = mix(name[: max(0, len(name) - length)] * _TURN + name[length:])
        places, length = places[places < len(name)], 2 * length
    if not found:
        return np.zeros((0, 3), np.int64)
    at, period = (np.concatenate(part).astype(np.int64) for part in zip(*found, strict=True))
    order = np.lexsort((at, period))
    at, period = at[order], period[order]
    new = np.append(True, (np.diff(period) != 0) | (np.diff(at) > 1))[: len(at)]  # neighbours lie in one run
    at, period = at[new], period[new]
    start = at - _shared(levels, at, period, back=True)
    end = at + period + _shared(levels, at, period, back=False)
    runs = np.stack([start, end, period], 1)[end - start >= np.maximum(shortest, 2 * period)]
    runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
    smallest = np.append(True, np.any(runs[1:, :2] != runs[:-1, :2], axis=1))[: len(runs)]
    runs = runs[smallest]
    return runs[np.lexsort((runs[:, 2], runs[:, 0]))]


def _later_rounds(runs: np.ndarray, words: int) -> np.ndarray:
    """Marks the words that some run holds after its first round."""
    edge = np.zeros(words + 1, np.int64)
    np.add.at(edge, runs[:, 0] + runs[:, 2], 1)
    np.add.at(edge, runs[:, 1], -1)
    return np.cumsum(edge[:-1]) > 0


def _described(words: Words, shortest: int) -> Iterator[tuple[np.ndarray, str]]:
    """Per text: its runs (start, length, period) and the text without later rounds."""
    own = mix(words.text_of_word().astype(np.uint64) + _TURN)  # words of different texts never match
    runs = runs_of_words(mix(words.hashes() ^ own), shortest)
    dropped = _later_rounds(runs, len(words.starts))
    edges = np.searchsorted(runs[:, 0], words.first)
    data = words.data.tobytes()
    for i in range(words.texts):
        kept = data[words.text_starts[i] : words.text_starts[i + 1]].split()
        mine = runs[edges[i] : edges[i + 1]]
        if len(mine):
            gone = dropped[words.first[i] : words.first[i + 1]].tolist()
            kept = [word for word, drop in zip(kept, gone, strict=True) if not drop]
        yield np.stack([mine[:, 0] - words.first[i], mine[:, 1] - mine[:, 0], mine[:, 2]], 1), b" ".join(kept).decode()


def find_periodic_runs(documents: DataFrame, shortest: int = SHORTEST_RUN) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_words, runs and collapsed.

    ``runs`` holds start (word number from 0), length and smallest period, in words, of every run of
    at least ``shortest`` words, by start, then period.  ``collapsed`` is the text, its words joined
    by one space, without the words that any run repeats after its first round.  Words are separated
    by ASCII white space.  A null or empty text has no words, hence no runs and an empty result; rows
    with a null or repeated id are judged like any other; other columns are left out.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, words in split_words(batch["text"]):
                runs, texts = zip(*_described(words, shortest), strict=True)
                ends = np.cumsum([0, *map(len, runs)])
                fields = [pa.array(column) for column in np.concatenate(runs).T]
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(fields, fields=list(_RUN)))
                columns = [batch["doc_id"].slice(row, words.texts), pa.array(np.diff(words.first)), lists, pa.array(texts, pa.string())]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n_words", "runs", "collapsed"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, _FOUND)


def longest_run(runs: str = "runs"):
    """The longest run of each row; ties go to the smaller start, then the smaller period; null without runs."""
    ranked = F.transform(F.col(runs), lambda r: F.struct(r["length"].alias("length"), (-r["start"]).alias("b"), (-r["period"]).alias("p")))
    best = F.array_max(ranked)
    return F.when(best.isNotNull(), F.struct((-best["b"]).alias("start"), best["length"].alias("length"), (-best["p"]).alias("period")))
