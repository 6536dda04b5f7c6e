"""Find training documents that contain benchmark items.

The items are indexed by BM25: each word has a posting list of the items that hold it, cut into
blocks with the greatest weight of each.  Every passage of every document is a query: windows of
words slide over the whole text.  A window first follows only the lists in which its words are
among an item's heavier ones, so common words cost nothing; where these could reach the
threshold, the block's greatest weights decide whether its items are scored at all.  Items that
do reach it are checked by the share of their word shingles found in the passage: that of the
whole item, or those of its question and its answer, which may stand apart.  Short parts have
shorter shingles, down to single words, so one changed word does not hide a part of five words
or more.

Weights are divided by the item's score against itself, so one threshold suits all items.
Items of similar length share a block, whose windows are twice as long as its longest item and
advance by half, so each copy of an item lies whole in some window.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.tables import stored
from valuator.llm.wordbytes import distinct, shingle_hashes, split_words

SHINGLE_WORDS = 5
BLOCK_ITEMS = 32
SHARD_ITEMS = 20_000
LIGHT_SHARE = 0.65  # of the threshold: what an item's lightest words may weigh together to be passed over at first
STEP_POSTINGS = 1 << 20  # entries of posting lists held at once
K1, B = 1.2, 0.75
SCHEMA = "doc_id long, item_id long, score double, question_overlap double, answer_overlap double, first_word long"


@dataclass(frozen=True)
class ItemIndex:
    """Posting lists of the items' words, each cut into blocks of items of similar length.

    List ``n`` names the items of one block that hold one word: ``items[starts[n] : starts[n + 1]]`` with their
    ``weights``.  ``lists`` ascends and is word * number of blocks + block; ``largest`` is the greatest weight
    of each list.  The ``leading`` arrays repeat block and greatest weight of the lists in which the word is
    one of an item's heavier ones; those of word ``w`` begin at ``leading_starts[w]``.
    """

    terms: np.ndarray
    item_ids: list[int | None]
    parts: list[tuple[np.ndarray, np.ndarray, np.ndarray]]
    sizes: list[tuple[int, int, int]]
    longest: np.ndarray
    lists: np.ndarray
    largest: np.ndarray
    starts: np.ndarray
    items: np.ndarray
    weights: np.ndarray
    leading_starts: np.ndarray
    leading_blocks: np.ndarray
    leading_weights: np.ndarray


def _hashed(texts: list[str]) -> list[np.ndarray]:
    out = []
    for _, words in split_words(pa.array(texts, pa.string()), lower=True, bare=True):
        out += np.split(words.hashes(), words.first[1:-1])
    return out


def _shingle_size(words: int) -> int:
    """The longest shingle, up to ``SHINGLE_WORDS``, of which one changed word leaves four fifths."""
    return min(SHINGLE_WORDS, max(1, (words + 1) // 6))


def _shingles(words: np.ndarray) -> np.ndarray:
    return distinct(shingle_hashes(words, _shingle_size(len(words))))


def build_index(items: list, threshold: float) -> ItemIndex | None:
    """Index rows of (item_id, question, answer) without those that hold no word; None if no row is left."""
    questions, answers = _hashed([r["question"] for r in items]), _hashed([r["answer"] for r in items])
    rows = sorted((len(q) + len(a), i) for i, (q, a) in enumerate(zip(questions, answers, strict=True)) if len(q) + len(a))
    if not rows:
        return None
    wholes = [(questions[i], answers[i], np.concatenate([questions[i], answers[i]])) for _, i in rows]
    words, times = (np.concatenate(c) for c in zip(*(np.unique(w, return_counts=True) for *_, w in wholes), strict=True))
    lengths = np.array([n for n, _ in rows])
    item = np.repeat(np.arange(len(rows)), [len(distinct(w)) for *_, w in wholes])
    terms, term, spread = np.unique(words, return_inverse=True, return_counts=True)
    rarity = np.log1p((len(rows) - spread + 0.5) / (spread + 0.5))
    weight = rarity[term] * times * (K1 + 1) / (times + K1 * (1 - B + B * lengths[item] / lengths.mean()))
    weight /= np.bincount(item, weight)[item]

    order, leads = np.lexsort((weight, item)), np.zeros(len(weight), bool)
    # Each item's weights sum to 1, so the running sum less the items before is the sum within the item.
    leads[order] = np.cumsum(weight[order]) - item[order] > LIGHT_SHARE * threshold

    blocks = -(-len(rows) // BLOCK_ITEMS)
    of_entry = term * blocks + item // BLOCK_ITEMS
    order = np.lexsort((item, of_entry))
    of_entry, item, weight, leads = of_entry[order], item[order], weight[order], leads[order]
    starts = np.flatnonzero(np.diff(of_entry, prepend=-1))
    lists, largest = of_entry[starts], np.maximum.reduceat(weight, starts)
    leading = np.maximum.reduceat(weight * leads, starts)
    of_leading = lists[leading > 0]
    return ItemIndex(
        terms=terms,
        item_ids=[items[i]["item_id"] for _, i in rows],
        parts=[tuple(_shingles(part) for part in whole) for whole in wholes],
        sizes=[tuple(_shingle_size(len(part)) for part in whole) for whole in wholes],
        longest=np.maximum.reduceat(lengths, np.arange(0, len(rows), BLOCK_ITEMS)),
        lists=lists,
        largest=largest.astype(np.float32),
        starts=np.append(starts, len(item)).astype(np.int32),
        items=item.astype(np.int32),
        weights=weight.astype(np.float32),
        leading_starts=np.searchsorted(of_leading, np.arange(len(terms) + 2) * blocks),
        leading_blocks=(of_leading % blocks).astype(np.int32),
        leading_weights=leading[leading > 0].astype(np.float32),
    )


def _ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """starts[0], starts[0] + 1, ... (counts[0] numbers), then the same for the next start."""
    return np.arange(counts.sum()) + np.repeat(starts - np.cumsum(counts) + counts, counts)


def _totals(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Distinct keys, ascending, and the sum of each one's values."""
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    starts = np.flatnonzero(np.diff(keys, prepend=-1))
    return keys[starts], np.add.reduceat(values[order], starts) if len(starts) else values


def _near_windows(index: ItemIndex, term: np.ndarray, first: np.ndarray, threshold: float) -> Iterator[tuple]:
    """Blocks, begins and ends of the windows whose leading words could lift an item to the threshold.

    An item's other words weigh at most ``LIGHT_SHARE`` of the threshold, so a match has the rest in leading ones.
    Each text is cut into cells as long as the block's longest item; a window is two cells.
    """
    number = index.leading_starts[term + 1] - index.leading_starts[term]
    text, count = np.repeat(np.arange(len(first) - 1), np.diff(first)), len(term)
    before, reach = np.cumsum(number) - number, 2 * int(index.longest.max())
    cuts = np.append(np.flatnonzero(np.diff(before // STEP_POSTINGS, prepend=-1)), count)
    for start, stop in zip(cuts[:-1], cuts[1:], strict=True):
        # Windows that begin from start to stop, with the words that the last of them reach, and the cell before.
        low = max(0, start - reach)
        words = low + np.flatnonzero(number[low : stop + reach])
        lists = _ranges(index.leading_starts[term[words]], number[words])
        word = np.repeat(words, number[words])
        block = index.leading_blocks[lists].astype(np.int64)
        cell = word - (word - first[text[word]]) % index.longest[block]
        cells, sums = _totals(block * count + cell, index.leading_weights[lists])
        block, cell = np.divmod(cells, count)
        step, begin, end = index.longest[block], first[text[cell]], first[text[cell] + 1]
        opens, follows = (cell == begin) | (cell + step < end), cell > begin
        keys, sums = _totals(np.concatenate([cells[opens], (cells - step)[follows]]), np.concatenate([sums[opens], sums[follows]]))
        block, begin = np.divmod(keys[sums >= (1 - LIGHT_SHARE) * threshold - 1e-4], count)
        own = (begin >= start) & (begin < stop)
        block, begin = block[own], begin[own]
        yield block, begin, np.minimum(begin + 2 * index.longest[block], first[text[begin] + 1])


def _matches(index: ItemIndex, term: np.ndarray, windows: tuple, threshold: float) -> Iterator[tuple[int, int, int, float]]:
    """(begin, end, item, score) of every window and item that reach the threshold.

    Items are scored only where the block's greatest weights of the window's distinct words reach it.
    """
    block, begin, end = windows
    blocks, unknown = len(index.longest), len(index.terms)
    for part in np.array_split(np.arange(len(begin)), int((end - begin).sum()) // STEP_POSTINGS + 1):
        length = end[part] - begin[part]
        seen = distinct(np.repeat(part, length) * (unknown + 1) + term[_ranges(begin[part], length)])
        window, word = np.divmod(seen, unknown + 1)
        wanted = word * blocks + block[window]
        place = np.minimum(np.searchsorted(index.lists, wanted), len(index.lists) - 1)
        found = index.lists[place] == wanted
        window, place = window[found], place[found]
        close = np.bincount(window, index.largest[place], minlength=len(begin))[window] >= threshold - 1e-4
        window, place = window[close], place[close]
        size = index.starts[place + 1] - index.starts[place]
        postings = _ranges(index.starts[place], size)
        pairs, scores = _totals(np.repeat(window, size) * len(index.item_ids) + index.items[postings], index.weights[postings])
        for pair, score in zip(pairs[scores >= threshold].tolist(), scores[scores >= threshold].tolist(), strict=True):
            at, item = divmod(pair, len(index.item_ids))
            yield int(begin[at]), int(end[at]), item, score


def _share(part: np.ndarray, found: np.ndarray) -> float:
    return float(np.isin(part, found).mean()) if len(part) else 1.0


def _leaks(index: ItemIndex, hashes: np.ndarray, first: np.ndarray, threshold: float, overlap: float) -> dict:
    """Best verified match of each (text, item): score, question share, answer share, first word."""
    found: dict[tuple[int, int], tuple] = {}
    places = np.minimum(np.searchsorted(index.terms, hashes), len(index.terms) - 1)
    term = np.where(index.terms[places] == hashes, places, len(index.terms))
    for windows in _near_windows(index, term, first, threshold):
        for begin, end, item, score in _matches(index, term, windows, threshold):
            text = int(np.searchsorted(first, begin, "right")) - 1
            if (text, item) in found and found[text, item][0] >= score:
                continue
            passage = hashes[begin:end]
            question, answer, whole = (
                _share(part, shingle_hashes(passage, size)) for part, size in zip(index.parts[item], index.sizes[item], strict=True)
            )
            if whole >= overlap or min(question, answer) >= overlap:
                found[text, item] = (score, question, answer, begin - int(first[text]))
    return found


def find_leaks(documents: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """One row per (document, benchmark item found in it), with its best-scoring passage.

    ``items`` has item_id, question and answer; a missing answer counts as found.  A match needs
    ``overlap`` of the whole item's shingles, or of both the question's and the answer's.  Rows with a
    null text hold no passage.  The index of up to ``SHARD_ITEMS`` items goes to every task;
    more items are searched in several passes over the documents.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    result = documents.sparkSession.createDataFrame([], SCHEMA)
    for index in _indexes(items, threshold):
        result = result.unionByName(_search(texts, index, threshold, overlap))
    return result


def without_leaks(documents: DataFrame, items: DataFrame, threshold: float = 0.7, overlap: float = 0.8) -> DataFrame:
    """The rows of ``documents`` in which ``find_leaks`` finds no item, each judged by its own text."""
    for index in _indexes(items, threshold):
        documents = _without(documents, index, threshold, overlap)
    return documents


def _without(documents: DataFrame, index: ItemIndex, threshold: float, overlap: float) -> DataFrame:
    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean = np.ones(batch.num_rows, bool)
            for row, words in split_words(batch["text"], lower=True, bare=True):
                found = _leaks(index, words.hashes(), words.first, threshold, overlap)
                clean[np.array([row + text for text, _ in found], np.int64)] = False
            yield batch.filter(pa.array(clean))

    return documents.mapInArrow(keep, documents.schema)


def _indexes(items: DataFrame, threshold: float) -> Iterator[ItemIndex]:
    """Indexes of up to about ``SHARD_ITEMS`` items each that together hold all items with any word."""
    items = items.select("item_id", *[F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("question", "answer")])
    shards = max(1, -(-items.count() // SHARD_ITEMS))
    for shard in range(shards):
        own = items.where(F.pmod(F.xxhash64("item_id", "question", "answer"), F.lit(shards)) == shard)
        index = build_index(own.collect(), threshold)
        if index is not None:
            yield index


def _search(texts: DataFrame, index: ItemIndex, threshold: float, overlap: float) -> DataFrame:
    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids, rows = batch["doc_id"], []
            for row, words in split_words(batch["text"], lower=True, bare=True):
                for (text, item), match in _leaks(index, words.hashes(), words.first, threshold, overlap).items():
                    rows.append((ids[row + text].as_py(), index.item_ids[item], *match))
            columns = zip(*rows, strict=True) if rows else [[]] * 6
            types = [pa.int64()] * 2 + [pa.float64()] * 3 + [pa.int64()]
            names = ["doc_id", "item_id", "score", "question_overlap", "answer_overlap", "first_word"]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)], names)

    return texts.mapInArrow(search, SCHEMA)


def questions_and_answers(benchmark: DataFrame) -> DataFrame:
    """Split each item text: the last sentence is the answer, what stands before it the question."""
    text = F.coalesce(F.col("text"), F.lit(""))
    answer = F.regexp_extract(text, r"[.!?]\s+([^.!?]+[.!?]*\s*)$", 1)
    split = benchmark.select("item_id", text.alias("text"), answer.alias("answer"))
    return split.select("item_id", F.expr("left(text, length(text) - length(answer))").alias("question"), "answer")


def benchmark_leaks(spark: SparkSession, base_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how much of it was found."""
    return find_leaks(stored(spark, base_dir, "documents"), questions_and_answers(stored(spark, base_dir, "benchmark")))
