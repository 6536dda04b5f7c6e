"""Group near-duplicate documents with ProbMinHash sketches.

Each document is a set of word shingles weighted by how often they occur.  A shingle is a
Poisson process whose rate is its weight; every arrival hits one random register, and a register
keeps the shingle that hit it first.  Two documents agree in a register with a probability equal
to their probability Jaccard similarity.  Arrivals are drawn in time order and stop at a time by
which all registers have been hit, so most shingles draw only once.

A text that repeats shingles gets a second sketch in which every shingle weighs 1.  There the
probability Jaccard similarity is that of the plain shingle sets, so two texts that differ mainly
in how often a line occurs still meet.

Equal texts are merged first.  Bands of registers then propose pairs, and the Jaccard similarity
of the whole shingle sets decides.  In a band bucket every text is first compared with the few
that meet most others over all bands.  Texts that are still in different groups are then compared
with one another inside the tasks, so no link within a bucket that could join two groups is missed
and no group is expanded into rows for all its pairs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.components import connected_components
from valuator.llm.packing import ranges
from valuator.llm.tables import stored
from valuator.llm.wordbytes import Words, distinct, mix, shingle_hashes, split_words
from valuator.session import materialize

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 24, 5
LEADERS = 4
BLOCK_TEXTS = 4096


def document_shingles(words: Words) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (text, shingle) pairs with their counts, ordered by text, then shingle.

    A text of one to four words is a single shingle; a text without words has none.
    """
    hashes, counts, text = words.hashes(), np.diff(words.first), words.text_of_word()
    shingles = shingle_hashes(hashes, SHINGLE_WORDS)
    texts = text[: len(shingles)]
    inside = text[SHINGLE_WORDS - 1 :] == texts
    shingles, texts = shingles[inside], texts[inside]
    short = np.flatnonzero((counts > 0) & (counts < SHINGLE_WORDS))
    if len(short):
        whole = [mix(np.bitwise_xor.reduce(mix(hashes[words.first[i] : words.first[i + 1]] + np.arange(counts[i], dtype=np.uint64))) + np.uint64([1])) for i in short]
        shingles, texts = np.concatenate([shingles, *whole]), np.concatenate([texts, short])
    order = np.lexsort((shingles, texts))
    shingles, texts = shingles[order], texts[order]
    new = np.append(True, (shingles[1:] != shingles[:-1]) | (texts[1:] != texts[:-1]))[: len(texts)]
    starts = np.flatnonzero(new)
    return texts[starts], shingles[starts], np.diff(np.append(starts, len(texts)))


def _uniform(h: np.ndarray) -> np.ndarray:
    return ((h >> np.uint64(11)).astype(np.float64) + 0.5) / (1 << 53)


def sketch(text: np.ndarray, shingle: np.ndarray, weight: np.ndarray, texts: int, registers: int) -> np.ndarray:
    """ProbMinHash registers (texts x registers) of weighted shingles; all zero without shingles."""
    rate = np.bincount(text, weight, minlength=texts)
    pending = rate > 0
    out = np.zeros((texts, registers), np.uint64)
    slack = np.log(registers) + 3.0
    while pending.any():
        limit = np.where(pending, registers * slack / np.maximum(rate, 1), -1.0)
        first = np.full(texts * registers, np.inf)
        hits = []
        live, state, clock = np.arange(len(text)), mix(shingle + np.uint64(0x7F4A7C15)), np.zeros(len(text))
        while len(live):
            clock = clock - np.log(_uniform(state)) / weight[live]
            early = clock <= limit[text[live]]
            live, state, clock = live[early], state[early], clock[early]
            register = (mix(state ^ np.uint64(0x5851F42D4C957F2D)) % np.uint64(registers)).astype(np.int64)
            slot = text[live] * registers + register
            np.minimum.at(first, slot, clock)
            hits.append((slot, clock, shingle[live]))
            state = mix(state + np.uint64(0x9E3779B97F4A7C15))
        slot, clock, hit = (np.concatenate(part) for part in zip(*hits, strict=True))
        won = first[slot] == clock
        full = np.isfinite(first).reshape(texts, registers).all(1) & pending
        values = np.zeros(texts * registers, np.uint64)
        values[slot[won]] = hit[won]
        out[full] = values.reshape(texts, registers)[full]
        pending &= ~full
        slack *= 2
    return out


def _band_hashes(registers: np.ndarray) -> np.ndarray:
    """One hash for each band of a text's registers (texts x bands)."""
    registers = registers.reshape(-1, BANDS, BAND_ROWS)
    total = np.arange(BANDS, dtype=np.uint64) + np.zeros((len(registers), 1), np.uint64)
    for k in range(BAND_ROWS):
        total = mix(total * np.uint64(31) + registers[:, :, k])
    return total.view(np.int64)


def text_bands(words: Words) -> list[np.ndarray]:
    """Distinct band hashes of each text, by shingle counts and by the plain shingle set; none without words."""
    text, shingle, weight = document_shingles(words)
    bands = list(_band_hashes(sketch(text, shingle, weight, words.texts, BANDS * BAND_ROWS)))
    repeating = np.unique(text[weight > 1])
    again = np.isin(text, repeating)
    own, plain = np.searchsorted(repeating, text[again]), np.ones(np.count_nonzero(again))
    for i, more in zip(repeating, _band_hashes(sketch(own, shingle[again], plain, len(repeating), BANDS * BAND_ROWS)), strict=True):
        bands[i] = distinct(np.concatenate([bands[i], more]))
    return [b if some else b[:0] for b, some in zip(bands, np.diff(words.first) > 0, strict=True)]


def sketch_documents(documents: DataFrame) -> DataFrame:
    """Per row: doc_id, words (a 128-bit hash of the word sequence) and band hashes (none without words)."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, bands = [], []
            for _, words in split_words(batch["text"], lower=True):
                bands += text_bands(words)
                hashes = words.hashes()
                place = np.arange(len(hashes)) - np.repeat(words.first[:-1], np.diff(words.first))
                for salt in (np.uint64(0x2545F491), np.uint64(0x4F6CDD1D)):
                    mixed = mix(hashes + mix(place.astype(np.uint64) + salt))
                    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(mixed, dtype=np.uint64)])
                    keys.append(sums[words.first[1:]] - sums[words.first[:-1]])
            key = np.stack([np.concatenate(keys[0::2]), np.concatenate(keys[1::2])], 1) if keys else np.zeros((0, 2))
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], pa.array([k.tobytes() for k in key], pa.binary()), pa.array(bands, pa.list_(pa.int64()))],
                ["doc_id", "words", "bands"],
            )

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, words binary, bands array<long>")


def _shingle_sets(texts: DataFrame) -> DataFrame:
    """Per row of ``texts`` (doc_id, text): its sorted distinct shingle hashes, packed."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = []
            for _, words in split_words(batch["text"], lower=True):
                text, shingle, _ = document_shingles(words)
                sets += [s.tobytes() for s in np.split(shingle, np.searchsorted(text, np.arange(1, words.texts)))]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(sets, pa.binary())], ["node", "shingles"])

    return texts.mapInArrow(run, "node long, shingles binary")


def _similar(pairs: DataFrame, sets: DataFrame, similarity: float) -> DataFrame:
    """The pairs (a, b) whose shingle sets have at least this Jaccard similarity."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for left, right in zip(batch["left"], batch["right"], strict=True):
                x, y = (np.frombuffer(v.as_buffer(), np.uint64) for v in (left, right))
                small, large = (x, y) if len(x) <= len(y) else (y, x)
                common = 0
                if len(small) >= similarity * len(large) > 0:
                    at = np.searchsorted(large, small)
                    common = np.count_nonzero(large[np.minimum(at, len(large) - 1)] == small)
                keep.append(common >= similarity * (len(x) + len(y) - common) and common > 0)
            yield pa.RecordBatch.from_arrays([batch["a"], batch["b"]], ["a", "b"]).filter(pa.array(keep, pa.bool_()))

    left = sets.select(F.col("node").alias("a"), F.col("shingles").alias("left"))
    right = sets.select(F.col("node").alias("b"), F.col("shingles").alias("right"))
    return pairs.join(right, "b").join(left, "a").select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _links_within(members: DataFrame, similarity: float) -> DataFrame:
    """Similar pairs (a, b) of different parts in each band bucket; only the links leave the tasks.

    ``members`` has band, size (of the bucket), node, part and shingles.  A bucket of more than
    ``BLOCK_TEXTS`` texts is dealt out in blocks, and every two blocks meet in a task of their own.
    """
    blocks = F.ceil(F.col("size") / BLOCK_TEXTS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    meets = F.transform(F.sequence(F.lit(0), blocks - 1), lambda k: F.xxhash64("band", F.least(k, own), F.greatest(k, own)))
    bins = 16 * int(members.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    cells = members.select(F.explode(meets).alias("cell"), "node", "part", "shingles").withColumn("bin", F.pmod("cell", F.lit(bins)))

    def compare(table: pa.Table) -> pa.Table:
        table = table.sort_by("cell")
        cell, node, part = (table[c].to_numpy() for c in ("cell", "node", "part"))
        sets = [np.frombuffer(v.as_buffer(), np.uint64) for v in table["shingles"]]
        edges, left, right = np.flatnonzero(np.diff(cell, prepend=cell[:1] - 1, append=cell[-1:] + 1)), [], []
        for start, stop in zip(edges[:-1], edges[1:], strict=True):
            own = sets[start:stop]
            sizes = np.array([len(s) for s in own])
            text = np.repeat(np.arange(len(own)), sizes)
            _, term = np.unique(np.concatenate(own), return_inverse=True)
            holders = text[np.argsort(term, kind="stable")]  # texts by term
            count = np.bincount(term)
            first, ends = np.cumsum(count) - count, np.cumsum(sizes)
            for i in range(len(own) - 1):
                terms = term[ends[i] - sizes[i] : ends[i]]
                common = np.bincount(holders[ranges(first[terms], count[terms])], minlength=len(own))[i + 1 :]
                close = common >= similarity * (sizes[i] + sizes[i + 1 :] - common)
                found = start + i + 1 + np.flatnonzero(close & (common > 0) & (part[start + i + 1 : stop] != part[start + i]))
                left += [node[start + i]] * len(found)
                right += node[found].tolist()
        return pa.table({"a": pa.array(left, pa.int64()), "b": pa.array(right, pa.int64())})

    return cells.groupBy("bin").applyInArrow(compare, "a long, b long")


def near_duplicate_classes(documents: DataFrame, similarity: float = 0.8) -> DataFrame:
    """Per row: doc_id and class_id, the smallest doc_id of its group of near-duplicates.

    Documents belong together if a chain of pairs of at least this Jaccard similarity (five-word
    shingles, A to Z lower-cased) joins them.  Texts with equal words are equal; texts without
    words, null included, are equal to one another.  Rows without an id are left out.
    """
    documents = documents.where(F.col("doc_id").isNotNull())
    sketches = materialize(sketch_documents(documents))
    texts = materialize(sketches.groupBy("words").agg(F.min("doc_id").alias("node"), F.first("bands").alias("bands")))
    buckets = texts.select("node", F.explode("bands").alias("band"))
    sizes = buckets.groupBy("band").agg(F.count("*").alias("size")).where("size > 1")
    shared = materialize(buckets.join(sizes, "band"))
    # The texts nearest to most others meet the most of them.  Each bucket is dealt into a few parts by
    # a hash of the text, and compared with the best text of each part.
    met = shared.groupBy("node").agg(F.sum("size").alias("met"))
    dealt = shared.join(met, "node").groupBy("band", F.pmod(F.xxhash64("node"), F.lit(LEADERS)).alias("deal"))
    leaders = dealt.agg(F.min(F.struct(-F.col("met"), "node")).getField("node").alias("leader")).select("band", "leader")
    stars = shared.select("band", "node").join(leaders, "band").where("node <> leader")
    pairs = materialize(stars.selectExpr("least(node, leader) as a", "greatest(node, leader) as b").distinct())
    sets = _shingle_sets(
        documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text")).join(
            shared.select(F.col("node").alias("doc_id")).distinct(), "doc_id", "left_semi"
        )
    )
    sets = materialize(sets.dropDuplicates(["node"]))
    links = materialize(_similar(pairs, sets, similarity))
    groups = connected_components(links)
    # Texts of one bucket that are still apart are compared with one another.
    placed = shared.join(groups, "node", "left").select("band", "node", F.coalesce("component", "node").alias("part"))
    spread = placed.groupBy("band").agg(F.min("part").alias("low"), F.max("part").alias("high"), F.count("*").alias("size"))
    apart = placed.join(spread.where("low < high").select("band", "size"), "band")
    more = materialize(_links_within(apart.join(sets, "node"), similarity))
    if not more.isEmpty():
        groups = connected_components(links.union(more))
    classes = texts.select("words", "node").join(groups, "node", "left")
    return sketches.select("doc_id", "words").join(classes, "words").select(
        "doc_id", F.coalesce("component", "node").alias("class_id")
    )


def document_classes(spark: SparkSession, base_dir: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicate_classes(stored(spark, base_dir, "documents"))
