"""Exact highest inner products between query vectors and all vectors.

Every query meets every vector, in blocks.  Blocks of queries are sent to the vectors in slices
of bounded size; the vectors stay where they are read.  Within a pair of blocks, scores build up
one dimension at a time: a query scatters its non-zero weight over the dimension's postings (the
vectors that are not zero there) into a dense array of scores.  The best of each block are
selected by partition and merged, first within a task, then across tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuator.llm.tables import stored
from valuator.session import materialize

BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
SLICE_BYTES = 32 << 20


def whole_vectors(vectors: DataFrame, scale: int) -> DataFrame:
    """vec_id and the components as floor(scale * x); rows with a null or non-finite part are left out."""
    values = F.transform("embedding", lambda x: x.cast("double"))
    bad = F.exists("values", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    kept = vectors.select(F.col("vec_id").cast("long").alias("vec_id"), values.alias("values"))
    kept = kept.where(F.col("vec_id").isNotNull() & F.col("values").isNotNull()).where(~bad)
    return kept.select("vec_id", F.transform("values", lambda x: F.floor(x * scale)).alias("values"))


def _blocks(vectors: DataFrame, size: int) -> DataFrame:
    """Pack rows into blocks of up to ``size``: ids, and components by dimension (short vectors end in zeros)."""

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, size):
                part = batch.slice(start, size)
                lists = part["values"]
                lengths = np.diff(lists.offsets.to_numpy())
                grid = np.zeros((part.num_rows, max(1, lengths.max())), np.int64)
                grid[np.arange(grid.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([part["vec_id"].to_numpy().tobytes()]), pa.array([np.ascontiguousarray(grid.T).tobytes()])],
                    ["ids", "grid"],
                )

    return vectors.mapInArrow(pack, "ids binary, grid binary")


def _top(ids: np.ndarray, scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` highest scores and their ids; ties go to smaller ids."""
    if len(ids) > k:
        kept = np.flatnonzero(scores >= np.partition(scores, len(ids) - k)[len(ids) - k])
        ids, scores = ids[kept], scores[kept]
    order = np.lexsort((ids, -scores))[:k]
    return ids[order], scores[order]


def _postings(grid: np.ndarray) -> list[tuple[slice | np.ndarray, np.ndarray]]:
    """Per dimension: the places of the vectors that are not zero there, and their values."""
    full = grid.all(1)
    places = [slice(None) if whole else np.flatnonzero(values) for values, whole in zip(grid, full, strict=True)]
    return [(where, values[where]) for where, values in zip(places, grid, strict=True)]


def _block_scores(vectors: int, postings: list, weights: np.ndarray) -> np.ndarray:
    """Inner products of one query with all vectors of a block."""
    scores = np.zeros(vectors, np.int64)
    for dimension in np.flatnonzero(weights[: len(postings)]):
        where, values = postings[dimension]
        scores[where] += weights[dimension] * values
    return scores


def _slices(asked: DataFrame) -> Iterator[list[int]]:
    """Numbers of query blocks, in lists that hold up to ``SLICE_BYTES`` (or one block) together."""
    chosen, size = [], 0
    for row in asked.select("part", (F.length("query_ids") + F.length("query_grid")).alias("size")).toLocalIterator():
        if chosen and size + row["size"] > SLICE_BYTES:
            yield chosen
            chosen, size = [], 0
        chosen.append(row["part"])
        size += row["size"]
    if chosen:
        yield chosen


def top_matches(vectors: DataFrame, queries: DataFrame, k: int = 5, scale: int = 256) -> DataFrame:
    """Per query, its ``k`` highest inner products: query_id, rank (from 1), vec_id, score.

    Both tables have vec_id and embedding.  Components count as floor(scale * x).  A vector never
    matches a query of its own id; a query without any other vector has no rows, and an empty table
    gives none.  Rows that share a vec_id are vectors of their own: each such query row gets its own
    ranks from 1 to ``k``.  Other columns are ignored.
    """
    rows = whole_vectors(queries, scale).hint("rebalance")
    asked = materialize(_blocks(rows, BLOCK_QUERIES).withColumn("part", F.monotonically_increasing_id()))
    asked = asked.select("part", F.col("ids").alias("query_ids"), F.col("grid").alias("query_grid"))
    blocks = _blocks(whole_vectors(vectors, scale), BLOCK_VECTORS)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[tuple[int, int], tuple[int, np.ndarray, np.ndarray]] = {}
        for batch in batches:
            for part, *packed in zip(*(batch[c] for c in ("part", "ids", "grid", "query_ids", "query_grid")), strict=True):
                ids, grid, query_ids, query_grid = (np.frombuffer(v.as_buffer(), np.int64) for v in packed)
                postings = _postings(grid.reshape(-1, len(ids)))
                weights = query_grid.reshape(-1, len(query_ids)).T
                for place, query in enumerate(query_ids.tolist()):
                    scores, other = _block_scores(len(ids), postings, weights[place]), ids != query
                    found = _top(ids[other], scores[other], k)
                    key = (part.as_py(), place)
                    if key in best:
                        found = _top(*(np.concatenate(both) for both in zip(best[key][1:], found, strict=True)), k)
                    best[key] = (query, *found)
        names = ["part", "place", "query_id", "vec_id", "score"]
        for (part, place), (query, ids, scores) in best.items():
            same = [np.full(len(ids), value, np.int64) for value in (part, place, query)]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in (*same, ids, scores)], names)

    schema = "part long, place long, query_id long, vec_id long, score long"
    matches = vectors.sparkSession.createDataFrame([], schema)
    for parts in _slices(asked):
        meeting = blocks.withColumn("part", F.explode(F.lit(parts).cast("array<long>")))
        pairs = meeting.join(F.broadcast(asked.where(F.col("part").isin(parts))), "part")
        matches = matches.union(pairs.mapInArrow(search, schema))
    order = Window.partitionBy("part", "place").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The five closest vectors of every fiftieth embedding."""
    vectors = stored(spark, base_dir, "embeddings")
    return top_matches(vectors, vectors.where("vec_id % 50 = 0"))
