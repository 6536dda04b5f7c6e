"""A random forest whose trees are too large for one machine: they are grown and kept in parts.

Spark ML's forest holds every node in the driver while it fits and sends the whole forest to each
task that predicts.  Deep trees have about as many nodes as training rows, so that ends at some
100,000 rows.  Here the rows are cut into bins once.  Nodes that many rows reach are split by summing
histograms over all partitions.  The rows of each node below them are then shuffled together, and one
task grows that subtree.  To predict, rows are sent to the subtrees that they reach, and the values
of all trees are averaged.

The rules are those of Spark ML: bootstrap draws with replacement, cuts between quantile bins, the
largest decrease of variance, and a third of the inputs tried at each split.  What a tree draws depends
only on the seed, its number and the place of the rows, so a smaller forest is the start of a larger one.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml import Estimator, Model
from pyspark.ml.functions import vector_to_array
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.param.shared import HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed
from pyspark.ml.util import (
    DefaultParamsReadable,
    DefaultParamsReader,
    DefaultParamsWritable,
    DefaultParamsWriter,
    MLReadable,
    MLReader,
    MLWritable,
    MLWriter,
)
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.storagelevel import StorageLevel

from valuator.session import materialize, written

_ROW = "_row"
_SUBTREE = "tree int, node long, depth int, nodes long, feature binary, cut binary, value binary, gains array<double>"
_CELLS = 1 << 18  # histogram cells that a task holds at once

# Splits known so far of one tree: sorted node numbers, their inputs and their cuts.  The children of
# node n are 2n and 2n + 1; the root is 1.
Splits = tuple[np.ndarray, np.ndarray, np.ndarray]


def _mixed(x: np.ndarray) -> np.ndarray:
    """Evenly spread 64-bit hashes of whole numbers."""
    x = x.astype(np.uint64) + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _draws(rows: np.ndarray, tree: int, seed: int, rate: float) -> np.ndarray:
    """How often a tree's bootstrap sample holds each row: Poisson numbers with mean ``rate``."""
    chance = (_mixed(_mixed(rows) ^ _mixed(np.array([seed * 1_000_003 + tree]))) >> np.uint64(11)) / 2.0**53
    ends = np.cumsum([math.exp(-rate) * rate**i / math.factorial(i) for i in range(20)])
    return np.searchsorted(ends, chance, side="right").astype(np.uint8)


def _tried(nodes: np.ndarray, tree: int, seed: int, inputs: int) -> np.ndarray:
    """The inputs tried at each node, a third of all."""
    keys = _mixed(_mixed(nodes)[:, None] ^ _mixed(np.arange(inputs) + (seed * 1_000_003 + tree) * 4096)[None, :])
    return np.argsort(keys, axis=1)[:, : math.ceil(inputs / 3)]


def _histograms(bins: np.ndarray, weight: np.ndarray, label: np.ndarray, at: np.ndarray, tried: np.ndarray, width: int) -> np.ndarray:
    """Summed weights and labels for each node, tried input and bin; ``at`` is each row's node."""
    nodes, tries = tried.shape
    found = np.take_along_axis(bins, tried[at], axis=1)
    cell = ((at[:, None] * tries + np.arange(tries)) * width + found).ravel()
    sums = [np.bincount(cell, np.repeat(v, tries), nodes * tries * width) for v in (weight, weight * label)]
    return np.stack(sums).reshape(2, nodes, tries, width)


def _best_splits(histograms: np.ndarray, least: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per node: the place of the best input among those tried, its last bin on the left, and the decrease
    of the summed squared error (0 if no split helps)."""
    left_n, left_s = np.cumsum(histograms, axis=3)
    n, s = left_n[:, :, -1:], left_s[:, :, -1:]
    left_n, left_s = left_n[:, :, :-1], left_s[:, :, :-1]
    right_n, right_s = n - left_n, s - left_s
    explained = left_s**2 / np.maximum(left_n, 1) + right_s**2 / np.maximum(right_n, 1)
    gain = explained - s**2 / np.maximum(n, 1)
    gain[(left_n < least) | (right_n < least) | (gain <= 1e-12 * explained)] = 0  # smaller gains are rounding
    flat = gain.reshape(len(gain), -1)
    best = flat.argmax(axis=1)
    return best // gain.shape[2], best % gain.shape[2], flat[np.arange(len(flat)), best]


def _place(bins: np.ndarray, splits: Splits) -> np.ndarray:
    """The node that each row reaches by the splits known so far."""
    ids, feature, cut = splits
    node, moving = np.ones(len(bins), np.int64), np.arange(len(bins))
    while len(ids) and len(moving):
        at = np.minimum(np.searchsorted(ids, node[moving]), len(ids) - 1)
        inner = ids[at] == node[moving]
        moving, at = moving[inner], at[inner]
        node[moving] = 2 * node[moving] + (bins[moving, feature[at]] > cut[at])
    return node


def _grow(bins: np.ndarray, weight: np.ndarray, label: np.ndarray, root: int, tree: int, plan: dict) -> dict:
    """The subtree below ``root``, level by level: input (-1: leaf) and cut of each node, and the leaves' values."""
    ids, at = np.array([root], np.int64), np.zeros(len(label), np.int64)
    low, high, gains = label.min(), label.max(), np.zeros(bins.shape[1])
    features, cuts, values, levels = [], [], [], 0
    while len(ids):
        n = np.bincount(at, weight, len(ids))
        mean = np.clip(np.bincount(at, weight * label, len(ids)) / n, low, high)
        feature, cut = np.full(len(ids), -1, np.int8), np.zeros(len(ids), np.uint8)
        splittable = np.flatnonzero((n >= 2 * plan["least"]) & (ids < 1 << plan["depth"]))
        step = max(1, _CELLS // (math.ceil(bins.shape[1] / 3) * plan["width"]))
        for start in range(0, len(splittable), step):
            some = splittable[start : start + step]
            rows = slice(*np.searchsorted(at, [some[0], some[-1] + 1]))  # rows are sorted by node
            place = np.full(some[-1] - some[0] + 1, -1)
            place[some - some[0]] = np.arange(len(some))
            own = place[at[rows] - some[0]]
            kept = own >= 0
            tried = _tried(ids[some], tree, plan["seed"], bins.shape[1])
            sums = _histograms(bins[rows][kept], weight[rows][kept], label[rows][kept], own[kept], tried, plan["width"])
            which, last, gain = _best_splits(sums, plan["least"])
            good = gain > 0
            chosen = tried[np.arange(len(some)), which][good]
            feature[some[good]], cut[some[good]] = chosen, last[good]
            gains += np.bincount(chosen, gain[good], bins.shape[1])
        inner = feature >= 0
        features.append(feature), cuts.append(cut), values.append(mean[~inner])
        ids = np.stack([2 * ids[inner], 2 * ids[inner] + 1], axis=1).ravel()
        levels += 1
        kept = inner[at]
        bins, weight, label, at = bins[kept], weight[kept], label[kept], at[kept]
        right = bins[np.arange(len(at)), feature[at]] > cut[at]
        at = 2 * (np.cumsum(inner) - 1)[at] + right
        order = np.argsort(at, kind="stable")
        bins, weight, label, at = bins[order], weight[order], label[order], at[order]
    feature = np.concatenate(features)
    return {
        "tree": tree,
        "node": root,
        "depth": int(root).bit_length() - 2 + levels,
        "nodes": len(feature),
        "feature": feature.tobytes(),
        "cut": np.concatenate(cuts).tobytes(),
        "value": np.concatenate(values).tobytes(),
        "gains": gains.tolist(),
    }


def _values(subtree: pd.Series, bins: np.ndarray) -> np.ndarray:
    """The value of the leaf that each row reaches in a subtree."""
    feature, cut = np.frombuffer(subtree["feature"], np.int8), np.frombuffer(subtree["cut"], np.uint8)
    before = np.cumsum(feature >= 0)  # the children of the i-th inner node are nodes 2i - 1 and 2i
    at, moving = np.zeros(len(bins), np.int64), np.arange(len(bins))
    while len(moving):
        here = at[moving]
        inner = feature[here] >= 0
        moving, here = moving[inner], here[inner]
        at[moving] = 2 * before[here] - 1 + (bins[moving, feature[here]] > cut[here])
    return np.frombuffer(subtree["value"])[at - before[at]]


def _binned(rows: DataFrame, thresholds: list[list[float]], *others: str) -> DataFrame:
    """One row for each batch of ``rows`` (features, then ``others``): bins, and the packed other columns."""
    cuts = [np.array(t) for t in thresholds]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first = TaskContext.get().partitionId() << 33
        for batch in batches:
            if batch.num_rows:
                x = batch.column(0).flatten().to_numpy(zero_copy_only=False).reshape(batch.num_rows, -1)
                bins = np.stack([np.searchsorted(c, x[:, i]) for i, c in enumerate(cuts)], axis=1).astype(np.uint8)
                packed = [[batch.column(i + 1).to_numpy(zero_copy_only=False).tobytes()] for i in range(len(others))]
                yield pa.RecordBatch.from_pydict({"first": [first], "bins": [bins.tobytes()], **dict(zip(others, packed, strict=True))})
                first += batch.num_rows

    return rows.mapInArrow(run, "first long, bins binary" + "".join(f", {c} binary" for c in others))


class _LargeForestParams(HasFeaturesCol, HasLabelCol, HasPredictionCol, HasSeed):
    numTrees = Param(Params._dummy(), "numTrees", "number of trees", typeConverter=TypeConverters.toInt)
    maxDepth = Param(Params._dummy(), "maxDepth", "largest depth of a leaf", typeConverter=TypeConverters.toInt)
    maxBins = Param(Params._dummy(), "maxBins", "bins of each input", typeConverter=TypeConverters.toInt)
    minInstancesPerNode = Param(Params._dummy(), "minInstancesPerNode", "least rows of a leaf", typeConverter=TypeConverters.toInt)
    subsamplingRate = Param(Params._dummy(), "subsamplingRate", "draws of a tree per training row", typeConverter=TypeConverters.toFloat)
    taskRows = Param(Params._dummy(), "taskRows", "most draws from which one task grows a subtree", typeConverter=TypeConverters.toInt)

    def __init__(self) -> None:
        super().__init__()
        self._setDefault(numTrees=20, maxDepth=25, maxBins=32, minInstancesPerNode=1, subsamplingRate=0.5, taskRows=250_000, seed=42)


class LargeForestRegressor(Estimator, _LargeForestParams, DefaultParamsReadable, DefaultParamsWritable):
    """Estimator of a regression forest of any size."""

    def __init__(self, **params: object) -> None:
        super().__init__()
        self._set(**params)

    def _fit(self, dataset: DataFrame) -> LargeForestModel:
        get = self.getOrDefault
        rows = dataset.select(vector_to_array(get("featuresCol")).alias("x"), F.col(get("labelCol")).cast("double").alias("label"))
        inputs, shares = len(rows.first()["x"]), [i / get("maxBins") for i in range(1, get("maxBins"))]
        ends = rows.agg(*(F.percentile_approx(F.col("x")[i], shares, 10_000) for i in range(inputs))).first()
        thresholds = [sorted(set(e)) for e in ends]
        binned = _binned(rows, thresholds, "label").persist(StorageLevel.MEMORY_AND_DISK)
        try:
            plan = {"seed": get("seed"), "width": get("maxBins"), "depth": get("maxDepth"), "least": get("minInstancesPerNode"), "inputs": inputs}
            plan |= {"trees": get("numTrees"), "rate": get("subsamplingRate")}
            splits = split_crowded_nodes(binned, plan, get("taskRows"))
            subtrees = written(grow_subtrees(binned, plan, splits), "forest")
        finally:
            binned.unpersist()
        return self._copyValues(LargeForestModel(subtrees, splits, thresholds))


def _by_tree(splits: list[list], trees: int) -> list[Splits]:
    """``splits`` (tree, node, input, cut, gain) as sorted arrays for each tree."""
    own: list[list] = [[] for _ in range(trees)]
    for tree, *split in splits:
        if tree < trees:
            own[tree].append(split[:3])
    return [tuple(np.array(sorted(s), np.int64).reshape(-1, 3).T) for s in own]


def _drawn(chunk, plan: dict, tree: int, splits: Splits) -> tuple[np.ndarray, ...]:
    """Bins, draws, labels and nodes of those rows of a chunk that a tree's sample holds."""
    label = np.frombuffer(chunk.label)
    weight = _draws(chunk.first + np.arange(len(label)), tree, plan["seed"], plan["rate"])
    held = weight > 0
    bins = np.frombuffer(chunk.bins, np.uint8).reshape(len(label), -1)[held]
    return bins, weight[held], label[held], _place(bins, splits)


def split_crowded_nodes(binned: DataFrame, plan: dict, most: int) -> list[list]:
    """Split nodes by histograms over all partitions until none has more than ``most`` draws.

    Returns tree, node, input, cut and gain of each.  A crowded node that no split helps stays whole.
    """
    rows = binned.agg(F.sum(F.length("label") / 8)).first()[0]
    crowded, splits = {(t, 1) for t in range(plan["trees"]) if rows * plan["rate"] > most}, []
    while crowded:
        known, wanted = _by_tree(splits, plan["trees"]), [np.array(sorted(n for t, n in crowded if t == tree)) for tree in range(plan["trees"])]

        def count(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            sums: dict = {}
            for chunk in (c for frame in frames for c in frame.itertuples()):
                for tree, nodes in enumerate(wanted):
                    if len(nodes):
                        bins, weight, label, node = _drawn(chunk, plan, tree, known[tree])
                        at = np.minimum(np.searchsorted(nodes, node), len(nodes) - 1)
                        own = nodes[at] == node
                        tried = _tried(nodes, tree, plan["seed"], plan["inputs"])
                        found = _histograms(bins[own], weight[own], label[own], at[own], tried, plan["width"])
                        sums[tree] = sums.get(tree, 0) + found
            for tree, found in sums.items():
                yield pd.DataFrame({"tree": tree, "node": wanted[tree], "sums": [found[:, i].tobytes() for i in range(len(wanted[tree]))]})

        def choose(parts: pd.DataFrame) -> pd.DataFrame:
            tree, node = int(parts["tree"].iloc[0]), int(parts["node"].iloc[0])
            tried = _tried(np.array([node]), tree, plan["seed"], plan["inputs"])[0]
            sums = np.sum(np.stack([np.frombuffer(s) for s in sorted(parts["sums"])]), axis=0).reshape(2, 1, len(tried), plan["width"])
            which, last, gain = (v[0] for v in _best_splits(sums, plan["least"]))
            left = sums[0, 0, which, : last + 1].sum()
            return pd.DataFrame([(tree, node, tried[which], last, gain, left, sums[0, 0, which].sum() - left)], columns=names)

        names = ["tree", "node", "feature", "cut", "gain", "to_left", "to_right"]
        counted = binned.mapInPandas(count, "tree int, node long, sums binary").groupBy("tree", "node")
        crowded_next = set()
        for r in counted.applyInPandas(choose, "tree int, node long, feature int, cut int, gain double, to_left double, to_right double").collect():
            if r["gain"] > 0:
                splits.append([r["tree"], r["node"], r["feature"], r["cut"], r["gain"]])
                children = ((2 * r["node"], r["to_left"]), (2 * r["node"] + 1, r["to_right"]))
                crowded_next |= {(r["tree"], n) for n, size in children if size > most and n < 1 << plan["depth"]}
        crowded = crowded_next
    return sorted(splits)


def grow_subtrees(binned: DataFrame, plan: dict, splits: list[list]) -> DataFrame:
    """Bring the drawn rows of each node below ``splits`` together and grow its subtree."""
    known = _by_tree(splits, plan["trees"])

    def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for chunk in (c for frame in frames for c in frame.itertuples()):
            out = []
            for tree in range(plan["trees"]):
                bins, weight, label, node = _drawn(chunk, plan, tree, known[tree])
                for n in np.unique(node):
                    own = node == n
                    out.append((tree, n, chunk.first, bins[own].tobytes(), weight[own].tobytes(), label[own].tobytes()))
            yield pd.DataFrame(out, columns=["tree", "node", "first", "bins", "weight", "label"])

    def grow(parts: pd.DataFrame) -> pd.DataFrame:
        parts = parts.sort_values("first")
        bins, weight, label = (np.frombuffer(b"".join(parts[c]), t) for c, t in (("bins", np.uint8), ("weight", np.uint8), ("label", np.float64)))
        return pd.DataFrame([_grow(bins.reshape(len(label), -1), weight, label, int(parts["node"].iloc[0]), int(parts["tree"].iloc[0]), plan)])

    dealt = binned.mapInPandas(deal, "tree int, node long, first long, bins binary, weight binary, label binary")
    groups = 4 * (plan["trees"] + len(splits))  # more partitions than subtrees, so that few share one
    return dealt.repartition(groups, "tree", "node").groupBy("tree", "node").applyInPandas(grow, _SUBTREE)


class LargeForestModel(Model, _LargeForestParams, MLWritable, MLReadable):
    """A fitted forest, kept as a table of subtrees; ``transform`` appends the mean value of all trees."""

    def __init__(self, subtrees: DataFrame | None = None, splits: list[list] = (), thresholds: list[list[float]] = ()) -> None:
        super().__init__()
        self.subtrees, self.splits, self.thresholds = subtrees, splits, thresholds

    def tree_sizes(self) -> list[tuple[int, int, int]]:
        """Number, depth and node count of each tree."""
        inner = [sum(s[0] == t for s in self.splits) for t in range(self.getOrDefault("numTrees"))]
        found = self.subtrees.groupBy("tree").agg(F.max("depth").alias("depth"), F.sum("nodes").alias("nodes")).collect()
        return sorted((r["tree"], r["depth"], r["nodes"] + inner[r["tree"]]) for r in found)

    def tree_importances(self) -> list[np.ndarray]:
        """For each tree, every input's share in the decrease of variance; zeros for a tree without splits."""
        total = np.zeros((self.getOrDefault("numTrees"), len(self.thresholds)))
        gains = self.subtrees.select("tree", F.posexplode("gains").alias("input", "gain"))
        for r in gains.groupBy("tree", "input").agg(F.sum("gain").alias("gain")).collect():
            total[r["tree"], r["input"]] += r["gain"]
        for tree, _, feature, _, gain in self.splits:
            total[tree, feature] += gain
        return list(total / np.maximum(total.sum(axis=1, keepdims=True), 1e-300))

    def _transform(self, dataset: DataFrame) -> DataFrame:
        return self.transform_sizes(dataset, {self.getOrDefault("predictionCol"): self.getOrDefault("numTrees")})

    def transform_sizes(self, dataset: DataFrame, sizes: dict[str, int]) -> DataFrame:
        """``dataset`` with a column for each of ``sizes``: the prediction of its first so many trees."""
        rows = materialize(dataset.withColumn(_ROW, F.monotonically_increasing_id()))
        features = vector_to_array(self.getOrDefault("featuresCol")).alias("x")
        trees = max(sizes.values())
        known = _by_tree(self.splits, trees)
        # Subtrees meet the rows in several groups when there are far more rows than were trained on.
        parts = 1 + rows.count() // (16 * self.getOrDefault("taskRows"))

        def deal(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
            for chunk in (c for frame in frames for c in frame.itertuples()):
                ids, out = np.frombuffer(chunk.row, np.int64), []
                bins = np.frombuffer(chunk.bins, np.uint8).reshape(len(ids), -1)
                for tree in range(trees):
                    node = _place(bins, known[tree])
                    for n in np.unique(node):
                        own = np.flatnonzero(node == n)
                        out.append((tree, n, (chunk.first >> 33) % parts, ids[0], own.astype(np.uint32).tobytes(), bins[own].tobytes()))
                yield pd.DataFrame(out, columns=["tree", "node", "part", "first", "places", "bins"])

        def look_up(subtree: pd.DataFrame, chunks: pd.DataFrame) -> pd.DataFrame:
            if subtree.empty or chunks.empty:
                return pd.DataFrame({"first": [], "tree": [], "places": [], "values": []})
            sizes_of = [len(p) // 4 for p in chunks["places"]]
            bins = np.frombuffer(b"".join(chunks["bins"]), np.uint8).reshape(sum(sizes_of), -1)
            found = np.split(_values(subtree.iloc[0], bins), np.cumsum(sizes_of)[:-1])
            return pd.DataFrame({"first": chunks["first"], "tree": chunks["tree"], "places": chunks["places"], "values": [v.tobytes() for v in found]})

        def average(found: pd.DataFrame) -> pd.DataFrame:
            found = found.sort_values("tree", kind="stable")
            places = [np.frombuffer(p, np.uint32) for p in found["places"]]
            total, means = np.zeros(1 + max(int(p[-1]) for p in places)), {}
            for tree, own in found.assign(at=range(len(found))).groupby("tree")["at"]:
                for i in own:
                    total[places[i]] += np.frombuffer(found["values"].iloc[i])
                means |= {name: total / size for name, size in sizes.items() if size == tree + 1}
            return pd.DataFrame({_ROW: int(found["first"].iloc[0]) + np.arange(len(total)), **means})

        chunks = _binned(rows.select(features, F.col(_ROW).alias("row")), self.thresholds, "row")
        dealt = chunks.mapInPandas(deal, "tree int, node long, part long, first long, places binary, bins binary")
        subtrees = self.subtrees.where(F.col("tree") < trees).select("tree", "node", "feature", "cut", "value")
        subtrees = subtrees.withColumn("part", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(parts - 1).cast("long"))))
        key = ["tree", "node", "part"]
        met = subtrees.groupBy(*key).cogroup(dealt.groupBy(*key)).applyInPandas(look_up, "first long, tree int, places binary, values binary")
        means = met.groupBy("first").applyInPandas(average, f"{_ROW} long, " + ", ".join(f"`{c}` double" for c in sizes))
        return rows.drop(*sizes).join(means, _ROW).select(*[c for c in dataset.columns if c not in sizes], *sizes)

    def write(self) -> MLWriter:
        return _ForestWriter(self)

    @classmethod
    def read(cls) -> MLReader:
        return _ForestReader()


class _ForestWriter(MLWriter):
    def __init__(self, instance: LargeForestModel) -> None:
        super().__init__()
        self.instance = instance

    def saveImpl(self, path: str) -> None:
        small = {"splits": self.instance.splits, "thresholds": self.instance.thresholds}
        DefaultParamsWriter.saveMetadata(self.instance, path, self.sparkSession, extraMetadata=small)
        self.instance.subtrees.write.parquet(path.rstrip("/") + "/subtrees")


class _ForestReader(MLReader):
    def load(self, path: str) -> LargeForestModel:
        metadata = DefaultParamsReader.loadMetadata(path, self.sparkSession)
        subtrees = self.sparkSession.read.schema(_SUBTREE).parquet(path.rstrip("/") + "/subtrees")
        model = LargeForestModel(subtrees, metadata["splits"], metadata["thresholds"])
        model._resetUid(metadata["uid"])
        DefaultParamsReader.getAndSetParams(model, metadata)
        return model
