"""The prefix tree of a collection of conversations: which openings they share, and what that saves.

A node is a distinct sequence of first turns; the conversations that start with it are its members.
Nodes are named by two 64-bit running hashes of their turns.  Totals over a node's subtree are
computed by time-forward processing: nodes are sorted deepest first, each node takes its children's
totals from a priority queue and puts its own there for its parent.

The tree is cut into shards that are processed side by side.  Nodes with more members than the
square root of the number of conversations form the crown; every subtree that hangs from it is a
shard.  A shard's root passes its totals on to the crown, which is processed last.  So no queue
holds more than that square root of messages for a level, whichever opening is frequent, and what
sorts more rows than fit in memory is Spark, which spills them.
"""

from __future__ import annotations

import hashlib
import heapq
import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from valuator.llm.wordbytes import mix
from valuator.session import written

_BASES = (0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F)
_WRAP = (1 << 64) - 1
ID_TEXT = 1 << 20
_NODE = ["depth", "a", "b"]
_RUNNING = "part int, conv_id long, depth long, a long, b long, parent_a long, parent_b long, bytes long"
_TOTALS = (
    "conv_id long, depth long, a long, b long, parent_a long, parent_b long, parent_conv_id long, "
    "n_convs long, n_children long, n_leaves long, saved_bytes long, ends_sha256 string"
)
_IDS = "depth long, a long, b long, conv_id long, ids string"
_TYPES = {"int": pa.int32(), "long": pa.int64(), "string": pa.string()}


def _record(columns: list, schema: str) -> pa.RecordBatch:
    fields = [field.split() for field in schema.split(", ")]
    arrays = [pa.array(c, _TYPES[kind]) for c, (_, kind) in zip(columns, fields, strict=True)]
    return pa.RecordBatch.from_arrays(arrays, [name for name, _ in fields])


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Number sorted turns within each conversation, and hash each with all before it in this partition."""
    part, conv, count, sums = TaskContext.get().partitionId(), None, 0, [0, 0]
    for batch in batches:
        if not batch.num_rows:
            continue
        ids = batch["conv_id"].to_numpy()
        new = np.append(ids[0] != conv, ids[1:] != ids[:-1])
        place = np.arange(len(ids))
        start = np.maximum.accumulate(np.where(new, place, -count))
        place = (place - start).astype(np.uint64)
        after, before = [], []
        for k, base in enumerate(_BASES):
            term = mix(batch[f"hash{k}"].to_numpy().view(np.uint64)) * np.power(np.uint64(base), place)
            total = np.append(np.uint64(0), np.cumsum(term, dtype=np.uint64))
            skip = np.where(start >= 0, total[np.maximum(start, 0)], np.uint64(-sums[k] & _WRAP))
            after.append(total[1:] - skip)
            before.append(after[k] - term)
        conv, count, sums = ids[-1], int(place[-1]) + 1, [int(s[-1]) for s in after]
        signed = [s.view(np.int64) for s in (*after, *before)]
        yield _record([np.full(len(ids), part), ids, place.astype(np.int64) + 1, *signed, batch["bytes"]], _RUNNING)


def _openings(parts: list) -> dict[int, tuple[int, int, int, int]]:
    """Per partition that begins inside a conversation: its id, its turns before, and their two sums.

    ``parts`` has each partition's first conv_id and its last turn (conv_id, depth, a, b).
    """
    found, state = {}, (None, 0, 0, 0)
    for row in sorted(parts, key=lambda r: r["part"]):
        if row["first"] == state[0]:
            found[row["part"]] = state
        conv, turns, *sums = row["last"]
        if conv == state[0]:
            sums = [before + pow(base, state[1], 1 << 64) * s for before, s, base in zip(state[2:], sums, _BASES, strict=True)]
            turns += state[1]
        state = (conv, turns, *(s & _WRAP for s in sums))
    return found


def _joined(openings: dict[int, tuple[int, int, int, int]]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Continue the numbers and hashes of conversations that began in an earlier partition."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = {name: batch[name].to_numpy(zero_copy_only=False).copy() for name in batch.schema.names}
            for part in np.intersect1d(columns["part"], list(openings)).tolist():
                conv, turns, *sums = openings[part]
                here = (columns["part"] == part) & (columns["conv_id"] == conv)
                columns["depth"][here] += turns
                for k, name in enumerate(("a", "b")):
                    factor = np.uint64(pow(_BASES[k], turns, 1 << 64))
                    for column in (name, f"parent_{name}"):
                        own = columns[column].view(np.uint64)
                        own[here] = own[here] * factor + np.uint64(sums[k])
            yield _record(list(columns.values()), _RUNNING)

    return run


def _prefixes(turns: DataFrame) -> DataFrame:
    """One row per conversation and depth: the names of the node there and of its parent."""
    parts = int(turns.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    text = [F.coalesce(F.col(c).cast("string"), F.lit("")) for c in ("role", "text")]
    order = ["conv_id", "turn", "role", "text"]
    rows = turns.select(F.col("conv_id").cast("long").alias("conv_id"), "turn", text[0].alias("role"), text[1].alias("text"))
    ordered = rows.where("conv_id is not null").repartitionByRange(parts, *order).sortWithinPartitions(*order)
    hashed = ordered.select(
        "conv_id",
        F.xxhash64("role", "text").alias("hash0"),
        F.xxhash64(F.lit(1), "role", "text").alias("hash1"),
        F.octet_length("text").cast("long").alias("bytes"),
    )
    stored = written(hashed.mapInArrow(_number, _RUNNING), "conversation-turns")
    last = F.max_by(F.struct("conv_id", "depth", "a", "b"), F.struct("conv_id", "depth")).alias("last")
    openings = _openings(stored.groupBy("part").agg(F.min("conv_id").alias("first"), last).collect())
    return stored.mapInArrow(_joined(openings), _RUNNING).drop("part")


def _id_lists(ends: DataFrame) -> DataFrame:
    """Per node where conversations end: their ids in ascending order as text, in pieces."""
    order = [*_NODE, "conv_id"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        node, ids, size = None, [], 0
        for batch in batches:
            out = []
            for *key, conv in zip(*(batch[c].to_pylist() for c in order), strict=True):
                if ids and (key != node or size > ID_TEXT):
                    out.append((*node, ids[0], ",".join(map(str, ids))))
                    ids, size = [], 0
                node = key
                ids.append(conv)
                size += 20
            if out:
                yield _record(list(zip(*out, strict=True)), _IDS)
        if ids:
            yield _record([[v] for v in (*node, ids[0], ",".join(map(str, ids)))], _IDS)

    parts = int(ends.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    ordered = ends.select(*order).repartitionByRange(parts, *order).sortWithinPartitions(*order)
    return ordered.mapInArrow(run, _IDS)


class _Subtrees:
    """Time-forward processing of one shard: totals wait in a queue until the parent's turn comes."""

    def __init__(self) -> None:
        self.queue: list[tuple] = []
        self.sent = 0
        self.done: list[tuple] = []
        self.node: dict | None = None

    def add(self, row: dict) -> None:
        """Take the next row; the rows of one node follow each other, the node itself comes first."""
        if row["n_convs"] is not None:
            self.close()
            self.node = row | {"hash": hashlib.sha256(), "any": False, "n_children": 0, "n_leaves": 0, "saved": 0}
        elif row["ids"] is not None:
            self.node["hash"].update((b"," if self.node["any"] else b"") + row["ids"].encode())
            self.node["any"] = True
        else:
            for name in ("n_children", "n_leaves", "saved"):
                self.node[name] += row[name]

    def close(self) -> None:
        """Finish the node in hand: take its children's totals and send its own to its parent."""
        node, self.node = self.node, None
        if node is None:
            return
        key = (-node["depth"], node["a"], node["b"])
        while self.queue and self.queue[0][:3] == key:
            child = heapq.heappop(self.queue)[4]
            node["n_children"] += 1
            node["n_leaves"] += child[9]
            node["saved"] += child[10]
            self.done.append((*child[:4], None, None, node["conv_id"], *child[7:]))
        total = node["saved"] + (node["n_convs"] - 1) * node["bytes"]
        parent = (node["parent_a"], node["parent_b"])
        names = (node["conv_id"], node["depth"], node["a"], node["b"], *parent, None)
        result = (*names, node["n_convs"], node["n_children"], max(1, node["n_leaves"]), total, node["hash"].hexdigest())
        if node["depth"] == 0:
            self.done.append(result)
        else:
            self.sent += 1
            heapq.heappush(self.queue, (1 - node["depth"], *parent, self.sent, result))

    def finish(self) -> None:
        """End the shard; its root keeps its parent's name, as the parent lies in the crown."""
        self.close()
        self.done += [message[4] for message in self.queue]
        self.queue = []


def _subtree_totals(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    shard, trees = None, _Subtrees()
    for batch in batches:
        for row in batch.to_pylist():
            if (own := (row["shard_a"], row["shard_b"])) != shard:
                trees.finish()
                shard = own
            trees.add(row)
        if trees.done:
            yield _record(list(zip(*trees.done, strict=True)), _TOTALS)
            trees.done = []
    trees.finish()
    if trees.done:
        yield _record(list(zip(*trees.done, strict=True)), _TOTALS)


def conversation_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every node of the prefix tree of ``turns`` (conv_id, turn, role, text).

    Turns are ordered by turn (null first), then role, then text; a null role or text is empty, and
    rows without a conv_id are left out.  Repeated rows are turns like any other.  ``conversations``
    (conv_id) may name further conversations, which have no turns.

    Columns: conv_id (the smallest member) and depth, which together name the node; parent_conv_id
    (null for the root, which has depth 0); n_convs; n_children; n_leaves, the childless nodes in the
    subtree; saved_bytes, summed over the subtree: the UTF-8 bytes of a node's last text for each
    member but one; ends_sha256, the SHA-256 of the ids of the conversations that end at the node,
    ascending and joined by commas.  Without any conversation there are no nodes.

    All steps are aggregations, joins and sorts but one: a single conversation's turns are summed in
    one task, and so is the crown.
    """
    spark = turns.sparkSession
    prefixes = _prefixes(turns)
    reached = prefixes.select("conv_id", *_NODE)
    if conversations is not None:
        known = conversations.where("conv_id is not null").select(F.col("conv_id").cast("long").alias("conv_id"))
        reached = reached.unionByName(known.withColumns({c: F.lit(0).cast("long") for c in _NODE}))
    ends = written(reached.groupBy("conv_id").agg(F.max(F.struct(*_NODE)).alias("end")).select("conv_id", "end.*"), "conversation-ends")

    members = [F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")]
    inner = prefixes.groupBy(*_NODE).agg(*members, *(F.max(c).alias(c) for c in ("parent_a", "parent_b", "bytes")))
    root = ends.agg(*members).where("n_convs > 0").withColumns({c: F.lit(0).cast("long") for c in (*_NODE, "parent_a", "parent_b", "bytes")})
    nodes = written(inner.unionByName(root), "conversation-nodes")

    many = math.isqrt(ends.count())
    crown = written(nodes.where((F.col("n_convs") > many) | (F.col("depth") == 0)).select(*_NODE), "conversation-crown")
    below = prefixes.select("conv_id", *_NODE).join(crown, _NODE, "left_anti")
    shards = below.groupBy("conv_id").agg(F.min(F.struct(*_NODE)).alias("top"))
    rows = nodes.unionByName(_id_lists(ends), allowMissingColumns=True).join(shards, "conv_id", "left")
    in_crown = F.col("top").isNull() | (F.col("depth") < F.col("top.depth"))
    rows = written(rows.withColumns({"shard_a": F.when(~in_crown, F.col("top.a")), "shard_b": F.when(~in_crown, F.col("top.b"))}).drop("top"), "conversation-shards")
    rows = rows.withColumns({c: F.lit(None).cast("long") for c in ("n_children", "n_leaves", "saved")})

    order = ["shard_a", "shard_b", F.desc("depth"), "a", "b", F.col("n_convs").isNull(), "conv_id"]
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    sharded = rows.where("shard_a is not null").repartition(parts, "shard_a", "shard_b").sortWithinPartitions(*order)
    totals = written(sharded.mapInArrow(_subtree_totals, _TOTALS), "conversation-totals")
    tops = totals.where("parent_conv_id is null")
    passed = tops.groupBy((F.col("depth") - 1).alias("depth"), F.col("parent_a").alias("a"), F.col("parent_b").alias("b")).agg(
        F.count("*").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved_bytes").alias("saved")
    )
    last = rows.where("shard_a is null").unionByName(passed, allowMissingColumns=True)
    upper = written(last.repartition(1).sortWithinPartitions(*order).mapInArrow(_subtree_totals, _TOTALS), "conversation-crown-totals")

    parents = upper.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("parent_a"), F.col("b").alias("parent_b"), F.col("conv_id").alias("above"))
    hung = tops.join(parents, ["depth", "parent_a", "parent_b"]).withColumn("parent_conv_id", F.col("above")).drop("above")
    whole = totals.where("parent_conv_id is not null").unionByName(hung).unionByName(upper)
    return whole.select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes", "ends_sha256")
