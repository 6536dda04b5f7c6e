"""Byte-level BPE encoding in which each distinct word is encoded once, and decoding by table.

Texts are split into pre-tokens.  Every chunk of documents keeps the places of its pre-tokens as
a sequence of word numbers and sends its distinct words, packed, to buckets chosen by hash.  A
bucket therefore sees all copies of a word, encodes it once, and returns the ids to the chunks,
which put them back in their places.  A frequent word costs each chunk one entry.
"""

from __future__ import annotations

import base64
import hashlib
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.packing import pack, ranges, unpack
from valuator.llm.tables import stored

SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANKS = "byte_bpe_multi_50k.tiktoken"
CHUNK_CHARS = 5_000_000
_APART = b"\xff"  # no UTF-8 text holds this byte
_SENT = "chunk long, bucket int, numbers binary, words binary, doc_ids array<long>, counts binary, places binary"
_BACK = "chunk long, numbers binary, ids binary, lengths binary, doc_ids array<long>, counts binary, places binary"


def token_bytes(spark: SparkSession, ranks: str) -> list[tuple[bytes, int]]:
    """The rank file's tokens and ids; a vocabulary file, so its size is bounded."""
    if os.path.exists(ranks):
        with open(ranks, "rb") as file:
            lines = file.read().split(b"\n")
    else:
        lines = [r.value.encode() for r in spark.read.text(ranks).collect()]
    return [(base64.b64decode(token), int(rank)) for token, rank in (line.split() for line in lines if line)]


def _rows(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [[]] * len(schema)
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)


_KIND = {"long": pa.int64(), "int": pa.int32(), "binary": pa.binary(), "array<long>": pa.list_(pa.int64())}


def _schema(text: str) -> pa.Schema:
    return pa.schema([(name, _KIND[kind]) for name, kind in (part.split() for part in text.split(", "))])


def _split(texts: DataFrame, buckets: int) -> DataFrame:
    """Per chunk: one row with the places of its words, and one row of distinct words per bucket."""

    def chunk(ids: list, texts: list[str], number: int) -> list[tuple]:
        codes: dict[str, int] = {}
        find, counts, places = regex.compile(SPLIT).findall, [], []
        for text in texts:
            words = find(text)
            counts.append(len(words))
            places.append(np.fromiter((codes.setdefault(w, len(codes)) for w in words), np.int32, len(words)))
        sequence = np.concatenate(places)
        # A word's first place needs no number: numbers are given in order of appearance.
        first = sequence > np.maximum.accumulate(np.append(-1, sequence))[:-1]
        sequence = np.where(first, 0, sequence + 1)
        words = [w.encode() for w in codes]
        bucket = np.fromiter((zlib.crc32(w) % buckets for w in words), np.int32, len(words))
        order = np.argsort(bucket, kind="stable")
        edges = np.searchsorted(bucket[order], np.arange(buckets + 1))
        rows = [(number, number % buckets, None, None, ids, pack(np.array(counts)), pack(sequence))]
        for b in np.flatnonzero(np.diff(edges)):
            own = order[edges[b] : edges[b + 1]]
            packed = zstandard.compress(_APART.join([words[i] for i in own]), 1)
            rows.append((number, int(b), pack(np.diff(own, prepend=0)), packed, None, None, None))
        return rows

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema, number = _schema(_SENT), TaskContext.get().partitionId() << 32
        ids, texts, size = [], [], 0
        for batch in batches:
            for doc_id, text in zip(batch["doc_id"], batch["text"], strict=True):
                ids.append(doc_id.as_py())
                texts.append(text.as_py() or "")
                size += len(texts[-1])
                if size >= CHUNK_CHARS:
                    yield _rows(chunk(ids, texts, number), schema)
                    ids, texts, size, number = [], [], 0, number + 1
        if ids:
            yield _rows(chunk(ids, texts, number), schema)

    return texts.mapInArrow(run, _SENT)


def _encode(sent: DataFrame, tokens: list[tuple[bytes, int]]) -> DataFrame:
    """Give each distinct word its ids, once in every bucket."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=dict(tokens), special_tokens={})._encode_single_piece
        known: dict[bytes, list[int]] = {}
        for batch in batches:
            rows = []
            for row in batch.to_pylist():
                ids = lengths = None
                if row["words"] is not None:
                    found = []
                    for word in zstandard.decompress(row["words"]).split(_APART):
                        if word not in known:
                            known[word] = encode(word)
                        found.append(known[word])
                    lengths = pack(np.fromiter(map(len, found), np.int64, len(found)))
                    ids = pack(np.array([i for f in found for i in f]))
                rows.append((row["chunk"], row["numbers"], ids, lengths, row["doc_ids"], row["counts"], row["places"]))
            yield _rows(rows, _schema(_BACK))

    return sent.mapInArrow(run, _BACK)


def _assemble(table: pa.Table) -> pa.Table:
    """Put a chunk's ids back in the places of its words."""
    rows = table.to_pylist()
    words = [r for r in rows if r["numbers"] is not None]
    whole = next(r for r in rows if r["numbers"] is None)
    sequence, counts = unpack(whole["places"]).astype(np.int64), unpack(whole["counts"]).astype(np.int64)
    first = sequence == 0
    sequence = np.where(first, np.cumsum(first) - 1, sequence - 1)
    numbers = np.concatenate([np.zeros(0, np.int64), *(np.cumsum(unpack(r["numbers"])) for r in words)]).astype(np.int64)
    lengths = np.concatenate([np.zeros(0, np.int64), *(unpack(r["lengths"]) for r in words)]).astype(np.int64)
    ids = np.concatenate([np.zeros(0, np.int32), *(unpack(r["ids"]) for r in words)]).astype(np.int32)
    start, length = np.zeros(len(numbers), np.int64), np.zeros(len(numbers), np.int64)
    start[numbers], length[numbers] = np.cumsum(lengths) - lengths, lengths
    found = ids[ranges(start[sequence], length[sequence])]
    ends = np.concatenate([[0], np.cumsum(length[sequence])])[np.cumsum(counts)]
    lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(found))
    return pa.table({"doc_id": pa.array(whole["doc_ids"], pa.int64()), "ids": lists})


def encode_documents(documents: DataFrame, ranks: str | None = None, buckets: int | None = None) -> DataFrame:
    """Per row: doc_id and ids, the byte-level BPE ids of its text; a null text has none.

    ``ranks`` is the path of a rank file (default: in the folder that TOKENIZER_DIR names), and
    ``buckets`` the number of word groups (default: the session's shuffle partitions).
    """
    spark = documents.sparkSession
    tokens = token_bytes(spark, ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))
    buckets = buckets or int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    encoded = _encode(_split(texts, buckets).repartition(buckets, "bucket"), tokens)
    return encoded.groupBy("chunk").applyInArrow(_assemble, "doc_id long, ids array<int>")


def _texts(ids: pa.Array, table: dict[int, bytes]) -> Iterator[bytes]:
    """The bytes of each list of ids, one after another."""
    for own in ids:
        yield b"".join(map(table.__getitem__, own.values.to_numpy().tolist()))


def decode_documents(encoded: DataFrame, ranks: str | None = None) -> DataFrame:
    """``encoded`` (doc_id, ids) with decoded: the bytes of its tokens, looked up in the token table."""
    tokens = token_bytes(encoded.sparkSession, ranks or os.path.join(os.environ["TOKENIZER_DIR"], RANKS))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in tokens}
        for batch in batches:
            yield batch.append_column("decoded", pa.array(_texts(batch["ids"], table), pa.binary()))

    return encoded.select("doc_id", "ids").mapInArrow(run, "doc_id long, ids array<int>, decoded binary")


def document_encodings(spark: SparkSession, base_dir: str) -> DataFrame:
    """Per document: number of tokens, SHA-256 of its ids and of the bytes they decode to.

    Decoding and digesting share one step, so no decoded text outlives its digest.
    """
    tokens = token_bytes(spark, os.path.join(os.environ["TOKENIZER_DIR"], RANKS))

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = {rank: token for token, rank in tokens}
        for batch in batches:
            ids = [hashlib.sha256(",".join(map(str, i.values.to_numpy().tolist())).encode()).hexdigest() for i in batch["ids"]]
            texts = [hashlib.sha256(text).hexdigest() for text in _texts(batch["ids"], table)]
            counts = batch["ids"].value_lengths().cast(pa.int64())
            yield pa.RecordBatch.from_arrays(
                [batch["doc_id"], counts, pa.array(ids), pa.array(texts)], ["doc_id", "n_tokens", "ids_sha256", "decoded_sha256"]
            )

    encoded = encode_documents(stored(spark, base_dir, "documents"))
    return encoded.mapInArrow(digest, "doc_id long, n_tokens long, ids_sha256 string, decoded_sha256 string")
