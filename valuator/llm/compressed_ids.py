"""Store the token ids of a document collection compactly, in order of document id.

Format, a folder of two Parquet tables:

* ``codes``: id and length in bits of its canonical Huffman code, from the counts of all ids.
* ``blocks``: runs of whole documents in ascending order, each readable alone.  A block has its
  part and its place among the part's ids, the documents' ids and token counts, the code bits as
  64-bit words, and the bit offset of every 256th token, where decoding can start.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from valuator.llm.huffman import Code, code_lengths
from valuator.llm.packing import pack, ranges, unpack
from valuator.llm.tables import stored
from valuator.llm.wordbytes import split_words
from valuator.session import fresh_dir, materialize

TOKENIZER = "word_bpe_49k.json"
END_ID = 2
BLOCK_TOKENS = 1 << 19
KNOWN_WORDS = 800_000  # that one task remembers, in about 30 MB
CHUNK_BYTES = 1 << 20
_BLOCK = "part int, offset long, tokens long, doc_ids array<long>, counts binary, bits binary, checkpoints binary"


@lru_cache(maxsize=1)
def text_encoder(tokenizer: str) -> Callable[[pa.Array], Iterator[tuple[np.ndarray, np.ndarray]]]:
    """A function from a text column to runs of (ids end to end, number of ids of each text).

    This vocabulary drops white space and never joins characters across it, so the ids of a text
    are those of its words; it also ignores case.  A word is encoded once and then looked up by
    its hash.
    """
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    library = Tokenizer.from_str(tokenizer)
    library.encode_special_tokens = True
    # Known hashes in order, each word's number, its ids end to end, and where they end.
    known, numbers = [np.zeros(0, np.uint64)], [np.zeros(0, np.int32)]
    flat: list[np.ndarray] = [np.zeros(0, np.int32)]
    ends: list[np.ndarray] = [np.zeros(1, np.int64)]

    stops = {stop: library.encode(stop, add_special_tokens=False).ids for stop in ("", ".", ",")}

    def learn(words: list[str]) -> None:
        ids: list = [None] * len(words)
        for i, word in enumerate(words):
            stop = word[-1] if word[-1] in ".," else ""
            bare = word[: len(word) - len(stop)]
            if bare.isascii() and bare.isalpha():  # one piece that needs no normalising: straight to the merges
                ids[i] = [token.id for token in library.model.tokenize(bare)] + stops[stop]
        rest = [i for i, own in enumerate(ids) if own is None]
        for i, found in zip(rest, library.encode_batch_fast([words[i] for i in rest], add_special_tokens=False), strict=True):
            ids[i] = found.ids
        flat.append(np.array([i for own in ids for i in own], np.int32))
        ends.append(ends[-1][-1] + np.cumsum([len(own) for own in ids]))

    def encode(column: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        for _, words in split_words(column, lower=True, chunk_bytes=CHUNK_BYTES):
            if len(known[0]) > KNOWN_WORDS:
                known[0], numbers[0], flat[:], ends[:] = known[0][:0], numbers[0][:0], [flat[0][:0]], [ends[0][:1]]
            hashes = words.hashes()
            order = np.argsort(hashes)
            new = np.append(True, hashes[order[1:]] != hashes[order[:-1]])[: len(order)]
            place = np.empty(len(order), np.int64)
            place[order] = np.cumsum(new) - 1
            example = order[new]
            distinct = hashes[example]
            at = np.searchsorted(known[0], distinct)
            unseen = np.flatnonzero((at == len(known[0])) | (np.append(known[0], np.uint64(0))[at] != distinct))
            data = words.data.tobytes()
            for start in range(0, len(unseen), 10_000):
                part = example[unseen[start : start + 10_000]]
                learn([data[a:b].decode() for a, b in zip(words.starts[part].tolist(), words.ends[part].tolist(), strict=True)])
            if len(unseen):
                first = len(known[0])
                numbers[0] = np.insert(numbers[0], at[unseen], np.arange(first, first + len(unseen), dtype=np.int32))
                known[0] = np.insert(known[0], at[unseen], distinct[unseen])
                flat[:], ends[:] = [np.concatenate(flat)], [np.concatenate(ends)]
            number = numbers[0][np.searchsorted(known[0], distinct)][place]
            begin = ends[0][number]
            length = ends[0][number + 1] - begin
            total = np.append(0, np.cumsum(length))
            yield flat[0][ranges(begin, length)], np.diff(total[words.first])

    return encode


def write_token_ids(documents: DataFrame, path: str, tokenizer: str, end_id: int = END_ID) -> None:
    """Encode every text (null: empty), end each document with ``end_id``, and write the format to ``path``.

    ``tokenizer`` is the tokenizer's JSON.  Documents without an id come first; equal ids are
    ordered by their tokens.
    """
    spark = documents.sparkSession
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))

    def tokens(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = text_encoder(tokenizer)
        for batch in batches:
            packed = []
            for ids, sizes in encode(batch["text"]):
                packed += [pack(np.append(own, end_id)) for own in np.split(ids, np.cumsum(sizes)[:-1])]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(packed, pa.binary())], ["doc_id", "ids"])

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(0, np.int64)
        for batch in batches:
            for start in range(0, batch.num_rows, 1000):
                ids = np.concatenate([unpack(own.as_buffer().to_pybytes()) for own in batch["ids"].slice(start, 1000)])
                found = np.bincount(ids, minlength=len(total))
                found[: len(total)] += total
                total = found
        seen = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(seen), pa.array(total[seen])], ["id", "count"])

    encoded = materialize(texts.mapInArrow(tokens, "doc_id long, ids binary"))
    totals = encoded.mapInArrow(count, "id long, count long").groupBy("id").agg(F.sum("count").alias("count")).collect()
    counts = np.zeros(max([end_id, *(r["id"] for r in totals)]) + 1, np.int64)  # as long as the vocabulary at most
    counts[[r["id"] for r in totals]] = [r["count"] for r in totals]
    lengths = code_lengths(counts)

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, part, offset = Code(lengths), TaskContext.get().partitionId(), 0
        doc_ids, ids, size = [], [], 0

        def block() -> pa.RecordBatch:
            bits, checkpoints = code.encode(np.concatenate(ids))
            row = [part, offset, size, doc_ids, pack(np.array([len(own) for own in ids])), bits.tobytes(), pack(checkpoints)]
            types = [pa.int32(), pa.int64(), pa.int64(), pa.list_(pa.int64()), *[pa.binary()] * 3]
            names = [field.split()[0] for field in _BLOCK.split(", ")]
            return pa.RecordBatch.from_arrays([pa.array([v], t) for v, t in zip(row, types, strict=True)], names)

        for batch in batches:
            for doc_id, own in zip(batch["doc_id"].to_pylist(), batch["ids"].to_pylist(), strict=True):
                doc_ids.append(doc_id)
                ids.append(unpack(own))
                size += len(ids[-1])
                if size >= BLOCK_TOKENS:
                    yield block()
                    doc_ids, ids, offset, size = [], [], offset + size, 0
        if doc_ids:
            yield block()

    spark.createDataFrame([(int(i), int(lengths[i])) for i in np.flatnonzero(lengths)], "id long, length int").coalesce(1).write.parquet(
        f"{path}/codes"
    )
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = encoded.repartitionByRange(partitions, "doc_id").sortWithinPartitions("doc_id", "ids")
    ordered.mapInArrow(blocks, _BLOCK).write.parquet(f"{path}/blocks")


_DECODED = "doc_id long, start long, ids array<int>"


def read_token_ids(
    spark: SparkSession, path: str, then: Callable[[pa.RecordBatch], pa.RecordBatch] | None = None, schema: str = _DECODED
) -> DataFrame:
    """Per stored document: doc_id, start (the number of ids before it in the whole collection) and ids.

    ``then`` may turn each batch of these rows into one of ``schema`` within the decoding task, so that
    ids which only a summary needs are never passed on.
    """
    codes = spark.read.parquet(f"{path}/codes").collect()
    lengths = np.zeros(max([0, *(r["id"] for r in codes)]) + 1, np.int64)
    lengths[[r["id"] for r in codes]] = [r["length"] for r in codes]
    blocks = spark.read.parquet(f"{path}/blocks")
    parts = blocks.groupBy("part").agg(F.sum("tokens").alias("total"))
    before = F.sum("total").over(Window.partitionBy().orderBy("part")) - F.col("total")
    placed = blocks.join(parts.select("part", before.alias("before")), "part")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for row in batch.to_pylist():
                counts = unpack(row["counts"]).astype(np.int64)
                ids = code.decode(np.frombuffer(row["bits"], np.uint64), unpack(row["checkpoints"]), row["tokens"])
                ends = np.append(0, np.cumsum(counts))
                lists = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.array(ids))
                starts = pa.array(row["start"] + ends[:-1])
                found = pa.RecordBatch.from_arrays([pa.array(row["doc_ids"], pa.int64()), starts, lists], ["doc_id", "start", "ids"])
                yield then(found) if then else found

    columns = [(F.col("before") + F.col("offset")).alias("start"), "tokens", "doc_ids", "counts", "bits", "checkpoints"]
    return placed.select(*columns).mapInArrow(decode, schema)


def document_token_ids(spark: SparkSession, base_dir: str) -> DataFrame:
    """Encode and store all documents, and read back each one's place, token count and CRC-32."""
    path = fresh_dir(spark, "token-ids")
    with open(os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER), encoding="utf-8") as file:
        write_token_ids(stored(spark, base_dir, "documents"), path, file.read())

    def digest(batch: pa.RecordBatch) -> pa.RecordBatch:
        sums = [zlib.crc32(ids.values.to_numpy().astype("<u4").tobytes()) for ids in batch["ids"]]
        counts = batch["ids"].value_lengths().cast(pa.int64())
        return pa.RecordBatch.from_arrays(
            [batch["doc_id"], batch["start"], counts, pa.array(sums, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"]
        )

    return read_token_ids(spark, path, digest, "doc_id long, start long, n_tokens long, ids_crc32 long")
