"""Find credentials in texts: known forms first, then strings that look random.

Known forms are assignments to secret-like names, access keys and long hexadecimal strings.
Other candidate strings are judged by the Shannon entropy of sliding windows, kept by adding the
incoming and removing the outgoing character's count, against a threshold for the string's
character class.  Strings of well-known harmless forms are let pass.  A sample word such as
"example" excuses only the random part that holds it, not a key that stands beside it.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.tables import stored

KINDS = ("assign", "access", "hex", "entropy")
ASSIGN = re.compile(r"""(?ai:(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{12,}")
HEX = re.compile(r"[0-9a-f]{32,}")
NAMES = re.compile(r"(?ai:passw|secret|token|api_?key)")

WINDOW = 20
CANDIDATE = re.compile(r"[A-Za-z0-9+/_=-]{20,}")
# Least entropy, in bits, of a window of 20 characters that counts as random, by character class.
CLASSES = ((re.compile(r"[0-9]+"), math.inf), (re.compile(r"[0-9a-fA-F]+"), 3.2), (re.compile(r"[A-Za-z0-9+/_=-]+"), 3.8))
ALLOWED = re.compile(
    r"(?ai:[0-9a-f]{8}(-[0-9a-f]{4}){3}-[0-9a-f]{12}"  # UUID
    r"|\d{4}-\d\d-\d\d[0-9T_-]*"  # date or time
    r"|[a-z]+([-_/][a-z]+)*[-_/]?\d{0,4})"  # words, paths and slugs with a short number
)
SAMPLE = re.compile(r"(?ai:example|placeholder|your[_-]|xxxx|0123456789|abcdefgh)")  # documentation samples
SAMPLE_WORD = re.compile(r"(?ai:(?<![a-z0-9])(?:example|placeholder|your)(?![a-z0-9])[=/_-]*)")
_PART = [0.0] + [n * math.log2(n) for n in range(1, WINDOW + 1)]

Span = tuple[int, int, int]


def random_spans(text: str) -> list[tuple[int, int]]:
    """Parts of a candidate string covered by windows of high entropy, merged where they touch."""
    least = next(bits for form, bits in CLASSES if form.fullmatch(text))
    counts: dict[str, int] = {}
    total, found = 0.0, []
    for i, char in enumerate(text):
        n = counts.get(char, 0)
        counts[char], total = n + 1, total + _PART[n + 1] - _PART[n]
        if i >= WINDOW - 1:
            if math.log2(WINDOW) - total / WINDOW >= least:
                start = i - WINDOW + 1
                if found and start <= found[-1][1]:
                    found[-1] = (found[-1][0], i + 1)
                else:
                    found.append((start, i + 1))
            n = counts[text[i - WINDOW + 1]]
            counts[text[i - WINDOW + 1]], total = n - 1, total + _PART[n - 1] - _PART[n]
    return found


def _between_sample_words(text: str) -> list[tuple[int, str]]:
    """The parts of a candidate string around whole sample words, each with its start."""
    cuts = [m.span() for m in SAMPLE_WORD.finditer(text)]
    return [(a, text[a:b]) for a, b in zip([0, *(b for _, b in cuts)], [*(a for a, _ in cuts), len(text)], strict=True)]


def secret_spans(text: str) -> list[Span]:
    """All secrets of a text as (start, place in KINDS, end), in order; ends are exclusive."""
    spans = []
    if NAMES.search(text):
        spans = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
    spans += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text)]
    spans += [(m.start(), 2, m.end()) for m in HEX.finditer(text)]
    known = list(spans)
    for word in CANDIDATE.finditer(text):
        if word[0].isalpha() or ALLOWED.fullmatch(word[0]):
            continue
        for at, part in _between_sample_words(word[0]):
            if len(part) < WINDOW or part.isalpha() or ALLOWED.fullmatch(part):
                continue
            for a, b in random_spans(part):
                if SAMPLE.search(part, a, b):
                    continue
                a, b = word.start() + at + a, word.start() + at + b
                if all(b <= start or a >= end for start, _, end in known):
                    spans.append((a, 3, b))
    return sorted(spans)


def find_secrets(documents: DataFrame) -> DataFrame:
    """Per row: doc_id and secrets, an array of (kind, start, end) in characters; a null text has none."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))
        for batch in batches:
            found = [
                [{"kind": KINDS[k], "start": a, "end": b} for a, k, b in secret_spans(text.as_py() or "")] for text in batch["text"]
            ]
            yield pa.RecordBatch.from_arrays([batch["doc_id"], pa.array(found, kind)], ["doc_id", "secrets"])

    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("text").cast("string").alias("text"))
    return texts.mapInArrow(run, "doc_id long, secrets array<struct<kind: string, start: long, end: long>>")


def redact(text: str, mark: str = "[REDACTED]") -> str:
    """The text with every secret replaced by ``mark``; overlapping secrets share one mark."""
    parts, at = [], 0
    for start, _, end in secret_spans(text):
        if start >= at:
            parts += [text[at:start], mark]
        at = max(at, end)
    return "".join([*parts, text[at:]])


def redact_secrets(documents: DataFrame) -> DataFrame:
    """``documents`` with the secrets in text replaced; other columns and null texts stay as they are."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = batch.schema.get_field_index("text")
            clean = [None if text is None else redact(text) for text in batch["text"].to_pylist()]
            yield batch.set_column(at, batch.schema.field(at), pa.array(clean, batch["text"].type))

    return documents.mapInArrow(run, documents.schema)


def document_secrets(spark: SparkSession, base_dir: str) -> DataFrame:
    """Secrets of every document: counts of the known kinds, a digest of their spans, and all spans."""
    found = find_secrets(stored(spark, base_dir, "documents"))
    joined = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    count = lambda kind: F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    known = F.filter("secrets", lambda s: s["kind"] != "entropy")
    return found.select(
        "doc_id", *map(count, KINDS[:3]), F.sha2(joined(known).cast("binary"), 256).alias("base_sha256"), joined(F.col("secrets")).alias("spans")
    )
