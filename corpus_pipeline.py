"""Prepare a document collection for language-model training, one stage after another.

Each stage takes (spark, docs, folder of tables) and returns the documents it keeps or, in the
last stage, their encodings.  Every row is judged for itself, also if its doc_id is null or occurs
on other rows.  ``run`` writes every stage's result as Parquet under the shared
work folder and hands the stored rows to the next, so a lost executor costs one task, not the run.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from valuator.llm.decontamination import questions_and_answers, without_leaks
from valuator.llm.near_duplicates import near_duplicate_classes
from valuator.llm.secret_scan import redact_secrets
from valuator.llm.tables import stored
from valuator.llm.toxicity import fit_on_labels, without_toxic
from valuator.llm.word_encoding import encode_documents
from valuator.session import fresh_dir, materialize


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that score under 0.5 for toxicity, by a model fitted to the labelled ones."""
    return without_toxic(docs, fit_on_labels(docs, stored(spark, sf_dir, "labels")))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One row of each near-duplicate group: one with the smallest id, or without an id if none has one.

    The rows are numbered and stored first, so that a number means the same row in every job.
    """
    path = fresh_dir(spark, "numbered")
    docs.withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = spark.read.parquet(path)
    classes = near_duplicate_classes(rows.select(F.col("_row").alias("doc_id"), "text")).withColumnRenamed("doc_id", "_row")
    members = materialize(classes.join(rows.select("_row", "doc_id"), "_row"))
    first = F.min(F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "_row"))
    groups = members.groupBy("class_id").agg(first.alias("first"), F.count("*").alias("size")).where("size > 1")
    copies = members.join(groups.select("class_id", F.col("first._row").alias("kept")), "class_id").where("_row <> kept")
    return rows.join(copies.select("_row"), "_row", "left_anti").drop("_row")


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return without_leaks(docs, questions_and_answers(stored(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets in their texts replaced and n_chars recounted."""
    return redact_secrets(docs).withColumn("n_chars", F.length("text").cast("long"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, number of tokens and the byte-level BPE ids of each document."""
    return encode_documents(docs).select("doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids")


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; returns the encoded documents."""
    docs, folder = stored(spark, sf_dir, "documents"), fresh_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
