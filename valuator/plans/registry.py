"""Saved price models, keyed by the exact input files they were trained on.

A scoring job loads the model trained on the same sales files if one was saved, and trains
and saves it otherwise, so the model is fitted once and loaded once per job or stream.
Models live under the work root (see ``valuator.session``), never in the data folder.

``spark.valuator.modelPath`` names a saved model to score with instead.

The key hashes the forest settings and each input file's path, length and modification time
(listed by Spark's ``binaryFile`` source without reading contents), so rewritten data gets a new model.  A
model is saved to its own folder and only then announced by a small marker folder holding
its name; readers take the newest announced model, so a concurrent or interrupted save is
never loaded half-written.
"""

from __future__ import annotations

import hashlib
import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.ml import PipelineModel
from pyspark.sql import DataFrame, SparkSession

from valuator.operators import training as tr
from valuator.session import work_root

# Part of every model key: change it whenever the stages of the price model change, so models
# saved by an older layout are not loaded.
MODEL_VERSION = "price-forest-v4"
MODEL_PATH_CONF = "spark.valuator.modelPath"


def _fingerprint(spark: SparkSession, sales: DataFrame) -> str:
    files = sorted(sales.inputFiles())
    listing = (
        spark.read.format("binaryFile").load(files).select("path", "length", "modificationTime").collect()
        if files
        else []
    )
    h = hashlib.sha1(f"{MODEL_VERSION}|{tr.configured(spark)}|{tr.CANDIDATE_TREES}".encode())
    for row in sorted(listing, key=lambda r: r["path"]):
        h.update(f"{row['path']}|{row['length']}|{row['modificationTime']}".encode())
    return h.hexdigest()[:20]


TUNED = "tuned"


def model_root(spark: SparkSession, sales: DataFrame, kind: str = TUNED) -> str:
    return f"{work_root(spark)}/models/{kind}/{_fingerprint(spark, sales)}"


def publish_model(spark: SparkSession, model: PipelineModel, folder: str) -> str:
    """Put ``model`` into ``folder`` as its newest model; returns the model's own path.

    Earlier models stay beside it, and readers see the new one only once it is complete, so a folder
    that is being scored from can be switched at any time.
    """
    folder = folder.rstrip("/")
    name = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    path = f"{folder}/{name}"
    model.write().save(path)
    spark.createDataFrame([(name,)], "value string").coalesce(1).write.text(f"{folder}/ready/{name}")
    return path


def published_model(spark: SparkSession, folder: str) -> PipelineModel | None:
    """The newest complete model in ``folder``, or None."""
    root = folder.rstrip("/")
    try:
        newest = spark.read.text(f"{root}/ready/*").orderBy("value", ascending=False).first()
    except AnalysisException:
        return None
    if newest is None:
        return None
    try:
        return PipelineModel.load(f"{root}/{newest['value']}")
    except (AnalysisException, ImportError, AttributeError, ValueError):
        # A model written by an incompatible layout counts as absent and is trained again.
        return None


def latest_model(spark: SparkSession, sales: DataFrame) -> PipelineModel | None:
    """The newest tuned model saved for these sales, or None."""
    return published_model(spark, model_root(spark, sales))


def save_price_model(spark: SparkSession, sales: DataFrame, model: PipelineModel) -> str:
    """Save a tuned price model as the newest for these sales."""
    return publish_model(spark, model, model_root(spark, sales))


def load_or_train_price_model(spark: SparkSession, sales: DataFrame) -> PipelineModel:
    """The model at ``spark.valuator.modelPath``; without that setting the tuned model saved for
    these sales and settings, which is trained, tuned and saved first when absent."""
    named = spark.conf.get(MODEL_PATH_CONF, None)
    if named:
        return PipelineModel.load(named)
    model = latest_model(spark, sales)
    if model is not None:
        return model
    return PipelineModel.load(save_price_model(spark, sales, tr.tune_forest(tr.labelled_training_rows(sales)).model))
