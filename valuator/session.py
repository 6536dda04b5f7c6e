"""Session helpers: a configured local session, the checkpoint folder and job work folders.

Jobs never invent machine-local folders on a cluster.  Lineage is cut with
``DataFrame.checkpoint()`` into the folder the cluster names in ``spark.checkpoint.dir``,
and job outputs (saved models, sink folders, stream checkpoints) go under
``spark.valuator.workDir`` or, when that is unset, under the checkpoint folder.  Only a
``local[...]`` session without either setting uses the machine's temporary directory.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

WORK_DIR_CONF = "spark.valuator.workDir"


def local_session(cores: int | str = "*", shuffle_partitions: int = 8, app: str = "valuator") -> SparkSession:
    """A local session configured the way the jobs expect (UTC, ANSI, AQE, no UI)."""
    return (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.ansi.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .getOrCreate()
    )


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def checkpoint_dir(spark: SparkSession) -> str:
    """The reliable checkpoint folder, set from ``spark.checkpoint.dir`` when needed.

    A local session with no setting gets a fresh temporary folder; a cluster session with no
    setting is an error, because a machine-local folder does not survive a lost executor.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if not configured:
        if not _is_local(spark):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder before running this job")
        configured = tempfile.mkdtemp(prefix="valuator-ckpt-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_root(spark: SparkSession) -> str:
    """Root folder for job outputs, stable across sessions so saved models are found again.

    The configured ``spark.valuator.workDir``, else a ``valuator-work`` folder in the shared
    folder named by ``spark.checkpoint.dir``; a local session with neither uses the machine's
    temporary directory.
    """
    configured = spark.conf.get(WORK_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    shared = spark.sparkContext.getConf().get("spark.checkpoint.dir", None)
    if shared:
        return shared.rstrip("/") + "/valuator-work"
    if not _is_local(spark):
        raise RuntimeError("set spark.checkpoint.dir (or spark.valuator.workDir) to a shared folder")
    return os.path.join(tempfile.gettempdir(), "valuator-work")


def fresh_dir(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the work root for one run of a job."""
    return f"{work_root(spark)}/{name}/{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once into the checkpoint folder and cut its lineage.

    Used for small fitted tables (ranks, per-key statistics) so later transforms neither
    rescan the training data nor recompute a non-deterministic plan.
    """
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new folder under the shared work folder, and read from there.

    What follows starts from the files: it does not compute ``df`` again if an executor is lost.
    Unlike checkpoints the files are compressed, so this suits tables that grow with the input.
    """
    path = fresh_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
