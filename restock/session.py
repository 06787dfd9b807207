"""Session and workspace helpers.

Jobs that write sinks or cut lineage need a shared, reliable folder.  On a
cluster that folder is the one named by ``spark.checkpoint.dir``; it is read
from the session, and only when it is unset (as in a laptop run or a test)
do we create a private one and register it.
"""

from __future__ import annotations

import hashlib
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.driver.memory": "16g",
}


def build_session(master: str = "local[*]", app_name: str = "restock",
                  shuffle_partitions: int = 8, extra: dict | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the jobs assume."""
    builder = SparkSession.builder.master(master).appName(app_name)
    conf = dict(DEFAULT_CONF)
    conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def workspace(spark: SparkSession) -> str:
    """Return the shared folder for job outputs and checkpoints.

    Uses ``spark.checkpoint.dir`` when the cluster names one; otherwise makes a
    fresh private folder (local runs only) and registers it as the checkpoint
    directory so ``DataFrame.checkpoint()`` works.
    """
    base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        base = spark.sparkContext.getCheckpointDir()
    if not base:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that the driver and all executors share")
        base = tempfile.mkdtemp(prefix="restock-")
        spark.sparkContext.setCheckpointDir(base)
        spark.conf.set("spark.checkpoint.dir", base)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(base)
    return base.rstrip("/")


SHUFFLE_PIECES_SETTING, SHUFFLE_PIECES = "spark.sql.adaptive.coalescePartitions.initialPartitionNum", 512


def keep_shuffles_fine(spark: SparkSession) -> None:
    """Shuffle into many small pieces, so that what one task reads doesn't grow with the input.

    Adaptive execution puts pieces of small inputs together again.  The setting
    stays with the session; one that the session already has is kept.
    """
    if spark.conf.get(SHUFFLE_PIECES_SETTING, None) is None:
        spark.conf.set(SHUFFLE_PIECES_SETTING, max(SHUFFLE_PIECES, int(spark.conf.get("spark.sql.shuffle.partitions"))))


# Part of every job folder's key; raised whenever a sink's layout changes.
OUTPUT_LAYOUT = 5


def job_folder(spark: SparkSession, job: str, *keys: str) -> str:
    """A deterministic output folder for ``job`` run over the inputs ``keys``.

    The same inputs map to the same folder, so a rerun overwrites its own
    outputs instead of adding new ones.
    """
    digest = hashlib.sha1("\x1f".join([f"layout{OUTPUT_LAYOUT}", *keys]).encode()).hexdigest()[:16]
    return f"{workspace(spark)}/restock/{job}/{digest}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` as a Parquet table in the shared folder and read it back.

    This cuts the lineage: later readers scan the written table (with column
    pruning) instead of recomputing the plan, and a lost executor does not
    replay it.  Each call writes a fresh folder, so frames returned earlier
    stay valid.
    """
    spark = df.sparkSession
    path = f"{workspace(spark)}/restock/stage/{label}-{uuid.uuid4().hex}"
    df.write.mode("errorifexists").parquet(path)
    return spark.read.schema(df.schema).parquet(path)        # known, so no job has to look it up in the files
