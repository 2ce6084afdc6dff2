"""Session-level helpers: the shared work folder used for checkpoints and job output."""

from __future__ import annotations

import posixpath
import tempfile
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The cluster's shared checkpoint folder (``spark.checkpoint.dir``).

    When the session names none, as in local tests, a fresh local folder is made
    and registered as the checkpoint folder.
    """
    sc = spark.sparkContext
    configured = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if configured:
        return configured
    if not sc.master.startswith("local"):
        raise ValueError("set spark.checkpoint.dir to shared storage: executors on other machines cannot read the driver's disk")
    local = tempfile.mkdtemp(prefix="fleamart-checkpoints-")
    sc.setCheckpointDir(local)
    return sc.getCheckpointDir() or local


def fresh_work_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unused folder under the shared checkpoint folder for one run of a job."""
    return posixpath.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex}")


def staged(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written as Parquet to a new work folder, and read from there.

    A join with an aggregate reuses the aggregate's partitioning, so adaptive execution
    cannot split a hot key. Once the aggregate is staged, both sides are shuffled and it can.
    """
    path = fresh_work_dir(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def checkpointed(df: DataFrame) -> DataFrame:
    """``df`` written to the shared checkpoint folder, with its lineage cut.

    The input is persisted for the duration, since writing a checkpoint otherwise
    computes the input a second time; the cached copy is released afterwards and the
    result is read back from the checkpoint files, so a lost executor loses nothing.
    """
    checkpoint_root(df.sparkSession)
    df.persist(StorageLevel.MEMORY_AND_DISK)
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()
