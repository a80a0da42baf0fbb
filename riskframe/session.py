"""Session helpers shared by every job."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, SparkSession

# Used only when the session names no shared checkpoint folder (local runs and tests).
LOCAL_FALLBACK = os.path.join(tempfile.gettempdir(), "riskframe-shared")
# Spark merges shuffled partitions up to this size.  Rows take several times as much once read, and a
# task that sorts them more than once should still hold them in memory.
SORTED_BYTES = "8m"


def ensure_utc(spark: SparkSession) -> None:
    """All event times are UTC; day boundaries and rendering must be too."""
    if spark.conf.get("spark.sql.session.timeZone", None) != "UTC":
        spark.conf.set("spark.sql.session.timeZone", "UTC")


def shared_dir(spark: SparkSession) -> str:
    """The shared folder the cluster names in ``spark.checkpoint.dir``.

    It is read from the session.  A local session, as in tests, may leave it unset and
    gets a folder under the temp directory; a cluster must name one that all machines see.
    """
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getConf().get(
        "spark.checkpoint.dir", None
    )
    if not configured and not spark.sparkContext.master.startswith("local["):
        raise ValueError("set spark.checkpoint.dir to a folder that all machines share")
    return (configured or LOCAL_FALLBACK).rstrip("/")


def checkpoint_dir(spark: SparkSession) -> str:
    """Make sure ``DataFrame.checkpoint()`` writes under the shared folder; return the folder."""
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(f"{shared_dir(spark)}/checkpoints")
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder name under the shared folder for one run's outputs."""
    return f"{shared_dir(spark)}/riskframe-out/{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to the shared folder and read back: worked out once for several readers, and safe from lost executors."""
    path = work_dir(df.sparkSession, name)
    with _setting(df.sparkSession, "spark.sql.adaptive.advisoryPartitionSizeInBytes", SORTED_BYTES):
        df.write.parquet(path, compression="zstd")
    return df.sparkSession.read.schema(df.schema).parquet(path)


@contextmanager
def _setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    before = spark.conf.get(name)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def shuffles_dropped(spark: SparkSession) -> AbstractContextManager[None]:
    """Queries made inside delete their shuffle files when they end, so that one pass's files do not outlive it."""
    return _setting(spark, "spark.sql.classic.shuffleDependency.fileCleanup.enabled", "true")
