"""Reliable intermediate copies: cut a plan's lineage where several readers follow."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession

#: Spark deletes the shuffle files of a query with this setting as soon as it has ended.
CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
#: Most bytes of rows that pass to Python at once.
BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
#: A small batch of whole texts.
TEXT_BYTES = 4 << 20


def ensure_checkpoint_dir(spark: SparkSession) -> str:
    """The shared folder that intermediates go to.

    Taken from the session setting ``spark.checkpoint.dir``.  Where that is
    unset, a local master gets a scratch folder of its own; a cluster must
    name a folder that all executors share.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder that all executors share")
        folder = tempfile.mkdtemp(prefix="marketlens-checkpoints-")
    sc.setCheckpointDir(folder)
    return sc.getCheckpointDir()


@contextmanager
def _setting(spark: SparkSession, key: str, value: str) -> Iterator[None]:
    """``key`` has this value inside; afterwards the session has its own again."""
    before = spark.conf.get(key, None)
    spark.conf.set(key, value)
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(key)
        else:
            spark.conf.set(key, before)


def materialize(df: DataFrame, batch_bytes: int | None = None) -> DataFrame:
    """Write ``df`` to the checkpoint folder once and return the frame that reads it.

    The copy survives lost executors and belongs to the returned frame alone,
    so a later run always sees its tables' current rows.  With
    ``spark.cleaner.referenceTracking.cleanCheckpoints`` Spark deletes it when
    the frame is no longer used.  The shuffle files behind it go at once, as
    nothing reads them again.

    ``batch_bytes`` limits what passes to Python functions in ``df`` at once.
    Both the executor and its Python workers hold several copies of a batch,
    so whole texts should pass in small ones.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)
    with _setting(spark, BATCH_SETTING, str(batch_bytes)) if batch_bytes else nullcontext():
        return _with_cleanup(df).checkpoint(eager=True)


def _with_cleanup(df: DataFrame) -> DataFrame:
    """The same rows as a query of its own that leaves no shuffle files; the session's setting stays."""
    with _setting(df.sparkSession, CLEANUP_SETTING, "true"):
        # A query takes the setting when it is made, not when it runs.
        return df.select("*")


def free_shuffles(spark: SparkSession) -> None:
    """Have Spark delete the shuffle files of plans that nothing refers to any more.

    It does so when the session's JVM collects its garbage, which a large heap puts
    off for long.  A series of many jobs calls this between them, so
    that neither disks nor that heap fill up with what is done.
    """
    spark.sparkContext._jvm.System.gc()
