"""Writers for report outputs and cleaned tables.

Outputs are written with ``mode("overwrite")``: Spark's file commit protocol
writes into a staging area and only publishes the folder once every task has
committed, so a job that is stopped and rerun leaves exactly one complete copy
of each output.
"""

from __future__ import annotations

import hashlib
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from marketlens.operators.checkpoints import ensure_checkpoint_dir


def write_table(
    df: DataFrame,
    path: str,
    partition_by: Sequence[str] = (),
) -> None:
    """Replace the table at ``path`` with ``df`` (parquet)."""
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def write_and_count(spark: SparkSession, df: DataFrame, path: str,
                    partition_by: Sequence[str] = ()) -> int:
    """Write ``df`` and return the number of rows that landed.

    The count is read back from the written files, so it is the number of rows
    actually published, and it costs a footer scan rather than a recompute.
    """
    write_table(df, path, partition_by)
    return spark.read.parquet(path).count()


OUTPUT_DIR_KEY = "spark.marketlens.output.dir"


def output_root(spark: SparkSession) -> str:
    """Folder under which jobs write their outputs.

    Taken from the session setting ``spark.marketlens.output.dir``; failing that, a
    ``marketlens-output`` folder in the session's shared checkpoint folder
    (``spark.checkpoint.dir``).  On a local master with neither set, a fresh
    scratch folder is created once per session.
    """
    root = spark.conf.get(OUTPUT_DIR_KEY, None)
    if root:
        return root.rstrip("/")
    cp = spark.conf.get("spark.checkpoint.dir", None)
    if cp:
        root = f"{cp.rstrip('/')}/marketlens-output"
    elif spark.sparkContext.master.startswith("local"):
        root = f"{ensure_checkpoint_dir(spark)}/marketlens-output"
    else:
        raise RuntimeError(
            f"set {OUTPUT_DIR_KEY} (or spark.checkpoint.dir) to a shared folder for job outputs"
        )
    spark.conf.set(OUTPUT_DIR_KEY, root)
    return root


def input_key(*parts: object) -> str:
    """A short name for an input, to keep what is made from different inputs apart."""
    return hashlib.sha1("\n".join(map(str, parts)).encode("utf-8")).hexdigest()[:16]
