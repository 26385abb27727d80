"""Streaming sources and the exactly-once batch sink used by every stream job.

Sources read a table folder as a file stream with the declared schema, so
new part files appended by an upstream writer are picked up in arrival
order.

The sink pattern: a job turns each micro-batch into one or more small
*partial* tables and writes each under ``{out}/{part}/batch_id={N}`` with
``mode("overwrite")``.  Spark replays a batch with the same id and the same
rows after a failure, so a replay overwrites exactly what it wrote before:
nothing is lost or counted twice.  Readers merge the partials of all batches
into the current result (sums add up, minima take the minimum, the latest
version of a key wins).
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from marketlens.sources.schemas import SCHEMAS

BatchFn = Callable[[DataFrame, int], dict[str, DataFrame]]


def table_stream(
    spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read ``{root}/{name}.parquet`` (a file or a folder of part files) as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # The bracket makes the path a glob, which the file stream source needs
    # when the table is a single file rather than a folder.
    return reader.parquet(f"{root.rstrip('/')}/{name}.parque[t]")


def folder_stream(
    spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None
) -> DataFrame:
    """Read a folder of part files of table ``name`` as a stream."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def write_partial(
    df: DataFrame, out: str, part: str, batch_id: int, partition_by: list[str] | None = None
) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(f"{out.rstrip('/')}/{part}/batch_id={batch_id}")


def start_partials(
    stream: DataFrame,
    out: str,
    checkpoint: str,
    batch_fn: BatchFn,
    available_now: bool = True,
    processing_time: str | None = None,
    name: str | None = None,
    partition_by: dict[str, list[str]] | None = None,
) -> StreamingQuery:
    """Run ``batch_fn`` on every micro-batch and write its partial tables idempotently.

    ``partition_by`` optionally names partition columns per partial table
    (within the batch's folder), so readers can prune on them.
    """
    partition_by = partition_by or {}

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Several partial tables read the same micro-batch: keep it for the
        # duration of the handler instead of re-running the source and state.
        batch.persist(StorageLevel.MEMORY_AND_DISK)
        try:
            for part, df in batch_fn(batch, batch_id).items():
                write_partial(df, out, part, batch_id, partition_by.get(part))
        finally:
            batch.unpersist()

    writer = stream.writeStream.foreachBatch(handle).option("checkpointLocation", checkpoint)
    if name:
        writer = writer.queryName(name)
    if processing_time:
        writer = writer.trigger(processingTime=processing_time)
    elif available_now:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_partials(spark: SparkSession, out: str, part: str) -> DataFrame:
    """All partial rows of ``part`` with their ``batch_id``."""
    return spark.read.parquet(f"{out.rstrip('/')}/{part}")
