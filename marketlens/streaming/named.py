"""Named stream jobs: each takes a Spark session and the folder holding the tables.

Each job starts its stream over the table folder with the ``availableNow``
trigger, waits until everything that has arrived is processed, and returns
the merged result.  Output and checkpoint live under
``{output root}/streams/{job}/{layout}-{input key}/{version}``, where the key is a
hash of the tables folder and ``layout`` names the version of the output layout: a
job resumes only its own checkpoint for the same input, and running it again adds
nothing twice.  A table grows by new files.  Where a file that an earlier run
saw is gone or changed, the table was written anew, and a new version starts
from nothing.
"""

from __future__ import annotations

from collections.abc import Callable
from itertools import count

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from marketlens.sources.outputs import input_key, output_root
from marketlens.sources.tables import table_path
from marketlens.streaming import jobs as S
from marketlens.streaming.feeds import table_stream

# Version of the stream output layout; a new layout starts fresh checkpoints.
LAYOUT = "v3"


def stream_folder(spark: SparkSession, root: str, job: str, table: str) -> str:
    """Output and checkpoint folder of ``job`` for the present version of a table in ``root``.

    The files that each run found are noted in it before the run starts.
    """
    base = f"{output_root(spark)}/streams/{job}/{LAYOUT}-{input_key(root.rstrip('/'))}"
    files = spark.read.format("binaryFile").load(table_path(root, table)).select("path", "modificationTime", "length")
    for version in count():
        folder = f"{base}/{version}"
        try:
            seen = spark.read.parquet(f"{folder}/files")
        except AnalysisException as missing:
            if missing.getCondition() != "PATH_NOT_FOUND":
                raise
            files.write.parquet(f"{folder}/files")
            return folder
        if seen.join(files, files.columns, "left_anti").isEmpty():
            files.join(seen, files.columns, "left_anti").write.mode("append").parquet(f"{folder}/files")
            return folder


def _run(
    spark: SparkSession,
    root: str,
    job: str,
    table: str,
    start: Callable[..., object],
    read: Callable[[SparkSession, str], DataFrame],
) -> DataFrame:
    out = stream_folder(spark, root, job, table)
    query = start(table_stream(spark, root, table), out)
    query.awaitTermination()
    return read(spark, out)


def stream_purchase_dedup(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_purchase_dedup", "purchases", S.start_purchase_dedup, S.read_purchase_dedup)


def stream_daily_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_daily_revenue", "purchases", S.start_daily_revenue, S.read_daily_revenue)


def stream_item_hourly_sales(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_item_hourly_sales", "purchases", S.start_item_hourly_sales, S.read_item_hourly_sales)


def stream_player_sessions(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_player_sessions", "purchases", S.start_player_sessions, S.read_player_sessions)


def stream_late_arrivals(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_late_arrivals", "purchases", S.start_late_arrivals, S.read_late_arrivals)


def stream_amount_anomalies(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_amount_anomalies", "purchases", S.start_amount_anomalies, S.read_amount_anomalies)


def stream_player_running_totals(spark: SparkSession, root: str) -> DataFrame:
    return _run(
        spark, root, "stream_player_running_totals", "purchases",
        S.start_player_running_totals, S.read_player_running_totals,
    )


def stream_watermarked_hourly_revenue(spark: SparkSession, root: str) -> DataFrame:
    return _run(
        spark, root, "stream_watermarked_hourly_revenue", "purchases",
        S.start_watermarked_hourly_revenue, S.read_watermarked_hourly_revenue,
    )


def stream_daily_new_buyers(spark: SparkSession, root: str) -> DataFrame:
    return _run(spark, root, "stream_daily_new_buyers", "purchases", S.start_daily_new_buyers, S.read_daily_new_buyers)


def stream_listing_daily_flow(spark: SparkSession, root: str) -> DataFrame:
    return _run(
        spark, root, "stream_listing_daily_flow", "advertisement",
        S.start_listing_daily_flow, S.read_listing_daily_flow,
    )
