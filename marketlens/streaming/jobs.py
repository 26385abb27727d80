"""Structured Streaming jobs over the purchase log and the listing table.

Every purchase stream first drops repeated transactions with Spark's
stateful ``dropDuplicates`` on ``transaction_id`` (no watermark: a repeat may
arrive at any later time, so the key set is kept; use the RocksDB state store
provider at scale).  Each micro-batch of new transactions is then reduced to
partial aggregates written idempotently per batch (see
:mod:`marketlens.streaming.feeds`); ``read_*`` functions merge the partials
into the current answer.  Because a transaction reaches exactly one batch,
sums, counts, minima and maxima of the partials are exact, and late rows
update the day, hour or player they belong to.

Each ``start_*`` function returns the running ``StreamingQuery``; with the
default ``available_now`` trigger it processes what has arrived and stops, and
a rerun with the same checkpoint resumes where the last run committed.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.errors import AnalysisException
from pyspark.sql.streaming import StreamingQuery

from marketlens.functions.dates import add_rounded_days, event_date, event_time, seconds_between
from marketlens.operators.checkpoints import materialize
from marketlens.operators.sessions import SESSION_GAP_MINUTES, merge_sessions, sessions_of
from marketlens.streaming.feeds import read_partials, start_partials, write_partial

LATE_SECONDS = 3600
CLOSE_AFTER_HOURS = 24


def dedup_transactions(stream: DataFrame) -> DataFrame:
    """Keep the first arrival of each transaction id (copies are identical)."""
    return stream.dropDuplicates(["transaction_id"])


def _checkpoint(out: str) -> str:
    return f"{out.rstrip('/')}/_checkpoint"


# --------------------------------------------------------------------------
# Deduplicated ingestion
# --------------------------------------------------------------------------


def start_purchase_dedup(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Append each new transaction once to a parquet table at ``{out}/table``.

    The file sink commits each batch atomically in its own log, so a replayed
    batch is never appended twice.
    """
    rows = dedup_transactions(stream).select(
        "transaction_id",
        "id",
        "item_code",
        "amount",
        event_time("date", "time").alias("event_time"),
        "received_at",
    )
    writer = (
        rows.writeStream.format("parquet")
        .option("checkpointLocation", _checkpoint(out))
        .option("path", f"{out.rstrip('/')}/table")
        .outputMode("append")
    )
    if trigger.get("processing_time"):
        writer = writer.trigger(processingTime=trigger["processing_time"])
    else:
        writer = writer.trigger(availableNow=True)
    return writer.start()


def read_purchase_dedup(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out.rstrip('/')}/table").select(
        "transaction_id", "id", "item_code", "amount", "event_time", "received_at"
    )


# --------------------------------------------------------------------------
# Daily revenue
# --------------------------------------------------------------------------


def start_daily_revenue(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Per event date: transactions, positive ones, revenue and distinct buyers."""

    def batch(df: DataFrame, _: int) -> dict[str, DataFrame]:
        d = event_date("date").alias("event_date")
        a = F.col("amount")
        totals = df.groupBy(d).agg(
            F.count("*").alias("transactions"),
            F.count_if(a > 0).alias("positive"),
            F.sum(F.when(a > 0, a)).alias("revenue"),
        )
        buyers = df.where(a > 0).select(d, "id").distinct()
        return {"totals": totals, "buyers": buyers}

    return start_partials(dedup_transactions(stream), out, _checkpoint(out), batch, **trigger)


def read_daily_revenue(spark: SparkSession, out: str) -> DataFrame:
    totals = read_partials(spark, out, "totals").groupBy("event_date").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("positive").cast("long").alias("positive"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    buyers = read_partials(spark, out, "buyers").groupBy("event_date").agg(
        F.count_distinct("id").cast("long").alias("buyers")
    )
    return totals.join(buyers, "event_date", "left").select(
        "event_date",
        "transactions",
        "positive",
        "revenue",
        F.coalesce("buyers", F.lit(0)).cast("long").alias("buyers"),
    )


# --------------------------------------------------------------------------
# Item sales per event-time hour
# --------------------------------------------------------------------------


def start_item_hourly_sales(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Positive purchases and revenue per (one-hour event-time window, item)."""

    def batch(df: DataFrame, _: int) -> dict[str, DataFrame]:
        pos = df.where(F.col("amount") > 0)
        w = F.window(event_time("date", "time"), "1 hour")
        part = pos.groupBy(w.start.alias("window_start"), "item_code").agg(
            F.count("*").alias("purchases"), F.sum("amount").alias("revenue")
        )
        return {"sales": part}

    return start_partials(dedup_transactions(stream), out, _checkpoint(out), batch, **trigger)


def read_item_hourly_sales(spark: SparkSession, out: str) -> DataFrame:
    return read_partials(spark, out, "sales").groupBy("window_start", "item_code").agg(
        F.sum("purchases").cast("long").alias("purchases"), F.sum("revenue").alias("revenue")
    ).select(F.col("window_start").cast("timestamp_ntz").alias("window_start"), "item_code", "purchases", "revenue")


# --------------------------------------------------------------------------
# Late arrivals
# --------------------------------------------------------------------------


def start_late_arrivals(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Per event date: transactions, those arriving over an hour late, worst delay."""

    def batch(df: DataFrame, _: int) -> dict[str, DataFrame]:
        delay = seconds_between("received_at", event_time("date", "time"))
        part = df.groupBy(event_date("date").alias("event_date")).agg(
            F.count("*").alias("transactions"),
            F.count_if(delay > LATE_SECONDS).alias("late"),
            F.max(delay).alias("max_delay_seconds"),
        )
        return {"delays": part}

    return start_partials(dedup_transactions(stream), out, _checkpoint(out), batch, **trigger)


def read_late_arrivals(spark: SparkSession, out: str) -> DataFrame:
    return read_partials(spark, out, "delays").groupBy("event_date").agg(
        F.sum("transactions").cast("long").alias("transactions"),
        F.sum("late").cast("long").alias("late"),
        F.max("max_delay_seconds").cast("long").alias("max_delay_seconds"),
    )


# --------------------------------------------------------------------------
# Feed monitor (raw rows, repeats included)
# --------------------------------------------------------------------------


def _hour(at: Column) -> Column:
    """The hour of a time without zone.  Truncating would go through the session's zone and its clock changes."""
    return F.window(at, "1 hour")["start"]


def start_amount_anomalies(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Per arrival hour: raw rows, repeats, and zero, null and negative amounts."""

    def batch(df: DataFrame, _: int) -> dict[str, DataFrame]:
        a = F.col("amount")
        counts = df.withColumn("arrival_hour", _hour(F.col("received_at"))).groupBy("arrival_hour").agg(
            F.count("*").alias("rows"),
            F.count_if(a == 0).alias("zero"),
            F.count_if(a.isNull()).alias("null_amount"),
            F.count_if(a < 0).alias("negative"),
        )
        ids = df.select(_hour(F.col("received_at")).alias("arrival_hour"), "transaction_id").distinct()
        return {"counts": counts, "ids": ids}

    return start_partials(stream, out, _checkpoint(out), batch, **trigger)


def read_amount_anomalies(spark: SparkSession, out: str) -> DataFrame:
    counts = read_partials(spark, out, "counts").groupBy("arrival_hour").agg(
        *[F.sum(c).cast("long").alias(c) for c in ["rows", "zero", "null_amount", "negative"]]
    )
    ids = read_partials(spark, out, "ids").groupBy("arrival_hour").agg(
        F.count_distinct("transaction_id").alias("_distinct")
    )
    return counts.join(ids, "arrival_hour").select(
        "arrival_hour",
        "rows",
        (F.col("rows") - F.col("_distinct")).cast("long").alias("repeats"),
        "zero",
        "null_amount",
        "negative",
    )


# --------------------------------------------------------------------------
# Per-player running totals (upserted)
# --------------------------------------------------------------------------


def start_player_running_totals(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Per player: distinct transactions, positive ones, spend, first and last event.

    Each batch upserts the players it touched: their previous totals (latest
    version in the table) are merged with the batch's contribution and
    written as a new version; readers keep the latest version per player.
    """
    spark = stream.sparkSession

    def batch(df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        a = F.col("amount")
        ts = event_time("date", "time")
        delta = df.groupBy("id").agg(
            F.count("*").alias("purchases"),
            F.count_if(a > 0).alias("positive"),
            F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)).alias("spend"),
            F.min(ts).alias("first_event"),
            F.max(ts).alias("last_event"),
        )
        try:
            earlier = read_partials(spark, out, "totals").where(F.col("batch_id") < batch_id)
            previous = _latest(earlier, ["id"]).join(delta.select("id"), "id", "left_semi")
            both = previous.select(*delta.columns).unionByName(delta)
        except AnalysisException:  # first batch: nothing written yet
            both = delta
        merged = both.groupBy("id").agg(
            F.sum("purchases").alias("purchases"),
            F.sum("positive").alias("positive"),
            F.sum("spend").alias("spend"),
            F.min("first_event").alias("first_event"),
            F.max("last_event").alias("last_event"),
        )
        return {"totals": merged}

    return start_partials(dedup_transactions(stream), out, _checkpoint(out), batch, **trigger)


def _latest(df: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of the latest batch per key.

    The latest batch id per key is one small aggregation; a join on (key,
    batch id) then keeps that version's rows, so a key with many rows is
    not funnelled through one window partition.
    """
    newest = df.groupBy(*keys).agg(F.max("batch_id").alias("batch_id"))
    return df.join(newest, [*keys, "batch_id"], "left_semi").drop("batch_id")


def read_player_running_totals(spark: SparkSession, out: str) -> DataFrame:
    latest = _latest(read_partials(spark, out, "totals"), ["id"])
    return latest.select(
        "id",
        F.col("purchases").cast("long"),
        F.col("positive").cast("long"),
        "spend",
        F.col("first_event").cast("timestamp_ntz"),
        F.col("last_event").cast("timestamp_ntz"),
    )


# --------------------------------------------------------------------------
# Purchase sessions (revised when late rows split or merge them)
# --------------------------------------------------------------------------


SESSION_BUCKETS = 64


def _current_sessions(changes: DataFrame) -> DataFrame:
    """The latest record of each session that is not deleted; a batch has one record of each at most."""
    columns = ["session_end", "purchases", "spend", "deleted"]
    latest = changes.groupBy("id", "session_start").agg(*[F.max_by(c, "batch_id").alias(c) for c in columns])
    return latest.where(~F.col("deleted")).drop("deleted")


def _session_records(spark: SparkSession, out: str, before_batch: int) -> DataFrame | None:
    """Session records of earlier batches; None where there are none."""
    try:
        changes = read_partials(spark, out, "sessions")
    except AnalysisException:  # nothing written yet
        return None
    earlier = changes.where(F.col("batch_id") < before_batch)
    return None if earlier.isEmpty() else earlier


def start_player_sessions(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Keep every player's sessions current as transactions arrive.

    The output is a changelog of session records keyed by (player, session
    start), partitioned by batch and by a hash bucket of the player.  Each
    batch reads only the current sessions of the players it touched that lie
    within one gap of its new transactions (bucket-pruned), merges the new
    transactions into them (:func:`marketlens.operators.sessions.merge_sessions`),
    and writes the merged sessions plus a deletion record for every old
    session that was absorbed.  A late transaction that bridges two sessions
    merges them; one in a gap opens or extends a session.  Work per batch
    follows the sessions near the new transactions, not the full history.
    """
    spark = stream.sparkSession
    gap = F.expr(f"INTERVAL {SESSION_GAP_MINUTES} MINUTES")

    def batch(df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        bucket = F.pmod(F.xxhash64("id"), F.lit(SESSION_BUCKETS)).cast("int")
        earlier = _session_records(spark, out, batch_id)
        if earlier is None:
            new = sessions_of(df).withColumn("deleted", F.lit(False))
            return {"sessions": new.withColumn("bucket", bucket)}
        buckets = [r.b for r in df.select(bucket.alias("b")).distinct().collect()]
        span = df.groupBy("id").agg(F.min("event_time").alias("_lo"), F.max("event_time").alias("_hi"))
        near = _current_sessions(earlier.where(F.col("bucket").isin(buckets))).join(span, "id").where(
            (F.col("session_end") >= F.col("_lo") - gap) & (F.col("session_start") <= F.col("_hi") + gap)
        ).drop("_lo", "_hi")
        near = materialize(near)
        merged = materialize(merge_sessions(near, df))
        absorbed = near.join(merged.select("id", "session_start"), ["id", "session_start"], "left_anti")
        records = merged.withColumn("deleted", F.lit(False)).unionByName(absorbed.withColumn("deleted", F.lit(True)))
        return {"sessions": records.withColumn("bucket", bucket)}

    # Only what sessions need goes through the shuffle that finds repeated transactions.
    rows = stream.select("transaction_id", "id", event_time("date", "time").alias("event_time"), "amount")
    return start_partials(dedup_transactions(rows), out, _checkpoint(out), batch,
                          partition_by={"sessions": ["bucket"]}, **trigger)


def read_player_sessions(spark: SparkSession, out: str) -> DataFrame:
    return _current_sessions(read_partials(spark, out, "sessions")).select(
        "id",
        F.col("session_start").cast("timestamp_ntz"),
        F.col("session_end").cast("timestamp_ntz"),
        F.col("purchases").cast("long"),
        "spend",
    )


# --------------------------------------------------------------------------
# Hourly revenue that closes a day after the hour ends
# --------------------------------------------------------------------------


def start_watermarked_hourly_revenue(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Hourly revenue of accepted transactions; later rows are dropped and set aside.

    A transaction is accepted when it arrives (``received_at``) before its
    event hour's end plus 24 hours.  Each batch writes accepted partial sums
    and the dropped rows; the arrival clock (latest ``received_at`` seen) is
    written alongside, and every hour whose closing time the clock has passed
    is emitted exactly once, in the batch that closes it, to ``closed``.
    """
    spark = stream.sparkSession
    close_after = F.expr(f"INTERVAL {CLOSE_AFTER_HOURS + 1} HOURS")

    def batch(df: DataFrame, batch_id: int) -> dict[str, DataFrame]:
        hour = _hour(event_time("date", "time"))
        rows = df.select(hour.alias("hour"), "transaction_id", "amount", "received_at")
        accepted = F.col("received_at") < F.col("hour") + close_after
        part = rows.groupBy("hour").agg(
            F.count_if(accepted & (F.col("amount") > 0)).alias("purchases"),
            F.sum(F.when(accepted & (F.col("amount") > 0), F.col("amount"))).alias("revenue"),
            F.count_if(~accepted).alias("dropped"),
        )
        write_partial(part, out, "hours", batch_id)
        write_partial(rows.where(~accepted), out, "dropped_rows", batch_id)
        write_partial(rows.agg(F.max("received_at").alias("clock")), out, "clock", batch_id)
        clocks = read_partials(spark, out, "clock").where(F.col("batch_id") <= batch_id)
        now = clocks.agg(F.max("clock").alias("now"))
        before = clocks.where(F.col("batch_id") < batch_id).agg(F.max("clock").alias("before"))
        hours = read_partials(spark, out, "hours").where(F.col("batch_id") <= batch_id)
        totals = hours.groupBy("hour").agg(
            F.sum("purchases").alias("purchases"),
            F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
            F.sum("dropped").alias("dropped"),
        )
        closes = F.col("hour") + close_after
        newly = totals.crossJoin(now).crossJoin(before).where(
            (closes <= F.col("now")) & (F.col("before").isNull() | (closes > F.col("before")))
        )
        return {"closed": newly.select("hour", "purchases", "revenue", "dropped")}

    return start_partials(dedup_transactions(stream), out, _checkpoint(out), batch, **trigger)


def read_watermarked_hourly_revenue(spark: SparkSession, out: str, include_open: bool = True) -> DataFrame:
    """Closed hours as emitted, plus (by default) the hours still open.

    Dropped counts come from the rows set aside, so a row dropped after its
    hour was emitted is still counted.
    """
    hours = read_partials(spark, out, "hours").groupBy("hour").agg(
        F.sum("purchases").alias("purchases"),
        F.coalesce(F.sum("revenue"), F.lit(0.0)).alias("revenue"),
    )
    dropped = read_partials(spark, out, "dropped_rows").groupBy("hour").agg(
        F.count("*").alias("dropped")
    )
    closed = read_partials(spark, out, "closed").select("hour", F.lit(True).alias("_closed"))
    all_hours = hours.join(dropped, "hour", "full").join(closed, "hour", "left")
    if not include_open:
        all_hours = all_hours.where(F.col("_closed"))
    return all_hours.select(
        F.col("hour").cast("timestamp_ntz"),
        F.coalesce("purchases", F.lit(0)).cast("long").alias("purchases"),
        F.coalesce("revenue", F.lit(0.0)).alias("revenue"),
        F.coalesce("dropped", F.lit(0)).cast("long").alias("dropped"),
    )


# --------------------------------------------------------------------------
# New buyers per day
# --------------------------------------------------------------------------


def start_daily_new_buyers(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Each player's earliest positive purchase date, kept as per-batch minima."""

    def batch(df: DataFrame, _: int) -> dict[str, DataFrame]:
        firsts = df.where(F.col("amount") > 0).groupBy("id").agg(
            F.min(event_date("date")).alias("first_day")
        )
        return {"firsts": firsts}

    return start_partials(dedup_transactions(stream), out, _checkpoint(out), batch, **trigger)


def read_daily_new_buyers(spark: SparkSession, out: str) -> DataFrame:
    firsts = read_partials(spark, out, "firsts").groupBy("id").agg(F.min("first_day").alias("event_date"))
    per_day = firsts.groupBy("event_date").agg(F.count("*").alias("new_buyers"))
    w = Window.orderBy("event_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return per_day.select(
        "event_date",
        F.col("new_buyers").cast("long"),
        F.sum("new_buyers").over(w).cast("long").alias("cumulative_buyers"),
    )


# --------------------------------------------------------------------------
# Listing flow
# --------------------------------------------------------------------------


def start_listing_daily_flow(stream: DataFrame, out: str, **trigger) -> StreamingQuery:
    """Listings published and removed per day, from the listing table as a stream."""

    def batch(df: DataFrame, _: int) -> dict[str, DataFrame]:
        published = df.groupBy(F.col("first_day_exposition").alias("day")).agg(
            F.count("*").alias("published")
        ).withColumn("removed", F.lit(0).cast("long"))
        removed = (
            df.where(F.col("days_exposition").isNotNull())
            .groupBy(add_rounded_days("first_day_exposition", "days_exposition").alias("day"))
            .agg(F.count("*").alias("removed"))
            .withColumn("published", F.lit(0).cast("long"))
        )
        return {"flow": published.unionByName(removed)}

    return start_partials(stream, out, _checkpoint(out), batch, **trigger)


def read_listing_daily_flow(spark: SparkSession, out: str) -> DataFrame:
    return read_partials(spark, out, "flow").groupBy("day").agg(
        F.sum("published").cast("long").alias("published"),
        F.sum("removed").cast("long").alias("removed"),
    )
