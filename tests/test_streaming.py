"""Stream jobs fed in several micro-batches equal their batch definitions.

The feed is the small purchase table split into three arrival-ordered files;
copies of some transactions are appended to a later file, so repeats arrive
in a different batch from the original.
"""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from marketlens.functions.dates import event_date, event_time
from marketlens.plans import purchases as P
from marketlens.sources.schemas import PURCHASES
from marketlens.streaming import jobs as S
from marketlens.streaming import named
from marketlens.streaming.feeds import folder_stream, table_stream
from tests.compare import same_rows


@pytest.fixture(scope="module")
def feed(spark, tmp_path_factory):
    from tests.conftest import data_dir

    raw = spark.read.schema(PURCHASES).parquet(f"{data_dir()}/sf0.001/purchases.parquet")
    folder = str(tmp_path_factory.mktemp("feed"))
    ordered = raw.withColumn("_part", F.ntile(3).over(Window.orderBy("received_at", "transaction_id")))
    for part in (1, 2, 3):
        rows = ordered.where(F.col("_part") == part).drop("_part")
        if part == 3:
            # Copies of early transactions arrive again in the last file.
            rows = rows.unionByName(ordered.where(F.col("_part") == 1).drop("_part").limit(20))
        rows.coalesce(1).write.parquet(f"{folder}/part={part}")
    import glob
    import shutil

    # One flat folder, files named in arrival order, as a feed would deliver them.
    flat = str(tmp_path_factory.mktemp("flatfeed"))
    for part in (1, 2, 3):
        for i, f in enumerate(sorted(glob.glob(f"{folder}/part={part}/*.parquet"))):
            shutil.copy(f, f"{flat}/{part:02d}-{i:03d}.parquet")
    return flat, raw.unionByName(ordered.where(F.col("_part") == 1).drop("_part").limit(20))


def _stream(spark, folder):
    return folder_stream(spark, folder, "purchases", max_files_per_trigger=1)


def _rows(df):
    return [tuple(r) for r in df.collect()]


def test_daily_revenue(spark, feed, scratch_dir):
    folder, allrows = feed
    S.start_daily_revenue(_stream(spark, folder), scratch_dir).awaitTermination()
    got = S.read_daily_revenue(spark, scratch_dir)
    expect = P.daily_purchase_activity(allrows).select(
        F.col("purchase_date").alias("event_date"), "transactions",
        F.col("transactions") - F.col("zero") - F.col("null_amount") - F.col("negative"), "revenue", "buyers",
    )
    ok, why = same_rows(_rows(got), _rows(expect))
    assert ok, why
    # A restart from the same checkpoint adds nothing.
    S.start_daily_revenue(_stream(spark, folder), scratch_dir).awaitTermination()
    ok, why = same_rows(_rows(S.read_daily_revenue(spark, scratch_dir)), _rows(expect))
    assert ok, why


def test_dedup_table_equals_clean_load(spark, feed, scratch_dir):
    folder, allrows = feed
    S.start_purchase_dedup(_stream(spark, folder), scratch_dir).awaitTermination()
    S.start_purchase_dedup(_stream(spark, folder), scratch_dir).awaitTermination()
    got = S.read_purchase_dedup(spark, scratch_dir)
    expect = P.clean_purchases(allrows).drop("event_date")
    assert got.count() == allrows.select("transaction_id").distinct().count()
    ok, why = same_rows(_rows(got), _rows(expect))
    assert ok, why


def test_running_totals_and_new_buyers(spark, feed, scratch_dir):
    folder, allrows = feed
    S.start_player_running_totals(_stream(spark, folder), scratch_dir).awaitTermination()
    txns = P.distinct_transactions(allrows)
    a = F.col("amount")
    ts = event_time("date", "time")
    expect = txns.groupBy("id").agg(
        F.count("*"), F.count_if(a > 0), F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)), F.min(ts), F.max(ts)
    )
    ok, why = same_rows(_rows(S.read_player_running_totals(spark, scratch_dir)), _rows(expect))
    assert ok, why

    other = f"{scratch_dir}/new_buyers"
    S.start_daily_new_buyers(_stream(spark, folder), other).awaitTermination()
    firsts = txns.where(a > 0).groupBy("id").agg(F.min(event_date("date")).alias("d"))
    per_day = firsts.groupBy("d").count()
    got = {r.event_date: r.new_buyers for r in S.read_daily_new_buyers(spark, other).collect()}
    assert got == {r.d: r["count"] for r in per_day.collect()}


def test_sessions_equal_batch_sessions(spark, feed, scratch_dir):
    folder, allrows = feed
    S.start_player_sessions(_stream(spark, folder), scratch_dir).awaitTermination()
    events = P.distinct_transactions(allrows).select(
        "transaction_id", "id", event_time("date", "time").alias("event_time"), "amount"
    )
    ok, why = same_rows(_rows(S.read_player_sessions(spark, scratch_dir)), _rows(S.sessions_of(events)))
    assert ok, why


def test_hourly_revenue_accepts_by_arrival(spark, feed, scratch_dir):
    folder, allrows = feed
    S.start_watermarked_hourly_revenue(_stream(spark, folder), scratch_dir).awaitTermination()
    got = S.read_watermarked_hourly_revenue(spark, scratch_dir)
    txns = P.distinct_transactions(allrows)
    hour = F.date_trunc("hour", event_time("date", "time")).cast("timestamp_ntz")
    rows = txns.select(hour.alias("hour"), "amount", "received_at")
    accepted = F.col("received_at") < F.col("hour") + F.expr("INTERVAL 25 HOURS")
    expect = rows.groupBy("hour").agg(
        F.count_if(accepted & (F.col("amount") > 0)),
        F.coalesce(F.sum(F.when(accepted & (F.col("amount") > 0), F.col("amount"))), F.lit(0.0)),
        F.count_if(~accepted),
    )
    ok, why = same_rows(_rows(got), _rows(expect))
    assert ok, why
    closed = S.read_watermarked_hourly_revenue(spark, scratch_dir, include_open=False)
    assert 0 < closed.count() <= got.count()


def test_feed_monitor_counts_repeats(spark, feed, scratch_dir):
    folder, allrows = feed
    S.start_amount_anomalies(_stream(spark, folder), scratch_dir).awaitTermination()
    got = S.read_amount_anomalies(spark, scratch_dir).agg(F.sum("rows"), F.sum("repeats")).first()
    assert got[0] == allrows.count()
    assert got[1] == allrows.count() - allrows.select("transaction_id").distinct().count()


def test_item_hourly_sales_and_late_arrivals(spark, feed, scratch_dir):
    folder, allrows = feed
    txns = P.distinct_transactions(allrows)
    S.start_item_hourly_sales(_stream(spark, folder), f"{scratch_dir}/hourly").awaitTermination()
    hour = F.date_trunc("hour", event_time("date", "time")).cast("timestamp_ntz")
    expect = txns.where(F.col("amount") > 0).groupBy(hour, "item_code").agg(F.count("*"), F.sum("amount"))
    ok, why = same_rows(_rows(S.read_item_hourly_sales(spark, f"{scratch_dir}/hourly")), _rows(expect))
    assert ok, why

    S.start_late_arrivals(_stream(spark, folder), f"{scratch_dir}/late").awaitTermination()
    from marketlens.functions.dates import seconds_between

    delay = seconds_between("received_at", event_time("date", "time"))
    expect = txns.groupBy(event_date("date")).agg(F.count("*"), F.count_if(delay > 3600), F.max(delay))
    ok, why = same_rows(_rows(S.read_late_arrivals(spark, f"{scratch_dir}/late")), _rows(expect))
    assert ok, why


def test_listing_flow(spark, scratch_dir, tmp_path):
    from marketlens.functions.dates import add_rounded_days
    from marketlens.sources.schemas import ADVERTISEMENT
    from tests.conftest import data_dir

    ads = spark.read.schema(ADVERTISEMENT).parquet(f"{data_dir()}/odd/advertisement.parquet")
    feed_dir = str(tmp_path / "ads")
    ads.repartition(3).write.parquet(feed_dir)
    stream = folder_stream(spark, feed_dir, "advertisement", max_files_per_trigger=1)
    S.start_listing_daily_flow(stream, scratch_dir).awaitTermination()
    pub = ads.groupBy(F.col("first_day_exposition").alias("day")).count()
    rem = ads.where(F.col("days_exposition").isNotNull()).groupBy(
        add_rounded_days("first_day_exposition", "days_exposition").alias("day")).count()
    expect = pub.join(rem, "day", "full").select("day", F.coalesce(pub["count"], F.lit(0)), F.coalesce(rem["count"], F.lit(0)))
    ok, why = same_rows(_rows(S.read_listing_daily_flow(spark, scratch_dir)), _rows(expect))
    assert ok, why


def test_sessions_shuffle_events_once_and_then_only_a_days_sessions(spark):
    df = spark.createDataFrame([], "transaction_id long, id long, event_time timestamp_ntz, amount double")
    plan = S.sessions_of(df)._jdf.queryExecution().sparkPlan().toString()
    assert "Join" not in plan
    plan = S.sessions_of(df)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2


def test_sessions_over_midnight_match_brute_force(spark):
    import datetime as dt
    import random

    rng = random.Random(4)
    base = dt.datetime(2024, 1, 1)
    rows = []
    for t in range(150):
        pid = 1 if rng.random() < 0.6 else rng.randint(2, 4)
        rows.append((t, pid, base + dt.timedelta(minutes=rng.randint(1200, 2000)), float(rng.choice([0, 5, 10]))))
    df = spark.createDataFrame(rows, "transaction_id long, id long, event_time timestamp_ntz, amount double")
    got = sorted(tuple(r) for r in S.sessions_of(df).collect())
    expect = []
    for pid in sorted({r[1] for r in rows}):
        evs = sorted((r[2], r[0], r[3]) for r in rows if r[1] == pid)
        cur = None
        for ts, _, amt in evs:
            if cur is None or ts >= cur[2] + dt.timedelta(minutes=30):
                if cur:
                    expect.append(tuple(cur))
                cur = [pid, ts, ts, 0, 0.0]
            cur[2] = ts
            cur[3] += 1
            cur[4] += amt if amt > 0 else 0.0
        expect.append(tuple(cur))
    assert got == sorted(expect)


def test_merge_sessions_equals_recompute(spark):
    import datetime as dt
    import random

    from marketlens.operators.sessions import merge_sessions, sessions_of

    rng = random.Random(21)
    base = dt.datetime(2024, 1, 1)
    old = []
    new = []
    for t in range(200):
        pid = 1 if rng.random() < 0.5 else rng.randint(2, 5)
        row = (t, pid, base + dt.timedelta(minutes=rng.randint(0, 4000)), float(rng.choice([-1, 0, 5, 10])))
        (old if rng.random() < 0.7 else new).append(row)
    schema = "transaction_id long, id long, event_time timestamp_ntz, amount double"
    old_df = spark.createDataFrame(old, schema)
    new_df = spark.createDataFrame(new, schema)
    current = sessions_of(old_df)
    merged = sorted(tuple(r) for r in merge_sessions(current, new_df).collect())
    full = sorted(tuple(r) for r in sessions_of(old_df.unionByName(new_df)).collect())
    assert merged == full


def test_resume_after_stop_with_new_files(spark, feed, scratch_dir, tmp_path):
    import glob
    import shutil

    folder, allrows = feed
    files = sorted(glob.glob(f"{folder}/*.parquet"))
    live = tmp_path / "live"
    live.mkdir()
    for f in files[:-1]:
        shutil.copy(f, live)
    revenue_out, sessions_out = f"{scratch_dir}/revenue", f"{scratch_dir}/sessions"
    S.start_daily_revenue(_stream(spark, str(live)), revenue_out).awaitTermination()
    S.start_player_sessions(_stream(spark, str(live)), sessions_out).awaitTermination()
    # The last file arrives after the stop; both jobs resume from their checkpoints.
    shutil.copy(files[-1], live)
    S.start_daily_revenue(_stream(spark, str(live)), revenue_out).awaitTermination()
    S.start_player_sessions(_stream(spark, str(live)), sessions_out).awaitTermination()

    txns = P.distinct_transactions(allrows)
    a = F.col("amount")
    expect = txns.groupBy(event_date("date")).agg(
        F.count("*"), F.count_if(a > 0), F.coalesce(F.sum(F.when(a > 0, a)), F.lit(0.0)),
        F.count_distinct(F.when(a > 0, F.col("id"))),
    )
    ok, why = same_rows(_rows(S.read_daily_revenue(spark, revenue_out)), _rows(expect))
    assert ok, why
    events = txns.select("transaction_id", "id", event_time("date", "time").alias("event_time"), "amount")
    ok, why = same_rows(_rows(S.read_player_sessions(spark, sessions_out)), _rows(S.sessions_of(events)))
    assert ok, why


def test_each_closed_hour_is_emitted_once(spark, feed, scratch_dir):
    from marketlens.streaming.feeds import read_partials

    folder, _ = feed
    S.start_watermarked_hourly_revenue(_stream(spark, folder), scratch_dir).awaitTermination()
    closed = read_partials(spark, scratch_dir, "closed")
    assert closed.count() == closed.select("hour").distinct().count() > 0


def test_stream_jobs_keep_inputs_apart(spark):
    from marketlens.plans import purchases as P2
    from marketlens.sources.tables import read_table
    from marketlens.streaming import named
    from tests.conftest import data_dir

    for folder in ("sf0.001", "odd", "sf0.001"):
        root = f"{data_dir()}/{folder}"
        got = named.stream_late_arrivals(spark, root)
        txns = P2.distinct_transactions(read_table(spark, root, "purchases"))
        assert got.agg(F.sum("transactions")).first()[0] == txns.count()


def test_hours_where_clocks_change(spark, scratch_dir):
    """02:30 did not exist in New York on 10 March 2019, but it does in times without a zone."""
    import datetime as dt

    at = dt.datetime(2019, 3, 10, 2, 30)
    rows = [(1, 5, "2019-03-10", "02:30:00", 7, 3.0, at)]
    spark.createDataFrame(rows, PURCHASES).write.parquet(f"{scratch_dir}/in/purchases.parquet")
    zone = spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        for start, read in (
            (S.start_amount_anomalies, S.read_amount_anomalies),
            (S.start_watermarked_hourly_revenue, S.read_watermarked_hourly_revenue),
        ):
            out = f"{scratch_dir}/{start.__name__}"
            start(table_stream(spark, f"{scratch_dir}/in", "purchases"), out).awaitTermination()
            assert [r[0] for r in read(spark, out).collect()] == [dt.datetime(2019, 3, 10, 2)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)


def test_replaced_table_file_is_read_anew(spark, tmp_path):
    import duckdb

    from marketlens.streaming import named

    def write(rows):
        duckdb.sql(f"""COPY (SELECT range AS transaction_id, range AS id, '2024-01-01' AS date, '00:00:00' AS time,
            range AS item_code, 1.0::DOUBLE AS amount, TIMESTAMP '2024-01-01 00:00:01' AS received_at
            FROM range({rows})) TO '{tmp_path}/purchases.parquet'""")
        return named.stream_purchase_dedup(spark, str(tmp_path)).count()

    assert [write(10), write(25)] == [10, 25]


@pytest.mark.parametrize("change", ["same rows", "fewer rows", "one file", "a new file"])
def test_rewritten_table_folders_are_not_added_up(spark, tmp_path, change):
    """Every stream gives the result of the table as it is now."""
    from marketlens.sources.tables import read_table
    from tests.conftest import data_dir

    for table, own in (("purchases", "transaction_id"), ("advertisement", "id")):
        rows = read_table(spark, f"{data_dir()}/sf0.001", table)
        path = f"{tmp_path}/{table}.parquet"
        rows.where(F.col(own) % 4 != 0).repartition(3).write.parquet(path)
        run = named.stream_amount_anomalies if table == "purchases" else named.stream_listing_daily_flow
        first = run(spark, str(tmp_path)).collect()
        assert sorted(map(str, run(spark, str(tmp_path)).collect())) == sorted(map(str, first))
        if change == "one file":
            part = sorted(f for f in os.listdir(path) if f.startswith("part-"))[0]
            spark.read.parquet(f"{path}/{part}").limit(5).toPandas().to_parquet(f"{path}/{part}", coerce_timestamps="us")
            os.remove(f"{path}/.{part}.crc")
        elif change == "a new file":
            rows.where(F.col(own) % 4 == 0).write.mode("append").parquet(path)
        else:
            left = rows.where(F.col(own) % 4 != 0) if change == "same rows" else rows.where(F.col(own) % 4 == 1)
            left.repartition(3).write.mode("overwrite").parquet(path)
        shutil.copytree(path, f"{tmp_path}/fresh-{table}/{table}.parquet")
        expected = run(spark, f"{tmp_path}/fresh-{table}").collect()
        assert sorted(map(str, run(spark, str(tmp_path)).collect())) == sorted(map(str, expected))
