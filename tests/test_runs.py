"""Batch runs write every output once; a rerun replaces rather than appends."""

from __future__ import annotations

from marketlens.plans import jobs
from marketlens.plans import listings as L
from marketlens.plans import purchases as P
from marketlens.plans.runs import run_listing_reports, run_purchase_reports
from marketlens.sources.tables import load_listing_tables, load_purchase_tables


def test_listing_run_is_repeatable(spark, tables_dir, scratch_dir):
    tables = load_listing_tables(spark, tables_dir)
    first = {r.output: r.rows for r in run_listing_reports(spark, tables, scratch_dir).collect()}
    second = {r.output: r.rows for r in run_listing_reports(spark, tables, scratch_dir).collect()}
    assert first == second
    assert set(first) == {"listing_sample", "listing_duration_profile", "listing_seasonality",
                          "city_market_summary", "city_dispersion"}
    sample = L.listing_sample(tables)
    assert first["listing_sample"] == sample.count()
    assert first["listing_duration_profile"] == L.listing_duration_profile(sample).count()
    assert spark.read.parquet(f"{scratch_dir}/listing_sample").count() == first["listing_sample"]


def test_purchase_run_is_repeatable(spark, tables_dir, scratch_dir):
    tables = load_purchase_tables(spark, tables_dir)
    first = {r.output: r.rows for r in run_purchase_reports(spark, tables, scratch_dir).collect()}
    second = {r.output: r.rows for r in run_purchase_reports(spark, tables, scratch_dir).collect()}
    assert first == second and len(first) == 9
    assert first["item_popularity"] == P.item_popularity(tables.game_items, tables.purchases, tables.players).count()
    assert spark.read.parquet(f"{scratch_dir}/race_activity").count() == first["race_activity"]


def test_results_of_two_inputs_last(spark, tables_dir, odd_dir):
    first, second = (jobs.payer_share(spark, d) for d in (tables_dir, odd_dir))
    expect = [P.payer_share(load_purchase_tables(spark, d).players).collect() for d in (tables_dir, odd_dir)]
    assert [first.collect(), second.collect()] == expect


def test_files_added_between_runs_count(spark, tmp_path):
    """Made-up purchases in a folder that grows; the job needs no other table."""
    row = "CAST(id AS LONG) AS transaction_id, 1L AS id, '2024-01-02' AS date, '10:00:00' AS time, 1L AS item_code"
    rows = spark.range(10).selectExpr(*row.split(", "), "1.0D AS amount", "TIMESTAMP_NTZ '2024-01-02 10:00:01' AS received_at")
    rows.write.parquet(f"{tmp_path}/purchases.parquet")
    assert jobs.purchase_gaps(spark, str(tmp_path)).count() == 10
    rows.withColumn("transaction_id", rows.transaction_id + 100).write.mode("append").parquet(f"{tmp_path}/purchases.parquet")
    assert jobs.purchase_gaps(spark, str(tmp_path)).count() == 20


def test_a_result_outlasts_the_next_run(spark, tables_dir):
    from marketlens.plans import jobs

    first = jobs.item_popularity(spark, tables_dir)
    again = jobs.item_popularity(spark, tables_dir).collect()
    assert first.collect() == again
