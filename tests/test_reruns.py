"""Reruns of single days, tables stored as folders, and clock changes."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.functions.times import full_text, seconds_text
from callscope.sources.tables import SchemaMismatch

from conftest import tables_dir


def _copy(spark, scratch, change=None):
    """The smallest tables, calls and recordings as folders of part files."""
    folder = scratch + "/tables"
    os.mkdir(folder)  # the data folder may be read-only, and a copy of it would be too
    for table in set(os.listdir(tables_dir("sf0.001"))) - {"calls.parquet", "recordings.parquet"}:
        shutil.copyfile(f"{tables_dir('sf0.001')}/{table}", f"{folder}/{table}")
    for name in ("calls", "recordings"):
        df = spark.read.parquet(f"{tables_dir('sf0.001')}/{name}.parquet")
        (change(df) if change and name == "calls" else df).repartition(3).write.parquet(f"{folder}/{name}.parquet")
    return folder


def test_streams_read_folders_and_give_the_backfill(spark, scratch):
    folder = _copy(spark, scratch)
    streamed = jobs.streaming_daily_manifest(spark, folder, out_root=scratch + "/stream")
    backfill = jobs.daily_manifest_backfill(spark, folder, out_root=scratch + "/days")
    assert streamed.count() == backfill.count() > 0
    assert streamed.exceptAll(backfill).isEmpty()


def test_a_stream_without_pairs_is_empty(spark, scratch):
    folder = _copy(spark, scratch, lambda calls: calls.limit(0))
    assert jobs.streaming_daily_manifest(spark, folder, out_root=scratch + "/stream").count() == 0


def test_a_rerun_returns_its_day_and_empties_it(spark, scratch):
    table = scratch + "/days"
    before = jobs.daily_manifest_backfill(spark, tables_dir("sf0.001"), out_root=table)
    day = dt.date(2024, 1, 15)
    rows = before.groupBy("report_day").count().collect()
    again = jobs.daily_manifest_backfill(spark, tables_dir("sf0.001"), days=[day], out_root=table)
    assert again.count() == {r.report_day: r["count"] for r in rows}[day]
    folder = _copy(spark, scratch, lambda calls: calls.where(F.to_date("callstartdate") != F.lit(day)))
    assert jobs.daily_manifest_backfill(spark, folder, days=[day], out_root=table).count() == 0


def test_a_broken_table_leaves_no_export(spark, scratch):
    folder = _copy(spark, scratch, lambda calls: calls.drop("dnis"))
    with pytest.raises(SchemaMismatch):
        jobs.export_manifests(spark, folder, dt.datetime(2024, 1, 16, 4), out_root=scratch + "/out")
    assert not os.path.exists(scratch + "/out")


def test_times_skipped_by_a_clock_change_print_unchanged(spark):
    before = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        at = F.lit("2024-03-10 02:30:00.0405").cast("timestamp_ntz")
        assert tuple(spark.range(1).select(seconds_text(at), full_text(at)).first()) == ("2024-03-10 02:30:00", "2024-03-10 02:30:00.040500")
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)


def test_a_full_backfill_empties_days_without_calls(spark, scratch):
    table = scratch + "/days"
    day = dt.date(2024, 1, 15)
    before = jobs.daily_manifest_backfill(spark, tables_dir("sf0.001"), out_root=table).groupBy("report_day").count().collect()
    folder = _copy(spark, scratch, lambda calls: calls.where(F.to_date("callstartdate") != F.lit(day)))
    after = jobs.daily_manifest_backfill(spark, folder, out_root=table).groupBy("report_day").count().collect()
    assert day in {r.report_day for r in before}
    assert set(after) == {r for r in before if r.report_day != day}


def test_an_unknown_merchant_list_stops_the_report(spark, scratch):
    # A made-up eleventh list, in a file of its own so that a reader could skip it.
    paths = {name: f"{tables_dir('sf0.001')}/{name}.parquet" for name in jobs.MERCHANT_TABLES}
    leads = spark.read.parquet(paths["merchant_history"])
    leads.write.parquet(scratch + "/leads")
    paths["merchant_history"] = scratch + "/leads"
    rows = jobs.merchant_manifest(spark, paths).count()
    assert rows == jobs.merchant_manifest(spark, tables_dir("sf0.001")).count() > 0
    leads.withColumn("shard", F.lit(10).cast("long")).write.mode("append").parquet(scratch + "/leads")
    with pytest.raises(Exception, match="list without a priority: shard 10"):
        jobs.merchant_manifest(spark, paths).collect()
