"""Continuous manifests: files arriving over several runs, late rows and restarts from the checkpoint."""

from __future__ import annotations

import collections
import glob
import os
import shutil
import time

from pyspark.sql import functions as F

from callscope import jobs
from callscope.plans import manifests
from callscope.sources.tables import load_tables

from conftest import tables_dir


def _split(spark, src, name, dest, parts):
    staged = os.path.join(dest, f"_{name}_parts")
    spark.read.parquet(os.path.join(src, f"{name}.parquet")).repartition(parts).write.parquet(staged)
    return sorted(glob.glob(os.path.join(staged, "part-*.parquet")))


def _arrive(files, folder):
    os.makedirs(folder, exist_ok=True)
    for f in files:
        shutil.copy(f, os.path.join(folder, os.path.basename(f)))
        time.sleep(0.02)


def _bag(df):
    return collections.Counter(tuple(r) for r in df.collect())


def test_streaming_daily_manifest_resumes_without_loss_or_repeats(spark, scratch):
    src = tables_dir("sf0.001")
    calls = _split(spark, src, "calls", scratch, 4)
    recs = _split(spark, src, "recordings", scratch, 4)
    calls_in, recs_in, out = (os.path.join(scratch, d) for d in ("in_calls", "in_recs", "out"))
    # First run: half the calls and the later half of the recordings (recordings early, calls late).
    _arrive(calls[:2], calls_in)
    _arrive(recs[2:], recs_in)
    first = jobs.streaming_daily_manifest(spark, src, calls_in, recs_in, out_root=out, max_files_per_trigger=1)
    n_first = first.count()
    # Second run picks up the rest from the checkpoint.
    _arrive(calls[2:], calls_in)
    _arrive(recs[:2], recs_in)
    final = jobs.streaming_daily_manifest(spark, src, calls_in, recs_in, out_root=out, max_files_per_trigger=1)
    want = _bag(manifests.daily_backfill(load_tables(spark, src, jobs.DAILY_TABLES)))
    assert _bag(final) == want
    assert n_first < sum(want.values())
    # A run with nothing new adds nothing.
    again = jobs.streaming_daily_manifest(spark, src, calls_in, recs_in, out_root=out)
    assert _bag(again) == want


def test_streaming_merchant_manifest_matches_backfill(spark, scratch):
    src = tables_dir("sf0.001")
    calls_in, recs_in = os.path.join(scratch, "c"), os.path.join(scratch, "r")
    _arrive(_split(spark, src, "calls", scratch, 3), calls_in)
    _arrive(_split(spark, src, "recordings", scratch, 3), recs_in)
    got = jobs.streaming_merchant_manifest(spark, src, calls_in, recs_in, out_root=os.path.join(scratch, "out"))
    want = manifests.merchant_backfill(load_tables(spark, src, jobs.MERCHANT_TABLES))
    assert _bag(got) == _bag(want)


def test_streaming_call_counts_survive_a_stop(spark, scratch):
    src = tables_dir("sf0.001")
    files = _split(spark, src, "calls", scratch, 5)
    calls_in, out = os.path.join(scratch, "c"), os.path.join(scratch, "out")
    _arrive(files[:3], calls_in)
    jobs.streaming_call_counts(spark, src, calls_in, out_root=out, max_files_per_trigger=1)
    _arrive(files[3:], calls_in)
    got = jobs.streaming_call_counts(spark, src, calls_in, out_root=out, max_files_per_trigger=1)
    calls = spark.read.parquet(os.path.join(src, "calls.parquet"))
    want = collections.Counter()
    for r in calls.select("callstartdate", "calltype").collect():
        want[(r.callstartdate.date() if r.callstartdate else None, r.calltype)] += 1
    assert {(r.call_day, r.calltype): r.calls for r in got.collect()} == dict(want)


def test_stream_stopped_mid_run_resumes_exactly(spark, scratch):
    from callscope.sources.tables import load_tables as load
    from callscope.streaming import manifests as streams

    src = tables_dir("sf0.001")
    calls_in, recs_in = os.path.join(scratch, "c"), os.path.join(scratch, "r")
    _arrive(_split(spark, src, "calls", scratch, 6), calls_in)
    _arrive(_split(spark, src, "recordings", scratch, 6), recs_in)
    table, ckpt = os.path.join(scratch, "t"), os.path.join(scratch, "ck")

    def start(available_now):
        static = load(spark, src, ("agents", "campaigns", "language_history"))
        tables = streams.with_streams(
            static,
            streams.read_stream(spark, calls_in, "calls", max_files_per_trigger=1),
            streams.read_stream(spark, recs_in, "recordings", max_files_per_trigger=1),
        )
        return streams.append_by_day(streams.daily_manifest_stream(tables), table, ckpt, available_now=available_now, interval="200 milliseconds")

    q = start(False)
    deadline = time.time() + 120
    while time.time() < deadline and len([p for p in q.recentProgress if p["numInputRows"] > 0]) < 2:
        time.sleep(0.2)
    q.stop()
    start(True).awaitTermination()
    want = _bag(manifests.daily_backfill(load(spark, src, jobs.DAILY_TABLES)))
    got = _bag(spark.read.parquet(table).select("report_day", *manifests.DAILY_COLUMNS))
    assert got == want


def test_streaming_disposition_manifest_resumes_to_the_backfill(spark, scratch):
    src = tables_dir("sf0.001")
    calls = _split(spark, src, "calls", scratch, 4)
    recs = _split(spark, src, "recordings", scratch, 4)
    calls_in, recs_in, out = (os.path.join(scratch, d) for d in ("c", "r", "out"))
    _arrive(calls[:3], calls_in)
    _arrive(recs[1:], recs_in)
    jobs.streaming_disposition_manifest(spark, src, calls_in, recs_in, out_root=out, max_files_per_trigger=1)
    _arrive(calls[3:], calls_in)
    _arrive(recs[:1], recs_in)
    got = jobs.streaming_disposition_manifest(spark, src, calls_in, recs_in, out_root=out, max_files_per_trigger=1)
    want = manifests.disposition_backfill(load_tables(spark, src, jobs.DISPOSITION_TABLES))
    assert got.columns == want.columns
    assert _bag(got) == _bag(want)


def _files_of_commonest_phone(spark, job, out):
    """Rows of the commonest phone on its busiest day, and their files, with lead lists too large to broadcast."""
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    try:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
        table = job(spark, tables_dir("sf0.01"), out_root=out)
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    rows = table.withColumn("file", F.input_file_name()).groupBy("report_day", "ANI").agg(F.count("*").alias("n"), F.countDistinct("file").alias("files"))
    return rows.where("ANI != ''").orderBy(F.desc("n")).first()


def test_streaming_daily_manifest_divides_a_placeholder_phone(spark, scratch):
    found = _files_of_commonest_phone(spark, jobs.streaming_daily_manifest, scratch + "/out")
    assert found.n > 20 and found.files > 1


def test_streaming_disposition_manifest_divides_a_placeholder_phone(spark, scratch):
    found = _files_of_commonest_phone(spark, jobs.streaming_disposition_manifest, scratch + "/out")
    assert found.n > 20 and found.files > 1
