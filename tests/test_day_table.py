"""Day tables: reruns replace a day, stopped runs stay invisible, other days are untouched."""

from __future__ import annotations

import collections
import datetime as dt
import os

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from callscope import jobs
from callscope.plans import manifests
from callscope.sinks.day_table import new_run_id, read_published, write_day_version
from callscope.sources.tables import load_tables

from conftest import tables_dir


def _bag(df):
    return collections.Counter(tuple(r) for r in df.select("report_day", *manifests.DAILY_COLUMNS).collect())


def _current(spark, table, like):
    schema = StructType([f for f in like.schema.fields if f.name != "report_day"])
    return _bag(read_published(spark, table, schema))


def test_reruns_stopped_runs_and_empty_days(spark, scratch):
    src = tables_dir("sf0.001")
    tables = load_tables(spark, src, jobs.DAILY_TABLES)
    table = os.path.join(scratch, "daily")
    everything = manifests.daily_backfill(tables)
    want = _bag(everything)
    assert _bag(jobs.manifest_day_replace(spark, src, table=table)) == want
    # Rerunning some days publishes them again, exactly once.
    days = [dt.date(2024, 1, 3), dt.date(2024, 1, 15)]
    assert _bag(jobs.manifest_day_replace(spark, src, days=days, table=table)) == want
    # A run that dies while writing rows is never visible.
    broken = manifests.daily_backfill(tables, [dt.date(2024, 1, 20)]).withColumn(
        "ticketId", F.when(F.col("callType") == "INBOUND", F.raise_error("stopped")).otherwise(F.col("ticketId"))
    )
    with pytest.raises(Exception):
        write_day_version(broken, table, new_run_id())
    assert _current(spark, table, everything) == want
    # A run that wrote all its rows but stopped before switching readers is invisible too.
    write_day_version(manifests.daily_backfill(tables, [dt.date(2024, 1, 20)]), table, new_run_id())
    assert _current(spark, table, everything) == want
    # Restarting that day completes it without duplicates.
    assert _bag(jobs.manifest_day_replace(spark, src, days=[dt.date(2024, 1, 20)], table=table)) == want


def test_day_published_without_rows_reads_empty(spark, scratch):
    src = tables_dir("sf0.001")
    table = os.path.join(scratch, "daily")
    jobs.manifest_day_replace(spark, src, days=[dt.date(2024, 1, 15)], table=table)
    empty_source = os.path.join(scratch, "no-calls")
    os.makedirs(empty_source)
    for name in jobs.DAILY_TABLES:
        df = spark.read.parquet(os.path.join(src, f"{name}.parquet"))
        (df.limit(0) if name in ("calls", "recordings") else df).write.parquet(os.path.join(empty_source, f"{name}.parquet"))
    after = jobs.manifest_day_replace(spark, empty_source, days=[dt.date(2024, 1, 15)], table=table)
    assert after.count() == 0


def test_backfill_writes_one_folder_per_day(spark, scratch):
    src = tables_dir("sf0.001")
    out = os.path.join(scratch, "bf")
    df = jobs.daily_manifest_backfill(spark, src, out_root=out)
    days = {r.report_day for r in df.select("report_day").distinct().collect()}
    folders = {d for d in os.listdir(os.path.join(out, "versions")) if d.startswith("report_day=")}
    assert folders == {f"report_day={d.isoformat()}" for d in days}


def test_backfill_of_a_day_without_rows_is_empty(spark, scratch):
    df = jobs.daily_manifest_backfill(spark, tables_dir("sf0.001"), days=[dt.date(2023, 6, 1)], out_root=os.path.join(scratch, "none"))
    assert df.count() == 0 and df.columns[0] == "report_day"
