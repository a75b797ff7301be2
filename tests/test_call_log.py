"""The copy of the call table follows its change log, whatever the order of arrival."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from callscope import jobs
from callscope.sources.csv_manifests import read_csv_manifests
from callscope.sources.tables import SchemaMismatch, declared_schema
from callscope.sinks.csv_manifest import write_manifest_csv

from golden import DAILY_CSV, DISPOSITION_CSV, MERCHANT_CSV, write_golden

AT = dt.datetime(2024, 1, 15, 9)


def _log(spark, folder, *changes):
    """Append changes made up for the test: (number, kind, row, call id)."""
    rows = [(n, op, row, AT, call, *[None] * 9) for n, op, row, call in changes]
    spark.createDataFrame(rows, declared_schema("call_changes")).coalesce(1).write.mode("append").parquet(folder)


def test_late_changes_neither_undo_nor_revive(spark, scratch):
    log, out = scratch + "/log", scratch + "/out"

    def sync():
        rows = jobs.call_log_sync(spark, scratch, changes_path=log, out_root=out, max_files_per_trigger=1)
        return sorted((r.rowid, r.changeid, r.uniqueid) for r in rows.collect())

    _log(spark, log, (5, "U", 1, "a2"), (7, "D", 2, None), (2, "I", 3, "c"))
    assert sync() == [(1, 5, "a2"), (3, 2, "c")]
    assert sync() == [(1, 5, "a2"), (3, 2, "c")]
    _log(spark, log, (1, "I", 1, "a1"), (6, "I", 2, "b"))
    _log(spark, log, (9, "U", 3, None), (8, "d", 4, "kept: only D removes"))
    assert sync() == [(1, 5, "a2"), (3, 9, None), (4, 8, "kept: only D removes")]


def test_few_changes_leave_the_full_copy_as_it_is(spark, scratch):
    log, out = scratch + "/log", scratch + "/out"

    def sync():
        rows = jobs.call_log_sync(spark, scratch, changes_path=log, out_root=out)
        return {r.rowid: r.uniqueid for r in rows.collect()}, len(os.listdir(out + "/table/copies"))

    _log(spark, log, *((n, "I", n, "first") for n in range(30)))
    want = dict.fromkeys(range(30), "first")
    assert sync() == (want, 1)
    _log(spark, log, (40, "U", 3, "second"), (41, "D", 4, None))
    want[3] = "second"
    del want[4]
    assert sync() == (want, 1)
    _log(spark, log, (39, "U", 4, "too late"), (42, "U", 5, "third"))
    want[5] = "third"
    assert sync() == (want, 2)
    assert sync() == (want, 2)


def test_csv_fields_survive_a_round_trip(spark, scratch):
    """Texts made up to need every kind of quoting, with line breaks at block ends."""
    rows = [
        (" a ", 'say "hi"', ""), ("", "", ""), ("1,2", "x\r\ny", "\r\n"), ("\n", "\r", '"'), ("007", "a\r\n\r\n\"b\"\r\n,c", "é ü"), ("", "", '\r\n"\r\n'),
    ] * 40
    df = spark.createDataFrame(rows, "a string, `b c` string, d string")
    write_manifest_csv(df.limit(3), df.columns, scratch + "/x_20240115_120000")
    write_manifest_csv(df, df.columns, scratch + "/x_20240115_230000")
    write_manifest_csv(df, df.columns, scratch + "/x_20240116_010000")
    write_manifest_csv(df.limit(0), df.columns, scratch + "/x_20240116_020000")
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    try:
        for block in ("97", before):
            spark.conf.set("spark.sql.files.maxPartitionBytes", block)
            loaded = read_csv_manifests(spark, scratch, "x", df.columns).collect()
            assert {r.report_day for r in loaded} == {dt.date(2024, 1, 15)}
            assert sorted(tuple(r)[1:] for r in loaded) == sorted(rows)
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)


def test_a_day_export_reports_rows_and_bytes(spark, scratch):
    tables = write_golden(spark, scratch + "/tables")
    done = {r.report: (r.report_day, r.rows, r.bytes) for r in jobs.report_day_export(spark, tables, out_root=scratch + "/out").collect()}
    day = dt.date(2024, 1, 15)
    sizes = {name: len(text.replace("\n", "\r\n").encode()) for name, text in (("daily", DAILY_CSV), ("merchant", MERCHANT_CSV), ("disposition", DISPOSITION_CSV))}
    assert done == {name: (day, 4, size) for name, size in sizes.items()}


def test_a_day_export_needs_every_table(spark, scratch):
    with pytest.raises(SchemaMismatch):
        jobs.report_day_export(spark, scratch + "/nothing", out_root=scratch + "/out")
