"""Declared schemas: a changed source stops the reports."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.sources.tables import SchemaMismatch, load_tables, require_valid_inputs

from conftest import tables_dir


def test_schema_report_on_clean_tables(spark):
    rows = {r.table_name: r for r in jobs.input_schema_check(spark, tables_dir("sf0.001")).collect()}
    assert set(rows) == {"calls", "recordings", "agents", "campaigns", "dispositions", "crm", "language_history", "merchant_history"}
    assert all(r.missing == "" and r.mistyped == "" for r in rows.values())
    assert rows["agents"].rows == spark.read.parquet(os.path.join(tables_dir("sf0.001"), "agents.parquet")).count()


def test_changed_source_is_reported_and_stops_the_run(spark, scratch):
    src = tables_dir("sf0.001")
    bad = {n: os.path.join(src, f"{n}.parquet") for n in jobs.DAILY_TABLES}
    changed = os.path.join(scratch, "calls.parquet")
    (
        spark.read.parquet(bad["calls"])
        .withColumn("callduration", F.col("callduration").cast("string"))
        .drop("dnis")
        .withColumn("extra", F.lit(1))
        .write.parquet(changed)
    )
    bad["calls"] = changed
    report = {r.table_name: r for r in jobs.input_schema_check(spark, bad | {n: os.path.join(src, f"{n}.parquet") for n in ("dispositions", "crm", "merchant_history")}).collect()}
    assert (report["calls"].missing, report["calls"].mistyped) == ("dnis", "callduration")
    with pytest.raises(SchemaMismatch):
        require_valid_inputs(spark, bad, jobs.DAILY_TABLES)
    with pytest.raises(SchemaMismatch):
        load_tables(spark, bad, jobs.DAILY_TABLES)


def test_conform_types_on_text_extract(spark):
    from callscope.sources.tables import conform_types

    # Made-up text rows, as a CSV extract of the call table would deliver them.
    rows = [("u1", "A1", "OUT", "12.9", "555", "2024-01-15 09:05:07.12", "3", "1", "2", "0800"), ("u2", "A2", "IN", "abc", None, "bad", "", None, None, None)]
    df = spark.createDataFrame(rows, ", ".join(f"{c} string" for c in ("uniqueid", "accountcode", "calltype", "callduration", "phonenumber", "callstartdate", "agentid", "campid", "dispoid", "dnis")))
    out = conform_types(df, "calls").collect()
    assert out[0].callduration == 12 and out[0].agentid == 3 and str(out[0].callstartdate) == "2024-01-15 09:05:07.120000"
    assert out[1].callduration is None and out[1].callstartdate is None and out[1].agentid is None


def test_separately_stored_lead_lists_are_stacked(spark, scratch):
    import collections

    from callscope.plans import manifests

    src = tables_dir("sf0.001")
    hist = spark.read.parquet(os.path.join(src, "language_history.parquet"))
    lists = []
    for shard in range(7):
        path = os.path.join(scratch, f"lang{shard}.parquet")
        hist.where(F.col("shard") == shard).select("t1").write.parquet(path)
        lists.append(path)
    paths = {n: os.path.join(src, f"{n}.parquet") for n in jobs.DAILY_TABLES}
    stacked = load_tables(spark, paths | {"language_history": lists}, jobs.DAILY_TABLES)
    assert sorted(stacked.language_history.columns) == sorted(["leadid", "shard", "t1", "entrydate"])
    original = load_tables(spark, paths, jobs.DAILY_TABLES)
    got = collections.Counter(map(tuple, manifests.daily_backfill(stacked).collect()))
    want = collections.Counter(map(tuple, manifests.daily_backfill(original).collect()))
    assert got == want


def test_absent_table_is_reported_and_stops_the_run(spark, scratch):
    src = tables_dir("sf0.001")
    paths = {n: os.path.join(src, f"{n}.parquet") for n in jobs.DAILY_TABLES}
    paths["campaigns"] = os.path.join(scratch, "nothing-here.parquet")
    report = {r.table_name: r for r in jobs.input_schema_check(spark, paths | {n: os.path.join(src, f"{n}.parquet") for n in ("dispositions", "crm", "merchant_history")}).collect()}
    assert report["campaigns"].rows == 0 and report["campaigns"].missing == "id,name"
    with pytest.raises(SchemaMismatch):
        require_valid_inputs(spark, paths, jobs.DAILY_TABLES)


def test_quarantine_table_is_written_once(spark, scratch):
    target = os.path.join(scratch, "quarantine")
    rows = jobs.unmatchable_rows(spark, tables_dir("sf0.001"), out_table=target)
    assert rows.count() == rows.where("accountcode is null or event_time is null").count() > 0
    with pytest.raises(Exception):
        jobs.unmatchable_rows(spark, tables_dir("sf0.001"), out_table=target)
