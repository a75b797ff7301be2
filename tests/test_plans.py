"""Physical plans: no Python evaluation, filters reach the scan, lead lists are cut before shuffles."""

from __future__ import annotations

import inspect

import pytest

from callscope import jobs
from callscope.session import case_sensitive_session

from conftest import assert_same_bag, tables_dir

BATCH_JOBS = [
    n for n, f in vars(jobs).items()
    if inspect.isfunction(f) and f.__module__ == jobs.__name__ and not n.startswith("_")
    and not n.startswith("streaming") and not n.endswith("_csv")
    and n not in ("daily_manifest_backfill", "merchant_manifest_backfill", "disposition_manifest_backfill",
                  "manifest_day_replace", "unmatchable_rows", "export_manifests")
]


def plan_text(df) -> str:
    df.sparkSession.conf.set("spark.sql.maxMetadataStringLength", "100000")
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", sorted(BATCH_JOBS))
def test_no_python_in_plan(spark, name):
    text = plan_text(getattr(jobs, name)(spark, tables_dir("sf0.001")))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text, f"{name} runs Python: {node}"


def test_day_filter_reaches_the_scans(spark):
    text = plan_text(jobs.daily_manifest(spark, tables_dir("sf0.001")))
    assert "GreaterThanOrEqual(callstartdate,2024-01-15T00:00)" in text
    assert "GreaterThanOrEqual(eventdate,2024-01-15T00:00)" in text
    assert "In(calltype, [IN,OUT])" in text


def test_scans_read_only_needed_columns(spark):
    text = plan_text(jobs.call_directions(spark, tables_dir("sf0.001")))
    assert "ReadSchema: struct<calltype:string>" in text


def test_one_day_cuts_lead_lists_before_aggregating(spark):
    text = plan_text(jobs.merchant_manifest(spark, tables_dir("sf0.001")))
    assert "LeftSemi" in text
    text = plan_text(jobs.daily_manifest(spark, tables_dir("sf0.001")))
    assert "LeftSemi" in text and "partial_count" in text


def test_call_directions_can_be_written(spark, scratch):
    before = spark.conf.get("spark.sql.caseSensitive")
    found = jobs.call_directions(spark, tables_dir("sf0.001"))
    assert found.columns == ["calltype", "callType"]
    found.write.parquet(scratch + "/directions")
    written = case_sensitive_session(spark).read.parquet(scratch + "/directions")
    assert_same_bag(written.collect(), found.collect())
    assert spark.conf.get("spark.sql.caseSensitive") == before
