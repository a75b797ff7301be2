"""Volumes and run differences, worked out by hand on the seven-call input and compared with the manifests."""

from __future__ import annotations

import datetime as dt
import itertools
from collections import Counter

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.plans import manifests, volumes
from callscope.sources.tables import load_tables

from conftest import assert_same_bag, tables_dir
from golden import golden_tables, write_golden

DAY = dt.date(2024, 1, 15)


@pytest.fixture(scope="module")
def tables(spark):
    return golden_tables(spark)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_rows_per_report(tables):
    assert _rows(volumes.manifest_row_counts(tables)) == [("daily", DAY, 4), ("disposition", DAY, 4), ("merchant", DAY, 4)]


def test_rows_per_agent_and_campaign(tables):
    assert _rows(volumes.agent_day_counts(tables)) == [(DAY, "", 1), (DAY, "Agent One", 3)]
    assert _rows(volumes.campaign_day_counts(tables)) == [(DAY, "", 1), (DAY, "Support", 3)]


def test_an_empty_merchant_id_is_no_merchant(tables):
    assert _rows(volumes.merchant_id_coverage(tables)) == [(DAY, 4, 2)]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_counts_are_the_manifests_rows(spark, scratch, scale):
    folder = tables_dir(scale)
    counts = jobs.manifest_row_counts(spark, folder).where("rows > 0")
    for report in ("daily", "merchant", "disposition"):
        made = getattr(jobs, f"{report}_manifest_backfill")(spark, folder, out_root=f"{scratch}/{report}")
        per_day = made.groupBy("report_day").agg(F.count("*"))
        assert _rows(counts.where(F.col("report") == report).select("report_day", "rows")) == _rows(per_day)


def test_a_rerun_adds_and_loses_rows(spark, scratch):
    before = write_golden(spark, scratch + "/before")
    paths = {name: f"{before}/{name}.parquet" for name in jobs.DAILY_TABLES}
    jobs.daily_manifest_backfill(spark, paths, days=[DAY], out_root=scratch + "/days")
    # Call u3 was given another id since; one of the two lead rows of A1's phone is gone.
    spark.read.parquet(paths["calls"]).replace("u3", "u33", "uniqueid").write.parquet(scratch + "/calls")
    spark.read.parquet(paths["language_history"]).where("leadid = 1").write.parquet(scratch + "/leads")
    later = paths | {"calls": scratch + "/calls", "language_history": scratch + "/leads"}
    jobs.daily_manifest_backfill(spark, later, days=[DAY], out_root=scratch + "/days")
    diff = jobs.manifest_run_diff(spark, None, DAY, table=scratch + "/days")
    assert _rows(diff.select("change", "ticketId", "copies")) == [("added", "u33", 1), ("lost", "1700000000.1", 1), ("lost", "u3", 1)]
    assert jobs.manifest_run_diff(spark, before, DAY, earlier_run="2024-01-15 10:00:00").select("change", "ticketId").collect() == [("added", "u3")]


def test_totals_over_days_campaigns_and_agents(spark, tables):
    assert {(None, None, None, 4), (DAY, None, None, 4), (None, "", None, 1), (None, None, "", 1), (DAY, "Support", None, 3)} <= set(map(tuple, volumes.volume_totals(tables).collect()))
    folder = tables_dir("sf0.001")
    rows = manifests.daily_backfill(load_tables(spark, folder, jobs.DAILY_TABLES)).select("report_day", "campaign", "agentID").collect()
    want = Counter(tuple(v if kept else None for v, kept in zip(r, keep)) for r in rows for keep in itertools.product((True, False), repeat=3))
    assert_same_bag(jobs.volume_totals(spark, folder).collect(), [(*k, n) for k, n in want.items()])
