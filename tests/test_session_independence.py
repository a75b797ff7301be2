"""Results do not depend on the session time zone, and layout helpers keep header order."""

from __future__ import annotations

import collections

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.operators.layout import manifest_layout, placeholder_columns, project_fields

from conftest import tables_dir


@pytest.mark.parametrize("name", ["daily_manifest", "disposition_manifest", "start_time_texts", "midnight_lost_pairs", "calls_on_day"])
def test_same_rows_in_every_session_time_zone(spark, name):
    before = spark.conf.get("spark.sql.session.timeZone")
    results = []
    try:
        for tz in ("UTC", "America/Los_Angeles", "Asia/Kolkata"):
            spark.conf.set("spark.sql.session.timeZone", tz)
            results.append(collections.Counter(map(tuple, getattr(jobs, name)(spark, tables_dir("sf0.001")).collect())))
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert results[0] == results[1] == results[2]


def test_layout_helpers(spark):
    df = spark.createDataFrame([("a", 1)], "x string, n long")
    assert project_fields(df, {"first": "x", "again": "x"}).collect()[0].asDict() == {"first": "a", "again": "a"}
    assert placeholder_columns(df, ["fileSize"]).collect()[0].fileSize == ""
    laid = manifest_layout(df, ["Disposition Type", "x", "midnumber"], {"x": F.col("x")}, keep=("n",))
    assert laid.columns == ["n", "Disposition Type", "x", "midnumber"]
    assert tuple(laid.collect()[0]) == (1, "", "a", "")
