"""Caller counts of any period from daily summaries, and the manifest rows of single phones."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from callscope import jobs
from callscope.plans.manifests import daily_backfill, daily_weighted
from callscope.plans.profiles import callers_in_periods, caller_summaries
from callscope.sinks.phone_table import write_by_phone
from callscope.sources.tables import declared_schema, load_tables

from conftest import assert_same_bag, tables_dir


def test_periods_are_near_the_exact_counts(spark):
    folder = tables_dir("sf0.01")
    calls = [(r[0].date(), r[1]) for r in spark.read.parquet(f"{folder}/calls.parquet").select("callstartdate", "phonenumber").collect() if r[0]]
    found = jobs.callers_in_period(spark, folder).collect()
    assert {r.last_day for r in found} == {day for day, _ in calls}
    for r in found:
        of_period = [phone for day, phone in calls if r.first_day <= day <= r.last_day]
        assert r.last_day - r.first_day == dt.timedelta(days=6)
        assert r.calls == len(of_period)
        exact = len(set(of_period) - {None})
        assert abs(r.callers_estimate - exact) <= 0.05 * exact


def test_odd_periods(spark):
    # Made-up calls: one phone on two days, a day with no phone at all.
    def call(day, phone):
        return (None, "a", "OUT", 1, phone, dt.datetime(2024, 1, day), 1, 1, 1, None)

    calls = spark.createDataFrame([call(1, "6000000001"), call(2, "6000000001"), call(2, "6000000002"), call(4, None)], declared_schema("calls"))
    day = [dt.date(2024, 1, d) for d in range(1, 8)]
    spans = [(day[0], day[1]), (day[0], day[1]), (day[0], day[6]), (day[3], day[3]), (day[4], day[6]), (day[1], day[0])]
    found = callers_in_periods(caller_summaries(calls), spark.createDataFrame(spans, "first_day date, last_day date"))
    assert_same_bag(found.collect(), [(day[0], day[1], 3, 2), (day[0], day[6], 4, 2), (day[3], day[3], 1, 0), (day[4], day[6], 0, 0), (day[1], day[0], 0, 0)])


def test_summaries_of_a_day_are_replaced_and_calls_not_read_again(spark, scratch):
    folder = tables_dir("sf0.001")
    day = dt.date(2024, 1, 15)
    all_days = jobs.caller_summaries(spark, folder, out_root=scratch + "/days").select("report_day", "calls").collect()
    again = jobs.caller_summaries(spark, folder, days=[day], out_root=scratch + "/days").select("report_day", "calls").collect()
    assert_same_bag(again, all_days)
    found = jobs.callers_in_period(spark, scratch + "/no such tables", [(day, "2024-01-16")], table=scratch + "/days").collect()
    assert [r.calls for r in found] == [sum(r.calls for r in all_days if r.report_day in (day, day + dt.timedelta(days=1)))]


def test_rows_of_phones_are_those_of_the_manifests(spark, scratch):
    folder = tables_dir("sf0.001")
    rows = daily_backfill(load_tables(spark, folder, jobs.DAILY_TABLES))
    everything = rows.collect()
    waiting = {r.phone1 for r in spark.read.parquet(f"{folder}/crm.parquet").where("status = 'OPEN'").collect()}
    want = [r for r in everything if r.ANI in waiting]
    assert want
    assert_same_bag(jobs.phone_manifest_history(spark, folder).collect(), want)

    write_by_phone(rows, scratch + "/by_phone")
    phones = sorted({r.ANI for r in everything} - {""})[:3]
    found = jobs.phone_manifest_history(spark, folder, phones, table=scratch + "/by_phone")
    assert_same_bag(found.collect(), [r for r in everything if r.ANI in phones])


def test_a_file_holds_one_range_of_phones(spark, scratch):
    # Made-up rows; a third has one placeholder number.
    phone = F.when(F.col("id") % 3 == 0, "0000000000").otherwise(F.format_string("6%09d", F.col("id") * 7919 % 100000))
    rows = spark.range(60000).select(phone.alias("ANI"), F.col("id").cast("string").alias("CREATED"))
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    try:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
        write_by_phone(rows, scratch + "/by_phone")
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
    files = spark.read.parquet(scratch + "/by_phone").groupBy(F.input_file_name()).agg(F.min("ANI"), F.max("ANI"), F.count("*")).collect()
    ranges = sorted((r[1], r[2]) for r in files)
    assert len(ranges) > 4 and all(a[1] <= b[0] for a, b in zip(ranges, ranges[1:]))
    assert max(r[3] for r in files) < 20000


def test_copies_are_made_after_sorting(spark, scratch):
    tables = load_tables(spark, tables_dir("sf0.001"), jobs.DAILY_TABLES)
    write_by_phone(daily_weighted(tables), scratch + "/by_phone")
    assert_same_bag(spark.read.parquet(scratch + "/by_phone").collect(), daily_backfill(tables).collect())


def test_rows_of_a_placeholder_phone_are_not_sorted_to_find_customers(spark):
    found = jobs.phone_manifest_history(spark, tables_dir("sf0.001"))
    plan = found._jdf.queryExecution().executedPlan().toString()
    assert "ShuffledHashJoin" in plan and "Sort" not in plan
