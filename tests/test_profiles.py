"""Sketch-based profiles stay inside their stated error against exact answers."""

from __future__ import annotations

import collections
import math

import pytest

from callscope import jobs

from conftest import tables_dir


def test_distinct_callers_estimate_within_five_percent(spark):
    src = tables_dir("sf0.01")
    exact = {r.call_day: r.callers for r in jobs.distinct_callers_per_day(spark, src).collect()}
    est = {r.call_day: r.callers_estimate for r in jobs.approx_distinct_callers(spark, src).collect()}
    assert set(est) == set(exact)
    for day, n in exact.items():
        assert abs(est[day] - n) <= 0.05 * n


def test_duration_quantiles_are_actual_values_near_the_exact_rank(spark):
    src = tables_dir("sf0.01")
    calls = spark.read.parquet(f"{src}/calls.parquet").where("calltype in ('IN','OUT') and callduration is not null and callstartdate is not null")
    per_day = collections.defaultdict(list)
    for r in calls.select("callstartdate", "callduration").collect():
        per_day[r.callstartdate.date()].append(r.callduration)
    got = {r.call_day: r for r in jobs.approx_duration_quantiles(spark, src).collect()}
    assert set(got) == set(per_day)
    for day, values in per_day.items():
        values.sort()
        n = len(values)
        for q, field in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            v = getattr(got[day], field)
            exact_rank = math.ceil(q * n)
            ranks = [i + 1 for i, x in enumerate(values) if x == v]
            assert ranks and min(abs(r - exact_rank) for r in ranks) <= 0.01 * n + 1e-9


@pytest.mark.parametrize("scale", ["sf0.01", "sf0.1"])
def test_top_phones_within_bounds(spark, scale):
    src = tables_dir(scale)
    calls = spark.read.parquet(f"{src}/calls.parquet").where("phonenumber is not null")
    counts = collections.Counter(r.phonenumber for r in calls.select("phonenumber").collect())
    total = sum(counts.values())
    kth = sorted(counts.values(), reverse=True)[9]
    got = jobs.approx_top_phones(spark, src).collect()
    assert [r.rank for r in got] == list(range(1, len(got) + 1))
    returned = {r.phonenumber for r in got}
    for r in got:
        assert abs(r.calls_estimate - counts[r.phonenumber]) <= 0.001 * total
        assert counts[r.phonenumber] >= kth - 0.002 * total
    for phone, n in counts.items():
        if n > kth + 0.002 * total:
            assert phone in returned
    estimates = [r.calls_estimate for r in got]
    assert estimates == sorted(estimates, reverse=True)
