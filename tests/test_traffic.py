"""Concurrent calls and contacts against plain loops, on the tables and at exact borders."""

from __future__ import annotations

import datetime as dt
from collections import defaultdict

import pytest

from callscope.plans.traffic import contact_sessions, peak_concurrent_calls
from callscope.sources.tables import declared_schema

from conftest import assert_same_bag, tables_dir

DAY = dt.timedelta(days=1)


def hand_calls() -> list[tuple]:
    """Made-up calls: back to back, over midnight, over days, at the border of a contact, without start or length."""
    def call(start, seconds=60, phone="6000000001", agent=1, camp=1):
        return (None, "a", "OUT", seconds, phone, start, agent, camp, 1, None)

    noon = dt.datetime(2024, 1, 5, 12)
    late = dt.datetime(2024, 1, 5, 23, 59, 30)
    return [
        call(noon), call(noon), call(noon + dt.timedelta(seconds=60)), call(noon + dt.timedelta(seconds=30), 1), call(late, 7200), call(late, 90, agent=None),
        call(late + DAY, 30, "+91 6000000001", 2), call(late + 2 * DAY, 30, "06000000001"), call(late + 3 * DAY - dt.timedelta(microseconds=1), 3 * 86400, "60-0000-0001"),
        call(noon, None, "anonymous", None, None), call(noon, 5, "anonymous", 7, None), call(noon, -5, "", 7, None), call(None), call(noon, 9, None), call(noon + 9 * DAY, 0, camp=2),
    ]


def given(spark, scale: str):
    if scale == "hand":
        return spark.createDataFrame(hand_calls(), declared_schema("calls"))
    return spark.read.parquet(f"{tables_dir(scale)}/calls.parquet")


@pytest.mark.parametrize("scale", ["hand", "odd", "sf0.001"])
def test_peaks(spark, scale):
    calls = given(spark, scale)
    rows = {tuple(r) for r in calls.collect()}
    runs = defaultdict(list)
    for r in rows:
        if r[5] is not None and (r[3] or 0) > 0:
            runs[r[7]].append((r[5], r[5] + dt.timedelta(seconds=r[3])))
    want = []
    for day in {r[5].date() for r in rows if r[5] is not None}:
        start = dt.datetime.combine(day, dt.time())
        for camp, own in runs.items():
            own = [(max(a, start), b) for a, b in own if a < start + DAY and b > start]
            counts = {at: sum(a <= at < b for a, b in own) for at, _ in own}
            if counts:
                peak = max(counts.values())
                want.append((day, camp, peak, min(at for at, n in counts.items() if n == peak)))
    assert_same_bag(peak_concurrent_calls(calls).collect(), want)
    some = min(w[0] for w in want)
    assert_same_bag(peak_concurrent_calls(calls, [some]).collect(), [w for w in want if w[0] == some])


@pytest.mark.parametrize("scale", ["hand", "odd", "sf0.001"])
@pytest.mark.parametrize("gap", [DAY, dt.timedelta(minutes=10)])
def test_contacts(spark, scale, gap):
    calls = given(spark, scale)
    by_phone = defaultdict(list)
    for r in {tuple(r) for r in calls.collect()}:
        if r[4] is not None and r[5] is not None:
            digits = "".join(c for c in r[4] if c in "0123456789")
            by_phone[digits[-10:] if len(digits) >= 10 else r[4]].append((r[5], r[6]))
    want = []
    for phone, own in by_phone.items():
        contacts: list[list] = []
        for at, agent in sorted(own, key=lambda x: x[0]):
            if not contacts or at - contacts[-1][-1][0] >= gap:
                contacts.append([])
            contacts[-1].append((at, agent))
        want += [(phone, c[0][0], c[-1][0], len(c), len({a for _, a in c} - {None})) for c in contacts]
    assert_same_bag(contact_sessions(calls, gap).collect(), want)
