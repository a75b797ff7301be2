"""The catalogue, the reconciliation and mistyped accounts against plain loops over small tables."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest

from callscope import jobs

from conftest import assert_same_bag, tables_dir

LOOKUPS = ("agents", "campaigns", "dispositions", "crm", "language_history", "merchant_history")
KEYS = (("agents", "id"), ("campaigns", "id"), ("dispositions", "id"), ("crm", "phone1"), ("language_history", "t1"), ("merchant_history", "accountcode"))


def rows(spark, scale: str, name: str) -> list:
    return spark.read.parquet(f"{tables_dir(scale)}/{name}.parquet").collect()


def greatest(values):
    """NULL is the smallest value of a column."""
    return tuple((v is not None, v) for v in values)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_catalogue(spark, scratch, scale):
    calls, tables = defaultdict(list), {n: [r.asDict() for r in rows(spark, scale, n)] for n in LOOKUPS}
    index = {(n, key): defaultdict(list) for n, key in KEYS}
    for n, key in KEYS:
        for r in tables[n]:
            index[n, key][r[key]].append(r)
    for c in rows(spark, scale, "calls"):
        if c.accountcode is not None and c.callstartdate is not None:
            calls[c.accountcode].append(c)

    def least(table, key, value, column, order=None):
        found = [r for r in index[table, key][value] if value is not None and r[column] is not None]
        if order:
            found = [r for r in found if r[order] == min(x[order] for x in found)]
        return min((r[column] for r in found), default=None)

    want = []
    for r in rows(spark, scale, "recordings"):
        own = [c for c in calls[r.accountcode] if r.eventdate is not None and c.callstartdate <= r.eventdate] if r.accountcode is not None else []
        if not own:
            want.append((*r, *[None] * 12, ()))
            continue
        c = max(own, key=lambda c: (c.callstartdate, greatest([c.uniqueid, c.calltype, c.callduration, c.phonenumber, c.agentid, c.campid, c.dispoid, c.dnis])))
        languages = sorted({h["shard"] for h in index["language_history", "t1"][c.phonenumber] if c.phonenumber is not None})
        want.append((
            *r, c.uniqueid, c.calltype, c.callduration, c.phonenumber, c.callstartdate, c.dnis, least("agents", "id", c.agentid, "name"), least("campaigns", "id", c.campid, "name"),
            least("dispositions", "id", c.dispoid, "type"), least("dispositions", "id", c.dispoid, "name"), least("crm", "phone1", c.phonenumber, "ticketid"),
            least("merchant_history", "accountcode", r.accountcode, "merchantid", "shard"), tuple(languages),
        ))
    found = jobs.recording_catalogue(spark, tables_dir(scale), out_table=scratch + "/recordings").collect()
    assert_same_bag([(*r[:-1], tuple(r.languages)) for r in found], want)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_reconciliation_adds_up_to_the_manifests(spark, scale):
    found = jobs.recording_reconciliation(spark, tables_dir(scale)).collect()
    assert_same_bag([r[:3] for r in found], rows(spark, scale, "recordings"))
    totals = Counter()
    for r in jobs.manifest_row_counts(spark, tables_dir(scale)).collect():
        totals[r.report] += r.rows
    assert {report: sum(r[f"{report}_rows"] for r in found) for report in totals} == totals
    started = {(c.accountcode, c.callstartdate.date()) for c in rows(spark, scale, "calls") if c.accountcode is not None and c.callstartdate is not None}
    for r in found:
        listed = r.daily_rows + r.merchant_rows + r.disposition_rows
        unmatchable = r.accountcode is None or r.eventdate is None
        reason = "unmatchable" if unmatchable else "no call" if (r.accountcode, r.eventdate.date()) not in started else "call type"
        assert r.missing_because == (None if listed else reason)


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def test_typing_slips_by_hand(spark, tmp_path):
    # Made-up accounts on one day.
    at = dt.datetime(2024, 1, 5, 12)
    codes = ["123", "1234", "124", "132", "", "1", "é1", "e1", "ab", "ba", "aab", "123 "]
    others = ["12", "1243", "é", "x1", "abb", "ab c", "0123", "", "2"]
    calls = [(f"u{k}", code, "OUT", 1, "1", at - dt.timedelta(hours=k % 3 - 1), 1, 1, 1, "d") for k, code in enumerate(others * 2)]
    logged = [(code, f"r{k}", at) for k, code in enumerate([*codes, "123", None])]
    names = "uniqueid string, accountcode string, calltype string, callduration long, phonenumber string, callstartdate timestamp_ntz, agentid long, campid long, dispoid long, dnis string"
    spark.createDataFrame(calls, names).write.parquet(f"{tmp_path}/calls.parquet")
    spark.createDataFrame(logged, "accountcode string, recfilename string, eventdate timestamp_ntz").write.parquet(f"{tmp_path}/recordings.parquet")
    with_call, with_recording = set(others), set(codes)
    want = [
        (at.date(), *r, c[1], c[0], c[5]) for r in logged for c in calls
        if r[0] is not None and r[0] not in with_call and c[1] not in with_recording and one_edit(r[0], c[1]) and c[5] <= r[2]
    ]
    found = jobs.mistyped_account_recordings(spark, str(tmp_path)).collect()
    assert len(want) > 10
    assert_same_bag(found, want)


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_typing_slips_over_tables(spark, scale):
    orphans = [r for r in jobs.orphan_recordings(spark, tables_dir(scale)).collect() if r.accountcode is not None]
    silent = [c for c in jobs.unrecorded_calls(spark, tables_dir(scale)).collect() if c.accountcode is not None]
    want = [
        (*r, c.accountcode, c.uniqueid, c.callstartdate) for r in orphans for c in silent
        if r.report_day == c.report_day and one_edit(r.accountcode, c.accountcode) and c.callstartdate <= r.eventdate
    ]
    assert_same_bag(jobs.mistyped_account_recordings(spark, tables_dir(scale)).collect(), want)
