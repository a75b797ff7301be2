"""Manifests as known at a moment are those of the tables replayed up to it."""

from __future__ import annotations

import datetime as dt
from collections import Counter

import pytest

from callscope import jobs
from callscope.plans.history import standing_rows
from callscope.plans.manifests import DAILY_COLUMNS, daily_backfill
from callscope.sources.tables import CallTables, declared_schema, load_tables, read_table, table_path

from conftest import assert_same_bag, tables_dir


def replayed(changes, name: str, at: dt.datetime) -> list[tuple]:
    last = {}
    for c in changes:
        if c.changed_at <= at and (c.rowid not in last or c.changeid > last[c.rowid].changeid):
            last[c.rowid] = c
    return [tuple(c[f] for f in declared_schema(name).names) for c in last.values() if c.op != "D"]


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_any_moment_is_a_replay(spark, scale):
    folder = tables_dir(scale)
    logs = {name: read_table(spark, table_path(folder, f"{name}_changes"), f"{name}_changes").collect() for name in ("call", "recording")}
    lookups = load_tables(spark, folder, ("agents", "campaigns", "language_history"))
    found = jobs.manifest_as_known_at(spark, folder).cache()
    moments = sorted(c.changed_at for c in logs["recording"])
    for at in (moments[len(moments) // 3], moments[len(moments) // 2] + dt.timedelta(seconds=1), moments[-1] + dt.timedelta(days=9)):
        tables = {f"{name}s": spark.createDataFrame(replayed(log, f"{name}s", at), declared_schema(f"{name}s")) for name, log in logs.items()}
        want = daily_backfill(CallTables(**tables, agents=lookups.agents, campaigns=lookups.campaigns, language_history=lookups.language_history))
        known = [r for r in found.collect() if r.known_from <= at and (r.known_until is None or r.known_until > at)]
        assert known
        assert_same_bag([r[2:] for r in known], want.select("report_day", *DAILY_COLUMNS).collect())


def test_periods_of_changes_out_of_order(spark):
    # Made-up changes of three rows; the second change of row 2 was made before the first.
    at = [dt.datetime(2024, 1, 1, hour) for hour in range(6)]
    rows = [(1, "I", 1, at[1], "a", "f", None), (2, "U", 1, at[3], "b", "f", None), (3, "D", 1, at[4], None, None, None), (4, "I", 2, at[5], "c", "f", None), (5, "U", 2, at[2], "d", "f", None), (6, None, 3, at[0], "e", None, None)]
    found = standing_rows(spark.createDataFrame(rows, declared_schema("recording_changes")))
    assert_same_bag(found.select("accountcode", "from_", "until").collect(), [("a", at[1], at[3]), ("b", at[3], at[4]), ("d", at[2], None), ("e", at[0], None)])


@pytest.mark.parametrize("scale", ["odd", "sf0.001"])
def test_changes_lead_from_one_moment_to_another(spark, scale):
    folder = tables_dir(scale)
    found = jobs.manifest_as_known_at(spark, folder).collect()
    moments = sorted({r.known_from for r in found} | {r.known_until for r in found if r.known_until})

    def known(at):
        return Counter(tuple(r[2:]) for r in found if r.known_from <= at and (r.known_until is None or r.known_until > at))

    for since, until in ((moments[len(moments) // 3], moments[len(moments) // 2]), (moments[0] - dt.timedelta(days=1), None)):
        before, after = known(since), known(until or moments[-1])
        want = [("added", *row, n) for row, n in (after - before).items()] + [("lost", *row, n) for row, n in (before - after).items()]
        assert want
        assert_same_bag(jobs.manifest_changes(spark, folder, since, until).collect(), want)
