"""Alerts for unrecorded calls are those of one look at all rows, however the rows arrive."""

from __future__ import annotations

import datetime as dt
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from callscope import jobs
from callscope.sources.tables import CALL_COLUMNS

from conftest import assert_same_bag, tables_dir


def expected(calls, recordings, wait) -> list[tuple]:
    logged = defaultdict(list)
    for r in recordings:
        if r.accountcode is not None and r.eventdate is not None:
            logged[r.accountcode].append(r.eventdate)
    latest = max(r.eventdate for r in recordings if r.eventdate is not None)
    out = []
    for c in {tuple(c) for c in calls}:
        account, seconds, start = c[1], c[3], c[5]
        if start is not None:
            due = start + dt.timedelta(seconds=max(seconds or 0, 0)) + wait
            if due <= latest and not any(start <= at <= due for at in logged.get(account, [])):
                out.append((due, *c))
    return out


@pytest.mark.parametrize("wait", [dt.timedelta(hours=1), dt.timedelta(minutes=3)])
def test_alerts_over_stops_and_late_rows(spark, scratch, wait):
    calls, recordings = (spark.read.parquet(f"{tables_dir('odd')}/{n}.parquet") for n in ("calls", "recordings"))

    def arrive(part):
        # Rows in no order at all, so many recordings come long after their call was due.
        for name, df in (("calls", calls), ("recordings", recordings)):
            own = df.where(F.pmod(F.xxhash64(*df.columns), F.lit(2)) == part)
            own.repartition(2).write.mode("append").parquet(f"{scratch}/in/{name}")

    def run():
        return jobs.unrecorded_call_alerts(
            spark, scratch, wait, f"{scratch}/in/calls", f"{scratch}/in/recordings", f"{scratch}/out", max_files_per_trigger=1
        ).collect()

    arrive(0)
    run()
    arrive(1)
    found = run()
    assert_same_bag(found, expected(calls.collect(), recordings.collect(), wait))
    assert_same_bag(run(), found)
    log = spark.read.parquet(f"{scratch}/out/table/alerts").orderBy("batch_id").collect()
    balance = Counter()
    for entry in log:
        call = tuple(entry[c] for c in CALL_COLUMNS)
        balance[call] += 1 if entry.open else -1
        assert balance[call] in (0, 1)
    assert any(not entry.open for entry in log)
