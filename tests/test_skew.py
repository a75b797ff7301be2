"""A third of all rows on one account and one phone: results stay exact and hot partitions are split."""

from __future__ import annotations

import collections
import datetime as dt
import random

import pytest

from callscope.plans import manifests
from callscope.sources.tables import CallTables, declared_schema

SKEW_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "2KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "2KB",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture
def skew_conf(spark):
    old = {k: spark.conf.get(k, None) for k in SKEW_CONF}
    for k, v in SKEW_CONF.items():
        spark.conf.set(k, v)
    yield
    for k, v in old.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def _tables(spark):
    # Made-up rows: one placeholder phone and one account carry a third of the calls.
    rng = random.Random(2)
    day = dt.datetime(2024, 1, 15)
    calls, recs = [], []
    for i in range(3000):
        hot = i % 3 == 0
        account = "HOT" if hot and i % 2 == 0 else f"AC{i}"
        phone = "9999999999" if hot else f"555{rng.randint(0, 400):04d}"
        start = day + dt.timedelta(seconds=rng.randint(0, 86399))
        calls.append((f"u{i}", account, rng.choice(["IN", "OUT", "MANUAL"]), rng.randint(0, 900), phone, start, i % 7, i % 5, i % 3, None))
        if account != "HOT" or i % 12 == 0:
            recs.append((account, f"/r/{i}.wav", start + dt.timedelta(seconds=30)))
    agents = [(a, f"agent {a}") for a in range(7)]
    campaigns = [(c, f"campaign {c}") for c in range(5)]
    history = [(k, k % 7, "9999999999" if k < 3 else f"555{k:04d}", None) for k in range(300)]
    merchant = [(k, k % 10 if k % 3 else 0, "HOT" if k % 3 == 0 else f"AC{k}", f"M{k % 13}" if k % 5 else None, None) for k in range(400)]
    def mk(name, rows):
        return spark.createDataFrame(rows, declared_schema(name))

    return CallTables(
        calls=mk("calls", calls), recordings=mk("recordings", recs), agents=mk("agents", agents),
        campaigns=mk("campaigns", campaigns), language_history=mk("language_history", history),
        merchant_history=mk("merchant_history", merchant),
    ), calls, recs, history


def _expected_daily_rows(calls, recs, history):
    per_phone = collections.Counter(h[2] for h in history)
    recs_by_account = collections.Counter((r[0], r[2].date()) for r in recs)
    total = 0
    for c in calls:
        if c[2] in ("IN", "OUT"):
            total += recs_by_account[(c[1], c[5].date())] * max(1, per_phone[c[4]])
    return total


def test_skewed_backfill_is_exact_and_split(spark, skew_conf):
    tables, calls, recs, history = _tables(spark)
    weighted = manifests.daily_weighted(tables)
    df = manifests.daily_backfill(tables)
    rows = df.collect()
    assert len(rows) == _expected_daily_rows(calls, recs, history)
    counted = weighted.groupBy().sum("weight").collect()[0][0]
    assert counted == _expected_daily_rows(calls, recs, history)
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "isFinalPlan=true" in plan
    assert "isSkewJoin=true" in plan or "skew=true" in plan


def test_skewed_merchant_backfill_is_exact(spark, skew_conf):
    tables, calls, recs, _ = _tables(spark)
    merchant = [tuple(r) for r in tables.merchant_history.collect()]
    per_list = collections.Counter((m[2], m[1]) for m in merchant)
    recs_by_account = collections.Counter((r[0], r[2].date()) for r in recs)
    want = 0
    for c in calls:
        if c[2] is not None and c[2] != "IN":
            fan = 1
            for shard in range(10):
                fan *= max(1, per_list[(c[1], shard)])
            want += recs_by_account[(c[1], c[5].date())] * fan
    assert manifests.merchant_backfill(tables).count() == want
