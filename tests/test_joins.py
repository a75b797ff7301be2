"""Join and weight operators against brute-force enumeration on small built inputs."""

from __future__ import annotations

import collections
import datetime as dt
import itertools
import random

from pyspark.sql import functions as F

from callscope.operators.joins import (
    attach_history_weight,
    expand_weights,
    merchant_fanout,
    recording_call_pairs,
    with_unit_weight,
)
from callscope.plans.lookups import call_merchant_ids
from callscope.sinks.csv_manifest import number_rows
from callscope.sources.tables import declared_schema


def _merchant_rows(rng):
    rows, lead = [], 0
    values = [None, "", "M1", "M2", "M2 ", "M3"]
    for a in range(60):
        account = f"AC{a}" if a % 17 else ""
        for shard in range(12):
            if rng.random() < 0.35:
                for _ in range(rng.randint(1, 3)):
                    lead += 1
                    rows.append((lead, shard, account, rng.choice(values), None))
    rows += [(10_000, 0, None, "M9", None), (10_001, 3, None, None, None)]
    return rows


def _brute_force(calls, merchants, shards=range(10)):
    by = collections.defaultdict(lambda: collections.defaultdict(list))
    for _, shard, account, mid, _ in merchants:
        if account is not None and shard in shards:
            by[account][shard].append(mid)
    out = collections.Counter()
    for uid, account in calls:
        lists = [by[account][s] or [None] for s in shards] if account is not None else [[None]]
        for combo in itertools.product(*lists):
            out[(uid, account, next((m for m in combo if m is not None), None))] += 1
    return out


def test_merchant_ids_equal_every_combination(spark):
    rng = random.Random(5)
    merchants = _merchant_rows(rng)
    calls = [(f"u{i}", f"AC{rng.randint(0, 70)}") for i in range(150)] + [("u-null", None), ("u-empty", ""), ("u-dup", "AC3"), ("u-dup", "AC3")]
    calls_df = spark.createDataFrame(calls, "uniqueid string, accountcode string")
    mh = spark.createDataFrame(merchants, declared_schema("merchant_history"))
    got = collections.Counter(tuple(r) for r in call_merchant_ids(calls_df, mh).collect())
    assert got == _brute_force(calls, merchants)


def test_merchant_fanout_is_product_of_list_sizes(spark):
    rng = random.Random(9)
    merchants = _merchant_rows(rng)
    mh = spark.createDataFrame(merchants, declared_schema("merchant_history"))
    got = {r.accountcode: (r.merchant_rows, r.shards_matched, r.fanout) for r in merchant_fanout(mh).collect()}
    sizes = collections.defaultdict(collections.Counter)
    for _, shard, account, _, _ in merchants:
        if account is not None and shard < 10:
            sizes[account][shard] += 1
    want = {}
    for account, per in sizes.items():
        prod = 1
        for n in per.values():
            prod *= n
        want[account] = (sum(per.values()), len(per), prod)
    assert got == want


def test_history_weight_equals_left_join_rows(spark):
    rows = [("p1", 1), ("p2", 1), (None, 1), ("", 1), ("p1", 1)]
    df = spark.createDataFrame(rows, "phonenumber string, weight long")
    hist = spark.createDataFrame(
        [(1, 0, "p1", None), (2, 3, "p1", None), (3, 3, "p1", None), (4, 1, "", None), (5, 2, None, None)],
        declared_schema("language_history"),
    )
    joined = df.join(hist, F.col("phonenumber") == F.col("t1"), "left").select("phonenumber", F.col("t1").alias("T1"))
    want = collections.Counter(tuple(r) for r in joined.collect())
    weighted = attach_history_weight(df, hist).select("phonenumber", "T1", "weight")
    got = collections.Counter(tuple(r) for r in expand_weights(weighted).collect())
    assert got == want


def test_pairs_need_both_timestamps_on_one_day(spark):
    d = dt.datetime(2024, 1, 15)
    calls = spark.createDataFrame(
        [
            ("c1", "A", "IN", 1, "p", d.replace(hour=23, minute=59), 1, 1, 1, None),
            ("c2", "A", "IN", 1, "p", d.replace(hour=10), 1, 1, 1, None),
            ("c3", None, "IN", 1, "p", d.replace(hour=10), 1, 1, 1, None),
            ("c4", "B", "IN", 1, "p", None, 1, 1, 1, None),
        ],
        declared_schema("calls"),
    )
    recs = spark.createDataFrame(
        [("A", "a1", d + dt.timedelta(days=1, minutes=1)), ("A", "a2", d.replace(hour=11)), ("A", "a3", d.replace(hour=12)), (None, "n", d), ("B", "b", d)],
        declared_schema("recordings"),
    )
    got = sorted((r.uniqueid, r.recfilename, str(r.report_day)) for r in recording_call_pairs(calls, recs).collect())
    assert got == [("c1", "a2", "2024-01-15"), ("c1", "a3", "2024-01-15"), ("c2", "a2", "2024-01-15"), ("c2", "a3", "2024-01-15")]
    assert recording_call_pairs(calls, recs, days=["2024-01-16"]).count() == 0


def test_number_rows_is_consecutive_in_order(spark):
    rng = random.Random(1)
    rows = [(rng.randint(0, 50), f"r{i}") for i in range(5000)] + [(None, "last")]
    df = spark.createDataFrame(rows, "k int, v string").repartition(7)
    numbered = number_rows(df, [F.col("k").asc_nulls_last(), F.col("v")]).collect()
    by_line = sorted(numbered, key=lambda r: r.line_no)
    assert [r.line_no for r in by_line] == list(range(1, len(rows) + 1))
    keys = [(r.k is None, r.k if r.k is not None else 0, r.v) for r in by_line]
    assert keys == sorted(keys)


def test_unit_weight(spark):
    df = with_unit_weight(spark.range(3))
    assert [r.weight for r in df.collect()] == [1, 1, 1]


def test_backfill_of_chosen_days_equals_those_days(spark):
    import os

    from callscope import jobs
    from callscope.plans import manifests
    from callscope.sources.tables import load_tables

    tables = load_tables(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), jobs.DAILY_TABLES)
    days = [dt.date(2024, 1, 3), dt.date(2024, 1, 15), dt.date(2024, 1, 16)]
    chosen = collections.Counter(map(tuple, manifests.daily_backfill(tables, days).collect()))
    everything = collections.Counter(
        t for t in map(tuple, manifests.daily_backfill(tables).collect()) if t[0] in days
    )
    assert chosen == everything and sum(chosen.values()) > 0


def test_merchant_priority_order_and_unknown_lists(spark):
    from callscope.operators.joins import merchant_weights

    # Made-up lead rows: list 3 and list 0 disagree, list 42 is not one of the ten.
    rows = [(1, 3, "A", "M3", None), (2, 0, "A", "M0", None), (3, 42, "A", "M42", None)]
    mh = spark.createDataFrame(rows, declared_schema("merchant_history"))
    default = {(r.merchantid, r.weight) for r in merchant_weights(mh).collect()}
    assert default == {("M0", 1)}
    reordered = {(r.merchantid, r.weight) for r in merchant_weights(mh, shards=(3, 0)).collect()}
    assert reordered == {("M3", 1)}
