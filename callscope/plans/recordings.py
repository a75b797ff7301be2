"""Recordings one by one: what is known of each, where it is listed, and lost ones found again."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from callscope.operators.joins import WEIGHT, own_calls
from callscope.plans.audits import orphan_recordings, unrecorded_calls
from callscope.plans.manifests import daily_weighted, disposition_weighted, merchant_weighted
from callscope.sources.tables import CALL_COLUMNS, CallTables

CATALOGUE_COLUMNS: list[str] = [
    "accountcode", "recfilename", "eventdate", "uniqueid", "calltype", "callduration", "phonenumber", "callstartdate",
    "dnis", "agent", "campaign", "disposition_type", "disposition_name", "ticketid", "merchantid", "languages",
]


def recording_catalogue(tables: CallTables) -> DataFrame:
    """Every recording once, with its own call and all details that the manifests print.

    A manifest repeats a recording for each call of its account that day and for each
    lookup match. Here the call is the one the recording belongs to, and of several
    matches the smallest non-NULL value counts. ``languages`` has the lead lists that
    hold the caller's phone.
    """
    tables.need("recordings", "calls", "agents", "campaigns", "dispositions", "crm", "language_history", "merchant_history")
    details = [c for c in CALL_COLUMNS if c not in ("accountcode", "callstartdate")]
    rows = own_calls(tables.recordings, tables.calls, details)

    def matched(rows: DataFrame, table: DataFrame, key: str, by: str, **values: Column) -> DataFrame:
        found = table.where(F.col(by).isNotNull()).groupBy(F.col(by).alias("match")).agg(*(v.alias(name) for name, v in values.items()))
        return rows.join(found, F.col(key) == F.col("match"), "left").drop("match")

    rows = matched(rows, tables.agents, "agentid", "id", agent=F.min("name"))
    rows = matched(rows, tables.campaigns, "campid", "id", campaign=F.min("name"))
    rows = matched(rows, tables.dispositions, "dispoid", "id", disposition_type=F.min("type"), disposition_name=F.min("name"))
    rows = matched(rows, tables.crm, "phonenumber", "phone1", ticketid=F.min("ticketid"))
    rows = matched(rows, tables.language_history, "phonenumber", "t1", languages=F.array_sort(F.collect_set("shard")))
    known = tables.merchant_history.where("merchantid is not null")
    rows = matched(rows, known, "accountcode", "accountcode", merchant=F.min(F.struct("shard", "merchantid")))
    merchant = F.when(F.col("callstartdate").isNotNull(), F.col("merchant.merchantid")).alias("merchantid")
    languages = F.coalesce("languages", F.array().cast("array<bigint>")).alias("languages")
    return rows.select(*({"merchantid": merchant, "languages": languages}.get(c, F.col(c)) for c in CATALOGUE_COLUMNS))


def recording_reconciliation(tables: CallTables) -> DataFrame:
    """How many rows of each manifest every recording is listed in, and why it is in none.

    Recordings of one account and day are listed alike, so each manifest is counted for
    one recording of every account and day, and no pair is formed.
    """
    tables.need("recordings", "calls")
    dated = F.col("accountcode").isNotNull() & F.col("eventdate").isNotNull()
    day = F.to_date("eventdate")
    one_each = tables.recordings.where(dated).select("accountcode", day.cast("timestamp_ntz").alias("eventdate")).distinct()
    once = replace(tables, recordings=one_each.select("accountcode", F.lit(None).cast("string").alias("recfilename"), "eventdate"))
    started = tables.calls.where("accountcode is not null and callstartdate is not null")
    counts = started.select(F.to_date("callstartdate").alias("report_day"), F.col("accountcode").alias("account"), F.lit("calls").alias("report"), F.lit(1).alias("rows"))
    for report, weighted in (("daily", daily_weighted), ("merchant", merchant_weighted), ("disposition", disposition_weighted)):
        listed = weighted(once, counted=True).select("report_day", F.col("key1").alias("account"), F.lit(report).alias("report"), F.col(WEIGHT).alias("rows"))
        counts = counts.unionByName(listed)
    reports = ("daily", "merchant", "disposition")
    sums = [F.sum(F.when(F.col("report") == r, F.col("rows")).otherwise(0)).alias(f"{r}_rows") for r in reports]
    totals = counts.groupBy("report_day", "account").agg(*sums)

    rows = tables.recordings.join(totals, (F.col("accountcode") == F.col("account")) & (day == F.col("report_day")), "left")
    listed = [F.coalesce(f"{r}_rows", F.lit(0)).alias(f"{r}_rows") for r in reports]
    reason = F.when(~dated, "unmatchable").when(F.col("account").isNull(), "no call").when(F.greatest(*(f"{r}_rows" for r in reports)) == 0, "call type")
    return rows.select("accountcode", "recfilename", "eventdate", *listed, reason.alias("missing_because"))


def _near_codes(code: str) -> Column:
    """A code as it is and with each of its characters left out, every form once.

    Two codes that one inserted, removed or replaced character makes equal have one of
    these in common.
    """
    length = F.length(code)
    places = F.when(length > 0, F.sequence(F.lit(1), length)).otherwise(F.array().cast("array<int>"))
    shorter = F.transform(places, lambda k: F.concat(F.substring(code, F.lit(1), k - 1), F.substring(code, k + 1, length)))
    return F.array_distinct(F.concat(F.array(code), shorter))


def mistyped_account_recordings(calls: DataFrame, recordings: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Recordings without a call paired with unrecorded calls of that day whose account is one typing slip away.

    The day's account codes meet in an index of codes with one character left out, each
    code once; only codes that prove to be one edit apart are joined back to their rows.
    """
    days = None if days is None else list(days)
    lost = orphan_recordings(calls, recordings, days).where("accountcode is not null")
    silent = unrecorded_calls(calls, recordings, days).where("accountcode is not null")
    silent = silent.select("report_day", F.col("accountcode").alias("call_accountcode"), "uniqueid", "callstartdate")
    codes = lost.select("report_day", "accountcode").distinct().withColumn("form", F.explode(_near_codes("accountcode")))
    others = silent.select("report_day", "call_accountcode").distinct().withColumn("form", F.explode(_near_codes("call_accountcode")))
    slips = codes.join(others, ["report_day", "form"]).drop("form").distinct().where(F.levenshtein("accountcode", "call_accountcode") == 1)
    pairs = lost.join(slips, ["report_day", "accountcode"]).join(silent, ["report_day", "call_accountcode"]).where("callstartdate <= eventdate")
    return pairs.select("report_day", "accountcode", "recfilename", "eventdate", "call_accountcode", "uniqueid", "callstartdate")
