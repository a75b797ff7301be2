"""Audits that explain what the manifests drop or repeat.

Every audit aggregates before it joins wherever the answer allows, so a hot
account or phone is reduced map-side to a handful of rows before a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.filters import on_days
from callscope.operators.reduce import duplicates
from callscope.sources.tables import CALL_COLUMNS


def _call_days(calls: DataFrame, days: Iterable | None) -> DataFrame:
    c = calls.where(F.col("callstartdate").isNotNull())
    if days is not None:
        c = on_days(c, "callstartdate", list(days))
    return c.withColumn("report_day", F.to_date("callstartdate"))


def _recording_days(recordings: DataFrame, days: Iterable | None) -> DataFrame:
    r = recordings.where(F.col("eventdate").isNotNull())
    if days is not None:
        r = on_days(r, "eventdate", list(days))
    return r.withColumn("report_day", F.to_date("eventdate"))


def unrecorded_calls(calls: DataFrame, recordings: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Calls of a day with no recording of their account logged that day (NULL accounts always).

    The recording side is reduced to distinct (account, day) keys before the
    anti-join; the anti-join then reuses that partitioning.
    """
    c = _call_days(calls, days)
    logged = (
        _recording_days(recordings, days)
        .where(F.col("accountcode").isNotNull())
        .select(F.col("accountcode").alias("_r_account"), F.col("report_day").alias("_r_day"))
        .distinct()
    )
    missing = c.join(
        logged,
        (F.col("accountcode") == F.col("_r_account")) & (F.col("report_day") == F.col("_r_day")),
        "left_anti",
    )
    return missing.select("report_day", *CALL_COLUMNS)


def orphan_recordings(calls: DataFrame, recordings: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Recordings of a day with no call of their account starting that day (NULL accounts always).

    ``days`` defaults to every day on which some call starts; recordings
    logged on other days (late ones past the last call) are not reported.
    """
    r = _recording_days(recordings, days)
    call_days = _call_days(calls, days)
    if days is None:
        active = call_days.select(F.col("report_day").alias("_active_day")).distinct()
        r = r.join(active, F.col("report_day") == F.col("_active_day"), "left_semi")
    started = (
        call_days
        .where(F.col("accountcode").isNotNull())
        .select(F.col("accountcode").alias("_c_account"), F.col("report_day").alias("_c_day"))
        .distinct()
    )
    missing = r.join(
        started,
        (F.col("accountcode") == F.col("_c_account")) & (F.col("report_day") == F.col("_c_day")),
        "left_anti",
    )
    return missing.select("report_day", "accountcode", "recfilename", "eventdate")


def midnight_lost_pairs(calls: DataFrame, recordings: DataFrame) -> DataFrame:
    """Call/recording pairs of one account whose recording was logged the calendar day after the call.

    An equi-join on (account, call day + 1 = recording day), so only pairs
    one day apart meet; lag_seconds is whole seconds, fractions dropped.
    """
    c = calls.where(F.col("accountcode").isNotNull() & F.col("callstartdate").isNotNull()).select(
        "accountcode", "uniqueid", "callstartdate", F.date_add(F.to_date("callstartdate"), 1).alias("_next_day")
    )
    r = recordings.where(F.col("accountcode").isNotNull() & F.col("eventdate").isNotNull()).select(
        F.col("accountcode").alias("_r_account"), "recfilename", "eventdate", F.to_date("eventdate").alias("_r_day")
    )
    pairs = c.join(
        r, (F.col("accountcode") == F.col("_r_account")) & (F.col("_next_day") == F.col("_r_day")), "inner"
    ).where(F.col("eventdate") >= F.col("callstartdate"))
    lag = F.timestamp_diff("SECOND", F.col("callstartdate"), F.col("eventdate"))
    return pairs.select(
        "accountcode", "uniqueid", "callstartdate", "recfilename", "eventdate", lag.cast("long").alias("lag_seconds")
    )


def recording_lag_histogram(calls: DataFrame, recordings: DataFrame) -> DataFrame:
    """Number of same-account call/recording pairs per calendar-day gap (recording day - call day).

    Both sides are first counted per (account, day), so the join meets at
    most one row per account and day on each side instead of every raw pair.
    """
    c = (
        calls.where(F.col("accountcode").isNotNull() & F.col("callstartdate").isNotNull())
        .groupBy("accountcode", F.to_date("callstartdate").alias("_c_day"))
        .agg(F.count(F.lit(1)).alias("_n"))
    )
    r = (
        recordings.where(F.col("accountcode").isNotNull() & F.col("eventdate").isNotNull())
        .groupBy(F.col("accountcode").alias("_r_account"), F.to_date("eventdate").alias("_r_day"))
        .agg(F.count(F.lit(1)).alias("_m"))
    )
    joined = c.join(r, F.col("accountcode") == F.col("_r_account"), "inner")
    return joined.groupBy(F.date_diff(F.col("_r_day"), F.col("_c_day")).cast("int").alias("day_gap")).agg(
        F.sum(F.col("_n") * F.col("_m")).cast("long").alias("pairs")
    )


def unmatchable_rows(calls: DataFrame, recordings: DataFrame) -> DataFrame:
    """Call and recording rows that can never pair: NULL account code or NULL timestamp."""

    reason = F.when(F.col("accountcode").isNull(), F.lit("accountcode")).otherwise(F.lit("time"))
    c = calls.where(F.col("accountcode").isNull() | F.col("callstartdate").isNull()).select(
        F.lit("calls").alias("source_table"),
        reason.alias("reason"),
        "accountcode",
        F.col("callstartdate").alias("event_time"),
        F.col("uniqueid").alias("ref"),
    )
    r = recordings.where(F.col("accountcode").isNull() | F.col("eventdate").isNull()).select(
        F.lit("recordings").alias("source_table"),
        reason.alias("reason"),
        "accountcode",
        F.col("eventdate").alias("event_time"),
        F.col("recfilename").alias("ref"),
    )
    return c.unionByName(r)


def lookup_misses(calls: DataFrame, agents: DataFrame, campaigns: DataFrame, dispositions: DataFrame) -> DataFrame:
    """Ids used by calls that have no row in their lookup table, with how many calls carry them."""
    parts = []
    for lookup, column, table in (
        ("agent", "agentid", agents),
        ("campaign", "campid", campaigns),
        ("disposition", "dispoid", dispositions),
    ):
        used = calls.where(F.col(column).isNotNull()).groupBy(F.col(column).alias("id")).agg(
            F.count(F.lit(1)).alias("calls")
        )
        known = table.select(F.col("id").alias("_known")).where(F.col("_known").isNotNull())
        miss = used.join(known, F.col("id") == F.col("_known"), "left_anti")
        parts.append(miss.select(F.lit(lookup).alias("lookup"), F.col("id").cast("long"), F.col("calls").cast("long")))
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def repeated_call_rows(calls: DataFrame) -> DataFrame:
    """Call rows written more than once (all ten columns equal), with their number of copies."""
    return duplicates(calls.select(*CALL_COLUMNS), CALL_COLUMNS)


def crm_duplicate_phones(crm: DataFrame) -> DataFrame:
    """Phones with several CRM rows: rows, distinct non-NULL tickets and NULL tickets."""
    return (
        crm.where(F.col("phone1").isNotNull())
        .groupBy("phone1")
        .agg(
            F.count(F.lit(1)).alias("crm_rows"),
            F.countDistinct("ticketid").alias("tickets"),
            F.count_if(F.col("ticketid").isNull()).alias("null_tickets"),
        )
        .where(F.col("crm_rows") >= 2)
        .select("phone1", F.col("crm_rows").cast("long"), F.col("tickets").cast("long"), F.col("null_tickets").cast("long"))
    )


def merchant_conflicts(merchant_history: DataFrame) -> DataFrame:
    """Accounts whose lead lists hold two or more distinct merchant ids.

    ids = distinct non-NULL ids; shards = distinct lists among the account's
    rows; winner = the id of the lowest-numbered (highest-priority) list
    holding a non-NULL id, when that list holds a single distinct id, else
    NULL. Rows are first reduced to distinct (account, list, id) triples.
    """
    values = merchant_history.where(F.col("accountcode").isNotNull()).select("accountcode", "shard", "merchantid").distinct()
    per_list = values.groupBy("accountcode", "shard").agg(
        F.count(F.col("merchantid")).alias("nvals"),
        F.min("merchantid").alias("minv"),
    )
    per_account = per_list.groupBy("accountcode").agg(
        F.count(F.lit(1)).alias("shards"),
        F.min_by(
            F.when(F.col("nvals") == 1, F.col("minv")),
            F.when(F.col("nvals") > 0, F.col("shard")),
        ).alias("winner"),
    )
    ids = (
        values.where(F.col("merchantid").isNotNull())
        .groupBy("accountcode")
        .agg(F.countDistinct("merchantid").alias("ids"))
        .where(F.col("ids") >= 2)
    )
    return ids.join(per_account, "accountcode").select(
        "accountcode", F.col("ids").cast("long"), F.col("shards").cast("long"), "winner"
    )
