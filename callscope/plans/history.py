"""The daily manifest over time: as it stood at any moment, and what changes between two moments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.times import ts_literal
from callscope.operators.filters import INBOUND_OUTBOUND, of_types
from callscope.operators.joins import WEIGHT, expand_weights
from callscope.plans.manifests import DAILY_COLUMNS, DEFAULT_VENDOR, daily_rows
from callscope.plans.volumes import net_changes
from callscope.sources.tables import CALL_COLUMNS, CallTables


def standing_rows(changes: DataFrame) -> DataFrame:
    """The rows a change log has held, each with the period in which it stood: from_, until (NULL: still).

    A row stands from its change on until any later-numbered change of the same row is
    made. Changes may have been made in another order than they are numbered in; one that
    came after its successor never stood.
    """
    later = Window.partitionBy("rowid").orderBy("changeid").rowsBetween(1, Window.unboundedFollowing)
    periods = changes.withColumn("until", F.min("changed_at").over(later)).withColumnRenamed("changed_at", "from_")
    return periods.where("(until is null or from_ < until) and (op is null or op != 'D')").drop("changeid", "op", "rowid")


def manifest_as_known_at(tables: CallTables, call_changes: DataFrame, recording_changes: DataFrame, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Every daily manifest row there ever was, with the period in which a run would have listed it.

    Output: known_from, known_until (NULL: still), report_day and the manifest's columns.
    The rows with known_from up to a moment, and known_until after it or NULL, are the
    manifests of all days as known at that moment. ``tables`` has the lookups and lead lists.
    """
    calls = of_types(standing_rows(call_changes), INBOUND_OUTBOUND).where("accountcode is not null")
    calls = calls.withColumn("report_day", F.to_date("callstartdate"))
    logged = standing_rows(recording_changes).where("accountcode is not null")
    logged = logged.select("accountcode", "recfilename", "eventdate", F.to_date("eventdate").alias("report_day"), F.col("from_").alias("logged"), F.col("until").alias("gone"))
    pairs = calls.join(logged, ["accountcode", "report_day"]).select(
        F.greatest("from_", "logged").alias("known_from"), F.least("until", "gone").alias("known_until"), "report_day", *CALL_COLUMNS, "recfilename", "eventdate",
        F.lit(1).cast("long").alias(WEIGHT),
    )
    together = pairs.where("known_until is null or known_from < known_until")
    return expand_weights(daily_rows(together, tables, vendor, keep=("known_from", "known_until", "report_day"))).select("known_from", "known_until", "report_day", *DAILY_COLUMNS)


PAIRED_ON = ["accountcode", "report_day"]


def _last(changes: DataFrame, moment=None):
    """The last change of a row up to ``moment`` (of all when None), as an aggregate over its changes."""
    number = F.col("changeid") if moment is None else F.when(F.col("changed_at") <= ts_literal(moment), F.col("changeid"))
    return F.max_by(F.struct(*changes.columns), number).alias("last")


def rows_at(changes: DataFrame, moment=None) -> DataFrame:
    """The rows that a change log holds at ``moment`` (its end when None)."""
    known = changes if moment is None else changes.where(F.col("changed_at") <= ts_literal(moment))
    return known.groupBy("rowid").agg(_last(changes)).select("last.*").where("op is null or op != 'D'")


def _of_keys(changes: DataFrame, keys: DataFrame) -> DataFrame:
    """All changes of the rows that ever had one of the accounts and days in ``keys``."""
    touched = changes.join(keys.select(*PAIRED_ON).distinct(), PAIRED_ON, "left_semi").select("rowid").distinct()
    return changes.join(touched, "rowid", "left_semi")


def _gained_and_lost(changes: DataFrame, since, until) -> DataFrame:
    """Rows held at ``until`` with weight 1 and rows held at ``since`` with weight -1, of the rows changed in between."""
    recent = changes.where(F.col("changed_at") > ts_literal(since))
    if until is not None:
        recent = recent.where(F.col("changed_at") <= ts_literal(until))
    changed = changes.join(recent.select("rowid").distinct(), "rowid", "left_semi")
    sides = changed.groupBy("rowid").agg(_last(changes, since).alias("then"), _last(changes, until).alias("now"))
    signed = F.inline(F.array(F.struct(F.col("then").alias("last"), F.lit(-1).cast("long").alias(WEIGHT)), F.struct(F.col("now").alias("last"), F.lit(1).cast("long").alias(WEIGHT))))
    return sides.select(signed).where("last is not null and (last.op is null or last.op != 'D')").select("last.*", WEIGHT)


def manifest_changes(
    tables: CallTables, call_changes: DataFrame, recording_changes: DataFrame, since, until=None, vendor: str = DEFAULT_VENDOR
) -> DataFrame:
    """Rows that the daily manifests gain and lose from the changes logged after ``since``, up to ``until``.

    Output: change ('added' or 'lost'), report_day, the manifest's columns and copies. The
    manifests as known at ``since`` with these changes are those as known at ``until``.

    Changed calls meet the recordings held at ``until``, and changed recordings the calls
    held at ``since``, so every changed pair counts once. Only accounts and days with a
    change are joined; the other pairs are never formed. The changed rows and pairs are
    checkpointed, as several steps use them. ``tables`` has the lookups and lead lists.
    """
    calls = call_changes.withColumn("report_day", F.to_date("callstartdate"))
    logged = recording_changes.withColumn("report_day", F.to_date("eventdate"))
    changed_calls, changed_recordings = (_gained_and_lost(log, since, until).checkpoint() for log in (calls, logged))

    def pairs(c: DataFrame, r: DataFrame) -> DataFrame:
        r = r.drop("changeid", "op", "rowid", "changed_at")
        return of_types(c, INBOUND_OUTBOUND).join(r, PAIRED_ON).select("report_day", *CALL_COLUMNS, "recfilename", "eventdate", WEIGHT)

    with_new = pairs(changed_calls, rows_at(_of_keys(logged, changed_calls), until))
    with_old = pairs(rows_at(_of_keys(calls, changed_recordings), since), changed_recordings)
    changed = with_new.unionByName(with_old).checkpoint()
    return net_changes(daily_rows(changed, tables, vendor, keys=changed))
