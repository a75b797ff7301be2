"""Entry points: one function per report, audit or export.

Every job takes the session and the folder (or URI) holding the input
tables as ``<name>.parquet``, plus its own parameters, and returns a lazy
DataFrame; jobs that write (CSV exports, day tables, streams) write first
and return what they wrote. Day and vendor are always arguments, never read
from a clock. Outputs go to ``out_root`` when given, else to a fresh folder
under the shared ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, DateType, LongType, StringType, StructField, StructType

from callscope.functions.times import as_date, report_day
from callscope.operators.filters import INBOUND_OUTBOUND, on_days
from callscope.operators.joins import own_calls
from callscope.operators.joins import recording_call_pairs as pair_recordings
from callscope.plans import audits, columns, history, lookups, manifests, profiles, selections, traffic, volumes
from callscope.plans import recordings as recording_plans
from callscope.plans.manifests import DAILY_COLUMNS, DEFAULT_VENDOR, DISPOSITION_COLUMNS, MERCHANT_COLUMNS, START
from callscope.session import case_sensitive_session, work_folder
from callscope.sinks.csv_manifest import run_folder, write_manifest_csv
from callscope.sinks.day_table import day_table_schema, last_runs, publish_days, published_days, quarantine, read_days, read_published
from callscope.sinks.phone_table import PHONE, write_by_phone
from callscope.sources.csv_manifests import read_csv_manifests
from callscope.sources.tables import TABLE_NAMES, load_tables, read_table, require_valid_inputs, schema_report, table_path
from callscope.streaming import alerts, call_log
from callscope.streaming import manifests as streams

log = logging.getLogger(__name__)

DEFAULT_DAY = dt.date(2024, 1, 15)
DEFAULT_CHANGES = ("2024-01-16 00:00:00", "2024-01-17 00:00:00")
DEFAULT_RANGE = ("2024-01-15 00:00:00", "2024-01-16 00:00:00")

DAILY_TABLES = ("calls", "recordings", "agents", "campaigns", "language_history")
MERCHANT_TABLES = ("calls", "recordings", "agents", "merchant_history")
# What the daily summaries of callers hold besides their day.
CALLER_SUMMARY = StructType([StructField("calls", LongType()), StructField("callers", BinaryType())])
DISPOSITION_TABLES = ("calls", "recordings", "agents", "campaigns", "language_history", "dispositions", "crm")


def _table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return read_table(spark, table_path(tables_dir, name), name)


def _tables(spark: SparkSession, tables_dir, names: Sequence[str]):
    return load_tables(spark, tables_dir, names)


def _out(spark: SparkSession, out_root: str | None, job: str) -> str:
    return out_root or work_folder(spark, job)


# --- input checks -----------------------------------------------------------------


def input_schema_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row count and missing or mistyped declared columns of every input table."""
    return schema_report(spark, tables_dir, TABLE_NAMES)


# --- selections -------------------------------------------------------------------


def calls_on_day(spark: SparkSession, tables_dir: str, day=DEFAULT_DAY) -> DataFrame:
    return selections.calls_on_day(_table(spark, tables_dir, "calls"), day)


def recordings_in_range(spark: SparkSession, tables_dir: str, start=DEFAULT_RANGE[0], end=DEFAULT_RANGE[1]) -> DataFrame:
    return selections.recordings_in_range(_table(spark, tables_dir, "recordings"), start, end)


def calls_of_types(spark: SparkSession, tables_dir: str, types: Sequence[str] = INBOUND_OUTBOUND) -> DataFrame:
    return selections.calls_of_types(_table(spark, tables_dir, "calls"), types)


def calls_not_inbound(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.calls_not_inbound(_table(spark, tables_dir, "calls"))


def calls_by_start(spark: SparkSession, tables_dir: str) -> DataFrame:
    return selections.calls_by_start(_table(spark, tables_dir, "calls"))


# --- column renderings ------------------------------------------------------------


def call_directions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """calltype and its direction word callType, in a session that tells the two names apart.

    The result can be written as it is. Spark reads such files back only with
    ``spark.sql.caseSensitive`` on; the caller's session keeps its own setting.
    """
    return columns.call_directions(_table(case_sensitive_session(spark), tables_dir, "calls"))


def call_duration_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.call_duration_texts(_table(spark, tables_dir, "calls"))


def start_time_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.start_time_texts(_table(spark, tables_dir, "calls"))


def recording_file_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.recording_file_names(_table(spark, tables_dir, "recordings"))


def call_id_scrub(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.call_id_scrub(_table(spark, tables_dir, "calls"))


def crm_ticket_scrub(spark: SparkSession, tables_dir: str) -> DataFrame:
    return columns.crm_ticket_scrub(_table(spark, tables_dir, "crm"))


# --- enrichment joins -------------------------------------------------------------


def recording_call_pairs(spark: SparkSession, tables_dir: str, day=None) -> DataFrame:
    """Every recording with every call of its account on the same calendar day (one day when given)."""
    return pair_recordings(
        _table(spark, tables_dir, "calls"),
        _table(spark, tables_dir, "recordings"),
        None if day is None else [day],
    )


def call_agent_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.call_agent_names(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "agents"))


def call_campaign_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.call_campaign_names(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "campaigns"))


def call_dispositions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.call_dispositions(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "dispositions"))


def call_history_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.call_history_matches(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "language_history"))


def crm_ticket_per_phone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.crm_ticket_per_phone(_table(spark, tables_dir, "crm"))


def call_tickets(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.call_tickets(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "crm"))


def call_merchant_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    return lookups.call_merchant_ids(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "merchant_history"))


# --- manifests --------------------------------------------------------------------


def daily_manifest(spark: SparkSession, tables_dir, day=DEFAULT_DAY, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    return manifests.daily_manifest(_tables(spark, tables_dir, DAILY_TABLES), day, vendor)


def merchant_manifest(spark: SparkSession, tables_dir, day=DEFAULT_DAY, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    return manifests.merchant_manifest(_tables(spark, tables_dir, MERCHANT_TABLES), day, vendor)


def disposition_manifest(spark: SparkSession, tables_dir, day=DEFAULT_DAY, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    return manifests.disposition_manifest(_tables(spark, tables_dir, DISPOSITION_TABLES), day, vendor)


def _publish_and_read(
    spark: SparkSession, tables, backfill, days: Iterable | None, vendor: str, table: str, columns: Sequence[str], all_days: bool = False
) -> DataFrame:
    """Publish ``days`` of a manifest and return their rows, or those of all days.

    None stands for all call days, and for the days published before, which are emptied
    where their calls have gone.
    """
    days = None if days is None else [as_date(d) for d in days]
    df = backfill(tables, days, vendor)
    if days is None:
        covered = volumes.call_days(tables.calls).union(published_days(spark, table))
    else:
        covered = spark.createDataFrame([(d,) for d in days], "report_day date")
    publish_days(df, covered, table)
    row_schema = StructType([f for f in df.schema.fields if f.name != "report_day"])
    rows = read_published(spark, table, row_schema).select("report_day", *[F.col(f"`{c}`") for c in columns])
    return rows if days is None or all_days else rows.where(F.col("report_day").isin(days))


def daily_manifest_backfill(
    spark: SparkSession, tables_dir, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR, out_root: str | None = None
) -> DataFrame:
    """Rebuild the daily manifest of ``days`` (every call day when None) in the versioned day
    table at ``out_root`` and return those days; a failed day can be rerun alone with
    ``days=[day]``, which replaces only that day, also when it has no rows any more."""
    table = _out(spark, out_root, "daily_manifest_backfill")
    return _publish_and_read(spark, _tables(spark, tables_dir, DAILY_TABLES), manifests.daily_backfill, days, vendor, table, DAILY_COLUMNS)


def merchant_manifest_backfill(
    spark: SparkSession, tables_dir, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR, out_root: str | None = None
) -> DataFrame:
    """Rebuild the merchant manifest of ``days`` in a versioned day table (see
    :func:`daily_manifest_backfill`)."""
    table = _out(spark, out_root, "merchant_manifest_backfill")
    return _publish_and_read(spark, _tables(spark, tables_dir, MERCHANT_TABLES), manifests.merchant_backfill, days, vendor, table, MERCHANT_COLUMNS)


def disposition_manifest_backfill(
    spark: SparkSession, tables_dir, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR, out_root: str | None = None
) -> DataFrame:
    """Rebuild the disposition manifest of ``days`` in a versioned day table (see
    :func:`daily_manifest_backfill`); within a day, readers order rows by CREATED."""
    table = _out(spark, out_root, "disposition_manifest_backfill")
    return _publish_and_read(spark, _tables(spark, tables_dir, DISPOSITION_TABLES), manifests.disposition_backfill, days, vendor, table, DISPOSITION_COLUMNS)


def manifest_day_replace(
    spark: SparkSession,
    tables_dir,
    days: Iterable | None = None,
    vendor: str = DEFAULT_VENDOR,
    table: str | None = None,
) -> DataFrame:
    """Publish the daily manifest of ``days`` (all call days when None) as the current version
    of those days in a versioned day table, and return every day's current rows.

    Readers switch from the old to the new rows of all covered days in one
    step; a run that stops part-way is never visible, and rerunning a day
    publishes it again without duplicates. Other days are untouched.
    """
    table = table or os.path.join(work_folder(spark, "manifest_day_replace"), "daily_manifest")
    tables = _tables(spark, tables_dir, DAILY_TABLES)
    return _publish_and_read(spark, tables, manifests.daily_backfill, days, vendor, table, DAILY_COLUMNS, all_days=True)


# --- CSV exports ------------------------------------------------------------------


def _disposition_keys() -> list:
    """The disposition manifest's order: call start, then the printed columns."""
    return [F.col(START), *(F.col(f"`{c}`") for c in DISPOSITION_COLUMNS)]


def _run_at(run_at):
    return run_at or dt.datetime.now()


def daily_manifest_csv(
    spark: SparkSession,
    tables_dir,
    day=DEFAULT_DAY,
    vendor: str = DEFAULT_VENDOR,
    out_root: str | None = None,
    prefix: str = "daily",
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Export the daily manifest to ``<prefix>_<run date>_<run time>/`` and return its records."""
    run_at = _run_at(run_at)
    folder = run_folder(_out(spark, out_root, "daily_manifest_csv"), prefix, run_at.date(), run_at)
    df = daily_manifest(spark, tables_dir, day, vendor)
    run = write_manifest_csv(df, DAILY_COLUMNS, folder)
    log.info("daily manifest %s: %d rows", as_date(day), run.rows)
    return run.records.orderBy("line_no").select("record")


def merchant_manifest_csv(
    spark: SparkSession,
    tables_dir,
    day=DEFAULT_DAY,
    vendor: str = DEFAULT_VENDOR,
    out_root: str | None = None,
    prefix: str = "merchant",
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Export the merchant manifest to ``<prefix>_<run date>_<run time>/`` and return its records."""
    run_at = _run_at(run_at)
    folder = run_folder(_out(spark, out_root, "merchant_manifest_csv"), prefix, run_at.date(), run_at)
    df = merchant_manifest(spark, tables_dir, day, vendor)
    run = write_manifest_csv(df, MERCHANT_COLUMNS, folder)
    log.info("merchant manifest %s: %d rows", as_date(day), run.rows)
    return run.records.orderBy("line_no").select("record")


def disposition_manifest_csv(
    spark: SparkSession,
    tables_dir,
    day=DEFAULT_DAY,
    vendor: str = DEFAULT_VENDOR,
    out_root: str | None = None,
    prefix: str = "disposition",
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Export the disposition manifest, in call order, to ``<prefix>_<report day>_<run time>/``.

    Returns the records with their line numbers (0 is the header).
    """
    run_at = _run_at(run_at)
    folder = run_folder(_out(spark, out_root, "disposition_manifest_csv"), prefix, as_date(day), run_at)
    tables = _tables(spark, tables_dir, DISPOSITION_TABLES)
    rows = manifests.expand_weights(manifests.disposition_weighted(tables, [day], vendor))
    run = write_manifest_csv(rows, DISPOSITION_COLUMNS, folder, order_keys=_disposition_keys())
    log.info("disposition manifest %s: %d rows", as_date(day), run.rows)
    return run.records.orderBy("line_no")


def export_manifests(
    spark: SparkSession,
    tables_dir,
    run_at: dt.datetime,
    vendor: str = DEFAULT_VENDOR,
    out_root: str | None = None,
    prefixes: tuple[str, str, str] = ("daily", "merchant", "disposition"),
) -> list[tuple[str, dt.date, str, int]]:
    """One scheduled export run at ``run_at``: the daily and merchant manifests of the run
    day and the disposition manifest of the previous day, each in its own folder.

    Nothing is written when any input table has missing or mistyped columns.
    Returns (report, report day, folder, rows) per export.
    """
    days = (report_day(run_at, 0), report_day(run_at, 0), report_day(run_at, 1))
    return _export_reports(spark, tables_dir, days, run_at, vendor, _out(spark, out_root, "export_manifests"), prefixes)


def report_day_export(
    spark: SparkSession,
    tables_dir,
    day=DEFAULT_DAY,
    vendor: str = DEFAULT_VENDOR,
    out_root: str | None = None,
    prefixes: tuple[str, str, str] = ("daily", "merchant", "disposition"),
    run_at: dt.datetime | None = None,
) -> DataFrame:
    """Export all three manifests of one day and return what was written: report, report_day, rows, bytes.

    Nothing is written when any input table has missing or mistyped columns.
    """
    out_root = _out(spark, out_root, "report_day_export")
    done = _export_reports(spark, tables_dir, [as_date(day)] * 3, _run_at(run_at), vendor, out_root, prefixes)
    log_rows = []
    for report, of_day, folder, rows in done:
        size = spark.read.format("binaryFile").load(folder).agg(F.sum("length")).first()[0]
        log_rows.append((report, of_day, rows, size))
    return spark.createDataFrame(log_rows, "report string, report_day date, rows long, bytes long")


def _export_reports(
    spark: SparkSession, tables_dir, days: Sequence[dt.date], run_at: dt.datetime, vendor: str, out_root: str, prefixes: Sequence[str]
) -> list[tuple[str, dt.date, str, int]]:
    """Check all inputs, then write the daily, merchant and disposition manifests of ``days``."""
    require_valid_inputs(spark, tables_dir, TABLE_NAMES)
    tables = _tables(spark, tables_dir, TABLE_NAMES)
    disposition = manifests.expand_weights(manifests.disposition_weighted(tables, [days[2]], vendor))
    exports = [
        ("daily", manifests.daily_manifest(tables, days[0], vendor), DAILY_COLUMNS, run_at.date(), None),
        ("merchant", manifests.merchant_manifest(tables, days[1], vendor), MERCHANT_COLUMNS, run_at.date(), None),
        ("disposition", disposition, DISPOSITION_COLUMNS, days[2], _disposition_keys()),
    ]
    done = []
    for (report, rows, columns, stamp, order), day, prefix in zip(exports, days, prefixes):
        run = write_manifest_csv(rows, columns, run_folder(out_root, prefix, stamp, run_at), order)
        log.info("%s manifest %s: %d rows in %s", report, day, run.rows, run.folder)
        done.append((report, day, run.folder, run.rows))
    return done


def load_daily_csv(spark: SparkSession, csv_root: str, prefix: str = "daily", out_table: str | None = None) -> DataFrame:
    """Load the daily manifests delivered under ``csv_root``, each date's latest run only, into a new table."""
    out_table = out_table or os.path.join(work_folder(spark, "load_daily_csv"), "daily_manifest")
    rows = read_csv_manifests(spark, csv_root, prefix, DAILY_COLUMNS)
    rows.write.parquet(out_table)
    return spark.read.schema(rows.schema).parquet(out_table)


# --- audits -----------------------------------------------------------------------


def unrecorded_calls(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    return audits.unrecorded_calls(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "recordings"), days)


def orphan_recordings(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    return audits.orphan_recordings(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "recordings"), days)


def recording_own_call(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every recording with the one call it belongs to."""
    return own_calls(_table(spark, tables_dir, "recordings"), _table(spark, tables_dir, "calls"))


def recording_catalogue(spark: SparkSession, tables_dir, out_table: str | None = None) -> DataFrame:
    """Write one table of all recordings, each once with its own call and every detail of the manifests, and return it."""
    df = recording_plans.recording_catalogue(_tables(spark, tables_dir, TABLE_NAMES))
    out_table = out_table or os.path.join(work_folder(spark, "recording_catalogue"), "recordings")
    df.write.parquet(out_table)
    return spark.read.schema(df.schema).parquet(out_table)


def recording_reconciliation(spark: SparkSession, tables_dir) -> DataFrame:
    """Every recording with its number of rows in each manifest, and why it has none."""
    return recording_plans.recording_reconciliation(_tables(spark, tables_dir, TABLE_NAMES))


def mistyped_account_recordings(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """Recordings without a call, with the unrecorded calls whose account is one typing slip away."""
    return recording_plans.mistyped_account_recordings(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "recordings"), days)


def midnight_lost_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.midnight_lost_pairs(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "recordings"))


def recording_lag_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.recording_lag_histogram(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "recordings"))


def unmatchable_rows(spark: SparkSession, tables_dir: str, out_table: str | None = None) -> DataFrame:
    """Quarantine rows that can never pair into their own table (``out_table``) and return it.

    The inputs are only read."""
    df = audits.unmatchable_rows(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "recordings"))
    out_table = out_table or os.path.join(work_folder(spark, "unmatchable_rows"), "quarantine")
    quarantine(df, out_table)
    return spark.read.schema(df.schema).parquet(out_table)


def lookup_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls, agents, campaigns, dispositions = (
        _table(spark, tables_dir, n) for n in ("calls", "agents", "campaigns", "dispositions")
    )
    return audits.lookup_misses(calls, agents, campaigns, dispositions)


def repeated_call_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.repeated_call_rows(_table(spark, tables_dir, "calls"))


def crm_duplicate_phones(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.crm_duplicate_phones(_table(spark, tables_dir, "crm"))


def merchant_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return audits.merchant_conflicts(_table(spark, tables_dir, "merchant_history"))


# --- profiles ---------------------------------------------------------------------


def phone_history_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.phone_history_counts(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "language_history"))


def phone_format_misses(spark: SparkSession, tables_dir: str) -> DataFrame:
    calls, leads, crm = (_table(spark, tables_dir, n) for n in ("calls", "language_history", "crm"))
    return profiles.phone_format_misses(calls, leads, crm)


def top_fanout_phones(spark: SparkSession, tables_dir: str, k: int = 20) -> DataFrame:
    return profiles.top_fanout_phones(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "language_history"), k)


def account_merchant_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.account_merchant_fanout(_table(spark, tables_dir, "calls"), _table(spark, tables_dir, "merchant_history"))


def distinct_callers_per_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.distinct_callers_per_day(_table(spark, tables_dir, "calls"))


def approx_distinct_callers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_distinct_callers(_table(spark, tables_dir, "calls"))


def caller_summaries(spark: SparkSession, tables_dir: str, days: Iterable | None = None, out_root: str | None = None) -> DataFrame:
    """Store the calls and a sketch of the callers of ``days`` (every call day when None) in the
    versioned day table at ``out_root``, and return those of all its days."""
    table = _out(spark, out_root, "caller_summaries")
    calls = _table(spark, tables_dir, "calls")
    days = None if days is None else [as_date(d) for d in days]
    found = profiles.caller_summaries(calls if days is None else on_days(calls, "callstartdate", days))
    covered = volumes.call_days(calls).union(published_days(spark, table)) if days is None else spark.createDataFrame([(d,) for d in days], "report_day date")
    publish_days(found, covered, table)
    return read_published(spark, table, CALLER_SUMMARY)


def callers_in_period(spark: SparkSession, tables_dir: str, periods: Iterable | None = None, table: str | None = None) -> DataFrame:
    """Calls and estimated distinct callers of any periods, from stored daily summaries.

    ``periods`` are pairs of a first and a last day; without them, every stored day and the
    six before it make one. ``table`` is kept by :func:`caller_summaries`, and no call is
    read again; without one, the summaries of all days are stored first.
    """
    summaries = read_published(spark, table, CALLER_SUMMARY) if table else caller_summaries(spark, tables_dir)
    if periods is None:
        spans = summaries.select(F.date_sub("report_day", 6).alias("first_day"), F.col("report_day").alias("last_day"))
    else:
        spans = spark.createDataFrame([(as_date(a), as_date(b)) for a, b in periods], "first_day date, last_day date")
    return profiles.callers_in_periods(summaries, spans)


def approx_duration_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return profiles.approx_duration_quantiles(_table(spark, tables_dir, "calls"))


def approx_top_phones(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    return profiles.approx_top_phones(_table(spark, tables_dir, "calls"), k)


def peak_concurrent_calls(spark: SparkSession, tables_dir: str, days: Iterable | None = None) -> DataFrame:
    """The most calls running at once per day and campaign, and when."""
    return traffic.peak_concurrent_calls(_table(spark, tables_dir, "calls"), days)


def contact_sessions(spark: SparkSession, tables_dir: str, gap: dt.timedelta = dt.timedelta(hours=24)) -> DataFrame:
    """Each customer's calls grouped into contacts separated by ``gap`` or more."""
    return traffic.contact_sessions(_table(spark, tables_dir, "calls"), gap)


# --- volumes ----------------------------------------------------------------------


def manifest_row_counts(spark: SparkSession, tables_dir, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    return volumes.manifest_row_counts(_tables(spark, tables_dir, TABLE_NAMES), days, vendor)


def manifest_duplicate_rows(spark: SparkSession, tables_dir, day=DEFAULT_DAY, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    return volumes.manifest_duplicate_rows(_tables(spark, tables_dir, DAILY_TABLES), day, vendor)


def agent_day_counts(spark: SparkSession, tables_dir, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    return volumes.agent_day_counts(_tables(spark, tables_dir, DAILY_TABLES), days, vendor)


def campaign_day_counts(spark: SparkSession, tables_dir, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    return volumes.campaign_day_counts(_tables(spark, tables_dir, DAILY_TABLES), days, vendor)


def volume_totals(spark: SparkSession, tables_dir, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Daily manifest rows per report day, campaign and agent, with the totals over any of the three (NULL there)."""
    return volumes.volume_totals(_tables(spark, tables_dir, DAILY_TABLES), days, vendor)


def merchant_id_coverage(spark: SparkSession, tables_dir, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    return volumes.merchant_id_coverage(_tables(spark, tables_dir, MERCHANT_TABLES), days, vendor)


def manifest_run_diff(
    spark: SparkSession,
    tables_dir,
    day=DEFAULT_DAY,
    earlier_run="2024-01-15 18:00:00",
    vendor: str = DEFAULT_VENDOR,
    table: str | None = None,
) -> DataFrame:
    """Rows that the newest stored run of a day's daily manifest adds or loses against the run before.

    ``table`` is a day table as :func:`daily_manifest_backfill` keeps it, with two
    runs of the day or more. Without one, two runs are stored first: one that sees
    only what had started and been logged before ``earlier_run``, and a full one.
    """
    day = as_date(day)
    if table is None:
        table = work_folder(spark, "manifest_run_diff")
        tables = _tables(spark, tables_dir, DAILY_TABLES)
        for as_of in (earlier_run, None):
            rows = manifests.expand_weights(manifests.daily_weighted(tables, [day], vendor, as_of)).select("report_day", *DAILY_COLUMNS)
            publish_days(rows, spark.createDataFrame([(day,)], "report_day date"), table)
    runs = last_runs(spark, table, StructType([StructField(c, StringType()) for c in DAILY_COLUMNS]), day, 2)
    if len(runs) < 2:
        raise ValueError(f"{table} holds {len(runs)} run(s) of {day}; two are needed")
    return volumes.manifest_run_diff(runs[1], runs[0], DAILY_COLUMNS)


def manifest_as_known_at(spark: SparkSession, tables_dir, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Every daily manifest row there ever was, with the period in which a run would have listed it."""
    tables = _tables(spark, tables_dir, ("agents", "campaigns", "language_history"))
    changes = [_table(spark, tables_dir, name) for name in ("call_changes", "recording_changes")]
    return history.manifest_as_known_at(tables, *changes, vendor)


def manifest_changes(
    spark: SparkSession, tables_dir, since=DEFAULT_CHANGES[0], until=DEFAULT_CHANGES[1], vendor: str = DEFAULT_VENDOR
) -> DataFrame:
    """Rows that the daily manifests gain and lose from the changes logged after ``since``, up to ``until`` (None: all)."""
    tables = _tables(spark, tables_dir, ("agents", "campaigns", "language_history"))
    changes = [_table(spark, tables_dir, name) for name in ("call_changes", "recording_changes")]
    return history.manifest_changes(tables, *changes, since, until, vendor)


def phone_manifest_history(
    spark: SparkSession, tables_dir, phones: Iterable[str] | None = None, vendor: str = DEFAULT_VENDOR, table: str | None = None
) -> DataFrame:
    """All daily manifest rows of some phones, over all days: report_day and the manifest's columns.

    ``phones`` defaults to those of customers with an open ticket. ``table`` holds the manifest
    rows by phone; without one, they are first written to a new one.
    """
    schema = StructType([StructField("report_day", DateType()), *(StructField(c, StringType()) for c in DAILY_COLUMNS)])
    if table is None:
        table = os.path.join(work_folder(spark, "phone_manifest_history"), "by_phone")
        write_by_phone(manifests.daily_weighted(_tables(spark, tables_dir, DAILY_TABLES), None, vendor), table)
    rows = spark.read.schema(schema).parquet(table)
    if phones is not None:
        return rows.where(F.col(PHONE).isin(list(phones)))
    # Hashing the customers' phones spares the join from sorting all rows of a placeholder number in one task.
    waiting = _table(spark, tables_dir, "crm").where("status = 'OPEN'").select("phone1").hint("shuffle_hash")
    return rows.join(waiting, F.col(PHONE) == F.col("phone1"), "left_semi")


# --- streaming --------------------------------------------------------------------


def _static_tables(spark: SparkSession, tables_dir, names):
    return _tables(spark, tables_dir, [n for n in names if n not in ("calls", "recordings")])


def _streams(spark, calls_path, recordings_path, max_files_per_trigger):
    streams.prefer_rocksdb_state(spark)
    return (
        streams.read_stream(spark, calls_path, "calls", max_files_per_trigger),
        streams.read_stream(spark, recordings_path, "recordings", max_files_per_trigger),
    )


def streaming_daily_manifest(
    spark: SparkSession,
    tables_dir,
    calls_path: str | None = None,
    recordings_path: str | None = None,
    out_root: str | None = None,
    vendor: str = DEFAULT_VENDOR,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Catch up the continuous daily manifest table and return it.

    Calls and recordings stream from ``calls_path`` / ``recordings_path``
    (default: the tables folder's files); rows go to ``<out_root>/table``
    with progress in ``<out_root>/checkpoint``, so calling again with the
    same ``out_root`` resumes where the last run stopped.
    """
    out_root = _out(spark, out_root, "streaming_daily_manifest")
    calls, recs = _streams(
        spark, calls_path or table_path(tables_dir, "calls"), recordings_path or table_path(tables_dir, "recordings"),
        max_files_per_trigger,
    )
    tables = streams.with_streams(_static_tables(spark, tables_dir, DAILY_TABLES), calls, recs)
    table = os.path.join(out_root, "table")
    stream = streams.daily_manifest_stream(tables, vendor)
    q = streams.append_by_day(stream, table, os.path.join(out_root, "checkpoint"))
    q.awaitTermination()
    streams.release(tables)
    return read_days(spark, table, day_table_schema(stream)).select("report_day", *DAILY_COLUMNS)


def streaming_merchant_manifest(
    spark: SparkSession,
    tables_dir,
    calls_path: str | None = None,
    recordings_path: str | None = None,
    out_root: str | None = None,
    vendor: str = DEFAULT_VENDOR,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Catch up the continuous merchant manifest table and return it (see :func:`streaming_daily_manifest`)."""
    out_root = _out(spark, out_root, "streaming_merchant_manifest")
    calls, recs = _streams(
        spark, calls_path or table_path(tables_dir, "calls"), recordings_path or table_path(tables_dir, "recordings"),
        max_files_per_trigger,
    )
    tables = streams.with_streams(_static_tables(spark, tables_dir, MERCHANT_TABLES), calls, recs)
    table = os.path.join(out_root, "table")
    stream = streams.merchant_manifest_stream(tables, vendor)
    q = streams.append_by_day(stream, table, os.path.join(out_root, "checkpoint"))
    q.awaitTermination()
    streams.release(tables)
    return read_days(spark, table, day_table_schema(stream)).select("report_day", *MERCHANT_COLUMNS)


def streaming_disposition_manifest(
    spark: SparkSession,
    tables_dir,
    calls_path: str | None = None,
    recordings_path: str | None = None,
    out_root: str | None = None,
    vendor: str = DEFAULT_VENDOR,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Catch up the continuous disposition manifest table and return it (see :func:`streaming_daily_manifest`)."""
    out_root = _out(spark, out_root, "streaming_disposition_manifest")
    calls, recs = _streams(
        spark, calls_path or table_path(tables_dir, "calls"), recordings_path or table_path(tables_dir, "recordings"),
        max_files_per_trigger,
    )
    tables = streams.with_streams(_static_tables(spark, tables_dir, DISPOSITION_TABLES), calls, recs)
    table = os.path.join(out_root, "table")
    stream = streams.disposition_manifest_stream(tables, vendor)
    q = streams.append_by_day(stream, table, os.path.join(out_root, "checkpoint"))
    q.awaitTermination()
    streams.release(tables)
    return read_days(spark, table, day_table_schema(stream)).select(*[F.col(f"`{c}`") for c in stream.columns])


def streaming_call_counts(
    spark: SparkSession,
    tables_dir,
    calls_path: str | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Catch up the running calls-per-day-and-type counter and return the current counts."""
    out_root = _out(spark, out_root, "streaming_call_counts")
    streams.prefer_rocksdb_state(spark)
    calls = streams.read_stream(spark, calls_path or table_path(tables_dir, "calls"), "calls", max_files_per_trigger)
    table = os.path.join(out_root, "table")
    q = streams.write_call_counts(streams.call_counts_stream(calls), table, os.path.join(out_root, "checkpoint"))
    q.awaitTermination()
    return streams.read_call_counts(spark, table)


def call_log_sync(
    spark: SparkSession,
    tables_dir,
    changes_path: str | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Bring the copy of the live call table up to date from its change log and return the current calls.

    Calling again with the same ``out_root`` goes on where the last run stopped.
    """
    out_root = _out(spark, out_root, "call_log_sync")
    table = os.path.join(out_root, "table")
    changes = streams.read_stream(spark, changes_path or table_path(tables_dir, "call_changes"), "call_changes", max_files_per_trigger)
    call_log.append_changes(changes, table, os.path.join(out_root, "checkpoint")).awaitTermination()
    call_log.merge_changes(spark, table)
    return call_log.read_current_calls(spark, table)


def unrecorded_call_alerts(
    spark: SparkSession,
    tables_dir,
    wait: dt.timedelta = dt.timedelta(hours=1),
    calls_path: str | None = None,
    recordings_path: str | None = None,
    out_root: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Catch up the alerts for calls without a recording ``wait`` after their end, and return the open ones.

    Calling again with the same ``out_root`` goes on where the last run stopped.
    """
    out_root = _out(spark, out_root, "unrecorded_call_alerts")
    calls, recs = _streams(
        spark, calls_path or table_path(tables_dir, "calls"), recordings_path or table_path(tables_dir, "recordings"), max_files_per_trigger
    )
    table = os.path.join(out_root, "table")
    alerts.write_alerts(calls, recs, table, os.path.join(out_root, "checkpoint"), wait).awaitTermination()
    return alerts.current_alerts(spark, table)
