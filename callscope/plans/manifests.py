"""The three recording manifests.

Each manifest lists one report day's call recordings, one text row per
recording/call pair and per lookup match:

- daily:       inbound and outbound calls, with agent, campaign and the
               language lead-list match (``T1``)
- merchant:    every typed call except inbound, with agent and the merchant
               id found in ten prioritised merchant lead lists
- disposition: inbound and outbound calls of the day, with CRM ticket, call
               outcome, agent, campaign and lead-list match, in call order

Every manifest is first built *weighted*: one row per distinct printed row
of a pair plus a ``weight`` saying how many identical copies the joins
produce (lead-list matches only repeat rows). Counts, duplicate audits and
per-agent volumes aggregate the weights directly; the manifests themselves
expand them into rows at the very end. With ``counted`` a call stands for all its
recordings, for totals that don't ask for their names.

All manifest columns are non-null strings; NULL prints as ''.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.durations import clock, elapsed, elapsed_or_zero
from callscope.functions.text import (
    blank_ascii_long_number,
    blank_if_missing,
    call_direction,
    file_name,
    scrub_reference,
    ticket_fallback,
)
from callscope.functions.times import day_stamp, full_text, seconds_text
from callscope.operators.filters import INBOUND_OUTBOUND, not_of_type, of_types, on_days
from callscope.operators.layout import manifest_layout
from callscope.operators.joins import (
    WEIGHT,
    attach_agent,
    attach_campaign,
    attach_disposition,
    attach_history_weight,
    attach_merchant_weight,
    attach_ticket,
    expand_weights,
    recording_call_pairs,
    with_unit_weight,
)
from callscope.sources.tables import CallTables

DEFAULT_VENDOR = "VENDOR"

DAILY_COLUMNS: list[str] = [
    "ticketId", "ftpPath", "fileName", "key1", "vendor", "callType", "callDuration", "ANI",
    "CREATED", "agentID", "T1", "fileSize", "DNIS", "campaign", "midnumber",
]
MERCHANT_COLUMNS: list[str] = [
    "ticketId", "phonenumber", "ftpPath", "fileName", "key1", "vendor", "callType", "callDuration",
    "ANI", "CREATED", "agentID", "fileSize", "T1", "merchantid",
]
DISPOSITION_COLUMNS: list[str] = DAILY_COLUMNS + ["Disposition Type", "Disposition Name"]

# Hidden column carrying the raw call start, used to order the disposition manifest.
START = "_call_start"


def _match_keys(calls: DataFrame, days) -> DataFrame | None:
    """The calls of the days reported, or None when every day is.

    Lead and CRM tables are cut down to those days' phones and accounts by a
    semi-join before they are aggregated, so a run over a few days never
    aggregates whole lead lists.
    """
    if days is None:
        return None
    return on_days(calls, "callstartdate", days)


def _need_one(tables: CallTables, raw: str, aggregated: str) -> None:
    if getattr(tables, raw) is None and getattr(tables, aggregated) is None:
        raise ValueError(f"tables not loaded: {raw} (or its aggregate {aggregated})")


def _days(days: Iterable | None) -> list | None:
    return None if days is None else list(days)


def daily_weighted(
    tables: CallTables,
    days: Iterable | None = None,
    vendor: str = DEFAULT_VENDOR,
    as_of=None,
    types=INBOUND_OUTBOUND,
    counted: bool = False,
) -> DataFrame:
    """report_day, the daily manifest columns and ``weight``; all days when ``days`` is None."""
    tables.need("calls", "recordings", "agents", "campaigns")
    _need_one(tables, "language_history", "history_counts")
    days = _days(days)
    calls = of_types(tables.calls, types)
    pairs = recording_call_pairs(calls, tables.recordings, days, as_of, counted)
    return daily_rows(with_unit_weight(pairs), tables, vendor, _match_keys(calls, days))


def daily_rows(
    pairs: DataFrame, tables: CallTables, vendor: str = DEFAULT_VENDOR, keys: DataFrame | None = None, keep: Iterable[str] = ("report_day",)
) -> DataFrame:
    """The daily manifest columns of weighted recording/call pairs, after the columns in ``keep``.

    ``keys`` are the calls whose phones the lead lists are cut down to, if any.
    """
    rows = attach_agent(pairs, tables.agents)
    rows = attach_campaign(rows, tables.campaigns)
    rows = attach_history_weight(rows, tables.language_history, keys=keys, counts=tables.history_counts)
    b = blank_if_missing
    fields = {
        "ticketId": b(F.col("uniqueid")),
        "ftpPath": day_stamp(F.col("report_day")),
        "fileName": file_name(F.col("recfilename")),
        "key1": b(F.col("accountcode")),
        "vendor": F.lit(vendor),
        "callType": b(call_direction(F.col("calltype"))),
        "callDuration": elapsed(F.col("callduration")),
        "ANI": b(F.col("phonenumber")),
        "CREATED": b(full_text(F.col("callstartdate"))),
        "agentID": b(F.col("agent_name")),
        "T1": b(F.col("T1")),
        "DNIS": b(F.col("dnis")),
        "campaign": b(F.col("campaign_name")),
    }
    return manifest_layout(rows, DAILY_COLUMNS, fields, keep=tuple(keep), extra=[F.col(WEIGHT)])


def merchant_weighted(
    tables: CallTables,
    days: Iterable | None = None,
    vendor: str = DEFAULT_VENDOR,
    as_of=None,
    counted: bool = False,
) -> DataFrame:
    """report_day, the merchant manifest columns and ``weight``; all days when ``days`` is None."""
    tables.need("calls", "recordings", "agents")
    _need_one(tables, "merchant_history", "merchant_weights")
    days = _days(days)
    calls = not_of_type(tables.calls, "IN")
    pairs = recording_call_pairs(calls, tables.recordings, days, as_of, counted)
    rows = with_unit_weight(pairs)
    rows = attach_agent(rows, tables.agents)
    rows = attach_merchant_weight(
        rows, tables.merchant_history, keys=_match_keys(calls, days), weights=tables.merchant_weights
    )
    b = blank_if_missing
    fields = {
        "ticketId": b(F.col("uniqueid")),
        "phonenumber": b(F.col("phonenumber")),
        "ftpPath": day_stamp(F.col("report_day")),
        "fileName": file_name(F.col("recfilename")),
        "key1": b(F.col("accountcode")),
        "vendor": F.lit(vendor),
        "callType": b(call_direction(F.col("calltype"))),
        "callDuration": elapsed_or_zero(F.col("callduration")),
        "ANI": b(F.col("phonenumber")),
        "CREATED": b(seconds_text(F.col("callstartdate"))),
        "agentID": b(F.col("agent_name")),
        "merchantid": b(F.col("merchantid")),
    }
    return manifest_layout(rows, MERCHANT_COLUMNS, fields, keep=("report_day",), extra=[F.col(WEIGHT)])


def disposition_weighted(
    tables: CallTables,
    days: Iterable | None = None,
    vendor: str = DEFAULT_VENDOR,
    as_of=None,
    counted: bool = False,
) -> DataFrame:
    """report_day, the disposition manifest columns, the raw call start and ``weight``."""
    tables.need("calls", "recordings", "agents", "campaigns", "dispositions")
    _need_one(tables, "crm", "phone_tickets")
    _need_one(tables, "language_history", "history_counts")
    days = _days(days)
    calls = of_types(tables.calls, INBOUND_OUTBOUND)
    pairs = recording_call_pairs(calls, tables.recordings, days, as_of, counted)
    keys = _match_keys(calls, days)
    rows = with_unit_weight(pairs)
    rows = attach_ticket(rows, tables.crm, keys=keys, tickets=tables.phone_tickets)
    rows = attach_disposition(rows, tables.dispositions)
    rows = attach_agent(rows, tables.agents)
    rows = attach_campaign(rows, tables.campaigns)
    rows = attach_history_weight(rows, tables.language_history, keys=keys, counts=tables.history_counts)
    b = blank_if_missing
    ticket = scrub_reference(blank_ascii_long_number(ticket_fallback(F.col("crm_ticket"), F.col("uniqueid"))))
    fields = {
        "ticketId": ticket,
        "ftpPath": day_stamp(F.col("report_day")),
        "fileName": file_name(F.col("recfilename")),
        "key1": b(F.col("accountcode")),
        "vendor": F.lit(vendor),
        "callType": b(call_direction(F.col("calltype"))),
        "callDuration": clock(F.col("callduration")),
        "ANI": b(F.col("phonenumber")),
        "CREATED": b(seconds_text(F.col("callstartdate"))),
        "agentID": b(F.col("agent_name")),
        "T1": b(F.col("T1")),
        "DNIS": b(F.col("dnis")),
        "campaign": b(F.col("campaign_name")),
        "Disposition Type": b(F.col("disposition_type")),
        "Disposition Name": b(F.col("disposition_name")),
    }
    extra = [F.col("callstartdate").alias(START), F.col(WEIGHT)]
    return manifest_layout(rows, DISPOSITION_COLUMNS, fields, keep=("report_day",), extra=extra)


def daily_manifest(tables: CallTables, day, vendor: str = DEFAULT_VENDOR, as_of=None) -> DataFrame:
    """One report day's daily manifest rows (any order)."""
    return expand_weights(daily_weighted(tables, [day], vendor, as_of)).select(*DAILY_COLUMNS)


def merchant_manifest(tables: CallTables, day, vendor: str = DEFAULT_VENDOR, as_of=None) -> DataFrame:
    """One report day's merchant manifest rows (any order)."""
    return expand_weights(merchant_weighted(tables, [day], vendor, as_of)).select(*MERCHANT_COLUMNS)


def disposition_order(df: DataFrame) -> list:
    """Call start first; the printed columns break ties so the order is repeatable."""
    return [F.col(START).asc_nulls_last()] + [F.col(f"`{c}`") for c in DISPOSITION_COLUMNS]


def disposition_manifest(tables: CallTables, day, vendor: str = DEFAULT_VENDOR, as_of=None) -> DataFrame:
    """One report day's disposition manifest, ordered by call start.

    The weighted rows are sorted and then expanded: expansion is row-local
    and keeps the order, and the sort moves one row per distinct printed row
    instead of every copy.
    """
    rows = disposition_weighted(tables, [day], vendor, as_of)
    ordered = rows.orderBy(*disposition_order(rows))
    return expand_weights(ordered).select(*[F.col(f"`{c}`") for c in DISPOSITION_COLUMNS])


def daily_backfill(tables: CallTables, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """The daily manifest of every day in ``days`` (all days when None), with report_day first."""
    return expand_weights(daily_weighted(tables, days, vendor)).select("report_day", *DAILY_COLUMNS)


def merchant_backfill(tables: CallTables, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """The merchant manifest of every day in ``days`` (all days when None), with report_day first."""
    return expand_weights(merchant_weighted(tables, days, vendor)).select("report_day", *MERCHANT_COLUMNS)


def disposition_backfill(tables: CallTables, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """The disposition manifest of every day in ``days``, with report_day first (unordered)."""
    rows = expand_weights(disposition_weighted(tables, days, vendor))
    return rows.select("report_day", *[F.col(f"`{c}`") for c in DISPOSITION_COLUMNS])
