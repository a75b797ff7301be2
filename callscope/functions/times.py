"""Timestamp and report-day expressions.

Timestamps are zone-less (``timestamp_ntz``). Their texts are taken from the
value itself: ``date_format`` would read it in the session's time zone and move
times that a change to summer time skips.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def seconds_text(ts: Column) -> Column:
    """``yyyy-MM-dd HH:mm:ss``, the fraction dropped (never rounded); NULL stays NULL."""
    return F.substring_index(ts.cast("timestamp_ntz").cast("string"), ".", 1)


def full_text(ts: Column) -> Column:
    """As :func:`seconds_text`, plus ``.ffffff`` when the microseconds are not zero."""
    text = ts.cast("timestamp_ntz").cast("string")  # without the zeros at the end of a fraction
    fraction = F.rpad(F.substring_index(text, ".", -1), 6, "0")
    return F.when(text.contains("."), F.concat(seconds_text(ts), F.lit("."), fraction)).otherwise(text)


def day_stamp(day: Column) -> Column:
    """The report day as eight digits, ``yyyyMMdd`` (the manifests' ftpPath)."""
    return F.date_format(day, "yyyyMMdd")


def as_date(day: dt.date | str) -> dt.date:
    """Accept a ``date`` or an ISO ``yyyy-MM-dd`` string."""
    if isinstance(day, dt.datetime):
        return day.date()
    if isinstance(day, dt.date):
        return day
    return dt.date.fromisoformat(str(day))


def day_bounds(day: dt.date | str) -> tuple[dt.datetime, dt.datetime]:
    """Midnight of ``day`` and of the next day: the half-open report window."""
    d = as_date(day)
    start = dt.datetime.combine(d, dt.time())
    return start, start + dt.timedelta(days=1)


def report_day(as_of: dt.date | str | None = None, days_back: int = 0) -> dt.date:
    """The report day ``days_back`` days before ``as_of`` (today when omitted).

    The daily and merchant manifests report the run day (0); the disposition
    manifest reports the previous day (1).
    """
    base = as_date(as_of) if as_of is not None else dt.date.today()
    return base - dt.timedelta(days=days_back)


def ts_literal(value: dt.datetime | dt.date | str) -> Column:
    """A zone-less timestamp literal, built from text so no time zone applies."""
    if isinstance(value, str):
        value = dt.datetime.fromisoformat(value)
    elif not isinstance(value, dt.datetime):
        value = dt.datetime.combine(value, dt.time())
    return F.lit(value.isoformat(sep=" ")).cast("timestamp_ntz")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def hour_number(at: Column | str) -> Column:
    """Hours since 1970 of a zone-less timestamp, read as it is printed whatever the session's time zone."""
    return F.unix_date(F.to_date(at)) * 24 + F.hour(at)
