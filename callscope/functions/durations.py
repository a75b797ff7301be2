"""Call duration renderings.

The manifests print durations in three different ways; each is an integer
expression over whole seconds followed by one ``format_string``. Division
rounds toward negative infinity, so negative durations borrow from the next
larger unit (-1 second is ``-1 day, 23:59:59`` or ``-1:59:59``).
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400
SECONDS_PER_HOUR = 3600

ZERO_CLOCK = "00:00:00"


def _floor_div(a: Column, n: int) -> Column:
    """Integer division rounding toward negative infinity (exact for bigint)."""
    return F.call_function("div", a - F.pmod(a, F.lit(n)), F.lit(n))


def _hms(seconds_in_day: Column, hour_format: str) -> Column:
    hours = F.call_function("div", seconds_in_day, F.lit(SECONDS_PER_HOUR))
    minutes = F.call_function("div", F.pmod(seconds_in_day, F.lit(SECONDS_PER_HOUR)), F.lit(60))
    secs = F.pmod(seconds_in_day, F.lit(60))
    return F.format_string(f"{hour_format}:%02d:%02d", hours, minutes, secs)


def elapsed(seconds: Column) -> Column:
    """``H:MM:SS`` with a ``N day, `` / ``N days, `` prefix beyond a day; NULL gives 00:00:00.

    0 gives ``0:00:00``, 86400 gives ``1 day, 0:00:00`` and -1 gives
    ``-1 day, 23:59:59``.
    """
    s = seconds.cast("long")
    days = _floor_div(s, SECONDS_PER_DAY)
    rest = F.pmod(s, F.lit(SECONDS_PER_DAY))
    prefix = (
        F.when(days == 0, F.lit(""))
        .when(F.abs(days) == 1, F.concat(days.cast("string"), F.lit(" day, ")))
        .otherwise(F.concat(days.cast("string"), F.lit(" days, ")))
    )
    return F.when(s.isNull(), F.lit(ZERO_CLOCK)).otherwise(F.concat(prefix, _hms(rest, "%d")))


def elapsed_or_zero(seconds: Column) -> Column:
    """As :func:`elapsed`, but a zero duration also gives ``00:00:00``."""
    s = seconds.cast("long")
    return F.when(s.isNull() | (s == 0), F.lit(ZERO_CLOCK)).otherwise(elapsed(s))


def clock(seconds: Column) -> Column:
    """``HH:MM:SS`` with unbounded hours: 90061 gives 25:01:01, -1 gives -1:59:59.

    NULL gives ``00:00:00``.
    """
    s = seconds.cast("long")
    hours = _floor_div(s, SECONDS_PER_HOUR)
    rest = F.pmod(s, F.lit(SECONDS_PER_HOUR))
    minutes = F.call_function("div", rest, F.lit(60))
    secs = F.pmod(rest, F.lit(60))
    text = F.format_string("%02d:%02d:%02d", hours, minutes, secs)
    return F.when(s.isNull(), F.lit(ZERO_CLOCK)).otherwise(text)


def clock_from_text(value: Column) -> Column:
    """:func:`clock` for durations stored as text or decimals.

    The value is read as a number and truncated toward zero; text that is not
    a finite number renders as ``00:00:00``.
    """
    as_double = value.cast("string").try_cast("double")
    finite = F.when(F.isnan(as_double) | (F.abs(as_double) == F.lit(float("inf"))), F.lit(None)).otherwise(as_double)
    return clock(finite.try_cast("long"))
