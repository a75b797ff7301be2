"""Row filters on calls and recordings.

Day and time filters are written as ranges on the raw timestamp column so
they reach the Parquet reader as pushed filters (row-group skipping) and,
when a table is stored by day, prune partitions.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.times import as_date, date_literal, day_bounds, ts_literal

INBOUND_OUTBOUND: tuple[str, ...] = ("IN", "OUT")


def in_time_range(df: DataFrame, ts: str, start, end) -> DataFrame:
    """Rows with ``start <= ts < end``; NULL timestamps never qualify."""
    return df.where((F.col(ts) >= ts_literal(start)) & (F.col(ts) < ts_literal(end)))


def on_day(df: DataFrame, ts: str, day) -> DataFrame:
    """Rows whose timestamp falls on ``day`` (midnight belongs to the day it starts)."""
    start, end = day_bounds(day)
    return in_time_range(df, ts, start, end)


def on_days(df: DataFrame, ts: str, days: Iterable) -> DataFrame:
    """Rows whose timestamp falls on one of ``days``.

    The covering range is pushed to the scan; the exact day set is then
    checked on the calendar date.
    """
    wanted = sorted({as_date(d) for d in days})
    if not wanted:
        return df.where(F.lit(False))
    if len(wanted) == 1:
        return on_day(df, ts, wanted[0])
    start, _ = day_bounds(wanted[0])
    _, end = day_bounds(wanted[-1])
    ranged = in_time_range(df, ts, start, end)
    if (wanted[-1] - wanted[0]).days + 1 == len(wanted):
        return ranged
    return ranged.where(F.to_date(F.col(ts)).isin([date_literal(d) for d in wanted]))


def of_types(df: DataFrame, types: Sequence[str] = INBOUND_OUTBOUND, column: str = "calltype") -> DataFrame:
    """Rows whose type equals one of ``types`` exactly (case and spaces matter)."""
    return df.where(F.col(column).isin(list(types)))


def not_of_type(df: DataFrame, excluded: str = "IN", column: str = "calltype") -> DataFrame:
    """Rows with a non-NULL type other than ``excluded`` (exact comparison)."""
    return df.where(F.col(column) != F.lit(excluded))
