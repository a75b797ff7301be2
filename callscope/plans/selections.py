"""Whole-table selections: the filters and the ordering the manifests start from."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.filters import INBOUND_OUTBOUND, in_time_range, not_of_type, of_types, on_day
from callscope.sources.tables import CALL_COLUMNS


def calls_on_day(calls: DataFrame, day) -> DataFrame:
    """Calls that started on ``day`` (half-open midnight-to-midnight window)."""
    return on_day(calls, "callstartdate", day)


def recordings_in_range(recordings: DataFrame, start, end) -> DataFrame:
    """Recording-log rows with ``start <= eventdate < end``."""
    return in_time_range(recordings, "eventdate", start, end)


def calls_of_types(calls: DataFrame, types: Sequence[str] = INBOUND_OUTBOUND) -> DataFrame:
    """Calls whose type is exactly one of ``types``."""
    return of_types(calls, types)


def calls_not_inbound(calls: DataFrame) -> DataFrame:
    """Calls of any non-NULL type except exactly ``IN``."""
    return not_of_type(calls, "IN")


def calls_by_start(calls: DataFrame) -> DataFrame:
    """All calls in ascending call start, NULL starts last.

    The sort is a range-partitioned shuffle followed by per-partition sorts,
    so it scales with the cluster; the remaining columns break ties so the
    order is repeatable.
    """
    order = [F.col("callstartdate").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in CALL_COLUMNS if c != "callstartdate"]
    return calls.orderBy(*order)
