"""Column expressions used by the manifests (all built-in Spark functions)."""

from callscope.functions.durations import clock, clock_from_text, elapsed, elapsed_or_zero
from callscope.functions.text import (
    blank_ascii_long_number,
    blank_if_missing,
    call_direction,
    csv_field,
    csv_record,
    file_name,
    scrub_reference,
    strip_whitespace,
    ticket_fallback,
)
from callscope.functions.times import day_bounds, day_stamp, full_text, report_day, seconds_text

__all__ = [
    "blank_ascii_long_number",
    "blank_if_missing",
    "call_direction",
    "clock",
    "clock_from_text",
    "csv_field",
    "csv_record",
    "day_bounds",
    "day_stamp",
    "elapsed",
    "elapsed_or_zero",
    "file_name",
    "full_text",
    "report_day",
    "scrub_reference",
    "seconds_text",
    "strip_whitespace",
    "ticket_fallback",
]
