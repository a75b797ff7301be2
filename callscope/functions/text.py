"""Text column expressions used by the manifests.

All functions take and return ``Column`` objects and compile to built-in
Spark expressions, so they stay inside whole-stage code generation.
"""

from __future__ import annotations

import sys

from pyspark.sql import Column
from pyspark.sql import functions as F


def _code_point_ranges(predicate) -> list[tuple[int, int]]:
    ranges: list[tuple[int, int]] = []
    start = None
    for cp in range(sys.maxunicode + 1):
        if predicate(chr(cp)):
            if start is None:
                start = cp
            end = cp
        elif start is not None:
            ranges.append((start, end))
            start = None
    if start is not None:
        ranges.append((start, end))
    return ranges


def _java_class(ranges: list[tuple[int, int]]) -> str:
    parts = []
    for lo, hi in ranges:
        parts.append(f"\\x{{{lo:x}}}" if lo == hi else f"\\x{{{lo:x}}}-\\x{{{hi:x}}}")
    return "[" + "".join(parts) + "]"


# The white space the reports strip from ticket references: exactly the
# characters for which Python's str.isspace() is true (29 code points).
WHITESPACE = "".join(chr(cp) for lo, hi in _code_point_ranges(str.isspace) for cp in range(lo, hi + 1))

# Characters counted as digits when deciding whether a reference is a bare
# long number: exactly those for which Python's str.isdigit() is true, which
# covers every script's decimal digits plus superscripts and similar.
DIGIT_CLASS = _java_class(_code_point_ranges(str.isdigit))

# Ten or more digits and nothing else (any script); \z anchors at the true end.
LONG_NUMBER = f"^{DIGIT_CLASS}{{10,}}\\z"

# The same test restricted to ASCII digits, as the database query applies it.
LONG_ASCII_NUMBER = "^[0-9]{10,}\\z"

# Characters that force a CSV field to be quoted.
CSV_SPECIAL = '[,"\\r\\n]'


def file_name(path: Column) -> Column:
    """Text after the last ``/``; a folder path ending in ``/``, '' and NULL give ''."""
    return F.coalesce(F.substring_index(path, "/", -1), F.lit(""))


def call_direction(calltype: Column) -> Column:
    """``OUT`` reads ``OUTBOUND``, ``IN`` reads ``INBOUND``; anything else is unchanged."""
    return (
        F.when(calltype == F.lit("OUT"), F.lit("OUTBOUND"))
        .when(calltype == F.lit("IN"), F.lit("INBOUND"))
        .otherwise(calltype)
    )


def ticket_fallback(ticket: Column, call_id: Column) -> Column:
    """The CRM ticket when there is one, else the call id, both as text."""
    return F.coalesce(ticket.cast("string"), call_id.cast("string"))


def blank_ascii_long_number(c: Column) -> Column:
    """Ten or more ASCII digits and nothing else become ''; other values pass."""
    return F.when(c.rlike(LONG_ASCII_NUMBER), F.lit("")).otherwise(c)


def strip_whitespace(c: Column) -> Column:
    """Remove white space (tabs, no-break spaces and the like) from both ends."""
    return F.btrim(c, F.lit(WHITESPACE))


def scrub_reference(c: Column) -> Column:
    """Clean a ticket or call id for the disposition manifest.

    White space is stripped from both ends; NULL, or a value made only of ten
    or more digits in any script (a phone or account number rather than a
    ticket), becomes ''. Everything else is returned stripped.
    """
    stripped = strip_whitespace(c.cast("string"))
    return F.when(stripped.isNull() | stripped.rlike(LONG_NUMBER), F.lit("")).otherwise(stripped)


def blank_if_missing(c: Column) -> Column:
    """NULL becomes ''; every manifest column is a non-null string."""
    return F.coalesce(c.cast("string"), F.lit(""))


def csv_field(c: Column) -> Column:
    """One CSV field in minimal quoting: quoted, inner quotes doubled, only when needed."""
    text = blank_if_missing(c)
    quoted = F.concat(F.lit('"'), F.regexp_replace(text, '"', '""'), F.lit('"'))
    return F.when(text.rlike(CSV_SPECIAL), quoted).otherwise(text)


def csv_record(*cols: Column) -> Column:
    """Join fields into one CSV record (without the line ending)."""
    return F.concat_ws(",", *[csv_field(c) for c in cols])
