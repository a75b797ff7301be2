"""Per-row renderings of single columns, exactly as the manifests print them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.functions.durations import clock, elapsed, elapsed_or_zero
from callscope.functions.text import call_direction, file_name, scrub_reference
from callscope.functions.times import full_text, seconds_text


def call_directions(calls: DataFrame) -> DataFrame:
    """calltype and the direction word printed for it (callType)."""
    return calls.select(F.col("calltype"), call_direction(F.col("calltype")).alias("callType"))


def call_duration_texts(calls: DataFrame) -> DataFrame:
    """callduration in the three manifest formats: elapsed, elapsed_or_zero, clock."""
    d = F.col("callduration")
    return calls.select(
        d.alias("callduration"),
        elapsed(d).alias("elapsed"),
        elapsed_or_zero(d).alias("elapsed_or_zero"),
        clock(d).alias("clock"),
    )


def start_time_texts(calls: DataFrame) -> DataFrame:
    """callstartdate to the second and with microseconds."""
    ts = F.col("callstartdate")
    return calls.select(ts, seconds_text(ts).alias("seconds_text"), full_text(ts).alias("full_text"))


def recording_file_names(recordings: DataFrame) -> DataFrame:
    """recfilename and its file-name part."""
    return recordings.select(F.col("recfilename"), file_name(F.col("recfilename")).alias("fileName"))


def call_id_scrub(calls: DataFrame) -> DataFrame:
    """uniqueid and its cleaned form (stripped; bare long numbers blanked)."""
    return calls.select(F.col("uniqueid"), scrub_reference(F.col("uniqueid")).alias("id_clean"))


def crm_ticket_scrub(crm: DataFrame) -> DataFrame:
    """phone1, ticketid and the cleaned ticket."""
    return crm.select("phone1", "ticketid", scrub_reference(F.col("ticketid")).alias("ticket_clean"))
