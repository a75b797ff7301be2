"""Manifest volumes: row counts, repeated rows and per-agent or per-campaign totals.

All of these aggregate the weighted manifests (one row per distinct printed
row and pair, plus how many copies it stands for), so fan-out is counted
without ever being generated.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from callscope.operators.filters import on_days
from callscope.operators.joins import WEIGHT
from callscope.operators.reduce import duplicates
from callscope.plans.manifests import (
    DAILY_COLUMNS,
    DEFAULT_VENDOR,
    daily_weighted,
    disposition_weighted,
    merchant_weighted,
)
from callscope.sources.tables import CallTables

REPORTS: tuple[str, ...] = ("daily", "merchant", "disposition")


def call_days(calls: DataFrame, days: Iterable | None = None) -> DataFrame:
    """Distinct calendar days on which some call starts (``report_day``), optionally limited to ``days``."""
    c = calls.where(F.col("callstartdate").isNotNull())
    if days is not None:
        c = on_days(c, "callstartdate", list(days))
    return c.select(F.to_date("callstartdate").alias("report_day")).distinct()


def _rows_per_day(weighted: DataFrame) -> DataFrame:
    return weighted.groupBy("report_day").agg(F.sum(WEIGHT).cast("long").alias("rows"))


def manifest_row_counts(tables: CallTables, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Rows each manifest exports per report day: three rows per day, 0 when a day has none."""
    days = None if days is None else list(days)
    counts = [
        _rows_per_day(daily_weighted(tables, days, vendor, counted=True)).withColumn("report", F.lit("daily")),
        _rows_per_day(merchant_weighted(tables, days, vendor, counted=True)).withColumn("report", F.lit("merchant")),
        _rows_per_day(disposition_weighted(tables, days, vendor, counted=True)).withColumn("report", F.lit("disposition")),
    ]
    counted = counts[0].unionByName(counts[1]).unionByName(counts[2])
    grid = call_days(tables.calls, days).select(
        F.explode(F.array(*[F.lit(r) for r in REPORTS])).alias("report"), "report_day"
    )
    out = grid.join(counted, ["report", "report_day"], "left")
    return out.select("report", "report_day", F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"))


def manifest_duplicate_rows(tables: CallTables, day, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Identical rows of one day's daily manifest with how often each occurs (two or more)."""
    weighted = daily_weighted(tables, [day], vendor)
    return duplicates(weighted, DAILY_COLUMNS, copies="copies", weight=WEIGHT)


def _volume_by(tables: CallTables, column: str, days, vendor: str) -> DataFrame:
    weighted = daily_weighted(tables, None if days is None else list(days), vendor, counted=True)
    return weighted.groupBy("report_day", column).agg(F.sum(WEIGHT).cast("long").alias("rows"))


def agent_day_counts(tables: CallTables, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Daily manifest rows per report day and printed agent name."""
    return _volume_by(tables, "agentID", days, vendor)


def campaign_day_counts(tables: CallTables, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Daily manifest rows per report day and printed campaign."""
    return _volume_by(tables, "campaign", days, vendor)


def volume_totals(tables: CallTables, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Daily manifest rows per report day, campaign and agent, with the totals over any of the three.

    Output: report_day, campaign, agentID, rows. NULL stands for all days, campaigns or
    agents; a missing name is '', as the manifest prints it. The rows are counted per day,
    campaign and agent first, so the totals add up these counts only.
    """
    weighted = daily_weighted(tables, None if days is None else list(days), vendor, counted=True)
    counts = weighted.groupBy("report_day", "campaign", "agentID").agg(F.sum(WEIGHT).alias("rows"))
    return counts.cube("report_day", "campaign", "agentID").agg(F.sum("rows").cast("long").alias("rows"))


def merchant_id_coverage(tables: CallTables, days: Iterable | None = None, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Per call day: merchant manifest rows and those carrying a merchant id (0 and 0 for empty days)."""
    days = None if days is None else list(days)
    weighted = merchant_weighted(tables, days, vendor, counted=True)
    per_day = weighted.groupBy("report_day").agg(
        F.sum(WEIGHT).alias("rows"),
        F.sum(F.when(F.col("merchantid") != F.lit(""), F.col(WEIGHT)).otherwise(F.lit(0))).alias("with_merchant"),
    )
    out = call_days(tables.calls, days).join(per_day, "report_day", "left")
    return out.select(
        "report_day",
        F.coalesce(F.col("rows"), F.lit(0)).cast("long").alias("rows"),
        F.coalesce(F.col("with_merchant"), F.lit(0)).cast("long").alias("with_merchant"),
    )


def manifest_run_diff(earlier: DataFrame, later: DataFrame, columns: Iterable[str] | None = None) -> DataFrame:
    """Rows a later run of a manifest adds or loses against an earlier run (as multisets).

    Output: change ('added' or 'lost'), the manifest columns, and copies =
    how many more (or fewer) copies of that row the later run holds. Both runs
    are counted together in one aggregation, so repeated rows combine before
    they are shuffled.
    """
    cols = [F.col(f"`{c}`") for c in columns or earlier.columns]
    both = later.select(*cols, F.lit(1).alias(WEIGHT)).unionByName(earlier.select(*cols, F.lit(-1).alias(WEIGHT)))
    return net_changes(both)


def net_changes(rows: DataFrame) -> DataFrame:
    """What is left of rows gained (positive ``weight``) and lost (negative): change, the rows' columns, copies."""
    cols = [F.col(f"`{c}`") for c in rows.columns if c != WEIGHT]
    changed = rows.groupBy(*cols).agg(F.sum(WEIGHT).alias("_copies")).where("_copies != 0")
    change = F.when(F.col("_copies") > 0, F.lit("added")).otherwise(F.lit("lost"))
    return changed.select(change.alias("change"), *cols, F.abs("_copies").cast("long").alias("copies"))
