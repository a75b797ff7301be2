"""Reading CSV manifests back, as the manifest writer wrote them.

Each run has its own folder ``<prefix>_<yyyyMMdd>_<HHmmss>`` with one file:
comma separated, CRLF line ends, a header, minimal quoting. Quoted fields may
hold line breaks, which Spark's CSV reader handles only by reading a file in one
task. Here files are read in blocks, split at every CRLF, and lines are joined
again where a quote is still open.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

# A field and the comma after it; quotes inside a quoted field are doubled.
FIELD = r'("(?:[^"]*+"")*+[^"]*+"|[^",]*+),'


def latest_runs(spark: SparkSession, root: str, prefix: str) -> dict[str, str]:
    """The file of each date's latest run, by date (yyyyMMdd); files are only listed, not read."""
    files = spark.read.format("binaryFile").load(f"{root}/{prefix}_*").select("path")
    name = rf"/{re.escape(prefix)}_(\d{{8}})_(\d{{6}})/[^/]*$"
    runs = files.select("path", F.regexp_extract("path", name, 1).alias("day"), F.regexp_extract("path", name, 2).alias("time"))
    newest = runs.where("day != ''").groupBy("day").agg(F.max_by("path", "time").alias("path"))
    return {r.day: r.path for r in newest.collect()}


def _records(lines: DataFrame) -> DataFrame:
    """Whole records without the header (file, record), from lines with file, block, at and value."""
    quotes = F.length("value") - F.length(F.replace("value", F.lit('"'), F.lit("")))
    counted = lines.withColumn("quotes", quotes)
    earlier_blocks = Window.partitionBy("file").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = counted.groupBy("file", "block").agg(F.sum("quotes").alias("n"))
    blocks = blocks.select("file", "block", F.coalesce(F.sum("n").over(earlier_blocks), F.lit(0)).alias("before"))
    in_block = Window.partitionBy("file", "block").orderBy("at")
    placed = counted.select("*", F.row_number().over(in_block).alias("line"), F.sum("quotes").over(in_block).alias("here")).join(blocks, ["file", "block"])
    placed = placed.where("block > 0 or line > 1").withColumn("open", (F.col("before") + F.col("here")) % 2 == 1)
    starts = F.col("open") == (F.col("quotes") % 2 == 1)  # no quote was open before this line
    whole = placed.where(starts & ~F.col("open")).select("file", F.col("value").alias("record"))

    in_file = Window.partitionBy("file").orderBy("block", "at")
    broken = placed.where(~starts | F.col("open")).withColumn("nth", F.sum(starts.cast("long")).over(in_file))
    joined = broken.groupBy("file", "nth").agg(F.array_sort(F.collect_list(F.struct("block", "at", "value"))).alias("parts"))
    return whole.unionByName(joined.select("file", F.array_join("parts.value", "\r\n").alias("record")))


def _unquoted(field: Column) -> Column:
    inner = F.replace(F.substring(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"'))
    return F.when(field.startswith('"'), inner).otherwise(field)


def read_csv_manifests(spark: SparkSession, root: str, prefix: str, columns: Sequence[str]) -> DataFrame:
    """The records of each date's latest run under ``root``: report_day, then ``columns`` as text.

    ``report_day`` is the date in the folder's name. Fields come back exactly as
    they were before quoting, and empty ones are ''.
    """
    runs = latest_runs(spark, root, prefix)
    if not runs:
        return spark.createDataFrame([], "report_day date, " + ", ".join(f"`{c}` string" for c in columns))
    lines = spark.read.option("lineSep", "\r\n").text(sorted(runs.values())).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_block_start").alias("block"), F.monotonically_increasing_id().alias("at"), "value"
    )
    day = F.to_date(F.regexp_extract("file", r"_(\d{8})_\d{6}/[^/]*$", 1), "yyyyMMdd")
    fields = F.regexp_extract_all(F.concat("record", F.lit(",")), F.lit(FIELD), F.lit(1))
    split = _records(lines).select(day.alias("report_day"), fields.alias("fields"))
    return split.select("report_day", *(_unquoted(F.get("fields", F.lit(i))).alias(c) for i, c in enumerate(columns)))
