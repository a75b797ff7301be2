"""The CSV manifest writer.

Recipients load one UTF-8 CSV file per run in a fixed dialect: comma
separated, CRLF line ends, a header naming the manifest columns, minimal
quoting (a field with a comma, double quote, CR or LF is quoted and its quotes
doubled; everything else, spaces included, is written as is) and '' for
NULL. Spark's own CSV writer trims, escapes and rewrites line breaks
differently, so each record is rendered with column expressions and written
as text.

Every run writes into its own folder ``<prefix>_<yyyyMMdd>_<HHmmss>``; the
write fails rather than overwrite an earlier run.

Scale: rendering, joins and (for ordered manifests) the sort run on all
executors. Only the final write of the single file runs in one task, and it
receives rows already in order, so it streams them out.
"""

from __future__ import annotations

import datetime as dt
import logging
import os
import re
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from callscope.functions.text import csv_record
from callscope.operators.reduce import observe_rows

log = logging.getLogger(__name__)

LINE_END = "\r\n"

_NEEDS_QUOTES = re.compile(r'[,"\r\n]')


def header_record(columns: Sequence[str]) -> str:
    """The header line (without line end), quoted by the same rule as the data."""
    out = []
    for c in columns:
        out.append('"' + c.replace('"', '""') + '"' if _NEEDS_QUOTES.search(c) else c)
    return ",".join(out)


def run_folder(root: str, prefix: str, day: dt.date, run_at: dt.datetime) -> str:
    """``<root>/<prefix>_<day as yyyyMMdd>_<run time HHmmss>``."""
    return os.path.join(root, f"{prefix}_{day:%Y%m%d}_{run_at:%H%M%S}")


@dataclass(frozen=True)
class CsvRun:
    """Outcome of one manifest export."""

    folder: str
    rows: int
    records: DataFrame


def number_rows(df: DataFrame, order: Sequence[Column], start: int = 1, name: str = "line_no") -> DataFrame:
    """Consecutive numbers following ``order``, computed without a single-task sort.

    The rows are range-partitioned and sorted per partition, then saved with
    a reliable checkpoint so partition contents and ids stay fixed. The size
    of every partition (one row per partition, a bounded table) gives each
    partition its first number, which is broadcast back.
    """
    ranged = df.repartitionByRange(*order).sortWithinPartitions(*order)
    tagged = ranged.select(
        "*", F.spark_partition_id().alias("_pid"), F.monotonically_increasing_id().alias("_mid")
    ).checkpoint(eager=True)
    sizes = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    before = F.sum("_n").over(Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1))
    offsets = sizes.select("_pid", F.coalesce(before, F.lit(0)).alias("_off"))
    local = F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33)
    numbered = tagged.join(F.broadcast(offsets), "_pid")
    return numbered.withColumn(name, (F.col("_off") + local + F.lit(start)).cast("long")).drop("_pid", "_mid", "_off")


def write_manifest_csv(
    df: DataFrame,
    columns: Sequence[str],
    folder: str,
    order_keys: Sequence[Column] | None = None,
) -> CsvRun:
    """Write ``df``'s ``columns`` as one CSV file in ``folder`` and report the row count.

    With ``order_keys`` (ascending, NULLs last; the record text breaks ties)
    the records follow that order and carry ``line_no``, 0 for the header;
    otherwise records come in any order after the header. Returns the folder,
    the number of data rows and the written records (``line_no``, ``record``).
    """
    spark = df.sparkSession
    record = csv_record(*[F.col(f"`{c}`") for c in columns]).alias("record")
    if order_keys is None:
        # Kept once, so the records returned are those written.
        body = df.select(record, F.lit(1).cast("long").alias("line_no")).checkpoint(eager=True)
    else:
        keyed = df.select(record, *[k.alias(f"_k{i}") for i, k in enumerate(order_keys)])
        sort = [F.col(f"_k{i}").asc_nulls_last() for i in range(len(order_keys))] + [F.col("record")]
        body = number_rows(keyed, sort).select("record", "line_no")
    header = spark.createDataFrame([(header_record(columns), 0)], "record string, line_no long")
    lines = header.unionByName(body)
    single = lines.repartition(1).sortWithinPartitions("line_no").select("record")
    counted, obs = observe_rows(single)
    counted.write.mode("errorifexists").option("lineSep", LINE_END).option("encoding", "UTF-8").text(folder)
    rows = int(obs.get["rows"]) - 1
    log.info("wrote %d manifest rows to %s", rows, folder)
    return CsvRun(folder=folder, rows=rows, records=lines.select("line_no", "record"))
