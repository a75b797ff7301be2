"""Alerts for calls whose recording doesn't come in time, while calls and recordings stream in.

A call is due some time after its end. Once the recording log has reached that moment
without a recording of the call's account since its start, an alert is raised. A
recording delivered late withdraws it.

Each batch is stored first. It then looks only at calls that came due with it, at late
calls in it, and at open alerts of the accounts it has recordings of. What it decides is
appended to the alert log, numbered by batch; the newest entry of a call counts, so a
batch run twice after a failure changes nothing.

    <table>/calls/due_day=D/     distinct calls of each batch (batch_id)
    <table>/recordings/day=D/    recordings of each batch
    <table>/clock/               how far the recording log had come after each batch
    <table>/alerts/              alerts raised (open) and withdrawn by each batch
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.functions.times import hour_number
from callscope.sources.tables import CALL_COLUMNS, declared_schema

_CALLS = declared_schema("calls").add("due_at", "timestamp_ntz").add("batch_id", "long").add("due_day", "date")
_RECORDINGS = declared_schema("recordings").add("batch_id", "long").add("day", "date")
_ALERTS = declared_schema("calls").add("due_at", "timestamp_ntz").add("open", "boolean").add("batch_id", "long")
_CLOCK = "latest timestamp_ntz, batch_id long"


def _stored(spark: SparkSession, path: str, schema) -> DataFrame:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    if not at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def _same_call(left: str, right: str):
    same = F.lit(True)
    for column in CALL_COLUMNS:
        same &= F.col(f"{left}.{column}").eqNullSafe(F.col(f"{right}.{column}"))
    return same


def recorded_calls(calls: DataFrame, recordings: DataFrame) -> DataFrame:
    """The calls with a recording of their account between their start and the moment they are due.

    Both meet by account and hour, so neither an account with many calls nor a long wait
    makes a call meet more than the recordings near it.
    """
    hours = F.sequence(hour_number("callstartdate"), hour_number("due_at"))
    awaited = calls.where("accountcode is not null").withColumn("hour", F.explode(hours))
    logged = recordings.select(F.col("accountcode").alias("account"), F.col("eventdate").alias("logged"), hour_number("eventdate").alias("logged_hour")).distinct()
    meets = (F.col("accountcode") == F.col("account")) & (F.col("hour") == F.col("logged_hour")) & F.col("logged").between(F.col("callstartdate"), F.col("due_at"))
    return awaited.join(logged, meets, "left_semi").drop("hour").distinct()


def current_alerts(spark: SparkSession, table: str) -> DataFrame:
    """The open alerts: due_at and the call's columns."""
    log = _stored(spark, f"{table}/alerts", _ALERTS)
    latest = log.groupBy("due_at", *CALL_COLUMNS).agg(F.max_by("open", "batch_id").alias("open"))
    return latest.where("open").select("due_at", *CALL_COLUMNS)


def _decide(batch: DataFrame, batch_id: int, table: str, wait: dt.timedelta) -> None:
    spark = batch.sparkSession
    number = F.lit(batch_id).cast("long").alias("batch_id")
    ends = F.timestamp_add("SECOND", F.greatest(F.coalesce("callduration", F.lit(0)), F.lit(0)), "callstartdate")
    calls = batch.where("call is not null").select("call.*").where("callstartdate is not null").distinct().withColumn("due_at", ends + F.lit(wait))
    calls.select("*", number, F.to_date("due_at").alias("due_day")).write.mode("append").partitionBy("due_day").parquet(f"{table}/calls")
    logged = batch.where("recording is not null").select("recording.*").where("accountcode is not null and eventdate is not null")
    logged.select("*", number, F.to_date("eventdate").alias("day")).write.mode("append").partitionBy("day").parquet(f"{table}/recordings")

    clock = _stored(spark, f"{table}/clock", _CLOCK)
    before = clock.where(F.col("batch_id") < batch_id).agg(F.max("latest")).first()[0]
    newest = batch.agg(F.max("recording.eventdate")).first()[0]
    now = max((t for t in (before, newest) if t is not None), default=None)
    if now is None:
        return
    own = F.col("batch_id") == batch_id
    seen = _stored(spark, f"{table}/calls", _CALLS).where(F.col("batch_id") <= batch_id)
    due = seen.where((F.col("due_day") <= F.lit(now.date())) & (F.col("due_at") <= F.lit(now)))
    if before is not None:
        due = due.where(own | (F.col("due_day") >= F.lit(before.date())) & (F.col("due_at") > F.lit(before)))
    due = due.select("due_at", *CALL_COLUMNS).distinct()
    first = due.agg(F.min("callstartdate")).first()[0]
    recordings = _stored(spark, f"{table}/recordings", _RECORDINGS).where(F.col("batch_id") <= batch_id)
    near = recordings.where(F.col("day") >= F.lit(first.date() if first else now.date()))

    earlier = _stored(spark, f"{table}/alerts", _ALERTS).where(F.col("batch_id") < batch_id)
    newest_first = Window.partitionBy("due_at", *CALL_COLUMNS).orderBy(F.col("batch_id").desc())
    standing = earlier.withColumn("place", F.row_number().over(newest_first)).where("place = 1 and open").select("due_at", *CALL_COLUMNS)
    raised = due.alias("d").join(recorded_calls(due, near).alias("r"), _same_call("d", "r"), "left_anti")
    raised = raised.alias("d").join(standing.alias("s"), _same_call("d", "s"), "left_anti")
    withdrawn = recorded_calls(standing, recordings.where(own))
    entries = raised.withColumn("open", F.lit(True)).unionByName(withdrawn.withColumn("open", F.lit(False)))
    entries.select(*CALL_COLUMNS, "due_at", "open", number).write.mode("append").parquet(f"{table}/alerts")
    spark.createDataFrame([(now, batch_id)], _CLOCK).coalesce(1).write.mode("append").parquet(f"{table}/clock")


def write_alerts(calls: DataFrame, recordings: DataFrame, table: str, checkpoint: str, wait: dt.timedelta, available_now: bool = True):
    """Start raising alerts into ``table`` from the streams of calls and recordings."""
    both = calls.select(F.struct(*CALL_COLUMNS).alias("call")).unionByName(
        recordings.select(F.struct("accountcode", "recfilename", "eventdate").alias("recording")), allowMissingColumns=True
    )
    writer = both.writeStream.foreachBatch(lambda batch, number: _decide(batch, number, table, wait)).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")).start()
