"""Continuous manifests and counters over arriving call and recording rows.

Calls and recordings are read as streams of appended files; the lookup and
lead tables are read whole and treated as unchanging. A recording/call pair
is emitted once both rows have arrived, however late either is, for the day
that holds both timestamps.

Because no arrival may be dropped for lateness, the pairing join keeps every
row it has seen in its state (no watermark), keyed by (accountcode, day) so
the state is spread over all tasks; use the RocksDB state store for large
histories (:data:`ROCKSDB_PROVIDER`). The lead lists are pre-aggregated once
into per-key match counts and joined as a static table, exactly like the
batch manifests, and the rows are appended to a Parquet table partitioned by
report_day. The file sink's commit log together with the checkpoint makes
every micro-batch exactly-once, so a stopped query restarted from its
checkpoint neither loses nor repeats rows.
"""

from __future__ import annotations

import os
from dataclasses import replace

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.operators.joins import expand_weights, history_counts, merchant_weights, ticket_per_phone
from callscope.plans.manifests import (
    DAILY_COLUMNS,
    DEFAULT_VENDOR,
    DISPOSITION_COLUMNS,
    MERCHANT_COLUMNS,
    daily_weighted,
    disposition_weighted,
    merchant_weighted,
)
from callscope.sources.tables import CallTables, declared_schema

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
STATE_STORE_CONF = "spark.sql.streaming.stateStore.providerClass"


def prefer_rocksdb_state(spark: SparkSession) -> str:
    """Use the RocksDB state store unless the session already names one; return the provider in use.

    The pairing state holds every unmatched call and recording, which
    outgrows executor memory on a long history; RocksDB keeps it on local
    disk with its checkpoint in the query's checkpoint folder. The provider
    is fixed when a query first starts, so this only matters for new queries.
    """
    chosen = spark.conf.get(STATE_STORE_CONF, None)
    if chosen is None:
        spark.conf.set(STATE_STORE_CONF, ROCKSDB_PROVIDER)
        chosen = ROCKSDB_PROVIDER
    return chosen


def _is_file(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` is a single file, on any file system Spark reads."""
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    files = at.getFileSystem(spark._jsc.hadoopConfiguration())
    return files.exists(at) and files.getFileStatus(at).isFile()


def read_stream(
    spark: SparkSession,
    path: str,
    name: str,
    max_files_per_trigger: int | None = None,
    file_glob: str | None = None,
) -> DataFrame:
    """A stream of the Parquet files appended under the folder ``path``, with the table's declared schema.

    ``file_glob`` limits the stream to matching file names, so one folder can
    hold several tables; a path to a single file streams that file's folder
    limited to that name. Files are taken in arrival order.
    """
    if file_glob is None and _is_file(spark, path):
        path, file_glob = os.path.dirname(path), os.path.basename(path)
    reader = spark.readStream.schema(declared_schema(name))
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def with_streams(tables: CallTables, calls: DataFrame, recordings: DataFrame) -> CallTables:
    """The same tables with calls and recordings replaced by streams.

    A stream-static join re-runs its static side for every micro-batch, so
    the lead and CRM tables are aggregated once here and kept (memory, then
    disk) for the life of the query: each batch joins the per-phone and
    per-account aggregates instead of re-reading and re-aggregating the
    lists. Lookup tables are small and are kept the same way.
    """
    keep = StorageLevel.MEMORY_AND_DISK
    prepared = {}
    if tables.language_history is not None:
        prepared["history_counts"] = history_counts(tables.language_history).persist(keep)
    if tables.crm is not None:
        prepared["phone_tickets"] = ticket_per_phone(tables.crm).persist(keep)
    if tables.merchant_history is not None:
        prepared["merchant_weights"] = merchant_weights(tables.merchant_history).persist(keep)
    for name in ("agents", "campaigns", "dispositions"):
        if getattr(tables, name) is not None:
            prepared[name] = getattr(tables, name).persist(keep)
    return replace(tables, calls=calls, recordings=recordings, **prepared)


def release(tables: CallTables) -> None:
    """Drop the kept aggregates of :func:`with_streams` once the queries using them have stopped."""
    for name in ("history_counts", "phone_tickets", "merchant_weights", "agents", "campaigns", "dispositions"):
        df = getattr(tables, name)
        if df is not None and df.is_cached:
            df.unpersist()


def _spread(weighted: DataFrame) -> DataFrame:
    """Deal weighted manifest rows evenly over the tasks that expand, sort and write them.

    The joins leave all rows of a placeholder phone in one task, and streams
    have no adaptive execution that would divide them.
    """
    return weighted.repartition("key1", "fileName", "CREATED")


def daily_manifest_stream(tables: CallTables, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Daily manifest rows with report_day in front, from streaming calls and recordings."""
    return expand_weights(_spread(daily_weighted(tables, None, vendor))).select("report_day", *DAILY_COLUMNS)


def merchant_manifest_stream(tables: CallTables, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Merchant manifest rows with report_day in front, from streaming calls and recordings."""
    return expand_weights(_spread(merchant_weighted(tables, None, vendor))).select("report_day", *MERCHANT_COLUMNS)


def disposition_manifest_stream(tables: CallTables, vendor: str = DEFAULT_VENDOR) -> DataFrame:
    """Disposition manifest rows with report_day in front, from streaming calls and recordings.

    A stream has no global order; readers order a day's rows by CREATED.
    """
    rows = expand_weights(_spread(disposition_weighted(tables, None, vendor)))
    return rows.select("report_day", *[F.col(f"`{c}`") for c in DISPOSITION_COLUMNS])


def append_by_day(
    stream: DataFrame,
    table: str,
    checkpoint: str,
    available_now: bool = True,
    query_name: str | None = None,
    interval: str = "1 minute",
):
    """Start appending ``stream`` to the Parquet table at ``table``, partitioned by report_day.

    With ``available_now`` the query processes everything that has arrived
    and stops (a scheduled catch-up run); otherwise it keeps running, one
    micro-batch per ``interval``.
    """
    writer = (
        stream.writeStream.format("parquet")
        .option("checkpointLocation", checkpoint)
        .partitionBy("report_day")
        .outputMode("append")
    )
    if query_name:
        writer = writer.queryName(query_name)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start(table)


def call_counts_stream(calls: DataFrame) -> DataFrame:
    """Running count of calls per call day and call type (NULLs are their own groups).

    No watermark: a late row updates its own day however late it is. The
    state holds one row per (day, type), so it stays small.
    """
    return calls.groupBy(F.to_date("callstartdate").alias("call_day"), F.col("calltype")).agg(
        F.count(F.lit(1)).alias("calls")
    )


def write_call_counts(counts: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Append each micro-batch's updated counts, tagged with the batch id, to ``table``.

    The current count of a group is the one from its latest batch
    (:func:`read_call_counts`). A batch replayed after a failure writes the
    same rows again, which leaves that answer unchanged.
    """

    def publish(batch: DataFrame, batch_id: int) -> None:
        batch.withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(table)

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(publish)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def read_call_counts(spark: SparkSession, table: str) -> DataFrame:
    """The current count per (call_day, calltype) from the published updates."""
    updates = spark.read.schema("call_day date, calltype string, calls long, batch_id long").parquet(table)
    return updates.groupBy("call_day", "calltype").agg(F.max_by("calls", "batch_id").cast("long").alias("calls"))
