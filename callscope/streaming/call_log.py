"""A current copy of the live call table, kept from its change log.

Each micro-batch appends the newest change of every call it touches. Changes
carry increasing numbers, so the newest one of a call can be found in whatever
order they arrive, and a batch written twice changes nothing. Readers merge the last
full copy with the changes that came later. Once these make up a tenth of the copy, they
are merged into a new one, so the cost of writing copies follows the number of changes,
however large the table is. Removed calls stay in the copy as removals, so that a late
change can't bring them back.

    <table>/changes/part-*         newest changes per batch (batch_id)
    <table>/copies/<name>/part-*   full copies
    <table>/current/part-*         one row per finished copy: name, upto (its last batch)
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.tables import CALL_COLUMNS, declared_schema

SCHEMA = declared_schema("call_changes")
MERGE_SHARE = 0.1


def newest_changes(changes: DataFrame) -> DataFrame:
    """The change with the highest number of each row."""
    newest = changes.groupBy("rowid").agg(F.max_by(F.struct(*SCHEMA.names), "changeid").alias("change"))
    return newest.select("change.*")


def append_changes(changes: DataFrame, table: str, checkpoint: str):
    """Start appending the stream's changes to ``table``; it stops when all that has arrived is in."""

    def append(batch: DataFrame, batch_id: int) -> None:
        newest_changes(batch).withColumn("batch_id", F.lit(batch_id).cast("long")).write.mode("append").parquet(f"{table}/changes")

    return changes.writeStream.foreachBatch(append).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()


def _parts(spark: SparkSession, table: str) -> tuple[DataFrame, DataFrame]:
    """The last full copy, empty before the first one, and the changes since then."""
    changes = spark.read.schema(declared_schema("call_changes").add("batch_id", "long")).parquet(f"{table}/changes")
    if not _exists(spark, f"{table}/current"):
        return spark.createDataFrame([], SCHEMA), changes
    last = spark.read.parquet(f"{table}/current").orderBy(F.col("upto").desc(), "name").first()
    return spark.read.schema(SCHEMA).parquet(f"{table}/copies/{last.name}"), changes.where(F.col("batch_id") > last.upto)


def _merged(copy: DataFrame, later: DataFrame) -> DataFrame:
    """The newest change of every row, removals included."""
    return newest_changes(copy.unionByName(later.drop("batch_id")))


def _exists(spark: SparkSession, path: str) -> bool:
    at = spark._jvm.org.apache.hadoop.fs.Path(path)
    return at.getFileSystem(spark._jsc.hadoopConfiguration()).exists(at)


def merge_changes(spark: SparkSession, table: str, share: float = MERGE_SHARE) -> None:
    """Write a new full copy if the changes since the last one make up ``share`` of its rows.

    No stream may be writing meanwhile.
    """
    if not _exists(spark, f"{table}/changes"):
        return
    copy, later = _parts(spark, table)
    new = later.agg(F.count("*").alias("rows"), F.max("batch_id").alias("upto")).first()
    if new.rows and new.rows >= share * copy.count():
        name = uuid.uuid4().hex
        _merged(copy, later).write.parquet(f"{table}/copies/{name}")
        spark.createDataFrame([(name, new.upto)], "name string, upto long").coalesce(1).write.mode("append").parquet(f"{table}/current")


def read_current_calls(spark: SparkSession, table: str) -> DataFrame:
    """The calls that exist now: rowid, changeid, changed_at and the call columns."""
    columns = ["rowid", "changeid", "changed_at", *CALL_COLUMNS]
    if not _exists(spark, f"{table}/changes"):
        return spark.createDataFrame([], SCHEMA).select(columns)
    return _merged(*_parts(spark, table)).where("op is null or op != 'D'").select(columns)
