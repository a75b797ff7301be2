"""Document lengths in flat token files that have no index.

Such a file holds the token ids of many documents one after another, each ended
by the same id. Files are scanned in blocks by parallel tasks that search their
ids for ends with array operations. A document may reach over any number of
blocks: a prefix scan over the blocks of a file hands each block the last end
before it and the number of documents so far.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from callscope.llm.checkpoints import checkpointed

BLOCK_BYTES = 8 << 20
_LOCAL = re.compile("^file:/(?!/)")  # Spark's form of a local path, which is no full URI


def token_counts(spark: SparkSession, folder: str, end_id: int, id_bytes: int = 2, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row per document in the files of ``folder``.

    Returns file, number (of the document in its file, from 0), start (tokens
    before it), tokens (its end not counted) and ended, which is false for tokens
    after a file's last end. Ids are unsigned little-endian integers of
    ``id_bytes`` bytes; bytes after the last whole id are left out. Two ends in a
    row are an empty document, and an empty file has none. The folder must be
    one that both Spark and pyarrow can read.
    """
    block_ids = max(block_bytes // id_bytes, 1)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                store, path = fs.FileSystem.from_uri(_LOCAL.sub("file:///", row["file"]))
                with store.open_input_file(path) as file:
                    data = file.read_at(min(block_ids, row["ids"] - row["first"]) * id_bytes, row["first"] * id_bytes)
                ids = np.frombuffer(data, f"<u{id_bytes}")
                ends = np.flatnonzero(ids == end_id) + row["first"]
                last = row["first"] + len(ids) == row["ids"] and ids[-1] != end_id
                yield pa.RecordBatch.from_pylist([{"file": row["file"], "first": row["first"], "ends": ends.tolist(), "open_end": row["ids"] if last else None}], schema)

    schema = pa.schema([("file", pa.string()), ("first", pa.int64()), ("ends", pa.list_(pa.int64())), ("open_end", pa.int64())])
    files = spark.read.format("binaryFile").load(folder).select(F.col("path").alias("file"), F.floor(F.col("length") / id_bytes).alias("ids")).where("ids > 0")
    blocks = files.select("file", "ids", F.explode(F.sequence(F.lit(0).cast("long"), F.col("ids") - 1, F.lit(block_ids).cast("long"))).alias("first"))
    found = checkpointed(blocks.repartition("file", "first").mapInArrow(scan, "file string, first long, ends array<long>, open_end long"))

    before = Window.partitionBy("file").orderBy("first").rowsBetween(Window.unboundedPreceding, -1)
    sums = found.select("file", "first", F.size("ends").alias("n"), F.try_element_at("ends", F.lit(-1)).alias("last"))
    carried = sums.select("file", "first", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("documents"), F.coalesce(F.max("last").over(before), F.lit(-1)).alias("last_end"))
    ends = F.concat("ends", F.when(F.col("open_end").isNull(), F.array().cast("array<long>")).otherwise(F.array("open_end")))
    placed = found.join(carried, ["file", "first"]).select("file", "documents", "open_end", F.concat(F.array("last_end"), ends).alias("ends"))
    each = placed.select("file", "documents", "open_end", "ends", F.posexplode(F.slice("ends", 2, F.size("ends"))).alias("k", "end"))
    start = F.get("ends", F.col("k")) + 1
    return each.select("file", (F.col("documents") + F.col("k")).alias("number"), start.alias("start"), (F.col("end") - start).alias("tokens"), (~F.col("end").eqNullSafe(F.col("open_end"))).alias("ended"))
