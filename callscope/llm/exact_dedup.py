"""Exact duplicates of whole texts, safe for groups of any size.

Copies are combined in three steps, each comparing the full text: within the
rows a task has read, then within salted parts of a group, then between the
winners of the parts. However many copies a text has, no task receives more of
them than there are tasks and salts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SALTS = 16


def _combined(docs: DataFrame, row: Column) -> DataFrame:
    """One row per distinct text: text, digest, the largest ``row``, and the number of copies."""
    text = F.coalesce("text", F.lit(""))
    parts = docs.select(text.alias("text"), F.sha2(text, 256).alias("digest"), F.pmod(F.xxhash64("doc_id"), F.lit(SALTS)).alias("salt"), row.alias("row"))
    salted = parts.groupBy("digest", "text", "salt").agg(F.max("row").alias("row"), F.count("*").alias("copies"))
    return salted.groupBy("digest", "text").agg(F.max("row").alias("row"), F.sum("copies").alias("copies"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Every document with its group of equal texts.

    Returns doc_id, keep_id (the largest doc_id of the group), group_size, kept
    and text_sha256. Null texts count as empty. Rows that share both text and
    doc_id can't be told apart and get the same answer; a null doc_id is kept
    only where the whole group has none.
    """
    groups = _combined(docs, F.col("doc_id")).select("digest", F.col("row").alias("keep_id"), F.col("copies").alias("group_size"))
    rows = docs.select("doc_id", F.sha2(F.coalesce("text", F.lit("")), 256).alias("digest"))
    return rows.join(groups, "digest").select("doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("digest").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """One document of each distinct text, with all its columns.

    The row with the largest doc_id stays; rows equal in that too are ordered by
    their other columns, which must be orderable. A null text comes back empty
    only when it was grouped with an empty one.
    """
    others = [c for c in docs.columns if c.lower() not in ("doc_id", "text")]
    row = F.struct(F.col("doc_id").alias("id"), F.col("text").isNotNull().alias("filled"), F.struct(F.lit(0), *others).alias("others"))
    kept = _combined(docs, row)
    text = F.when(F.col("row.filled"), F.col("text"))
    columns = {"doc_id": F.col("row.id"), "text": text}
    return kept.select(*(columns.get(c.lower(), F.col("row.others").getField(c)).alias(c) for c in docs.columns))
