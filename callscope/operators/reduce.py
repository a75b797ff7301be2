"""Reductions, set operations and ordering helpers."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation, Window
from pyspark.sql import functions as F


def stack_lists(frames: Sequence[DataFrame], shard: str = "shard") -> DataFrame:
    """``UNION ALL`` of same-shaped lead lists, tagging each row with its list position."""
    tagged = [f.withColumn(shard, F.lit(i).cast("long")) for i, f in enumerate(frames)]
    return reduce(DataFrame.unionByName, tagged)


def observe_rows(df: DataFrame, name: str = "rows") -> tuple[DataFrame, Observation]:
    """Attach a row counter that is filled in by whatever action runs ``df`` (e.g. a write)."""
    obs = Observation(name)
    return df.observe(obs, F.count(F.lit(1)).alias("rows")), obs


def duplicates(df: DataFrame, columns: Sequence[str] | None = None, copies: str = "copies", weight: str | None = None) -> DataFrame:
    """Distinct rows occurring two or more times (NULL equal to NULL), with their count.

    With ``weight`` the rows are already weighted and the weights are summed
    instead of counted.
    """
    columns = list(columns or df.columns)
    agg = F.sum(weight) if weight else F.count(F.lit(1))
    return df.groupBy(*columns).agg(agg.cast("long").alias(copies)).where(F.col(copies) >= 2)


def top_k(df: DataFrame, k: int, order: Sequence[Column], rank: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with a 1-based ``rank``.

    ``orderBy().limit()`` runs as a per-partition top-k followed by a merge
    of at most k rows per partition, so only k rows per task move; the final
    window numbers those k rows.
    """
    head = df.orderBy(*order).limit(k)
    return head.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))
