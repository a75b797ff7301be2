"""Manifest rows stored by phone, so that the history of a few phones reads a few row groups."""

from __future__ import annotations

from pyspark.sql import DataFrame

from callscope.operators.joins import expand_weights, with_unit_weight

PHONE = "ANI"


def write_by_phone(rows: DataFrame, table: str) -> None:
    """Write manifest rows to a new table in order of phone and call start.

    Each file holds a range of phones and a Bloom filter of them, so readers skip what can't
    hold the phones they ask for. A placeholder number with very many rows is divided by call start.
    Rows with a ``weight`` are copied that many times after they are sorted, so no task sorts copies.
    """
    ordered = with_unit_weight(rows).repartitionByRange(PHONE, "CREATED").sortWithinPartitions(PHONE, "CREATED")
    expand_weights(ordered).write.mode("errorifexists").option(f"parquet.bloom.filter.enabled#{PHONE}", "true").parquet(table)
