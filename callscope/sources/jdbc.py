"""Parallel extract of a table from a relational database over JDBC.

The call detail table usually lives in the dialer's relational database.
:func:`read_jdbc_table` reads it in ``num_partitions`` ranges of a numeric,
date or timestamp column, each range a separate query run by its own task.
Spark's range split reads rows whose split column is NULL or outside the
bounds in the first and last ranges, and every boundary belongs to exactly
one range, so every row is read exactly once. Columns come back with the
table's declared types; timestamps stay zone-less.

Credentials are never part of this module: pass them in ``properties`` (for
example from a secret store); they are handed to the JDBC reader and never
logged or returned.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from callscope.sources.tables import DECLARED


def _bound(value) -> str:
    if isinstance(value, dt.datetime):
        return value.isoformat(sep=" ")
    if isinstance(value, dt.date):
        return value.isoformat()
    return str(value)


def declared_ddl(name: str) -> str:
    """The declared columns of ``name`` as a DDL list, for the reader's ``customSchema``."""
    return ", ".join(f"{c} {t.simpleString().upper()}" for c, t in DECLARED[name])


def jdbc_options(
    url: str,
    table: str,
    split_column: str,
    lower,
    upper,
    num_partitions: int,
    name: str = "calls",
    fetch_size: int = 10000,
) -> dict[str, str]:
    """Reader options for a range-partitioned extract (without credentials)."""
    if num_partitions < 1:
        raise ValueError("num_partitions must be at least 1")
    return {
        "url": url,
        "dbtable": table,
        "partitionColumn": split_column,
        "lowerBound": _bound(lower),
        "upperBound": _bound(upper),
        "numPartitions": str(num_partitions),
        "fetchsize": str(fetch_size),
        "preferTimestampNTZ": "true",
        "customSchema": declared_ddl(name),
    }


def read_jdbc_table(
    spark: SparkSession,
    url: str,
    table: str,
    properties: Mapping[str, str],
    split_column: str,
    lower,
    upper,
    num_partitions: int,
    name: str = "calls",
) -> DataFrame:
    """Read ``table`` in parallel ranges of ``split_column`` with the declared columns of ``name``."""
    reader = spark.read.format("jdbc").options(**jdbc_options(url, table, split_column, lower, upper, num_partitions, name))
    reader = reader.options(**dict(properties))
    df = reader.load()
    return df.select(*[F.col(c).cast(t).alias(c) for c, t in DECLARED[name]])


def extract_table(df: DataFrame, path: str) -> None:
    """Write an extract as a new Parquet table at ``path`` (fails if something is already there)."""
    df.write.mode("errorifexists").parquet(path)
