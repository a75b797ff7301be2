"""Declared input tables and their scans.

Every table is read with its declared columns and types. A source whose
columns are missing or carry another type stops the run with
:class:`SchemaMismatch` instead of silently producing NULLs or wrong text in a
manifest. Extra columns are allowed and pruned away by the scan.
"""

from __future__ import annotations

import os
from collections.abc import Iterable, Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

S = T.StringType()
L = T.LongType()
TS = T.TimestampNTZType()

# Declared columns and types of every input table, in declared order.
DECLARED: dict[str, list[tuple[str, T.DataType]]] = {
    "calls": [
        ("uniqueid", S),
        ("accountcode", S),
        ("calltype", S),
        ("callduration", L),
        ("phonenumber", S),
        ("callstartdate", TS),
        ("agentid", L),
        ("campid", L),
        ("dispoid", L),
        ("dnis", S),
    ],
    "recordings": [("accountcode", S), ("recfilename", S), ("eventdate", TS)],
    "agents": [("id", L), ("name", S)],
    "campaigns": [("id", L), ("name", S)],
    "dispositions": [("id", L), ("type", S), ("name", S)],
    "crm": [("phone1", S), ("ticketid", S), ("status", S), ("created_at", TS)],
    "language_history": [("leadid", L), ("shard", L), ("t1", S), ("entrydate", TS)],
    "merchant_history": [("leadid", L), ("shard", L), ("accountcode", S), ("merchantid", S), ("entrydate", TS)],
}

TABLE_NAMES: tuple[str, ...] = tuple(DECLARED)

# Change logs: the number, kind, row and time of a change, then the row's columns after it.
CHANGE_LOGS: dict[str, list[tuple[str, T.DataType]]] = {
    f"{name}_changes": [("changeid", L), ("op", S), ("rowid", L), ("changed_at", TS), *DECLARED[f"{name}s"]] for name in ("call", "recording")
}

CALL_COLUMNS: list[str] = [name for name, _ in DECLARED["calls"]]


def declared_schema(name: str) -> T.StructType:
    return T.StructType([T.StructField(c, t, True) for c, t in (DECLARED | CHANGE_LOGS)[name]])


class SchemaMismatch(ValueError):
    """An input table lacks declared columns or carries them with another type."""


def compare_schema(name: str, actual: T.StructType) -> tuple[list[str], list[str]]:
    """Declared columns that are missing and that are present with another type."""
    present = {f.name: f.dataType for f in actual.fields}
    declared = declared_schema(name)
    missing = [f.name for f in declared if f.name not in present]
    mistyped = [f.name for f in declared if f.name in present and present[f.name] != f.dataType]
    return missing, mistyped


def conform_types(df: DataFrame, name: str) -> DataFrame:
    """Select the declared columns of ``name`` with their declared types.

    Values that do not convert (for example duration text that is not a
    whole number, from a CSV or JDBC extract) become NULL instead of failing
    the run; missing columns raise :class:`SchemaMismatch`.
    """
    missing = [c for c, _ in DECLARED[name] if c not in df.columns]
    if missing:
        raise SchemaMismatch(f"{name}: missing [{','.join(missing)}]")
    out = []
    for c, t in DECLARED[name]:
        src = F.col(c)
        if df.schema[c].dataType == t:
            out.append(src)
        elif isinstance(t, T.LongType) and isinstance(df.schema[c].dataType, T.StringType):
            # Whole numbers convert exactly; only text such as 12.9 goes through a double.
            out.append(F.coalesce(src.try_cast("long"), src.try_cast("double").try_cast("long")).alias(c))
        else:
            out.append(src.try_cast(t).alias(c))
    return df.select(*out)


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, path: str, name: str, check: bool = True) -> DataFrame:
    """Scan one table from Parquet with its declared columns.

    The file footer is checked against the declared schema first (metadata
    only, no data is read); the scan then selects just the declared columns so
    Catalyst prunes everything else at the reader.
    """
    df = spark.read.parquet(path)
    if check:
        missing, mistyped = compare_schema(name, df.schema)
        if missing or mistyped:
            raise SchemaMismatch(
                f"{name} at {path}: missing [{','.join(missing)}], mistyped [{','.join(mistyped)}]"
            )
    return df.select(*[F.col(f.name).cast(f.dataType) for f in declared_schema(name)])


# Columns each separately stored lead list must carry; lists are stacked in
# priority order and numbered 0.. in the shard column.
LIST_COLUMNS: dict[str, list[str]] = {
    "language_history": ["t1"],
    "merchant_history": ["accountcode", "merchantid"],
}


MERCHANT_LISTS = 10


def read_lead_lists(spark: SparkSession, paths, name: str) -> DataFrame:
    """Stack lead lists stored as separate tables (UNION ALL, repeats kept) into ``name``'s layout.

    ``paths`` are in priority order; list i gets shard i. Columns a list
    does not store (leadid, entrydate) are NULL.
    """
    from callscope.operators.reduce import stack_lists

    frames, paths = [], list(paths)
    if name == "merchant_history" and len(paths) > MERCHANT_LISTS:
        raise ValueError(f"{len(paths)} merchant lists given; reports know the priority of {MERCHANT_LISTS}")
    for path in paths:
        df = spark.read.parquet(path)
        missing = [c for c in LIST_COLUMNS[name] if c not in df.columns]
        if missing:
            raise SchemaMismatch(f"{name} list at {path}: missing [{','.join(missing)}]")
        frames.append(df.select(*[F.col(c).cast(t) for c, t in DECLARED[name] if c in LIST_COLUMNS[name]]))
    stacked = stack_lists(frames)
    present = set(stacked.columns)
    return stacked.select(*[(F.col(c) if c in present else F.lit(None)).cast(t).alias(c) for c, t in DECLARED[name]])


def require_known_lists(merchant_history: DataFrame) -> DataFrame:
    """The merchant lead rows, stopping any run that reads one of a list whose priority the reports don't know.

    The check is part of the column, so no reader can skip the rows of such a list unseen.
    """
    shard = F.col("shard")
    unknown = F.raise_error(F.concat(F.lit("merchant_history holds a list without a priority: shard "), F.coalesce(shard.cast("string"), F.lit("NULL"))))
    return merchant_history.withColumn("shard", F.when(shard.between(0, MERCHANT_LISTS - 1), shard).otherwise(unknown.cast("long")))


@dataclass(frozen=True)
class CallTables:
    """The inputs of the reports. Tables a report does not read may be None."""

    calls: DataFrame | None = None
    recordings: DataFrame | None = None
    agents: DataFrame | None = None
    campaigns: DataFrame | None = None
    dispositions: DataFrame | None = None
    crm: DataFrame | None = None
    language_history: DataFrame | None = None
    merchant_history: DataFrame | None = None
    # Optional pre-aggregated forms of the lead and CRM tables (per-phone
    # history counts, per-phone tickets, per-account merchant weights), used
    # when the same aggregates serve many runs, e.g. every micro-batch of a stream.
    history_counts: DataFrame | None = None
    phone_tickets: DataFrame | None = None
    merchant_weights: DataFrame | None = None

    def need(self, *names: str) -> None:
        absent = [n for n in names if getattr(self, n) is None]
        if absent:
            raise ValueError(f"tables not loaded: {', '.join(absent)}")


def load_tables(
    spark: SparkSession,
    source: str | Mapping[str, str],
    names: Iterable[str] = TABLE_NAMES,
    check: bool = True,
) -> CallTables:
    """Load the named tables.

    ``source`` is either a folder holding ``<name>.parquet`` for every table
    or a mapping from table name to path, so each report (or each table) can
    come from its own source. In a mapping, a lead-list table may instead be
    given as a list of paths, one per list in priority order, which are
    stacked (see :func:`read_lead_lists`). Merchant lists beyond the ten
    known ones stop the run that reads them.
    """
    loaded = {}
    for name in names:
        path = source[name] if isinstance(source, Mapping) else table_path(source, name)
        if isinstance(path, (list, tuple)) and name in LIST_COLUMNS:
            loaded[name] = read_lead_lists(spark, path, name)
        else:
            loaded[name] = read_table(spark, path, name, check=check)
    if "merchant_history" in loaded:
        loaded["merchant_history"] = require_known_lists(loaded["merchant_history"])
    return CallTables(**loaded)


def _open(spark: SparkSession, path: str) -> DataFrame | None:
    """The table at ``path``, or None when nothing is there."""
    from pyspark.errors import AnalysisException

    try:
        return spark.read.parquet(path)
    except AnalysisException as e:
        if "PATH_NOT_FOUND" in str(e) or "Path does not exist" in str(e):
            return None
        raise


def schema_report(spark: SparkSession, source: str | Mapping[str, str], names: Iterable[str] = TABLE_NAMES) -> DataFrame:
    """One row per input table: its row count and the declared columns it lacks or mistypes.

    Columns: table_name, rows, missing, mistyped (comma-joined, '' when none).
    Only footers are compared on the driver; row counts are one aggregate per
    table, answered from Parquet metadata where possible. An absent table
    reports 0 rows and every declared column missing.
    """
    parts = []
    for name in names:
        path = source[name] if isinstance(source, Mapping) else table_path(source, name)
        df = _open(spark, path)
        if df is None:
            every = ",".join(c for c, _ in DECLARED[name])
            parts.append(spark.createDataFrame([(name, 0, every, "")], "table_name string, rows long, missing string, mistyped string"))
            continue
        missing, mistyped = compare_schema(name, df.schema)
        parts.append(
            df.agg(F.count(F.lit(1)).alias("rows")).select(
                F.lit(name).alias("table_name"),
                F.col("rows").cast("long"),
                F.lit(",".join(missing)).alias("missing"),
                F.lit(",".join(mistyped)).alias("mistyped"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def require_valid_inputs(spark: SparkSession, source: str | Mapping[str, str], names: Iterable[str] = TABLE_NAMES) -> None:
    """Raise :class:`SchemaMismatch` naming every table whose columns do not match."""
    problems = []
    for name in names:
        path = source[name] if isinstance(source, Mapping) else table_path(source, name)
        df = _open(spark, path)
        if df is None:
            problems.append(f"{name}: no table at {path}")
            continue
        missing, mistyped = compare_schema(name, df.schema)
        if missing or mistyped:
            problems.append(f"{name}: missing [{','.join(missing)}], mistyped [{','.join(mistyped)}]")
    if problems:
        raise SchemaMismatch("; ".join(problems))
