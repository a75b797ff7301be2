"""Tables partitioned by report day, where a run replaces whole days.

Every run adds a version of its days and switches readers with one marker file
(:func:`publish_days`, :func:`read_published`), so readers never see a day
half-replaced or missing. Streams append to plain tables with one folder per
day (:func:`read_days`).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StringType, StructField, StructType

PARTITION = "report_day"


def read_days(spark: SparkSession, table: str, schema: StructType | None = None) -> DataFrame:
    """Read a day-partitioned table back; ``report_day`` is a date column.

    With ``schema`` (the written columns, ``report_day`` included) a table
    without any day yet reads as empty instead of failing.
    """
    reader = spark.read.option("basePath", table)
    if schema is not None:
        reader = reader.schema(schema)
    return reader.parquet(table)


def day_table_schema(df: DataFrame, partition: str = PARTITION) -> StructType:
    """The schema a day table written from ``df`` reads back with."""
    return StructType([f for f in df.schema.fields if f.name != partition] + [StructField(partition, DateType(), True)])


def quarantine(df: DataFrame, table: str) -> None:
    """Write rows set aside by an audit to their own, new table; an existing table is left alone."""
    df.write.mode("errorifexists").parquet(table)


# --- versioned day table ----------------------------------------------------------------
#
# A table where each run writes its days as a new version and then switches
# readers to it in one step:
#
#   <table>/versions/report_day=D/run=R/part-*   rows of day D written by run R
#   <table>/current/part-*                       (report_day, run) markers
#
# A run first writes its rows (Spark's commit protocol makes them appear when
# the job commits), then appends one marker file naming its run for every day
# it covers. Readers take, per day, the rows of the newest marked run. Until
# the marker file exists no reader sees the new rows; once it exists every
# reader sees all of them. A run that stops before its marker leaves readers
# on the previous version, and rerunning simply publishes a newer one, so
# nothing is ever doubled. A day covered by a run with no rows reads as empty.
# Superseded versions stay on storage until removed by retention.

RUN = "run"
MARKERS = "current"
VERSIONS = "versions"


def new_run_id() -> str:
    """A run id that sorts in start order (UTC time to the microsecond, then a random suffix)."""
    import datetime as dt
    import uuid

    return "r" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%d%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_day_version(df: DataFrame, table: str, run: str, partition: str = PARTITION) -> None:
    """Write ``df``'s rows as version ``run`` of their days (not yet visible to readers)."""
    from pyspark.sql import functions as F

    (
        df.withColumn(RUN, F.lit(run))
        .hint("rebalance", partition)
        .write.mode("append")
        .partitionBy(partition, RUN)
        .parquet(f"{table}/{VERSIONS}")
    )


def mark_days_current(days: DataFrame, table: str, run: str, partition: str = PARTITION) -> None:
    """Point readers of ``days`` (a frame with ``report_day``) at version ``run``, in one file."""
    from pyspark.sql import functions as F

    days.select(F.col(partition).cast("date").alias(partition), F.lit(run).alias(RUN)).distinct().coalesce(1).write.mode(
        "append"
    ).parquet(f"{table}/{MARKERS}")


def publish_days(df: DataFrame, days: DataFrame, table: str, partition: str = PARTITION) -> str:
    """Replace ``days`` in the versioned table with the rows of ``df``; returns the run id."""
    run = new_run_id()
    write_day_version(df, table, run, partition)
    mark_days_current(days, table, run, partition)
    return run


def published_days(spark: SparkSession, table: str, partition: str = PARTITION) -> DataFrame:
    """Every day that a run has published in the versioned table; none where there is no table yet."""
    from pyspark.errors import AnalysisException

    try:
        markers = spark.read.schema(f"{partition} date, {RUN} string").parquet(f"{table}/{MARKERS}")
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], f"{partition} date")
    return markers.select(partition).distinct()


def read_published(spark: SparkSession, table: str, row_schema: StructType, partition: str = PARTITION) -> DataFrame:
    """The current rows of every published day (``row_schema`` without ``report_day``).

    The markers give the newest run per day: at most one run id per day, a
    small metadata list that is read first so the scan of the versions only
    lists the folders of current runs (superseded runs are pruned by
    partition filter). A semi-join on (day, run) then keeps exactly each
    day's current version.
    """
    from pyspark.sql import functions as F

    markers = spark.read.schema(f"{partition} date, {RUN} string").parquet(f"{table}/{MARKERS}")
    newest = markers.groupBy(partition).agg(F.max(RUN).alias(RUN))
    current_runs = sorted({r[RUN] for r in newest.select(RUN).distinct().collect()})
    full = StructType(list(row_schema.fields) + [StructField(partition, DateType(), True), StructField(RUN, StringType(), True)])
    rows = spark.read.schema(full).option("basePath", f"{table}/{VERSIONS}").parquet(f"{table}/{VERSIONS}")
    rows = rows.where(F.col(RUN).isin(current_runs))
    return rows.join(newest, [partition, RUN], "left_semi").drop(RUN)


def last_runs(spark: SparkSession, table: str, row_schema: StructType, day, count: int, partition: str = PARTITION) -> list[DataFrame]:
    """One day's rows in each of its last ``count`` published runs, newest first; fewer if there are fewer."""
    from pyspark.sql import functions as F

    markers = spark.read.schema(f"{partition} date, {RUN} string").parquet(f"{table}/{MARKERS}")
    runs = markers.where(F.col(partition) == F.lit(day)).select(RUN).distinct().orderBy(F.col(RUN).desc()).limit(count).collect()
    full = StructType(list(row_schema.fields) + [StructField(partition, DateType(), True), StructField(RUN, StringType(), True)])
    rows = spark.read.schema(full).option("basePath", f"{table}/{VERSIONS}").parquet(f"{table}/{VERSIONS}")
    return [rows.where((F.col(partition) == F.lit(day)) & (F.col(RUN) == r[RUN])).drop(partition, RUN) for r in runs]
