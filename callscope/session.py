"""Session settings the jobs rely on, and the shared work folder.

The jobs never create their own session on a cluster; they use the one they
are given. :func:`recommended_conf` lists the settings they are designed
for, and :func:`build_session` applies them for local runs and tests.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import SparkSession

# Settings the plans are designed around. Adaptive execution re-plans joins
# from observed sizes (broadcasting a side only when it is actually small),
# coalesces small shuffle partitions and splits skewed ones, which matters
# because placeholder phone numbers and accounts concentrate many rows.
RECOMMENDED_CONF: dict[str, str] = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.adaptive.autoBroadcastJoinThreshold": str(32 * 1024 * 1024),
    "spark.sql.files.maxPartitionBytes": str(128 * 1024 * 1024),
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
}


def recommended_conf() -> dict[str, str]:
    return dict(RECOMMENDED_CONF)


def build_session(
    master: str | None = None, app: str = "callscope", shuffle_partitions: int | None = None, extra: dict | None = None
) -> SparkSession:
    """A session with the recommended settings.

    Without ``master`` the session joins whatever cluster the launcher
    (spark-submit) configured; with a ``local[...]`` master it is set up for
    a single machine (few shuffle partitions, no web UI).
    """
    builder = SparkSession.builder.appName(app)
    conf = recommended_conf()
    if master:
        builder = builder.master(master)
    if master and master.startswith("local"):
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions or 8)
        conf["spark.ui.enabled"] = "false"
        conf["spark.ui.showConsoleProgress"] = "false"
    elif shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for k, v in conf.items():
        builder = builder.config(k, v)
    return builder.getOrCreate()


def case_sensitive_session(spark: SparkSession) -> SparkSession:
    """A sibling of ``spark`` with the same settings, where column names may differ in case only."""
    sibling = spark.newSession()
    for key, value in spark.conf.getAll.items():
        if sibling.conf.isModifiable(key):
            sibling.conf.set(key, value)
    sibling.conf.set("spark.sql.caseSensitive", "true")
    return sibling


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names in ``spark.checkpoint.dir``, if any."""
    configured = spark.conf.get("spark.checkpoint.dir", None)
    if configured:
        return configured
    try:
        return spark.sparkContext.getCheckpointDir()
    except Exception:
        return None


def require_checkpoint_dir(spark: SparkSession) -> str:
    folder = checkpoint_dir(spark)
    if not folder:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; the jobs cut lineage and stage work in that shared folder"
        )
    return folder


def work_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the shared checkpoint folder."""
    return os.path.join(require_checkpoint_dir(spark), "callscope", job, uuid.uuid4().hex)
