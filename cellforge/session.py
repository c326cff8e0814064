"""Spark session settings and the shared working folder.

Jobs that write (staging, cell files, the versioned store) need a folder that
every executor can reach.  On a cluster that folder is the one named by
``spark.checkpoint.dir``; it is read from the session and never invented
there.  Only a ``local[...]`` session without that setting gets a private
temporary folder, which is then registered as its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job of this library relies on: UTC wall-clock rendering of
# timestamps, adaptive execution (coalescing small shuffles, splitting skewed
# partitions at run time) and the JDK code pages such as GB2312.
SESSION_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.legacy.javaCharsets": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
}


def build_session(master: str | None = None, app_name: str = "cellforge",
                  shuffle_partitions: int | None = None,
                  extra: dict[str, str] | None = None) -> SparkSession:
    """Create (or reuse) a session with the settings the loader expects."""
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    conf = dict(SESSION_SETTINGS)
    conf["spark.ui.enabled"] = "false"
    if shuffle_partitions:
        conf["spark.sql.shuffle.partitions"] = str(shuffle_partitions)
    conf.update(extra or {})
    for key, value in conf.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    apply_settings(spark)
    return spark


def apply_settings(spark: SparkSession) -> None:
    """Apply the runtime SQL settings to an existing session."""
    for key, value in SESSION_SETTINGS.items():
        try:
            spark.conf.set(key, value)
        except Exception:
            # Static settings of an already running session keep their value.
            pass


def _configured_dir(spark: SparkSession) -> str | None:
    sc = spark.sparkContext
    for getter in (lambda: sc.getConf().get("spark.checkpoint.dir"),
                   lambda: spark.conf.get("spark.checkpoint.dir", None),
                   lambda: sc.getCheckpointDir()):
        try:
            value = getter()
        except Exception:
            value = None
        if value:
            return value
    return None


def shared_dir(spark: SparkSession) -> str:
    """The shared folder for this session's intermediate tables and outputs.

    It is ``spark.checkpoint.dir`` when the session names one.  A local
    session without it gets a fresh private folder, registered as its
    checkpoint folder so that later calls agree.
    """
    configured = _configured_dir(spark)
    if configured:
        return configured.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            "spark.checkpoint.dir is not set; a cluster job needs a shared "
            "folder for its intermediate tables")
    folder = tempfile.mkdtemp(prefix="cellforge-")
    spark.sparkContext.setCheckpointDir(folder)
    try:
        spark.conf.set("spark.checkpoint.dir", folder)
    except Exception:
        pass
    return folder


def new_work_dir(spark: SparkSession, purpose: str) -> str:
    """A fresh, not yet existing folder under the shared folder."""
    safe = "".join(ch if ch.isalnum() or ch in "-_" else "_" for ch in purpose)
    return os.path.join(shared_dir(spark), "work", f"{safe}-{uuid.uuid4().hex[:12]}")
