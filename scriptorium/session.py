"""Session construction and the shared folders jobs write to."""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import SparkSession

OUTPUT_DIR_CONF = "spark.scriptorium.outputDir"

DEFAULT_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.execution.arrow.pyspark.enabled": "true",
    "spark.ui.enabled": "false",
}


def build_session(app: str = "scriptorium", master: str | None = None,
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Return a session with the settings every job assumes (UTC, adaptive execution)."""
    builder = SparkSession.builder.appName(app)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    return spark


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The shared checkpoint folder the cluster names, if any.  A folder named
    only in the session's ``spark.checkpoint.dir`` is applied to the context,
    so that ``DataFrame.checkpoint`` writes there."""
    sc = spark.sparkContext
    found = sc.getCheckpointDir()
    if found:
        return found
    named = spark.conf.get("spark.checkpoint.dir", None)
    if named:
        sc.setCheckpointDir(named)
        return sc.getCheckpointDir()
    return None


def output_root(spark: SparkSession) -> str:
    """Shared folder for job outputs: ``spark.scriptorium.outputDir``, else a
    subfolder of the checkpoint folder.  Never a machine-local default."""
    explicit = spark.conf.get(OUTPUT_DIR_CONF, None)
    if explicit:
        return explicit.rstrip("/")
    base = checkpoint_dir(spark)
    if not base:
        raise RuntimeError(
            f"set {OUTPUT_DIR_CONF} or spark.checkpoint.dir to a shared folder for job outputs")
    return base.rstrip("/") + "/scriptorium"


def new_run_dir(spark: SparkSession, job: str, base: str | None = None) -> str:
    """A fresh, never reused folder for one run of ``job``."""
    stamp = datetime.now(timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{(base or output_root(spark)).rstrip('/')}/{job}/{stamp}-{uuid.uuid4().hex[:12]}"
