"""Writing snapshots and publishing several tables at once.

Parquet folders cannot be updated in place, so every change job writes a new
snapshot.  Tables that belong together are written under one new version
folder; a ``_PUBLISHED`` marker is created only after every table is complete,
and readers resolve the newest marked version.  A failed or half-written run
therefore never becomes visible.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession

MARKER = "_PUBLISHED"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def exists(spark: SparkSession, path: str) -> bool:
    fs, hpath = _fs(spark, path)
    return fs.exists(hpath)


def _new_version() -> str:
    return datetime.now(timezone.utc).strftime("v%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]


def write_table(df: DataFrame, path: str, *, partition_by: list[str] | None = None, compression: str | None = None) -> str:
    """Write ``df`` as Parquet to a folder that must not exist yet."""
    writer = df.write.mode("errorifexists")
    if compression:
        writer = writer.option("compression", compression)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
    return path


def stage(df: DataFrame, root: str, name: str, compression: str | None = None) -> DataFrame:
    """Write ``df`` once to a new folder under ``root`` and read it back.

    Used where several outputs derive from one expensive computation (JSON
    parsing, an ordered fold): the work runs once, and the outputs read the
    staged columns they need.  The written table also cuts the lineage, so a
    lost executor recomputes from the staged files, not from the raw input.
    Texts take half the room with ``compression`` "zstd".
    """
    path = f"{root.rstrip('/')}/_staged-{name}-{uuid.uuid4().hex[:12]}"
    write_table(df, path, compression=compression)
    return df.sparkSession.read.parquet(path)


def publish(spark: SparkSession, root: str,
            tables: dict[str, DataFrame | Callable[[dict[str, str]], DataFrame]],
            partition_by: dict[str, list[str]] | None = None) -> dict[str, str]:
    """Write every table under one new version of ``root``, then mark it published.

    A table may be given as a function of the folders written before it (for
    a summary read from a table just written).  Returns the folder of each table.
    """
    version = f"{root.rstrip('/')}/{_new_version()}"
    paths: dict[str, str] = {}
    for name, df in tables.items():
        if callable(df):
            df = df(dict(paths))
        paths[name] = write_table(df, f"{version}/{name}", partition_by=(partition_by or {}).get(name))
    fs, marker = _fs(spark, f"{version}/{MARKER}")
    out = fs.create(marker, False)
    out.write(bytearray(json.dumps(sorted(paths)).encode()))
    out.close()
    return paths


def latest_version(spark: SparkSession, root: str) -> str | None:
    """The newest published version folder under ``root``."""
    fs, base = _fs(spark, root)
    if not fs.exists(base):
        return None
    versions = sorted(
        (status.getPath().toString() for status in fs.listStatus(base) if status.isDirectory()),
        reverse=True)
    for version in versions:
        fs2, marker = _fs(spark, f"{version}/{MARKER}")
        if fs2.exists(marker):
            return version
    return None


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` from the newest published version under ``root``."""
    version = latest_version(spark, root)
    if version is None:
        raise FileNotFoundError(f"no published version under {root}")
    return spark.read.parquet(f"{version}/{name}")
