"""Storage layouts that make later reads cheap, and a report of their cost.

Spark has no secondary indexes; the equivalent is choosing how files are cut
and sorted.  A table written in the order of a range key lets Parquet
row-group statistics skip most files for a range read; a narrow sorted copy
answers one query shape from fewer bytes; a table partitioned by a column
with few values lets equality reads open only one folder; a column with many
values is cut into buckets, and two tables cut alike join without a shuffle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W


#: Columns that a table stored in ranges has beside its own.
RANGE, WIDTH = "key_range", "range_width"


class DuplicateKeyError(ValueError):
    """Raised when a clustered write meets a repeated key."""


def assert_unique(df: DataFrame, keys: Sequence[str]) -> None:
    """Fail when any key value occurs twice (one aggregate, nothing collected
    but at most one offending key)."""
    dup = df.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 1).limit(1).collect()
    if dup:
        raise DuplicateKeyError(f"key {list(keys)} repeats, e.g. {dup[0].asDict()}")


def write_clustered(df: DataFrame, keys: Sequence[str], path: str, check_unique: bool = True) -> str:
    """Write ``df`` globally sorted by ``keys`` (range partitioned, then sorted
    within each file), after checking that the keys are unique."""
    if check_unique:
        assert_unique(df, keys)
    df.orderBy(*keys).write.mode("errorifexists").parquet(path)
    return path


def time_range(df: DataFrame, ts_col: str, date_col: str, lo: dt.datetime, hi: dt.datetime) -> DataFrame:
    """Rows with ``lo <= ts_col < hi`` from a table that stores ``date_col``,
    the date of ``ts_col``.  The same range is also stated on the date column:
    Parquet row-group statistics skip files on a date predicate, whereas a
    predicate on a timestamp without time zone alone still reads every file."""
    last = (hi - dt.timedelta(microseconds=1)).date()
    return df.where(F.col(date_col).between(lo.date(), last)
                    & (F.col(ts_col) >= F.lit(lo)) & (F.col(ts_col) < F.lit(hi)))


def write_covering(df: DataFrame, keys: Sequence[str], include: Sequence[str], path: str) -> str:
    """Write a narrow copy holding only ``keys`` and ``include``, sorted by ``keys``."""
    df.select(*keys, *[c for c in include if c not in keys]).orderBy(*keys) \
        .write.mode("errorifexists").parquet(path)
    return path


def write_partitioned(df: DataFrame, key: str, path: str) -> str:
    """Write one folder per value of ``key`` (NULL gets its own folder).

    Rows are rebalanced by the key before the write: adaptive execution groups
    each value's rows into few tasks (few files per folder) but splits a value
    holding a large share of the rows over several tasks, so a hot value is
    never written by a single task.
    """
    df.hint("rebalance", key).write.mode("errorifexists").partitionBy(key).parquet(path)
    return path


def write_ranges(df: DataFrame, key: str, path: str, width: int = 1_000_000) -> str:
    """Write one folder for every ``width`` values of a whole-number ``key``, so that
    a change to a few keys has few files to replace (``changes.rewrite_ranges``)."""
    ranged = df.withColumn(RANGE, F.floor(F.col(key) / width))
    return write_partitioned(ranged.withColumn(WIDTH, F.lit(width)), RANGE, path)


def write_bucketed(df: DataFrame, key: str, order: Sequence[str], table: str, path: str, buckets: int | None = None) -> DataFrame:
    """Store ``df`` under ``path`` as the catalogue's table ``table``, cut by
    ``key`` into ``buckets`` (else as many as the session's shuffles have parts)
    and sorted by ``order`` in each.  Tables with the same key and number of
    buckets join on it where they lie.

    Rows are dealt to their bucket before the write, so each bucket is one file.
    A bucket is also the smallest piece of later work: reduce a hot key's rows
    first.  Returns the stored table.
    """
    n = buckets or int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    df.repartition(n, key).write.mode("errorifexists").option("path", path).bucketBy(n, key).sortBy(*order).saveAsTable(table)
    return df.sparkSession.table(table)


@contextmanager
def buckets_joined_in_place(spark: SparkSession) -> Iterator[None]:
    """Jobs run inside join tables where their buckets lie also if the join has
    more keys than the buckets.  Spark otherwise shuffles both sides by all keys,
    in case the buckets are skewed."""
    name = "spark.sql.requireAllClusterKeysForCoPartition"
    before = spark.conf.get(name)
    spark.conf.set(name, "false")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def layout_report(spark: SparkSession, layouts: dict[str, str], base: str | None = None) -> DataFrame:
    """Rows, files, bytes and bytes per row of each stored layout, from the file
    metadata Spark exposes per row (no listing on the driver).

    A layout kept beside the ``base`` one is written again with every load:
    ``extra_bytes`` is what it adds per load of the same rows, and ``times_base``
    what loading both writes, as a multiple of the base alone.
    """
    parts = []
    for name, path in layouts.items():
        per_file = spark.read.parquet(path).select("_metadata.file_path", "_metadata.file_size") \
            .groupBy("file_path").agg(F.count(F.lit(1)).alias("rows"), F.first("file_size").alias("bytes"))
        parts.append(per_file.agg(
            F.count(F.lit(1)).alias("files"),
            F.coalesce(F.sum("rows"), F.lit(0)).cast("bigint").alias("rows"),
            F.coalesce(F.sum("bytes"), F.lit(0)).cast("bigint").alias("bytes")).select(F.lit(name).alias("layout"), "*"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)

    def ratio(n: F.Column, by: F.Column) -> F.Column:
        return F.when(by > 0, (n.cast("decimal(38,0)") / by).cast("decimal(18,2)"))

    base = base or next(iter(layouts))
    alone = F.max(F.when(F.col("layout") == base, F.col("bytes"))).over(W.partitionBy())
    extra = F.when(F.col("layout") == base, F.lit(0)).otherwise(F.col("bytes")).cast("bigint")
    return out.select("*", ratio(F.col("bytes"), F.col("rows")).alias("bytes_per_row"), extra.alias("extra_bytes"),
                      ratio(alone + extra, alone).alias("times_base"))
