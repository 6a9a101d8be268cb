"""Table changes as new snapshots: identity appends, inserts of absent keys,
soft and cascading deletes, counter updates and schema evolution.

Parquet folders are not updated in place; each operator returns the new
contents, and the caller writes them as a new snapshot (see ``sources.sinks``).
A table stored in ranges of keys may instead have only those ranges replaced that
a change touches.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.sinks import stage
from .layout import RANGE, WIDTH
from .sequence import number_in_order, number_within


def append_with_identity(target: DataFrame, rows: DataFrame, id_col: str, order: Sequence[str],
                         bucket: Column) -> tuple[DataFrame, DataFrame]:
    """Give ``rows`` new ids: the target's greatest id plus each row's position
    in ``order`` (1, 2, ...).  Returns (appended rows with ``new_id``, new table).

    Positions come from chunked numbering, so no single task sees the batch;
    the greatest id is a scalar subquery computed once and shared by every task.
    """
    top = target.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    numbered = number_within(rows, [], order, bucket, name="_pos")
    appended = numbered.withColumn("new_id", (top + F.col("_pos")).cast("bigint")).drop("_pos")
    return appended, target


def insert_if_absent(table: DataFrame, candidates: DataFrame, key: str, table_key: Column,
                     id_col: str, base: str) -> DataFrame:
    """Distinct candidate keys with no equal ``table_key`` value in ``table``,
    each with a new id: the greatest ``id_col`` plus the key's rank in ascending
    key order.  Intermediate rows are written under ``base``."""
    present = table.select(table_key.alias("_k")).distinct()
    absent = candidates.select(key).distinct().join(present, F.col(key) == F.col("_k"), "left_anti")
    top = table.agg(F.coalesce(F.max(id_col), F.lit(0))).scalar()
    return number_in_order(absent, [key], base).select((top + F.col("place") + 1).cast("bigint").alias(id_col), key)


def rewrite_ranges(spark: SparkSession, path: str, keys: DataFrame, key: str, change: Callable[[DataFrame], DataFrame],
                   base: str) -> DataFrame:
    """Apply ``change``, which keeps ``key``, to the ranges of the stored table that
    hold one of ``keys``, and replace only their files.  Returns the table.

    The new rows are written under ``base`` before they replace the old ones, so
    a lost executor never has to read what is being replaced.  Ranges are
    replaced one after the other: let readers wait for the end, and run the
    change again if it was cut short before the first.
    """
    table = spark.read.parquet(path)
    width = table.select(WIDTH).first()
    if width:
        touched = keys.select(F.floor(F.col(key) / width[0]).alias(RANGE)).distinct()
        old = table.join(touched, RANGE, "left_semi")
        new = change(old.drop(RANGE, WIDTH)).withColumn(WIDTH, F.lit(width[0])).withColumn(RANGE, F.floor(F.col(key) / width[0]))
        stage(new, base, "ranges").hint("rebalance", RANGE).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy(RANGE).parquet(path)
    return spark.read.parquet(path).drop(RANGE, WIDTH)


def soft_delete(table: DataFrame, keys: DataFrame, key: str, flag: str = "is_deleted"
                ) -> tuple[DataFrame, DataFrame]:
    """Flag live rows named by ``keys``.  Returns (one row per distinct key with
    result 'deleted' or 'not_found', the new table with every row kept)."""
    distinct = keys.select(key).distinct()
    live = table.where(~F.col(flag)).select(key).withColumn("_hit", F.lit(True))
    results = distinct.join(live, key, "left").select(
        key, F.when(F.col("_hit"), "deleted").otherwise("not_found").alias("result"))
    hits = results.where(F.col("result") == "deleted").select(key).withColumn("_del", F.lit(True))
    updated = table.join(hits, key, "left").select(
        *[F.col(c) if c != flag else (F.col(flag) | F.coalesce(F.col("_del"), F.lit(False))).alias(flag)
          for c in table.columns])
    return results, updated


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def cascade_delete(parents: DataFrame, children: DataFrame, keys: DataFrame, key: str
                   ) -> tuple[DataFrame, DataFrame]:
    """Remove the parents named by ``keys`` and every child they own."""
    k = keys.select(key).distinct()
    return parents.join(k, key, "left_anti"), children.join(k, key, "left_anti")


def keyed_update(table: DataFrame, changes: DataFrame, key: str, value: str, seq: str,
                 committed: str) -> DataFrame:
    """Set ``value`` by key from committed changes; the change with the greatest
    ``seq`` wins.  Keys without committed changes keep their value."""
    last = changes.where(F.col(committed)).groupBy(key).agg(
        F.max_by(F.col(value), F.col(seq)).alias("_new"))
    joined = table.join(last, key, "left")
    return joined.select(*[F.coalesce(F.col("_new"), F.col(c)).alias(c) if c == value else F.col(c)
                           for c in table.columns])


def apply_increments(table: DataFrame, deltas: DataFrame, key: str, value: str, delta: str,
                     committed: Column) -> DataFrame:
    """Add the committed deltas per key to ``value``; keys absent from the
    table are ignored.  Deltas are summed map-side before the join."""
    sums = deltas.where(committed).groupBy(key).agg(F.sum(delta).alias("_inc"))
    joined = table.join(sums, key, "left")
    return joined.select(*[(F.col(c) + F.coalesce(F.col("_inc"), F.lit(0))).cast("bigint").alias(c)
                           if c == value else F.col(c) for c in table.columns])


def evolve_schema(table: DataFrame, add: dict[str, Column], drop: Sequence[str] = ()) -> DataFrame:
    """Add columns (a default value, or a typed NULL) and drop others."""
    return table.withColumns(add).drop(*drop)
