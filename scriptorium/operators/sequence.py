"""Exact positions, running sums and row offsets within ordered groups.

A window partitioned by a key sends every row of that key to one task, so a
key holding a third of the table becomes a third of the job in one task, and
a window with no key at all runs the whole table in one task.  These operators
avoid both.  Rows are cut into *chunks*: the key plus a bucket that grows with
the ordering (for time-ordered data, the hour or minute of the timestamp).

1. a window partitioned by (key, bucket) numbers rows and sums measures
   inside each chunk -- a hot key is spread over many chunks;
2. a small table of per-chunk counts and sums, one row per chunk, gives each
   chunk the totals of all chunks before it in the same key;
3. position = offset + local position, running sum = offset + local sum.

Row offsets (previous or next row) are then equi-joins on (key, position +/- k),
which hash on the position and so are balanced whatever the key skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..sources.sinks import stage


def epoch_micros(ts: str | Column) -> Column:
    """Microseconds from 1970 to a timestamp without time zone, read as it
    stands, so that the session's time zone and its clock changes don't matter."""
    c = F.col(ts) if isinstance(ts, str) else ts
    minutes = F.unix_date(c.cast("date")).cast("long") * 1440 + F.hour(c) * 60 + F.minute(c)
    return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), c) * 1_000_000).cast("long")


def time_bucket(ts: str | Column, seconds: int) -> Column:
    """Bucket number of a timestamp for chunks of ``seconds`` seconds."""
    return F.floor(epoch_micros(ts) / F.lit(seconds * 1_000_000))


def join_on_keys(left: DataFrame, right: DataFrame, cols: Sequence[str], how: str = "inner",
                 keep: Sequence[str] = ()) -> DataFrame:
    """Join ``right`` to ``left`` on ``cols`` with NULL matching NULL and return
    the columns of ``left`` followed by ``keep`` from ``right``.

    The right side's key columns are renamed first, so the join stays
    unambiguous when both sides derive from the same DataFrame.
    """
    renamed = right.select(*[F.col(c).alias(f"_rk_{i}") for i, c in enumerate(cols)],
                           *[F.col(c) for c in keep])
    cond = None
    for i, c in enumerate(cols):
        term = left[c].eqNullSafe(renamed[f"_rk_{i}"])
        cond = term if cond is None else cond & term
    joined = left.join(renamed, cond, how)
    return joined.select(*[left[c] for c in left.columns], *[renamed[c] for c in keep])


def number_within(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], bucket: Column,
                  name: str = "ordinal", running: dict[str, Column] | None = None) -> DataFrame:
    """Add ``name``, the 1-based position of each row within its key in ``order``.

    ``order`` must be a total order within the key and ``bucket`` must never
    decrease along it.  ``running`` maps output names to measures whose running
    sum (this row included) is added as well.  ``keys`` may be empty, which
    numbers the whole table without a single-task window over its rows: the
    only unpartitioned window then runs over the chunk table, one small row
    per bucket (for minute buckets, at most 525,600 rows per year of data,
    whatever the number of rows in each minute).
    """
    keys = list(keys)
    running = running or {}
    # One struct column names the chunk.  It is never NULL itself and NULL
    # fields compare equal inside it, so joining rows back to their chunk's
    # offsets is a plain equi-join on the column the numbering window already
    # partitioned the rows by: the rows are not shuffled a second time.
    base = df.withColumn("_bucket", bucket) \
        .withColumn("_chunk", F.struct(*[F.col(k) for k in keys], F.col("_bucket")))
    local = W.partitionBy("_chunk").orderBy(*order)
    upto = local.rowsBetween(W.unboundedPreceding, W.currentRow)
    d = base.withColumn("_local", F.row_number().over(local))
    for out, measure in running.items():
        d = d.withColumn(f"_lsum_{out}", F.sum(measure).over(upto))

    aggs = [F.count(F.lit(1)).alias("_n")] + [F.sum(m).alias(f"_csum_{o}") for o, m in running.items()]
    chunks = base.groupBy("_chunk").agg(*aggs)
    key_fields = [F.col("_chunk").getField(k) for k in keys]
    before = (W.partitionBy(*key_fields) if keys else W).orderBy(F.col("_chunk").getField("_bucket")) \
        .rowsBetween(W.unboundedPreceding, -1)
    offsets = chunks.select(
        "_chunk",
        F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before"),
        *[F.sum(f"_csum_{o}").over(before).alias(f"_bsum_{o}") for o in running])

    joined = d.join(offsets, "_chunk")
    return joined.select(
        *df.columns,
        (F.col("_before") + F.col("_local")).alias(name),
        *[_running_total(F.col(f"_bsum_{o}"), F.col(f"_lsum_{o}")).alias(o) for o in running])


def _running_total(before: Column, local: Column) -> Column:
    """Sum of earlier chunks plus the running sum inside the chunk, NULL only
    when every value so far is NULL (as SQL's running SUM)."""
    return F.when(before.isNull() & local.isNull(), F.lit(None)) \
        .otherwise(F.coalesce(before, F.lit(0)) + F.coalesce(local, F.lit(0)))


def number_in_order(df: DataFrame, order: Sequence[str], base: str, name: str = "place") -> DataFrame:
    """Add ``name``, each row's number from 0 in ascending ``order``, nulls first.

    For orders without an even bucket, such as names that share a prefix.  Spark
    learns the borders of equal ranges from the rows, each task numbers its own
    range, and the sizes of the ranges before are added.  Rows are written under
    ``base`` twice: once because dealing by range reads them twice, and once
    dealt, so that the numbers stay the same.
    """
    by = [F.col(c).asc_nulls_first() for c in order]
    dealt = stage(stage(df, base, "unordered").repartitionByRange(*by).sortWithinPartitions(*by).select(
        "*", F.spark_partition_id().alias("_range"),
        F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1)).alias("_row")), base, "ordered")
    earlier = W.orderBy("_range").rowsBetween(W.unboundedPreceding, -1)
    ranges = dealt.groupBy("_range").agg(F.count("*").alias("_n")) \
        .select("_range", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before"))
    return dealt.join(ranges, "_range").select(*df.columns, (F.col("_before") + F.col("_row")).alias(name))


def attach_offset(numbered: DataFrame, keys: Sequence[str], ordinal: str, k: int,
                  values: dict[str, str]) -> DataFrame:
    """Add columns taken from the row ``k`` places earlier (``k`` > 0) or later
    (``k`` < 0) within the same key; NULL where there is no such row.

    ``values`` maps new column names to source columns of ``numbered``.
    """
    keys = list(keys)
    src = numbered.select(
        *keys, (F.col(ordinal) + F.lit(k)).alias(ordinal),
        *[F.col(src_col).alias(new) for new, src_col in values.items()])
    return join_on_keys(numbered, src, keys + [ordinal], how="left", keep=list(values))


def ranks_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], tie: str, bucket: Column) -> DataFrame:
    """Add four positions within the key: ``ordinal`` in ``order``, and by ``tie``
    alone ``rank``, ``dense_rank`` and ``range_count``, the rows up to and with
    all those that share its value.

    ``tie`` comes first in ``order`` and decides the ``bucket``, so tied rows lie
    in one chunk, and a chunk's own ranks need only the totals before it.
    """
    keys = list(keys)
    base = df.withColumn("_chunk", F.struct(*keys, bucket.alias("_bucket")))
    rows, ties = W.partitionBy("_chunk").orderBy(*order), W.partitionBy("_chunk").orderBy(tie)
    local = {"ordinal": F.row_number().over(rows), "rank": F.rank().over(ties),
             "dense_rank": F.dense_rank().over(ties), "range_count": F.count("*").over(ties)}
    before = (W.partitionBy(*[F.col("_chunk").getField(k) for k in keys]) if keys else W) \
        .orderBy(F.col("_chunk").getField("_bucket")).rowsBetween(W.unboundedPreceding, -1)
    offsets = base.groupBy("_chunk", tie).agg(F.count("*").alias("_n")).groupBy("_chunk") \
        .agg(F.sum("_n").alias("_rows"), F.count("*").alias("_values")) \
        .select("_chunk", *[F.coalesce(F.sum(c).over(before), F.lit(0)).alias(c) for c in ("_rows", "_values")])
    return base.select("*", *[c.alias(f"_{name}") for name, c in local.items()]).join(offsets, "_chunk").select(
        *df.columns, *[(F.col(f"_{name}") + F.col("_values" if name == "dense_rank" else "_rows")).alias(name) for name in local])


def neighbours_within(df: DataFrame, keys: Sequence[str], order: Sequence[str], bucket: Column,
                      values: dict[str, tuple[str, int]]) -> DataFrame:
    """Add columns taken from nearby rows of the same key.  ``values`` maps each
    new name to a column and how many rows earlier (or, negative, later) it is
    read; NULL where there is no such row.

    Nearly all neighbours lie in the row's own chunk.  Only rows at the edges of
    chunks look further, in a window that holds nothing but such rows.
    """
    def read(window) -> dict[str, Column]:
        return {new: (F.lag(c, k) if k > 0 else F.lead(c, -k)).over(window) for new, (c, k) in values.items()}

    reach = max(abs(k) for _, k in values.values())
    chunk = W.partitionBy("_chunk")
    rows = df.withColumn("_chunk", F.struct(*keys, bucket.alias("_bucket"))).select(
        "*", (F.row_number().over(chunk.orderBy(*order)) - 1).alias("_before"), F.count("*").over(chunk).alias("_size"),
        *[c.alias(new) for new, c in read(chunk.orderBy(*order)).items()]) \
        .withColumn("_after", F.col("_size") - F.col("_before") - 1)
    at_edge = F.least("_before", "_after") < reach
    across = read(W.partitionBy(*keys).orderBy(*order))
    edges = rows.where(at_edge).select(*df.columns, *[
        F.when(F.col("_before" if k > 0 else "_after") >= abs(k), F.col(new)).otherwise(across[new]).alias(new)
        for new, (_, k) in values.items()])
    return rows.where(~at_edge).select(*df.columns, *values).unionByName(edges)
