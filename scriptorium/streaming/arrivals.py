"""Replaying a stored log as a stream of arriving files.

The log is cut by its arrival order into a few slices of about equal size.  Each
slice is written into the folder that a stream watches, by as many tasks as it
takes to read it, and the stream then handles all that is new in one micro-batch,
however many files hold it.  ``end_of_log`` adds a marker row whose only purpose
is to move the event-time watermark past the last event, so that buffered state is
released when a finite log ends.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W


def in_row_order(log: DataFrame, name: str = "_position") -> DataFrame:
    """A stored log with every row's number in the order of its files and rows."""
    rows = log.select("*", F.col("_metadata.file_path").alias("_file"), F.col("_metadata.row_index").alias("_row"))
    earlier = W.orderBy("_file").rowsBetween(W.unboundedPreceding, -1)
    files = rows.groupBy("_file").agg((F.max("_row") + 1).alias("_rows")) \
        .select("_file", F.coalesce(F.sum("_rows").over(earlier), F.lit(0)).alias("_before"))
    return rows.join(files, "_file").withColumn(name, F.col("_before") + F.col("_row")).drop("_file", "_row", "_before")


def slices(log: DataFrame, order: str, n: int) -> Iterator[DataFrame]:
    """The log in at most ``n`` parts, one after the other in ``order``; rows that
    are equal in it arrive together.  Only the parts' borders reach the driver."""
    borders = log.agg(F.percentile_approx(order, [i / n for i in range(1, n)], 1000)).first()[0] or []
    low = None
    for high in [*sorted(set(borders)), None]:
        part = log if low is None else log.where(F.col(order) > F.lit(low))
        yield part if high is None else part.where(F.col(order) <= F.lit(high))
        low = high


def end_of_log(spark: SparkSession, schema: str, ts_col: str, folder: str, after) -> None:
    """Append a marker row with every column NULL except ``ts_col`` = ``after``."""
    row = spark.createDataFrame([(after,)], f"{ts_col} timestamp_ntz")
    full = spark.createDataFrame([], schema)
    full.unionByName(row, allowMissingColumns=True).write.mode("errorifexists").parquet(folder)


def source(spark: SparkSession, schema: str, folder: str, files_per_batch: int | None = None) -> DataFrame:
    """A stream over the arrival folder: all new files in one micro-batch, or at
    most ``files_per_batch`` of them, oldest first."""
    reader = spark.readStream.schema(schema).option("recursiveFileLookup", "true")
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(folder)


def run_to_end(writer) -> object:
    """Start a query that processes everything available, wait for it, and
    return the finished query (its progress carries the metrics)."""
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()
    return query


def dropped_late(query) -> int:
    """Rows the watermark dropped as too late, over the query's progress."""
    total = 0
    for p in query.recentProgress:
        for op in p.get("stateOperators", []) if isinstance(p, dict) else p.stateOperators:
            total += (op.get("numRowsDroppedByWatermark", 0) if isinstance(op, dict)
                      else op.numRowsDroppedByWatermark)
    return total
