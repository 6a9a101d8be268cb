"""Hourly view totals that follow the view log as it arrives.

The stream remembers every view_id, so a redelivered copy counts once however
late it comes; there is no watermark, so no late view is dropped.  On a cluster,
keep that state in the RocksDB store, which holds it on disk.

Each micro-batch adds one table of increments, in a folder named after the
batch.  A batch replayed after a failure replaces its own folder, and the totals
at any moment are the sums over all increments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sources.tables import SCHEMAS
from . import arrivals


def _add(new: DataFrame, batch_id: int, out: str) -> None:
    day = F.to_date("viewed_at").cast("timestamp_ntz")
    hour = day + F.make_dt_interval(hours=F.hour("viewed_at"))
    new.groupBy(hour.alias("hour"), "quote_id").agg(F.count("*").alias("views"), F.sum("dwell_seconds").alias("dwell_seconds")) \
        .write.mode("overwrite").parquet(f"{out}/increments/batch_id={batch_id}")


def start(spark: SparkSession, arrivals_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Count everything that has arrived, then stop; a later start goes on from there."""
    stream = arrivals.source(spark, SCHEMAS["quote_views"], arrivals_dir, files_per_batch)
    new = stream.select("view_id", "quote_id", "viewed_at", "dwell_seconds").dropDuplicates(["view_id"])
    return arrivals.run_to_end(new.writeStream.option("checkpointLocation", checkpoint)
                               .foreachBatch(lambda df, batch_id: _add(df, batch_id, out)))


def totals(spark: SparkSession, out: str) -> DataFrame:
    """The current totals; they can be read while the stream runs."""
    return spark.read.parquet(f"{out}/increments").groupBy("hour", "quote_id").agg(
        F.sum("views").alias("views"), F.sum("dwell_seconds").alias("dwell_seconds"))
