"""Pricing order requests as they arrive.

A request is flagged for review when an earlier accepted request's trimmed
customer name equals its raw name.  The stream remembers the first accepted
arrival of every trimmed name in a streaming aggregate, and each micro-batch
gets, beside its own requests, the first arrivals of the names it carries.  That
is all it needs: a raw name that equals a trimmed one is its own trimmed name.  A
micro-batch thus touches only the state of its names; nothing is re-read from
earlier batches.  Rejects leave no state.

Each micro-batch's outputs are written to folders named after the batch with
overwrite, so a batch replayed after a failure replaces its own output
instead of duplicating it; the checkpoint holds the first arrivals and makes a
restarted query continue with the first uncommitted batch.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import pricing
from ..plans.orders import price
from ..sources.orders import accepted, parse_requests
from ..sources.tables import SCHEMAS
from . import arrivals

STREAM_COLUMNS = ["request_id", "customer_name", "review_required", "line_count", "total", "order_number",
                  "summary"]


def with_first_arrivals(requests: DataFrame) -> DataFrame:
    """Raw requests, parsed, and below them a row for each trimmed name they
    carry: ``customer`` and its ``first_arrival`` so far, without a ``request_id``."""
    parsed = parse_requests(requests.where(F.col("request_id").isNotNull()))
    names = pricing.first_arrivals(accepted(parsed)).withColumnRenamed("_first", "first_arrival")
    return parsed.unionByName(names, allowMissingColumns=True)


def flag_repeats(batch: DataFrame) -> DataFrame:
    """The accepted requests of a micro-batch with ``review_required``."""
    requests = batch.where(F.col("request_id").isNotNull()).drop("first_arrival")
    names = batch.where(F.col("request_id").isNull()).select("customer", F.col("first_arrival").alias("_first"))
    return pricing.repeat_flags(accepted(requests), first_seen=names)


def price_batch(batch: DataFrame, batch_id: int, out: str) -> None:
    """Price one micro-batch and write its outputs idempotently.  The batch is
    kept while it is written twice, so its requests are parsed and its names
    looked up once."""
    batch = batch.persist()
    batch.where(F.col("reason").isNotNull()).select("request_id", "received_at", "reason") \
        .write.mode("overwrite").parquet(f"{out}/rejected/batch_id={batch_id}")
    price(flag_repeats(batch), flagged=True).select(*STREAM_COLUMNS) \
        .write.mode("overwrite").parquet(f"{out}/priced/batch_id={batch_id}")
    batch.unpersist()


def start(spark: SparkSession, arrivals_dir: str, out: str, checkpoint: str, files_per_batch: int | None = None):
    """Run the pricing stream over everything that has arrived, then stop."""
    stream = arrivals.source(spark, SCHEMAS["order_requests"], arrivals_dir, files_per_batch)
    writer = with_first_arrivals(stream).writeStream.outputMode("update").option("checkpointLocation", checkpoint) \
        .foreachBatch(lambda df, bid: price_batch(df, bid, out))
    return arrivals.run_to_end(writer)


def results(spark: SparkSession, out: str) -> DataFrame:
    """Everything the stream has priced so far."""
    return spark.read.parquet(f"{out}/priced").select(*STREAM_COLUMNS)


__all__ = ["start", "results", "price_batch", "flag_repeats", "pricing"]
