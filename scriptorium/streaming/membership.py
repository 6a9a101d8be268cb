"""Collection membership as a keyed stream.

Commands are de-duplicated by seq within the watermark, joined to each
collection's starting point (known or not, its initial members), and grouped
by collection into ``applyInPandasWithState``.  A collection's commands are
buffered in its state until the event-time watermark (12 hours behind the
newest command) passes them, then applied in (ts, seq) order with the same
state machine as the batch replay, holding at most ``cap`` members.
"""

from __future__ import annotations

from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.replay import Membership
from ..sources.tables import SCHEMAS
from . import arrivals

OUTPUT_SCHEMA = ("kind string, seq bigint, collection_id bigint, op string, quote_id bigint, outcome string, "
                 "members array<bigint>")
STATE_SCHEMA = ("known boolean, members array<bigint>, "
                "buffer array<struct<seq:bigint,ts:bigint,op:string,quote_id:bigint>>")


def _micros(ts) -> int:
    return int(pd.Timestamp(ts).value // 1000)


def _fold(cap: int):
    def fold(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        (cid,) = key
        if cid is None:
            return
        if state.exists:
            known, members, buffer = state.get
            members, buffer = [int(x) for x in members or []], [tuple(b) for b in (buffer or [])]
        else:
            known, members, buffer = None, None, []
        if not state.hasTimedOut:
            for pdf in batches:
                for r in pdf.itertuples(index=False):
                    if known is None:
                        known = bool(r.known)
                        members = [int(x) for x in r.init_members] if r.init_members is not None else []
                    buffer.append((int(r.seq), _micros(r.ts), r.op, int(r.quote_id)))
        watermark_us = state.getCurrentWatermarkMs() * 1000
        buffer.sort(key=lambda b: (b[1], b[0]))
        ready = [b for b in buffer if b[1] < watermark_us]
        buffer = [b for b in buffer if b[1] >= watermark_us]
        machine = Membership(bool(known), members or [], cap)
        rows = [("outcome", seq, cid, op, q, machine.apply(op, q), None) for seq, _, op, q in ready]
        if ready:
            rows.append(("members", ready[-1][0], cid, None, None, None, sorted(int(x) for x in machine.members)))
        state.update((bool(known), sorted(int(x) for x in machine.members), buffer))
        if buffer:
            state.setTimeoutTimestamp(min(b[1] for b in buffer) // 1000)
        if rows:
            yield pd.DataFrame(rows, columns=["kind", "seq", "collection_id", "op", "quote_id", "outcome",
                                              "members"])
    return fold


def starting_points(collections: DataFrame, items: DataFrame) -> DataFrame:
    """Per known collection: known = true and its initial distinct members."""
    init = items.groupBy("collection_id").agg(F.array_sort(F.collect_set("quote_id")).alias("init_members"))
    return collections.select("collection_id").distinct().withColumn("known", F.lit(True)) \
        .join(init, "collection_id", "left")


def start(spark: SparkSession, arrivals_dir: str, collections: DataFrame, items: DataFrame, out: str,
          checkpoint: str, cap: int = 50, delay: str = "12 hours", files_per_batch: int | None = None):
    """Run the membership stream over everything that has arrived, then stop."""
    cmds = arrivals.source(spark, SCHEMAS["membership_commands"], arrivals_dir, files_per_batch) \
        .withColumn("event_time", F.col("ts").cast("timestamp")) \
        .withWatermark("event_time", delay) \
        .dropDuplicates(["seq", "event_time"])
    start_points = starting_points(collections, items)
    joined = cmds.where(F.col("collection_id").isNotNull()).join(start_points, "collection_id", "left") \
        .select("collection_id", "seq", "ts", "op", "quote_id",
                F.coalesce("known", F.lit(False)).alias("known"), "init_members", "event_time")
    folded = joined.groupBy("collection_id").applyInPandasWithState(
        _fold(cap), OUTPUT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    writer = folded.writeStream.format("parquet").option("path", f"{out}/events") \
        .option("checkpointLocation", checkpoint).outputMode("append")
    return arrivals.run_to_end(writer)


def outcomes(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(f"{out}/events").where(F.col("kind") == "outcome") \
        .select("seq", "collection_id", "op", "quote_id", "outcome")


def final_members(spark: SparkSession, out: str, collections: DataFrame, items: DataFrame) -> DataFrame:
    """Members of every known collection after the stream: the latest list of
    those it touched, and the initial members of the others."""
    snaps = spark.read.parquet(f"{out}/events").where(F.col("kind") == "members")
    last = snaps.groupBy("collection_id").agg(F.max_by("members", "seq").alias("members"))
    return starting_points(collections, items).join(last, "collection_id", "left") \
        .select("collection_id", F.explode(F.coalesce("members", "init_members")).alias("quote_id"))
