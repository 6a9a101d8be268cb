"""Refresh-token reuse alerts as a keyed stream.

An event names the token it presents, and only the event that issued this token
tells whose it is.  So a first query gives every event its token's group, from the
events that arrived so far: each micro-batch follows its own chains of tokens to
their first one, and looks that up among the tokens named in earlier batches.  An
event that arrives before the one that issued its token waits for it, as long as
events may be late.

A second query reads the named events.  They are buffered in their group's state
until the event-time watermark (12 hours behind the newest event) passes, then
applied in (ts, seq) order with the batch replay's token store, a redelivered one
once.  One alert row is emitted per reuse.  A group idle for the retention period
(30 days after its last event) is dropped from state.

Groups are small and many, and handing one to Python costs far more than its few
events.  So the state's key is a bundle of groups, told by their hash, and each
group keeps its own tokens, buffer and expiry in the bundle.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupStateTimeout

from ..operators.replay import TokenStore, session_groups, whole_numbers
from ..sources.sinks import stage
from ..sources.tables import SCHEMAS
from . import arrivals

NAMED_SCHEMA = f"{SCHEMAS['session_events']}, `group` string"
ALERT_SCHEMA = "seq bigint, ts timestamp_ntz, family_id string, user_id bigint"
STATE_SCHEMA = ("groups array<struct<`group`:string,last:bigint,"
                "tokens:array<struct<h:string,fam:string,user:bigint,exp:bigint,rev:bigint,rep:string>>,"
                "buffer:array<struct<ts:bigint,seq:bigint,op:string,fam:string,user:bigint,h:string,new:string>>>>")
# A checkpoint's state is keyed by it: changing it needs a new checkpoint.
BUNDLES = 1024
_EPOCH = dt.datetime(1970, 1, 1)
_US = dt.timedelta(microseconds=1)


def _none(v):
    return None if v is None or (not isinstance(v, str) and pd.isna(v)) else v


def _fold(ttl: dt.timedelta, retention: dt.timedelta):
    """Apply a bundle's events that the watermark has passed.  Times are whole
    microseconds."""
    ttl_us, retention_us = ttl // _US, retention // _US

    def fold(key, batches: Iterator[pd.DataFrame], state) -> Iterator[pd.DataFrame]:
        groups = {g: (last, tokens, list(buffer)) for g, last, tokens, buffer in state.get[0]} if state.exists else {}
        watermark = state.getCurrentWatermarkMs() * 1000
        for pdf in () if state.hasTimedOut else batches:
            columns = [pdf[c].tolist() for c in ("group", "us", "seq", "op", "family_id", "user_id", "token_hash", "new_hash")]
            for group, ts, seq, op, family, user, h, new in zip(*columns):
                if _none(group) is None:
                    continue
                user = _none(user)
                groups.setdefault(group, (None, [], []))[2].append(
                    (int(ts), seq, op, _none(family), None if user is None else int(user), _none(h), _none(new)))
        kept, wake, alerts = [], [], []
        for group, (last, tokens, buffer) in groups.items():
            ready = {(e[0], e[1]): e for e in buffer if e[0] < watermark}
            if ready:
                buffer = [e for e in buffer if e[0] >= watermark]
                store = TokenStore(ttl_us)
                for token in tokens:
                    store.load(*token)
                for ts, seq in sorted(ready):
                    _, _, op, family, user, h, new = ready[ts, seq]
                    outcome, fam = store.apply(op, ts, family, user, h, new)
                    if outcome == "reused":
                        alerts.append((seq, _EPOCH + ts * _US, fam, store.tokens[h][1]))
                last, tokens = ts if last is None else max(last, ts), list(store.rows())
            due = (min(e[0] for e in buffer) if buffer else last + retention_us) // 1000
            if buffer or due > watermark // 1000:
                kept.append((group, last, tokens, buffer))
                wake.append(due)
        if kept:
            state.update((kept,))
            state.setTimeoutTimestamp(min(wake))
        else:
            state.remove()
        if alerts:
            yield whole_numbers(alerts, ["seq", "ts", "family_id", "user_id"], "user_id")
    return fold


def name_groups(new: DataFrame, batch_id: int, out: str, late: dt.timedelta) -> None:
    """Write a micro-batch's events, and those still waiting, with the ``group`` of
    their token, or NULL while it isn't known.

    A batch reads only what earlier ones wrote and replaces its own output, so
    it may be repeated.  Of the tokens named before, it reads two columns.
    """
    spark, table = new.sparkSession, f"{out}/named"
    before = spark.read.schema(f"{NAMED_SCHEMA}, batch_id int").parquet(table).where(F.col("batch_id") < batch_id) if batch_id else None
    events = new
    if before is not None:
        newest = new.agg(F.max("ts")).first()[0]
        waiting = before.where((F.col("batch_id") == batch_id - 1) & F.col("group").isNull() & F.col("seq").isNotNull()
                               & (F.col("ts") > F.lit(newest - late if newest else None)))
        events = new.unionByName(waiting.select(*new.columns))
    grouped = stage(session_groups(spark, events), out, f"chains-{batch_id}")
    known = grouped.where(F.col("op") == "login").select(F.col("group").alias("_first"), F.col("group").alias("_group"))
    if before is not None:
        known = known.unionByName(before.where(F.col("group").isNotNull() & F.col("new_hash").isNotNull())
                                  .select(F.col("new_hash").alias("_first"), F.col("group").alias("_group")))
    grouped.join(known.dropDuplicates(["_first"]), F.col("group") == F.col("_first"), "left") \
        .select(*new.columns, F.col("_group").alias("group")).write.mode("overwrite").parquet(f"{table}/batch_id={batch_id}")


def start(spark: SparkSession, arrivals_dir: str, out: str, checkpoint: str,
          ttl: dt.timedelta = dt.timedelta(days=7), retention: dt.timedelta = dt.timedelta(days=30),
          late: dt.timedelta = dt.timedelta(hours=12), files_per_batch: int | None = None):
    """Run the reuse-alert stream over everything that has arrived, then stop."""
    arrived = arrivals.source(spark, SCHEMAS["session_events"], arrivals_dir, files_per_batch)
    arrivals.run_to_end(arrived.writeStream.option("checkpointLocation", f"{checkpoint}/groups")
                        .foreachBatch(lambda df, batch_id: name_groups(df, batch_id, out, late)))
    # The end of a log has neither seq nor group; it only moves the watermark.  The
    # fold skips it: Spark would move a filter that drops it before the watermark.
    events = arrivals.source(spark, NAMED_SCHEMA, f"{out}/named") \
        .withColumn("event_time", F.col("ts").cast("timestamp")) \
        .withWatermark("event_time", f"{int(late.total_seconds())} seconds")
    keyed = events.where(F.col("group").isNotNull() | F.col("seq").isNull()) \
        .select(F.pmod(F.xxhash64("group"), F.lit(BUNDLES)).alias("bundle"),
                F.when(F.col("seq").isNotNull(), F.col("group")).alias("group"), F.coalesce("seq", F.lit(0)).alias("seq"),
                F.unix_micros("event_time").alias("us"), "op", "family_id", F.col("user_id").cast("string").alias("user_id"), "token_hash", "new_hash", "event_time")
    alerts = keyed.groupBy("bundle").applyInPandasWithState(
        _fold(ttl, retention), ALERT_SCHEMA, STATE_SCHEMA, "append", GroupStateTimeout.EventTimeTimeout)
    writer = alerts.writeStream.format("parquet").option("path", f"{out}/alerts") \
        .option("checkpointLocation", f"{checkpoint}/alerts").outputMode("append")
    return arrivals.run_to_end(writer)


def alerts(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.schema(ALERT_SCHEMA).parquet(f"{out}/alerts")
