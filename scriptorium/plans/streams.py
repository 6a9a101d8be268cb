"""The streaming jobs run over a stored log replayed as arriving files.

Each job cuts the log, in arrival order, into slices.  It releases a slice, runs
its stream over it and stops; the next run resumes from the same checkpoint.  The
last slice comes with an end-of-log marker that moves the watermark past the last
event.  The answer equals the batch twin.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources.tables import SCHEMAS, read_table
from ..streaming import arrivals
from ..streaming import membership as membership_stream
from ..streaming import orders as orders_stream
from ..streaming import sessions as sessions_stream
from ..streaming import views as views_stream

SLICES = 3


def _replay(spark: SparkSession, log: DataFrame, order: str, base: str, run, ends: str | None = None) -> None:
    """Feed the log through the stream slice by slice, and write how many events
    came too late to ``dropped_late``.  ``ends`` names the log's table if its
    stream waits for later events."""
    late, src = 0, f"{base}/arrivals"
    parts = list(arrivals.slices(log, order, SLICES))
    for i, part in enumerate(parts):
        part.drop("_position").write.mode("errorifexists").parquet(f"{src}/slice-{i:06d}")
        if ends and i == len(parts) - 1:
            newest = log.agg(F.max("ts")).first()[0] or dt.datetime(1970, 1, 1)
            arrivals.end_of_log(spark, SCHEMAS[ends], "ts", f"{src}/end", newest + dt.timedelta(days=1))
        late += arrivals.dropped_late(run(src))
    spark.createDataFrame([(late,)], "dropped_late bigint").write.parquet(f"{base}/dropped_late")


def stream_orders(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Price order requests as a stream with a stop and restart in the middle."""
    base = out or new_run_dir(spark, "order_stream")
    reqs = read_table(spark, root, "order_requests")
    _replay(spark, reqs, "received_at", base, lambda src: orders_stream.start(spark, src, f"{base}/out", f"{base}/checkpoint"))
    return orders_stream.results(spark, f"{base}/out")


def stream_membership(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Replay membership commands as a keyed stream; returns each command's outcome."""
    base = out or new_run_dir(spark, "membership_stream")
    cmds = read_table(spark, root, "membership_commands")
    coll = read_table(spark, root, "quote_collections")
    items = read_table(spark, root, "collection_items")
    _replay(spark, cmds, "seq", base, lambda src: membership_stream.start(
        spark, src, coll, items, f"{base}/out", f"{base}/checkpoint"), "membership_commands")
    membership_stream.final_members(spark, f"{base}/out", coll, items).write.parquet(f"{base}/final_members")
    return membership_stream.outcomes(spark, f"{base}/out")


def stream_session_reuse(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Raise one alert per refresh-token reuse from the session log as a stream."""
    base = out or new_run_dir(spark, "session_stream")
    _replay(spark, read_table(spark, root, "session_events"), "seq", base,
            lambda src: sessions_stream.start(spark, src, f"{base}/out", f"{base}/checkpoint"), "session_events")
    return sessions_stream.alerts(spark, f"{base}/out")


def stream_view_totals(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Hourly views and dwell time per quote, kept up to date while the view
    log arrives in the order of its rows."""
    base = out or new_run_dir(spark, "view_stream")
    _replay(spark, arrivals.in_row_order(read_table(spark, root, "quote_views")), "_position", base,
            lambda src: views_stream.start(spark, src, f"{base}/out", f"{base}/checkpoint"))
    return views_stream.totals(spark, f"{base}/out")


STREAM_VIEW_TOTALS_SQL = """
SELECT date_trunc('hour', viewed_at) AS hour, quote_id, count(*) AS views, sum(dwell_seconds) AS dwell_seconds
FROM (SELECT DISTINCT view_id, quote_id, viewed_at, dwell_seconds FROM quote_views)
GROUP BY ALL
"""
