"""Logs of the database behind the platform: blocked sessions, deadlock reports
and the like counters that its transactions set."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import changes
from ..sources.tables import read_table
from .quote_changes import changed_quotes

NO_WAITS, SYSTEM_SESSIONS = "(none)", 50
DEADLOCK = "xml_deadlock_report"

_IDS = "array<struct<_id:string>>"
_LOCK = (f"struct<_kind:string,_objectname:string,_mode:string,`owner-list`:struct<owner:{_IDS}>,"
         f"`waiter-list`:struct<waiter:{_IDS}>>")
# Only the fields named here are read: stack frames, execution stacks and input
# buffers are most of a report and are dropped by leaving them out.
RING_BUFFER_SCHEMA = (
    "event array<struct<_name:string,_timestamp:string,data:struct<value:struct<deadlock:struct<"
    f"`victim-list`:struct<victimProcess:{_IDS}>,"
    "`process-list`:struct<process:array<struct<_id:string,_spid:string,_status:string,_isolationlevel:string>>>,"
    f"`resource-list`:struct<lock:array<{_LOCK}>>>>>>>")


def blocked_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per sample of running requests: how many sessions were blocked, and their
    distinct wait types in name order, or a placeholder.

    A session is blocked if another one, known or not, blocks it.  System
    sessions and the one that took the sample don't count.
    """
    blocked = (F.col("blocked_by") != 0) & (F.col("spid") > SYSTEM_SESSIONS) & ~F.col("is_sampler")
    return read_table(spark, root, "running_requests").groupBy("sample_id").agg(
        F.min("sampled_at").alias("sampled_at"),
        F.count_distinct(F.when(blocked, F.col("spid"))).alias("blocked_sessions"),
        F.array_sort(F.collect_set(F.when(blocked, F.col("wait_type")))).alias("types")).select(
        "sample_id", "sampled_at", "blocked_sessions",
        F.when(F.size("types") > 0, F.array_join("types", ", ")).otherwise(NO_WAITS).alias("wait_types"))


BLOCKED_SUMMARY_SQL = """
SELECT sample_id, min(sampled_at) AS sampled_at,
  count(DISTINCT spid) FILTER (WHERE blocked_by <> 0 AND spid > 50 AND NOT is_sampler) AS blocked_sessions,
  coalesce(string_agg(DISTINCT wait_type, ', ' ORDER BY wait_type)
             FILTER (WHERE blocked_by <> 0 AND spid > 50 AND NOT is_sampler), '(none)') AS wait_types
FROM running_requests GROUP BY sample_id
"""


def shred_events(docs: DataFrame) -> DataFrame:
    """One row per event of every document: server, doc_id, event_no (from 0),
    name, ts, and for deadlocks the graph.  Documents that are no whole XML have
    no events.  All kinds of locks are read alike, with their element's name."""
    one_name = F.regexp_replace(F.regexp_replace("document", r"<(?!deadlock)(\w+lock)(?=[\s>/])", '<lock kind="$1"'), r"</(?!deadlock)\w+lock>", "</lock>")
    parsed = docs.select("server", "doc_id", F.from_xml(one_name, RING_BUFFER_SCHEMA).alias("doc"))
    return parsed.select("server", "doc_id", F.posexplode("doc.event").alias("event_no", "e")).select(
        "server", "doc_id", "event_no", F.col("e._name").alias("name"),
        F.regexp_replace("e._timestamp", "Z$", "").try_cast("timestamp_ntz").alias("ts"), F.col("e.data.value.deadlock").alias("deadlock"))


def _ids(elements: Column) -> Column:
    return F.coalesce(F.transform(elements, lambda x: x["_id"]), F.array().cast("array<string>"))


def _locks(graph: Column) -> Column:
    return F.transform(graph["resource-list"]["lock"], lambda k: F.struct(
        k["_kind"].alias("kind"), k["_objectname"].alias("object"), k["_mode"].alias("mode"),
        _ids(k["owner-list"]["owner"]).alias("owners"), _ids(k["waiter-list"]["waiter"]).alias("waiters")))


def latest_xml_event(spark: SparkSession, root: str, name: str = DEADLOCK, since: dt.datetime = dt.datetime(2026, 1, 1)) -> DataFrame:
    """Every server's newest event called ``name`` after ``since``, with its
    victims, processes and locks.  Of events at the same time the last one in
    the latest document counts."""
    events = shred_events(read_table(spark, root, "deadlock_reports")).where((F.col("name") == name) & (F.col("ts") > F.lit(since)))
    newest = events.groupBy("server").agg(F.max_by(F.struct("doc_id", "ts", "deadlock"), F.struct("ts", "doc_id", "event_no")).alias("n"))
    graph = F.col("n.deadlock")
    return newest.select(
        "server", "n.doc_id", "n.ts", _ids(graph["victim-list"]["victimProcess"]).alias("victims"),
        F.transform(graph["process-list"]["process"], lambda p: F.struct(
            p["_id"].alias("id"), p["_spid"].try_cast("int").alias("spid"), p["_status"].alias("status"),
            p["_isolationlevel"].alias("isolation_level"))).alias("processes"),
        _locks(graph).alias("locks"))


def wait_for_edges(spark: SparkSession, root: str) -> DataFrame:
    """Who waits for whom in every deadlock report, and over which lock; whether
    the other waits for it too, and whether the waiting one was the victim.

    A process may hold a lock and wait for a stronger mode of it; it doesn't wait
    for itself.  A report is small, so its edges are compared within its row.
    """
    reports = shred_events(read_table(spark, root, "deadlock_reports")).where(F.col("name") == DEADLOCK)
    edges = F.flatten(F.transform(_locks(F.col("deadlock")), lambda k: F.flatten(F.transform(k["waiters"], lambda w: F.transform(
        F.filter(k["owners"], lambda o: o != w),
        lambda o: F.struct(k["kind"].alias("kind"), k["object"].alias("object"), w.alias("waiter"), o.alias("owner")))))))
    found = reports.select("server", "doc_id", "event_no", "ts", F.array_distinct(edges).alias("edges"),
                           _ids(F.col("deadlock")["victim-list"]["victimProcess"]).alias("victims"))
    return found.select("*", F.explode("edges").alias("e")).select(
        "server", "doc_id", "event_no", "ts", "e.*",
        F.exists("edges", lambda x: (x["waiter"] == F.col("e.owner")) & (x["owner"] == F.col("e.waiter"))).alias("mutual"),
        F.array_contains("victims", F.col("e.waiter")).alias("waiter_is_victim"))


def set_counter_values(spark: SparkSession, root: str, out: str | None = None, stored: str | None = None) -> DataFrame:
    """Every quote's like count after the logged transactions; writes the changed
    quotes.

    What a transaction sets is stored when it commits, so of several on one quote
    the last to commit wins, with the last value it set.  Transactions that were
    rolled back or never ended change nothing.
    """
    log = read_table(spark, root, "counter_log")
    commits = log.where("op = 'commit'").groupBy("txn_id").agg(F.min("seq").alias("committed_at"))
    writes = log.where("op = 'set'").join(commits, "txn_id").select(
        "quote_id", "like_count", F.struct("committed_at", "seq").alias("written"), F.lit(True).alias("committed"))
    return changed_quotes(spark, root, writes, lambda quotes: changes.keyed_update(
        quotes, writes, "quote_id", "like_count", "written", "committed"), out, stored).select("quote_id", "like_count")


SET_COUNTER_VALUES_SQL = """
WITH done AS (SELECT txn_id, min(seq) AS ended FROM counter_log WHERE op = 'commit' GROUP BY txn_id),
last AS (
  SELECT quote_id, like_count FROM counter_log JOIN done USING (txn_id) WHERE op = 'set'
  QUALIFY row_number() OVER (PARTITION BY quote_id ORDER BY ended DESC, seq DESC) = 1)
SELECT quote_id, coalesce(l.like_count, q.like_count) AS like_count FROM quotes q LEFT JOIN last l USING (quote_id)
"""
