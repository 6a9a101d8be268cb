"""Refresh tokens and the session log: status, lookups, family revocation,
snapshot comparison and the full session replay; plus the collection
membership replay."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import replay
from ..operators.hierarchy import cut_lineage
from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import read_table


def token_status(spark: SparkSession, root: str,
                 as_of: dt.datetime = dt.datetime(2026, 4, 1)) -> DataFrame:
    """Reused if revoked (at any time), else Expired if expiry <= ``as_of``, else Valid."""
    t = read_table(spark, root, "refresh_tokens")
    status = F.when(F.col("revoked_at").isNotNull(), "Reused") \
        .when(F.col("expires_at") <= F.lit(as_of), "Expired").otherwise("Valid")
    return t.select("token_id", "family_id", status.alias("status"))


TOKEN_STATUS_SQL = """
SELECT token_id, family_id,
  CASE WHEN revoked_at IS NOT NULL THEN 'Reused'
       WHEN expires_at <= TIMESTAMP '2026-04-01 00:00:00' THEN 'Expired' ELSE 'Valid' END AS status
FROM refresh_tokens
"""


def match_presented_tokens(spark: SparkSession, root: str) -> DataFrame:
    """The stored token and user behind every presented hash, comparing hashes
    as upper-case hex; NULLs when none matches."""
    ev = read_table(spark, root, "session_events").where(F.col("token_hash").isNotNull()) \
        .select("seq", F.upper("token_hash").alias("_h"))
    tok = read_table(spark, root, "refresh_tokens").select(F.upper("token_hash").alias("_th"), "token_id",
                                                          "user_id")
    return ev.join(tok, ev["_h"] == tok["_th"], "left").select("seq", "token_id", "user_id")


MATCH_PRESENTED_TOKENS_SQL = """
SELECT e.seq, t.token_id, t.user_id FROM session_events e
LEFT JOIN refresh_tokens t ON upper(t.token_hash) = upper(e.token_hash)
WHERE e.token_hash IS NOT NULL
"""


def revoked_families(tokens: DataFrame, events: DataFrame) -> DataFrame:
    """The token table with every token of a family revoked at the family's
    first reuse (a refresh presenting a token revoked at or before it);
    earlier revocation times stay."""
    refreshes = events.where(F.col("op") == "refresh").select(F.col("token_hash").alias("_h"), "ts")
    revoked = tokens.where(F.col("revoked_at").isNotNull()).select("token_hash", "family_id", "revoked_at")
    reuses = refreshes.join(revoked, refreshes["_h"] == revoked["token_hash"]) \
        .where(F.col("revoked_at") <= F.col("ts"))
    first = reuses.groupBy("family_id").agg(F.min("ts").alias("_first_reuse"))
    joined = tokens.join(first, "family_id", "left")
    return joined.select(*[F.coalesce("revoked_at", "_first_reuse").alias(c) if c == "revoked_at" else F.col(c)
                           for c in tokens.columns])


def revoke_reused_families(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the refresh-token snapshot with reused families revoked; returns
    token_id, family_id and the new revoked_at."""
    new = revoked_families(read_table(spark, root, "refresh_tokens"), read_table(spark, root, "session_events"))
    paths = sinks.publish(spark, out or new_run_dir(spark, "tokens_snapshot"), {"refresh_tokens": new})
    return spark.read.parquet(paths["refresh_tokens"]).select("token_id", "family_id", "revoked_at")


_REVOKED_SQL = """
WITH reuse AS (
  SELECT t.family_id, min(e.ts) AS first_reuse
  FROM session_events e JOIN refresh_tokens t ON t.token_hash = e.token_hash
  WHERE e.op = 'refresh' AND t.revoked_at IS NOT NULL AND t.revoked_at <= e.ts
  GROUP BY t.family_id),
after AS (
  SELECT t.token_id, t.token_hash, t.user_id, t.family_id, t.created_at, t.expires_at,
         coalesce(t.revoked_at, r.first_reuse) AS revoked_at, t.replaced_by_hash
  FROM refresh_tokens t LEFT JOIN reuse r ON r.family_id = t.family_id)"""

REVOKE_REUSED_FAMILIES_SQL = _REVOKED_SQL + """
SELECT token_id, family_id, revoked_at FROM after
"""


def _digests(rows: DataFrame, key: str, width: int) -> DataFrame:
    """Per range of ``width`` keys: its rows, and the sums of two 64-bit hashes of
    each row, in halves that can't overflow."""
    values = [c for name in sorted(rows.columns) for c in (F.col(name), F.col(name).isNull())]
    hashes = F.xxhash64(*values), F.xxhash64(F.lit("again"), *values)
    halves = [half for h in hashes for half in (h.bitwiseAND(F.lit(0xFFFFFFFF)), F.shiftright(h, 32))]
    return rows.groupBy(F.floor(F.col(key) / width).alias("range")).agg(
        F.struct(F.count("*").alias("n"), *[F.sum(h).alias(f"h{i}") for i, h in enumerate(halves)]).alias("digest"))


def changed_ranges(before: DataFrame, after: DataFrame, key: str, width: int) -> DataFrame:
    """The ranges of keys in which two snapshots differ."""
    old, new = _digests(before, key, width), _digests(after, key, width).withColumnRenamed("digest", "other")
    return old.join(new, "range", "full_outer").where(~F.col("digest").eqNullSafe(F.col("other"))).select("range")


def snapshot_diff(before: DataFrame, after: DataFrame, key: str, watch: str, width: int = 10_000) -> DataFrame:
    """Rows only before ('removed'), only after ('added'), or in both with any
    column different, NULL equal to NULL ('changed'); with ``watch`` on each
    side.

    Digests of every ``width`` keys are compared first, and only rows of ranges
    that differ are joined: two nearly equal snapshots shuffle little more than
    their digests.  Both sides should be stored tables, since each is read twice.
    """
    cols = [c for c in before.columns if c != key]
    ranges = cut_lineage(before.sparkSession, changed_ranges(before, after, key, width))

    def touched(rows: DataFrame) -> DataFrame:
        return rows.withColumn("range", F.floor(F.col(key) / width)).join(ranges, "range", "left_semi")

    b = touched(before).select(F.col(key).alias("_kb"), F.struct(*cols).alias("_b"))
    a = touched(after).select(F.col(key).alias("_ka"), F.struct(*cols).alias("_a"))
    j = b.join(a, b["_kb"] == a["_ka"], "full_outer")
    change = F.when(F.col("_ka").isNull(), "removed").when(F.col("_kb").isNull(), "added") \
        .when(~F.col("_b").eqNullSafe(F.col("_a")), "changed")
    return j.select(F.coalesce("_kb", "_ka").alias(key), change.alias("change"),
                    F.col(f"_b.{watch}").alias(f"{watch.split('_')[0]}_before"),
                    F.col(f"_a.{watch}").alias(f"{watch.split('_')[0]}_after")) \
        .where(F.col("change").isNotNull())


def token_snapshot_diff(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Compare the stored token table with the snapshot that family revocation writes."""
    base = out or new_run_dir(spark, "tokens_snapshot")
    revoke_reused_families(spark, root, base)
    after = sinks.read_published(spark, base, "refresh_tokens")
    return snapshot_diff(read_table(spark, root, "refresh_tokens"), after, "token_id", "revoked_at")


TOKEN_SNAPSHOT_DIFF_SQL = _REVOKED_SQL + """
SELECT coalesce(b.token_id, a.token_id) AS token_id,
  CASE WHEN a.token_id IS NULL THEN 'removed' WHEN b.token_id IS NULL THEN 'added' ELSE 'changed' END AS change,
  b.revoked_at AS revoked_before, a.revoked_at AS revoked_after
FROM refresh_tokens b FULL OUTER JOIN after a ON a.token_id = b.token_id
WHERE a.token_id IS NULL OR b.token_id IS NULL
   OR b.token_hash IS DISTINCT FROM a.token_hash OR b.user_id IS DISTINCT FROM a.user_id
   OR b.family_id IS DISTINCT FROM a.family_id OR b.created_at IS DISTINCT FROM a.created_at
   OR b.expires_at IS DISTINCT FROM a.expires_at OR b.revoked_at IS DISTINCT FROM a.revoked_at
   OR b.replaced_by_hash IS DISTINCT FROM a.replaced_by_hash
"""


def replay_sessions(spark: SparkSession, root: str, out: str | None = None,
                    ttl: dt.timedelta = dt.timedelta(days=7)) -> DataFrame:
    """Replay the session log from an empty token store: logins issue, valid
    refreshes rotate, a revoked token presented again revokes its family,
    expired or unknown tokens change nothing, logouts are idempotent.  Publishes
    the final token table; returns each event's outcome and family."""
    base = out or new_run_dir(spark, "session_replay")
    folded = sinks.stage(replay.replay_sessions(spark, read_table(spark, root, "session_events"), ttl),
                         base, "fold")
    sinks.publish(spark, f"{base}/tables",
                  {"tokens": folded.where(F.col("kind") == "token").select(*replay.TOKEN_COLUMNS)})
    return folded.where(F.col("kind") == "event").select("seq", "op", "outcome", "family_id")


def replay_membership(spark: SparkSession, root: str, out: str | None = None, cap: int = 50) -> DataFrame:
    """Apply add and remove commands per collection in (ts, seq) order with at
    most ``cap`` members; publishes the final member table and returns each
    distinct command's outcome."""
    base = out or new_run_dir(spark, "membership_replay")
    folded = sinks.stage(replay.replay_membership(
        read_table(spark, root, "quote_collections"), read_table(spark, root, "collection_items"),
        read_table(spark, root, "membership_commands"), cap), base, "fold")
    sinks.publish(spark, f"{base}/tables",
                  {"members": folded.where(F.col("kind") == "member").select("collection_id", "quote_id")})
    return folded.where(F.col("kind") == "outcome").select("seq", "collection_id", "op", "quote_id", "outcome")
