"""Per-author timelines over live quotes: positions, running counts and sums,
ranks, neighbouring quotes and gaps.

Every job orders an author's live quotes by (created_at, quote_id) and is built
on :mod:`scriptorium.operators.sequence`, so a prolific author is spread over
hourly chunks instead of one window task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.numbers import rounded_ratio
from ..operators.sequence import (attach_offset, epoch_micros, join_on_keys, neighbours_within, number_within,
                                  ranks_within, time_bucket)
from ..sources.tables import read_table
from ._common import live_quotes

KEY = ["author_id"]
ORDER = ["created_at", "quote_id"]
BUCKET_SECONDS = 3600


def _numbered(spark: SparkSession, root: str, cols: list[str | Column], running: dict[str, Column] | None = None,
              bucket_seconds: int = BUCKET_SECONDS) -> DataFrame:
    q = live_quotes(spark, root).select(*cols)
    return number_within(q, KEY, ORDER, time_bucket("created_at", bucket_seconds), running=running)


def _ranked(spark: SparkSession, root: str) -> DataFrame:
    q = live_quotes(spark, root).select("quote_id", "author_id", "created_at")
    return ranks_within(q, KEY, ORDER, "created_at", time_bucket("created_at", BUCKET_SECONDS))


def _beside(spark: SparkSession, root: str, cols: list[str | Column], values: dict[str, tuple[str, int]]) -> DataFrame:
    q = live_quotes(spark, root).select(*cols)
    return neighbours_within(q, KEY, ORDER, time_bucket("created_at", BUCKET_SECONDS), values)


def _length(text: str = "text") -> Column:
    """Characters of the text without trailing spaces; NULL for NULL text."""
    return F.length(F.rtrim(F.col(text)))


def author_activity_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Ordinal, running count, previous quote time and calendar days since it."""
    n = _numbered(spark, root, ["quote_id", "author_id", "created_at"])
    n = attach_offset(n, KEY, "ordinal", 1, {"prev_created_at": "created_at"})
    return n.select("quote_id", "author_id",
                    F.col("ordinal").cast("int").alias("ordinal"),
                    F.col("ordinal").cast("bigint").alias("running_count"),
                    "prev_created_at",
                    F.datediff("created_at", "prev_created_at").alias("days_since"))


AUTHOR_ACTIVITY_TIMELINE_SQL = """
SELECT quote_id, author_id,
  CAST(row_number() OVER w AS INTEGER) AS ordinal,
  count(*) OVER (PARTITION BY author_id ORDER BY created_at, quote_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS running_count,
  lag(created_at) OVER w AS prev_created_at,
  CAST(date_diff('day', CAST(lag(created_at) OVER w AS DATE), CAST(created_at AS DATE)) AS INTEGER) AS days_since
FROM quotes WHERE NOT is_deleted
WINDOW w AS (PARTITION BY author_id ORDER BY created_at, quote_id)
"""


def running_count_frames(spark: SparkSession, root: str) -> DataFrame:
    """Running count under a row frame, and under a range frame on created_at in
    which tied times all count (tied rows share the value)."""
    return _ranked(spark, root).select("quote_id", "author_id", F.col("ordinal").cast("bigint").alias("rows_count"),
                                       F.col("range_count").cast("bigint").alias("range_count"))


RUNNING_COUNT_FRAMES_SQL = """
SELECT quote_id, author_id,
  count(*) OVER (PARTITION BY author_id ORDER BY created_at, quote_id
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS rows_count,
  count(*) OVER (PARTITION BY author_id ORDER BY created_at
                 RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS range_count
FROM quotes WHERE NOT is_deleted
"""


def first_last_quote(spark: SparkSession, root: str) -> DataFrame:
    """Each live quote with the texts of its author's first and last live quote.

    First and last are partial aggregates (min_by / max_by) per author joined
    back, so no window over an author's whole history is needed.
    """
    q = live_quotes(spark, root).select("quote_id", "author_id", "text", "created_at")
    order = F.struct("created_at", "quote_id")
    ends = q.groupBy("author_id").agg(F.min_by("text", order).alias("first_text"),
                                      F.max_by("text", order).alias("last_text"))
    return join_on_keys(q.select("quote_id", "author_id"), ends, KEY, keep=["first_text", "last_text"])


FIRST_LAST_QUOTE_SQL = """
SELECT quote_id, author_id,
  first_value(text) OVER w AS first_text,
  last_value(text) OVER w AS last_text
FROM quotes WHERE NOT is_deleted
WINDOW w AS (PARTITION BY author_id ORDER BY created_at, quote_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
"""


def rank_within_author(spark: SparkSession, root: str) -> DataFrame:
    """Row number by (created_at, quote_id); rank and dense rank by created_at alone."""
    return _ranked(spark, root).select("quote_id", "author_id",
                                       F.col("ordinal").cast("int").alias("row_num"),
                                       F.col("rank").cast("int").alias("rank"),
                                       F.col("dense_rank").cast("int").alias("dense_rank"))


RANK_WITHIN_AUTHOR_SQL = """
SELECT quote_id, author_id,
  CAST(row_number() OVER (PARTITION BY author_id ORDER BY created_at, quote_id) AS INTEGER) AS row_num,
  CAST(rank() OVER (PARTITION BY author_id ORDER BY created_at) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (PARTITION BY author_id ORDER BY created_at) AS INTEGER) AS dense_rank
FROM quotes WHERE NOT is_deleted
"""


def author_leaderboard(spark: SparkSession, root: str, n: int = 10) -> DataFrame:
    """Top ``n`` authors by live quotes (ties broken by name, then id), with row
    number, rank and dense rank among those rows."""
    counts = live_quotes(spark, root).groupBy("author_id").agg(F.count(F.lit(1)).alias("quote_count"))
    authors = read_table(spark, root, "authors").select("author_id", "full_name")
    ranked = counts.join(authors, "author_id") \
        .orderBy(F.col("quote_count").desc(), F.col("full_name").asc(), F.col("author_id").asc()) \
        .limit(n)
    by_all = W.orderBy(F.col("quote_count").desc(), F.col("full_name").asc(), F.col("author_id").asc())
    by_count = W.orderBy(F.col("quote_count").desc())
    return ranked.select(
        "author_id", "full_name", "quote_count",
        F.row_number().over(by_all).alias("position"),
        F.rank().over(by_count).alias("rank"),
        F.dense_rank().over(by_count).alias("dense_rank"))


AUTHOR_LEADERBOARD_SQL = """
WITH counts AS (
  SELECT q.author_id, a.full_name, count(*) AS quote_count
  FROM quotes q JOIN authors a ON a.author_id = q.author_id
  WHERE NOT q.is_deleted GROUP BY q.author_id, a.full_name),
top AS (SELECT * FROM counts ORDER BY quote_count DESC, full_name, author_id LIMIT 10)
SELECT author_id, full_name, quote_count,
  CAST(row_number() OVER (ORDER BY quote_count DESC, full_name, author_id) AS INTEGER) AS position,
  CAST(rank() OVER (ORDER BY quote_count DESC) AS INTEGER) AS rank,
  CAST(dense_rank() OVER (ORDER BY quote_count DESC) AS INTEGER) AS dense_rank
FROM top
"""


def longest_gaps(spark: SparkSession, root: str, n: int = 20) -> DataFrame:
    """The ``n`` longest silences between consecutive live quotes of one author:
    calendar days, exact days (whole seconds / 86400, two places, half up),
    calendar days to the next quote, and the previous quote's id.  Longest first
    by calendar days, then by the author's stored name, missing authors last,
    then by quote id."""
    q = _beside(spark, root, ["quote_id", "author_id", "created_at"], {
        "prev_created_at": ("created_at", 1), "prev_quote_id": ("quote_id", 1), "next_created_at": ("created_at", -1)})
    seconds = F.floor(epoch_micros("created_at") / 1_000_000) - F.floor(epoch_micros("prev_created_at") / 1_000_000)
    gaps = q.where(F.col("prev_created_at").isNotNull()).select(
        "quote_id", "author_id", "prev_quote_id",
        F.datediff("created_at", "prev_created_at").alias("calendar_days"),
        rounded_ratio(seconds, F.lit(86400), 2, 10).alias("exact_days"),
        F.datediff("next_created_at", "created_at").alias("next_gap_days"))
    names = read_table(spark, root, "authors").select("author_id", "full_name")
    order = [F.desc("calendar_days"), F.asc_nulls_last("full_name"), F.asc("quote_id")]
    top = gaps.join(names, "author_id", "left").orderBy(*order).limit(n)
    return top.select(
        F.row_number().over(W.orderBy(*order)).alias("position"),
        "quote_id", "author_id", "prev_quote_id", "calendar_days", "exact_days", "next_gap_days")


LONGEST_GAPS_SQL = """
WITH g AS (
  SELECT quote_id, author_id, created_at,
    lag(created_at) OVER w AS prev_at, lag(quote_id) OVER w AS prev_quote_id,
    lead(created_at) OVER w AS next_at
  FROM quotes WHERE NOT is_deleted
  WINDOW w AS (PARTITION BY author_id ORDER BY created_at, quote_id)),
d AS (
  SELECT quote_id, g.author_id, a.full_name, prev_quote_id,
    CAST(date_diff('day', CAST(prev_at AS DATE), CAST(created_at AS DATE)) AS INTEGER) AS calendar_days,
    CAST(CAST((2 * 100 * (epoch(date_trunc('second', created_at)) - epoch(date_trunc('second', prev_at)))::BIGINT + 86400)
              // (2 * 86400) AS DECIMAL(18,0)) * 0.01 AS DECIMAL(10,2)) AS exact_days,
    CAST(date_diff('day', CAST(created_at AS DATE), CAST(next_at AS DATE)) AS INTEGER) AS next_gap_days
  FROM g LEFT JOIN authors a ON a.author_id = g.author_id WHERE prev_at IS NOT NULL)
SELECT CAST(row_number() OVER (ORDER BY calendar_days DESC, full_name NULLS LAST, quote_id) AS INTEGER) AS position,
  quote_id, author_id, prev_quote_id, calendar_days, exact_days, next_gap_days
FROM d ORDER BY position LIMIT 20
"""


def lag_offsets(spark: SparkSession, root: str) -> DataFrame:
    """Lengths one and two quotes back, and the change from the previous length
    (the row's own length standing in on an author's first quote)."""
    q = _beside(spark, root, ["quote_id", "author_id", "created_at", _length().alias("length")], {
        "len_prev1": ("length", 1), "len_prev2": ("length", 2), "_prev_id": ("quote_id", 1)})
    prev = F.when(F.col("_prev_id").isNull(), F.col("length")).otherwise(F.col("len_prev1"))
    return q.select("quote_id", "author_id", "length", "len_prev1", "len_prev2",
                    (F.col("length") - prev).alias("delta"))


LAG_OFFSETS_SQL = """
SELECT quote_id, author_id,
  CAST(length(rtrim(text, ' ')) AS INTEGER) AS length,
  CAST(lag(length(rtrim(text, ' ')), 1) OVER w AS INTEGER) AS len_prev1,
  CAST(lag(length(rtrim(text, ' ')), 2) OVER w AS INTEGER) AS len_prev2,
  CAST(length(rtrim(text, ' ')) - CASE WHEN row_number() OVER w = 1 THEN length(rtrim(text, ' '))
       ELSE lag(length(rtrim(text, ' ')), 1) OVER w END AS INTEGER) AS delta
FROM quotes WHERE NOT is_deleted
WINDOW w AS (PARTITION BY author_id ORDER BY created_at, quote_id)
"""


def running_length_share(spark: SparkSession, root: str) -> DataFrame:
    """Running total of text length, the author's total and the cumulative share
    in percent (one place, half up; NULL when the total is 0)."""
    length = F.coalesce(_length(), F.lit(0)).cast("bigint")
    q = _numbered(spark, root, ["quote_id", "author_id", "created_at", "text"], running={"running": length})
    totals = q.groupBy("author_id").agg(F.sum(F.coalesce(_length(), F.lit(0))).cast("bigint").alias("total"))
    q = join_on_keys(q, totals, KEY, keep=["total"])
    return q.select("quote_id", "author_id", F.col("running").cast("bigint").alias("running"), "total",
                    rounded_ratio(F.col("running") * 100, F.col("total"), 1, 5).alias("share_pct"))


RUNNING_LENGTH_SHARE_SQL = """
WITH l AS (SELECT quote_id, author_id, created_at, coalesce(length(rtrim(text, ' ')), 0) AS len
           FROM quotes WHERE NOT is_deleted),
r AS (SELECT quote_id, author_id,
        sum(len) OVER (PARTITION BY author_id ORDER BY created_at, quote_id
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)::BIGINT AS running,
        sum(len) OVER (PARTITION BY author_id)::BIGINT AS total
      FROM l)
SELECT quote_id, author_id, running, total,
  CASE WHEN total = 0 THEN NULL
       ELSE CAST(CAST((2000 * running + total) // (2 * total) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(5,1)) END AS share_pct
FROM r
"""


def moving_average_length(spark: SparkSession, root: str) -> DataFrame:
    """Trailing mean of text length over this quote and up to two before it
    (one place, half up)."""
    length = F.coalesce(_length(), F.lit(0)).cast("bigint").alias("length")
    q = _beside(spark, root, ["quote_id", "author_id", "created_at", length], {
        "_prev1": ("length", 1), "_prev2": ("length", 2)})
    window_sum = F.col("length") + F.coalesce("_prev1", F.lit(0)) + F.coalesce("_prev2", F.lit(0))
    window_len = 1 + F.col("_prev1").isNotNull().cast("int") + F.col("_prev2").isNotNull().cast("int")
    return q.select("quote_id", "author_id", rounded_ratio(window_sum, window_len, 1, 6).alias("moving_avg"))


MOVING_AVERAGE_LENGTH_SQL = """
WITH l AS (SELECT quote_id, author_id, created_at, coalesce(length(rtrim(text, ' ')), 0) AS len
           FROM quotes WHERE NOT is_deleted),
m AS (SELECT quote_id, author_id,
        sum(len) OVER w AS s, count(*) OVER w AS c
      FROM l WINDOW w AS (PARTITION BY author_id ORDER BY created_at, quote_id
                          ROWS BETWEEN 2 PRECEDING AND CURRENT ROW))
SELECT quote_id, author_id, CAST(CAST((20 * s + c) // (2 * c) AS DECIMAL(18,0)) * 0.1 AS DECIMAL(6,1)) AS moving_avg
FROM m
"""


def author_partition_totals(spark: SparkSession, root: str) -> DataFrame:
    """Each live quote with its author's live quote count and total text length
    (an aggregate joined back; adaptive skew handling splits a hot author)."""
    q = live_quotes(spark, root).select("quote_id", "author_id", "text")
    totals = q.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("author_quotes"),
        F.coalesce(F.sum(F.coalesce(_length(), F.lit(0))), F.lit(0)).cast("bigint").alias("author_chars"))
    return join_on_keys(q.select("quote_id", "author_id"), totals, KEY, keep=["author_quotes", "author_chars"])


AUTHOR_PARTITION_TOTALS_SQL = """
SELECT quote_id, author_id,
  count(*) OVER (PARTITION BY author_id) AS author_quotes,
  sum(coalesce(length(rtrim(text, ' ')), 0)) OVER (PARTITION BY author_id)::BIGINT AS author_chars
FROM quotes WHERE NOT is_deleted
"""
