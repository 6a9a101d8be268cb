"""Reports and storage jobs over the quote view log.

The raw log carries redelivered copies (same view_id, identical rows) and
loosely spelled countries.  Every report filters the raw log first (so the
filter reaches the Parquet scan), then drops copies, then aggregates.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.numbers import rounded_ratio
from ..operators import layout
from ..operators.sequence import epoch_micros, neighbours_within, number_within, time_bucket
from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from ..sources.views import distinct_views, exact_copies_dropped, normalised_country
from ._common import live_quotes

DEVICES = ["mobile", "desktop", "tablet"]
COUNTRIES = ["IN", "US", "GB", "DE", "MT"]
SEGMENT_USERS = [3, 17, 42, 137, 842]

# SQL for the de-duplicated log with the normalised country, shared by the statements below.
_VIEWS_SQL = r"""
WITH v AS (
  SELECT DISTINCT view_id, quote_id, user_id, viewed_at,
    upper(regexp_replace(country, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g')) AS country,
    device, dwell_seconds, user_agent, referrer, ingested_at
  FROM quote_views)"""


def _mean_dwell() -> F.Column:
    return rounded_ratio(F.sum("dwell_seconds"), F.count("dwell_seconds"), 2, 8)


def _views(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quote_views")


def day_view_stats(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    """Views and mean dwell (two places, half up) over one day ``[day, day + 1)``."""
    lo = dt.datetime.combine(day, dt.time())
    hi = lo + dt.timedelta(days=1)
    v = _views(spark, root).where((F.col("viewed_at") >= F.lit(lo)) & (F.col("viewed_at") < F.lit(hi)))
    return distinct_views(v.select("view_id", "dwell_seconds")).agg(
        F.count(F.lit(1)).alias("views"), _mean_dwell().alias("mean_dwell"))


DAY_VIEW_STATS_SQL = _VIEWS_SQL + """
SELECT count(*) AS views,
  CASE WHEN count(dwell_seconds) = 0 THEN NULL ELSE
    CAST(CAST((200 * sum(dwell_seconds) + count(dwell_seconds)) // (2 * count(dwell_seconds)) AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(8,2)) END AS mean_dwell
FROM v WHERE viewed_at >= TIMESTAMP '2026-02-01' AND viewed_at < TIMESTAMP '2026-02-02'
"""


def stored_day_view_stats(spark: SparkSession, stored: str, day: dt.date = dt.date(2026, 2, 1)) -> DataFrame:
    """Views and mean dwell over one day, read from the log as stored by
    ``ingest_quote_views`` (de-duplicated, sorted by time, with a date column):
    only the files holding that day are read."""
    lo = dt.datetime.combine(day, dt.time())
    v = layout.time_range(spark.read.parquet(stored).select("viewed_at", "view_date", "dwell_seconds"),
                          "viewed_at", "view_date", lo, lo + dt.timedelta(days=1))
    return v.agg(F.count(F.lit(1)).alias("views"), _mean_dwell().alias("mean_dwell"))


def clustered_day_view_stats(spark: SparkSession, root: str, day: dt.date = dt.date(2026, 2, 1),
                             out: str | None = None) -> DataFrame:
    """Store the view log in its time-clustered layout (``ingest_quote_views``),
    then count one day's views and mean dwell from it, reading only that
    day's files.  The answer equals ``day_view_stats`` on the raw log."""
    stored = ingest_quote_views(spark, root, out)
    return stored_day_view_stats(spark, stored.inputFiles()[0].rsplit("/", 1)[0], day)


CLUSTERED_DAY_VIEW_STATS_SQL = DAY_VIEW_STATS_SQL


def device_country_grid(spark: SparkSession, root: str) -> DataFrame:
    """Every (device, country) pair of the fixed lists with its number of views,
    0 where none; the 15-cell grid is broadcast to the aggregated counts."""
    v = distinct_views(_views(spark, root).select("view_id", "device", "country"))
    counts = v.select("device", normalised_country().alias("country")) \
        .where(F.col("device").isin(DEVICES) & F.col("country").isin(COUNTRIES)) \
        .groupBy("device", "country").agg(F.count(F.lit(1)).alias("views"))
    grid = spark.createDataFrame([(d, c) for d in DEVICES for c in COUNTRIES], "device string, country string")
    return F.broadcast(grid).join(counts, ["device", "country"], "left") \
        .select("device", "country", F.coalesce("views", F.lit(0)).alias("views"))


DEVICE_COUNTRY_GRID_SQL = _VIEWS_SQL + """
SELECT d.device, c.country, count(v.view_id) AS views
FROM (VALUES ('mobile'), ('desktop'), ('tablet')) d(device)
CROSS JOIN (VALUES ('IN'), ('US'), ('GB'), ('DE'), ('MT')) c(country)
LEFT JOIN v ON v.device = d.device AND v.country = c.country
GROUP BY d.device, c.country
"""


def most_recent_views(spark: SparkSession, root: str, quote_id: int = 7, k: int = 10) -> DataFrame:
    """The ``k`` newest views of one quote (ties to the greater view id), numbered."""
    v = distinct_views(_views(spark, root).where(F.col("quote_id") == quote_id)
                       .select("view_id", "viewed_at", "user_id", "dwell_seconds"))
    return newest_k(v, k)


def newest_k(v: DataFrame, k: int) -> DataFrame:
    """Top ``k`` rows by (viewed_at, view_id) descending, with their position."""
    order = [F.col("viewed_at").desc(), F.col("view_id").desc()]
    top = v.orderBy(*order).limit(k)
    return top.select(F.row_number().over(W.orderBy(*order)).alias("position"),
                      "view_id", "viewed_at", "user_id", "dwell_seconds")


MOST_RECENT_VIEWS_SQL = _VIEWS_SQL + """
SELECT CAST(row_number() OVER (ORDER BY viewed_at DESC, view_id DESC) AS INTEGER) AS position,
  view_id, viewed_at, user_id, dwell_seconds
FROM v WHERE quote_id = 7 ORDER BY viewed_at DESC, view_id DESC LIMIT 10
"""


def rare_country_views(spark: SparkSession, root: str, country: str = "MT") -> DataFrame:
    """All views from one country after normalisation."""
    v = _views(spark, root).where(normalised_country() == country) \
        .select("view_id", "quote_id", "user_id", "viewed_at")
    return distinct_views(v)


RARE_COUNTRY_VIEWS_SQL = _VIEWS_SQL + """
SELECT view_id, quote_id, user_id, viewed_at FROM v WHERE country = 'MT'
"""


def quote_view_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per viewed quote that exists: views, distinct viewers, mean dwell and its
    author.  Counts and sums aggregate map-side, and the distinct viewers are
    first grouped by (quote, user), so the quote with a tenth of the log is
    spread over many tasks before its single final merge."""
    v = distinct_views(_views(spark, root).select("view_id", "quote_id", "user_id", "dwell_seconds"))
    per_quote = v.groupBy("quote_id").agg(
        F.count(F.lit(1)).alias("views"),
        F.count_distinct("user_id").alias("viewers"),
        _mean_dwell().alias("mean_dwell"))
    quotes = read_table(spark, root, "quotes").select("quote_id", "author_id")
    return per_quote.join(quotes, "quote_id").select("quote_id", "author_id", "views", "viewers", "mean_dwell")


QUOTE_VIEW_SUMMARY_SQL = _VIEWS_SQL + """
SELECT v.quote_id, q.author_id, count(*) AS views, count(DISTINCT v.user_id) AS viewers,
  CASE WHEN count(dwell_seconds) = 0 THEN NULL ELSE
    CAST(CAST((200 * sum(dwell_seconds) + count(dwell_seconds)) // (2 * count(dwell_seconds)) AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(8,2)) END AS mean_dwell
FROM v JOIN quotes q ON q.quote_id = v.quote_id
GROUP BY v.quote_id, q.author_id
"""


def segment_breakdown(spark: SparkSession, root: str, users: list[int] | None = None) -> DataFrame:
    """Views and mean dwell by device and country for a set of users; NULLs
    form their own groups.  The user list is an IN filter pushed to the scan."""
    users = users or SEGMENT_USERS
    v = distinct_views(_views(spark, root).where(F.col("user_id").isin(users))
                       .select("view_id", "device", "country", "dwell_seconds"))
    return v.withColumn("country", normalised_country()).groupBy("device", "country") \
        .agg(F.count(F.lit(1)).alias("views"), _mean_dwell().alias("mean_dwell"))


SEGMENT_BREAKDOWN_SQL = _VIEWS_SQL + """
SELECT device, country, count(*) AS views,
  CASE WHEN count(dwell_seconds) = 0 THEN NULL ELSE
    CAST(CAST((200 * sum(dwell_seconds) + count(dwell_seconds)) // (2 * count(dwell_seconds)) AS DECIMAL(18,0)) * 0.01
         AS DECIMAL(8,2)) END AS mean_dwell
FROM v WHERE user_id IN (3, 17, 42, 137, 842)
GROUP BY device, country
"""


def global_running_count(spark: SparkSession, root: str) -> DataFrame:
    """Position of every view in time order over the whole log, and within its
    quote.  Neither numbering runs the log through one task: the global one
    works in one-minute chunks, the per-quote one in hourly chunks per quote."""
    v = distinct_views(_views(spark, root).select("view_id", "quote_id", "viewed_at"))
    order = ["viewed_at", "view_id"]
    g = number_within(v, [], order, time_bucket("viewed_at", 60), name="global_ordinal")
    g = number_within(g, ["quote_id"], order, time_bucket("viewed_at", 3600), name="quote_ordinal")
    return g.select("view_id", "quote_id", F.col("global_ordinal").cast("bigint").alias("global_ordinal"),
                    F.col("quote_ordinal").cast("bigint").alias("quote_ordinal"))


GLOBAL_RUNNING_COUNT_SQL = _VIEWS_SQL + """
SELECT view_id, quote_id,
  row_number() OVER (ORDER BY viewed_at, view_id) AS global_ordinal,
  row_number() OVER (PARTITION BY quote_id ORDER BY viewed_at, view_id) AS quote_ordinal
FROM v
"""


def purge_bot_views(spark: SparkSession, root: str, pattern: str = "%bot%") -> DataFrame:
    """The raw log without rows whose user agent is LIKE ``pattern`` (case
    sensitive); a row whose test is unknown (NULL agent) stays."""
    v = _views(spark, root)
    return v.where(~F.coalesce(F.col("user_agent").like(pattern), F.lit(False))) \
        .select("view_id", "user_agent", "ingested_at")


PURGE_BOT_VIEWS_SQL = """
SELECT view_id, user_agent, ingested_at FROM quote_views
WHERE NOT coalesce(user_agent LIKE '%bot%', false)
"""


def clone_first_views(spark: SparkSession, root: str, n: int = 20000, out: str | None = None) -> DataFrame:
    """Create an empty table with the raw log's schema, then append its first
    ``n`` rows by (view_id, ingested_at), copies included.  The first rows are a
    distributed top-k; only ``n`` rows reach the writing task."""
    path = out or new_run_dir(spark, "clone_first_views")
    raw = _views(spark, root)
    raw.limit(0).write.mode("errorifexists").parquet(path)
    raw.orderBy("view_id", "ingested_at").limit(n).write.mode("append").parquet(path)
    return spark.read.parquet(path).select("view_id", "quote_id", "user_id", "viewed_at", "ingested_at")


CLONE_FIRST_VIEWS_SQL = """
SELECT view_id, quote_id, user_id, viewed_at, ingested_at FROM quote_views
ORDER BY view_id, ingested_at LIMIT 20000
"""


def ingest_quote_views(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Load the raw log, drop redelivered copies, normalise the country, add the
    view date, and publish the table sorted by (viewed_at, view_id) together
    with a one-row report of the copies dropped.  Returns the stored table.

    Only exact copies are dropped: two different rows under one view_id fail the
    write.  The report compares the row counts of the raw log and the written
    table instead of counting distinct ids again.
    """
    raw = _views(spark, root)
    clean = exact_copies_dropped(raw).select(
        "view_id", "quote_id", "user_id", "viewed_at", F.to_date("viewed_at").alias("view_date"),
        normalised_country().alias("country"), "device", "dwell_seconds", "user_agent", "referrer",
        "ingested_at")

    def report(paths: dict[str, str]) -> DataFrame:
        kept = spark.read.parquet(paths["quote_views"]).agg(F.count(F.lit(1))).scalar()
        return raw.agg((F.count(F.lit(1)) - kept).alias("dropped_copies"))

    base = out or new_run_dir(spark, "ingest_quote_views")
    paths = sinks.publish(spark, base, {"quote_views": clean.orderBy("viewed_at", "view_id"),
                                        "ingest_report": report})
    return spark.read.parquet(paths["quote_views"])


INGEST_QUOTE_VIEWS_SQL = _VIEWS_SQL + """
SELECT view_id, quote_id, user_id, viewed_at, CAST(viewed_at AS DATE) AS view_date, country, device,
  dwell_seconds, user_agent, referrer, ingested_at FROM v
"""


def write_views_covering(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the narrow copy (quote_id, viewed_at, view_id, dwell_seconds)
    sorted by (quote_id, viewed_at, view_id); it answers newest-views reads of a
    quote from a few row groups.  Returns the stored copy."""
    path = out or new_run_dir(spark, "views_by_quote")
    v = distinct_views(_views(spark, root).select("view_id", "quote_id", "viewed_at", "dwell_seconds"))
    layout.write_covering(v, ["quote_id", "viewed_at", "view_id"], ["dwell_seconds"], path)
    return spark.read.parquet(path)


WRITE_VIEWS_COVERING_SQL = _VIEWS_SQL + """
SELECT quote_id, viewed_at, view_id, dwell_seconds FROM v
"""


def newest_from_covering(spark: SparkSession, path: str, quote_id: int, k: int = 10) -> DataFrame:
    """The newest views of one quote read from the covering copy alone."""
    c = spark.read.parquet(path).where(F.col("quote_id") == quote_id)
    return c.orderBy(F.col("viewed_at").desc(), F.col("view_id").desc()).limit(k).select(
        F.row_number().over(W.orderBy(F.col("viewed_at").desc(), F.col("view_id").desc())).alias("position"),
        "view_id", "viewed_at", "dwell_seconds")


def write_views_partitioned(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Write the de-duplicated log partitioned by normalised country (NULL in
    its own folder) and return the stored table."""
    path = out or new_run_dir(spark, "views_by_country")
    v = distinct_views(_views(spark, root).select(
        "view_id", "quote_id", "user_id", "viewed_at", "country", "device", "dwell_seconds")) \
        .withColumn("country", normalised_country())
    layout.write_partitioned(v, "country", path)
    return spark.read.parquet(path).select(
        "view_id", "quote_id", "user_id", "viewed_at", "country", "device", "dwell_seconds")


WRITE_VIEWS_PARTITIONED_SQL = _VIEWS_SQL + """
SELECT view_id, quote_id, user_id, viewed_at, country, device, dwell_seconds FROM v
"""


def _starts(pause: int) -> F.Column:
    """Whether a view comes more than ``pause`` seconds after the user's last one, or is the first."""
    return F.col("last_view").isNull() | (epoch_micros("viewed_at") - epoch_micros("last_view") > pause * 1_000_000)


def _visits(numbered: DataFrame) -> DataFrame:
    """One row per visit of views that carry their ``visit_no``."""
    return numbered.groupBy("user_id", F.col("visit_no").cast("int").alias("visit_no")).agg(
        F.min("viewed_at").alias("started_at"), F.max("viewed_at").alias("ended_at"), F.count("*").alias("views"),
        F.count_distinct("quote_id").alias("quotes"), F.sum("dwell_seconds").alias("dwell_seconds"),
        F.min_by(F.struct("referrer"), F.struct("viewed_at", "view_id"))["referrer"].alias("referrer"))


def visits_by_user(v: DataFrame, pause: int) -> DataFrame:
    """Visits of users with few views: a user's views meet in one task, which
    compares, numbers and sums them, so they are shuffled once."""
    user = W.partitionBy("user_id").orderBy("viewed_at", "view_id")
    v = v.withColumn("last_view", F.lag("viewed_at").over(user))
    upto = user.rowsBetween(W.unboundedPreceding, W.currentRow)
    return _visits(v.withColumn("visit_no", F.sum(F.when(_starts(pause), 1).otherwise(0)).over(upto)))


def visits_by_hour(v: DataFrame, pause: int) -> DataFrame:
    """Visits of users with any number of views, which are compared and counted
    within hours of a user, so even a crawler's are spread over many tasks."""
    order, hour = ["viewed_at", "view_id"], time_bucket("viewed_at", 3600)
    v = neighbours_within(v, ["user_id"], order, hour, {"last_view": ("viewed_at", 1)})
    return _visits(number_within(v, ["user_id"], order, hour, running={"visit_no": F.when(_starts(pause), 1).otherwise(0)}))


def user_visits(spark: SparkSession, root: str, pause: int = 1800, busy: int = 100_000) -> DataFrame:
    """Every user's views cut into visits, which end with a pause of more than
    ``pause`` seconds.  Only users with more than ``busy`` rows in the log are
    spread over tasks by the hour.  Their list is broadcast: it has at most one
    user for every ``busy`` rows."""
    v = distinct_views(_views(spark, root).select("view_id", "user_id", "quote_id", "viewed_at", "dwell_seconds", "referrer"))
    crowd = F.broadcast(_views(spark, root).groupBy(F.col("user_id").alias("busy_id")).agg(F.count("*").alias("n"))
                        .where(F.col("n") > busy).select("busy_id"))
    is_busy = F.col("user_id").eqNullSafe(F.col("busy_id"))
    return visits_by_user(v.join(crowd, is_busy, "left_anti"), pause) \
        .unionByName(visits_by_hour(v.join(crowd, is_busy, "left_semi"), pause))


USER_VISITS_SQL = _VIEWS_SQL + """,
s AS (SELECT *, coalesce(viewed_at > lag(viewed_at) OVER w + INTERVAL 30 MINUTE, true) AS starts FROM v WINDOW w AS (PARTITION BY user_id ORDER BY viewed_at, view_id)),
n AS (SELECT *, CAST(count(*) FILTER (starts) OVER (PARTITION BY user_id ORDER BY viewed_at, view_id) AS INTEGER) AS visit_no FROM s)
SELECT user_id, visit_no, min(viewed_at) AS started_at, max(viewed_at) AS ended_at, count(*) AS views, count(DISTINCT quote_id) AS quotes,
  CAST(sum(dwell_seconds) AS BIGINT) AS dwell_seconds, first(referrer ORDER BY viewed_at, view_id) AS referrer
FROM n GROUP BY user_id, visit_no
"""


def save_counts(viewers: DataFrame, savers: DataFrame) -> DataFrame:
    """Per quote: its viewers, its savers, and how many users are both.  Each side
    names a quote and user once; bucketed by quote, neither is shuffled."""
    kept = savers.select("quote_id", "user_id", F.lit(1).alias("_saver"))
    seen = viewers.select("quote_id", "user_id").join(kept.hint("merge"), ["quote_id", "user_id"], "left").groupBy("quote_id").agg(
        F.count("*").alias("viewers"), F.count("_saver").alias("saving_viewers"))
    saved = savers.groupBy("quote_id").agg(F.count("*").alias("savers"))
    return seen.join(saved.hint("merge"), "quote_id", "full_outer")


def quote_save_rate(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """For every live quote, the share of its viewers who keep it in a collection
    of their own.

    Who viewed and who saved each quote is stored in two tables bucketed by
    quote, so that this join, and any later one on quotes, moves none of their
    rows.  Repeated views are dropped before rows are dealt to buckets: a much
    viewed quote weighs its viewers there, not its views.
    """
    base = out or new_run_dir(spark, "quote_savers")
    owner = F.when(F.col("owner_id").rlike("^[0-9]+$"), F.col("owner_id").try_cast("bigint"))
    owners = read_table(spark, root, "quote_collections").select("collection_id", owner.alias("user_id")).where("user_id IS NOT NULL")
    pairs = {"viewers": _views(spark, root).select("quote_id", "user_id"),
             "savers": read_table(spark, root, "collection_items").join(owners, "collection_id").select("quote_id", "user_id")}
    run = uuid.uuid4().hex[:12]
    viewers, savers = (layout.write_bucketed(rows.distinct(), "quote_id", ["quote_id", "user_id"], f"quote_{name}_{run}", f"{base}/{name}")
                       for name, rows in pairs.items())
    with layout.buckets_joined_in_place(spark):
        counts = sinks.stage(save_counts(viewers, savers), base, "counts")
    found = live_quotes(spark, root).select("quote_id").join(counts, "quote_id", "left").select(
        "quote_id", *[F.coalesce(c, F.lit(0)).alias(c) for c in ("viewers", "savers", "saving_viewers")])
    return found.withColumn("save_rate", rounded_ratio(F.col("saving_viewers"), F.col("viewers"), 4, 5))


QUOTE_SAVE_RATE_SQL = """
WITH savers AS (
  SELECT DISTINCT i.quote_id, TRY_CAST(c.owner_id AS BIGINT) AS user_id
  FROM collection_items i JOIN quote_collections c USING (collection_id)
  WHERE regexp_full_match(c.owner_id, '[0-9]+') AND TRY_CAST(c.owner_id AS BIGINT) IS NOT NULL),
viewers AS (SELECT DISTINCT quote_id, user_id FROM quote_views),
n AS (
  SELECT q.quote_id,
    (SELECT count(*) FROM viewers v WHERE v.quote_id = q.quote_id) AS viewers,
    (SELECT count(*) FROM savers s WHERE s.quote_id = q.quote_id) AS savers,
    (SELECT count(*) FROM savers s JOIN viewers v USING (quote_id, user_id) WHERE s.quote_id = q.quote_id) AS kept
  FROM quotes q WHERE NOT q.is_deleted)
SELECT quote_id, viewers, savers, kept AS saving_viewers,
  CASE WHEN viewers > 0 THEN CAST(((20000 * kept + viewers) // (2 * viewers)) * 0.0001 AS DECIMAL(5,4)) END AS save_rate
FROM n
"""


def layout_report(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Store the view log clustered by time, covering by quote, partitioned by
    country and bucketed by quote, and report the rows, files and bytes of each
    and of the raw log, and what keeping it beside the clustered log adds to
    every load."""
    base = out or new_run_dir(spark, "view_layouts")
    raw = _views(spark, root)
    clean = distinct_views(raw).withColumn("country", normalised_country())
    # One row per view_id after de-duplication, so the clustered key is unique.
    clustered = layout.write_clustered(clean.withColumn("view_date", F.to_date("viewed_at")),
                                       ["viewed_at", "view_id"], f"{base}/clustered", check_unique=False)
    covering = layout.write_covering(clean, ["quote_id", "viewed_at", "view_id"], ["dwell_seconds"],
                                     f"{base}/covering")
    partitioned = layout.write_partitioned(clean, "country", f"{base}/partitioned")
    layout.write_bucketed(clean.select("quote_id", "user_id").distinct(), "quote_id", ["quote_id", "user_id"],
                          f"quote_viewers_{uuid.uuid4().hex[:12]}", f"{base}/bucketed")
    return layout.layout_report(spark, {"raw": f"{root.rstrip('/')}/quote_views.parquet",
                                        "clustered": clustered, "covering": covering,
                                        "partitioned": partitioned, "bucketed": f"{base}/bucketed"}, base="clustered")
