"""Reports across the platform's tables: what each category holds, which quotes
are kept together, who comes back, and references that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..functions.numbers import rounded_ratio
from ..operators.hierarchy import ancestor_pairs
from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from ..sources.views import distinct_views
from ._common import live_quotes


def category_report(spark: SparkSession, root: str) -> DataFrame:
    """Live quotes, authors, views and viewers of every category's whole
    subtree, and the quotes filed directly under it.

    Quotes are counted per author and views per viewer within each category
    before they are passed on to the categories above, so what is passed on
    depends on people, not on views.
    """
    categories = read_table(spark, root, "topics").where(F.col("kind") == "category")
    above = ancestor_pairs(spark, categories.select("topic_id", "parent_id"))
    quotes = live_quotes(spark, root).select("quote_id", "author_id", F.col("category_id").alias("topic_id"))
    viewed = distinct_views(read_table(spark, root, "quote_views").select("view_id", "quote_id", "user_id")) \
        .groupBy("quote_id", "user_id").agg(F.count("*").alias("views"))
    written = quotes.groupBy("topic_id", "author_id").agg(F.count("*").alias("quotes"))
    seen = viewed.join(quotes, "quote_id").groupBy("topic_id", "user_id").agg(F.sum("views").alias("views"))
    people = written.unionByName(seen, allowMissingColumns=True).join(above, "topic_id") \
        .groupBy("ancestor_id", "author_id", "user_id").agg(
            F.sum(F.when(F.col("topic_id") == F.col("ancestor_id"), F.col("quotes"))).alias("own_quotes"),
            F.sum("quotes").alias("quotes"), F.sum("views").alias("views"))
    held = people.groupBy(F.col("ancestor_id").alias("topic_id")).agg(
        F.sum("own_quotes").alias("own_quotes"), F.sum("quotes").alias("quotes"), F.count("author_id").alias("authors"),
        F.sum("views").alias("views"), F.count("user_id").alias("viewers"))
    reached = above.where("topic_id = ancestor_id").select("topic_id")
    return categories.join(reached, "topic_id", "left_semi").join(held, "topic_id", "left").select(
        "topic_id", "name", *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in held.columns[1:]])


CATEGORY_REPORT_SQL = """
WITH RECURSIVE up(topic_id, above, depth) AS (
  SELECT topic_id, [topic_id], 1 FROM topics WHERE kind = 'category' AND parent_id IS NULL
  UNION ALL
  SELECT t.topic_id, list_append(u.above, t.topic_id), u.depth + 1
  FROM topics t JOIN up u ON t.parent_id = u.topic_id WHERE t.kind = 'category' AND u.depth < 50),
pairs AS (SELECT topic_id, unnest(above) AS ancestor_id FROM up),
held AS (SELECT p.ancestor_id, q.* FROM pairs p JOIN quotes q ON q.category_id = p.topic_id AND NOT q.is_deleted),
v AS (SELECT DISTINCT view_id, quote_id, user_id FROM quote_views),
seen AS (SELECT h.ancestor_id, count(*) AS views, count(DISTINCT v.user_id) AS viewers
         FROM held h JOIN v ON v.quote_id = h.quote_id GROUP BY h.ancestor_id),
written AS (SELECT ancestor_id, count(*) FILTER (WHERE category_id = ancestor_id) AS own_quotes,
            count(*) AS quotes, count(DISTINCT author_id) AS authors FROM held GROUP BY ancestor_id)
SELECT t.topic_id, t.name, coalesce(own_quotes, 0), coalesce(quotes, 0), coalesce(authors, 0),
  coalesce(views, 0), coalesce(viewers, 0)
FROM up JOIN topics t ON t.topic_id = up.topic_id LEFT JOIN written w ON w.ancestor_id = t.topic_id
LEFT JOIN seen s ON s.ancestor_id = t.topic_id
"""


def related_quotes(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """For every live quote, the live quotes most often kept in the same
    collections.  A collection holds at most 50 quotes, which bounds its pairs;
    each is counted once, before it is shuffled, and stands for both its quotes
    only then.  Each task passes on only its best ``most`` for a quote."""
    live = live_quotes(spark, root).select("quote_id")
    members = read_table(spark, root, "collection_items").select("collection_id", "quote_id") \
        .join(live, "quote_id", "left_semi").groupBy("collection_id").agg(F.collect_set("quote_id").alias("members"))
    counted = members.select("members", F.explode("members").alias("quote_id")) \
        .select("quote_id", F.explode("members").alias("related_id")).where("quote_id < related_id") \
        .groupBy("quote_id", "related_id").agg(F.count("*").alias("together"))
    turned = F.struct(F.col("related_id").alias("quote_id"), F.col("quote_id").alias("related_id"))
    pairs = counted.select(F.inline(F.array(F.struct("quote_id", "related_id"), turned)), "together")
    best = W.partitionBy("quote_id").orderBy(F.desc("together"), "related_id")
    return pairs.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most) \
        .select("quote_id", "position", "related_id", "together")


RELATED_QUOTES_SQL = """
WITH m AS (SELECT DISTINCT collection_id, quote_id FROM collection_items
           WHERE quote_id IN (SELECT quote_id FROM quotes WHERE NOT is_deleted)),
p AS (SELECT a.quote_id, b.quote_id AS related_id, count(*) AS together
      FROM m a JOIN m b ON a.collection_id = b.collection_id AND a.quote_id <> b.quote_id GROUP BY ALL)
SELECT quote_id, row_number() OVER (PARTITION BY quote_id ORDER BY together DESC, related_id) AS position,
  related_id, together
FROM p QUALIFY position <= 10
"""


def recommend_quotes(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """For every user, the quotes they haven't seen that are most often kept
    together with those they have.  A user's views are reduced to the quotes seen
    before the join, and a quote brings at most ten others along, and itself
    without a count, which tells a seen quote where its counts meet.  They meet
    once, after the shuffle: one task's quotes rarely offer a user the same quote
    twice, so sums before it would fill memory and save few rows."""
    seen = read_table(spark, root, "quote_views").select("user_id", "quote_id").distinct()
    other = F.struct("related_id", "together")
    itself = F.struct(F.col("quote_id").alias("related_id"), F.lit(None).cast("bigint").alias("together"))
    related = related_quotes(spark, root).select(
        "quote_id", F.inline(F.when(F.col("position") == 1, F.array(other, itself)).otherwise(F.array(other))))
    offered = seen.join(related, "quote_id").select("user_id", F.col("related_id").alias("quote_id"), "together") \
        .where("user_id IS NOT NULL OR together IS NOT NULL")
    same = W.partitionBy("user_id", "quote_id")
    scores = offered.select("*", F.sum("together").over(same).alias("score"),
                            F.row_number().over(same.orderBy(F.asc_nulls_first("together"))).alias("_n")) \
        .where("_n = 1 AND together IS NOT NULL")
    best = W.partitionBy("user_id").orderBy(F.desc("score"), "quote_id")
    return scores.withColumn("position", F.row_number().over(best)) \
        .where(F.col("position") <= most).select("user_id", "position", "quote_id", "score")


RECOMMEND_QUOTES_SQL = f"""
WITH r AS ({RELATED_QUOTES_SQL}),
seen AS (SELECT DISTINCT user_id, quote_id FROM quote_views),
s AS (SELECT user_id, related_id AS quote_id, sum(together) AS score FROM seen JOIN r USING (quote_id) GROUP BY ALL)
SELECT user_id, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, quote_id) AS INTEGER) AS position,
  quote_id, CAST(score AS BIGINT) AS score
FROM s ANTI JOIN seen USING (user_id, quote_id) QUALIFY position <= 10
"""


def trending_quotes(spark: SparkSession, root: str, most: int = 10) -> DataFrame:
    """For every day, the live quotes whose views rose most above their average of
    the seven days before.  Views are counted by quote and day first, so that what
    is compared of a much viewed quote is one row a day."""
    views = distinct_views(read_table(spark, root, "quote_views").select("view_id", "quote_id", "viewed_at"))
    daily = views.groupBy("quote_id", F.to_date("viewed_at").alias("day")).agg(F.count("*").alias("views")) \
        .join(live_quotes(spark, root).select("quote_id"), "quote_id", "left_semi")
    week = W.partitionBy("quote_id").orderBy(F.unix_date("day")).rangeBetween(-7, -1)
    risen = daily.withColumn("views_before", F.coalesce(F.sum("views").over(week), F.lit(0))) \
        .withColumn("_rise", F.col("views") * 7 - F.col("views_before")).where("_rise > 0")
    best = W.partitionBy("day").orderBy(F.desc("_rise"), "quote_id")
    return risen.withColumn("position", F.row_number().over(best)).where(F.col("position") <= most) \
        .select("day", "position", "quote_id", "views", "views_before")


TRENDING_QUOTES_SQL = """
WITH v AS (SELECT DISTINCT view_id, quote_id, CAST(viewed_at AS DATE) AS day FROM quote_views),
d AS (SELECT quote_id, day, count(*) AS views FROM v WHERE quote_id IN (SELECT quote_id FROM quotes WHERE NOT is_deleted) GROUP BY ALL),
b AS (SELECT *, coalesce((SELECT sum(e.views) FROM d e WHERE e.quote_id = d.quote_id AND e.day BETWEEN d.day - 7 AND d.day - 1), 0) AS views_before FROM d)
SELECT day, CAST(row_number() OVER (PARTITION BY day ORDER BY 7 * views - views_before DESC, quote_id) AS INTEGER) AS position,
  quote_id, views, CAST(views_before AS BIGINT) AS views_before
FROM b WHERE 7 * views > views_before QUALIFY position <= 10
"""


def viewer_retention(spark: SparkSession, root: str) -> DataFrame:
    """How many of the users who first viewed a quote in one week came back in
    each later week.  A user is reduced to the set of their weeks, so copies of a
    view change nothing and the log is shuffled as one short list a user."""
    users = read_table(spark, root, "quote_views").groupBy("user_id") \
        .agg(F.collect_set(F.trunc("viewed_at", "week")).alias("weeks"))
    active = users.select(F.array_min("weeks").alias("cohort_week"), F.explode("weeks").alias("week")) \
        .groupBy("cohort_week", "week").agg(F.count("*").alias("users"))
    cohorts = active.groupBy("cohort_week").agg(
        F.map_from_entries(F.collect_list(F.struct("week", "users"))).alias("by_week"), F.max("week").alias("last"))
    weeks = F.floor(F.date_diff(F.max("last").over(W.partitionBy()), F.col("cohort_week")) / 7).cast("int")
    grid = cohorts.withColumn("weeks", weeks).select("*", F.explode(F.sequence(F.lit(0), "weeks")).alias("week_number"))
    size = F.element_at("by_week", F.col("cohort_week"))
    back = F.coalesce(F.try_element_at("by_week", F.date_add("cohort_week", F.col("week_number") * 7)), F.lit(0))
    return grid.select("cohort_week", "week_number", size.alias("cohort_size"), back.cast("bigint").alias("returned")) \
        .withColumn("retention", rounded_ratio(F.col("returned"), F.col("cohort_size"), 4, 5))


VIEWER_RETENTION_SQL = """
WITH w AS (SELECT DISTINCT user_id, CAST(date_trunc('week', viewed_at) AS DATE) AS week FROM quote_views),
c AS (SELECT user_id, min(week) AS cohort_week FROM w GROUP BY user_id),
s AS (SELECT cohort_week, count(*) AS cohort_size FROM c GROUP BY cohort_week),
g AS (SELECT s.*, unnest(range(0, date_diff('day', cohort_week, (SELECT max(week) FROM w)) // 7 + 1)) AS week_number FROM s),
b AS (SELECT c.cohort_week, date_diff('day', c.cohort_week, w.week) // 7 AS week_number, count(*) AS returned
      FROM w JOIN c ON c.user_id = w.user_id GROUP BY ALL)
SELECT g.cohort_week, CAST(g.week_number AS INTEGER), cohort_size, coalesce(returned, 0),
  CAST((coalesce(returned, 0) * 20000 + cohort_size) // (2 * cohort_size) AS DECIMAL(9,0)) * 0.0001
FROM g LEFT JOIN b ON b.cohort_week = g.cohort_week AND b.week_number = g.week_number
"""


#: Columns that name a row of another table, and what kind of row.
REFERENCES = {
    "quotes": {"author_id": "author", "category_id": "category"},
    "topics": {"parent_id": "category"},
    "quote_tags": {"quote_id": "quote", "tag_id": "tag"},
    "quote_views": {"quote_id": "quote"},
    "collection_items": {"collection_id": "collection", "quote_id": "quote"},
    "membership_commands": {"collection_id": "collection", "quote_id": "quote"},
    "refresh_tokens": {"replaced_by_hash": "token"},
}


def reference_audit(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every reference between the tables and count those that lead
    nowhere.  Publishes the broken keys, with how many rows hold each, beside the
    report.  References are counted by key first, so a quote viewed often is one
    row when it is looked up."""
    topics = read_table(spark, root, "topics")
    targets = {
        "author": read_table(spark, root, "authors").select("author_id"),
        "category": topics.where("kind = 'category'").select("topic_id"),
        "tag": topics.where("kind = 'tag'").select("topic_id"),
        "quote": read_table(spark, root, "quotes").select("quote_id"),
        "collection": read_table(spark, root, "quote_collections").select("collection_id"),
        "token": read_table(spark, root, "refresh_tokens").select("token_hash"),
    }
    known = reduce(DataFrame.unionByName, [
        rows.select(F.lit(kind).alias("kind"), F.col(rows.columns[0]).cast("string").alias("key"))
        for kind, rows in targets.items()]).distinct().withColumn("found", F.lit(True))
    stored = []
    for table, columns in REFERENCES.items():
        rows = topics.where("kind = 'category'") if table == "topics" else read_table(spark, root, table)
        stored.append(rows.select(F.inline(F.array(*[
            F.struct(F.lit(f"{table}.{c}").alias("reference"), F.lit(kind).alias("kind"), F.col(c).cast("string").alias("key"))
            for c, kind in columns.items()]))))
    counted = reduce(DataFrame.unionByName, stored).groupBy("reference", "kind", "key").agg(F.count("*").alias("n"))

    run = out or new_run_dir(spark, "reference_audit")
    broken_key = F.when(F.col("found").isNull(), F.col("key"))
    checked = sinks.stage(counted.join(known, ["kind", "key"], "left").groupBy("reference", broken_key.alias("broken_key")).agg(
        F.sum("n").alias("n"), F.sum(F.when(F.col("key").isNull(), F.col("n"))).alias("nulls")), run, "checked")
    broken = checked.where("broken_key is not null")
    names = spark.createDataFrame([(f"{t}.{c}",) for t, columns in REFERENCES.items() for c in columns], "reference string")
    report = names.join(checked, "reference", "left").groupBy("reference").agg(*[
        F.coalesce(c, F.lit(0)).alias(name) for name, c in {
            "total_rows": F.sum("n"), "null_rows": F.sum("nulls"),
            "broken_rows": F.sum(F.when(F.col("broken_key").isNotNull(), F.col("n"))),
            "broken_keys": F.count("broken_key")}.items()])
    paths = sinks.publish(spark, run, {
        "broken_references": broken.select("reference", F.col("broken_key").alias("key"), F.col("n").alias("rows")),
        "reference_audit": report})
    return spark.read.parquet(paths["reference_audit"])


REFERENCE_AUDIT_SQL = "\nUNION ALL\n".join(
    f"""SELECT '{table}.{column}' AS reference, count(*) AS total_rows, count(*) - count({column}) AS null_rows,
  count({column}) FILTER (WHERE {column} NOT IN ({target})) AS broken_rows,
  count(DISTINCT {column}) FILTER (WHERE {column} NOT IN ({target})) AS broken_keys
FROM {source}"""
    for table, source, column, target in [
        ("quotes", "quotes", "author_id", "SELECT author_id FROM authors"),
        ("quotes", "quotes", "category_id", "SELECT topic_id FROM topics WHERE kind = 'category'"),
        ("topics", "(FROM topics WHERE kind = 'category')", "parent_id", "SELECT topic_id FROM topics WHERE kind = 'category'"),
        ("quote_tags", "quote_tags", "tag_id", "SELECT topic_id FROM topics WHERE kind = 'tag'"),
        *[(t, t, "quote_id", "SELECT quote_id FROM quotes")
          for t in ("quote_tags", "quote_views", "collection_items", "membership_commands")],
        *[(t, t, "collection_id", "SELECT collection_id FROM quote_collections")
          for t in ("collection_items", "membership_commands")],
        ("refresh_tokens", "refresh_tokens", "replaced_by_hash", "SELECT token_hash FROM refresh_tokens"),
    ])
