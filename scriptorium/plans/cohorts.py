"""Category trees and set algebra over author and tag cohorts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import sets
from ..operators.hierarchy import hierarchy_roots
from ..sources.tables import read_table
from ._common import live_quotes


def category_roots(spark: SparkSession, root: str, max_depth: int = 50) -> DataFrame:
    """Every category reachable from a root within ``max_depth`` levels, with
    its root and depth; cycles, orphans and deeper nodes are left out."""
    cats = read_table(spark, root, "topics").where(F.col("kind") == "category") \
        .select("topic_id", "parent_id")
    return hierarchy_roots(spark, cats, max_depth=max_depth)


CATEGORY_ROOTS_SQL = """
WITH RECURSIVE walk(topic_id, root_id, depth) AS (
  SELECT topic_id, topic_id, 1 FROM topics WHERE kind = 'category' AND parent_id IS NULL
  UNION ALL
  SELECT t.topic_id, w.root_id, w.depth + 1
  FROM topics t JOIN walk w ON t.parent_id = w.topic_id
  WHERE t.kind = 'category' AND w.depth < 50)
SELECT topic_id, root_id, CAST(depth AS INTEGER) AS depth FROM walk
"""

# SQL view of live quotes with the root of their category, shared by the cohort statements.
_ROOTED_SQL = """
WITH RECURSIVE walk(topic_id, root_id, depth) AS (
  SELECT topic_id, topic_id, 1 FROM topics WHERE kind = 'category' AND parent_id IS NULL
  UNION ALL
  SELECT t.topic_id, w.root_id, w.depth + 1
  FROM topics t JOIN walk w ON t.parent_id = w.topic_id
  WHERE t.kind = 'category' AND w.depth < 50),
rooted AS (SELECT q.quote_id, q.author_id, w.root_id
           FROM quotes q JOIN walk w ON w.topic_id = q.category_id WHERE NOT q.is_deleted)"""


def rooted_live_quotes(spark: SparkSession, root: str) -> DataFrame:
    """Live quotes with the root of their category (quotes without one dropped).

    The category map is one row per category; it is joined by size-checked
    broadcast under adaptive execution.
    """
    roots = category_roots(spark, root).select(F.col("topic_id").alias("category_id"), "root_id")
    return live_quotes(spark, root).select("quote_id", "author_id", "category_id") \
        .join(roots, "category_id")


def _cohort(rooted: DataFrame, root_id: int) -> DataFrame:
    return rooted.where(F.col("root_id") == root_id).select("author_id")


def _tags(rooted: DataFrame, bridge: DataFrame, root_id: int) -> DataFrame:
    return bridge.join(rooted.where(F.col("root_id") == root_id).select("quote_id"), "quote_id") \
        .select("tag_id")


def cohort_intersect(spark: SparkSession, root: str, left: int = 1, right: int = 2) -> DataFrame:
    """Authors with live quotes under both root ``left`` and root ``right``."""
    r = rooted_live_quotes(spark, root)
    return sets.intersect_distinct(_cohort(r, left), _cohort(r, right))


COHORT_INTERSECT_SQL = _ROOTED_SQL + """
SELECT author_id FROM rooted WHERE root_id = 1
INTERSECT
SELECT author_id FROM rooted WHERE root_id = 2
"""


def cohort_overlap(spark: SparkSession, root: str, left: int = 1, right: int = 2) -> DataFrame:
    """Sizes of left-only, right-only and shared authors of two category trees."""
    r = rooted_live_quotes(spark, root)
    return sets.overlap_counts(_cohort(r, left), _cohort(r, right), "author_id")


COHORT_OVERLAP_SQL = _ROOTED_SQL + """,
l AS (SELECT DISTINCT author_id FROM rooted WHERE root_id = 1),
r AS (SELECT DISTINCT author_id FROM rooted WHERE root_id = 2)
SELECT (SELECT count(*) FROM (SELECT * FROM l EXCEPT SELECT * FROM r)) AS left_only,
       (SELECT count(*) FROM (SELECT * FROM r EXCEPT SELECT * FROM l)) AS right_only,
       (SELECT count(*) FROM (SELECT * FROM l INTERSECT SELECT * FROM r)) AS both
"""


def union_distinct_tags(spark: SparkSession, root: str, left: int = 1, right: int = 2) -> DataFrame:
    """Distinct tags used on live quotes of either of two category trees."""
    r = rooted_live_quotes(spark, root)
    bridge = read_table(spark, root, "quote_tags")
    return sets.union_distinct(_tags(r, bridge, left), _tags(r, bridge, right))


UNION_DISTINCT_TAGS_SQL = _ROOTED_SQL + """
SELECT qt.tag_id FROM quote_tags qt JOIN rooted q ON q.quote_id = qt.quote_id WHERE q.root_id = 1
UNION
SELECT qt.tag_id FROM quote_tags qt JOIN rooted q ON q.quote_id = qt.quote_id WHERE q.root_id = 2
"""


def union_all_counts(spark: SparkSession, root: str, left: int = 1, right: int = 2) -> DataFrame:
    """Rows of the two trees' tag lists together, and their distinct tags."""
    r = rooted_live_quotes(spark, root)
    bridge = read_table(spark, root, "quote_tags")
    both = _tags(r, bridge, left).union(_tags(r, bridge, right))
    return both.agg(F.count(F.lit(1)).alias("all_rows"),
                    F.count_distinct("tag_id").alias("distinct_rows"))


UNION_ALL_COUNTS_SQL = _ROOTED_SQL + """,
u AS (
  SELECT qt.tag_id FROM quote_tags qt JOIN rooted q ON q.quote_id = qt.quote_id WHERE q.root_id = 1
  UNION ALL
  SELECT qt.tag_id FROM quote_tags qt JOIN rooted q ON q.quote_id = qt.quote_id WHERE q.root_id = 2)
SELECT count(*) AS all_rows, count(DISTINCT tag_id) AS distinct_rows FROM u
"""


def set_precedence(spark: SparkSession, root: str) -> DataFrame:
    """T1 union (T2 intersect T3) beside (T1 union T2) intersect T3, for the tag
    sets T1-T3 of trees 1-3: intersection binds tighter unless bracketed."""
    tagged = read_table(spark, root, "quote_tags") \
        .join(rooted_live_quotes(spark, root).where(F.col("root_id").isin(1, 2, 3)).select("quote_id", "root_id"), "quote_id")
    # One row per tag knows which trees use it; the set operations are then tests.
    used = tagged.groupBy("tag_id").agg(*[F.bool_or(F.col("root_id") == i).alias(f"t{i}") for i in (1, 2, 3)])
    variants = F.array(F.when(F.expr("t1 OR (t2 AND t3)"), F.lit("intersect_first")),
                       F.when(F.expr("(t1 OR t2) AND t3"), F.lit("left_to_right")))
    return used.select(F.explode(F.array_compact(variants)).alias("variant"), "tag_id")


SET_PRECEDENCE_SQL = _ROOTED_SQL + """,
t1 AS (SELECT qt.tag_id FROM quote_tags qt JOIN rooted q ON q.quote_id = qt.quote_id WHERE q.root_id = 1),
t2 AS (SELECT qt.tag_id FROM quote_tags qt JOIN rooted q ON q.quote_id = qt.quote_id WHERE q.root_id = 2),
t3 AS (SELECT qt.tag_id FROM quote_tags qt JOIN rooted q ON q.quote_id = qt.quote_id WHERE q.root_id = 3)
SELECT 'intersect_first' AS variant, tag_id FROM (SELECT * FROM t1 UNION (SELECT * FROM t2 INTERSECT SELECT * FROM t3))
UNION ALL
SELECT 'left_to_right', tag_id FROM ((SELECT * FROM t1 UNION SELECT * FROM t2) INTERSECT SELECT * FROM t3)
"""


def _tagged_live(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    live = live_quotes(spark, root).select("author_id", "quote_id")
    tagged = live.join(read_table(spark, root, "quote_tags").select("quote_id"), "quote_id", "left_semi") \
        .select("author_id", "quote_id")
    return live, tagged


def untagged_authors(spark: SparkSession, root: str) -> DataFrame:
    """Authors of live quotes minus authors of tagged live quotes."""
    live, tagged = _tagged_live(spark, root)
    return sets.except_distinct(live.select("author_id"), tagged.select("author_id"))


UNTAGGED_AUTHORS_SQL = """
SELECT author_id FROM quotes WHERE NOT is_deleted
EXCEPT
SELECT q.author_id FROM quotes q WHERE NOT q.is_deleted
  AND q.quote_id IN (SELECT quote_id FROM quote_tags)
"""


def untagged_quote_lists(spark: SparkSession, root: str) -> DataFrame:
    """Per author, the count and the ', '-joined numeric-order list of their
    untagged live quotes."""
    live, tagged = _tagged_live(spark, root)
    pairs = sets.except_distinct(live, tagged)
    grouped = pairs.groupBy("author_id").agg(F.sort_array(F.collect_list("quote_id")).alias("_ids"))
    return grouped.select("author_id", F.size("_ids").cast("bigint").alias("untagged_count"),
                          F.array_join(F.transform("_ids", lambda i: i.cast("string")), ", ").alias("quote_ids"))


UNTAGGED_QUOTE_LISTS_SQL = """
WITH pairs AS (
  SELECT author_id, quote_id FROM quotes WHERE NOT is_deleted
  EXCEPT
  SELECT author_id, quote_id FROM quotes WHERE NOT is_deleted
    AND quote_id IN (SELECT quote_id FROM quote_tags))
SELECT author_id, count(*) AS untagged_count,
       string_agg(CAST(quote_id AS VARCHAR), ', ' ORDER BY quote_id) AS quote_ids
FROM pairs GROUP BY author_id
"""


def tag_coverage_counts(spark: SparkSession, root: str) -> DataFrame:
    """Distinct authors of live quotes, overall and with a tagged live quote,
    in one aggregate over a flagged table."""
    live = live_quotes(spark, root).select("author_id", "quote_id")
    tag_ids = read_table(spark, root, "quote_tags").select("quote_id").distinct() \
        .withColumn("_tagged", F.lit(True))
    flagged = live.join(tag_ids, "quote_id", "left")
    return flagged.agg(
        F.count_distinct("author_id").alias("authors_total"),
        F.count_distinct(F.when(F.col("_tagged"), F.col("author_id"))).alias("authors_tagged"))


TAG_COVERAGE_COUNTS_SQL = """
SELECT count(DISTINCT author_id) AS authors_total,
       count(DISTINCT author_id) FILTER (WHERE quote_id IN (SELECT quote_id FROM quote_tags)) AS authors_tagged
FROM quotes WHERE NOT is_deleted
"""


def reconcile_untagged(spark: SparkSession, root: str) -> DataFrame:
    """Three spellings of 'authors with live quotes but none tagged' -- EXCEPT,
    NOT EXISTS (anti join) and a left join keeping unmatched rows -- compared by
    row count and by rows missing or extra against the EXCEPT form."""
    live, tagged = _tagged_live(spark, root)
    tagged_authors = tagged.select("author_id")
    by_except = untagged_authors(spark, root)
    not_exists = sets.anti_join(live.select("author_id"), tagged_authors, ["author_id"], null_safe=False) \
        .distinct()
    ta = tagged_authors.distinct().select(F.col("author_id").alias("_ta"))
    left = live.select("author_id").join(ta, F.col("author_id") == F.col("_ta"), "left") \
        .where(F.col("_ta").isNull()).select("author_id").distinct()
    return sets.difference_report(by_except, {"except": by_except, "not_exists": not_exists,
                                              "left_join": left})


RECONCILE_UNTAGGED_SQL = """
WITH e AS (
  SELECT author_id FROM quotes WHERE NOT is_deleted
  EXCEPT
  SELECT author_id FROM quotes WHERE NOT is_deleted AND quote_id IN (SELECT quote_id FROM quote_tags))
SELECT 'except' AS spelling, (SELECT count(*) FROM e) AS row_count, 0 AS missing, 0 AS extra
UNION ALL SELECT 'not_exists', (SELECT count(*) FROM e), 0, 0
UNION ALL SELECT 'left_join', (SELECT count(*) FROM e), 0, 0
"""


def null_key_contrast(spark: SparkSession, root: str) -> DataFrame:
    """On (full_name, birth_year): rows of A EXCEPT A (0, NULLs equal), rows of
    A with no equal row under plain equality (those with a NULL), and the same
    with NULL matching NULL (0)."""
    a = read_table(spark, root, "authors").select("full_name", "birth_year")
    b = read_table(spark, root, "authors").select("full_name", "birth_year")
    cols = ["full_name", "birth_year"]
    ex = sets.except_distinct(a, b).agg(F.count(F.lit(1)).alias("except_rows"))
    anti = sets.anti_join(a, b, cols, null_safe=False).agg(F.count(F.lit(1))).scalar()
    safe = sets.anti_join(a, b, cols, null_safe=True).agg(F.count(F.lit(1))).scalar()
    return ex.select("except_rows", anti.alias("anti_rows"), safe.alias("null_safe_anti_rows"))


NULL_KEY_CONTRAST_SQL = """
SELECT (SELECT count(*) FROM (SELECT full_name, birth_year FROM authors
                              EXCEPT SELECT full_name, birth_year FROM authors)) AS except_rows,
       (SELECT count(*) FROM authors a WHERE NOT EXISTS (
          SELECT 1 FROM authors b WHERE b.full_name = a.full_name AND b.birth_year = a.birth_year)) AS anti_rows,
       (SELECT count(*) FROM authors a WHERE NOT EXISTS (
          SELECT 1 FROM authors b WHERE b.full_name IS NOT DISTINCT FROM a.full_name
            AND b.birth_year IS NOT DISTINCT FROM a.birth_year)) AS null_safe_anti_rows
"""


def union_positional(spark: SparkSession, root: str) -> DataFrame:
    """(author_id, full_name) of authors and (author_id, author) of live quotes,
    unioned by position under the first input's names, duplicates removed."""
    a = read_table(spark, root, "authors").select("author_id", "full_name")
    q = live_quotes(spark, root).select("author_id", "author")
    return sets.union_distinct(a, q)


UNION_POSITIONAL_SQL = """
SELECT author_id, full_name FROM authors
UNION
SELECT author_id, author FROM quotes WHERE NOT is_deleted
"""
