"""Reports over the quote catalogue: newest quote per author, lists, pages,
lookups and simple counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import Window as W
from pyspark.sql import functions as F

from ..functions.text import trim_white
from ..operators import joins
from ..sources.tables import read_table
from ._common import live_quotes


def author_latest_quote(spark: SparkSession, root: str) -> DataFrame:
    """Every author with the number of their live quotes and their newest live
    quote (greatest created_at, ties to the greater id); authors without live
    quotes get 0 and NULLs."""
    authors = read_table(spark, root, "authors").select("author_id", "full_name")
    quotes = live_quotes(spark, root).select("author_id", "quote_id", "text", "created_at")
    return joins.latest_per_parent(
        authors, quotes, "author_id", ["created_at", "quote_id"],
        {"latest_quote_id": "quote_id", "latest_text": "text", "latest_created_at": "created_at"},
        count_name="live_count")


AUTHOR_LATEST_QUOTE_SQL = """
WITH ranked AS (
  SELECT author_id, quote_id, text, created_at,
         row_number() OVER (PARTITION BY author_id ORDER BY created_at DESC, quote_id DESC) AS rn,
         count(*) OVER (PARTITION BY author_id) AS n
  FROM quotes WHERE NOT is_deleted)
SELECT a.author_id, a.full_name, coalesce(r.n, 0) AS live_count,
       r.quote_id AS latest_quote_id, r.text AS latest_text, r.created_at AS latest_created_at
FROM authors a LEFT JOIN ranked r ON r.author_id = a.author_id AND r.rn = 1
"""


def quote_author_exists(spark: SparkSession, root: str) -> DataFrame:
    """Every quote with a flag telling whether its author_id is in the author table."""
    quotes = read_table(spark, root, "quotes").select("quote_id", "author_id")
    authors = read_table(spark, root, "authors")
    return joins.existence_flag(quotes, authors, "author_id", "author_id", "author_exists")


QUOTE_AUTHOR_EXISTS_SQL = """
SELECT q.quote_id, q.author_id,
       EXISTS (SELECT 1 FROM authors a WHERE a.author_id = q.author_id) AS author_exists
FROM quotes q
"""


def quotes_by_author(spark: SparkSession, root: str) -> DataFrame:
    """One row per author name as stored with the texts of their live quotes in
    id order (equal and NULL texts kept).

    Lists are built by partial aggregation and sorted per group, so no global
    sort runs; the output row of a prolific author is as long as its list.
    """
    q = live_quotes(spark, root)
    grouped = q.groupBy("author").agg(
        F.sort_array(F.collect_list(F.struct("quote_id", "text"))).alias("_pairs"))
    return grouped.select(
        "author",
        F.size("_pairs").cast("bigint").alias("quote_count"),
        F.transform("_pairs", lambda p: p["text"]).alias("texts"))


QUOTES_BY_AUTHOR_SQL = """
SELECT author, count(*) AS quote_count, list(text ORDER BY quote_id) AS texts
FROM quotes WHERE NOT is_deleted GROUP BY author
"""


def paginate_quotes(spark: SparkSession, root: str, page: int = 3, size: int = 25,
                    block: int = 65_536) -> DataFrame:
    """One page of live quotes in id order, each row with its position and the
    total number of live quotes.  A page past the end is empty; an invalid page
    or size gives no rows.  The total is a partial aggregate read as a scalar
    subquery.

    A top-k would make every task, and the final merge, hold all rows before a
    deep page, so live quotes are counted per block of ``block`` consecutive ids, each block gets the count
    of the blocks before it, and only the blocks the page overlaps (at most
    ``size + 1`` of them, so their broadcast is bounded) are read and numbered.
    """
    q = live_quotes(spark, root)
    schema = "position bigint, quote_id bigint, author string, text string, total bigint"
    if page < 1 or not 1 <= size <= 100:
        return spark.createDataFrame([], schema)
    first, last = (page - 1) * size + 1, page * size
    total = q.agg(F.count(F.lit(1))).scalar()
    return _numbered_blocks(q, first, last, block).where(F.col("position").between(first, last)) \
        .select("position", "quote_id", "author", "text", total.alias("total"))


def _numbered_blocks(q: DataFrame, first: int, last: int, block: int) -> DataFrame:
    """Rows of ``q`` whose position in id order may fall in [first, last],
    numbered exactly, reading only the id blocks that hold those positions.
    The block table has one row per block, so its running count is small."""
    blk = F.floor(F.col("quote_id") / F.lit(block))
    counts = q.groupBy(blk.alias("_b")).agg(F.count(F.lit(1)).alias("_n"))
    before = F.coalesce(F.sum("_n").over(W.orderBy("_b").rowsBetween(W.unboundedPreceding, -1)), F.lit(0))
    offsets = counts.select("_b", "_n", before.alias("_before"))
    wanted = offsets.where((F.col("_before") < last) & (F.col("_before") + F.col("_n") >= first)) \
        .select("_b", "_before")
    rows = q.select("quote_id", "author", "text", blk.alias("_b")).join(F.broadcast(wanted), "_b")
    local = F.row_number().over(W.partitionBy("_b").orderBy("quote_id"))
    return rows.withColumn("position", (F.col("_before") + local).cast("bigint"))


PAGINATE_QUOTES_SQL = """
WITH live AS (SELECT quote_id, author, text FROM quotes WHERE NOT is_deleted),
numbered AS (SELECT row_number() OVER (ORDER BY quote_id) AS position, * FROM live)
SELECT position, quote_id, author, text, (SELECT count(*) FROM live) AS total
FROM numbered WHERE position BETWEEN 51 AND 75
"""


def distinct_live_authors(spark: SparkSession, root: str) -> DataFrame:
    """Distinct author names of live quotes, compared exactly."""
    return live_quotes(spark, root).select("author").distinct()


DISTINCT_LIVE_AUTHORS_SQL = "SELECT DISTINCT author FROM quotes WHERE NOT is_deleted"


def author_text_totals(spark: SparkSession, root: str) -> DataFrame:
    """Per author id: live quotes and their total length without trailing spaces."""
    q = live_quotes(spark, root)
    return q.groupBy("author_id").agg(
        F.count(F.lit(1)).alias("quotes"),
        F.coalesce(F.sum(F.length(F.rtrim("text"))), F.lit(0)).cast("bigint").alias("chars"))


AUTHOR_TEXT_TOTALS_SQL = """
SELECT author_id, count(*) AS quotes, coalesce(sum(length(rtrim(text, ' '))), 0) AS chars
FROM quotes WHERE NOT is_deleted GROUP BY author_id
"""


def find_author_ignore_case(spark: SparkSession, root: str, author_id: int = 0) -> DataFrame:
    """Every quote, deleted ones included, whose author equals a name regardless
    of case.  The name is author ``author_id``'s full name, trimmed; it is taken
    from the author table inside the plan (a one-row broadcast), not collected."""
    name = read_table(spark, root, "authors").where(F.col("author_id") == author_id) \
        .select(F.lower(trim_white("full_name")).alias("_name"))
    quotes = read_table(spark, root, "quotes").select("quote_id", "author", "is_deleted")
    return quotes.join(F.broadcast(name), F.lower(quotes["author"]) == name["_name"], "left_semi")


FIND_AUTHOR_IGNORE_CASE_SQL = r"""
SELECT q.quote_id, q.author, q.is_deleted FROM quotes q
WHERE lower(q.author) IN (
  SELECT lower(regexp_replace(full_name, '^[\t\n\x0B\f\r \x{85}\p{Z}]+|[\t\n\x0B\f\r \x{85}\p{Z}]+$', '', 'g'))
  FROM authors WHERE author_id = 0)
"""


def lookup_quotes(spark: SparkSession, root: str) -> DataFrame:
    """The live quote behind each distinct quote id named by collection items;
    missing or deleted ids give no row (a semi join, one plan for any number
    of keys)."""
    keys = read_table(spark, root, "collection_items").select("quote_id")
    q = live_quotes(spark, root).select("quote_id", "author", "text")
    return q.join(keys, "quote_id", "left_semi")


LOOKUP_QUOTES_SQL = """
SELECT quote_id, author, text FROM quotes
WHERE NOT is_deleted AND quote_id IN (SELECT quote_id FROM collection_items)
"""


def quote_tag_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Each tag-bridge row of a live quote whose tag is a tag topic, with the tag
    name and the name of the quote's category topic (NULL when absent)."""
    topics = read_table(spark, root, "topics")
    tags = topics.where(F.col("kind") == "tag").select(F.col("topic_id").alias("tag_id"),
                                                      F.col("name").alias("tag_name"))
    cats = topics.select(F.col("topic_id").alias("category_id"), F.col("name").alias("category_name"))
    q = live_quotes(spark, root).select("quote_id", "category_id")
    bridge = read_table(spark, root, "quote_tags")
    rows = bridge.join(q, "quote_id").join(tags, "tag_id").join(cats, "category_id", "left")
    return rows.select("quote_id", "tag_id", "tag_name", "category_name")


QUOTE_TAG_PAIRS_SQL = """
SELECT qt.quote_id, qt.tag_id, t.name AS tag_name, c.name AS category_name
FROM quote_tags qt
JOIN quotes q ON q.quote_id = qt.quote_id AND NOT q.is_deleted
JOIN topics t ON t.topic_id = qt.tag_id AND t.kind = 'tag'
LEFT JOIN topics c ON c.topic_id = q.category_id
"""


def birth_year_buckets(spark: SparkSession, root: str, cut: int = 1900) -> DataFrame:
    """Authors born before ``cut``, at or after it, and with no year, in one pass."""
    a = read_table(spark, root, "authors")
    return a.agg(
        F.count_if(F.col("birth_year") < cut).alias("before_cut"),
        F.count_if(F.col("birth_year") >= cut).alias("from_cut"),
        F.count_if(F.col("birth_year").isNull()).alias("unknown"))


BIRTH_YEAR_BUCKETS_SQL = """
SELECT count(*) FILTER (WHERE birth_year < 1900) AS before_cut,
       count(*) FILTER (WHERE birth_year >= 1900) AS from_cut,
       count(*) FILTER (WHERE birth_year IS NULL) AS unknown
FROM authors
"""
