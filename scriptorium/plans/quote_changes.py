"""Changes to the quote and author tables: validation, identity appends,
inserts of absent authors, schema migration, like counters and authorised
soft deletes.  Each writes a new snapshot and returns the job's report."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank, trim_white, trimmed_or_null, utf16_length
from ..operators import changes
from ..operators.sequence import time_bucket
from ..operators.validation import first_failure
from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from ._common import WHITE_SQL

AUTHOR_MAX, TEXT_MAX = 200, 1000
NAME_IDENTIFIER_CLAIM = "http://schemas.xmlsoap.org/ws/2005/05/identity/claims/nameidentifier"
WRITE_SCOPE = "quotes.write"


def _trim_sql(c: str) -> str:
    return f"regexp_replace({c}, '^{WHITE_SQL}+|{WHITE_SQL}+$', '', 'g')"


def _utf16_sql(expr: str) -> str:
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def checked_quotes(quotes: DataFrame) -> DataFrame:
    """Quotes with trimmed author and text (NULL when blank) and the first
    failing domain rule in ``error``."""
    author, text = trimmed_or_null("author"), trimmed_or_null("text")
    return quotes.select(
        "*",
        author.alias("_author"), text.alias("_text"),
        first_failure([
            ("author_required", is_blank("author")),
            ("author_length", utf16_length(author) > AUTHOR_MAX),
            ("text_required", is_blank("text")),
            ("text_length", utf16_length(text) > TEXT_MAX),
            ("owner_required", is_blank("owner_id")),
        ]).alias("error"))


def validate_quotes(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check every stored quote and publish accepted rows and a quarantine of
    rejected rows with their error.

    The rules trim and measure texts of up to thousands of characters, so the
    checked rows are staged once and both tables and the result read them.
    """
    run = out or new_run_dir(spark, "quote_checks")
    checked = sinks.stage(checked_quotes(read_table(spark, root, "quotes")), run, "checked")
    result = checked.select("quote_id", F.col("_author").alias("author"), F.col("_text").alias("text"), "error")
    sinks.publish(spark, run, {
        "accepted_quotes": checked.where(F.col("error").isNull())
        .drop("author", "text", "error").withColumnRenamed("_author", "author").withColumnRenamed("_text", "text"),
        "rejected_quotes": checked.where(F.col("error").isNotNull()).drop("_author", "_text")})
    return result


VALIDATE_QUOTES_SQL = f"""
SELECT quote_id,
  CASE WHEN author IS NULL OR {_trim_sql('author')} = '' THEN NULL ELSE {_trim_sql('author')} END AS author,
  CASE WHEN text IS NULL OR {_trim_sql('text')} = '' THEN NULL ELSE {_trim_sql('text')} END AS text,
  CASE WHEN author IS NULL OR {_trim_sql('author')} = '' THEN 'author_required'
       WHEN {_utf16_sql(_trim_sql('author'))} > 200 THEN 'author_length'
       WHEN text IS NULL OR {_trim_sql('text')} = '' THEN 'text_required'
       WHEN {_utf16_sql(_trim_sql('text'))} > 1000 THEN 'text_length'
       WHEN owner_id IS NULL OR {_trim_sql('owner_id')} = '' THEN 'owner_required' END AS error
FROM quotes
"""


def append_quotes_with_identity(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Append the valid quotes, in (created_at, quote_id) order, to the live
    quotes with new ids above the greatest live id; write the new snapshot and
    return new_id, source_id and trimmed author of each appended quote.  The
    numbered rows are staged once, so the snapshot and the report carry the
    same ids without numbering twice."""
    run = out or new_run_dir(spark, "quotes_snapshot")
    quotes = read_table(spark, root, "quotes")
    batch = checked_quotes(quotes).where(F.col("error").isNull())
    target = quotes.where(~F.col("is_deleted"))
    appended, _ = changes.append_with_identity(
        target, batch, "quote_id", ["created_at", "quote_id"], time_bucket("created_at", 60))
    appended = sinks.stage(appended, run, "appended")
    new_rows = appended.select(
        F.col("new_id").alias("quote_id"), "author_id", F.col("_author").alias("author"), "category_id",
        F.col("_text").alias("text"), "created_at", F.lit(False).alias("is_deleted"), "owner_id",
        F.lit(0).cast("bigint").alias("like_count"))
    sinks.publish(spark, run, {"quotes": target.unionByName(new_rows)})
    return appended.select("new_id", F.col("quote_id").alias("source_id"), F.col("_author").alias("author"))


APPEND_QUOTES_WITH_IDENTITY_SQL = f"""
WITH ok AS (
  SELECT quote_id, created_at, {_trim_sql('author')} AS author FROM quotes
  WHERE NOT (author IS NULL OR {_trim_sql('author')} = '')
    AND {_utf16_sql(_trim_sql('author'))} <= 200
    AND NOT (text IS NULL OR {_trim_sql('text')} = '')
    AND {_utf16_sql(_trim_sql('text'))} <= 1000
    AND NOT (owner_id IS NULL OR {_trim_sql('owner_id')} = ''))
SELECT (SELECT coalesce(max(quote_id), 0) FROM quotes WHERE NOT is_deleted)
         + row_number() OVER (ORDER BY created_at, quote_id) AS new_id,
       quote_id AS source_id, author
FROM ok
"""


def insert_missing_authors(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Authors named on quotes (trimmed, non-blank) with no author of the same
    trimmed name, each inserted once with a new id in name order; the new
    author snapshot is written and the inserted rows returned (staged once,
    so both carry the same ids)."""
    run = out or new_run_dir(spark, "authors_snapshot")
    authors = read_table(spark, root, "authors")
    names = read_table(spark, root, "quotes").select(trimmed_or_null("author").alias("full_name")) \
        .where(F.col("full_name").isNotNull())
    added = sinks.stage(changes.insert_if_absent(authors, names, "full_name", trim_white("full_name"), "author_id", run),
                       run, "added")
    sinks.publish(spark, run, {
        "authors": authors.unionByName(added.withColumn("birth_year", F.lit(None).cast("int")))})
    return added


INSERT_MISSING_AUTHORS_SQL = f"""
WITH names AS (
  SELECT DISTINCT {_trim_sql('author')} AS full_name FROM quotes
  WHERE author IS NOT NULL AND {_trim_sql('author')} <> ''),
absent AS (
  SELECT full_name FROM names WHERE full_name NOT IN (SELECT {_trim_sql('full_name')} FROM authors))
SELECT (SELECT max(author_id) FROM authors) + row_number() OVER (ORDER BY full_name) AS author_id, full_name
FROM absent
"""


def repair_author_links(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Quotes whose author is missing, with the author that the name typed on them
    points to, if it is exactly one; and how many it could be, for review.

    Names are equal without the white space around them and ignoring case.
    Writes the quotes with the links repaired.
    """
    quotes, authors = read_table(spark, root, "quotes"), read_table(spark, root, "authors")
    name = F.lower(trim_white("full_name"))
    named = authors.where(~is_blank("full_name")).groupBy(name.alias("_name")).agg(F.count("*").alias("_n"), F.min("author_id").alias("_match"))
    broken = quotes.select("quote_id", "author_id", F.lower(trimmed_or_null("author")).alias("_name")) \
        .join(authors.select("author_id"), "author_id", "left_anti")
    run = out or new_run_dir(spark, "quotes_snapshot")
    repairs = sinks.stage(broken.join(named, "_name", "left").select(
        "quote_id", F.coalesce("_n", F.lit(0)).alias("candidates"), F.when(F.col("_n") == 1, F.col("_match")).alias("new_author_id")), run, "repairs")
    known = repairs.where("new_author_id IS NOT NULL").select("quote_id", "new_author_id")
    sinks.publish(spark, run, {"quotes": quotes.join(known, "quote_id", "left").select(*[
        F.coalesce("new_author_id", c).alias(c) if c == "author_id" else F.col(c) for c in quotes.columns])})
    return repairs


REPAIR_AUTHOR_LINKS_SQL = f"""
WITH a AS (SELECT author_id, lower({_trim_sql('full_name')}) AS name FROM authors WHERE {_trim_sql('full_name')} <> ''),
b AS (SELECT quote_id, lower({_trim_sql('author')}) AS name FROM quotes WHERE author_id IS NULL OR author_id NOT IN (SELECT author_id FROM authors))
SELECT quote_id, count(a.author_id) AS candidates, CASE WHEN count(a.author_id) = 1 THEN min(a.author_id) END AS new_author_id
FROM b LEFT JOIN a ON a.name = b.name GROUP BY quote_id
"""


def evolve_quotes_schema(spark: SparkSession, root: str) -> DataFrame:
    """The quote table migrated: language defaults to 'und', reviewed_at is a
    NULL timestamp, like_count is dropped."""
    return changes.evolve_schema(
        read_table(spark, root, "quotes"),
        {"language": F.lit("und"), "reviewed_at": F.lit(None).cast("timestamp_ntz")},
        drop=["like_count"])


EVOLVE_QUOTES_SCHEMA_SQL = """
SELECT quote_id, author_id, author, category_id, text, created_at, is_deleted, owner_id,
  'und' AS language, CAST(NULL AS TIMESTAMP) AS reviewed_at
FROM quotes
"""

LIKE_PATH = r"^/api/quotes/(\d+)/like$"
DELETE_PATH = r"^/api/quotes/(\d+)$"


def changed_quotes(spark: SparkSession, root: str, keys: DataFrame, change: Callable[[DataFrame], DataFrame], out: str | None,
                   stored: str | None) -> DataFrame:
    """The quotes after ``change``, written as a new snapshot.  If ``stored`` names a
    quote table kept in ranges of ids (``layout.write_ranges``), only the ranges that
    hold one of ``keys`` are read and replaced there."""
    run = out or new_run_dir(spark, "quotes_snapshot")
    if stored:
        return changes.rewrite_ranges(spark, stored, keys, "quote_id", change, run)
    return spark.read.parquet(sinks.publish(spark, run, {"quotes": change(read_table(spark, root, "quotes"))})["quotes"])


def apply_like_increments(spark: SparkSession, root: str, out: str | None = None, stored: str | None = None) -> DataFrame:
    """Add one like per committed (2xx) like request to each stored counter and
    write the changed quotes; failed requests count as rolled back."""
    reqs = read_table(spark, root, "api_requests").where(
        (F.col("method") == "POST") & F.col("path").rlike(LIKE_PATH))
    deltas = reqs.select(F.regexp_extract("path", LIKE_PATH, 1).try_cast("bigint").alias("quote_id"),
                         F.lit(1).alias("delta"), "status")
    committed = F.col("status").between(200, 299)
    return changed_quotes(spark, root, deltas.where(committed), lambda quotes: changes.apply_increments(
        quotes, deltas, "quote_id", "like_count", "delta", committed), out, stored).select("quote_id", "like_count")


APPLY_LIKE_INCREMENTS_SQL = r"""
WITH inc AS (
  SELECT CAST(regexp_extract(path, '^/api/quotes/(\d+)/like$', 1) AS BIGINT) AS quote_id, count(*) AS n
  FROM api_requests
  WHERE method = 'POST' AND regexp_matches(path, '^/api/quotes/(\d+)/like$') AND status BETWEEN 200 AND 299
  GROUP BY 1)
SELECT q.quote_id, q.like_count + coalesce(inc.n, 0) AS like_count
FROM quotes q LEFT JOIN inc ON inc.quote_id = q.quote_id
"""


def _claim(name: str) -> F.Column:
    return F.try_element_at(F.col("claims"), F.lit(name))


def subject() -> F.Column:
    """The user id that a logged request's claims name."""
    return F.coalesce(_claim("sub"), _claim(NAME_IDENTIFIER_CLAIM))


def authorize_quote_deletes(spark: SparkSession, root: str) -> DataFrame:
    """Label each logged quote delete: no_write_scope, not_found, not_owner or
    allowed (first that applies).  A NULL or blank owner never matches."""
    reqs = read_table(spark, root, "api_requests").where(
        (F.col("method") == "DELETE") & F.col("path").rlike(DELETE_PATH))
    reqs = reqs.select(
        "request_id",
        F.regexp_extract("path", DELETE_PATH, 1).try_cast("bigint").alias("quote_id"),
        F.coalesce(_claim("scope"), _claim("scp")).alias("_scope"),
        subject().alias("_subject"))
    live = read_table(spark, root, "quotes").where(~F.col("is_deleted")) \
        .select(F.col("quote_id").alias("_qid"), "owner_id")
    j = reqs.join(live, reqs["quote_id"] == live["_qid"], "left")
    has_scope = F.coalesce(F.array_contains(F.split(F.col("_scope"), " "), WRITE_SCOPE), F.lit(False))
    decision = first_failure([
        ("no_write_scope", ~has_scope),
        ("not_found", F.col("_qid").isNull()),
        ("not_owner", is_blank("owner_id") | ~F.coalesce(F.col("owner_id") == F.col("_subject"), F.lit(False))),
    ])
    return j.select("request_id", "quote_id", F.coalesce(decision, F.lit("allowed")).alias("decision"))


AUTHORIZE_QUOTE_DELETES_SQL = rf"""
WITH r AS (
  SELECT request_id, CAST(regexp_extract(path, '^/api/quotes/(\d+)$', 1) AS BIGINT) AS quote_id,
    coalesce(claims['scope'], claims['scp']) AS scope,
    coalesce(claims['sub'], claims['{NAME_IDENTIFIER_CLAIM}']) AS subject
  FROM api_requests WHERE method = 'DELETE' AND regexp_matches(path, '^/api/quotes/(\d+)$'))
SELECT r.request_id, r.quote_id,
  CASE WHEN NOT coalesce(list_contains(string_split(r.scope, ' '), 'quotes.write'), false) THEN 'no_write_scope'
       WHEN q.quote_id IS NULL THEN 'not_found'
       WHEN q.owner_id IS NULL OR {_trim_sql('q.owner_id')} = '' OR r.subject IS NULL OR q.owner_id <> r.subject
         THEN 'not_owner'
       ELSE 'allowed' END AS decision
FROM r LEFT JOIN quotes q ON q.quote_id = r.quote_id AND NOT q.is_deleted
"""


def soft_delete_quotes(spark: SparkSession, root: str, out: str | None = None, stored: str | None = None) -> DataFrame:
    """Flag as deleted the live quotes named by allowed delete requests, write
    the changed quotes, and report each distinct key as deleted or not_found."""
    keys = authorize_quote_deletes(spark, root).where(F.col("decision") == "allowed").select("quote_id")
    results, _ = changes.soft_delete(read_table(spark, root, "quotes"), keys, "quote_id")
    changed_quotes(spark, root, keys, lambda quotes: changes.soft_delete(quotes, keys, "quote_id")[1], out, stored)
    return results


SOFT_DELETE_QUOTES_SQL = f"""
WITH d AS ({AUTHORIZE_QUOTE_DELETES_SQL}),
k AS (SELECT DISTINCT quote_id FROM d WHERE decision = 'allowed')
SELECT k.quote_id,
  CASE WHEN EXISTS (SELECT 1 FROM quotes q WHERE q.quote_id = k.quote_id AND NOT q.is_deleted)
       THEN 'deleted' ELSE 'not_found' END AS result
FROM k
"""
