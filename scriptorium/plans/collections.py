"""Users' quote collections: validation, flat and nested read models, counts
and cascading deletes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.text import is_blank, trimmed_or_null, utf16_length
from ..operators import changes, joins
from ..operators.validation import first_failure
from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from ._common import WHITE_SQL

NAME_MIN, NAME_MAX = 3, 80


def _utf16_sql(expr: str) -> str:
    return f"(length({expr}) + length(regexp_replace({expr}, '[^\\x{{10000}}-\\x{{10FFFF}}]', '', 'g')))"


def validate_collections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Check each collection: name present, trimmed name of 3-80 UTF-16 units,
    owner present; publish accepted and rejected collections separately and
    return the checks read back from them (the rules run once)."""
    c = read_table(spark, root, "quote_collections")
    name = trimmed_or_null("name")
    checked = c.select("collection_id", name.alias("name"), "owner_id", "created_at",
                       first_failure([
                           ("name_required", is_blank("name")),
                           ("name_length", (utf16_length(name) < NAME_MIN) | (utf16_length(name) > NAME_MAX)),
                           ("owner_required", is_blank("owner_id")),
                       ]).alias("error"))
    paths = sinks.publish(spark, out or new_run_dir(spark, "collection_checks"), {
        "collections": checked.where(F.col("error").isNull()).drop("error"),
        "rejected_collections": checked.where(F.col("error").isNotNull())})
    accepted = spark.read.parquet(paths["collections"]).select(
        "collection_id", "name", F.lit(None).cast("string").alias("error"))
    rejected = spark.read.parquet(paths["rejected_collections"]).select("collection_id", "name", "error")
    return accepted.unionByName(rejected)


_TRIM_NAME = f"regexp_replace(name, '^{WHITE_SQL}+|{WHITE_SQL}+$', '', 'g')"
_TRIM_OWNER = f"regexp_replace(owner_id, '^{WHITE_SQL}+|{WHITE_SQL}+$', '', 'g')"

VALIDATE_COLLECTIONS_SQL = f"""
SELECT collection_id,
  CASE WHEN name IS NULL OR {_TRIM_NAME} = '' THEN NULL ELSE {_TRIM_NAME} END AS name,
  CASE WHEN name IS NULL OR {_TRIM_NAME} = '' THEN 'name_required'
       WHEN {_utf16_sql(_TRIM_NAME)} < 3 OR {_utf16_sql(_TRIM_NAME)} > 80 THEN 'name_length'
       WHEN owner_id IS NULL OR {_TRIM_OWNER} = '' THEN 'owner_required' END AS error
FROM quote_collections
"""


def _live_quote_columns(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "quotes").where(~F.col("is_deleted")) \
        .select(F.col("quote_id").alias("_qid"), "author", "text")


def collection_details(spark: SparkSession, root: str) -> DataFrame:
    """Every collection with the number of all its items and the list of its
    live quotes in insertion order (added_at, item_id); a collection's count
    may exceed its list."""
    coll = read_table(spark, root, "quote_collections").select("collection_id", "name", "owner_id")
    items = read_table(spark, root, "collection_items")
    quotes = _live_quote_columns(spark, root)
    rows = items.join(quotes, items["quote_id"] == quotes["_qid"], "left")
    return joins.nested_children(
        coll, rows, "collection_id", ["added_at", "item_id"],
        {"quote_id": F.col("quote_id"), "author": F.col("author"), "text": F.col("text"),
         "added_at": F.col("added_at")},
        keep=F.col("_qid").isNotNull(), count_name="item_count", list_name="items")


def collection_rows(spark: SparkSession, root: str) -> DataFrame:
    """Collections, their items and each item's live quote as flat rows; the
    live test sits in the join condition, so dead quotes leave NULLs."""
    coll = read_table(spark, root, "quote_collections").select("collection_id")
    items = read_table(spark, root, "collection_items").select(
        "collection_id", "item_id", F.col("quote_id").alias("_item_quote"), "added_at")
    quotes = _live_quote_columns(spark, root)
    rows = coll.join(items, "collection_id", "left")
    rows = rows.join(quotes, rows["_item_quote"] == quotes["_qid"], "left")
    return rows.select("collection_id", "item_id", F.col("_qid").alias("quote_id"), "author", "text",
                       "added_at")


COLLECTION_ROWS_SQL = """
SELECT c.collection_id, i.item_id, q.quote_id, q.author, q.text, i.added_at
FROM quote_collections c
LEFT JOIN collection_items i ON i.collection_id = c.collection_id
LEFT JOIN quotes q ON q.quote_id = i.quote_id AND NOT q.is_deleted
"""


def collection_item_counts(spark: SparkSession, root: str) -> DataFrame:
    """Every collection with its number of items, 0 when it has none."""
    coll = read_table(spark, root, "quote_collections").select("collection_id")
    items = read_table(spark, root, "collection_items").select("collection_id")
    return joins.child_counts(coll, items, "collection_id", "items")


COLLECTION_ITEM_COUNTS_SQL = """
SELECT c.collection_id, count(i.item_id) AS items
FROM quote_collections c LEFT JOIN collection_items i ON i.collection_id = c.collection_id
GROUP BY c.collection_id
"""


def cascade_delete_collections(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Remove the collections without an owner (NULL or white space) together
    with their items; both new snapshots are published at once.  Returns the
    remaining items."""
    coll = read_table(spark, root, "quote_collections")
    items = read_table(spark, root, "collection_items")
    keys = coll.where(is_blank("owner_id")).select("collection_id")
    kept_coll, kept_items = changes.cascade_delete(coll, items, keys, "collection_id")
    paths = sinks.publish(spark, out or new_run_dir(spark, "collections_snapshot"),
                          {"quote_collections": kept_coll, "collection_items": kept_items})
    return spark.read.parquet(paths["collection_items"]) \
        .select("item_id", "collection_id", "quote_id", "added_at")


CASCADE_DELETE_COLLECTIONS_SQL = f"""
SELECT item_id, collection_id, quote_id, added_at FROM collection_items
WHERE collection_id NOT IN (
  SELECT collection_id FROM quote_collections WHERE owner_id IS NULL OR {_TRIM_OWNER} = '')
"""
