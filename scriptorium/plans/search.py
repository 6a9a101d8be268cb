"""The word index behind the quote search."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ._common import live_quotes

#: A run of letters, combining marks and decimal digits.
WORD = r"[\p{L}\p{M}\p{Nd}]+"


def build_search_index(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Which live quotes contain a word, how often, and in how many quotes it
    occurs; written in the order of words, so that a search for one reads only
    the files that hold it.  Words are compared in lower case.

    A common word's rows are counted in parts and joined back, never grouped in
    one task.  Returns the stored index.
    """
    path = out or new_run_dir(spark, "search_index")
    words = live_quotes(spark, root).select("quote_id", F.explode(F.regexp_extract_all("text", F.lit(f"({WORD})"))).alias("word"))
    found = words.groupBy(F.lower("word").alias("word"), "quote_id").agg(F.count("*").alias("occurrences"))
    common = found.groupBy("word").agg(F.count("*").alias("quotes_with_word"))
    found.join(common, "word").orderBy("word", "quote_id").write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path).select("word", "quote_id", "occurrences", "quotes_with_word")


BUILD_SEARCH_INDEX_SQL = rf"""
WITH w AS (SELECT quote_id, lower(unnest(regexp_extract_all(text, '{WORD}'))) AS word FROM quotes WHERE NOT is_deleted)
SELECT word, quote_id, count(*) AS occurrences, count(*) OVER (PARTITION BY word) AS quotes_with_word FROM w GROUP BY word, quote_id
"""


def search(index: DataFrame, words: str, most: int = 10) -> DataFrame:
    """The quotes that contain all of ``words``, those with rare words and many of
    them first.  Reads the index for these words alone."""
    wanted = sorted({w for w in words.lower().split()})
    hits = index.where(F.col("word").isin(wanted)).groupBy("quote_id").agg(
        F.count("*").alias("found"), F.sum(F.col("occurrences") / F.col("quotes_with_word")).alias("score"))
    return hits.where(F.col("found") == len(wanted)).orderBy(F.desc("score"), "quote_id").limit(most).select("quote_id", "score")

