"""Erasing people from the platform's tables."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_run_dir
from ..sources import sinks
from ..sources.tables import read_table
from .quote_changes import subject

ERASED_USERS = [3, 17, 42, 137, 842]


def erase_users(spark: SparkSession, root: str, users: list[int] | None = None, out: str | None = None) -> DataFrame:
    """Erase ``users`` (ids) from all tables that know them, and publish the new
    snapshots together.

    Their views, tokens and sessions go, and their collections with the items and
    commands of these.  Quotes and logged requests stay, but no longer name them.
    Returns how many rows of each table were removed, cleared and kept.  Run on
    its own result, the job finds nothing left to do.
    """
    ids = users or ERASED_USERS
    names = [str(i) for i in ids]
    tables = {name: read_table(spark, root, name) for name in (
        "quote_views", "refresh_tokens", "session_events", "quote_collections", "collection_items", "membership_commands", "quotes",
        "api_requests")}
    owned = tables["quote_collections"].where(F.col("owner_id").isin(names)).select("collection_id", F.lit(True).alias("_theirs")).distinct()
    removed = {**dict.fromkeys(("quote_views", "refresh_tokens", "session_events"), F.col("user_id").isin(ids)),
               "quote_collections": F.col("owner_id").isin(names),
               **dict.fromkeys(("collection_items", "membership_commands"), F.col("_theirs"))}
    cleared: dict[str, tuple[Column, tuple[str, ...]]] = {
        "quotes": (F.col("owner_id").isin(names), ("owner_id",)), "api_requests": (subject().isin(names), ("authorization", "claims"))}

    def marked(name: str) -> DataFrame:
        rows = tables[name]
        if name in ("collection_items", "membership_commands"):
            rows = rows.join(owned, "collection_id", "left")
        goes, fades = removed.get(name, F.lit(False)), cleared.get(name, (F.lit(False), ()))[0]
        return rows.withColumn("_fate", F.when(goes, "removed").when(fades, "cleared").otherwise("kept"))

    def left(name: str) -> DataFrame:
        hidden = cleared.get(name, (None, ()))[1]
        return marked(name).where("_fate != 'removed'").select(*[
            F.when(F.col("_fate") != "cleared", F.col(c)).alias(c) if c in hidden else F.col(c) for c in tables[name].columns])

    sinks.publish(spark, out or new_run_dir(spark, "erased_users"), {name: left(name) for name in tables})
    return reduce(DataFrame.unionByName, [marked(name).agg(*[
        F.count_if(F.col("_fate") == fate).alias(fate) for fate in ("removed", "cleared", "kept")]).select(
            F.lit(name).alias("table_name"), "*") for name in tables])


def _counts_sql(table: str, removed: str = "false", cleared: str = "false") -> str:
    return (f"SELECT '{table}' AS table_name, count(*) FILTER ({removed}) AS removed, count(*) FILTER ({cleared}) AS cleared, "
            f"count(*) FILTER (NOT coalesce({removed}, false) AND NOT coalesce({cleared}, false)) AS kept FROM {table}")


_IDS, _NAMES = "(3, 17, 42, 137, 842)", "('3', '17', '42', '137', '842')"
_THEIRS = f"collection_id IN (SELECT collection_id FROM quote_collections WHERE owner_id IN {_NAMES})"
ERASE_USERS_SQL = "\nUNION ALL ".join([
    *[_counts_sql(t, f"user_id IN {_IDS}") for t in ("quote_views", "refresh_tokens", "session_events")],
    _counts_sql("quote_collections", f"owner_id IN {_NAMES}"), _counts_sql("collection_items", _THEIRS), _counts_sql("membership_commands", _THEIRS),
    _counts_sql("quotes", cleared=f"owner_id IN {_NAMES}"),
    _counts_sql("api_requests", cleared="coalesce(claims['sub'], "
                f"claims['http://schemas.xmlsoap.org/ws/2005/05/identity/claims/nameidentifier']) IN {_NAMES}")])
