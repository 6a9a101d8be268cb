"""The raw view log: redelivered copies and country spelling."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.text import trim_white


def distinct_views(raw: DataFrame) -> DataFrame:
    """One row per view_id.  Redelivered rows are exact copies, so any copy
    serves; the shuffle is on view_id, which has no hot values.  Filter the raw
    log before calling this so that only the needed rows are shuffled."""
    return raw.dropDuplicates(["view_id"])


def exact_copies_dropped(raw: DataFrame) -> DataFrame:
    """One row per view_id, failing where rows with one view_id differ.  A hash
    of each whole row tells, in the same shuffle that drops the copies."""
    rest = [c for c in raw.columns if c != "view_id"]
    row = F.xxhash64(*rest, *[F.col(c).isNull() for c in rest])
    once = raw.groupBy("view_id").agg(*[F.first(c).alias(c) for c in rest], F.min(row).alias("_least"), F.max(row).alias("_most"))
    clash = F.raise_error(F.concat(F.lit("different views share view_id "), F.col("view_id").cast("string"))).cast("bigint")
    return once.withColumn("view_id", F.when(F.col("_least") == F.col("_most"), F.col("view_id")).otherwise(clash)) \
        .select(*raw.columns)


def normalised_country(c: str = "country"):
    """Country trimmed of white space and upper-cased; NULL stays NULL."""
    return F.upper(trim_white(c))
