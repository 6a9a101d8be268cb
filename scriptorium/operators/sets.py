"""Set algebra on DataFrames with SQL set semantics: rows compare by position,
NULL equals NULL, and duplicates collapse unless said otherwise."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def except_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of ``a`` not in ``b`` (EXCEPT, not EXCEPT ALL)."""
    return a.subtract(b)


def intersect_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    return a.intersect(b)


def union_distinct(a: DataFrame, b: DataFrame) -> DataFrame:
    """Distinct rows of both inputs, columns matched by position and named by ``a``."""
    return a.union(b).distinct()


def overlap_counts(a: DataFrame, b: DataFrame, key: str) -> DataFrame:
    """One row: distinct keys only in ``a``, only in ``b`` and in both -- one
    shuffle of the tagged union instead of three set operations."""
    tagged = a.select(F.col(key).alias("_k"), F.lit(1).alias("_in_a"), F.lit(0).alias("_in_b")) \
        .union(b.select(F.col(key).alias("_k"), F.lit(0), F.lit(1)))
    per_key = tagged.groupBy("_k").agg(F.max("_in_a").alias("_a"), F.max("_in_b").alias("_b"))
    return per_key.agg(
        F.count_if((F.col("_a") == 1) & (F.col("_b") == 0)).alias("left_only"),
        F.count_if((F.col("_a") == 0) & (F.col("_b") == 1)).alias("right_only"),
        F.count_if((F.col("_a") == 1) & (F.col("_b") == 1)).alias("both"))


def anti_join(df: DataFrame, other: DataFrame, cols: Sequence[str], null_safe: bool) -> DataFrame:
    """Rows of ``df`` (duplicates kept) with no row of ``other`` equal on ``cols``;
    with ``null_safe`` NULL matches NULL, otherwise NULL matches nothing."""
    renamed = other.select(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(cols)])
    cond = None
    for i, c in enumerate(cols):
        term = df[c].eqNullSafe(renamed[f"_o{i}"]) if null_safe else df[c] == renamed[f"_o{i}"]
        cond = term if cond is None else cond & term
    return df.join(renamed, cond, "left_anti")


def difference_report(reference: DataFrame, others: dict[str, DataFrame], name: str = "spelling") -> DataFrame:
    """For each named result: its row count, rows of ``reference`` it lacks and
    rows it has that ``reference`` lacks (both directions, distinct rows)."""
    parts = []
    for label, df in others.items():
        missing = except_distinct(reference, df).agg(F.count(F.lit(1))).scalar()
        extra = except_distinct(df, reference).agg(F.count(F.lit(1))).scalar()
        parts.append(df.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(label).alias(name), "row_count", missing.alias("missing"), extra.alias("extra")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
