"""Join operators: latest child per parent, existence flags, child counts and
the flat and nested read models of a parent with its ordered children."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .sequence import join_on_keys


def latest_per_parent(parents: DataFrame, children: DataFrame, key: str,
                      order: Sequence[str], payload: dict[str, str],
                      count_name: str = "child_count") -> DataFrame:
    """Every parent with its number of children and the values of its newest child.

    The newest child is the one with the greatest ``order`` tuple (so a tie on
    the first column goes to the greater second column).  Parents without
    children get a count of 0 and NULL payload.  The per-parent aggregate is
    partial (map-side), so a parent with a huge share of the children costs no
    more than any other before the final merge of one small row per task.
    """
    newest = F.max_by(F.struct(*[F.col(src).alias(out) for out, src in payload.items()]),
                      F.struct(*[F.col(c) for c in order]))
    per_parent = children.groupBy(key).agg(F.count(F.lit(1)).alias(count_name),
                                           newest.alias("_newest"))
    joined = join_on_keys(parents, per_parent, [key], how="left", keep=[count_name, "_newest"])
    return joined.select(*parents.columns,
                         F.coalesce(F.col(count_name), F.lit(0)).alias(count_name),
                         *[F.col(f"_newest.{out}").alias(out) for out in payload])


def existence_flag(df: DataFrame, other: DataFrame, left_key: str, right_key: str,
                   name: str) -> DataFrame:
    """Add boolean ``name``: whether ``other`` has a row with the same key.

    ``other`` is reduced to its distinct keys first, so repeated keys never
    repeat rows of ``df``; a NULL key is never found.
    """
    keys = other.select(F.col(right_key).alias("_fk")).where(F.col("_fk").isNotNull()).distinct() \
        .withColumn("_found", F.lit(True))
    joined = df.join(keys, df[left_key] == keys["_fk"], "left")
    return joined.select(*[df[c] for c in df.columns],
                         F.coalesce(keys["_found"], F.lit(False)).alias(name))


def child_counts(parents: DataFrame, children: DataFrame, key: str, name: str) -> DataFrame:
    """Every parent with its number of children, 0 when it has none."""
    counts = children.groupBy(key).agg(F.count(F.lit(1)).alias(name))
    joined = join_on_keys(parents, counts, [key], how="left", keep=[name])
    return joined.select(*parents.columns, F.coalesce(F.col(name), F.lit(0)).alias(name))


def live_children_rows(parents: DataFrame, items: DataFrame, targets: DataFrame,
                       parent_key: str, target_key: str, live: Column) -> DataFrame:
    """Left-join chain parent -> item -> target where the target's ``live`` test
    sits in the join condition: a dead target leaves NULL columns, it never
    removes the item row; a parent with no items keeps one row."""
    t = targets.where(live)
    rows = parents.join(items, parent_key, "left")
    return rows.join(t, rows[target_key] == t["_target_id"], "left")


def nested_children(parents: DataFrame, children: DataFrame, key: str, order: Sequence[str],
                    fields: dict[str, Column], keep: Column, count_name: str,
                    list_name: str) -> DataFrame:
    """One row per parent with the number of all its children and the ordered list
    of those that pass ``keep``.

    Children are aggregated per parent with partial aggregation; the list is
    sorted by ``order`` after collection, so no global sort is needed.
    """
    item = F.struct(*[F.col(c).alias(f"_o{i}") for i, c in enumerate(order)],
                    *[expr.alias(name) for name, expr in fields.items()])
    per_parent = children.groupBy(key).agg(
        F.count(F.lit(1)).alias(count_name),
        F.sort_array(F.collect_list(F.when(keep, item))).alias("_items"))
    joined = join_on_keys(parents, per_parent, [key], how="left", keep=[count_name, "_items"])
    project = F.coalesce(
        F.transform("_items", lambda x: F.struct(*[x[name].alias(name) for name in fields])),
        F.array())
    return joined.select(*parents.columns,
                         F.coalesce(F.col(count_name), F.lit(0)).alias(count_name),
                         project.alias(list_name))
