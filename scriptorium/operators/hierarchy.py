"""Tree roots of an adjacency list by pointer jumping.

Each round joins the node table with itself so that every node's pointer
jumps to its pointer's pointer: the distance covered doubles per round, so
``ceil(log2(max_depth))`` distributed joins replace ``max_depth`` recursive
steps.  Nodes that have reached their root are carried past the join, so a
large tree does not send all its settled nodes to its root's key every round.
Every round's result is checkpointed to the shared checkpoint folder (or, if
the session names none, written as a table under the job output folder),
which keeps the plan from growing with each round.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import checkpoint_dir, output_root
from ..sources.sinks import stage


def cut_lineage(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Cut the lineage of ``df``.  With a checkpoint folder the rows are kept
    in memory while the checkpoint is written, so they are computed once
    rather than once for the checkpoint job and again for the file write.
    Without one they are written once under the job output folder; with
    neither the lineage is left as it is."""
    if checkpoint_dir(spark) is not None:
        df.persist()
        out = df.checkpoint(eager=True)
        df.unpersist()
        return out
    try:
        base = output_root(spark)
    except RuntimeError:
        return df
    return stage(df, f"{base}/lineage", "round")


def hierarchy_roots(spark: SparkSession, nodes: DataFrame, id_col: str = "topic_id",
                    parent_col: str = "parent_id", max_depth: int = 50,
                    stop_when_settled: bool = False) -> DataFrame:
    """Map every node reachable from a root (a node whose parent is NULL) to that
    root and its depth (1 for the root).  Nodes deeper than ``max_depth``, in
    cycles or under a missing parent are left out.

    With ``stop_when_settled`` (for inputs known to have no cycles) the rounds
    stop as soon as every node has reached its root, so a generous
    ``max_depth`` costs nothing; one small existence check runs per round.
    """
    n = nodes.select(F.col(id_col).alias("node"), F.col(parent_col).alias("parent"))
    known = n.select(F.col("node").alias("_known"))
    roots = n.where(F.col("parent").isNull()).select(
        "node", F.col("node").alias("up"), F.lit(0).alias("hops"), F.lit(True).alias("done"))
    inner = n.where(F.col("parent").isNotNull()) \
        .join(known, F.col("parent") == F.col("_known"), "left_semi") \
        .select("node", F.col("parent").alias("up"), F.lit(1).alias("hops"), F.lit(False).alias("done"))
    state = roots.union(inner)
    # A union adds the partitions of its inputs; merging them back keeps the
    # count steady instead of doubling with every round.
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    for _ in range(math.ceil(math.log2(max(max_depth, 2)))):
        nxt = state.select(F.col("node").alias("_n"), F.col("up").alias("_up"),
                           F.col("hops").alias("_hops"), F.col("done").alias("_done"))
        todo = state.where(~F.col("done"))
        jumped = todo.join(nxt, todo["up"] == nxt["_n"], "inner").select(
            todo["node"], nxt["_up"].alias("up"), (todo["hops"] + nxt["_hops"]).alias("hops"),
            nxt["_done"].alias("done"))
        state = state.where(F.col("done")).unionByName(jumped).coalesce(parts)
        state = cut_lineage(spark, state)
        if stop_when_settled and not state.where(~F.col("done")).limit(1).collect():
            break
    return state.where(F.col("done") & (F.col("hops") < max_depth)).select(
        F.col("node").alias(id_col), F.col("up").alias("root_id"),
        (F.col("hops") + 1).cast("int").alias("depth"))


def ancestor_pairs(spark: SparkSession, nodes: DataFrame, id_col: str = "topic_id",
                   parent_col: str = "parent_id", max_depth: int = 50) -> DataFrame:
    """``id_col`` and ``ancestor_id`` of every node that ``hierarchy_roots``
    reaches: a row for the node itself and one for each node above it.  The
    known part of a node's line upwards doubles with every round."""
    roots = hierarchy_roots(spark, nodes, id_col, parent_col, max_depth)
    deepest = roots.agg(F.max("depth")).first()[0] or 1
    state = nodes.join(roots, id_col, "left_semi").select(
        F.col(id_col).alias("node"), F.col(parent_col).alias("up"), F.array(id_col).alias("line"))
    for _ in range(math.ceil(math.log2(deepest))):
        ahead = state.select(F.col("node").alias("_n"), F.col("up").alias("_up"), F.col("line").alias("_line"))
        longer = F.when(F.col("_n").isNull(), F.col("line")).otherwise(F.concat("line", "_line"))
        state = cut_lineage(spark, state.join(ahead, state["up"] == ahead["_n"], "left").select(
            "node", F.col("_up").alias("up"), longer.alias("line")))
    return state.select(F.col("node").alias(id_col), F.explode("line").alias("ancestor_id"))
