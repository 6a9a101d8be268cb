"""Connected components of a large graph, by contraction.

Every vertex points to its smallest neighbour if that is smaller than itself,
pointers are followed to their ends by repeated doubling, and the edges are
rewritten between those ends.  Edges inside a contracted vertex go.  No step
gathers a vertex's neighbours: minima are taken before the shuffle, and a much
linked vertex is only ever the large side of a join, which Spark can split.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import staged


def _followed(pointers: DataFrame) -> DataFrame:
    """``node``, ``root``: each pointer followed to its end."""
    while True:
        ahead = pointers.select(F.col("node").alias("root"), F.col("root").alias("next"))
        moved = pointers.join(ahead, "root", "left").select(
            "node", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved"))
        pointers = staged(moved, "pointers")
        if pointers.where("moved").isEmpty():
            return pointers.select("node", "root")


def connected(edges: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node reachable, of every node of
    the undirected ``edges`` (``src``, ``dst``).  Loops, repeated edges and null
    ends don't count."""
    def tidy(pairs: DataFrame) -> DataFrame:
        return staged(pairs.where("src != dst").select(
            F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst")).distinct(), "edges")

    edges, whole = tidy(edges), None
    while whole is None or not edges.isEmpty():
        roots = _followed(edges.groupBy(F.col("src").alias("node")).agg(F.min("dst").alias("root")))
        if whole is None:
            whole = roots
        else:
            ahead = roots.select(F.col("node").alias("root"), F.col("root").alias("next"))
            whole = whole.join(ahead, "root", "left").select("node", F.coalesce("next", "root").alias("root")) \
                .unionByName(roots)
        for end in ("src", "dst"):
            edges = edges.join(roots.withColumnRenamed("node", end), end, "left") \
                .withColumn(end, F.coalesce("root", end)).drop("root")
        edges = tidy(edges)
    nodes = whole.select("node", F.col("root").alias("component")).distinct()
    tops = nodes.select(F.col("component").alias("node"), "component").distinct()
    return nodes.unionByName(tops).distinct()
