"""Mixing sources to target weights by Pareto order sampling.

Each source's share of the mix, over its size, is how often a document is
expected in it.  The whole part of that is certain: so many copies of every
document.  For the rest, documents are ranked by random odds over inclusion
odds, and taken in that order until their words fill what the target lacks,
which gives a sample of fixed size.  Random numbers are hashes of the document
id, so that reruns agree.

Where the ranking is cut is one number a source.  It is found from running
sums over slices of the ranking, so that a source holding most of the corpus is
no single task's work; documents then only compare their rank with it.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window as W

from ..operators.sequence import number_within
from .tables import read, staged

WEIGHTS, SHARE, MOST_COPIES, SEED = (3, 1, 2), 1.5, 2, 20
SLICES = 4096


def word_count(text: Column) -> Column:
    """Number of words between ASCII white space; 0 for a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def targets(sizes: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
            most: float = MOST_COPIES) -> DataFrame:
    """Each source's target, from ``source`` and ``source_size``, one row each.

    Sources in code point order, null last, take the weights in turn.  Targets
    are proportional to them and add up to ``share`` of all sizes.  No target
    passes ``most`` times its source's size; what it would have had above goes
    to the others by weight.  Sources fill up in order of cap over weight, so
    the level of the rest follows from running sums.
    """
    ranked = sizes.withColumn("__n", F.row_number().over(W.orderBy(F.col("source").asc_nulls_last())) - 1)
    weight = F.element_at(F.array(*[F.lit(float(w)) for w in weights]), (F.col("__n") % len(weights) + 1).cast("int"))
    fill = W.orderBy(F.col("__cap") / F.col("__weight"), "__n")
    before, after = fill.rowsBetween(W.unboundedPreceding, -1), fill.rowsBetween(0, W.unboundedFollowing)
    levels = ranked.withColumn("__weight", weight).withColumn("__cap", F.col("source_size") * float(most)) \
        .withColumn("__level", (share * F.sum("source_size").over(W.partitionBy())
                                - F.coalesce(F.sum("__cap").over(before), F.lit(0.0))) / F.sum("__weight").over(after))
    open_level = F.max(F.when(F.col("__cap") > F.col("__level") * F.col("__weight"), F.col("__level"))).over(W.partitionBy())
    return levels.withColumn("__open", open_level).select(
        "source", "source_size", F.least("__cap", F.coalesce(F.col("__open") * F.col("__weight"), "__cap")).alias("target"))


def _rank(doc_id: Column, chance: Column) -> Column:
    """Random odds over inclusion odds; documents of low rank are taken first."""
    random = (F.pmod(F.xxhash64(doc_id, F.lit(SEED)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    return random / (1 - random) / (chance / (1 - chance))


def mixed(docs: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE, most: int = MOST_COPIES,
          text: str = "text", source: str = "source", doc_id: str = "doc_id") -> DataFrame:
    """The documents with ``mix_size`` (words), ``mix_source_size``,
    ``mix_target`` and ``mix_copies``, how often the mix takes each.

    Null sources are one source.  A document without words adds nothing and is
    taken as its rank says.  Repeated ids share a rank, and so a decision.
    Columns of those names are replaced.
    """
    ids = docs.select(F.col(doc_id).alias("doc_id"), F.col(source).alias("source"), word_count(F.col(text)).alias("size"))
    rows = staged(ids, "sizes")
    goals = staged(targets(rows.groupBy("source").agg(F.sum("size").alias("source_size")), weights, share, most), "targets") \
        .withColumn("expected", F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)) \
        .withColumn("whole", F.floor(F.col("expected") + 1e-12)) \
        .withColumn("chance", F.greatest(F.col("expected") - F.col("whole"), F.lit(0.0)))
    part = goals.where("chance > 0").select(F.col("source").alias("__source"), "chance", (F.col("chance") * F.col("source_size")).alias("lacking"))
    ranked = rows.join(part, F.col("source").eqNullSafe(F.col("__source"))) \
        .withColumn("rank", _rank(F.col("doc_id"), F.col("chance"))) \
        .withColumn("odds", F.col("rank") * F.col("chance") / (1 - F.col("chance")))
    slices = F.floor(F.col("odds") / (1 + F.col("odds")) * SLICES)
    taken = number_within(ranked, ["source"], ["rank", "doc_id", "size"], slices, running={"upto": F.col("size")}) \
        .where(F.col("upto") - F.col("size") / 2 <= F.col("lacking"))
    cuts = taken.groupBy(F.col("source").alias("__cut_source")).agg(F.max("rank").alias("cut"))
    plan = staged(goals.join(cuts, F.col("source").eqNullSafe(F.col("__cut_source")), "left").select(
        F.col("source").alias("__source"), F.col("source_size").alias("mix_source_size"), F.col("target").alias("mix_target"),
        F.col("whole").alias("__whole"), F.nullif("chance", F.lit(0.0)).alias("__chance"), F.col("cut").alias("__cut")), "mix-plan")
    kept = docs.drop("mix_size", "mix_source_size", "mix_target", "mix_copies")
    return kept.join(plan, kept[source].eqNullSafe(plan["__source"])) \
        .withColumn("mix_size", word_count(F.col(text))) \
        .withColumn("mix_copies", (F.col("__whole") + F.coalesce(
            _rank(F.col(doc_id), F.col("__chance")) <= F.col("__cut"), F.lit(False)).cast("int")).cast("int")) \
        .drop("__source", "__whole", "__chance", "__cut")


def mix(docs: DataFrame) -> DataFrame:
    """The mix itself: every document as often as it is taken."""
    return mixed(docs).withColumn("__copy", F.explode(F.array_repeat(F.lit(1), F.col("mix_copies")))).select(*docs.columns)


def source_mix(spark, root: str) -> DataFrame:
    """How much of every document a training mix takes, beside its source's target."""
    return mixed(read(spark, root, "documents")).select(
        "doc_id", F.col("mix_size").alias("size"), F.col("mix_source_size").alias("source_size"),
        F.col("mix_target").alias("target"), (F.col("mix_copies") * F.col("mix_size")).alias("taken"))
