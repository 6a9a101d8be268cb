"""A Merkle manifest of a corpus, and proofs that a document belongs to it.

Every document is a leaf, a digest of its fields.  A source's leaves, in order,
form a tree whose runs of FANOUT neighbours are digested into their parent, and
the sources' roots form another one above.  A document with its siblings on the
way up leads to the root, so whoever holds the root can check a document without
the others.

Trees are built in parts: a part of PART_LEVELS levels is one group of nodes, and
its top is a node of the next round.  Proofs are made for all documents of a
partition together, as an octopus multiproof: going up from its own leaves, the
partition notes the smallest set of nodes that it cannot compute itself, gets
these once, digests all nodes that its documents share, and only then writes out
each document's own proof.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Iterator
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..operators.sequence import number_in_order
from ..session import output_root
from .tables import read, staged

FANOUT, PART_LEVELS = 3, 8
#: Documents whose proofs are made together.
PARTITION_LEAVES = 10_000
FIELDS = ("doc_id", "source", "lang", "n_chars", "text")
#: The tree of the sources' roots; those of the sources count from 0.
TOP = -1
NODES = "tree long, level int, place long, digest string"
Node = tuple[int, int, int]


def leaf(*fields: Column) -> Column:
    """The digest of a row's fields: each with its length in UTF-8 before it, so
    that no two rows read alike, or a dash for null."""
    texts = [f.cast("string") for f in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def _digest(parts: Iterable[str]) -> str:
    return sha256("".join(parts).encode()).hexdigest()


def _above(size: int) -> int:
    """How many nodes the next level has."""
    return -(-size // FANOUT)


def _grown(nodes: DataFrame, name: str) -> DataFrame:
    """All nodes of the trees whose leaves are given with their tree's ``size``."""
    def part(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        tree, level, size = key[0].as_py(), group["level"][0].as_py(), group["size"][0].as_py()
        own = dict(zip(group["place"].to_pylist(), group["digest"].to_pylist()))
        found = []
        for _ in range(PART_LEVELS):
            if size == 1:
                break
            runs = defaultdict(list)
            for place in sorted(own):
                runs[place // FANOUT].append(own[place])
            level, size, own = level + 1, _above(size), {place: _digest(run) for place, run in runs.items()}
            found += [(level, place, size, digest) for place, digest in own.items()]
        levels, places, sizes, digests = zip(*found) if found else [()] * 4
        return pa.table([pa.array([tree] * len(found), pa.int64()), pa.array(levels, pa.int32()), pa.array(places, pa.int64()),
                         pa.array(digests, pa.string()), pa.array(sizes, pa.int64())], ["tree", "level", "place", "digest", "size"])

    every, level = nodes, 0
    while not (left := nodes.where((F.col("level") == level) & (F.col("size") > 1))).isEmpty():
        nodes = staged(left.withColumn("part", F.floor(F.col("place") / FANOUT ** PART_LEVELS)).groupBy("tree", "part")
                       .applyInArrow(part, f"{NODES}, size long"), name)
        every, level = every.unionByName(nodes), level + PART_LEVELS
    return every


def missing(leaves: dict[int, set[int]], sizes: dict[int, int], sources: int) -> set[Node]:
    """The fewest nodes that complete the way from some leaves, by tree, to the root."""
    found = set()

    def climb(tree: int, own: set[int], size: int) -> None:
        level = 0
        while size > 1:
            parents = {place // FANOUT for place in own}
            found.update((tree, level, place) for parent in parents
                         for place in range(parent * FANOUT, min((parent + 1) * FANOUT, size)) if place not in own)
            own, size, level = parents, _above(size), level + 1

    for tree, own in leaves.items():
        climb(tree, own, sizes[tree])
    climb(TOP, set(leaves), sources)
    return found


def expanded(leaves: dict[int, dict[int, str]], sizes: dict[int, int], sources: int,
             fetched: dict[Node, str]) -> tuple[str, dict[int, str], dict[Node, tuple[str, str]]]:
    """The root, the trees' own roots, and every leaf's proof: its siblings'
    digests in one string, and at each level a digit for how many of them stand
    before (times FANOUT) and after it."""
    def climb(tree: int, own: dict[int, str], size: int) -> tuple[str, list[tuple[int, dict[int, str]]]]:
        levels = []
        while size > 1:
            whole = dict(own)
            for parent in {place // FANOUT for place in own}:
                for place in range(parent * FANOUT, min((parent + 1) * FANOUT, size)):
                    if place not in own:
                        whole[place] = fetched[tree, len(levels), place]
            levels.append((size, whole))
            own = {parent: _digest(whole[place] for place in range(parent * FANOUT, min((parent + 1) * FANOUT, size)))
                   for parent in {place // FANOUT for place in own}}
            size = _above(size)
        return own[0], levels

    def descend(levels: list[tuple[int, dict[int, str]]], above: tuple[str, str]) -> dict[int, tuple[str, str]]:
        ways = {0: above}
        for size, whole in reversed(levels):
            below = {}
            for parent, (siblings, turns) in ways.items():
                run = range(parent * FANOUT, min((parent + 1) * FANOUT, size))
                for at, place in enumerate(run):
                    if place in whole:
                        others = "".join(whole[other] for other in run if other != place)
                        below[place] = others + siblings, f"{at * FANOUT + len(run) - at - 1}{turns}"
            ways = below
        return ways

    climbed = {tree: climb(tree, own, sizes[tree]) for tree, own in leaves.items()}
    root, levels = climb(TOP, {tree: top for tree, (top, _) in climbed.items()}, sources)
    above = descend(levels, ("", ""))
    proofs = {(tree, 0, place): way for tree, (_, own) in climbed.items() for place, way in descend(own, above[tree]).items()}
    return root, {tree: top for tree, (top, _) in climbed.items()}, proofs


def proven(leaves: DataFrame, source: str = "source", doc_id: str = "doc_id", digest: str = "leaf") -> DataFrame:
    """The rows with ``subroot``, their source's root, ``root``, and the proof:
    ``siblings``, the digests from leaf to root, and ``turns``, where they stand.

    ``leaves`` has one row a document with its leaf's ``digest``.  Sources are
    ordered as UTF-8 bytes and documents by id, nulls first; rows that share an
    id are ordered by digest.  Columns of those names are replaced.
    """
    kept = leaves.drop("subroot", "root", "siblings", "turns")
    base = f"{output_root(leaves.sparkSession)}/llm"
    rows = number_in_order(kept.select(F.col(source).alias("source"), F.col(doc_id).alias("doc_id"), F.col(digest).alias("digest"),
                                F.struct(*kept.columns).alias("row")), ["source", "doc_id", "digest"], base)
    trees = number_in_order(rows.groupBy("source").agg(F.min("place").alias("start"), F.count("*").alias("size")), ["source"], base) \
        .select(F.col("source").alias("__source"), F.col("place").alias("tree"), "start", "size")
    trees = staged(trees, "sources")
    sources = trees.count()
    placed = staged(rows.withColumn("part", F.floor(F.col("place") / PARTITION_LEAVES))
                    .join(trees, F.col("source").eqNullSafe(F.col("__source")))
                    .select("part", "tree", (F.col("place") - F.col("start")).alias("place"), "size", "digest", "row"), "leaves")
    level = F.lit(0).alias("level")
    nodes = _grown(placed.select("tree", level, "place", "digest", "size"), "nodes")
    tops = nodes.where("size = 1").select(F.lit(TOP).cast("long").alias("tree"), level, F.col("tree").alias("place"), "digest",
                                          F.lit(sources).cast("long").alias("size"))
    nodes = nodes.unionByName(_grown(staged(tops, "source-roots"), "top-nodes"))

    def wanted(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        own, sizes = defaultdict(set), {}
        for tree, place, size in zip(*(group[c].to_pylist() for c in ("tree", "place", "size"))):
            own[tree].add(place)
            sizes[tree] = size
        found = sorted(missing(own, sizes, sources))
        return pa.table([pa.array([key[0].as_py()] * len(found), pa.int64()), *(pa.array([n[i] for n in found], kind) for i, kind in enumerate(
            (pa.int64(), pa.int32(), pa.int64())))], ["part", "tree", "level", "place"])

    fetched = placed.select("part", "tree", "place", "size").groupBy("part").applyInArrow(wanted, "part long, tree long, level int, place long") \
        .join(nodes, ["tree", "level", "place"]).select("part", "tree", "level", "place", F.col("digest").alias("sibling"))
    proof = T.StructType([T.StructField("row", placed.schema["row"].dataType),
                          *(T.StructField(c, T.StringType()) for c in ("subroot", "root", "siblings", "turns"))])

    def written(own: pa.Table, others: pa.Table) -> pa.Table:
        leaves, sizes = defaultdict(dict), {}
        places = list(zip(own["tree"].to_pylist(), own["place"].to_pylist()))
        for (tree, place), size, digest in zip(places, own["size"].to_pylist(), own["digest"].to_pylist()):
            leaves[tree][place] = digest
            sizes[tree] = size
        known = dict(zip(zip(*(others[c].to_pylist() for c in ("tree", "level", "place"))), others["sibling"].to_pylist()))
        root, subroots, proofs = expanded(leaves, sizes, sources, known)
        ways = [proofs[tree, 0, place] for tree, place in places]
        return pa.table([own["row"], pa.array([subroots[tree] for tree, _ in places], pa.string()), pa.array([root] * len(places), pa.string()),
                         *(pa.array([way[i] for way in ways], pa.string()) for i in (0, 1))], proof.names)

    return placed.groupBy("part").cogroup(fetched.groupBy("part")).applyInArrow(written, proof).select("row.*", *proof.names[1:])


def folded(digest: Column, siblings: Column, turns: Column) -> Column:
    """The root that a leaf leads to with its proof; null if either is."""
    @F.arrow_udf(T.StringType())
    def climbed(*columns: pa.Array) -> pa.Array:
        found = []
        for own, others, way in zip(*(c.to_pylist() for c in columns)):
            if None in (own, others, way):
                found.append(None)
                continue
            at = 0
            for turn in map(int, way):
                before, after = (64 * n for n in divmod(turn, FANOUT))
                own = _digest((others[at:at + before], own, others[at + before:at + before + after]))
                at += before + after
            found.append(own)
        return pa.array(found, pa.string())

    return climbed(digest, siblings, turns)


def tamper_report(spark, root: str) -> DataFrame:
    """Every document's place in the corpus manifest, and whether a copy of it
    still belongs there.  In half of the copies the line feeds were lost."""
    docs = read(spark, root, "documents")
    lost = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 2 == 0
    copied = F.when(lost, F.translate("text", "\n", "")).otherwise(F.col("text"))
    leaves = docs.select("doc_id", "source", leaf(*map(F.col, FIELDS)).alias("leaf"),
                         leaf(*map(F.col, FIELDS[:-1]), copied).alias("copy"))
    return proven(leaves).select(
        "doc_id", "leaf", "subroot", "root", F.sha2("siblings", 256).alias("proof_sha256"),
        folded(F.col("copy"), F.col("siblings"), F.col("turns")).alias("folded_root")) \
        .withColumn("verified", F.col("folded_root") == F.col("root"))
