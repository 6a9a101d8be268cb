"""Linking all embeddings whose cosine reaches a threshold, exactly.

Unit vectors with cosine c lie 2 - 2c apart in squared distance.  After a fixed
random rotation the dimensions are split into blocks, and each block gets its
share of that budget.  Two linked vectors cannot be over budget in every block,
so the pairs within budget in some block hold every link.

Each block is a range join: its first two coordinates give a cell as wide as the
block's radius, and vectors meet those of their own cell and of half of the
cells around it.  Pairs in a cell are told apart by matrix products, checked on
the given vectors in double precision, and counted only in the first block where
they are within budget.  What leaves a task is the number of links of each vector
and a few edges that connect the same groups, never the pairs themselves.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import connected
from .tables import read, staged

COSINE, BLOCK = 0.95, 16
#: Vectors for which a cell is one task; fuller cells are split both ways.
CELL_ROWS, MULTIPLIED = 50_000, 512
AROUND = ((0, 0), (0, 1), (1, -1), (1, 0), (1, 1))
CELL = "dims int, block int, x int, y int, part int, other int"


@cache
def _rotation(dims: int) -> np.ndarray:
    """A fixed random rotation."""
    return np.linalg.qr(np.random.default_rng(7).standard_normal((dims, dims)))[0]


def _blocks(dims: int) -> list[slice]:
    return [slice(i, min(i + BLOCK, dims)) for i in range(0, dims, BLOCK)]


def _cells(turned: np.ndarray, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """By block, the cell of each rotated vector."""
    dims = turned.shape[1]
    for p in _blocks(dims):
        width = np.sqrt((2 - 2 * cosine) * (p.stop - p.start) / dims) * (1 + 1e-6) + 1e-9
        x = np.floor(turned[:, p.start] / width).astype(np.int32)
        yield x, np.floor(turned[:, p.start + 1] / width).astype(np.int32) if p.stop - p.start > 1 else 0 * x


def _by_length(vectors: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The places and the values of the vectors of each length."""
    sizes = vectors.value_lengths().to_numpy()
    for dims in np.unique(sizes).tolist():
        own = np.flatnonzero(sizes == dims)
        yield own, vectors.take(pa.array(own)).flatten().to_numpy().reshape(-1, dims)


def _unit(rows: np.ndarray) -> np.ndarray:
    rows = rows.astype(np.float64)
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def _star(a: np.ndarray, b: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Edges from each of n nodes to the smallest one connected to it."""
    label = np.arange(n)
    while True:
        least, moved = np.minimum(label[a], label[b]), label.copy()
        np.minimum.at(moved, a, least)
        np.minimum.at(moved, b, least)
        moved = moved[moved]
        if (moved == label).all():
            away = np.flatnonzero(label != np.arange(n))
            return away, label[away]
        label = moved


def _links(homes: np.ndarray, guests: np.ndarray, own: np.ndarray, block: int, cosine: float) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Pairs (home, guest) that this block counts.  ``own`` gives the guest's
    number among the homes, or -1: a vector meets those after it only."""
    dims, budget = homes.shape[1], 2 - 2 * cosine
    home, guest = _unit(homes), _unit(guests)
    turned = home @ _rotation(dims), guest @ _rotation(dims)
    parts = _blocks(dims)
    shares = np.array([budget * (p.stop - p.start) / dims * (1 + 1e-9) + 1e-12 for p in parts])
    h, g = (x[:, parts[block]].astype(np.float32) for x in turned)
    for at in range(0, len(guest), MULTIPLIED):
        g1 = g[at:at + MULTIPLIED]
        apart = (h * h).sum(1)[:, None] + (g1 * g1).sum(1) - 2 * (h @ g1.T)
        i, j = np.nonzero(apart <= shares[block] + 1e-5)
        j += at
        keep = i > own[j]
        i, j = i[keep], j[keep]
        for part in range(0, len(i), 100_000):
            a, b = i[part:part + 100_000], j[part:part + 100_000]
            square = (turned[0][a] - turned[1][b]) ** 2
            within = np.column_stack([square[:, p].sum(1) for p in parts]) <= shares
            sure = (within.argmax(1) == block) & within[:, block] & (np.einsum("ij,ij->i", home[a], guest[b]) >= cosine)
            yield a[sure], b[sure]


def linked(vectors: DataFrame, cosine: float = COSINE, vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``n_links``, the number of other rows linked directly, and
    ``component_id``, the smallest id reachable, of every row.

    Vectors that are null, empty or zero, or hold a null or non-finite number,
    link with nothing, nor do vectors of different lengths.  Equal vectors are
    compared once and count as often as they occur.  Rows that repeat an id are
    counted each; null ids are linked but name a group only if it has no other.
    """
    # Vectors travel in the precision they are stored in.
    kind = "float" if dict(vectors.dtypes)[vector] == "array<float>" else "double"
    rows = vectors.select(F.col(vec_id).alias("vec_id"), F.col(vector).cast(f"array<{kind}>").alias("vector"))
    sound = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")) & ~F.isnan(x)) & F.exists("vector", lambda x: x != 0)
    rows = staged(rows.withColumn("print", F.when(sound, F.sha2(F.array_join(F.col("vector").cast("array<string>"), " "), 256))), "vectors")
    distinct = staged(rows.where("print is not null").groupBy("print").agg(
        F.count("*").alias("copies"), F.min("vec_id").alias("smallest"), F.first("vector").alias("vector"))
        .withColumn("node", F.xxhash64("print")), "distinct-vectors")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, packed in _by_length(batch.column(0)):
                dims = packed.shape[1]
                for block, cell in enumerate(_cells(_unit(packed) @ _rotation(dims), cosine)):
                    found, n = np.unique(np.column_stack(cell), axis=0, return_counts=True)
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(n), dims, np.int32)), pa.array(np.full(len(n), block, np.int32)),
                        pa.array(found[:, 0]), pa.array(found[:, 1]), pa.array(n)], ["dims", "block", "x", "y", "n"])

    # Of the full cells there can be no more than one per block and CELL_ROWS vectors.
    full = distinct.select("vector").mapInArrow(counted, "dims int, block int, x int, y int, n long") \
        .groupBy("dims", "block", "x", "y").agg(F.sum("n").alias("n")).where(F.col("n") > CELL_ROWS).collect()
    parts: dict[tuple[int, int], dict[tuple[int, int], int]] = defaultdict(lambda: defaultdict(int))
    for dims, block, x, y, n in full:
        for dx, dy in AROUND:
            near = parts[dims, block]
            near[x + dx, y + dy] = max(near[x + dx, y + dy], n // CELL_ROWS + 1)
    parts = {block: dict(cells) for block, cells in parts.items()}

    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            nodes, copies = (batch.column(i).to_numpy() for i in (0, 1))
            for own, packed in _by_length(batch.column(2)):
                dims, text = packed.shape[1], pa.array([x.tobytes() for x in packed], pa.binary())
                for block, (x, y) in enumerate(_cells(_unit(packed) @ _rotation(dims), cosine)):
                    for home, dx, dy in [(True, 0, 0), *((False, *d) for d in AROUND)]:
                        split = np.ones(len(own), np.int64)
                        for (u, v), n in parts.get((dims, block), {}).items():
                            split[(x + dx == u) & (y + dy == v)] = n
                        for other in range(split.max()):
                            part = nodes[own] % split
                            # Two parts of one cell meet once, not as home and guest both ways.
                            to = np.flatnonzero((split > other) & (home or dx != 0 or dy != 0 or other <= part))
                            part, one = part[to].astype(np.int32), np.full(len(to), other, np.int32)
                            yield pa.RecordBatch.from_arrays([
                                pa.array(np.full(len(to), dims, np.int32)), pa.array(np.full(len(to), block, np.int32)),
                                pa.array(x[to] + dx), pa.array(y[to] + dy), *map(pa.array, (part, one) if home else (one, part)),
                                pa.array(np.full(len(to), home)), pa.array(nodes[own[to]]), pa.array(copies[own[to]]), text.take(pa.array(to))],
                                ["dims", "block", "x", "y", "part", "other", "home", "node", "copies", "vector"])

    def met(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        dims, block = key[0].as_py(), key[1].as_py()
        home, nodes, copies = (group.column(c).to_numpy() for c in ("home", "node", "copies"))
        packed = group.column("vector").to_pylist()
        nodes, copies = [(x[home], x[~home]) for x in (nodes, copies)]
        empty = pa.table({c: pa.array([], pa.int64()) for c in ("src", "dst", "n")})
        if not len(nodes[0]) or not len(nodes[1]):
            return empty
        values = np.frombuffer(b"".join(packed), np.float32 if kind == "float" else np.float64).reshape(-1, dims)
        order = np.argsort(nodes[0])
        at = np.minimum(np.searchsorted(nodes[0][order], nodes[1]), len(order) - 1)
        own = np.where(nodes[0][order][at] == nodes[1], order[at], -1)
        every, number = np.unique(np.concatenate(nodes), return_inverse=True)
        number = number[:len(nodes[0])], number[len(nodes[0]):]
        links, a, b = np.zeros(len(every), np.int64), *np.zeros((2, 0), np.int64)
        for i, j in _links(values[home], values[~home], own, block, cosine):
            np.add.at(links, number[0][i], copies[1][j])
            np.add.at(links, number[1][j], copies[0][i])
            a, b = _star(np.concatenate([a, number[0][i]]), np.concatenate([b, number[1][j]]), len(every))
        some = np.flatnonzero(links)
        return pa.table({"src": every[np.concatenate([some, a])], "dst": every[np.concatenate([some, b])],
                         "n": np.concatenate([links[some], np.zeros(len(a), np.int64)])})

    found = staged(distinct.select("node", "copies", "vector").mapInArrow(
        sent, f"{CELL}, home boolean, node long, copies long, vector binary")
        .groupBy("dims", "block", "x", "y", "part", "other").applyInArrow(met, "src long, dst long, n long"), "links")
    groups = connected(found.where("src != dst"))
    named = distinct.select("print", "node", "copies", "smallest") \
        .join(found.groupBy(F.col("src").alias("node")).agg(F.sum("n").alias("n")), "node", "left") \
        .join(groups, "node", "left").withColumn("component", F.coalesce("component", "node"))
    named = staged(named, "named-vectors")
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = named.join(smallest, "component").select("print", "component_id", (F.coalesce("n", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    return rows.join(named, "print", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component_id", "vec_id").alias("component_id"))


def embedding_links(spark, root: str) -> DataFrame:
    """For every embedding, its near duplicates' number and group, and whether
    it is the one that stays."""
    return linked(read(spark, root, "embeddings")).withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
