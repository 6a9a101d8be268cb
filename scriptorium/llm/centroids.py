"""Centroid clustering of embeddings in whole numbers, by lookup tables.

Vectors are stored once in blocks.  For each dimension a block lists the integers
that occur there, and a vector is the numbers of its integers in those lists.
In every round a task tabulates the squared difference of each listed integer to
each centroid; a vector's distances are then rows gathered from the tables and
added up, with no multiplication per vector.  Sums over clusters are added in the
tasks first, so a round moves a few rows a task.  All numbers are integers, so
results don't depend on how rows are dealt to tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read, staged

CLUSTERS, ROUNDS, DIMS, SCALE, SEED = 8, 10, 64, 1024, 3
#: Vectors in a block, and the largest integer, which keeps distances in 64 bits.
BLOCK_ROWS, LARGEST = 4096, (1 << 24) - 1


@dataclass(frozen=True)
class Block:
    """Vectors as numbers into the integers that occur in each dimension."""

    values: np.ndarray  # those of all dimensions, one after the other
    codes: np.ndarray   # dimension by vector: places in ``values``

    @classmethod
    def of(cls, vectors: np.ndarray) -> Block:
        found, codes, start = [], np.empty(vectors.shape[::-1], np.int32), 0
        for own, column in zip(codes, vectors.T):
            values, at = np.unique(column, return_inverse=True)
            own[:] = at + start
            found.append(values)
            start += len(values)
        return cls(np.concatenate(found), codes)

    def nearest(self, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each vector's nearest centroid, the first if equal, and the squared distance."""
        sizes = np.diff(np.append(self.codes.min(1), len(self.values)))
        table = (self.values[:, None] - np.repeat(centroids.T, sizes, axis=0)) ** 2
        apart = np.zeros((self.codes.shape[1], len(centroids)), np.int64)
        for codes in self.codes:
            apart += table[codes]
        cluster = apart.argmin(1)
        return cluster, apart[np.arange(len(apart)), cluster]


def _blocks(batches: Iterator[pa.RecordBatch], dims: int) -> Iterator[tuple[pa.Array, Block]]:
    for batch in batches:
        for ids, values, codes in zip(batch.column(0), *(batch.column(i).to_pylist() for i in (1, 2))):
            yield ids.values, Block(np.frombuffer(values, np.int64), np.frombuffer(codes, np.int32).reshape(dims, -1))


def clustered(vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, dims: int = DIMS, scale: int = SCALE,
              vec_id: str = "vec_id", vector: str = "embedding") -> DataFrame:
    """``vec_id``, ``cluster`` (from 0), ``distance`` (squared), ``cluster_inertia``
    and ``inertia``, the distances' sums over the cluster and over all, and
    ``centroid``, of every usable vector.

    A vector is usable if it has ``dims`` components, all of them finite numbers;
    others are left out.  Components become floor(scale * x), held within plus or
    minus LARGEST.  The first centroids are the usable vectors whose ids have the
    smallest SHA-256 with the seed before them; with fewer vectors than clusters,
    each starts one.  Vectors as near to two centroids join the first, and a
    centroid without vectors stays where it is.  Repeated rows count each.
    """
    sound = (F.size(vector) == dims) & F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(F.col(vector), lambda x: F.greatest(F.least(
        F.floor(x.cast("double") * scale), F.lit(LARGEST)), F.lit(-LARGEST)).cast("long"))
    usable = vectors.where(sound).select(F.col(vec_id).alias("vec_id"), whole.alias("vector"))
    id_type = usable.schema["vec_id"].dataType

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, len(batch), BLOCK_ROWS):
                part = batch.slice(at, BLOCK_ROWS)
                block = Block.of(part.column(1).flatten().to_numpy().reshape(-1, dims))
                ids = pa.ListArray.from_arrays(pa.array([0, len(part)], pa.int32()), part.column(0))
                yield pa.RecordBatch.from_arrays([ids, pa.array([block.values.tobytes()]), pa.array([block.codes.tobytes()])],
                                                 ["ids", "integers", "codes"])

    blocks = staged(usable.mapInArrow(packed, T.StructType([
        T.StructField("ids", T.ArrayType(id_type)), T.StructField("integers", T.BinaryType()), T.StructField("codes", T.BinaryType())])),
        "vector-blocks")
    draw = F.sha2(F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = usable.orderBy(draw, "vector").limit(clusters).collect()
    centroids = np.array([r["vector"] for r in first], np.int64).reshape(-1, dims)

    def totals(centroids: np.ndarray) -> dict[int, list[int]]:
        """By cluster: number of vectors, their distances' sum, and their sum."""
        def added(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros((len(centroids), dims + 2), np.int64)
            for _, block in _blocks(batches, dims):
                cluster, apart = block.nearest(centroids)
                order = np.argsort(cluster, kind="stable")
                own, starts = np.unique(cluster[order], return_index=True)
                sums[own, 0] += np.diff(np.append(starts, len(order)))
                sums[own, 1] += np.add.reduceat(apart[order], starts)
                sums[own, 2:] += np.add.reduceat(block.values[block.codes[:, order]], starts, axis=1).T
            for at in np.flatnonzero(sums[:, 0]).tolist():
                yield pa.RecordBatch.from_arrays([pa.array(np.full(dims + 2, at, np.int32)), pa.array(np.arange(dims + 2, dtype=np.int32)),
                                                  pa.array(sums[at])], ["cluster", "place", "part"])

        found: dict[int, list[int]] = {}
        for r in blocks.mapInArrow(added, "cluster int, place int, part long").groupBy("cluster", "place").agg(F.sum("part").alias("sum")).collect():
            found.setdefault(r["cluster"], [0] * (dims + 2))[r["place"]] = r["sum"]
        return found

    if len(centroids):
        for _ in range(rounds):
            for at, (n, _, *sums) in totals(centroids).items():
                centroids[at] = [x // n for x in sums]
    inertia = {at: sums[1] for at, sums in totals(centroids).items()} if len(centroids) else {}

    def assigned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = pa.array([inertia.get(at, 0) for at in range(len(centroids))], pa.int64())
        places = pa.array(centroids.tolist(), pa.list_(pa.int64()))
        for ids, block in _blocks(batches, dims):
            cluster, apart = block.nearest(centroids)
            at = pa.array(cluster.astype(np.int32))
            yield pa.RecordBatch.from_arrays([ids, at, pa.array(apart), known.take(at), places.take(at)],
                                             ["vec_id", "cluster", "distance", "cluster_inertia", "centroid"])

    return blocks.mapInArrow(assigned, T.StructType([
        T.StructField("vec_id", id_type), T.StructField("cluster", T.IntegerType()), T.StructField("distance", T.LongType()),
        T.StructField("cluster_inertia", T.LongType()), T.StructField("centroid", T.ArrayType(T.LongType()))])) \
        .withColumn("inertia", F.lit(sum(inertia.values())).cast("long"))


def embedding_clusters(spark, root: str) -> DataFrame:
    """Every usable embedding's cluster, to balance a corpus by what its texts are about."""
    return clustered(read(spark, root, "embeddings")).select(
        "vec_id", "cluster", "distance", "cluster_inertia", "inertia",
        F.sha2(F.array_join("centroid", ","), 256).alias("centroid_sha256"))
