"""Splitting a corpus into shards of equal bytes by histogram sort.

Rows have a sort key: a hash of the text above a hash of the id, so that copies
of a text lie together and the order is otherwise random.  Boundaries between
slices of equal bytes are found by counting the exact bytes below candidate
keys, and setting new candidates around each boundary until every one is within
tolerance.  Only then do rows move, once, each to its slice.  A shard is a run
of slices, so no task sorts a whole shard, and copies of a frequent text are cut
wherever a boundary falls among them, but only there.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from .tables import read, staged

SHARDS = 8
#: Slices of a shard at least, and their size at most.
SLICES, SLICE_BYTES = 32, 1 << 30
#: Candidate keys for a boundary, and how far it may lie off, in slices.
PROBES, TOLERANCE = 16, 0.02
ID_BITS, KEY_BITS = 24, 62


def _key(text: Column, doc_id: Column) -> Column:
    high = F.pmod(F.xxhash64(text), F.lit(1 << KEY_BITS - ID_BITS))
    return high * (1 << ID_BITS) + F.pmod(F.xxhash64(doc_id), F.lit(1 << ID_BITS))


def _below(key: Column, edges: np.ndarray) -> Column:
    """How many of the ascending ``edges`` are not above the key."""
    @F.arrow_udf(T.IntegerType())
    def counted(keys: pa.Array) -> pa.Array:
        return pa.array(np.searchsorted(edges, keys.to_numpy(), "right").astype(np.int32))

    return counted(key)


def boundaries(sizes: DataFrame, slices: int, total: int) -> np.ndarray:
    """The keys that cut ``sizes`` (``key``, ``size``) into slices of equal bytes."""
    wanted = np.arange(1, slices) * total / slices
    low, high = np.zeros(slices - 1, np.int64), np.full(slices - 1, 1 << KEY_BITS, np.int64)
    found = np.full(slices - 1, -1, np.int64)
    first = True
    while (todo := np.flatnonzero(found < 0)).size:
        # Where there is still a choice, boundaries lie between texts, not within one.
        probes = PROBES * slices if first else PROBES
        step = np.maximum((high[todo] - low[todo]) // probes, np.where(high[todo] - low[todo] > 1 << ID_BITS, 1 << ID_BITS, 1))
        grid = np.arange(probes + 1)
        near = low[todo[:1]] + step[:1] * grid if first else (low[todo, None] + step[:, None] * grid).ravel()
        edges = np.unique(np.concatenate([near[near <= 1 << KEY_BITS], low[todo], high[todo]]))
        first = False
        counts = sizes.groupBy(_below(F.col("key"), edges).alias("at")).agg(F.sum("size"), F.count("*")).collect()
        held, rows = np.zeros(len(edges) + 1, np.int64), np.zeros(len(edges) + 1, np.int64)
        for at, size, n in counts:
            held[at], rows[at] = size, n
        below = np.cumsum(held)[:-1]  # bytes under each edge
        right = np.clip(np.searchsorted(below, wanted[todo]), 1, len(edges) - 1)
        left = right - 1
        nearest = np.where(wanted[todo] - below[left] <= below[right] - wanted[todo], left, right)
        done = (np.abs(below[nearest] - wanted[todo]) <= TOLERANCE * total / slices) | (rows[right] < 2) \
            | (edges[right] - edges[left] < 2)
        found[todo[done]] = edges[nearest[done]]
        low[todo], high[todo] = edges[left], edges[right]
    return np.maximum.accumulate(found)


def shard(docs: DataFrame, shards: int = SHARDS, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """The rows with ``size``, ``shard`` (from 0) and ``slot``, the place in the
    shard, gapless from 0.

    A row's size is its text's UTF-8 bytes, none for a null text, and one more.
    Shards have equal bytes up to the size of a row.  Equal rows are placed one
    behind the other.  Columns of those names are replaced.
    """
    docs = docs.withColumn("size", F.coalesce(F.octet_length(text), F.lit(0)).cast("long") + 1) \
        .withColumn("__key", _key(F.col(text), F.col(doc_id)))
    sizes = staged(docs.select(F.col("__key").alias("key"), "size"), "keys")
    total = sizes.agg(F.sum("size")).first()[0] or 0
    per_shard = max(SLICES, -(-total // (shards * SLICE_BYTES)))
    edges = boundaries(sizes, shards * per_shard, total) if total else np.empty(0, np.int64)
    rows = np.zeros(shards * per_shard, np.int64)
    for at, n in sizes.groupBy(_below(F.col("key"), edges)).count().collect():
        rows[at] = n
    before = np.cumsum(rows.reshape(shards, -1), axis=1) - rows.reshape(shards, -1)

    @F.arrow_udf(T.LongType())
    def earlier(slices: pa.Array) -> pa.Array:
        return pa.array(before.ravel()[slices.to_numpy()])

    place = F.row_number().over(W.partitionBy("__slice").orderBy("__key", doc_id))
    return docs.withColumn("__slice", _below(F.col("__key"), edges)).withColumn("__before", earlier("__slice")) \
        .withColumn("slot", F.col("__before") + place - 1) \
        .withColumn("shard", F.floor(F.col("__slice") / per_shard).cast("int")).drop("__key", "__slice", "__before")


def document_shards(spark, root: str) -> DataFrame:
    """Where every document lies in eight training shards of equal bytes."""
    return shard(read(spark, root, "documents")).select(
        "doc_id", "size", F.crc32(F.coalesce(F.col("text"), F.lit("")).cast("binary")).alias("text_crc32"),
        F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
