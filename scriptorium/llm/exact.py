"""Exact de-duplication of texts through a minimal perfect hash.

A counting pass over all digests yields the history: every digest held by more
than one in HISTORY_SLOTS of the rows, so at most HISTORY_SLOTS of them however
large the corpus.  A minimal perfect hash gives each its own slot, which holds
the full digest and where the copy that stays is.  Rows look their digest up
where they are and compare all its bytes, so copies of a frequent text never
meet in one task.  Digests outside the history are grouped in a shuffle, where
no group can be large.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql import Window as W

from .tables import read, staged

HISTORY_SLOTS = 65_536
BLANKS = "\t\n\x0b\x0c\r "


@dataclass(frozen=True)
class PerfectHash:
    """Distinct 32-byte digests, each at a slot of its own from 0 up."""

    shifts: np.ndarray   # by bucket: a seed, or -1 - slot for a single digest
    digests: np.ndarray  # by slot, as four numbers

    @staticmethod
    def _slots(words: np.ndarray, seeds: np.ndarray | int, n: int) -> np.ndarray:
        mixed = (words[:, 1] + np.uint64(0x9E3779B97F4A7C15) * np.asarray(seeds).astype(np.uint64)) ^ words[:, 2]
        mixed = (mixed ^ mixed >> np.uint64(31)) * np.uint64(0xBF58476D1CE4E5B9)
        return ((mixed ^ mixed >> np.uint64(29)) % np.uint64(n)).astype(np.int64)

    @classmethod
    def build(cls, digests: list[bytes]) -> tuple[PerfectHash, np.ndarray]:
        """The hash, and the slot of each digest given."""
        words = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)
        n, slots = len(words), np.zeros(len(words), np.int64)
        shifts, taken = np.zeros(n // 3 + 1, np.int64), np.zeros(n, bool)
        buckets = (words[:, 0] % np.uint64(len(shifts))).astype(np.int64)
        members = np.split(np.argsort(buckets, kind="stable"), np.cumsum(np.bincount(buckets, minlength=len(shifts)))[:-1])
        for bucket in sorted(range(len(shifts)), key=lambda b: -len(members[b])):
            own = members[bucket]
            if len(own) < 2:
                break
            seed, at = 0, cls._slots(words[own], 0, n)
            while taken[at].any() or len(set(at.tolist())) < len(own):
                seed += 1
                at = cls._slots(words[own], seed, n)
            shifts[bucket], slots[own], taken[at] = seed, at, True
        single = [(b, m[0]) for b, m in enumerate(members) if len(m) == 1]
        for (bucket, digest), slot in zip(single, np.flatnonzero(~taken).tolist()):
            shifts[bucket], slots[digest] = -1 - slot, slot
        by_slot = np.empty_like(words)
        by_slot[slots] = words
        return cls(shifts, by_slot), slots

    def find(self, digests: np.ndarray) -> np.ndarray:
        """The slot of each row of four numbers; -1 where its bytes differ."""
        if not len(self.digests):
            return np.full(len(digests), -1)
        shift = self.shifts[(digests[:, 0] % np.uint64(len(self.shifts))).astype(np.int64)]
        slot = np.where(shift < 0, -1 - shift, self._slots(digests, np.maximum(shift, 0), len(self.digests)))
        return np.where((self.digests[slot] == digests).all(1), slot, -1)


def without_blanks(text: Column) -> Column:
    """The text without spaces, tabs and line breaks; empty for a null text."""
    return F.translate(F.coalesce(text, F.lit("")), BLANKS, "")


def duplicates(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``keep_id``, ``group_size``, ``kept`` and ``digest`` (SHA-256)
    of every row.

    Texts are equal when they are so without blanks; a null text equals an empty
    one.  Of equal texts the longest as written stays, then the smallest id; a
    null id comes last.  Rows that repeat an id are one document: they count in
    the group's size and share one decision.
    """
    rows = staged(docs.select(
        F.col(doc_id).alias("doc_id"), F.unhex(F.sha2(without_blanks(F.col(text)), 256)).alias("digest"),
        F.coalesce(F.length(text), F.lit(0)).alias("size")), "digests")
    first = F.struct(-F.col("size"), F.col("doc_id").isNull(), F.col("doc_id"))
    total = rows.count()
    known = rows.groupBy("digest").agg(F.count("*").alias("n"), F.min(first).getField("doc_id").alias("keep")) \
        .where((F.col("n") > 1) & (F.col("n") * HISTORY_SLOTS > total)).collect()
    perfect, slots = PerfectHash.build([bytes(r["digest"]) for r in known])
    by_slot = [known[i] for i in np.argsort(slots)]
    id_type = rows.schema["doc_id"].dataType
    keep, sizes = [r["keep"] for r in by_slot], np.array([r["n"] for r in by_slot], np.int64)

    @F.arrow_udf(T.StructType([T.StructField("keep_id", id_type), T.StructField("group_size", T.LongType())]))
    def looked_up(digests: pa.Array) -> pa.Array:
        slot = perfect.find(np.frombuffer(b"".join(digests.to_pylist()), np.uint64).reshape(-1, 4))
        at = pa.array(slot, pa.int64(), mask=slot < 0)
        ids = pa.array([*keep, None], pa.from_numpy_dtype(np.int64) if isinstance(id_type, T.LongType) else None)
        return pa.StructArray.from_arrays([ids.take(at), pa.array([*sizes, 0], pa.int64()).take(at)],
                                          ["keep_id", "group_size"])

    found = rows.withColumn("found", looked_up("digest")).select("*", "found.*").drop("found")
    members = found.where(F.col("group_size").isNotNull())
    group = W.partitionBy("digest")
    others = found.where(F.col("group_size").isNull()) \
        .withColumn("keep_id", F.min(first).over(group).getField("doc_id")) \
        .withColumn("group_size", F.count("*").over(group))
    return members.unionByName(others).select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "digest")


def without_copies(docs: DataFrame) -> DataFrame:
    """The documents that stay, one of each group of equal texts."""
    gone = duplicates(docs).where(~F.col("kept")).select(F.col("doc_id").alias("__gone"))
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def document_copies(spark, root: str) -> DataFrame:
    """For every document, which one of its exact copies a clean corpus keeps."""
    return duplicates(read(spark, root, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))
