"""Near-duplicate documents by SimHash fingerprints that differ in few bits.

Links are found by meeting in the middle.  Two fingerprints at most three bits
apart differ either in at most two bits, so that flipping one bit of each makes
them equal, or in three.  Of those three bits one fingerprint has at least two
set; clearing both leads within one flip of the other.  So every fingerprint
emits itself, all its single flips, and all ways to clear two set bits: some 560
variants instead of the 2,081 within two flips, and every link still meets.

Whatever lies within one flip of a variant is linked to all that meet there, so
one such fingerprint is joined to each of the others, never all pairs.
Variants travel packed, each with the flips that lead back to its fingerprint.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .components import connected
from .tables import read, staged

SHINGLE_WORDS, MAX_BITS = 3, 3
#: Variants sorted at a time, and fingerprints varied at a time.
BUCKET_VARIANTS, VARIED = 2_000_000, 2_048
#: Fingerprints whose variants one task emits, about 120 MB of them.
TASK_PRINTS = 20_000
#: Ways to flip two bits, one bit or none, as masks, and how many bits each flips.
BITS = np.uint64(1) << np.arange(64, dtype=np.uint64)
PAIRS = np.bitwise_or(*(BITS[i] for i in np.triu_indices(64, 1)))
FLIPS = np.concatenate([PAIRS, BITS, np.zeros(1, np.uint64)])
FLIPPED = np.repeat([2, 1, 0], [len(PAIRS), 64, 1])


def fingerprint(text: str | None, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text's word shingles as a signed 64-bit number.

    Words are split at ASCII white space and A-Z lower-cased.  A bit is set if
    it is so in over half of the shingles' XXH64 hashes.  A text with fewer
    words is one shingle; one without any has fingerprint 0.
    """
    split = (text or "").encode().lower().split()
    if not split:
        return 0
    joined = b" ".join(split)
    ends = np.cumsum([len(w) + 1 for w in split]) - 1
    starts = np.concatenate([[0], ends[:-1] + 1])
    more = min(words, len(split)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[a:b], 42) for a, b in zip(starts.tolist(), ends[more:].tolist())], np.uint64)
    counts = sum(np.unpackbits(hashes[i:i + 4096, None].view(np.uint8), axis=1, bitorder="little").sum(0, dtype=np.int64)
                 for i in range(0, len(hashes), 4096))
    return int(np.packbits(counts * 2 > len(hashes), bitorder="little").view(np.int64)[0])


def variants(prints: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Variants of fingerprints, and for each which of FLIPS leads back."""
    base = len(PAIRS)
    found, ways = [prints], [np.full(len(prints), base + 64)]
    if max_bits > 1:
        found.append((prints[:, None] ^ BITS).ravel())
        ways.append(np.tile(base + np.arange(64), len(prints)))
    if max_bits % 2:
        cleared, offset = (BITS, base) if max_bits == 1 else (PAIRS, 0)
        row, way = np.nonzero((prints[:, None] & cleared) == cleared)
        found.append(prints[row] ^ cleared[way])
        ways.append(way + offset)
    return np.concatenate(found), np.concatenate(ways).astype(np.uint16)


def meetings(found: np.ndarray, ways: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Pairs of different fingerprints that share a variant and are linked."""
    order = np.argsort(found)
    found = found[order]
    same = found[1:] == found[:-1]
    shared = np.append(same, False) | np.append(False, same)[:len(found)]
    found, ways = found[shared], ways[order[shared]]
    if not len(found):
        return found, found
    prints = found ^ FLIPS[ways]
    starts = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
    near = FLIPPED[ways] <= max_bits // 2
    hub = np.minimum.reduceat(np.where(near, prints, np.uint64(2**64 - 1)), starts)
    linked = np.logical_or.reduceat(near, starts)
    size = np.diff(np.append(starts, len(found)))
    hub, linked = np.repeat(hub, size), np.repeat(linked, size)
    linked &= (hub != prints) & (np.bitwise_count(hub ^ prints) <= max_bits)
    return hub[linked], prints[linked]


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Edges ``src``, ``dst`` that connect all of the distinct fingerprints
    ``print`` at most ``max_bits`` (0 to 3) apart, directly or through others."""
    if not 0 <= max_bits <= 3:
        raise ValueError("max_bits must be 0 to 3")
    total = prints.count()
    buckets = total * 600 // BUCKET_VARIANTS + 1

    def emitted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).to_numpy().view(np.uint64)
            for i in range(0, len(own), VARIED):
                found, ways = variants(own[i:i + VARIED], max_bits)
                bucket = ((found * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(32)) % np.uint64(buckets)
                order = np.argsort(bucket.astype(np.uint32), kind="stable")
                ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets)).tolist()
                found, ways = found[order], ways[order]
                parts = [(n, a, b) for n, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
                yield pa.RecordBatch.from_arrays([
                    pa.array([n for n, _, _ in parts], pa.int32()),
                    pa.array([found[a:b].tobytes() for _, a, b in parts], pa.binary()),
                    pa.array([ways[a:b].tobytes() for _, a, b in parts], pa.binary())],
                    ["bucket", "variants", "ways"])

    def met(rows: pa.Table) -> pa.Table:
        found, ways = (np.frombuffer(b"".join(rows.column(name).to_pylist()), kind)
                       for name, kind in (("variants", np.uint64), ("ways", np.uint16)))
        src, dst = meetings(found, ways, max_bits)
        return pa.table({"src": src.view(np.int64), "dst": dst.view(np.int64)}).group_by(["src", "dst"]).aggregate([])

    return prints.select("print").repartition(total // TASK_PRINTS + 1).mapInArrow(emitted, "bucket int, variants binary, ways binary") \
        .groupBy("bucket").applyInArrow(met, "src long, dst long")


def near_duplicates(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS, text: str = "text",
                    doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``print`` and ``component_id``, the smallest id reachable over
    links, of every row.

    A null text counts as empty; texts without words share fingerprint 0 and
    are linked like any others.  Repeated rows have equal results.  Null ids
    are in groups but don't name one, unless there is no other id.
    """
    @F.arrow_udf(T.LongType())
    def printed(texts: pa.Array) -> pa.Array:
        return pa.array([fingerprint(t, words) for t in texts.to_pylist()], pa.int64())

    rows = staged(docs.select(F.col(doc_id).alias("doc_id"), printed(text).alias("print")), "fingerprints")
    distinct = staged(rows.groupBy("print").agg(F.min("doc_id").alias("smallest")), "distinct-fingerprints")
    groups = connected(links(distinct, max_bits)).withColumnRenamed("node", "print")
    named = distinct.join(groups, "print", "left").withColumn("component", F.coalesce("component", "print"))
    smallest = named.groupBy("component").agg(F.min("smallest").alias("component_id"))
    named = named.select("print", "component").join(smallest, "component").select("print", "component_id")
    return rows.join(named, "print").select("doc_id", "print", "component_id")


def without_near_copies(docs: DataFrame, words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """The documents with one, the smallest id, left of each linked group."""
    gone = near_duplicates(docs, words, max_bits).where("doc_id != component_id").select(F.col("doc_id").alias("__gone"))
    return docs.join(gone, docs["doc_id"] == gone["__gone"], "left_anti")


def document_fingerprints(spark, root: str) -> DataFrame:
    """Every document's fingerprint and its group of near copies."""
    return near_duplicates(read(spark, root, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id")
