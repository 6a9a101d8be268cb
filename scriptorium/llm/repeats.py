"""Removing passages that were already seen, by a depth-limited radix sort.

Suffixes are sorted only as far as their first LENGTH bytes, most significant
digits first, and a suffix leaves as soon as its digits are nobody else's.  What
is equal to the end is exactly the repeated passages; all but the first go.

The first digit is taken where it tells most: a suffix's anchor is the least
hash among the stretches of ANCHOR bytes inside its LENGTH, the first if equal.
Neighbouring suffixes nearly always share one, so a run of them is one record.

1. Anchors that occur once end the matter for nearly all suffixes.
2. The next digit is the text of the whole run.  Of equal runs all but the first
   are repeats from end to end.  Those that follow an equal one in the same task
   are told there, so a passage that very many documents share is no hot key.
3. Where runs with one anchor differ, at the ends of a repeated passage, the
   suffixes themselves are compared, by 128-bit digests.

Records travel packed, in buckets of like size; those of one anchor are sorted
together but never joined with each other.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tables import read, staged

LENGTH, ANCHOR = 100, 48
#: Bytes of text looked at together, and records sorted together.
PIECE, BUCKET_ROWS = 1 << 22, 1_000_000
BYTE_CODES = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
BASE = 0x9E3779B97F4A7C15
#: Added to the size of a record that was found to be a repeat before it was sent.
TOLD = np.uint32(1 << 31)
PACKED, FOUND = "bucket int, records binary", "doc long, removed binary, open binary"


def _anchors(raw: np.ndarray) -> np.ndarray:
    """A hash of the ANCHOR = 32 + 16 bytes from each place on."""
    power, size, hashes = BASE, 1, BYTE_CODES[raw]
    while size < 32:
        hashes = hashes[:-size] * np.uint64(power) + hashes[size:]
        size, power = 2 * size, power * power % 2**64
        if size == 16:
            short, short_power = hashes, power
    hashes = hashes[:len(short) - 32] * np.uint64(short_power) + short[32:]
    hashes = (hashes ^ hashes >> np.uint64(32)) * np.uint64(BASE)
    return hashes ^ hashes >> np.uint64(29)


def runs(text: bytes) -> tuple[np.ndarray, ...]:
    """First suffix, number of suffixes, anchor and digest of each run."""
    out = []
    for piece in range(0, max(0, len(text) - LENGTH + 1), PIECE):
        raw = np.frombuffer(text, np.uint8, min(PIECE + LENGTH - 1, len(text) - piece), piece)
        hashes = _anchors(raw)
        least, size = hashes >> np.uint64(24) << np.uint64(24) | np.arange(len(hashes), dtype=np.uint64), 1
        width = LENGTH - ANCHOR + 1
        while 2 * size <= width:
            least = np.minimum(least[:-size], least[size:])
            size *= 2
        count = len(raw) - LENGTH + 1
        least = np.minimum(least[:count], least[width - size:width - size + count])
        at = (least & np.uint64(0xFFFFFF)).astype(np.int64)
        starts = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        sizes = np.diff(np.append(starts, count))
        first = (starts + piece).tolist()
        digests = [xxhash.xxh3_64_intdigest(text[a:a + n + LENGTH - 1]) for a, n in zip(first, sizes.tolist())]
        out.append((starts + piece, sizes, hashes[at[starts]], np.array(digests, np.uint64)))
    if not out:
        return np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0, np.uint64), np.empty(0, np.uint64)
    return tuple(map(np.concatenate, zip(*out)))


RECORD = np.dtype([("key", np.uint64), ("digest", np.uint64), ("doc", np.int64), ("start", np.uint32), ("size", np.uint32)])


def _records(doc: int, starts, sizes, keys, digests) -> np.ndarray:
    rows = np.empty(len(starts), RECORD)
    rows["doc"], rows["start"], rows["size"], rows["key"], rows["digest"] = doc, starts, sizes, keys, digests
    return rows


def _by_owner(rows: np.ndarray) -> np.ndarray:
    """The records keyed by their document, to be sent back to it."""
    rows["key"] = rows["doc"].copy().view(np.uint64) * np.uint64(BASE)
    return rows


def _told(rows: np.ndarray) -> np.ndarray:
    """The records, with those that repeat an earlier one among them marked and
    keyed by document: they needn't meet the others of their passage."""
    order = np.argsort(rows["digest"])
    same = np.diff(rows["digest"][order]) == 0
    some = order[np.append(same, False) | np.append(False, same)[:len(order)]]
    some = some[np.lexsort([rows[name][some] for name in ("start", "doc", "digest", "key")])]
    again = some[1:][(np.diff(rows["key"][some]) == 0) & (np.diff(rows["digest"][some]) == 0)]
    rows["size"][again] += TOLD
    rows[again] = _by_owner(rows[again])
    return rows


def _dealt(rows: np.ndarray, buckets: int) -> pa.RecordBatch:
    """Records by bucket, column by column, which compresses repeated ids."""
    bucket = (rows["key"] >> np.uint64(20)) % np.uint64(buckets)
    order = np.argsort(bucket.astype(np.uint32), kind="stable")
    ends = np.cumsum(np.bincount(bucket.astype(np.int64), minlength=buckets)).tolist()
    rows = rows[order]
    parts = [(n, a, b) for n, (a, b) in enumerate(zip([0, *ends], ends)) if a < b]
    return pa.RecordBatch.from_arrays([pa.array([n for n, _, _ in parts], pa.int32()), pa.array(
        [b"".join(rows[name][a:b].tobytes() for name in RECORD.names) for _, a, b in parts], pa.binary())],
        ["bucket", "records"])


def _received(group: pa.Table) -> np.ndarray:
    parts = []
    for packed in group.column("records").to_pylist():
        rows = np.empty(len(packed) // RECORD.itemsize, RECORD)
        at = 0
        for name in RECORD.names:
            rows[name] = np.frombuffer(packed, RECORD[name], len(rows), at)
            at += len(rows) * RECORD[name].itemsize
        parts.append(rows)
    return np.concatenate(parts)


def _repeated(rows: np.ndarray) -> np.ndarray:
    """The records known to be repeats, and with digest 1 those still open."""
    keys = np.sort(rows["key"])
    rows = rows[np.isin(rows["key"], keys[1:][keys[1:] == keys[:-1]])]
    rows = rows[np.lexsort([rows[name] for name in ("start", "doc", "digest", "key")])]
    if not len(rows):
        return rows
    new_key = np.append(True, rows["key"][1:] != rows["key"][:-1])
    first = new_key | np.append(True, rows["digest"][1:] != rows["digest"][:-1])
    number = np.cumsum(new_key) - 1
    still = first & (np.bincount(number, first)[number] > 1)
    rows["digest"] = still
    return rows[~first | still]


def _by_document(group: pa.Table) -> pa.Table:
    """Each document's repeated and open runs, packed as starts and sizes."""
    rows = np.sort(_received(group), order=["doc", "start"])
    still = rows["digest"] == 1
    spans = np.column_stack([rows["start"], rows["size"]])
    docs = np.unique(rows["doc"])
    columns = [pa.array(docs, pa.int64())]
    for part in (~still, still):
        cuts = [np.searchsorted(rows["doc"][part], docs, side).tolist() for side in ("left", "right")]
        own = spans[part]
        columns.append(pa.array([own[a:b].tobytes() for a, b in zip(*cuts)], pa.binary()))
    return pa.table(columns, ["doc", "removed", "open"])


def _spans(packed: list[bytes] | None) -> np.ndarray:
    return np.frombuffer(b"".join(packed or []), np.uint32).reshape(-1, 2).astype(np.int64)


def _exchange(rows: DataFrame, records: Callable[..., list[np.ndarray]], buckets: int, name: str) -> DataFrame:
    """Sort the records made from each row; per document, what came of them."""
    def sent(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts, held = [], 0
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                for part in records(*row):
                    parts.append(part)
                    held += len(part)
                    if held >= BUCKET_ROWS:
                        yield _dealt(_told(np.concatenate(parts)), buckets)
                        parts, held = [], 0
            if held:
                yield _dealt(_told(np.concatenate(parts)), buckets)

    def returned(group: pa.Table) -> pa.Table:
        rows = _received(group)
        told = rows[rows["size"] >= TOLD]
        told["size"] -= TOLD
        told["digest"] = 0
        found = np.concatenate([_repeated(rows[rows["size"] < TOLD]), told])
        return pa.Table.from_batches([_dealt(_by_owner(found), buckets)])

    return staged(rows.mapInArrow(sent, PACKED).groupBy("bucket").applyInArrow(returned, PACKED)
                  .groupBy("bucket").applyInArrow(_by_document, FOUND), name)


def without_repeats(docs: DataFrame, text: str = "text", doc_id: str = "doc_id") -> DataFrame:
    """``doc_id``, ``kept``, the text's bytes without repeated passages, and
    ``removed``, the removed spans as (start, end) in bytes.

    A byte goes if it lies in LENGTH equal bytes that also start earlier, in a
    document with a smaller id or before it in the same one.  Ids are whole
    numbers that name one row each; rows that share an id count as one place, and
    rows without an id are left out.  A null text counts as empty.
    """
    rows = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.coalesce(text, F.lit("")).cast("binary").alias("raw")).where("doc_id is not null")
    total = rows.agg(F.sum(F.octet_length("raw"))).first()[0] or 0
    buckets = total * 2 // (LENGTH - ANCHOR) // BUCKET_ROWS + 1

    def by_run(doc: int, raw: bytes) -> Iterator[np.ndarray]:
        yield _records(doc, *runs(raw))

    def by_suffix(doc: int, raw: bytes, left: bytes) -> Iterator[np.ndarray]:
        for start, size in _spans([left]).tolist():
            digests = np.frombuffer(b"".join(xxhash.xxh3_128_digest(raw[a:a + LENGTH]) for a in range(start, start + size)), np.uint64)
            yield _records(doc, np.arange(start, start + size), 1, digests[::2], digests[1::2])

    first = _exchange(rows, by_run, buckets, "repeated-runs")
    left = first.select(F.col("doc").alias("doc_id"), "open").where(F.octet_length("open") > 0)
    second = _exchange(rows.join(left, "doc_id").select("doc_id", "raw", "open"), by_suffix, buckets, "repeated-suffixes")
    spans = first.select("doc", "removed").unionByName(second.select("doc", "removed")) \
        .groupBy(F.col("doc").alias("doc_id")).agg(F.collect_list("removed").alias("removed"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            kept, gone = [], []
            for raw, packed in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                found = _spans(packed)
                found = found[np.argsort(found[:, 0], kind="stable")]
                starts, ends = found[:, 0], np.maximum.accumulate(found.sum(1) + LENGTH - 1) if len(found) else found[:, 0]
                apart = np.flatnonzero(starts[1:] > ends[:-1]) + 1
                merged = [*zip(starts[[0, *apart]].tolist(), ends[[*(apart - 1), -1]].tolist())] if len(found) else []
                edges = [0, *(x for span in merged for x in span), len(raw)]
                kept.append(b"".join(raw[a:b] for a, b in zip(edges[::2], edges[1::2])))
                gone.append([{"start": a, "end": b} for a, b in merged])
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(kept, pa.binary()), pa.array(
                gone, pa.list_(pa.struct([("start", pa.int64()), ("end", pa.int64())])))], ["doc_id", "kept", "removed"])

    return rows.join(spans, "doc_id", "left").select("doc_id", "raw", "removed").mapInArrow(
        cut, "doc_id long, kept binary, removed array<struct<start:long,end:long>>")


def document_repeats(spark, root: str) -> DataFrame:
    """How much of every document repeats passages of earlier ones, and a digest
    of what is new in it."""
    gone = F.aggregate("removed", F.lit(0).cast("long"), lambda n, x: n + x["end"] - x["start"])
    return without_repeats(read(spark, root, "documents")).select(
        "doc_id", (F.octet_length("kept") + gone).cast("long").alias("n_bytes"), gone.alias("n_removed"),
        F.size("removed").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
