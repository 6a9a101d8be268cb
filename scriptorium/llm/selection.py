"""Choosing documents by cross-entropy difference.

Two models, of a target corpus and of the whole one, share vocabulary, order and
smoothing.  The whole corpus's counts are scaled to the target's size, so that
smoothing weighs on both alike.  A document's score is the mean over its tokens of
the target's loss less the background's: the lower, the more it reads like the
target.  Its own words are taken out of both models first; otherwise every
document of the target would read like it.

Both are bigram models over classes of words.  Each frequent word is a class of its
own; all others share one, in which each is told by its own count.  So every word
of the corpus counts, while the table of neighbours fits in a task.  Counts of the
rarer words stay distributed: they are summed by word, and joined to the words of
each document.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read, staged

#: Classes of words, those of a text's START and of all OTHER words included.
CLASSES = 2048
#: Weight in counts of the word's own share beside its neighbours', and of an unseen word.
SMOOTHING, UNSEEN = 20.0, 0.5
#: Different words that are held before they are passed on, and texts scored together.
HELD_WORDS, TEXTS = 500_000, 256
START, OTHER = 0, 1
FOUND = T.StructType([T.StructField("n_tokens", T.LongType()), T.StructField("n_rare", T.LongType()),
                      T.StructField("target_loss", T.DoubleType()), T.StructField("background_loss", T.DoubleType()),
                      T.StructField("rare", T.ArrayType(T.StructType([T.StructField("word", T.LongType()), T.StructField("n", T.IntegerType())])))])


def _key(word: str) -> int:
    """A negative number for a word, from 63 bits of its hash."""
    return ~(xxhash.xxh3_64_intdigest(word) >> 1)


class _Numbers(dict):
    """Classes of the frequent words by word.  Any other word is its key."""

    def __init__(self, classes: dict[int, int]):
        super().__init__()
        self.classes = classes

    def __missing__(self, word: str) -> int:
        key = _key(word)
        if len(self) > HELD_WORDS:
            self.clear()
        self[word] = found = self.classes.get(key, key)
        return found

    def of(self, text: str | None) -> np.ndarray:
        words = (text or "").lower().split()
        return np.fromiter(chain([START], map(self.__getitem__, words)), np.int64, len(words) + 1)


def word_counts(docs: DataFrame, text: str, target: str) -> DataFrame:
    """``word`` (its key), ``every`` and ``target``: how often each lower-cased
    word occurs in all documents and in those of the target."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        every, aimed = Counter(), Counter()

        def flushed() -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array([_key(w) for w in every], pa.int64()), pa.array(every.values(), pa.int64()),
                                               pa.array([aimed[w] for w in every], pa.int64())], ["word", "every", "target"])

        for batch in batches:
            for t, member in zip(*(column.to_pylist() for column in batch.columns)):
                words = (t or "").lower().split()
                every.update(words)
                if member:
                    aimed.update(words)
                if len(every) > HELD_WORDS:
                    yield flushed()
                    every, aimed = Counter(), Counter()
        yield flushed()

    return docs.select(text, target).mapInArrow(counted, "word long, every long, target long") \
        .groupBy("word").agg(F.sum("every").alias("every"), F.sum("target").alias("target"))


class Neighbours:
    """How often each class follows each other one, in the target and in all."""

    def __init__(self, counts: np.ndarray, size: int, scale: float):
        self.size, self.scale = size, scale
        self.pairs = counts  # target and every, by pair
        table = counts.reshape(2, size, size)
        self.before, self.after = table.sum(2, dtype=np.float64), table.sum(1, dtype=np.float64)
        self.total = self.after.sum(1)

    def losses(self, texts: list[np.ndarray], member: np.ndarray) -> np.ndarray:
        """Both models' summed losses of the classes in each text."""
        size, n = self.size, len(texts)
        ids = [np.where(t < 0, OTHER, t) for t in texts]
        keys = np.concatenate([np.empty(0, np.int64), *((i * size + t[:-1]) * size + t[1:] for i, t in enumerate(ids))])
        keys, own = np.unique(keys, return_counts=True)
        text, pair = np.divmod(keys, size * size)
        first, second = np.divmod(pair, size)
        length = np.bincount(text, own, n)
        own_first, own_second = (np.bincount(text * size + x, own, n * size)[text * size + x] for x in (first, second))
        found = []
        for model, (out, scale) in enumerate(((member[text], 1.0), (1.0, self.scale))):
            share = (scale * (self.after[model][second] - out * own_second) + UNSEEN) \
                / (scale * (self.total[model] - out * length[text]) + UNSEEN * size)
            likely = (scale * (self.pairs[model][pair] - out * own) + SMOOTHING * share) \
                / (scale * (self.before[model][first] - out * own_first) + SMOOTHING)
            found.append(np.bincount(text, -own * np.log(likely), n))
        return np.stack(found)


def losses(docs: DataFrame, text: str = "text", target: str = "target", into: str = "losses", size: int = CLASSES) -> DataFrame:
    """The rows without their text, with column ``into``: number of tokens and
    both models' mean loss in nats.

    ``target`` marks the rows of the target corpus; null counts as false.  Texts
    without words, and null ones, have no tokens and losses of 0.  Repeated rows
    count each.  ``size`` is the number of word classes.
    """
    words = staged(word_counts(docs, text, target), "words")
    top = words.orderBy(F.desc("every"), "word").limit(size - 2).collect()
    numbers = _Numbers({r["word"]: i + 2 for i, r in enumerate(top)})
    n_words, n_every, n_target = (x or 0 for x in words.agg(F.count("*"), F.sum("every"), F.sum("target")).first())
    scale = max(n_target, 1) / max(n_every, 1)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, size * size), np.int64)
        for batch in batches:
            for t, member in zip(*(column.to_pylist() for column in batch.columns)):
                ids = numbers.of(t)
                ids = np.where(ids < 0, OTHER, ids)
                pairs, n = np.unique(ids[:-1] * size + ids[1:], return_counts=True)
                seen[1, pairs] += n
                if member:
                    seen[0, pairs] += n
        for part in np.array_split(np.flatnonzero(seen[1]), max(1, np.count_nonzero(seen[1]) // 100_000)):
            yield pa.RecordBatch.from_arrays([pa.array(part.astype(np.int32)), *map(pa.array, seen[:, part])], ["pair", "target", "every"])

    table = docs.select(text, target).mapInArrow(counted, "pair int, target long, every long") \
        .groupBy("pair").agg(F.sum("target").cast("float").alias("target"), F.sum("every").cast("float").alias("every")).toArrow()
    counts = np.zeros((2, size * size), np.float32)
    for model, name in enumerate(("target", "every")):
        counts[model, table["pair"].to_numpy()] = table[name].to_numpy()
    neighbours = Neighbours(counts, size, scale)
    # Broadcast once, the table is a file to the driver, and each Python worker
    # loads it once rather than with every task.
    shared = docs.sparkSession.sparkContext.broadcast((numbers, neighbours))

    @F.arrow_udf(FOUND)
    def scored(columns: Iterator[tuple[pa.Array, pa.Array]]) -> Iterator[pa.Array]:
        numbers, neighbours = shared.value
        for texts, members in columns:
            parts = []
            for at in range(0, max(1, len(texts)), TEXTS):
                ids = [numbers.of(t) for t in texts[at:at + TEXTS].to_pylist()]
                member = np.array([bool(m) for m in members[at:at + TEXTS].to_pylist()], float)
                rare = [np.unique(t[t < 0], return_counts=True) for t in ids]
                ends = np.cumsum([0, *(len(w) for w, _ in rare)]).astype(np.int32)
                lists = pa.ListArray.from_arrays(pa.array(ends), pa.StructArray.from_arrays([
                    pa.array(np.concatenate([np.empty(0, np.int64), *(w for w, _ in rare)])),
                    pa.array(np.concatenate([np.empty(0, np.int32), *(n.astype(np.int32) for _, n in rare)]))], ["word", "n"]))
                lost = neighbours.losses(ids, member)
                parts.append(pa.StructArray.from_arrays([
                    pa.array([len(t) - 1 for t in ids], pa.int64()), pa.array([int(n.sum()) for _, n in rare], pa.int64()),
                    pa.array(lost[0]), pa.array(lost[1]), lists], FOUND.names))
            yield pa.concat_arrays(parts)

    member = F.coalesce(F.col(target), F.lit(False)).cast("int")
    rows = staged(docs.select(F.struct(*[c for c in docs.columns if c != text]).alias("row"), member.alias("member"),
                              scored(text, target).alias("found"), F.monotonically_increasing_id().alias("id")), "class-losses")
    # Of a rarer word's chance within its class, what belongs to the word is
    # summed over the join, and what belongs to the class is added for each document.
    unseen = F.lit(UNSEEN / scale)
    rare = rows.select("id", "member", F.inline("found.rare")).join(words, "word").groupBy("id").agg(
        F.sum(-F.col("n") * F.log(F.col("target") - F.col("member") * F.col("n") + UNSEEN)).alias("target"),
        F.sum(-F.col("n") * F.log(F.col("every") - F.col("n") + unseen)).alias("every"))
    others, (in_target, in_every) = max(n_words - len(top), 1), neighbours.after[:, OTHER].tolist()
    n_rare = F.col("found.n_rare")

    def mean(known: str, word: str, among: Column) -> Column:
        return (F.col(f"found.{known}") + F.coalesce(F.col(word) + n_rare * F.log(among), F.lit(0.0))) / F.greatest("found.n_tokens", F.lit(1))

    return rows.join(rare, "id", "left").select("row.*", F.struct(
        "found.n_tokens", mean("target_loss", "target", in_target - F.col("member") * n_rare + UNSEEN * others).alias("target_loss"),
        mean("background_loss", "every", in_every - n_rare + unseen * others).alias("background_loss")).alias(into))


def documents_like_good_ones(spark, root: str) -> DataFrame:
    """How much every document reads like those that people labelled good."""
    good = read(spark, root, "labels").where("quality = 1").select(F.col("doc_id").alias("__good")).distinct()
    docs = read(spark, root, "documents").select("doc_id", "text")
    # The good documents grow with the corpus, so they are never broadcast.
    marked = staged(docs.join(good.hint("merge"), docs["doc_id"] == good["__good"], "left")
                    .select("doc_id", "text", F.col("__good").isNotNull().alias("target")), "marked-documents", "zstd")
    return losses(marked).select("doc_id", "losses.*").withColumn("score", F.col("target_loss") - F.col("background_loss"))
