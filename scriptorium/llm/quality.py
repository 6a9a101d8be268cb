"""Text quality by weak supervision.

Rules look at a text's measures and each votes good or bad, or abstains.  No rule
is trusted fully and none must pass: how often each vote falls on good and on bad
texts is estimated from the corpus itself, without labels, by expectation
maximisation over two hidden classes.  A text's quality is the probability that
it belongs to the good one, given all votes.

All documents count.  What reaches the driver is how many of them share a pattern
of votes, at most 3 to the number of rules, however large the corpus.
"""

from __future__ import annotations

from collections import Counter
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import read, staged

BLANKS, SYMBOLS, MARKS = " \t\n\x0b\x0c\r", "#*$%&|<>", b".,;:!?"
MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_distinct", "n_capitals",
            "n_short", "n_marked")
BAD, GOOD, ABSTAINS = 0, 1, 2
#: Words that a text needs, and the share of them that repeated windows may cover.
MIN_WORDS, MAX_REPEATED = 50, 0.5
#: Turns of the estimation, texts that its start counts for, and the least chance of
#: any vote, so that no single one decides alone.
TURNS, PRIOR_TEXTS, LEAST = 200, 2.0, 1e-3


def repeated_words(words: list[bytes], width: int = 3) -> int:
    """How many words lie in a window of ``width`` words that occurs twice or more."""
    windows = list(zip(*(words[i:] for i in range(width))))
    if len(set(windows)) == len(windows):
        return 0
    times, covered, end = Counter(windows), 0, 0
    for at, window in enumerate(windows):
        if times[window] > 1:
            covered += at + width - max(at, end)
            end = at + width
    return covered


def measured(text: str | None) -> tuple[int, ...]:
    """The MEASURES of a text.  Words end at ASCII white space; lines are split at
    line feeds and count if they hold a word."""
    text = text or ""
    words = text.encode().split()
    lines = [line for line in text.split("\n") if line.strip(BLANKS)]
    return (len(words), len(text) - sum(map(text.count, BLANKS)), sum(map(text.count, SYMBOLS)), len(lines) - len(set(lines)),
            repeated_words(words), len(lines), len(set(words)), sum(map(bytes.isupper, words)),
            sum(len(w) < 4 and w.isalpha() for w in words), sum(w[-1] in MARKS for w in words))


def _share(part: str, whole: str) -> Column:
    return F.try_divide(F.col(part), F.col(whole))


def _vote(good: Column, bad: Column) -> Column:
    return F.when(F.col("n_words") < 10, ABSTAINS).when(bad, BAD).when(good, GOOD).otherwise(ABSTAINS)


def rules() -> dict[str, Column]:
    """Votes by rule, over the columns MEASURES.  Texts of fewer than ten words
    tell no rule enough."""
    length, symbols, capitals = _share("word_chars", "n_words"), _share("n_symbols", "n_words"), _share("n_capitals", "n_words")
    repeated, lines, short, marked = (_share("n_repeat_words", "n_words"), _share("n_dup_lines", "n_lines"),
                                      _share("n_short", "n_words"), _share("n_marked", "n_words"))
    variety = F.col("n_distinct") / F.sqrt("n_words")
    return {
        "word length": _vote(length.between(3, 10), (length < 2) | (length > 20)),
        "few symbols": _vote(symbols < 0.02, symbols > 0.2),
        "no shouting": _vote(capitals < 0.1, capitals > 0.4),
        "no repeated phrases": _vote(repeated < 0.1, repeated > 0.5),
        "no repeated lines": _vote((lines == 0) & (F.col("n_lines") > 3), lines > 0.5),
        "different words": _vote(variety > 4, variety < 2),
        "small words between others": _vote(short.between(0.1, 0.7), short < 0.03),
        "marks between sentences": _vote(marked.between(0.03, 0.35), (marked < 0.005) | (marked > 0.6)),
    }


@dataclass(frozen=True)
class Votes:
    """What votes tell: the share of good texts, and of each rule's votes on bad
    (0) and on good texts (1), the shares that say bad (0) and good (1)."""

    good: float
    likely: np.ndarray  # class, rule, vote

    def evidence(self) -> np.ndarray:
        """By rule and vote: how far it moves the log odds of being good."""
        return np.log(self.likely[1]) - np.log(self.likely[0])

    def accuracy(self) -> np.ndarray:
        """By rule: the share of its votes that are right."""
        return self.good * self.likely[1, :, GOOD] + (1 - self.good) * self.likely[0, :, BAD]


def estimate(patterns: np.ndarray, texts: np.ndarray) -> Votes:
    """Expectation maximisation over patterns of votes (one row each) and how many
    texts have them.  It starts from rules that seldom call a good text bad, which
    keep the weight of PRIOR_TEXTS texts.  Abstaining says nothing."""
    cast = np.stack([patterns == vote for vote in (BAD, GOOD)], axis=2).astype(float)
    start = np.stack([np.tile([0.45, 0.55], (patterns.shape[1], 1)), np.tile([0.01, 0.99], (patterns.shape[1], 1))])
    found = Votes(0.9, start)
    for _ in range(TURNS):
        odds = np.log(found.good / (1 - found.good)) + np.einsum("prv,rv->p", cast, found.evidence())
        good = 1 / (1 + np.exp(-odds))
        weights = np.stack([texts * (1 - good), texts * good])
        counts = np.einsum("cp,prv->crv", weights, cast) + PRIOR_TEXTS * start
        likely = np.maximum(counts / counts.sum(2, keepdims=True), LEAST)
        share = (weights[1].sum() + 0.9 * PRIOR_TEXTS) / (texts.sum() + PRIOR_TEXTS)
        moved = np.abs(likely - found.likely).max()
        found = Votes(float(share), likely)
        if moved < 1e-9:
            break
    return found


def judged(docs: DataFrame, text: str = "text", doc_id: str = "doc_id", votes: dict[str, Column] | None = None) -> DataFrame:
    """``doc_id``, the text's MEASURES and ``quality``, the probability (0 to 1)
    that it is a good text, of every row.

    ``votes`` are rules to use instead of those of ``rules``.  A null text counts
    as empty; texts on which all rules abstain get the share of good texts.
    Repeated rows count each and have equal results.
    """
    votes = votes or rules()

    @F.arrow_udf(T.StructType([T.StructField(name, T.LongType()) for name in MEASURES]))
    def counted(texts: pa.Array) -> pa.Array:
        columns = np.array([measured(t) for t in texts.to_pylist()], np.int64).reshape(-1, len(MEASURES)).T
        return pa.StructArray.from_arrays([pa.array(c) for c in columns], list(MEASURES))

    rows = staged(docs.select(F.col(doc_id).alias("doc_id"), counted(text).alias("found")).select("doc_id", "found.*"), "text-measures")
    names = [f"vote_{i}" for i in range(len(votes))]
    cast = rows.select(*[vote.alias(name) for name, vote in zip(names, votes.values())]).groupBy(*names).count().collect()
    table = np.array([tuple(r) for r in cast], np.int64).reshape(-1, len(names) + 1)
    known = estimate(table[:, :-1], table[:, -1])
    odds = F.lit(float(np.log(known.good / (1 - known.good))))
    for vote, evidence in zip(votes.values(), known.evidence().tolist()):
        odds = odds + F.when(vote == GOOD, evidence[GOOD]).when(vote == BAD, evidence[BAD]).otherwise(0.0)
    return rows.withColumn("quality", 1 / (1 + F.exp(-odds)))


def document_quality(spark, root: str) -> DataFrame:
    """Which documents are good enough to learn from.  Short ones and those made
    of repeated phrases fail at once; the rules' votes decide on the others."""
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    return judged(read(spark, root, "documents")).withColumn("base_failed", failed).select(
        "doc_id", *MEASURES[:5], "base_failed", (~F.col("base_failed") & (F.col("quality") >= 0.5)).alias("kept"), "quality")
