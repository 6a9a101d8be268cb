"""Toxicity scores from a subsequence string kernel.

Two words are alike as far as they share three-letter subsequences, near ones
weighing more than spread ones, so an insult is still recognised with letters
inserted, left out or swapped for look-alikes.  A support vector machine is
trained on words in their Nyström image, the kernel values with a few hundred
landmark words.  Labels mark whole documents, so the words that made one toxic
are found in turns with the machine: each toxic document stands for its worst
word, each clean one for all of its words.

The kernel is linear in the subsequences, so landmarks and coefficients fold into
one weight per subsequence.  A document's worst words together give its
chance of a toxic label.
"""

from __future__ import annotations

import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from heapq import nlargest

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import held_out, read

#: Labelled documents learned from, of either label, and their words.
TRAINING_ROWS, TRAINING_WORDS, LANDMARKS = 2000, 20_000, 400
DECAY, WINDOW, LETTERS, LONGEST = 0.6, 5, 64, 24
REMEMBERED_WORDS, THRESHOLD = 400_000, 0.3
TURNS, COST, SUSPECT, WORST = 3, 1e-4, 0.7, 3
#: Digits and signs written for letters.
OTHERS, START = 60, 63
LOOK_ALIKES = dict(zip("013457@$!", "oieastasi"))
SPELLED = re.compile(r"(?<!\S)\S(?:[ \t]\S){2,}(?!\S)")
#: Gapped letter triples: offsets of the second and third letter, and weight.
GAPS = [(a, b, DECAY ** (b - 2)) for b in range(2, WINDOW) for a in range(1, b)]


def _letter(code: int) -> int:
    """A letter's class: a to z, then Latin-1's accented ones, then all others
    by their number; 0 for what is no letter."""
    c = chr(code)
    c = LOOK_ALIKES.get(c, c).lower()
    if len(c) > 1 or not c.isalpha():
        return 0
    return ord(c) - 96 if c <= "z" else ord(c) - 196 if 223 <= ord(c) < 256 else OTHERS + code % 3


LETTER = np.array([_letter(c) for c in range(0x250)], np.int32)


def words_of(text: str | None) -> list[str]:
    """The words of a text, and those spelled out letter by letter."""
    text = text or ""
    spelled = [w.replace(" ", "").replace("\t", "") for w in SPELLED.findall(text)]
    return [*text.split(), *spelled]


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word number, subsequence and weight of every gapped triple, each word's
    weights scaled to unit length.  Words longer than LONGEST are taken in
    overlapping parts, whose triples all belong to the word."""
    parts = [(i, w[a:a + LONGEST]) for i, w in enumerate(words) for a in range(0, max(1, len(w) - WINDOW + 1), LONGEST - WINDOW + 1)]
    owner = np.array([i for i, _ in parts], np.int64)
    raw = np.frombuffer("".join(f" {w}".ljust(LONGEST + WINDOW + 1) for _, w in parts).encode("utf-32-le", "replace"), np.uint32)
    codes = np.where(raw < len(LETTER), LETTER[np.minimum(raw, len(LETTER) - 1)], OTHERS + raw % 3).astype(np.int64).reshape(len(parts), -1)
    codes[:, 0] = START
    found = []
    for a, b, weight in GAPS:
        ends = codes.shape[1] - b
        first, second, third = codes[:, :ends], codes[:, a:a + ends], codes[:, b:]
        row, at = np.nonzero((first > 0) & (second > 0) & (third > 0))
        found.append((owner[row], (first[row, at] * LETTERS + second[row, at]) * LETTERS + third[row, at], np.full(len(row), weight)))
    word, triple, weight = map(np.concatenate, zip(*found))
    norm = np.sqrt(np.bincount(word, weight ** 2, len(words)))
    return word, triple, weight / np.maximum(norm, 1e-9)[word] if len(word) else weight


def _image(words: list[str], triples: np.ndarray) -> np.ndarray:
    """Words by the given subsequences, ascending."""
    word, triple, weight = subsequences(words)
    at = np.minimum(np.searchsorted(triples, triple), len(triples) - 1)
    known = triples[at] == triple
    return np.bincount(word[known] * len(triples) + at[known], weight[known], len(words) * len(triples)).reshape(len(words), -1)


def _margins(words: Sequence[str], weights: np.ndarray, power: int = 1) -> np.ndarray:
    """The sum of each word's subsequences' weights, a few thousand words at a time."""
    out = []
    for at in range(0, len(words), 10_000):
        part = words[at:at + 10_000]
        word, triple, weight = subsequences(part)
        out.append(np.bincount(word, weight ** power * weights[triple], len(part)))
    return np.concatenate([np.empty(0), *out])


@dataclass
class ToxicityModel:
    weights: np.ndarray
    curve: np.ndarray  # for each of the worst words, and a constant

    def __post_init__(self):
        self.known: dict[str, float] = {}

    def worst(self, texts: list[str | None]) -> np.ndarray:
        """The highest margins among the different words of each text, 0 at least."""
        split = [words_of(t.lower() if t else t) for t in texts]
        if len(self.known) > REMEMBERED_WORDS:
            self.known = {}
        new = list({w for words in split for w in words if w not in self.known})
        self.known.update(zip(new, _margins(new, self.weights).tolist()))
        return _highest([list(map(self.known.__getitem__, set(words))) for words in split])

    def chance(self, margin: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(margin @ self.curve[:-1] + self.curve[-1], -30, 30)))


def _highest(margins: list[list[float]]) -> np.ndarray:
    return np.maximum(np.array([nlargest(WORST, [*m, *[0.0] * WORST]) for m in margins]).reshape(-1, WORST), 0)


def _machine(x: np.ndarray, y: np.ndarray, share: np.ndarray) -> np.ndarray:
    """Linear support vector machine with squared hinge loss and weighted rows,
    by Newton steps on the rows that lie inside the margin."""
    w = np.zeros(x.shape[1])
    for _ in range(30):
        inside = y * (x @ w) < 1
        a, s = x[inside], share[inside]
        new = np.linalg.solve(a.T @ (s[:, None] * a) + COST * np.eye(len(w)), a.T @ (s * y[inside]))
        if np.abs(new - w).max() < 1e-6:
            break
        w = new
    return w


def _calibrated(margin: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Logistic regression of the labels on the worst words' margins."""
    x = np.column_stack([margin, np.ones(len(margin))])
    b = np.zeros(x.shape[1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ b, -30, 30)))
        b += np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(b)), x.T @ (toxic - p) - 0.1 * b)
    return b


def fit(examples: DataFrame, text: str = "text", toxic: str = "toxic", drawn_from: dict[bool, int] | None = None) -> ToxicityModel:
    """Learn from labelled documents; rows without a label are left out.

    About TRAINING_ROWS documents of each label are drawn by a hash of the text.
    ``drawn_from`` tells how many rows of each label there were if the examples
    are a sample themselves.
    Without both labels every document scores as the only one there is.
    """
    rows = examples.where(F.col(toxic).isNotNull()).select(F.coalesce(text, F.lit("")).alias("text"), (F.col(toxic) == 1).alias("toxic"))
    counts = {r["toxic"]: r["count"] for r in rows.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return ToxicityModel(np.zeros(LETTERS ** 3), np.array([0.0] * WORST + [30.0 if True in counts else -30.0]))
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    limit = F.when(F.col("toxic"), TRAINING_ROWS / counts[True]).otherwise(TRAINING_ROWS / counts[False])

    @F.arrow_udf(T.ArrayType(T.StringType()))
    def split(texts: pa.Array) -> pa.Array:
        return pa.array([sorted(set(words_of(t.lower()))) for t in texts.to_pylist()], pa.list_(pa.string()))

    sample = rows.where(draw < limit).select(split("text").alias("words"), "toxic", draw.alias("draw")).toPandas() \
        .sort_values("draw", kind="stable")
    labels = sample["toxic"].to_numpy(bool)
    numbers: dict[str, int] = {}
    held = [np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64) for words in sample.pop("words")]
    every = list(numbers)

    # At first a word is as suspicious as toxic documents have more of it, and
    # of the subsequences that it is made of.
    frequent = np.stack([np.bincount(np.concatenate([np.empty(0, np.int64), *(w for w, l in zip(held, labels) if l == label)]),
                                     minlength=len(every)) for label in (False, True)])
    odds = [np.log((n + 1) / (n.sum() + len(n))) for n in frequent]
    parts = np.ones((2, LETTERS ** 3))
    for at in range(0, len(every), 10_000):
        word, triple, weight = subsequences(every[at:at + 10_000])
        for part, n in zip(parts, frequent):
            part += np.bincount(triple, weight * n[at + word], len(part))
    parts = np.log(parts / parts.sum(1, keepdims=True))
    margin = _margins(every, parts[1] - parts[0], 2) + odds[1] - odds[0]

    clean = np.flatnonzero(frequent[0] > 0)
    clean = clean[np.argsort(-frequent[0, clean], kind="stable")[:TRAINING_WORDS]]
    rng = np.random.default_rng(3)
    for turn in range(TURNS):
        # A toxic document's suspects come close to its worst word; one that no
        # other toxic document holds proves nothing.
        worst = np.concatenate([np.empty(0, np.int64), *(w[margin[w] >= SUSPECT * max(margin[w].max(), 0)] for w, label in zip(held, labels) if label and len(w))])
        worst = worst[frequent[1, worst] > 1] if (frequent[1, worst] > 1).any() else worst
        bad, times = np.unique(worst, return_counts=True)
        marks = np.unique(np.concatenate([bad[np.argsort(-times, kind="stable")[:LANDMARKS // 2]], rng.choice(clean, min(LANDMARKS // 2, len(clean)), replace=False)]))
        triples = np.unique(subsequences(chosen := [every[i] for i in marks])[1])
        basis = _image(chosen, triples)
        values, vectors = np.linalg.eigh(basis @ basis.T)
        keep = values > 1e-6 * values[-1]
        root = vectors[:, keep] / np.sqrt(values[keep])
        taught = np.concatenate([bad, clean])
        mapped = np.concatenate([_image([every[w] for w in taught[i:i + 500]], triples) @ basis.T for i in range(0, len(taught), 500)]) @ root
        mapped = np.column_stack([mapped, np.ones(len(mapped))])
        y = np.repeat([1.0, -1.0], [len(bad), len(clean)])
        # One wrong word is enough to condemn a document, so each weighs as many
        # documents as hold it.
        share = np.concatenate([times / labels.sum(), frequent[0, clean] / (~labels).sum()])
        solved = _machine(mapped, y, share)
        weights = np.zeros(LETTERS ** 3)
        weights[triples] = basis.T @ (root @ solved[:-1])
        margin = _margins(every, weights) + solved[-1]
    curve = _calibrated(_highest([(margin[w] - solved[-1]).tolist() for w in held]), labels.astype(float))
    # The sample has as many toxic as clean documents; the corpus has not.
    whole = drawn_from or counts
    drawn = [min(counts[label], TRAINING_ROWS) / whole[label] for label in (False, True)]
    curve[-1] += np.log(drawn[0] / drawn[1])
    return ToxicityModel(weights, curve)


def toxicity(text: Column, model: ToxicityModel) -> Column:
    """The chance (0 to 1) that a text is labelled toxic.  Null and empty texts,
    and those without letters, get that of a text whose words are all harmless."""
    @F.arrow_udf(T.DoubleType())
    def scored(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            parts = [model.worst(batch[at:at + 1000].to_pylist()) for at in range(0, len(batch), 1000)]
            yield pa.array(model.chance(np.concatenate([np.empty((0, WORST)), *parts])))

    return scored(text)


def document_toxicity(spark, root: str) -> DataFrame:
    """Every document's chance of being toxic, learned from the labelled ones
    that are not held out."""
    docs = read(spark, root, "documents")
    labels = read(spark, root, "labels").select(F.col("doc_id").alias("__labelled"), "toxic").where(~held_out(F.col("__labelled")))
    labels = labels.where("toxic is not null").withColumn("toxic", F.col("toxic") == 1)
    counts = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    # Ids are drawn before texts are read: about TRAINING_ROWS of each label, few
    # enough to send to where the texts are.
    draw = F.pmod(F.xxhash64("__labelled"), F.lit(1 << 30)) / float(1 << 30)
    drawn = F.broadcast(labels.where(draw < F.when(F.col("toxic"), TRAINING_ROWS / counts.get(True, 1))
                                     .otherwise(TRAINING_ROWS / counts.get(False, 1))))
    examples = docs.join(drawn, docs["doc_id"] == drawn["__labelled"]).select("text", F.col("toxic").cast("int").alias("toxic"))
    model = fit(examples, drawn_from=counts)
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), toxicity(F.col("text"), model).alias("score")) \
        .withColumn("predicted", (F.col("score") >= THRESHOLD).cast("int"))
