"""Language identification with a blended-spectrum string kernel.

The kernel of two texts counts the character n-grams, of one to three
characters, that both hold, each once however often it occurs, and divides by
the norms.  A Nyström approximation maps a text to its kernel values with a
few hundred landmark texts; one ridge regression per language is fitted on
those.  As the kernel is linear in the presence vector, landmarks and
coefficients fold into one weight per n-gram and language, and a batch of
texts is scored by one product of its (sparse) presence matrix and the weights.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tables import held_out, read

UNKNOWN = "und"
#: Rows per language that the classifier learns from, and of those, landmarks.
TRAINING_ROWS, LANDMARKS = 1000, 60
RIDGE = 0.01
PREDICTION = T.StructType([T.StructField("lang", T.StringType()), T.StructField("score", T.DoubleType())])


def grams(text: str) -> np.ndarray:
    """The distinct n-grams of a text as numbers: 21 bits a character hold every
    code point, so different n-grams never share a number."""
    codes = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    padded = np.concatenate([[0, 0], codes]).astype(np.int64)
    triples = np.unique(padded[:-2] << 42 | padded[1:-1] << 21 | padded[2:])
    # A gram that starts with 0 is a shorter one, or stands at the text's start.
    return np.unique(np.concatenate([triples, triples & (1 << 42) - 1, triples & (1 << 21) - 1]))


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    vocabulary: np.ndarray  # the landmarks' n-grams, ascending
    weights: np.ndarray     # n-gram by language
    constants: np.ndarray   # by language, added once a text

    def score(self, found: list[np.ndarray]) -> np.ndarray:
        """Texts by languages: the regressions' values, 1 for a sure member."""
        out = np.zeros((len(found), len(self.languages)))
        if not found or not len(self.vocabulary):
            return out
        every = np.concatenate(found)
        text = np.repeat(np.arange(len(found)), [len(x) for x in found])
        at = np.minimum(np.searchsorted(self.vocabulary, every), len(self.vocabulary) - 1)
        known = self.vocabulary[at] == every
        at, text = at[known], text[known]
        for k in range(len(self.languages)):
            out[:, k] = np.bincount(text, self.weights[at, k], len(found))
        return (out + self.constants) / np.sqrt([[max(len(x), 1)] for x in found])


def _kernel(found: list[np.ndarray], vocabulary: np.ndarray) -> np.ndarray:
    """Presence of the vocabulary's n-grams in texts, scaled to unit kernel norm."""
    rows = np.zeros((len(found), len(vocabulary)), np.float32)
    for row, x in zip(rows, found):
        row[np.searchsorted(vocabulary, x[np.isin(x, vocabulary, assume_unique=True)])] = 1 / np.sqrt(max(len(x), 1))
    return rows


def fit(examples: DataFrame, text: str = "text", lang: str = "lang") -> LanguageModel:
    """Learn from labelled texts; rows without a language or a text are left out.

    About TRAINING_ROWS rows of each language are drawn by a hash of the text,
    and only their n-grams reach the driver.
    """
    rows = examples.where(F.col(lang).isNotNull() & F.col(text).isNotNull()) \
        .select(F.col(text).alias("text"), F.col(lang).alias("lang"))
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return LanguageModel([], np.empty(0, np.int64), np.empty((0, 0)), np.empty(0))

    @F.arrow_udf(T.BinaryType())
    def packed(texts: pa.Array) -> pa.Array:
        return pa.array([grams(t).tobytes() for t in texts.to_pylist()], pa.binary())

    share = F.create_map(*[F.lit(x) for l in languages for x in (l, min(1.0, TRAINING_ROWS / counts[l]))])
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    sample = rows.where(draw < share[F.col("lang")]).select("lang", packed("text").alias("grams"), draw.alias("draw")) \
        .toPandas().sort_values(["draw", "lang", "grams"])
    found = [np.frombuffer(x, np.int64) for x in sample["grams"]]
    marks = np.flatnonzero(sample.groupby("lang").cumcount().to_numpy() < LANDMARKS)
    vocabulary = np.unique(np.concatenate([found[i] for i in marks]))
    basis = _kernel([found[i] for i in marks], vocabulary)
    values, vectors = np.linalg.eigh((basis @ basis.T).astype(np.float64))
    keep = values > 1e-6 * values[-1]
    root = vectors[:, keep] / np.sqrt(values[keep])
    mapped = np.concatenate([_kernel(found[i:i + 256], vocabulary) @ basis.T for i in range(0, len(found), 256)]) @ root
    mapped = np.column_stack([mapped, [1 / np.sqrt(max(len(x), 1)) for x in found]])
    wanted = (sample["lang"].to_numpy()[:, None] == np.array(languages)).astype(float)
    balance = (1 / wanted.sum(0))[wanted.argmax(1)][:, None] * len(found) / len(languages)
    solved = np.linalg.solve(mapped.T @ (balance * mapped) + RIDGE * np.eye(mapped.shape[1]), mapped.T @ (balance * wanted))
    return LanguageModel(languages, vocabulary, basis.T @ (root @ solved[:-1]), solved[-1])


def identify(text: Column, model: LanguageModel) -> Column:
    """A struct of ``lang``, the likeliest language, and ``score``, its share of
    the positive scores (0 to 1).  The language of a null text, of one without
    any letter, and of every text when the model knows no language is ``und``,
    with score 0."""

    @F.arrow_udf(PREDICTION)
    def predicted(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in texts:
            names, scores = [], []
            for at in range(0, len(batch), 512):
                part = batch[at:at + 512].to_pylist()
                letters = [bool(model.languages) and any(map(str.isalpha, t or "")) for t in part]
                found = np.maximum(model.score([grams(t if ok else "") for t, ok in zip(part, letters)]), 1e-9)
                for ok, row in zip(letters, found):
                    names.append(model.languages[row.argmax()] if ok else UNKNOWN)
                    scores.append(float(row.max() / row.sum()) if ok else 0.0)
            yield pa.StructArray.from_arrays([pa.array(names, pa.string()), pa.array(scores, pa.float64())],
                                             ["lang", "score"])

    return predicted(text)


def train_on(docs: DataFrame) -> LanguageModel:
    """A model learned from the documents that are not held out."""
    return fit(docs.where(~held_out(F.col("doc_id"))))


def document_languages(spark, root: str) -> DataFrame:
    """The language of every document, to route it to its language's pipeline,
    and whether the document was kept out of training."""
    docs = read(spark, root, "documents")
    found = identify(F.col("text"), train_on(docs))
    return docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), found.alias("found")) \
        .select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def known_language(docs: DataFrame) -> DataFrame:
    """The documents whose text is in some language.  Those without a text or
    without a letter go; rows and columns otherwise stay as they are."""
    found = identify(F.col("text"), train_on(docs))
    return docs.withColumn("__language", found.getField("lang")).where(F.col("__language") != UNKNOWN).drop("__language")
