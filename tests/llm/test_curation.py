"""Quality rules, the corpus manifest and centroid clustering against brute
force, on small rows made up for the tests."""

from __future__ import annotations

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from scriptorium.llm import centroids, manifest, quality

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up() -> list[tuple]:
    """Prose, junk of several kinds, and odd rows."""
    rng = random.Random(5)
    words = ["river", "the", "of", "a", "stone", "clouds", "under", "and", "walked", "über", "in", "garden", "slowly", "it"]

    def prose(n: int) -> str:
        found = "".join(rng.choice(words) + rng.choice([" ", " ", " ", " ", ", ", ".\n"]) for _ in range(n))
        return found + " ".join(f"w{rng.randrange(10**6)}" for _ in range(n // 2)) + "."

    texts = [prose(rng.choice([70, 200])) for _ in range(150)]
    texts += [prose(80).upper().replace(" ", "!! ") for _ in range(10)] + [prose(80).replace(" ", "### ") for _ in range(10)]
    texts += ["cheap offers today\n" * 40, "x" * 3_000_000 + " y", "a b c a b c d", "one\ntwo\none\n\n \n \none", "", None, " \n", "日本 語 x", texts[0], texts[0]]
    return [(i, t, rng.choice(["en", None]), rng.choice(["big", "big", "big", "ß", "z", "", None]), None if i % 9 == 0 else i)
            for i, t in enumerate(texts)]


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


def test_measures_equal_a_plain_count(docs, rows):
    found = {r["doc_id"]: tuple(r)[1:6] for r in quality.judged(docs).collect()}
    for i, text, *_ in rows:
        words, lines = WORD.findall(text or ""), [x for x in (text or "").split("\n") if WORD.search(x)]
        windows = [tuple(words[a:a + 3]) for a in range(len(words) - 2)]
        times = Counter(windows)
        covered = {a + b for a, w in enumerate(windows) if times[w] > 1 for b in range(3)}
        assert found[i] == (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))


def test_junk_is_told_from_prose_without_labels(docs):
    found = {r["doc_id"]: r["quality"] for r in quality.judged(docs).collect()}
    assert all(found[i] > 0.9 for i in range(150)) and all(found[i] < 0.1 for i in range(150, 171))
    assert all(0 <= q <= 1 for q in found.values())


def test_estimated_accuracies_are_those_that_made_the_votes():
    rng = np.random.default_rng(2)
    good, right = rng.random(40_000) < 0.7, np.array([0.95, 0.9, 0.8, 0.7, 0.6])
    votes = np.where(rng.random((40_000, 5)) < right, good[:, None], ~good[:, None]).astype(int)
    votes[rng.random(votes.shape) < 0.2] = quality.ABSTAINS
    patterns, texts = np.unique(votes, axis=0, return_counts=True)
    found = quality.estimate(patterns, texts)
    assert found.good == pytest.approx(0.7, abs=0.03) and found.accuracy() == pytest.approx(right, abs=0.03)


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def tree(leaves: list[str]) -> list[list[str]]:
    levels = [leaves]
    while len(levels[-1]) > 1:
        levels.append([digest(*levels[-1][i:i + 3]) for i in range(0, len(levels[-1]), 3)])
    return levels


@pytest.mark.parametrize("sizes", [(manifest.PARTITION_LEAVES, manifest.PART_LEVELS), (7, 1), (20, 2)])
def test_proofs_lead_to_the_root(docs, rows, monkeypatch, sizes):
    monkeypatch.setattr(manifest, "PARTITION_LEAVES", sizes[0])
    monkeypatch.setattr(manifest, "PART_LEVELS", sizes[1])
    by_source = defaultdict(list)
    for i, text, lang, source, n in rows:
        fields = ["-" if x is None else f"{len(str(x).encode())}:{x}" for x in (i, source, lang, n, text)]
        by_source[source].append((i, digest(*fields)))
    order = sorted(by_source, key=lambda s: (s is not None, (s or "").encode()))
    trees = [tree([leaf for _, leaf in by_source[s]]) for s in order]
    top = tree([t[-1][0] for t in trees])
    leaves = docs.select("*", manifest.leaf(*map(F.col, manifest.FIELDS)).alias("leaf"), F.lit("mine").alias("root"), F.lit(1).alias("place"))
    found = manifest.proven(leaves).withColumn("folded", manifest.folded(F.col("leaf"), F.col("siblings"), F.col("turns"))) \
        .withColumn("wrong", manifest.folded(F.sha2("leaf", 256), F.col("siblings"), F.col("turns")))
    found = {r["doc_id"]: r for r in found.collect()}
    assert len(found) == len(rows) and found[3]["place"] == 1
    for at, source in enumerate(order):
        for place, (i, leaf) in enumerate(by_source[source]):
            siblings = []
            for levels, own in ((trees[at], place), (top, at)):
                for level in levels[:-1]:
                    siblings += [x for k, x in enumerate(level[own // 3 * 3:own // 3 * 3 + 3]) if k != own % 3]
                    own //= 3
            r = found[i]
            assert (r["leaf"], r["subroot"], r["root"], r["siblings"]) == (leaf, trees[at][-1][0], top[-1][0], "".join(siblings))
            assert r["folded"] == r["root"] != r["wrong"]


def test_a_partition_fetches_only_what_it_cannot_compute():
    assert manifest.missing({0: set(range(9))}, {0: 9}, 1) == set()
    assert manifest.missing({0: {0, 1}}, {0: 7}, 2) == {(0, 0, 2), (0, 1, 1), (0, 1, 2), (manifest.TOP, 0, 1)}


def test_a_single_document_is_its_own_root(spark):
    one = spark.createDataFrame([(None, None, "ab")], "source string, doc_id long, leaf string")
    assert tuple(manifest.proven(one).collect()[0]) == (None, None, "ab", "ab", "ab", "", "")


def test_clusters_equal_a_plain_version(spark):
    rng = np.random.default_rng(4)
    vectors = [(i, (rng.standard_normal(6) + 3 * (i % 5)).tolist()) for i in range(300)]
    vectors += [(400 + i, vectors[7][1]) for i in range(200)] + [(700, None), (701, [1.0] * 5), (702, [float("nan")] * 6), (703, [None] * 6), (704, [])]
    usable = {i: [math.floor(1024 * x) for x in v] for i, v in vectors if i < 700}
    places = np.array([usable[i] for i in sorted(usable, key=lambda i: digest(f"3:{i}"))[:4]])
    points = np.array(list(usable.values()))
    for turn in range(6):
        apart = ((points[:, None] - places) ** 2).sum(2)
        own = apart.argmin(1)
        if turn < 5:
            places = np.array([points[own == k].sum(0) // (own == k).sum() if (own == k).any() else places[k] for k in range(4)])
    apart = apart.min(1)
    found = centroids.clustered(spark.createDataFrame(vectors, "vec_id long, embedding array<double>").withColumn("cluster", F.lit("x")), 4, 5, 6)
    assert {r["vec_id"]: (r["cluster"], r["distance"], r["cluster_inertia"], r["inertia"], r["centroid"]) for r in found.collect()} == {
        i: (k, d, apart[own == k].sum(), apart.sum(), places[k].tolist()) for i, k, d in zip(usable, own, apart)}


def test_fewer_vectors_than_clusters_and_huge_components(spark):
    found = centroids.clustered(spark.createDataFrame([(1, [1e30, 0.0]), (2, [-1e30, 0.0])], "vec_id long, embedding array<double>"), dims=2)
    assert sorted((r["distance"], r["centroid"][0]) for r in found.collect()) == [(0, -centroids.LARGEST), (0, centroids.LARGEST)]


def test_empty_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    vectors = spark.createDataFrame([], "vec_id long, embedding array<float>")
    for frame in (quality.judged(empty), manifest.proven(empty.withColumn("leaf", F.col("text"))), centroids.clustered(vectors)):
        assert frame.count() == 0


@pytest.mark.parametrize("job, columns", [
    (quality.document_quality, "doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words base_failed kept"),
    (manifest.tamper_report, "doc_id leaf subroot root proof_sha256 folded_root verified"),
    (centroids.embedding_clusters, "vec_id cluster distance cluster_inertia inertia centroid_sha256")])
def test_reports_over_stored_tables(spark, tmp_path, docs, job, columns):
    docs.write.parquet(f"{tmp_path}/documents.parquet")
    spark.range(20).selectExpr("id AS vec_id", "transform(sequence(1, 64), x -> cast(x * id AS float)) AS embedding").write.parquet(f"{tmp_path}/embeddings.parquet")
    found = job(spark, str(tmp_path))
    assert found.columns[:len(columns.split())] == columns.split() and found.count() in (docs.count(), 20)
    if "verified" in found.columns:
        broken = {r["doc_id"] for r in found.where("not verified").collect()}
        assert broken == {r["doc_id"] for r in docs.where("crc32(cast(cast(doc_id AS string) AS binary)) % 2 = 0 AND contains(text, '\n')").collect()}
