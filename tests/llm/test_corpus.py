"""The corpus operators against brute force, on small rows made up for the
tests: nulls, empty and blank texts, repeated rows, ties and odd characters."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import xxhash
from pyspark.sql import functions as F

from scriptorium.llm import embeddings, exact, language, mixing, repeats, selection, sharding, simhash, tokens, toxicity
from scriptorium.llm.components import connected

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def made_up(n: int = 240) -> list[tuple]:
    rng = random.Random(11)
    words = ["river", "stone", "Cloud", "tree", "ünder", "日本", "a", "of", "the", "x" * 130, "one\ttwo", "\n", " "]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 2, 5, 60, 200]))), rng.choice(["en", "de", None]),
             rng.choice(["a", "a", "a", "b", "ñ", None]), 1) for i in range(n)]
    rows += [(n, None, None, None, None), (n + 1, "", "en", "b", 0), (n + 2, " \t\n", "en", "empty", 3)]
    rows += [(n + 3 + i, rows[5][1] + " " * i, "en", "a", 1) for i in range(20)]
    rows += [(n + 30 + i, rows[7][1].replace("river", "brook", 1), "en", "b", 1) for i in range(5)]
    return rows


@pytest.fixture(scope="module")
def rows():
    return made_up()


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    return spark.createDataFrame([], SCHEMA)


def components(links: dict) -> dict:
    """Smallest member reachable, by walking the links."""
    found = {}
    for node in sorted(links):
        todo = [node]
        while todo:
            if (x := todo.pop()) not in found:
                found[x] = node
                todo += links[x]
    return found


def test_ids_equal_the_library_and_spans_cover_the_text(docs, rows):
    model = tokens.read_model()
    library = sentencepiece.SentencePieceProcessor(model_proto=model)
    texts = {r[0]: r[1] or "" for r in rows}
    found = tokens.decode(tokens.encode(docs, model), model).collect()
    assert len(found) == len(rows)
    for r in found:
        text = texts[r["doc_id"]]
        ids = library.encode(text, add_bos=True, add_eos=True)
        assert r["pieces"]["ids"] == ids and r["decoded"] == library.decode(ids)
        starts, ends = r["pieces"]["starts"], r["pieces"]["ends"]
        assert starts[1:-1] == [0, *ends[1:-2]][:len(ids) - 2] and ends[-1] == len(text.encode())


@pytest.mark.parametrize("strip", [True, False])
def test_normalisation_follows_the_compiled_map(strip):
    library = sentencepiece.SentencePieceNormalizer(rule_name="nmt_nfkc", remove_extra_whitespaces=strip,
                                                    add_dummy_prefix=True, escape_whitespaces=True)
    own = tokens.Normaliser(library.serialized_normalizer_spec())
    rng = random.Random(4)
    for _ in range(500):
        text = "".join(rng.choices(["a", " ", "  ", "ﬁ", "Å", "ﾊﾟ", "①", "\n", "ガ", "😀"], k=rng.randrange(9)))
        want, origins = library.normalize(text, with_offsets=True)
        got, source = own(text)
        assert got.decode() == want
        at = np.cumsum([0, *(len(c.encode()) for c in want)])
        assert [int(source[i]) for i in at[:-1]] == [len(text[:o].encode()) for o in origins[:len(want)]]


def test_exact_copies(docs, rows):
    groups = defaultdict(list)
    for i, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), i))
    want = {i: (min(g)[1], len(g), min(g)[1] == i) for g in groups.values() for _, i in g}
    assert {r[0]: tuple(r[1:4]) for r in exact.duplicates(docs).collect()} == want
    assert sorted(r[0] for r in exact.without_copies(docs).select("doc_id").collect()) == sorted({k for k, *_ in want.values()})


def test_perfect_hash_gives_each_digest_its_own_slot():
    digests = [hashlib.sha256(str(i).encode()).digest() for i in range(3000)]
    found, slots = exact.PerfectHash.build(digests)
    assert sorted(slots) == list(range(3000))
    keys = np.frombuffer(b"".join(digests), np.uint64).reshape(-1, 4)
    assert (found.find(keys) == slots).all() and (found.find(keys + np.uint64(1)) == -1).all()


def slow_fingerprint(text: str | None) -> int:
    words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
    hashes = [xxhash.xxh64_intdigest(b" ".join(words[i:i + 3]), 42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_fingerprints_and_their_groups(docs, rows):
    prints = {i: slow_fingerprint(text) for i, text, *_ in rows}
    groups = components({i: [j for j, q in prints.items() if (p ^ q).bit_count() <= 3] for i, p in prints.items()})
    found = simhash.near_duplicates(docs).collect()
    assert {r[0]: (r[1] % 2**64, r[2]) for r in found} == {i: (prints[i], groups[i]) for i in prints}


@pytest.mark.parametrize("bits", [0, 1, 2, 3])
def test_every_close_pair_of_fingerprints_is_connected(spark, bits):
    rng = random.Random(bits)
    seeds = [rng.getrandbits(64) for _ in range(30)]
    prints = {s ^ sum(1 << b for b in rng.sample(range(64), rng.randrange(5))) for s in seeds for _ in range(8)}
    want = components({p: [q for q in prints if (p ^ q).bit_count() <= bits] for p in prints})
    signed = {p - 2**64 * (p >> 63): p for p in prints}
    edges = simhash.links(spark.createDataFrame([(p,) for p in signed], "print long"), bits).collect()
    links = {p: [] for p in prints}
    for a, b in edges:
        links[signed[a]].append(signed[b])
        links[signed[b]].append(signed[a])
    assert components(links) == want


def test_components_of_a_long_chain_and_a_star(spark):
    edges = [(i, i + 1) for i in range(1, 60)] + [(100, 100 + i) for i in range(50)] + [(7, 7), (None, 3), (2, 1)]
    found = dict(map(tuple, connected(spark.createDataFrame(edges, "src long, dst long")).collect()))
    assert found == {**{i: 1 for i in range(1, 61)}, **{100 + i: 100 for i in range(50)}}


def test_mix_meets_its_targets(docs, rows):
    found = {r["doc_id"]: r for r in mixing.mixed(docs).collect()}
    sizes = {i: len(WORD.findall(text or "")) for i, text, *_ in rows}
    per_source = Counter()
    for i, _, _, source, _ in rows:
        per_source[source] += sizes[i]
    order = sorted(s for s in per_source if s is not None) + [None]
    weight, goal, open_ = {s: (3, 1, 2)[k % 3] for k, s in enumerate(order)}, {}, set(order)
    while open_:
        share = (1.5 * sum(per_source.values()) - sum(goal.values())) / sum(weight[s] for s in open_)
        full = {s for s in open_ if share * weight[s] > 2 * per_source[s]}
        goal |= {s: 2 * per_source[s] if s in full else share * weight[s] for s in full or open_}
        open_ -= full or open_
    taken = Counter()
    for i, _, _, source, _ in rows:
        assert found[i]["mix_target"] == pytest.approx(goal[source]) and found[i]["mix_copies"] <= 2
        taken[source] += found[i]["mix_copies"] * sizes[i]
    assert all(abs(taken[s] - goal[s]) <= 100 for s in order)
    assert mixing.mix(docs).count() == sum(r["mix_copies"] for r in found.values())


def test_shards_have_equal_bytes_and_gapless_slots(docs, rows):
    found = sharding.shard(docs, 4).collect()
    assert len(found) == len(rows)
    shards = defaultdict(list)
    for r in found:
        assert r["size"] == len((r["text"] or "").encode()) + 1
        shards[r["shard"]].append(r)
    largest = max(r["size"] for r in found)
    sizes = [sum(r["size"] for r in s) for s in shards.values()]
    assert max(sizes) - min(sizes) <= 2 * largest
    assert all(sorted(r["slot"] for r in s) == list(range(len(s))) for s in shards.values())


@pytest.mark.parametrize("together", [repeats.BUCKET_ROWS, 200])
def test_repeated_passages(docs, rows, spark, monkeypatch, together):
    monkeypatch.setattr(repeats, "BUCKET_ROWS", together)
    more = [(1000 + i, p, None, None, 0) for i, p in enumerate(["ab" * 90, "x" * 99, "x" * 100, "ab" * 49 + "c" * 120, None])]
    seen, want = set(), {}
    for i, text, *_ in sorted(rows + more, key=lambda r: r[0]):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for a in range(len(raw) - 99):
            gone[a:a + 100] |= raw[a:a + 100] in seen
            seen.add(raw[a:a + 100])
        want[i] = bytes(b for b, g in zip(raw, gone) if not g)
    found = repeats.without_repeats(docs.unionByName(spark.createDataFrame(more, SCHEMA)))
    assert {r["doc_id"]: bytes(r["kept"]) for r in found.collect()} == want


def test_runs_hold_every_suffix_once_across_pieces(monkeypatch):
    monkeypatch.setattr(repeats, "PIECE", 1000)
    text = random.Random(3).randbytes(2500) + b"-" * 1700
    starts, sizes, _, digests = repeats.runs(text)
    assert [a + i for a, n in zip(starts, sizes) for i in range(n)] == list(range(len(text) - repeats.LENGTH + 1))
    assert all(d == xxhash.xxh3_64_intdigest(text[a:a + n + repeats.LENGTH - 1]) for a, n, d in zip(starts, sizes, digests))


@pytest.mark.parametrize("kind, cell_rows", [("double", embeddings.CELL_ROWS), ("float", 9), ("double", 2)])
def test_embedding_links(spark, monkeypatch, kind, cell_rows):
    monkeypatch.setattr(embeddings, "CELL_ROWS", cell_rows)
    rng = np.random.default_rng(1)
    base = rng.standard_normal((40, 19))
    vectors = [(i, (base[i % 40] + rng.standard_normal(19) * 0.2 * (i % 3)).tolist()) for i in range(200)]
    vectors += [(300, vectors[0][1]), (301, None), (302, [0.0] * 19), (303, [float("nan")] * 19), (304, [None, 1.0]),
                (305, []), (306, [2 * x for x in vectors[0][1]]), (307, [1.0]), (308, [3.0])]
    exact = {i: np.array(v, np.float32 if kind == "float" else np.float64).astype(float) for i, v in vectors if i < 301 or i > 305}
    good = {i: v / np.linalg.norm(v) for i, v in exact.items()}
    links = {i: [j for j, b in good.items() if j != i and len(a) == len(b) and a @ b >= 0.95] for i, a in good.items()}
    groups = components(links)
    found = embeddings.linked(spark.createDataFrame(vectors, f"vec_id long, embedding array<{kind}>")).collect()
    assert {tuple(r) for r in found} == {(i, len(links.get(i, [])), groups.get(i, i)) for i, _ in vectors}


def test_language_of_texts_not_learned_from(spark):
    rng = random.Random(8)
    syllables = {"aa": ["ka", "to", "mi"], "bb": ["schr", "ung", "ei"], "cc": ["жи", "до", "ка"]}
    texts = [(" ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(9)), k) for k in syllables for _ in range(60)]
    frame = spark.createDataFrame(texts, "text string, lang string")
    model = language.fit(frame.where(F.crc32("text") % 3 != 0))
    found = frame.withColumn("found", language.identify(F.col("text"), model)).where(F.crc32("text") % 3 == 0).collect()
    assert all(r["found"]["lang"] == r["lang"] and 0 <= r["found"]["score"] <= 1 for r in found) and len(found) > 20
    odd = spark.createDataFrame([(None,), ("",), ("12 ?!",)], "text string")
    assert {tuple(r[0]) for r in odd.select(language.identify(F.col("text"), model)).collect()} == {("und", 0.0)}


def test_languages_of_one_alphabet_are_told_apart(spark):
    rng = random.Random(12)
    syllables = {"aa": ["жи", "до", "ка"], "bb": ["лу", "не", "мя"]}
    texts = [(" ".join("".join(rng.choices(syllables[k], k=3)) for _ in range(9)), k) for k in syllables for _ in range(60)]
    frame = spark.createDataFrame(texts, "text string, lang string")
    model = language.fit(frame.where(F.crc32("text") % 3 != 0))
    found = frame.where(F.crc32("text") % 3 == 0).select("lang", language.identify(F.col("text"), model).alias("found")).collect()
    assert len(found) > 20 and all(r["found"]["lang"] == r["lang"] for r in found)


def test_insults_are_recognised_with_letters_inserted(spark):
    rng = random.Random(9)
    harmless = ["".join(rng.choices("aeionrstlm", k=6)) for _ in range(300)]
    rows = [(" ".join(rng.choices(harmless, k=12) + (["grobian", "wicht"] if i % 3 == 0 else [])), int(i % 3 == 0)) for i in range(300)]
    model = toxicity.fit(spark.createDataFrame(rows, "text string, toxic int"))
    texts = ["a grobian wicht", "a gro-bian wi.cht", " ".join(harmless[:9]), "", None]
    frame = spark.createDataFrame(list(enumerate(texts)), "i int, text string")
    bad, spread, good, blank, null = (r[0] for r in frame.orderBy("i").select(toxicity.toxicity(F.col("text"), model)).collect())
    assert min(bad, spread) > 0.5 > 0.3 > max(good, blank, null)


def test_losses_are_lower_for_the_target_s_kind(spark):
    rows = [(1, "red blue green " * 5, True)] * 9 + [(2, "one two three " * 5, None)] * 20 + [(3, "", False), (4, None, True)]
    found = selection.losses(spark.createDataFrame(rows, "kind int, text string, target boolean")).collect()
    gain = {r["kind"]: r["losses"]["target_loss"] - r["losses"]["background_loss"] for r in found}
    assert len(found) == len(rows) and gain[1] < 0 < gain[2] and gain[3] == gain[4] == 0


@pytest.mark.parametrize("size", [5, selection.CLASSES])
def test_losses_equal_models_counted_without_the_document(docs, rows, size):
    texts = {i: ["", *(text or "").lower().split()] for i, text, *_ in rows}
    counts = Counter(w for t in texts.values() for w in t[1:])
    top = sorted(counts, key=lambda w: (-counts[w], selection._key(w)))[:size - 2]
    classes = {"": "", **{w: w for w in top}}
    aimed, every = (sum(len(t) - 1 for i, t in texts.items() if i % 3 == 0 or whole) for whole in (False, True))

    def loss(own: int, whole: bool) -> float:
        others = [t for i, t in texts.items() if i != own and (whole or i % 3 == 0)]
        pairs = Counter((classes.get(a), classes.get(b)) for t in others for a, b in zip(t, t[1:]))
        words, before, after = Counter(w for t in others for w in t[1:]), Counter(), Counter()
        for (a, b), n in pairs.items():
            before[a] += n
            after[b] += n
        scale, lost = aimed / every if whole else 1, []
        for a, b in zip(texts[own], texts[own][1:]):
            x, y = classes.get(a), classes.get(b)
            share = (scale * after[y] + 0.5) / (scale * sum(after.values()) + 0.5 * size)
            likely = (scale * pairs[x, y] + selection.SMOOTHING * share) / (scale * before[x] + selection.SMOOTHING)
            if y is None:
                likely *= (scale * words[b] + 0.5) / (scale * after[None] + 0.5 * (len(counts) - len(top)))
            lost.append(-np.log(likely))
        return float(np.mean(lost)) if lost else 0.0

    found = selection.losses(docs.withColumn("target", F.col("doc_id") % 3 == 0).withColumn("word", F.lit("mine")), size=size).collect()
    assert len(found) == len(rows) and found[0]["word"] == "mine"
    for r in found[::7]:
        i = r["doc_id"]
        assert tuple(r["losses"]) == pytest.approx((len(texts[i]) - 1, loss(i, False), loss(i, True)), abs=1e-4)


def test_a_random_target_scores_members_and_others_alike(spark):
    """Made-up texts of one kind, a tenth of them drawn as the target."""
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(40_000)]
    rows = [(" ".join(rng.choices(words, k=60)), i % 10 == 0) for i in range(1500)]
    found = selection.losses(spark.createDataFrame(rows, "text string, target boolean"), size=64).collect()
    scores = [[r["losses"]["target_loss"] - r["losses"]["background_loss"] for r in found if r["target"] == member] for member in (True, False)]
    assert abs(np.mean(scores[0]) - np.mean(scores[1])) < 0.2 * np.std(scores[1])


def test_empty_tables(spark, empty):
    model = tokens.read_model()
    unlabelled = empty.withColumn("toxic", F.lit(None).cast("int")).withColumn("target", F.lit(True))
    for frame in (tokens.encode(empty, model), exact.duplicates(empty), simhash.near_duplicates(empty), mixing.mixed(empty),
                  sharding.shard(empty), repeats.without_repeats(empty), language.known_language(empty), selection.losses(unlabelled),
                  empty.select(toxicity.toxicity(F.col("text"), toxicity.fit(unlabelled))),
                  embeddings.linked(spark.createDataFrame([], "vec_id long, embedding array<float>"))):
        assert frame.count() == 0


def test_other_columns_stay_and_results_replace_their_namesakes(docs):
    clashing = docs.select("*", *(F.lit("mine").alias(c) for c in ("size", "slot", "shard", "pieces", "mix_size", "digest", "print", "bucket", "component_id")))
    assert set(clashing.columns) <= set(sharding.shard(clashing).columns)
    assert dict(tokens.encode(clashing, tokens.read_model()).dtypes)["pieces"].startswith("struct")
    assert dict(mixing.mixed(clashing).dtypes)["mix_size"] == "bigint"
    for frame in (exact.without_copies(clashing), simhash.without_near_copies(clashing), mixing.mix(clashing), language.known_language(clashing)):
        assert frame.columns == clashing.columns and frame.count() > 0
