"""What the corpus jobs return for a stored table of documents: every digest,
checksum and count against a plain computation, and the pipeline's outcome."""

from __future__ import annotations

import re
import zlib
from hashlib import sha256

import pytest
import sentencepiece

import corpus_pipeline
from scriptorium.llm import exact, language, mixing, repeats, sharding, simhash, tokens, toxicity

from .test_corpus import SCHEMA, WORD, made_up, slow_fingerprint


@pytest.fixture(scope="module")
def texts():
    return {r[0]: r[1] for r in made_up()}


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("corpus"))
    spark.createDataFrame(made_up(), SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(100)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def by_id(frame, columns: str) -> dict:
    assert frame.columns[:len(columns.split())] == columns.split()
    rows = frame.collect()
    found = {r["doc_id"]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_token_digests(spark, root, texts):
    library = sentencepiece.SentencePieceProcessor(model_proto=tokens.read_model())
    found = by_id(tokens.tokenize_corpus(spark, root), "doc_id n_tokens ids_sha256 decoded_sha256")
    assert found.keys() == texts.keys()
    for i, text in texts.items():
        ids = library.encode(text or "", add_bos=True, add_eos=True)
        packed = b"".join(x.to_bytes(4, "little") for x in ids)
        assert tuple(found[i])[1:4] == (len(ids), sha256(packed).hexdigest(), sha256(library.decode(ids).encode()).hexdigest())


def test_digests_of_equal_texts(spark, root, texts):
    found = by_id(exact.document_copies(spark, root), "doc_id keep_id group_size kept text_sha256")
    assert {i: r["text_sha256"] for i, r in found.items()} == {
        i: sha256(re.sub(r"[\x20\x09-\x0D]", "", t or "").encode()).hexdigest() for i, t in texts.items()}
    assert all(found[r["keep_id"]]["text_sha256"] == r["text_sha256"] and r["kept"] == (r["keep_id"] == i) for i, r in found.items())


def test_counts_and_digests_of_what_is_new(spark, root, texts):
    found = by_id(repeats.document_repeats(spark, root), "doc_id n_bytes n_removed n_spans kept_sha256")
    seen = set()
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = bytearray(len(raw))
        for a in range(len(raw) - 99):
            if raw[a:a + 100] in seen:
                gone[a:a + 100] = b"\1" * 100
            seen.add(raw[a:a + 100])
        kept = bytes(b for b, g in zip(raw, gone) if not g)
        assert tuple(found[i])[1:] == (len(raw), sum(gone), len(re.findall(b"\1+", gone)), sha256(kept).hexdigest())


def test_shards_and_checksums(spark, root, texts):
    found = by_id(sharding.document_shards(spark, root), "doc_id size text_crc32 law shard slot grown_shard")
    assert {i: tuple(r)[1:4] for i, r in found.items()} == {
        i: (len((t or "").encode()) + 1, zlib.crc32((t or "").encode()), "bytes") for i, t in texts.items()}
    assert all(0 <= r["shard"] < 8 and r["grown_shard"] is None for r in found.values())


def test_fingerprints_in_hexadecimal(spark, root, texts):
    found = by_id(simhash.document_fingerprints(spark, root), "doc_id fingerprint component_id")
    assert {i: r["fingerprint"] for i, r in found.items()} == {i: f"{slow_fingerprint(t):016x}" for i, t in texts.items()}


def test_words_taken_by_the_mix(spark, root, texts):
    found = by_id(mixing.source_mix(spark, root), "doc_id size source_size target taken")
    assert {i: r["size"] for i, r in found.items()} == {i: len(WORD.findall(t or "")) for i, t in texts.items()}
    assert all(r["taken"] in (0, r["size"], 2 * r["size"]) for r in found.values())


@pytest.mark.parametrize("job, columns", [
    (language.document_languages, "doc_id held_out lang_pred score"), (toxicity.document_toxicity, "doc_id held_out score predicted")])
def test_every_document_is_scored(spark, root, texts, job, columns):
    found = by_id(job(spark, root), columns)
    assert found.keys() == texts.keys() and all(0 <= r["score"] <= 1 for r in found.values())
    assert all(r["held_out"] == (zlib.crc32(str(i).encode()) % 4 == 2) for i, r in found.items())


def test_pipeline_keeps_one_document_of_each_text(spark, root, texts):
    found = corpus_pipeline.run(spark, root).collect()
    kept = {r["doc_id"] for r in found}
    plain = {i: re.sub(r"[\x20\x09-\x0D]", "", t or "") for i, t in texts.items()}
    prints = {i: slow_fingerprint(texts[i]) for i in kept}
    assert kept and all(any(map(str.isalpha, plain[i])) for i in kept)
    assert len({plain[i] for i in kept}) == len(kept)
    assert all(i == j or (p ^ q).bit_count() > 3 for i, p in prints.items() for j, q in prints.items())
    library = sentencepiece.SentencePieceProcessor(model_proto=tokens.read_model())
    assert all(r["pieces"]["ids"] == library.encode(texts[r["doc_id"]], add_bos=True, add_eos=True) for r in found)
