"""SentencePiece encoding that keeps every piece's place in the source text.

Normalisation walks the model's compiled character map, always taking the
longest key that starts at the current character, and records for each
normalised byte the source byte it came from.  Pieces tile the normalised
text, so the cumulative piece lengths, looked up in that alignment, give each
piece's span of source bytes.

Ids come from the sentencepiece library.  Where the vocabulary has no piece
that runs across the start of a word, words are encoded once and remembered.
"""

from __future__ import annotations

import os
import re
import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SPACE = "▁"
DEFAULT_MODEL = "piece_bpe_32k.model"
#: Words that a Python worker remembers before it starts afresh.
REMEMBERED_WORDS = 400_000
#: Texts handled together.
BATCH = 500
SPANNED = T.StructType([T.StructField(name, T.ArrayType(T.IntegerType())) for name in ("ids", "starts", "ends")])


def read_model(path: str | None = None) -> bytes:
    """A model file's bytes; by default the 32k BPE model in TOKENIZER_DIR.
    They travel to the executors with the task, which need no such file."""
    with open(path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_MODEL), "rb") as f:
        return f.read()


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Field numbers and values of a serialised protocol-buffer message."""
    at = 0

    def varint() -> int:
        nonlocal at
        value = shift = 0
        while True:
            byte = message[at]
            at += 1
            value |= (byte & 127) << shift
            shift += 7
            if byte < 128:
                return value

    while at < len(message):
        tag = varint()
        if tag & 7 == 0:
            yield tag >> 3, varint()
            continue
        size = varint() if tag & 7 == 2 else {1: 8, 5: 4}[tag & 7]
        yield tag >> 3, message[at:at + size]
        at += size


class Normaliser:
    """The model's text normalisation, with source alignment.

    ``spec`` is the normaliser part of a model: the compiled map (field 2),
    whether a space goes first (3), whether surplus spaces go (4) and whether
    spaces become visible (5).
    """

    def __init__(self, spec: bytes):
        fields = dict(_fields(spec))
        compiled = fields.get(2) or b""
        self.space_first = bool(fields.get(3, 1))
        self.strip = bool(fields.get(4, 1))
        self.space = (SPACE if fields.get(5, 1) else " ").encode()
        size = struct.unpack_from("<I", compiled)[0] if compiled else 0
        self.units = struct.unpack_from(f"<{size // 4}I", compiled, 4) if compiled else ()
        self.targets = compiled[4 + size:]
        self.firsts = frozenset(b for b in range(256) if self._step(0, b)) if self.units else frozenset()

    def _step(self, node: int, byte: int) -> int:
        """The map node reached from ``node`` by ``byte``; 0 if there is none."""
        unit = self.units[node]
        child = node ^ ((unit >> 10) << ((unit & 512) >> 6)) ^ byte
        return child if child < len(self.units) and self.units[child] & 0x800000FF == byte else 0

    def _longest(self, raw: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest key of the map at ``at``."""
        node, found = 0, None
        for i in range(at, len(raw)):
            node = self._step(node, raw[i])
            if not node:
                break
            unit = self.units[node]
            if unit >> 8 & 1:
                start = self.units[node ^ ((unit >> 10) << ((unit & 512) >> 6))] & 0x7FFFFFFF
                found = i + 1 - at, self.targets[start:self.targets.index(0, start)]
        return found

    def __call__(self, text: str) -> tuple[bytes, np.ndarray]:
        """The normalised bytes, and for each of them, and for the end, the
        source byte where its character starts."""
        raw = text.encode()
        codes = np.frombuffer(raw, np.uint8)
        source = np.arange(len(raw) + 1, dtype=np.int64)
        if not self.firsts.isdisjoint(raw):
            parts, starts, at = [], [], 0
            while at < len(raw):
                wide = 1 + (raw[at] >= 0xC0) + (raw[at] >= 0xE0) + (raw[at] >= 0xF0)
                size, target = raw[at] in self.firsts and self._longest(raw, at) or (wide, raw[at:at + wide])
                parts.append(target)
                starts += [at] * len(target)
                at += size
            codes = np.frombuffer(b"".join(parts), np.uint8)
            source = np.array([*starts, len(raw)], np.int64)
        if self.strip and len(codes):
            blank = codes == 32
            keep = ~(blank & np.concatenate([[True], blank[:-1]]))
            last = np.flatnonzero(~blank)[-1] + 1 if not blank.all() else 0
            keep[last:] = False
            codes, source = codes[keep], np.append(source[:-1][keep], source[last] if last < len(codes) else source[-1])
        if not len(codes):
            return b"", source[-1:]
        if self.space_first:
            codes, source = np.concatenate([[np.uint8(32)], codes]), np.concatenate([source[:1], source])
        if len(self.space) > 1:
            source = np.append(np.repeat(source[:-1], np.where(codes == 32, len(self.space), 1)), source[-1])
        return codes.tobytes().replace(b" ", self.space), source


class Encoder:
    """Encodes texts with one model."""

    def __init__(self, model: bytes):
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        spec = next((v for k, v in _fields(model) if k == 3), b"")
        self.normalise = Normaliser(spec)
        pieces = [self.library.id_to_piece(i) for i in range(self.library.get_piece_size())]
        control = [self.library.is_control(i) or self.library.is_unknown(i) for i in range(len(pieces))]
        if not any(map(self.library.is_byte, range(len(pieces)))):
            raise ValueError("the model must spell unknown characters as bytes")
        self.sizes = np.array([0 if c else 1 if self.library.is_byte(i) else len(p.encode())
                               for i, (p, c) in enumerate(zip(pieces, control))])
        plain = not self.normalise.units and not self.normalise.strip and self.normalise.space_first
        self.by_word = plain and len(self.library.encode("\n")) == 2 and not any(
            re.search(f"[^{SPACE}]{SPACE}|\n", p) for p in pieces)
        self.line_break = self.library.encode("\n")[-1]
        #: Packed ids of words, each with the spaces before it.
        self.known = {"\n": np.array([self.line_break], np.int32).tobytes()}
        self.words = re.compile(r" +[^ \n]*|\n|[^ \n]+").findall

    def ids(self, text: str) -> np.ndarray:
        if not text:
            return np.empty(0, np.int32)
        if not self.by_word or SPACE in text:
            return np.array(self.library.encode(text), np.int32)
        words = self.words(" " + text)
        if new := set(words).difference(self.known):
            if len(self.known) > REMEMBERED_WORDS:
                self.known = {"\n": self.known["\n"]}
                new = set(words).difference(self.known)
            # One call encodes all new words, each on a line of its own.
            lines = np.array(self.library.encode("\n" + "\n".join(new)), np.int32)
            breaks = np.append(np.flatnonzero(lines == self.line_break), len(lines)).tolist()
            packed = lines.tobytes()
            self.known.update((w, packed[4 * a + 4:4 * b]) for w, a, b in zip(new, breaks[:-1], breaks[1:]))
        return np.frombuffer(b"".join(map(self.known.__getitem__, words)), np.int32)

    def spans(self, text: str, ids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """First and end source byte of each piece."""
        _, source = self.normalise(text)
        ends = np.cumsum(self.sizes[ids])
        return source[ends - self.sizes[ids]], source[ends]


_ENCODERS: dict[int, Encoder] = {}


def _encoder(model: bytes) -> Encoder:
    """One encoder per Python worker and model."""
    key = hash(model)
    if key not in _ENCODERS:
        _ENCODERS[key] = Encoder(model)
    return _ENCODERS[key]


def _small(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Texts in batches whose tokens take little memory."""
    for batch in batches:
        yield from (batch[at:at + BATCH] for at in range(0, len(batch), BATCH))


def encode(docs: DataFrame, model: bytes, text: str = "text", into: str = "pieces") -> DataFrame:
    """Add column ``into``: token ids with the begin and end ids around them,
    and the source bytes [start, end) of each.

    A null text counts as empty and gives the begin and end ids alone; they
    cover no bytes.  Repeated rows are encoded each for itself.  A column that
    is already named ``into`` is replaced; all others stay.
    """

    @F.arrow_udf(SPANNED)
    def pieces(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        encoder = _encoder(model)
        first, last = encoder.library.bos_id(), encoder.library.eos_id()
        for batch in _small(texts):
            columns, counts = ([], [], []), [0]
            for t in batch.to_pylist():
                ids = encoder.ids(t)
                starts, ends = encoder.spans(t, ids)
                size = ends[-1] if len(ends) else 0
                for column, values in zip(columns, ((first, ids, last), (0, starts, size), (0, ends, size))):
                    column.extend((np.array(values[:1], np.int32), values[1].astype(np.int32, copy=False),
                                   np.array(values[2:], np.int32)))
                counts.append(len(ids) + 2)
            offsets = pa.array(np.cumsum(counts), pa.int32())
            yield pa.StructArray.from_arrays(
                [pa.ListArray.from_arrays(offsets, np.concatenate([np.empty(0, np.int32), *c])) for c in columns],
                ["ids", "starts", "ends"])

    return docs.withColumn(into, pieces(F.coalesce(F.col(text), F.lit(""))))


def decode(docs: DataFrame, model: bytes, ids: str = "pieces.ids", into: str = "decoded") -> DataFrame:
    """Add column ``into``: the text that the token ids stand for, as the
    library's decoder spells it.  Null ids give a null text."""

    @F.arrow_udf(T.StringType())
    def texts(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
        library = _encoder(model).library
        for batch in _small(lists):
            values, at = batch.values.to_numpy(), batch.offsets.to_numpy()
            known = batch.is_valid().to_numpy(zero_copy_only=False)
            yield pa.array([library.decode(values[a:b].tolist()) if k else None
                            for a, b, k in zip(at[:-1], at[1:], known)], pa.string())

    return docs.withColumn(into, texts(F.col(ids)))


@F.arrow_udf(T.StringType())
def ids_digest(lists: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """Lower-case hex SHA-256 of token ids as little-endian 32-bit integers."""
    from hashlib import sha256
    for batch in lists:
        values, at = batch.values.to_numpy().astype("<u4", copy=False), batch.offsets.to_numpy()
        yield pa.array([sha256(values[a:b].tobytes()).hexdigest() for a, b in zip(at[:-1], at[1:])], pa.string())


def tokenize_corpus(spark, root: str) -> DataFrame:
    """Every document's token count and digests of its token ids and of the
    text decoded from them, to compare a tokenised corpus with its source."""
    from .tables import read
    model = read_model()
    docs = decode(encode(read(spark, root, "documents"), model), model)
    return docs.select(
        "doc_id", F.size("pieces.ids").cast("long").alias("n_tokens"),
        ids_digest(F.col("pieces.ids")).alias("ids_sha256"), F.sha2(F.col("decoded"), 256).alias("decoded_sha256"),
        F.array_max("pieces.ends").cast("long").alias("n_bytes_covered"))
