"""SentencePiece encoding that keeps track of the original text.

The text is normalised first: at each place the longest entry of the model's
compiled character map is replaced, and every byte written remembers which bytes
it came from.  The pieces of the normalised text then lead back to byte spans of
the original, also where characters were replaced, merged or dropped.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator
from functools import cached_property, lru_cache

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.packing import in_portions
from tillroll.llm.workers import map_arrow

#: How the library writes a space.
SPACE = "▁".encode()
REMEMBERED = 1_000_000


def _fields(message: bytes) -> Iterator[tuple[int, int | bytes]]:
    """Number and value of each field of a protocol buffer message."""
    at = 0

    def number() -> int:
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
        tag = number()
        size = {1: 8, 5: 4}.get(tag & 7)
        if tag & 7 == 0:
            yield tag >> 3, number()
            continue
        size = size or number()
        yield tag >> 3, message[at : at + size]
        at += size


class CharacterMap:
    """The compiled map: a double-array trie of byte strings, and what each is replaced with."""

    def __init__(self, compiled: bytes) -> None:
        size = int.from_bytes(compiled[:4], "little")
        self.units = np.frombuffer(compiled[4 : 4 + size], "<u4").tolist()
        self.texts = compiled[4 + size :]

    def longest(self, text: bytes, at: int) -> tuple[int, bytes] | None:
        """Length and replacement of the longest entry that ``text`` has at ``at``."""
        offset = lambda unit: (unit >> 10) << ((unit & 512) >> 6)
        node, found = offset(self.units[0]), None
        for end in range(at, len(text)):
            node ^= text[end]
            unit = self.units[node]
            if unit & 0x800000FF != text[end]:
                break
            node ^= offset(unit)
            if unit >> 8 & 1:
                found = end + 1 - at, self.units[node] & 0x7FFFFFFF
        if found is None:
            return None
        return found[0], self.texts[found[1] : self.texts.index(b"\0", found[1])]


class Normalizer:
    """Normalises as a model's specification says, and keeps the alignment.  A space stands for the model's space mark."""

    def __init__(self, specification: bytes) -> None:
        fields = dict(_fields(specification))
        self.map = CharacterMap(fields[2]) if fields.get(2) else None
        self.prefix, self.squeeze = bool(fields.get(3, 1)), bool(fields.get(4, 1))

    def __call__(self, text: bytes) -> tuple[bytes, np.ndarray | None]:
        """The normalised text and, for each of its bytes and its end, where that begins in ``text``.

        None instead of an array: only a space was put before the text.
        """
        if not text:
            return b"", np.zeros(1, "int64")
        if self.prefix and not self.map and not self.squeeze and SPACE not in text:
            return b" " + text, None
        out, source, at = bytearray(), [], 0
        while at < len(text):
            hit = self.map.longest(text, at) if self.map else None
            if hit is None:
                first = text[at]
                size = 1 + (first >= 0xC0) + (first >= 0xE0) + (first >= 0xF0)
                hit = size, text[at : at + size]
            new = hit[1].replace(SPACE, b" ")
            if self.squeeze and (not out or out[-1:] == b" "):
                new = new.lstrip(b" ")
            out += new
            source += [at] * len(new)
            at += hit[0]
        if self.squeeze:
            while out[-1:] == b" ":
                at = source.pop()
                out.pop()
        if self.prefix and out:
            out, source = b" " + out, [source[0], *source]
        return bytes(out), np.array([*source, at], "int64")


class Encoded:
    """One encoded text: ``ids``, and ``begins`` and ``ends`` in bytes of the original for each."""

    def __init__(self, encoder: PieceEncoder, ids: np.ndarray, lengths: np.ndarray, source: np.ndarray | None, size: int) -> None:
        self.encoder, self.ids = encoder, ids
        edges = np.concatenate([[0], np.cumsum(lengths)])
        places = np.clip(edges - 1, 0, size) if source is None else source[edges]
        self.begins, self.ends = places[:-1], places[1:]

    @cached_property
    def decoded(self) -> str:
        return self.encoder.library.decode(self.ids.tolist())


class PieceEncoder(dict):
    """Encodes normalised texts with the library, stretch by stretch, each different stretch once.

    Where no piece of the vocabulary joins what stands left and right, a text can
    be cut without changing its pieces: before spaces, and around line ends.
    """

    def __init__(self, model: bytes) -> None:
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        fields = list(_fields(model))
        self.normalize = Normalizer(b"".join(v for k, v in fields if k == 3))
        # The same model without a normaliser of its own: later fields override earlier ones.
        plain = bytes([0x0A, 8]) + b"identity" + bytes([0x12, 0, 0x18, 0, 0x20, 0])
        self.plain = sentencepiece.SentencePieceProcessor(model_proto=model + bytes([0x1A, len(plain)]) + plain)
        pieces = [dict(_fields(v)) for k, v in fields if k == 1]
        texts = [p[1].replace(SPACE, b" ") for p in pieces]
        self.lengths = np.array([1 if p.get(3) == 6 else len(t) for p, t in zip(pieces, texts)], "int64")
        self.unknown = None if any(p.get(3) == 6 for p in pieces) else self.library.unk_id()
        joined = any(b" " in t.lstrip(b" ") for t in texts)
        lines = any(b"\n" in t for t in texts)
        self.cut = re.compile(rb"[\s\S]+" if joined else rb" +[^ ]*|[^ ]+" if lines else rb" +[^ \n]*|\n|[^ \n]+")

    def learn(self, stretches: set[bytes]) -> None:
        if len(self) + len(stretches) > REMEMBERED:
            self.clear()
        new = list(stretches - self.keys())
        for stretch, ids in zip(new, self.plain.encode([s.decode() for s in new], num_threads=1)):
            self[stretch] = np.array(ids, "<i4").tobytes()

    def encode(self, texts: list[bytes]) -> Iterator[Encoded]:
        normal = [self.normalize(t) for t in texts]
        cut = [self.cut.findall(n) for n, _ in normal]
        self.learn(set().union(*cut))
        for text, (changed, source), stretches in zip(texts, normal, cut):
            ids = np.frombuffer(b"".join(map(self.__getitem__, stretches)), "<i4")
            lengths = self.lengths[ids]
            if self.unknown is not None and (ids == self.unknown).any():
                surfaces = [p for s in stretches for p in self.plain.encode(s.decode(), out_type=str)]
                lengths = np.array([len(p.encode().replace(SPACE, b" ")) for p in surfaces], "int64")
            yield Encoded(self, ids, lengths, source, len(text))


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """One for each worker, so that later tasks find the stretches of earlier ones."""
    return PieceEncoder(model)


#: What ``encode_pieces`` returns by default.
SPANS = {
    "ids": ("array<int>", lambda e: e.ids.tolist()),
    "begins": ("array<int>", lambda e: e.begins.tolist()),
    "ends": ("array<int>", lambda e: e.ends.tolist()),
}


def encode_pieces(
    docs: DataFrame, text: Column, carry: list[Column], model: bytes, columns: dict[str, tuple[str, Callable[[Encoded], object]]] = SPANS
) -> DataFrame:
    """``carry`` and ``columns`` for every row: each a type and what to take from the row's ``Encoded`` text.

    ``model`` is the content of a SentencePiece model file.  There are no begin
    or end ids; a null or empty text has no pieces.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)
    light = docs.select(*carry, text.alias("_text"))
    schema = light.drop("_text").select("*", *[F.lit(None).cast(kind).alias(name) for name, (kind, _) in columns.items()]).schema
    takes = [take for _, take in columns.values()]

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        encoder, arrow = _encoder(shared.value), to_arrow_schema(schema)
        for batch in batches:
            for first, texts in in_portions(batch.column(batch.num_columns - 1)):
                rows = [[take(e) for take in takes] for e in encoder.encode(texts)]
                new = [pa.array(c, arrow.field(batch.num_columns - 1 + i).type) for i, c in enumerate(zip(*rows))]
                yield pa.RecordBatch.from_arrays([*(c.slice(first, len(texts)) for c in batch.columns[:-1]), *new], names=arrow.names)

    return map_arrow(light, encode, schema)
