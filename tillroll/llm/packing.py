"""Packing token sequences by bounded-space online best-fit.

Documents become token ids, then pieces of at most the sequence length.  The
pieces are dealt to packing tasks that each fill thousands of sequences.  A task
takes its pieces one by one.  It keeps a fixed number of sequences open and, in
the bits of one integer, which amounts of free space they have; the lowest set bit
at or above a piece's length is the tightest fit.  When nothing fits and all
are open, the fullest closes.
"""

from __future__ import annotations

import json
import os
from array import array
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import regex
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.words import LATIN_END, Remembered, byte_letters
from tillroll.llm.workers import map_arrow
from tillroll.session import materialize

CAPACITY = 4096
OPEN_SEQUENCES = 1024
SEQUENCES_PER_TASK = 16_384
END_ID = 1
#: How the tokenizer has to split words for its ids to be put together from those of their parts.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
PART = regex.compile(SPLIT)


class WordIds:
    """Ids of texts, as 32-bit numbers in bytes, put together from those of their words and of the words' parts.

    A tokenizer that composes characters, lower-cases and splits at white space and
    ``SPLIT`` never joins what lies apart.  Any other gets whole texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.model = self.tokenizer.model
        settings = json.loads(tokenizer_json)
        steps = [(settings["normalizer"] or {}).get("normalizers", []), (settings["pre_tokenizer"] or {}).get("pretokenizers", [])]
        kinds = [[step["type"] for step in part] for part in steps]
        self.in_words = kinds == [["NFC", "Replace", "Lowercase"], ["Split", "ByteLevel"]] and steps[1][0]["pattern"] == {"Regex": SPLIT}
        self.letters = {b: c for c, b in byte_letters().items()}
        self.parts = Remembered(self.encode_part)
        self.words = Remembered(self.encode_word)

    def encode_part(self, part: str) -> bytes:
        if not (part.isascii() and part.isprintable()):
            part = part.encode().decode("latin-1").translate(self.letters)
        return array("I", [t.id for t in self.model.tokenize(part)]).tobytes()

    def encode_word(self, word: bytes) -> bytes:
        text = word.decode()
        if text.isascii() and text.isalpha() and text.islower():
            return self.parts[text]
        lower = text.lower()
        # Characters beyond may be composed or counted as letters differently; added tokens are written in these marks.
        if max(lower) < LATIN_END and "<|" not in text:
            return b"".join([self.parts[p] for p in PART.findall(lower)])
        return self.encode_text(text)

    def encode_text(self, text: str) -> bytes:
        return array("I", self.tokenizer.encode(text, add_special_tokens=False).ids).tobytes()

    def ids(self, texts: list[bytes]) -> Iterator[bytes]:
        """The ids of each text."""
        for text in texts:
            if not self.in_words:
                yield self.encode_text(text.decode())
                continue
            # Lower case first means fewer different words, but would change added tokens.
            lowered = text if b"<|" in text else text.lower()
            yield b"".join(map(self.words.__getitem__, lowered.split()))


@lru_cache(maxsize=1)
def _word_ids(tokenizer_json: str) -> WordIds:
    return WordIds(tokenizer_json)


def in_portions(texts: pa.Array, most: int = 2_000_000) -> Iterator[tuple[int, list[bytes]]]:
    """Runs of texts of about ``most`` bytes, as (first row, texts); null counts as empty."""
    start, held, out = 0, 0, []
    for i, text in enumerate(texts.cast(pa.binary())):
        value = text.as_py() or b""
        out.append(value)
        held += len(value)
        if held >= most:
            yield start, out
            start, held, out = i + 1, 0, []
    if out:
        yield start, out


def tokenize_pieces(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str, capacity: int = CAPACITY
) -> DataFrame:
    """(doc_id, piece, start, length, ids): the ids of each text and an end id, cut into pieces of ``capacity``.

    ``ids`` is binary, little-endian 32-bit.  A null or empty text has the end id alone.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    end = array("I", [END_ID]).tobytes()
    schema = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _word_ids(shared.value)
        for batch in batches:
            doc_ids = batch.column(0).to_pylist()
            for first, texts in in_portions(batch.column(1)):
                out = defaultdict(list)
                for doc_id, ids in zip(doc_ids[first:], words.ids(texts)):
                    ids += end
                    for piece, at in enumerate(range(0, len(ids), 4 * capacity)):
                        part = ids[at : at + 4 * capacity]
                        for name, value in zip(("doc_id", "piece", "start", "length", "ids"), (doc_id, piece, at // 4, len(part) // 4, part)):
                            out[name].append(value)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(out["doc_id"], pa.int64()), pa.array(out["piece"], pa.int32()), pa.array(out["start"], pa.int64()), pa.array(out["length"], pa.int64()), pa.array(out["ids"], pa.binary())],
                    names=["doc_id", "piece", "start", "length", "ids"],
                )

    light = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).alias("text"))
    return map_arrow(light, encode, schema)


class BestFit:
    """Sequences being filled: at most ``most_open`` at a time."""

    def __init__(self, capacity: int, most_open: int) -> None:
        self.capacity, self.most_open = capacity, most_open
        self.space = 0  # bit n: an open sequence has n free places
        self.having: dict[int, list[int]] = defaultdict(list)
        self.open = self.made = 0

    def _take(self, free: int) -> int:
        sequence = self.having[free].pop()
        if not self.having[free]:
            self.space ^= 1 << free
        self.open -= 1
        return sequence

    def place(self, length: int) -> tuple[int, int]:
        """The sequence for a piece of ``length`` and the offset there."""
        fitting = self.space >> length
        if fitting:
            free = length + (fitting & -fitting).bit_length() - 1
            sequence = self._take(free)
        else:
            if self.open == self.most_open:
                self._take((self.space & -self.space).bit_length() - 1)
            sequence, free = self.made, self.capacity
            self.made += 1
        left = free - length
        if left:
            self.having[left].append(sequence)
            self.space |= 1 << left
            self.open += 1
        return sequence, self.capacity - free


def pack(pieces: DataFrame, length_col: str = "length", capacity: int = CAPACITY, most_open: int = OPEN_SEQUENCES) -> DataFrame:
    """``pieces`` with ``sequence_id`` and ``offset``: where each goes, so that no sequence exceeds ``capacity``.

    ``pieces`` is read twice, so it should be stored.  Lengths are from 1 to
    ``capacity``.  They come in the order of their hashes, so short ones arrive all
    along and fill what long ones leave while that is still open.
    The number of tasks follows the total length: each has thousands of sequences
    to fill, and at most its last few stay part empty.
    """
    total = pieces.agg(F.sum(length_col)).first()[0] or 0
    tasks = total // (capacity * SEQUENCES_PER_TASK) + 1
    at = pieces.columns.index(length_col)
    schema = pieces.select("*", F.lit(0).cast("bigint").alias("sequence_id"), F.lit(0).cast("bigint").alias("offset")).schema

    def fill(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fit, base = BestFit(capacity, most_open), TaskContext.get().partitionId() << 32
        for batch in batches:
            places = np.array([fit.place(n) for n in batch.column(at).to_pylist()], "int64").reshape(-1, 2)
            columns = [*batch.columns, pa.array(places[:, 0] + base), pa.array(places[:, 1])]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema])

    spread = F.xxhash64(*[F.crc32(name) if kind == "binary" else name for name, kind in pieces.dtypes])
    dealt = pieces.repartition(tasks, spread).sortWithinPartitions(spread)
    return map_arrow(dealt, fill, schema)


def pack_documents(
    docs: DataFrame, id_col: str, text_col: str, tokenizer_json: str, capacity: int = CAPACITY, kept: Column | None = None
) -> DataFrame:
    """The packed pieces of ``docs``: (doc_id, piece, start, length, ids, sequence_id, offset).

    The ids of a sequence's pieces, in the order of their offsets, are the sequence.  ``kept`` is what to carry in
    place of ``ids`` where less will do, such as their checksum; ids take far more disk.
    """
    pieces = tokenize_pieces(docs, id_col, text_col, tokenizer_json, capacity)
    pieces = pieces.select("doc_id", "piece", "start", "length", "ids" if kept is None else kept)
    return pack(materialize(pieces), capacity=capacity)
