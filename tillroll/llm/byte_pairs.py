"""Byte-pair encoding by a queue of merges, and decoding by the vocabulary's strings.

The symbols of a word form a doubly linked list.  A priority queue holds each pair
of neighbours that the model can merge, by the merge's rank and then its place.
The first pair is merged and its new neighbours join the queue.  An entry whose
symbols have changed since is stale and passed over when it comes up.

Words that occur again are not merged again: a worker remembers the ids of recent ones.
"""

from __future__ import annotations

import json
import re
from array import array
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.packing import in_portions
from tillroll.llm.words import LATIN_END, Remembered, byte_letters
from tillroll.llm.workers import map_arrow

#: Queue entries are a rank above a place, in one number.
PLACE_BITS = 40
PLACE = (1 << PLACE_BITS) - 1


class BytePairs:
    """A byte-level model from the JSON text of its tokenizer file.

    Raises ValueError for files whose settings would need more than is done here.
    """

    def __init__(self, tokenizer_json: str) -> None:
        from tokenizers import Tokenizer

        settings = json.loads(tokenizer_json)
        model, added = settings["model"], settings["added_tokens"]
        splitter = settings["pre_tokenizer"] or {}
        plain = splitter.get("type") == "ByteLevel" and splitter.get("use_regex", True) and not splitter["add_prefix_space"]
        extras = ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "byte_fallback", "ignore_merges")
        if settings["normalizer"] or not plain or any(model.get(e) for e in extras):
            raise ValueError("not a plain byte-level BPE tokenizer")
        if any(t["single_word"] or t["lstrip"] or t["rstrip"] for t in added):
            raise ValueError("added tokens that depend on their surroundings are not supported")
        self.split_any = Tokenizer.from_str(tokenizer_json).pre_tokenizer.pre_tokenize_str
        self.vocabulary: dict[str, int] = model["vocab"]
        # For each left symbol, the ranks of its merges by right symbol.  The row at the end stands for no symbol, -1.
        self.merges: list[dict[int, int]] = [{} for _ in range(max(self.vocabulary.values()) + 2)]
        self.merged: list[int] = []
        for rank, pair in enumerate(model["merges"]):
            left, right = pair.split(" ") if isinstance(pair, str) else pair
            self.merges[self.vocabulary[left]][self.vocabulary[right]] = rank << PLACE_BITS
            self.merged.append(self.vocabulary[left + right])
        self.added = {t["content"]: np.array([t["id"]], "i4").tobytes() for t in added}
        longest_first = sorted(self.added, key=len, reverse=True)
        self.find_added = re.compile("(" + "|".join(map(re.escape, longest_first)) + ")") if added else None
        letters = byte_letters()
        self.letters = {b: c for c, b in letters.items()}
        self.strings = {i: bytes(letters[c] for c in word) for word, i in self.vocabulary.items() if word not in self.added}
        self.strings |= {t["id"]: t["content"].encode() for t in added}
        self.words = Remembered(self.merge)
        self.stretches = Remembered(lambda stretch: self.encode_stretch(" " + stretch))

    def split(self, stretch: str) -> list[str]:
        """The words of a stretch, in byte letters."""
        if max(stretch) < LATIN_END:
            words = [stretch] if stretch.removeprefix(" ").isalpha() else LATIN_WORD.findall(stretch)
            return [w.encode().decode("latin-1").translate(self.letters) for w in words]
        # Which characters of other scripts count as letters depends on the library's Unicode version.
        return [w for w, _ in self.split_any(stretch)]

    def merge(self, word: str) -> bytes:
        """The ids of one word (in byte letters), as 32-bit numbers."""
        symbols = [self.vocabulary[c] for c in word]
        merges, end = self.merges, len(symbols)
        after, before = list(range(1, end + 1)), list(range(-1, end - 1))
        ranks = [merges[a].get(b) for a, b in zip(symbols, symbols[1:])]
        queue = [rank | i for i, rank in enumerate(ranks) if rank is not None]
        heapify(queue)
        while queue:
            entry = heappop(queue)
            at = entry & PLACE
            following = after[at]
            # A symbol merged into the one before it is -1, which no merge has.
            if following == end or merges[symbols[at]].get(symbols[following]) != entry - at:
                continue
            symbols[at] = new = self.merged[entry >> PLACE_BITS]
            symbols[following] = -1
            after[at] = following = after[following]
            if following < end:
                before[following] = at
                rank = merges[new].get(symbols[following])
                if rank is not None:
                    heappush(queue, rank | at)
            previous = before[at]
            if previous >= 0:
                rank = merges[symbols[previous]].get(new)
                if rank is not None:
                    heappush(queue, rank | previous)
        return array("i", [s for s in symbols if s >= 0]).tobytes()

    def encode_stretch(self, stretch: str) -> bytes:
        return b"".join([self.words[w] for w in self.split(stretch)])

    def encode(self, text: str) -> bytes:
        """The ids of a text, as 32-bit numbers."""
        if self.find_added and self.find_added.search(text):
            parts = self.find_added.split(text)
            return b"".join(self.added[p] if i % 2 else self.encode(p) for i, p in enumerate(parts))
        # A word never reaches back over a space that other text follows, so the text can be cut there.
        first, *others = CUT.split(text) if LOOSE_SPACE.search(text) else text.split(" ")
        start = self.encode_stretch(first) if first else b""
        return start + b"".join(map(self.stretches.__getitem__, others))

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; ids that the vocabulary lacks have none, and broken characters become U+FFFD."""
        return b"".join([self.strings.get(i, b"") for i in ids]).decode(errors="replace")


#: How byte-level models split a text into words.
LATIN_WORD = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
LOOSE_SPACE = re.compile(r" (?:\s|\Z)")
CUT = re.compile(r" (?!\s|\Z)")


@lru_cache(maxsize=1)
def _model(tokenizer_json: str) -> BytePairs:
    """One for each worker, so that later tasks find the words of earlier ones."""
    return BytePairs(tokenizer_json)


def encode_texts(docs: DataFrame, text: Column, carry: list[Column], tokenizer_json: str, decoded: bool = False) -> DataFrame:
    """``carry`` and ``ids`` (array<int>) for every row; with ``decoded`` also the text that the ids stand for.

    A null or empty text has no ids.  Strings of added tokens in a text become
    those tokens; none are added before or after it.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer_json)
    light = docs.select(*carry, text.alias("_text"))
    new = {"ids": "array<int>"} | ({"decoded": "string"} if decoded else {})
    schema = light.drop("_text").select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in new.items()]).schema

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            for first, texts in in_portions(batch.column(batch.num_columns - 1)):
                encoded = [model.encode(t.decode()) for t in texts]
                ends = np.cumsum([0, *(len(e) // 4 for e in encoded)], dtype="int32")
                ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(np.frombuffer(b"".join(encoded), "i4")))
                columns = [*(c.slice(first, len(texts)) for c in batch.columns[:-1]), ids]
                if decoded:
                    columns.append(pa.array([model.decode(np.frombuffer(e, "i4").tolist()) for e in encoded], pa.string()))
                yield pa.RecordBatch.from_arrays(columns, names=schema.names)

    return map_arrow(light, encode, schema)


def decode_ids(rows: DataFrame, ids: Column, carry: list[Column], tokenizer_json: str) -> DataFrame:
    """``carry`` and ``decoded`` for every row: the text of its ids (array<int>).  Null or empty ids give an empty text."""
    shared = rows.sparkSession.sparkContext.broadcast(tokenizer_json)
    light = rows.select(*carry, ids.alias("_ids"))
    schema = light.drop("_ids").select("*", F.lit("").alias("decoded")).schema

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model = _model(shared.value)
        for batch in batches:
            texts = [model.decode(i.as_py() or []) for i in batch.column(batch.num_columns - 1)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(texts, pa.string())], names=schema.names)

    return map_arrow(light, decode, schema)
