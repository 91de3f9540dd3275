"""Passages that several documents share, by content-defined chunking.

A gear hash rolls over each text and cuts wherever it has a certain form.  That
depends on the last 16 bytes alone, so after an insertion the cuts fall in place
again, and a shared passage is cut the same way in every document.  From each cut
a stretch of a few chunks begins, long enough that common phrases alone do not fill
it.  Stretches whose digest occurs in several documents are repeats; those that
touch join up to passages, and the first document that has a stretch keeps it.

A word said over and over has the same few hash values all along, perhaps none of
that form.  There the lowest of them cuts, so such runs too are cut alike.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from tillroll.llm.packing import in_portions
from tillroll.llm.workers import map_arrow
from tillroll.session import materialize

GEAR = np.random.default_rng(7).integers(0, 1 << 16, 256, "uint16")
#: One place in 32 is a cut.
CUT_BITS = 5
CLOSEST = 8
#: Hash values looked back at for one that returns, as a power of two, and the least size of a chunk that ends there.
LOOK_BACK = 5
LEAST_RETURN = 32
#: Words in whole neighbouring chunks that two documents share at least.  Its ends lie in chunks that also hold other text, about
#: fifteen words together, so passages of fifty words and more are far above this.
LEAST_WORDS = 12


def _returns(rolled: np.ndarray) -> np.ndarray:
    """Places whose hash is the lowest of the values just before it, once more."""
    lowest = rolled
    for step in range(LOOK_BACK):
        lowest = np.minimum(lowest[: -(1 << step)], lowest[1 << step :])
    return np.flatnonzero(rolled[1 << LOOK_BACK :] == lowest[:-1]) + (1 << LOOK_BACK) + 1


def cuts(text: bytes) -> np.ndarray:
    """Where the chunks of ``text`` end."""
    rolled = GEAR[np.frombuffer(text, "uint8")]
    for step in (1, 2, 4, 8):
        rolled = rolled.copy()
        rolled[step:] += rolled[:-step] << np.uint16(step)
    found = np.flatnonzero(rolled >> np.uint16(16 - CUT_BITS) == 0) + 1
    # Of cuts close together the first stays; that, too, depends on nearby bytes alone.
    if len(found):
        found = found[np.diff(found, prepend=-CLOSEST) >= CLOSEST]
    returning = _returns(rolled)
    if len(returning):
        firm, kept, last = set(found.tolist()), [], 0
        for at in np.union1d(found, returning).tolist():
            if at in firm or at - last >= LEAST_RETURN:
                kept.append(at)
                last = at
        found = np.array(kept, "int64")
    return found if len(found) and found[-1] == len(text) else np.append(found, len(text))


def _stretches(text: bytes, least_words: int) -> list[np.ndarray]:
    """Digest, start, size, words before and words of each stretch: from a cut to the first one ``least_words`` further on."""
    ends = cuts(text)
    edges = np.concatenate([[0], ends])
    words = np.concatenate([[0], np.cumsum(np.frombuffer(text, "uint8") <= 32)])[edges]
    last = np.searchsorted(words, words[:-1] + least_words)
    last = last[last < len(edges)]
    starts, stops = edges[: len(last)], edges[last]
    digests = np.array([xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), stops.tolist())], "uint64")
    return [digests.view("int64"), starts, stops - starts, words[: len(last)], words[last] - words[: len(last)]]


def stretches(docs: DataFrame, row: Column, text: Column, least_words: int) -> DataFrame:
    """(digest, row, start, size, before, words) for each stretch of every whole text; positions count bytes."""
    schema = "digest bigint, row bigint, start int, size int, before int, words int"
    names = ["digest", "row", "start", "size", "before", "words"]
    kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int32(), pa.int32(), pa.int32()]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, texts in in_portions(batch.column(1)):
                parts = []
                for row, text in zip(batch.column(0).slice(first).to_pylist(), texts):
                    if text:
                        digests, *places = _stretches(text, least_words)
                        parts.append((digests, np.full(len(digests), row), *places))
                if parts:
                    columns = [pa.array(np.concatenate(c), k) for c, k in zip(zip(*parts), kinds)]
                    yield pa.RecordBatch.from_arrays(columns, names=names)

    return map_arrow(docs.select(row.alias("row"), text.alias("text")), cut, schema)


def repeated_passages(docs: DataFrame, id_col: str, text_col: str, least_words: int = LEAST_WORDS) -> DataFrame:
    """(doc_id, start, size, words, kept): each passage that a document shares with another.

    ``start`` and ``size`` count bytes of the UTF-8 text.  ``kept`` is true where
    this document is the one that keeps the text.  A passage whose parts stay in
    different documents is given in parts.  No text is lost when all places that
    are not kept are removed.  Rows repeated in id and text count as one document.
    Null and empty texts have no passages.
    """
    row = F.xxhash64(id_col, text_col)
    cut = stretches(docs, row, F.col(text_col), least_words)
    seen = cut.groupBy("digest").agg(F.min("row").alias("_first"), F.max("row").alias("_last"))
    shared = materialize(seen.filter("_first != _last").select("digest", "_first"))
    hits = cut.join(shared, "digest").dropDuplicates(["row", "start"])
    # A stretch overlaps the next ones; each place goes by the last stretch that begins at or before it.
    place = Window.partitionBy("row").orderBy("start")
    until = lambda start, size: F.least(F.col(start) + F.col(size), F.lead(start).over(place))
    tiles = hits.select(
        "row", "start", until("start", "size").alias("_end"), "before", until("before", "words").alias("_after"), (F.col("_first") == F.col("row")).alias("kept")
    )
    joined = (F.lag("_end").over(place) == F.col("start")) & (F.lag("kept").over(place) == F.col("kept"))
    numbered = tiles.withColumn("_new", F.when(joined, 0).otherwise(1)).withColumn("_part", F.sum("_new").over(place))
    parts = numbered.groupBy("row", "_part", "kept").agg(
        F.min("start").alias("start"),
        (F.max("_end") - F.min("start")).alias("size"),
        (F.max("_after") - F.min("before")).alias("words"),
    )
    ids = docs.select(row.alias("row"), F.col(id_col).alias("doc_id")).distinct()
    return parts.join(ids, "row").select("doc_id", "start", F.col("size").cast("bigint"), F.col("words").cast("bigint"), "kept")
