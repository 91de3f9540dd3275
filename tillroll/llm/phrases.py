"""Phrases whose words belong together, counted with quotient filters.

Words that are common enough get numbers, and texts become strings of numbers, with
gaps for other words and for the ends of pieces.  A phrase is then a pair: its words
but the last, and its words but the first, each of which has a number from the step
before.  So every length needs only pairs of numbers, packed into one, and only
phrases made of common shorter ones are counted at all.

Numbers are looked up in a table that goes to all tasks while it is small.  Beyond
that the texts meet the table in a join, with the same result.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.packing import in_portions
from tillroll.llm.quotient_filter import count_numbers
from tillroll.llm.workers import map_arrow
from tillroll.operators.ordering import with_positions
from tillroll.session import materialize

#: Words (about 100 bytes each in a worker) and phrases (8 bytes) that may go to all tasks.
WORDS_SENT = 500_000
PHRASES_SENT = 4_000_000
#: Different words that a task counts before it passes the counts on.
COUNTED = 500_000
#: Two ids must fit into 62 bits.
LARGEST_TABLE = 1 << 31

#: What ends a piece becomes a full stop, tabs become spaces, A-Z lower case.
ENDS = b".,;:!?\n\x0b\x0c\r"
LETTERS = bytes(range(65, 91))
PLAIN = bytes.maketrans(ENDS + b"\t" + LETTERS, b"." * len(ENDS) + b" " + LETTERS.lower())


def words_of(text: bytes) -> list[bytes]:
    """The words of a text, with a full stop wherever a piece ends."""
    return text.translate(PLAIN).replace(b".", b" . ").split()


def _texts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[str, list[bytes]]]:
    """Language and words of every text."""
    for batch in batches:
        languages = batch.column(0).to_pylist()
        for first, texts in in_portions(batch.column(1)):
            for language, text in zip(languages[first:], texts):
                yield language, words_of(text)


def count_words(texts: DataFrame) -> DataFrame:
    """(lang, word, count) for the words of ``texts`` (lang, text), and a row without a word for all words of a language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def rows() -> pa.RecordBatch:
            found = [(language, word, n) for language, words in counts.items() for word, n in words.items()]
            columns = list(zip(*found)) or [[]] * 3
            arrays = [pa.array(columns[0], pa.string()), pa.array(columns[1], pa.binary()).cast(pa.string()), pa.array(columns[2], pa.int64())]
            return pa.RecordBatch.from_arrays(arrays, names=["lang", "word", "count"])

        counts: dict[str, Counter] = defaultdict(Counter)
        for language, words in _texts(batches):
            here = counts[language]
            here.update(words)
            here[None] += len(words) - here.pop(b".", 0)
            if len(here) > COUNTED:
                yield rows()
                counts.clear()
        yield rows()

    counted = map_arrow(texts, count, "lang string, word string, count bigint")
    return counted.groupBy("lang", "word").agg(F.sum("count").alias("count"))


def _joined(ids: np.ndarray) -> np.ndarray:
    """``ids`` without those that have no neighbour, and with one gap (-1) for each stretch of gaps."""
    known = np.concatenate([[False], ids >= 0, [False]])
    beside = known[1:-1] & (known[:-2] | known[2:])
    kept = beside | np.append(False, beside[:-1])
    return np.where(beside, ids, -1)[kept]


def pairs_of(ids: np.ndarray, size: int) -> np.ndarray:
    """Each id packed with the next one, as ``id * size + next``; -1 at gaps.  Ids are below ``size``."""
    return np.where((ids[:-1] >= 0) & (ids[1:] >= 0), ids[:-1] * size + ids[1:], -1)


def _strings(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for ids in batch.column(0).to_pylist():
        yield np.frombuffer(ids, "<i4").astype("int64")


def _as_rows(strings: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """Batches of one column ``ids``: about a million numbers a row, with a gap between strings."""
    held, size = [], 0
    for ids in strings:
        short = _joined(ids)
        held += [short, np.array([-1])]
        size += len(short) + 1
        if size >= 1_000_000:
            yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(held).astype("<i4").tobytes()], pa.binary())], names=["ids"])
            held, size = [], 0
    if size:
        yield pa.RecordBatch.from_arrays([pa.array([np.concatenate(held).astype("<i4").tobytes()], pa.binary())], names=["ids"])


def _met(items: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """Strings of ids for rows of ``items`` (array ``items``, and all of ``on`` but the last), by a join with ``table``."""
    placed = items.withColumn("_row", F.monotonically_increasing_id())
    placed = placed.select(*on[:-1], "_row", F.posexplode("items").alias("_at", on[-1]))
    found = placed.join(table.select(*on, "id"), on).groupBy("_row").agg(F.sort_array(F.collect_list(F.struct("_at", "id"))).alias("found"))

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def spread() -> Iterator[np.ndarray]:
            for batch in batches:
                for at, ids in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                    jumps = np.cumsum(np.minimum(np.diff(at, prepend=at[0]), 2))
                    line = np.full(jumps[-1] + 1, -1)
                    line[jumps] = ids
                    yield line

        return _as_rows(spread())

    return map_arrow(found.select("found._at", "found.id"), strings, "ids binary")


def number_words(texts: DataFrame, table: DataFrame, sent: int) -> DataFrame:
    """The texts as strings of the ids that ``table`` (lang, word, id) has for their words."""
    if table.count() > sent:

        def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for language, words in _texts(batches):
                items = pa.array([words], pa.list_(pa.binary())).cast(pa.list_(pa.string()))
                yield pa.RecordBatch.from_arrays([pa.array([language], pa.string()), items], names=["lang", "items"])

        return _met(map_arrow(texts, split, "lang string, items array<string>"), table, ["lang", "word"])
    ids: dict[str, dict[bytes, int]] = defaultdict(dict)
    for language, word, number in zip(*(c.to_pylist() for c in table.select("lang", F.col("word").cast("binary"), "id").toArrow().columns)):
        ids[language][word] = number
    shared = texts.sparkSession.sparkContext.broadcast(dict(ids))

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = shared.value
        return _as_rows(np.array([known.get(language, {}).get(w, -1) for w in words], "int64") for language, words in _texts(batches))

    return map_arrow(texts, number, "ids binary")


def number_pairs(strings: DataFrame, size: int, table: DataFrame, sent: int) -> DataFrame:
    """``strings`` (ids below ``size``) with each pair of neighbours replaced by the id that ``table`` (key, id) has for it."""
    if table.count() > sent:

        def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for ids in _strings(batch):
                    yield pa.RecordBatch.from_arrays([pa.array([pairs_of(ids, size)], pa.list_(pa.int64()))], names=["items"])

        return _met(map_arrow(strings, pack, "items array<bigint>"), table, ["key"])
    # Ids are places in the order of the keys.
    keys = np.sort(table.select("key").toArrow()["key"].to_numpy())
    shared = strings.sparkSession.sparkContext.broadcast(keys)

    def number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def numbered() -> Iterator[np.ndarray]:
            for batch in batches:
                for ids in _strings(batch):
                    pairs = pairs_of(ids, size)
                    at = np.searchsorted(known, pairs)
                    yield np.where(known[np.minimum(at, len(known) - 1)] == pairs, at, -1)

        known = shared.value
        return _as_rows(numbered()) if len(known) else iter(())

    return map_arrow(strings, number, "ids binary")


def _number(table: DataFrame, order: list[str]) -> DataFrame:
    """``table`` with ``id``: each row's place in ``order``, from 0."""
    return with_positions(table, order, "_place").withColumn("id", F.col("_place") - 1).drop("_place", "_part")


def count_phrases(texts: DataFrame, least: int, longest: int, sent: tuple[int, int]) -> tuple[DataFrame, list[DataFrame]]:
    """Words per language (lang, n), and a table for each length from 1 to ``longest``.

    The first has (lang, word, count, id), the others (left, right, count, id), with the ids of the phrase
    without its last and without its first word.  All count at least ``least`` occurrences.
    """
    counted = materialize(count_words(texts).filter(F.col("word").isNull() | (F.col("count") >= least)))
    totals = counted.filter("word is null").select("lang", F.col("count").alias("n"))
    tables = [_number(counted.filter("word is not null"), ["lang", "word"])]
    expected = totals.agg(F.sum("n")).first()[0] or 0
    strings = materialize(number_words(texts, tables[0], sent[0]))
    while True:
        size = tables[-1].count() or 1
        if size > LARGEST_TABLE:
            raise ValueError(f"more than {LARGEST_TABLE} common phrases of one length; raise the least number of occurrences")

        def packed(batch: pa.RecordBatch, size: int = size) -> np.ndarray:
            pairs = np.concatenate([np.empty(0, "int64"), *(pairs_of(ids, size) for ids in _strings(batch))])
            return pairs[pairs >= 0].astype("uint64")

        pairs = _number(count_numbers(strings, packed, (size * size).bit_length(), expected, least), ["key"])
        left = F.call_function("div", F.col("key"), F.lit(size).cast("bigint"))
        tables.append(pairs.select(left.alias("left"), (F.col("key") % size).alias("right"), "count", "id"))
        if len(tables) == longest:
            return totals, tables
        strings = materialize(number_pairs(strings, size, pairs, sent[1]))


def collocations(
    docs: DataFrame,
    text: Column,
    lang: Column,
    least: int = 100,
    top: int = 2000,
    longest: int = 5,
    covered: int = 100,
    sent: tuple[int, int] = (WORDS_SENT, PHRASES_SENT),
) -> DataFrame:
    """The ``top`` phrases of each language: (lang, rank, phrase, a, l, r, n, score).

    A phrase has 2 to ``longest`` words of one piece of a text and occurs ``a`` times, at
    least ``least``.  Cut in two, its parts occur ``l`` and ``r`` times among the
    language's ``n`` words; ``score`` is 1000 * a * n / (l * r), rounded down, at the cut
    that gives the least.  A phrase is left out if a longer one around it has
    ``covered`` percent of its occurrences.  Ties go by ``a``, then by the phrase's
    bytes.  A null language counts as ``und``; a null text has no words.
    """
    texts = docs.select(F.coalesce(lang, F.lit("und")).alias("lang"), text.alias("text"))
    totals, tables = count_phrases(texts, least, longest, sent)
    one = F.array("count")
    # What each phrase begins and ends with: occurrences of its first and of its last 1, 2, ... words.
    phrases = tables[0].select("id", "lang", "count", F.array("word").alias("words"), one.alias("begins"), one.alias("ends"))
    scored = []
    for length, table in enumerate(tables[1:], 2):
        left = phrases.select(F.col("id").alias("left"), "lang", "words", "begins")
        right = phrases.select(F.col("id").alias("right"), F.slice("words", -1, 1).alias("_last"), "ends")
        both = table.join(left, "left").join(right, "right")
        phrases = materialize(
            both.select("id", "lang", "count", F.concat("words", "_last").alias("words"), F.concat("begins", one).alias("begins"), F.concat("ends", one).alias("ends"))
        )
        apart = phrases
        if length < longest:
            around = tables[length].select(F.explode(F.array("left", "right")).alias("id"), F.col("count").alias("_around"))
            apart = apart.join(around.groupBy("id").agg(F.max("_around").alias("_around")), "id", "left")
            apart = apart.filter(F.col("_around").isNull() | (100 * F.col("_around") < covered * F.col("count")))
        wide = lambda column: column.cast("decimal(20,0)")
        apart = apart.join(totals, "lang").withColumn("_share", wide(1000 * F.col("count")) * wide(F.col("n")))
        cuts = []
        for k in range(1, length):
            l, r = F.get("begins", F.lit(k - 1)), F.get("ends", F.lit(length - k - 1))
            cuts.append(F.struct(F.call_function("div", F.col("_share"), wide(l) * wide(r)).alias("score"), F.lit(k).alias("k"), l.alias("l"), r.alias("r")))
        least_cut = F.array_min(F.array(*cuts)).alias("_cut")
        scored.append(apart.select("lang", F.array_join("words", " ").alias("phrase"), F.col("count").alias("a"), "n", least_cut))
    found = scored[0]
    for more in scored[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("lang").orderBy(F.desc("_cut.score"), F.desc("a"), "phrase")
    ranked = found.withColumn("rank", F.row_number().over(best).cast("bigint")).filter(F.col("rank") <= top)
    return ranked.select("lang", "rank", "phrase", "a", "_cut.l", "_cut.r", "n", "_cut.score")
