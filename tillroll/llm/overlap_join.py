"""Documents with nearly the same word n-grams, by vertical partitioning.

All n-grams have one global order, rare ones first.  A document is its set of
n-grams in that order.

*Candidates.*  Two sets that are similar enough share an n-gram near their
beginnings, where it is rare.  So documents meet under their first n-grams only.

*Bounds.*  Each set has a tally of its n-grams by bucket.  Two sets have no more in
common than the smaller tallies add up to, so most pairs that only share a phrase end here.

*Overlaps.*  The global order is cut into fragments.  Each fragment counts what a
pair has in common there, apart from the others, and the sum over the fragments
tells whether the two are linked.  A long document is never in one place.

*Groups.*  The result is connected groups, so a large group of near copies does
not need all its pairs.  Under each n-gram the document made of the most common
n-grams is the hub, and first all others are compared with it.  After that only
documents with different hubs are paired.  No link between groups is lost by this, and
documents with equal sets are one node from the start.

Common n-grams are counted exactly, up to hashes; of the others only the hash gives the
order.  It may be any; the overlaps are exact.  N-grams that stand at the beginning of one set
only lead nowhere, so they are dropped before documents meet.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.components import components
from tillroll.llm.packing import in_portions
from tillroll.llm.quotient_filter import count_in_parts, count_numbers, read_parts
from tillroll.llm.rows import KEY, keep_rows, key_columns
from tillroll.llm.words import WordHashes, mix, windows
from tillroll.llm.workers import map_arrow
from tillroll.session import materialize

#: Bits of an n-gram's hash by which it is counted.
COUNTED_BITS = 36
#: Buckets in which a set's n-grams are tallied.
BUCKETS = 128
#: N-grams that occur so often may count as common; the most common ones, at most so many (9 bytes each), go to all tasks.
COMMON = 16
COMMON_SENT = 2_000_000
FRAGMENTS = 16
#: At most so many keys (24 bytes each) are broadcast.
FEW = 200_000
#: An n-gram is 8 bits of how common it is above 55 bits of hash.
HASH_BITS = 55


def _sets(batches: Iterator[pa.RecordBatch], size: int) -> Iterator[tuple[pa.RecordBatch, int, np.ndarray]]:
    """Batch, row in it, and n-gram hashes (distinct, sorted) of every text, the last column."""
    hashes = WordHashes()
    for batch in batches:
        for first, texts in in_portions(batch.column(batch.num_columns - 1)):
            for i, text in enumerate(texts):
                yield batch, first + i, np.unique(windows(hashes.of(text.lower().split()), size))


@dataclass
class Common:
    """The most common n-grams: sorted hashes, and how common each is, from 1 to 127 in quarters of a doubling."""

    hashes: np.ndarray
    levels: np.ndarray
    total: int

    def level(self, grams: np.ndarray) -> np.ndarray:
        """The level of each of the sorted ``grams``; 0 if it is not common."""
        if not len(self.hashes):
            return np.zeros(len(grams), "uint64")
        hashes = grams >> np.uint64(64 - COUNTED_BITS)
        at = np.minimum(np.searchsorted(self.hashes, hashes), len(self.hashes) - 1)
        return np.where(self.hashes[at] == hashes, self.levels[at], 0).astype("uint64")


def _common(texts: DataFrame, size: int) -> Common:
    """Count the n-grams of all ``texts``, in each text once."""

    def hashes(batch: pa.RecordBatch) -> np.ndarray:
        return np.concatenate([np.empty(0, "uint64"), *(grams >> np.uint64(64 - COUNTED_BITS) for _, _, grams in _sets([batch], size))])

    # A word takes about six bytes.
    total = (texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // 6
    counted = materialize(count_in_parts(texts.select("text"), hashes, COUNTED_BITS, total, COMMON))
    level_of = lambda counts: np.minimum(127, 4 * np.log2(counts)).astype("uint8")

    def by_level(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sizes = sum((np.bincount(level_of(counts), minlength=128) for b in batches for _, counts in read_parts(b)), np.zeros(128, "int64"))
        yield pa.RecordBatch.from_arrays([pa.array(range(128), pa.int32()), pa.array(sizes)], names=["level", "size"])

    sizes = map_arrow(counted, by_level, "level int, size bigint").groupBy("level").agg(F.sum("size").alias("size")).orderBy("level").collect()
    # The lowest level from which on all n-grams may be sent.
    at_least = np.cumsum([r["size"] for r in sizes][::-1])[::-1]
    least = int((at_least > COMMON_SENT).sum())

    def most_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in read_parts(batch):
                kept = level_of(counts) >= least
                columns = keys[kept].tobytes(), level_of(counts[kept]).tobytes()
                yield pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], names=["keys", "levels"])

    found = map_arrow(counted, most_common, "keys binary, levels binary").toArrow()
    keys, levels = (np.frombuffer(b"".join(found[name].to_pylist()), kind) for name, kind in (("keys", "<u8"), ("levels", "uint8")))
    order = np.argsort(keys)
    return Common(keys[order], levels[order], total)


def _short_starts(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column(0).flatten().to_numpy().astype("uint64") & np.uint64((1 << COUNTED_BITS) - 1)


def _in_order(grams: np.ndarray, common: Common) -> np.ndarray:
    """Sorted n-grams as sorted numbers in the global order."""
    return np.sort((common.level(grams) << np.uint64(HASH_BITS)) | (grams >> np.uint64(64 - HASH_BITS))).view("int64")


def _cuts(common: Common) -> np.ndarray:
    """Where the fragments of the global order begin, so that each has about as many n-grams."""
    mass = np.bincount(common.levels, minlength=128) * 2.0 ** (np.arange(128) / 4)
    mass[0] = max(common.total - mass.sum(), 1)
    edges = np.concatenate([[0], np.cumsum(mass)])
    wanted = edges[-1] * np.arange(1, FRAGMENTS) / FRAGMENTS
    places = np.interp(wanted, edges, np.arange(129))
    return (places * 2.0**HASH_BITS).astype("int64")


def _overlap_wanted(a: Column, b: Column, percent: int) -> Column:
    """The least common n-grams with which sets of ``a`` and ``b`` are linked: 100 * common >= percent * union."""
    return F.ceil((a + b) * percent / F.lit(100 + percent)).cast("bigint")


def _summaries(texts: DataFrame, levels, size: int, percent: int) -> DataFrame:
    """For every row its set's size, two 64-bit sums that identify the set, its first n-grams and its tallies.

    The tallies are null if one passes 127.
    """
    schema = "row_a bigint, row_b bigint, doc_id bigint, n bigint, set_a bigint, set_b bigint, first array<bigint>, tallies array<tinyint>"

    def summarise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, held = [], 0
        columns = lambda: pa.RecordBatch.from_arrays(
            [
                *(pa.array(c, pa.int64()) for c in list(zip(*rows))[:6]),
                pa.array([r[6] for r in rows], pa.list_(pa.int64())),
                pa.array([r[7] for r in rows], pa.list_(pa.int8())),
            ],
            names=["row_a", "row_b", "doc_id", "n", "set_a", "set_b", "first", "tallies"],
        )
        for batch, i, grams in _sets(batches, size):
            n = len(grams)
            # The product of whole numbers: n - ceil(n * percent / 100) + 1.
            first = _in_order(grams, levels.value)[: n + (-n * percent) // 100 + 1] if n else grams.view("int64")
            sums = [int(mix(grams + np.uint64(k)).sum(dtype="uint64").astype("int64")) for k in (1, 2)]
            tallies = np.bincount((grams % np.uint64(BUCKETS)).astype("int64"), minlength=BUCKETS)
            rows.append((*(batch.column(c)[i].as_py() for c in range(3)), n, *sums, first, tallies.astype("int8") if tallies.max() < 128 else None))
            held += len(first)
            if held > 500_000 or len(rows) >= 10_000:
                yield columns()
                rows, held = [], 0
        if rows:
            yield columns()

    return map_arrow(texts, summarise, schema)


def _fragments(texts: DataFrame, levels, size: int) -> DataFrame:
    """(node, fragment, grams): the sets of ``texts`` (node, text), cut along the global order."""
    cuts = _cuts(levels.value)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch, i, grams in _sets(batches, size):
            ordered = _in_order(grams, levels.value)
            parts = [(k, p) for k, p in enumerate(np.split(ordered, np.searchsorted(ordered, cuts))) if len(p)]
            if parts:
                node = batch.column(0)[i].as_py()
                columns = [pa.array([node] * len(parts), pa.int64()), pa.array([k for k, _ in parts], pa.int32()), pa.array([p for _, p in parts], pa.list_(pa.int64()))]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "fragment", "grams"])

    return map_arrow(texts, cut, "node bigint, fragment int, grams array<bigint>")


def _possible(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Those of ``pairs`` (a, b, wanted) whose tallies leave room for as many common n-grams as wanted."""
    of = lambda side: nodes.select(F.col("node").alias(side), F.col("tallies").alias(f"_of_{side}"))
    smaller = F.zip_with("_of_a", "_of_b", lambda a, b: F.least(a, b).cast("int"))
    most = F.aggregate(smaller, F.lit(0), lambda total, tally: total + tally)
    return pairs.join(of("a"), "a").join(of("b"), "b").filter(F.coalesce(most >= F.col("wanted"), F.lit(True))).select("a", "b", "wanted")


def _linked(pairs: DataFrame, fragments: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b, wanted) whose overlaps, summed over the fragments, are large enough."""
    left = fragments.select(F.col("node").alias("a"), "fragment", F.col("grams").alias("_in_a"))
    right = fragments.select(F.col("node").alias("b"), "fragment", F.col("grams").alias("_in_b"))
    met = pairs.join(left, "a").join(right, ["b", "fragment"])
    # Repeated rows bring a fragment more than once.
    counted = met.groupBy("a", "b", "wanted", "fragment").agg(F.max(F.size(F.array_intersect("_in_a", "_in_b"))).alias("_common"))
    return counted.groupBy("a", "b", "wanted").agg(F.sum("_common").alias("_common")).filter("_common >= wanted").select("a", "b")


def _enough_ahead(n_a: Column, at_a: Column, n_b: Column, at_b: Column, wanted: Column) -> Column:
    """Whether sets that share their places ``at_a`` and ``at_b`` can have enough in common from there on.

    True at the first n-gram that a linked pair shares, so each such pair is found.
    """
    return F.least(n_a - at_a, n_b - at_b) >= wanted


def similar_groups(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 80
) -> DataFrame:
    """(``KEY``, doc_id, n_shingles, component_id) for each row of ``docs``.

    A text's set holds its distinct runs of ``size`` words, ASCII letters in lower
    case; all words together if there are fewer.  Two texts are linked when their
    sets share ``percent`` of their union; ``component_id`` is the smallest doc_id
    that links lead to.  A text without words is linked with nothing.  Null ids are
    passed over as component ids, unless a group has no other.
    """
    doc_id, text = F.col(id_col), F.col(text_col)
    texts = docs.select(*key_columns(doc_id, text), doc_id.cast("bigint").alias("doc_id"), text.alias("text"))
    levels = docs.sparkSession.sparkContext.broadcast(_common(texts, size))
    rows = materialize(_summaries(texts, levels, size, percent).withColumnsRenamed({"row_a": KEY[0], "row_b": KEY[1]}))

    one = F.min(F.struct(*KEY)).alias("_row")
    sets = rows.filter("n > 0").groupBy("set_a", "set_b").agg(
        F.min("n").alias("n"), F.min("doc_id").alias("least_id"), one, F.min("first").alias("first"), F.min("tallies").alias("tallies")
    )
    nodes = materialize(sets.withColumn("node", F.monotonically_increasing_id()))

    def cut_sets(pairs: DataFrame) -> DataFrame:
        """The fragments of every set in ``pairs``, from one document that has it."""
        needed = pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()
        needed = materialize(needed.join(nodes.select("node", "_row.*"), "node"))
        # Few keys go to the texts; beyond that bound the texts go to the keys.
        whole = texts.join(F.broadcast(needed) if needed.count() <= FEW else needed, KEY)
        return materialize(_fragments(whole.select("node", "text"), levels, size))

    # Documents under their first n-grams.  How common the very first is tells how typical a document is.
    typical = F.shiftright(F.get("first", F.lit(0)), HASH_BITS)
    # An n-gram is looked for by part of its hash; one that agrees with another by chance only stays in.
    short = lambda gram: gram.bitwiseAND((1 << COUNTED_BITS) - 1)
    starts = count_numbers(nodes.select("first"), _short_starts, COUNTED_BITS, nodes.agg(F.sum(F.size("first"))).first()[0] or 0, 2)
    starts = materialize(starts.select(F.col("key").alias("_short")))
    listed = nodes.select("node", "n", typical.alias("_typical"), F.posexplode("first").alias("at", "gram")).withColumn("_short", short(F.col("gram")))
    listed = listed.join(F.broadcast(starts) if starts.count() <= COMMON_SENT // 2 else starts, "_short", "left_semi").drop("_short")
    most = F.max(F.struct("_typical", "n", "node", "at")).alias("_hub")
    hubs = listed.groupBy("gram").agg(F.count(F.lit(1)).alias("_all"), most).filter("_all > 1").select("gram", "_hub")
    met = materialize(listed.join(hubs, "gram").select("gram", "node", "n", "at", "_hub"))
    hub = {c: F.col(f"_hub.{c}") for c in ("node", "n", "at")}
    wanted = _overlap_wanted(F.col("n"), hub["n"], percent)
    to_hub = met.filter((F.col("node") != hub["node"]) & _enough_ahead(F.col("n"), F.col("at"), hub["n"], hub["at"], wanted))
    to_hub = materialize(_possible(to_hub.select(hub["node"].alias("a"), F.col("node").alias("b"), wanted.alias("wanted")).distinct(), nodes))
    links = materialize(_linked(to_hub, cut_sets(to_hub), percent))

    # A linked document goes under its hub; what is under the same hub needs no further comparison.
    under = links.groupBy(F.col("b").alias("node")).agg(F.max("a").alias("_under"))
    placed = met.join(under, "node", "left").select("gram", "node", "n", "at", F.coalesce("_under", "node").alias("_under"))
    several = placed.groupBy("gram").agg(F.min("_under").alias("_low"), F.max("_under").alias("_high")).filter("_low != _high")
    apart = placed.join(several.select("gram"), "gram", "left_semi")
    a = apart.select("gram", *[F.col(c).alias(f"{c}_a") for c in ("node", "n", "at", "_under")])
    b = apart.select("gram", *[F.col(c).alias(f"{c}_b") for c in ("node", "n", "at", "_under")])
    wanted = _overlap_wanted(F.col("n_a"), F.col("n_b"), percent)
    fits = _enough_ahead(F.col("n_a"), F.col("at_a"), F.col("n_b"), F.col("at_b"), wanted)
    pairs = a.join(b, (a["gram"] == b["gram"]) & (F.col("node_a") < F.col("node_b")) & (F.col("_under_a") != F.col("_under_b")) & fits)
    pairs = _possible(pairs.select(F.col("node_a").alias("a"), F.col("node_b").alias("b"), wanted.alias("wanted")).distinct(), nodes)
    pairs = materialize(pairs.join(to_hub, ["a", "b"], "left_anti").join(to_hub.select(F.col("a").alias("b"), F.col("b").alias("a")), ["a", "b"], "left_anti"))
    links = links.unionByName(_linked(pairs, cut_sets(pairs), percent))

    roots = components(links)
    grouped = nodes.join(roots, "node", "left").select("set_a", "set_b", "least_id", F.coalesce("root", "node").alias("root"))
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    named = materialize(grouped.join(least, "root").select("set_a", "set_b", "component_id"))
    out = rows.join(named, ["set_a", "set_b"], "left")
    own = F.when(F.col("n") == 0, F.col("doc_id")).otherwise(F.col("component_id"))
    return out.select(*KEY, "doc_id", F.col("n").alias("n_shingles"), own.alias("component_id"))


def keep_one_of_each(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one row of each group of similar texts: the one with the smallest doc_id."""
    groups = similar_groups(docs, size=size, percent=percent)
    stays = F.col("doc_id").eqNullSafe(F.col("component_id"))
    return keep_rows(docs, groups.filter(stays))
