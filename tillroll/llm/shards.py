"""Shards of nearly equal bytes by histogram sort.

The rows have an order: a 64-bit key, whose upper half comes from the text and
whose lower half comes from the id.  Equal texts are neighbours in it, so copies
share a shard, unless keeping a group of them whole moves the end of a shard by
more than a twentieth of a shard; then the ids divide it.

The ends of the shards are found without sorting.  A round counts the exact
bytes between evenly spaced candidate keys over all partitions.  Where no
candidate is within the tolerance of an end, the next round places finer ones,
in that gap alone.  Only then do the rows move, once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.session import materialize

TOLERANCE = 0.001
#: How far, in shards, an end may be off so that equal texts stay together.
WHOLE_TOLERANCE = 0.05
ID_BITS = 32
ROWS_PER_SLICE = 500_000
FINER = 10


def order_key(text: Column, doc_id: Column) -> Column:
    """The sort key: 32 bits of the text's hash above 32 bits of the id's."""
    low = F.xxhash64(doc_id).bitwiseAND(F.lit((1 << ID_BITS) - 1))
    return F.shiftleft(F.shiftright(F.xxhash64(text), ID_BITS), ID_BITS).bitwiseOR(low)


def find_ends(rows: DataFrame, key: str, size: str, shards: int, tolerance: float = TOLERANCE) -> list[int]:
    """The ``shards`` - 1 keys at which shards begin, so that their sums of ``size`` are nearly equal.

    An end is as good as ``tolerance`` (a share of a shard), or as near as whole
    rows allow.  Keys that agree above their lowest ``ID_BITS`` bits stay together
    as long as ``WHOLE_TOLERANCE`` is kept.  The driver gets at most 2**10 counts for each end and round.
    """
    total = rows.agg(F.sum(size)).first()[0] or 0
    slack = tolerance * total / shards
    ends: dict[int, int] = {}
    # For each open end: the stretch of keys that holds it (its number at this width), and the bytes below that.
    width, open_ends = 64, {i: (None, 0) for i in range(1, shards)}
    while open_ends:
        near = rows
        if width < 64:
            near = rows.filter(F.shiftright(key, width).isin(sorted({stretch for stretch, _ in open_ends.values()})))
        finer = max(0 if width <= ID_BITS else ID_BITS, width - FINER)
        allowed = max(slack, WHOLE_TOLERANCE * total / shards) if finer == ID_BITS else slack
        counted = near.groupBy(F.shiftright(key, finer).alias("cell")).agg(F.sum(size).alias("size"), F.count(F.lit(1)).alias("n"))
        cells = sorted(tuple(r) for r in counted.collect())
        still = {}
        for i, (stretch, below) in open_ends.items():
            target = total * i / shards
            for cell, held, n in cells:
                if stretch is not None and cell >> (width - finer) != stretch:
                    continue
                if below + held < target:
                    below += held
                    continue
                before, after = target - below, below + held - target
                if min(before, after) > allowed and n > 1 and finer:
                    still[i] = (cell, below)
                else:
                    ends[i] = cell << finer if before <= after else (cell + 1) << finer
                break
            else:
                ends[i] = (1 << 63) - 1
        width, open_ends = finer, still
    return [min(ends[i], (1 << 63) - 1) for i in range(1, shards)]


def shard_rows(rows: DataFrame, key: str, size: str, shards: int, tolerance: float = TOLERANCE) -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot`` (its place there, gapless from 0).

    ``rows`` is read several times, so it should be stored; sizes are not null.
    Rows that agree in key stay together.  An empty table stays empty.  A shard
    is numbered in slices of about 500,000 rows, so no task holds a whole one.
    """
    ends = find_ends(rows, key, size, shards, tolerance)
    slices = -(-rows.count() // (shards * ROWS_PER_SLICE)) or 1
    starts = F.array(*[F.lit(e) for e in ends]) if ends else F.array().cast("array<bigint>")
    placed = rows.withColumn("shard", F.size(F.filter(starts, lambda e: e <= F.col(key))))
    placed = placed.withColumn("_slice", F.pmod(F.xxhash64(key), F.lit(slices)))
    counts = placed.groupBy("shard", "_slice").count()
    earlier = Window.partitionBy("shard").orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    # One row for each slice: at most rows / 500,000 + shards.
    offsets = counts.select("shard", "_slice", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    inside = Window.partitionBy("shard", "_slice").orderBy(key)
    placed = placed.withColumn("_nth", F.row_number().over(inside))
    out = placed.join(F.broadcast(offsets), ["shard", "_slice"])
    return out.select(*rows.columns, "shard", (F.col("_before") + F.col("_nth") - 1).alias("slot"))


def shard_documents(docs: DataFrame, id_col: str, text_col: str, shards: int) -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for each row; size is the text's bytes plus 8, null counting as none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    light = docs.select(
        F.col(id_col).alias("doc_id"),
        (F.octet_length(text) + 8).cast("bigint").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        order_key(text, F.col(id_col)).alias("_order"),
    )
    return shard_rows(materialize(light), "_order", "size", shards).drop("_order")
