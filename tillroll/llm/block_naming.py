"""Exact duplicates by deterministic block naming.

Two texts are the same when their blocks are the same, block by block.  The
texts are cut into blocks of a fixed number of bytes; the distinct blocks are
sorted and numbered, and a block's number is its name.  Adjacent names are then
paired, the distinct pairs are sorted and numbered the same way, and so on until
each document has a single name.  Equal names mean equal texts: every name is
given to exactly one block or pair, so nothing rests on a hash being lucky.

Text crosses the network once, when equal blocks meet.  From then on a block is
addressed by two 64-bit fingerprints; the same step proves that no two
different blocks share them, and starts again with another seed if they do.
"""

from __future__ import annotations

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.rows import key_columns, keep_rows
from tillroll.operators.ordering import with_positions
from tillroll.session import materialize

BLOCK_BYTES = 8192


def _blocks(text: Column, size: int) -> Column:
    """``text`` (binary) as an array of blocks of ``size`` bytes; the empty text has one empty block."""
    last = F.greatest(F.ceil(F.octet_length(text) / size) - 1, F.lit(0)).cast("int")
    return F.transform(F.sequence(F.lit(0), last), lambda i: F.substring(text, i * size + 1, F.lit(size)))


def _prints(block: Column, seed: int) -> list[Column]:
    return [F.xxhash64(F.lit(2 * seed + k), block).alias(name) for k, name in enumerate(("_fa", "_fb"))]


def _named(distinct: DataFrame, by: list[str], above: int) -> DataFrame:
    """Number the rows of ``distinct`` from ``above`` + 1 on, in the order of ``by``."""
    named = with_positions(distinct.select(*by), by, pos_col="_pos")
    return named.select(*by, (F.col("_pos") + F.lit(above)).alias("_name"))


def name_texts(docs: DataFrame, text: Column, carry: list[Column], block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """One row for each row of ``docs``: ``carry``, a unique ``_row`` and ``_name``.

    Two rows have the same ``_name`` exactly when their ``text`` is the same; a
    null text counts as empty.  An empty table gives an empty result.  ``carry``
    should be short columns: the texts themselves are not kept.
    """
    blocks = _blocks(F.coalesce(text, F.lit("")).cast("binary"), block_bytes)
    for seed in count():
        parts = docs.select(F.explode(blocks).alias("_block")).select(*_prints(F.col("_block"), seed), "_block")
        met = materialize(
            parts.groupBy("_fa", "_fb").agg((F.min("_block") != F.max("_block")).alias("_mixed"))
        )
        if not met.filter("_mixed").take(1):
            break
    prints = F.transform(blocks, lambda b: F.struct(*_prints(b, seed)))
    rows = materialize(docs.select(F.monotonically_increasing_id().alias("_row"), *carry, prints.alias("_prints")))

    width = rows.agg(F.max(F.size("_prints"))).first()[0] or 1
    names = _named(met, ["_fa", "_fb"], 0)
    level = rows.select("_row", F.size("_prints").alias("_n"), F.posexplode("_prints").alias("_at", "_p"))
    level = level.select("_row", "_n", "_at", "_p._fa", "_p._fb").join(names, ["_fa", "_fb"])
    level = level.select("_row", "_n", "_at", "_name")
    done = level.filter("_n = 1")
    while width > 1:
        level = materialize(level.filter("_n > 1"))
        top = names.agg(F.max("_name")).first()[0]
        odd = F.col("_at") % 2 == 1
        pairs = level.groupBy("_row", "_n", F.shiftright("_at", 1).alias("_pair")).agg(
            F.max(F.when(~odd, F.col("_name"))).alias("_left"),
            F.coalesce(F.max(F.when(odd, F.col("_name"))), F.lit(0)).alias("_right"),
        )
        names = _named(pairs.select("_left", "_right").distinct(), ["_left", "_right"], top)
        level = pairs.join(names, ["_left", "_right"]).select(
            "_row", F.ceil(F.col("_n") / 2).cast("int").alias("_n"), F.col("_pair").alias("_at"), "_name"
        )
        done = done.unionByName(level.filter("_n = 1"))
        width = (width + 1) // 2
    return rows.drop("_prints").join(done.select("_row", "_name"), "_row")


def group_copies(docs: DataFrame, doc_id: Column, text: Column, carry: list[Column] = ()) -> DataFrame:
    """One row for each row of ``docs``: doc_id, keep_id, group_size, kept, then ``carry``.

    Rows with equal texts form a group.  The row with the largest id stays
    (``kept``); of rows that repeat that id, one.  Ids may be null: such a row
    stays only if its whole group has none, and ``keep_id`` is null then.
    """
    named = materialize(name_texts(docs, text, [doc_id.cast("bigint").alias("_id"), *carry]))
    order = F.struct(F.col("_id"), F.col("_row"))
    groups = materialize(named.groupBy("_name").agg(F.max(order).alias("_best"), F.count(F.lit(1)).alias("group_size")))
    kept = (F.col("_row") == F.col("_best._row")).alias("kept")
    others = [c for c in named.columns if c not in ("_id", "_row", "_name")]
    return named.join(groups, "_name").select(
        F.col("_id").alias("doc_id"), F.col("_best._id").alias("keep_id"), "group_size", kept, *others
    )


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` without the rows whose text an equal row with a larger id already brings."""
    doc_id, text = F.col(id_col), F.col(text_col)
    kept = group_copies(docs, doc_id, text, key_columns(doc_id, text)).filter("kept")
    return keep_rows(docs, kept, id_col, text_col)
