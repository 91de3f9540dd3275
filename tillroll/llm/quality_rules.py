"""Outlying documents by robust multivariate statistics.

Each document becomes a short vector of transformed text statistics.  For every
language and source, the minimum-covariance-determinant estimate finds the centre
and spread of the tightest three quarters of the documents, which the junk among
the rest cannot shift.  A small source is held against its whole language, or against
all documents.  Documents too far from the centre, by Mahalanobis distance,
are rejected.

The estimate is found by concentration steps over all rows.  One step measures
every row's distance, sums the moments of the rows by distance band, and takes
the next centre and spread from the nearest bands that hold three quarters.  So a
step is one aggregation, whose result has a few rows for each group.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from operator import eq

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillroll.llm.packing import in_portions
from tillroll.llm.rows import KEY, keep_rows, key_columns
from tillroll.llm.words import WordHashes, windows
from tillroll.llm.workers import map_arrow
from tillroll.session import materialize

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
#: The vector: typical word length, symbols a word, marks a word, capitals a letter, repeated lines, repeated
#: passages, and words said twice running.
FEATURES = ["x_length", "x_symbols", "x_marks", "x_capitals", "x_lines", "x_repeats", "x_stutter"]
#: Smallest spread of each feature.  Below it, a difference says nothing about quality.
LEAST_SPREAD = [0.06, 0.05, 0.12, 0.08, 0.15, 0.12, 0.08]
SYMBOLS = b"#*$%&|<>"
SPACES = b" \t\n\v\f\r"
MARKS = re.compile(rb"[!-/:-@\[-`{-~]")
CAPITALS = re.compile(rb"[A-Z]")

SHARE = 0.75
STEPS = 6
LEAST_ROWS = 200
#: At most so many languages and sources (about 500 bytes each) are broadcast.
FEW = 20_000
#: Rejects beyond this squared distance.  For normal data with seven features, fewer than one row in 10**10 are that far.
CUTOFF = 64.0
#: Distance bands for each doubling of the squared distance.
BANDS = 8


def _statistics(text: bytes, hashes: WordHashes) -> tuple:
    words = text.split()
    n = len(words)
    chars = len(text.decode()) - sum(text.count(c) for c in SPACES)
    symbols = sum(text.count(c) for c in SYMBOLS)
    lines = [line for line in text.split(b"\n") if line.strip()]
    repeated_lines = len(lines) - len(set(lines))
    repeated = 0
    if n > 8:
        found = windows(hashes.of(words), 8)
        _, where, times = np.unique(found, return_inverse=True, return_counts=True)
        if len(times) < len(found):
            # Each repeated window covers eight words; count the words covered.
            edges = np.zeros(n + 1, "int64")
            starts = np.flatnonzero(times[where] > 1)
            np.add.at(edges, starts, 1)
            np.add.at(edges, starts + 8, -1)
            repeated = int((np.cumsum(edges)[:n] > 0).sum())
    vector = [0.0] * len(FEATURES)
    if n:
        stutter = sum(map(eq, words, words[1:]))
        capitals, marks = len(CAPITALS.findall(text)), len(MARKS.findall(text))
        shares = (np.log(chars / n), symbols / n, marks / n, capitals / chars, repeated_lines / len(lines), repeated / n, stutter / n)
        vector = [float(shares[0]), *(float(np.sqrt(x)) for x in shares[1:])]
    return (n, chars, symbols, repeated_lines, repeated, *vector)


def text_statistics(docs: DataFrame, text: Column, carry: list[Column]) -> DataFrame:
    """``carry`` (bigint or string columns), ``COUNTS`` and ``FEATURES`` of every whole text; null has no words."""
    light = docs.select(*carry, text.alias("_text"))
    kept = light.drop("_text")
    schema = kept.select("*", *[F.lit(0).cast("bigint").alias(c) for c in COUNTS], *[F.lit(0.0).alias(c) for c in FEATURES]).schema

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = WordHashes()
        for batch in batches:
            rows = [_statistics(text, hashes) for _, texts in in_portions(batch.column(batch.num_columns - 1)) for text in texts]
            found = list(zip(*rows)) or [[]] * len(COUNTS + FEATURES)
            kinds = [pa.int64()] * len(COUNTS) + [pa.float64()] * len(FEATURES)
            columns = [*batch.columns[:-1], *(pa.array(c, k) for c, k in zip(found, kinds))]
            yield pa.RecordBatch.from_arrays(columns, names=[f.name for f in schema])

    return map_arrow(light, measure, schema)


def _moments() -> list[Column]:
    x = [F.col(c) for c in FEATURES]
    products = [x[i] * x[j] for i in range(len(x)) for j in range(i, len(x))]
    return [F.count(F.lit(1)).alias("n"), *[F.sum(v).alias(f"s{i}") for i, v in enumerate([*x, *products])]]


def _estimate(n: float, sums: list[float]) -> tuple[list[float], list[float]]:
    """Centre, and the whitening matrix row by row, from sums over the rows of one group."""
    p = len(FEATURES)
    centre = np.array(sums[:p]) / n
    spread = np.zeros((p, p))
    spread[np.triu_indices(p)] = np.array(sums[p:]) / n
    spread = np.triu(spread) + np.triu(spread, 1).T - np.outer(centre, centre)
    # The nearest three quarters of normal data look narrower than the whole, by about this factor in seven dimensions.
    spread = spread * 1.35 + np.diag(np.square(LEAST_SPREAD))
    return centre.tolist(), np.linalg.inv(np.linalg.cholesky(spread)).ravel().tolist()


def _fitted(sums: DataFrame) -> DataFrame:
    """(_group, centre, white) from one row of moments for each group."""
    names = ["n", *[f"s{i}" for i in range(len(FEATURES) * (len(FEATURES) + 3) // 2)]]

    def fit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [_estimate(n, list(s)) for n, *s in zip(*(batch.column(1 + i).to_pylist() for i in range(len(names))))]
            kind = pa.list_(pa.float64())
            columns = [batch.column(0), pa.array([r[0] for r in rows], kind), pa.array([r[1] for r in rows], kind)]
            yield pa.RecordBatch.from_arrays(columns, names=["_group", "centre", "white"])

    return map_arrow(sums.select("_group", *names), fit, "_group string, centre array<double>, white array<double>")


def _distance() -> Column:
    """Squared Mahalanobis distance of a row's features, given its group's ``centre`` and ``white``."""
    p = len(FEATURES)
    away = [F.col(c) - F.get("centre", F.lit(i)) for i, c in enumerate(FEATURES)]
    rows = [sum((F.get("white", F.lit(i * p + j)) * away[j] for j in range(i + 1)), F.lit(0.0)) for i in range(p)]
    return sum((r * r for r in rows), F.lit(0.0))


def robust_distances(rows: DataFrame, groups: DataFrame, members: DataFrame) -> DataFrame:
    """``rows`` with ``_distance``, squared, from the robust centre of the row's group.

    ``groups`` names the ``_group`` by which each ``_lang`` and ``_source`` is
    judged, and ``members`` every ``_group`` whose centre its rows help to find.
    All tables are read once for each step, so they should be stored.
    """
    few = members.count() <= FEW

    def beside(small: DataFrame) -> DataFrame:
        # Sent to the rows, the groups leave a large one spread as it is; Spark splits it if there are too many groups for that.
        return rows.join(F.broadcast(small) if few else small, ["_lang", "_source"])

    start = beside(members).groupBy("_group").agg(*_moments())
    fitted = materialize(_fitted(start))
    band = F.floor(F.log2(F.col("_distance") + F.lit(2.0**-20)) * BANDS)
    sums = [c for c in start.columns if c != "_group"]
    nearer = Window.partitionBy("_group").orderBy("_band").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("_group")
    for _ in range(STEPS):
        measured = beside(members.join(fitted, "_group")).withColumn("_distance", _distance())
        bands = measured.groupBy("_group", band.alias("_band")).agg(*_moments())
        summed = bands.select("_group", "_band", F.sum("n").over(whole).alias("_all"), *[F.sum(c).over(nearer).alias(c) for c in sums])
        enough = summed.filter(F.col("n") >= SHARE * F.col("_all"))
        first = enough.groupBy("_group").agg(F.min_by(F.struct(*sums), "_band").alias("_first"))
        fitted = materialize(_fitted(first.select("_group", "_first.*")))
    return beside(groups.join(fitted, "_group")).withColumn("_distance", _distance()).drop("centre", "white")


def judge(docs: DataFrame, text: Column, lang: Column, source: Column, carry: list[Column]) -> DataFrame:
    """``carry``, ``COUNTS``, ``base_failed``, ``distance`` and ``kept`` for each row.

    ``base_failed``: under 20 words, or over 30 % of them in repeated passages.
    Such rows are not kept and shape no estimate.  A language and source with
    fewer than 200 other rows is judged with its whole language, and a language
    with as few with all documents; if those are fewer than 200 too, nothing
    else is rejected.  Null languages and sources are values like others.
    """
    where = [F.coalesce(lang, F.lit("")).alias("_lang"), F.coalesce(source, F.lit("")).alias("_source")]
    rows = materialize(text_statistics(docs, text, [*carry, *where]))
    failed = (F.col("n_words") < 20) | (100 * F.col("n_repeat_words") > 30 * F.col("n_words"))
    rows = rows.withColumn("base_failed", failed)
    fair = rows.filter(~failed)
    cubes = fair.groupBy("_lang", "_source").count()
    by_lang = cubes.select("*", F.sum("count").over(Window.partitionBy("_lang")).alias("_in_lang"))
    own, whole_lang, every = F.to_json(F.struct("_lang", "_source")), F.to_json(F.struct("_lang")), F.lit("all")
    group = F.when(F.col("count") >= LEAST_ROWS, own).when(F.col("_in_lang") >= LEAST_ROWS, whole_lang).otherwise(every)
    groups = materialize(by_lang.select("_lang", "_source", group.alias("_group")))
    # A language's estimate, where a small source needs it, comes from the large sources too.
    within = groups.select("_lang", "_source", F.explode(F.array(own, whole_lang, every)).alias("_group"))
    members = materialize(within.join(groups.select("_group").distinct(), "_group", "left_semi"))
    apart = robust_distances(fair, groups, members)
    some = fair.count() >= LEAST_ROWS
    kept = (F.col("_distance") <= CUTOFF) if some else F.lit(True)
    columns = [c for c in rows.columns if c not in ("_lang", "_source", *FEATURES)]
    judged = apart.select(*columns, F.col("_distance").alias("distance"), kept.alias("kept"))
    rest = rows.filter("base_failed").select(*columns, F.lit(None).cast("double").alias("distance"), F.lit(False).alias("kept"))
    return judged.unionByName(rest)


def drop_outliers(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows that ``judge`` rejects."""
    doc_id, text = F.col("doc_id"), F.col("text")
    judged = judge(docs, text, F.col("lang"), F.col("source"), key_columns(doc_id, text))
    return keep_rows(docs, judged.filter("kept").select(*KEY))
