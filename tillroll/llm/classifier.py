"""A quality classifier on hashed subword vectors.

Every word, every run of three or four of its letters and every pair of
neighbouring words has a learned vector, found by hash.  A document is the average
of its vectors, and a softmax layer turns that into a probability.  Training is
plain stochastic gradient descent in numpy on a bounded sample of labelled rows.

The layer is linear, so for scoring each vector shrinks to one number, its
contribution to the verdict, and a document's score is an average of numbers.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.packing import in_portions
from tillroll.llm.words import REMEMBERED, WordHashes, windows
from tillroll.llm.workers import map_arrow

BUCKETS = 1 << 18
WIDTH = 8
ROUNDS = 4
RATE = 0.5
#: At most so many labelled rows are fetched for training, the first by a hash of their id.
MOST_ROWS = 2000


def word_features(word: bytes) -> list[int]:
    """Buckets of a word and of its letter runs, with marks for its ends."""
    marked = b"<" + word + b">"
    if word.isascii():
        runs = [marked[i : i + n] for n in (3, 4) for i in range(len(marked) - n + 1)]
    else:
        text = marked.decode()
        runs = [text[i : i + n].encode() for n in (3, 4) for i in range(len(text) - n + 1)]
    return [crc32(run) % BUCKETS for run in (*runs, marked)]


def _pairs(hashes: np.ndarray) -> np.ndarray:
    """Buckets of neighbouring words.  A word after itself is the same pair whatever the word."""
    if len(hashes) < 2:
        return np.zeros(0, "int64")
    found = (windows(hashes, 2) % np.uint64(BUCKETS)).astype("int64")
    return np.where(hashes[1:] == hashes[:-1], 0, found)


def train(texts: list[bytes], labels: list[int], seed: int = 0) -> tuple[np.ndarray, float]:
    """The contribution of each bucket towards label 1, and the bias.

    With one label only, or no rows, every text gets the share of label 1 as
    its score, or one half.
    """
    share = (sum(labels) + 1) / (len(labels) + 2) if labels else 0.5
    if len(set(labels)) < 2:
        return np.zeros(BUCKETS, "float32"), float(np.log(share / (1 - share)))
    hashes, known, rows = WordHashes(), {}, []
    for text in texts:
        words = text.split()
        found = [known.get(w) or known.setdefault(w, word_features(w)) for w in words]
        flat = np.concatenate([np.fromiter((f for fs in found for f in fs), "int64"), _pairs(hashes.of(words))])
        buckets, times = np.unique(flat, return_counts=True)
        rows.append((buckets, (times / max(1, len(flat))).astype("float32")))
    random = np.random.default_rng(seed)
    vectors = random.uniform(-1 / WIDTH, 1 / WIDTH, (BUCKETS, WIDTH)).astype("float32")
    layer, bias = np.zeros((WIDTH, 2), "float32"), np.zeros(2, "float32")
    steps, done = ROUNDS * len(rows), 0
    for _ in range(ROUNDS):
        for i in random.permutation(len(rows)):
            buckets, weights = rows[i]
            rate = RATE * (1 - done / steps)
            mean = weights @ vectors[buckets]
            logits = mean @ layer + bias
            wrong = np.exp(logits - logits.max())
            wrong /= wrong.sum()
            wrong[labels[i]] -= 1
            back = layer @ wrong
            layer -= rate * np.outer(mean, wrong)
            bias -= rate * wrong
            # The average spreads a step over thousands of vectors; give each enough of it to move.
            vectors[buckets] -= rate * 10 * weights[:, None] * back
            done += 1
    towards = layer[:, 1] - layer[:, 0]
    return (vectors @ towards).astype("float32"), float(bias[1] - bias[0])


class Scorer(dict):
    """Scores texts; remembers for each word its place in the arrays of contributions."""

    def __init__(self, contributions: np.ndarray, bias: float) -> None:
        self.contributions, self.bias, self.hashes = contributions, bias, WordHashes()
        self.listed = contributions.tolist()
        self.sums, self.counts = np.zeros(REMEMBERED), np.zeros(REMEMBERED)

    def __missing__(self, word: bytes) -> int:
        found, at = word_features(word), len(self)
        self.sums[at], self.counts[at] = sum(map(self.listed.__getitem__, found)), len(found)
        self[word] = at
        return at

    def score(self, text: bytes) -> float:
        words = text.split()
        total = count = 0.0
        for start in range(0, len(words), REMEMBERED // 2):
            some = words[start : start + REMEMBERED // 2]
            if len(self) + len(some) > REMEMBERED:
                self.clear()
            places = np.fromiter(map(self.__getitem__, some), "int64", len(some))
            pairs = _pairs(self.hashes.of(words[start : start + REMEMBERED // 2 + 1]))
            total += self.sums[places].sum() + self.contributions[pairs].sum(dtype="float64")
            count += self.counts[places].sum() + len(pairs)
        return float(1 / (1 + np.exp(-(total / max(1.0, count) + self.bias))))


@lru_cache(maxsize=1)
def _scorer(contributions: bytes, bias: float) -> Scorer:
    """One for each worker, so that later tasks find the words of earlier ones."""
    return Scorer(np.frombuffer(contributions, "float32"), bias)


def fit(docs: DataFrame, labels: DataFrame, label: str, most_rows: int = MOST_ROWS) -> tuple[np.ndarray, float]:
    """Train on documents that ``labels`` (doc_id, ``label``) marks with 0 or 1; at most ``most_rows`` of them."""
    marked = labels.filter(F.col(label).isin(0, 1) & F.col("doc_id").isNotNull())
    marked = marked.groupBy("doc_id").agg(F.min(label).cast("int").alias("_label"))
    order = F.xxhash64("doc_id")
    some = marked.orderBy(order, "doc_id").limit(most_rows)
    # The sample has at most ``most_rows`` short rows.
    texts = docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("_text"))
    rows = texts.join(F.broadcast(some), "doc_id").orderBy(order, "doc_id", "_text").limit(most_rows).select("_text", "_label")
    found = rows.toArrow()
    return train(found["_text"].to_pylist(), found["_label"].to_pylist())


def score(docs: DataFrame, text: Column, carry: list[Column], model: tuple[np.ndarray, float]) -> DataFrame:
    """``carry`` and ``score``, the probability of label 1, for every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast((model[0].tobytes(), model[1]))
    light = docs.select(*carry, text.alias("_text"))
    schema = light.drop("_text").select("*", F.lit(0.0).alias("score")).schema

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scorer = _scorer(*shared.value)
        for batch in batches:
            scores = [scorer.score(t) for _, texts in in_portions(batch.column(batch.num_columns - 1)) for t in texts]
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], pa.array(scores, pa.float64())], names=[f.name for f in schema])

    return map_arrow(light, judge, schema)
