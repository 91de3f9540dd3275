"""Whitening of embeddings by shifted Cholesky QR.

The centred vectors are the rows of a tall matrix that never leaves its partitions.
Each pass multiplies it with its own transpose (a Gram matrix, as small as a vector
squared), and the Cholesky factor of that makes the rows more orthogonal when they
are divided by it, which is a triangular solve.  A small shift keeps the first factor
from failing on nearly dependent dimensions.  Two more passes remove what the shift
and rounding left.  The product of the factors is the R of the whole matrix, and its
singular values and vectors are the spreads and directions of the data.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import map_arrow

PASSES = 3
#: Tasks that add up the partial matrices.
ADDERS = 16
LARGEST = 2.0**40
#: Directions with less than this share of the largest spread are taken as flat.
FLAT = 1e-9


class FixedPoint:
    """Reads vectors as whole numbers ``floor(scale * c) + offset``, so that their sums are exact in any order."""

    def __init__(self, scale: float, offset: int) -> None:
        self.scale, self.offset = scale, offset

    def lengths(self, vectors: pa.Array) -> np.ndarray:
        """The length of each vector, -1 for null."""
        return pc.fill_null(pc.list_value_length(vectors), -1).to_numpy(zero_copy_only=False)

    def read(self, vectors: pa.Array, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Which vectors have this length and only finite entries, and their numbers, a row each."""
        at = np.flatnonzero(self.lengths(vectors) == length)
        entries = vectors.take(pa.array(at)).flatten().cast(pa.float64()).to_numpy(zero_copy_only=False).reshape(len(at), length)
        finite = np.isfinite(entries).all(axis=1)
        whole = np.floor(entries[finite] * self.scale).clip(-LARGEST, LARGEST)
        return at[finite], whole.astype("int64") + self.offset


def _add_up(rows: DataFrame, partial: Callable[[Iterator[pa.RecordBatch]], dict[int, np.ndarray]], kind: str) -> dict[int, np.ndarray]:
    """The sums over all tasks of what ``partial`` gives for each: arrays by number."""
    schema, names = "number int, sums binary", ["number", "sums"]

    def batch(sums: dict[int, np.ndarray]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(list(sums), pa.int32()), pa.array([s.tobytes() for s in sums.values()], pa.binary())], names=names)

    def of_task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        yield batch(partial(batches))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[int, np.ndarray] = {}
        for b in batches:
            for number, part in zip(*(c.to_pylist() for c in b.columns)):
                sums[number] = sums.get(number, 0) + np.frombuffer(part, kind)
        yield batch(sums)

    dealt = map_arrow(rows, of_task, schema).repartition(ADDERS, "number")
    return {r.number: np.frombuffer(r.sums, kind) for r in map_arrow(dealt, add, schema).collect()}


class Centred:
    """The vectors of a table less their mean: ``count`` of ``length`` entries, with exact ``sums``."""

    def __init__(self, rows: DataFrame, numbers: FixedPoint) -> None:
        self.rows, self.numbers = rows, numbers

        def of_lengths(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
            sums: dict[int, np.ndarray] = defaultdict(int)
            for batch in batches:
                for length in set(numbers.lengths(batch.column(0)).tolist()) - {-1, 0}:
                    found = numbers.read(batch.column(0), length)[1]
                    sums[length] += np.append(found.sum(axis=0), len(found))
            return sums

        found = {length: s for length, s in _add_up(rows, of_lengths, "int64").items() if s[-1]}
        self.length = max(found, key=lambda length: (found[length][-1], length), default=0)
        *sums, self.count = found.get(self.length, np.zeros(1, "int64")).tolist()
        self.sums = np.array(sums, "int64")

    def read(self, vectors: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Places of the vectors that count, and ``count`` times what they are above the mean: whole numbers."""
        at, found = self.numbers.read(vectors, self.length)
        return at, found * self.count - self.sums

    def gram(self, turn: Callable[[np.ndarray], np.ndarray]) -> np.ndarray:
        """The Gram matrix of the centred rows after ``turn``."""
        read, count = self.read, self.count

        def of_task(batches: Iterator[pa.RecordBatch]) -> dict[int, np.ndarray]:
            total = np.zeros(())
            for batch in batches:
                turned = turn(read(batch.column(0))[1] / count)
                total = total + turned.T @ turned
            return dict(enumerate(total)) if total.ndim else {}

        rows = _add_up(self.rows, of_task, "float64")
        return np.stack([rows[i] for i in range(len(rows))])

    def __getstate__(self) -> dict:
        return {k: v for k, v in self.__dict__.items() if k != "rows"}


def triangle(data: Centred) -> np.ndarray:
    """R of the centred rows' QR decomposition; zero if all rows are equal."""
    r = identity = np.eye(data.length)
    for number in range(PASSES):
        gram = data.gram(lambda rows, r=r: np.linalg.solve(r.T, rows.T).T)
        if not gram.any():
            return gram
        # Sums come in blocks, so what rounding adds depends on the length of vectors rather than on their count.
        shift = 11 * data.length * (data.length + 1) * np.finfo("float64").eps * np.trace(gram) * identity
        try:
            factor = np.linalg.cholesky(gram if number else gram + shift)
        except np.linalg.LinAlgError:
            # Dimensions that depend on others stay at zero, however often they are divided.
            factor = np.linalg.cholesky(gram + shift)
        r = factor.T @ r
    return r


def whiten(rows: DataFrame, vector: Column, carry: list[Column], components: int = 8, scale: float = 1024, offset: int = 0) -> DataFrame:
    """``carry`` and each component's value for every row: uncorrelated, with mean 0 and variance 1.

    Entries are rounded down to multiples of 1/``scale`` and then counted in those,
    plus ``offset``; beyond 2**40 they count as that.  Vectors that are null, empty or
    hold null, NaN or infinite entries have no rows, nor have those of another length
    than most.  Columns:

    * ``component``  from 1, by falling variance; flat directions have none
    * ``n``          vectors that count
    * ``deviation``  squared distance of ``n`` times the vector to the sum of all, exact; null if it passes 64 bits
    * ``whitened``   place along the component, in standard deviations
    * ``explained``  the component's share of all variance
    * ``identity_error``  largest difference of the whitened values' covariance from the identity
    """
    data = Centred(rows.select(vector.alias("_vector")), FixedPoint(scale, offset))
    light = rows.select(*carry, vector.alias("_vector"))
    new = {"component": "int", "n": "bigint", "deviation": "bigint", "whitened": "double", "explained": "double", "identity_error": "double"}
    schema = light.drop("_vector").select("*", *[F.lit(None).cast(kind).alias(name) for name, kind in new.items()]).schema
    spreads, directions = np.linalg.svd(triangle(data))[1:] if data.count else (np.zeros(1), np.zeros((1, 0)))
    known = int((spreads[:components] > FLAT * spreads[0]).sum())
    if not known:
        return rows.sparkSession.createDataFrame([], schema)
    explained = spreads**2 / (spreads**2).sum()
    turn = directions[:known].T / (spreads[:known] / np.sqrt(data.count))
    identity_error = float(np.abs(data.gram(lambda centred: centred @ turn) / data.count - np.eye(known)).max())

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at, above = data.read(batch.column(batch.num_columns - 1))
            fits = (above.astype("float64") ** 2).sum(axis=1) < 2.0**63
            several = pa.array(np.repeat(at, known))
            each = lambda values: pa.array(np.tile(values[:known], len(at)))
            yield pa.RecordBatch.from_arrays(
                [
                    *(c.take(several) for c in batch.columns[:-1]),
                    each(np.arange(1, known + 1, dtype="int32")),
                    pa.array(np.full(len(several), data.count)),
                    pa.array(np.repeat((above**2).sum(axis=1), known), mask=np.repeat(~fits, known)),
                    pa.array((above / data.count @ turn).ravel()),
                    each(explained),
                    pa.array(np.full(len(several), identity_error)),
                ],
                names=schema.names,
            )

    return map_arrow(light, project, schema)
