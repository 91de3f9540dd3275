"""Counting quotient filters: compact counters of whole numbers, without loss.

Numbers below a power of two are shuffled by a permutation that can be undone, which
spreads them evenly.  The upper bits of a shuffled number, its quotient, are not
stored: numbers are kept in order, with a tally of how many each quotient has.  The
lower bits, the remainder, are stored in full, so different numbers never share a
counter.  Counts take one byte each; the few large ones stand apart.

Filters are sorted, so those of many tasks are merged part by part.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillroll.llm.workers import map_arrow

FACTOR = 0x9E3779B97F4A7C15
#: Numbers that a task gathers before it makes a filter of them, and that a part of the merged filter stands for.
GATHERED = 2_000_000
SCHEMA = "part int, tallies binary, remainders binary, counts binary, large binary"


class Permutation:
    """Shuffles the numbers below 2**``bits``, and puts them back."""

    def __init__(self, bits: int) -> None:
        self.mask, self.shift = np.uint64((1 << bits) - 1), np.uint64((bits + 1) // 2)
        self.factor, self.inverse = np.uint64(FACTOR % (1 << bits)), np.uint64(pow(FACTOR, -1, 1 << bits))

    def _turn(self, numbers: np.ndarray, factor: np.uint64) -> np.ndarray:
        numbers = numbers * factor & self.mask
        return (numbers ^ numbers >> self.shift) * factor & self.mask

    def shuffled(self, numbers: np.ndarray) -> np.ndarray:
        return self._turn(numbers, self.factor)

    def restored(self, numbers: np.ndarray) -> np.ndarray:
        return self._turn(numbers, self.inverse)


def tally(numbers: np.ndarray, counts: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Distinct ``numbers`` in order, with their counts added up."""
    if counts is None:
        return np.unique(numbers, return_counts=True)
    order = np.argsort(numbers, kind="stable")
    numbers, counts = numbers[order], counts[order]
    starts = np.flatnonzero(np.append(True, numbers[1:] != numbers[:-1])[: len(numbers)])
    return numbers[starts], np.add.reduceat(counts, starts) if len(starts) else counts


def write_filter(numbers: np.ndarray, counts: np.ndarray, bits: int) -> tuple[bytes, bytes, bytes, bytes]:
    """Tallies, remainders, counts and large counts of sorted distinct ``numbers`` below 2**``bits``."""
    quotient_bits = min(bits, max(0, len(numbers).bit_length() - 3))
    rest = np.uint64(bits - quotient_bits)
    tallies = np.bincount((numbers >> rest).astype("int64"), minlength=1 << quotient_bits).astype("<u4")
    remainders = (numbers & np.uint64((1 << int(rest)) - 1)).astype("<u8").view("uint8").reshape(-1, 8)[:, : (int(rest) + 7) // 8]
    large = counts[counts >= 255].astype("<i8")
    return tallies.tobytes(), remainders.tobytes(), np.minimum(counts, 255).astype("uint8").tobytes(), large.tobytes()


def read_filter(tallies: bytes, remainders: bytes, counts: bytes, large: bytes, bits: int) -> tuple[np.ndarray, np.ndarray]:
    """The sorted numbers and counts that ``write_filter`` was given."""
    per_quotient = np.frombuffer(tallies, "<u4")
    rest = bits - (len(per_quotient).bit_length() - 1)
    quotients = np.repeat(np.arange(len(per_quotient), dtype="uint64"), per_quotient)
    stored = np.zeros((len(quotients), 8), "uint8")
    width = (rest + 7) // 8
    stored[:, :width] = np.frombuffer(remainders, "uint8").reshape(len(quotients), width)
    numbers = quotients << np.uint64(rest) | stored.view("<u8").ravel()
    full = np.frombuffer(counts, "uint8").astype("int64")
    full[full == 255] = np.frombuffer(large, "<i8")
    return numbers, full


def count_numbers(rows: DataFrame, numbers_of, bits: int, expected: int, least: int) -> DataFrame:
    """(key bigint, count bigint) of the numbers that ``count_in_parts`` finds."""

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for keys, counts in read_parts(batch):
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(counts)], names=["key", "count"])

    return map_arrow(count_in_parts(rows, numbers_of, bits, expected, least), spread, "key bigint, count bigint")


def read_parts(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Numbers and counts of each part in a batch of what ``count_in_parts`` returns."""
    for keys, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
        yield np.frombuffer(keys, "<i8"), np.frombuffer(counts, "<i8")


def count_in_parts(rows: DataFrame, numbers_of, bits: int, expected: int, least: int) -> DataFrame:
    """(keys binary, counts binary): the numbers that occur at least ``least`` times, a row for each part.

    ``numbers_of`` takes an Arrow batch of ``rows`` and gives the numbers in it, as
    uint64 below 2**``bits``, which is at most 63.  ``expected`` numbers, roughly, decide into how many
    parts the filters are cut; a task merges one part at a time.
    """
    part_bits = min(bits, (expected // GATHERED).bit_length())
    permutation, rest = Permutation(bits), bits - part_bits

    def filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def write() -> pa.RecordBatch:
            numbers, counts = tally(permutation.shuffled(np.concatenate(gathered)))
            parts, starts = np.unique(numbers >> np.uint64(rest), return_index=True)
            inside = numbers & np.uint64((1 << rest) - 1)
            cut = zip(np.split(inside, starts[1:]), np.split(counts, starts[1:]))
            columns = list(zip(*(write_filter(n, c, rest) for n, c in cut)))
            return pa.RecordBatch.from_arrays([pa.array(parts.astype("int32")), *(pa.array(c, pa.binary()) for c in columns)], names=names)

        names = [c.split()[0] for c in SCHEMA.split(", ")]
        gathered, held = [], 0
        for batch in batches:
            numbers = numbers_of(batch)
            if len(numbers):
                gathered.append(numbers)
                held += len(numbers)
            if held >= GATHERED:
                yield write()
                gathered, held = [], 0
        if gathered:
            yield write()

    def merge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def frequent() -> pa.RecordBatch:
            numbers, counts = tally(*map(np.concatenate, zip(*opened)))
            kept = counts >= least
            whole = numbers[kept] | np.uint64(part << rest)
            columns = permutation.restored(whole).astype("<i8").tobytes(), counts[kept].astype("<i8").tobytes()
            return pa.RecordBatch.from_arrays([pa.array([c], pa.binary()) for c in columns], names=["keys", "counts"])

        part, opened, held, settled = None, [], 0, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns)):
                if row[0] != part:
                    if opened:
                        yield frequent()
                    part, opened, held, settled = row[0], [], 0, 0
                opened.append(read_filter(*row[1:], rest))
                held += len(opened[-1][0])
                if held > 2 * settled + GATHERED:
                    opened = [tally(*map(np.concatenate, zip(*opened)))]
                    held = settled = len(opened[0][0])
        if opened:
            yield frequent()

    dealt = map_arrow(rows, filters, SCHEMA).repartition(F.col("part")).sortWithinPartitions("part")
    return map_arrow(dealt, merge, "keys binary, counts binary")
