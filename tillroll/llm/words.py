"""Hashes of words and of runs of words, with numpy."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
from xxhash import xxh3_64_intdigest

#: Words whose hashes a worker remembers before it starts anew.
REMEMBERED = 1_000_000
#: Below this character all Unicode versions agree on letters and numbers, and none can be composed.
LATIN_END = "\u0250"
FACTOR = np.uint64(0x9E3779B97F4A7C15)


class WordHashes(dict):
    """64-bit hashes of words (bytes), worked out once for each word."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED:
            self.clear()
        found = self[word] = xxh3_64_intdigest(word)
        return found

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), "uint64", len(words))


def mix(values: np.ndarray) -> np.ndarray:
    """Spread each 64-bit value over all its bits."""
    values = (values ^ (values >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return values ^ (values >> np.uint64(29))


def windows(hashes: np.ndarray, size: int) -> np.ndarray:
    """A hash of each run of ``size`` words; of all words together if there are fewer, and none without words."""
    size = min(size, len(hashes)) or 1
    count = max(0, len(hashes) - size + 1)
    out = np.full(count, size, "uint64")
    for k in range(size):
        out = out * FACTOR + hashes[k : k + count]
    return mix(out)


def byte_letters() -> dict[str, int]:
    """The letter that byte-level vocabularies write for each byte: printable Latin-1 as it is, the others from U+0100 on."""
    printable = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    others = [b for b in range(256) if b not in set(printable)]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class Remembered(dict):
    """What ``work_out`` gives for each key, worked out once while the key stays in use.

    It holds up to ``most`` keys and as many older ones.  When it is full, the older
    ones go, except those asked for again since.  Very long keys are not kept.
    """

    def __init__(self, work_out: Callable, most: int = 600_000, longest: int = 100) -> None:
        super().__init__()
        self.work_out, self.most, self.longest = work_out, most, longest
        self.older: dict = {}

    def __missing__(self, key):
        found = self.older.pop(key, None)
        if found is None:
            found = self.work_out(key)
        if len(key) <= self.longest:
            if len(self) >= self.most:
                self.older = dict(self)
                self.clear()
            self[key] = found
        return found
