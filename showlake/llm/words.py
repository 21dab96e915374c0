"""Shared text helpers: words, their hashes, hashes of word windows, Arrow batches.

A word is a run of bytes without ASCII white space (space, tab, line feed, vertical tab,
form feed, carriage return), which is how ``bytes.split()`` cuts.
"""

from __future__ import annotations

import weakref
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

REMEMBERED_WORDS = 1 << 19
#: New words are counted in steps of so many; a function that met none for IDLE_STEPS steps forgets all.
STEP_WORDS = 4096
IDLE_STEPS = 32
SLICE_BYTES = 4 << 20
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

#: Lower-cases A-Z and turns every other ASCII character but letters and digits into a space.
#: Bytes from 0x80 up, the parts of all other characters in UTF-8, stay as they are.
PLAIN = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


class Remembered(dict):
    """Results of a function by word; forgotten when full, so memory stays bounded.

    A worker process runs tasks of many kinds, one after another. While one kind meets new
    words, those that only an earlier kind asked for are forgotten.
    """

    __hash__ = object.__hash__
    _all: weakref.WeakSet[Remembered] = weakref.WeakSet()
    _steps = 0

    def __init__(self, compute: Callable[[bytes], object], limit: int = REMEMBERED_WORDS):
        super().__init__()
        self.compute, self.limit, self.latest = compute, limit, Remembered._steps
        self._all.add(self)

    def __missing__(self, word: bytes):
        value = self.compute(word)
        if len(self) >= self.limit:
            self.clear()
        self[word] = value
        if len(self) % STEP_WORDS == 0:
            self._forget_idle()
        return value

    def _forget_idle(self) -> None:
        Remembered._steps += 1
        self.latest = Remembered._steps
        for other in list(self._all):
            if self.latest - other.latest > IDLE_STEPS:
                other.clear()


_hashes = Remembered(xxhash.xxh3_64_intdigest)


def word_hashes(words: list[bytes]) -> np.ndarray:
    """A 64-bit hash of each word."""
    return np.fromiter(map(_hashes.__getitem__, words), np.uint64, len(words))


def mixed(h: np.ndarray) -> np.ndarray:
    """Spread every bit of each 64-bit value over the whole value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def window_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """A 64-bit hash of every ``size`` consecutive words; empty if there are fewer."""
    count = len(hashes) - size + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    combined = hashes[:count].copy()
    for i in range(1, size):
        combined *= MULTIPLIER
        combined += hashes[i : i + count]
    return mixed(combined)


def text_bytes(text: str | None) -> bytes:
    return (text or "").encode("utf-8", "replace")


def plain_words(data: bytes) -> list[bytes]:
    """Words of letters and digits, A-Z in lower case."""
    return data.translate(PLAIN).split()


def small_slices(
    batches: Iterator[pa.RecordBatch], column: str = "text", size: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each holds about ``size`` bytes of text, or one longer text."""
    for batch in batches:
        lengths = pc.fill_null(pc.binary_length(batch.column(column)), 0)
        parts = np.cumsum(lengths.to_numpy(zero_copy_only=False)) // size
        starts = [0, *(np.flatnonzero(np.diff(parts)) + 1).tolist(), batch.num_rows]
        for start, stop in zip(starts, starts[1:]):
            if stop > start:
                yield batch.slice(start, stop - start)


def binaries(values: list[bytes]) -> pa.Array:
    return pa.array(values, pa.binary())
