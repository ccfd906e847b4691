"""Words of a text as numbers, for set and window comparisons inside Arrow batches."""

from __future__ import annotations

import ctypes
from collections.abc import Callable, Iterator
from typing import TypeVar

import numpy as np
import pyarrow as pa
import xxhash

T = TypeVar("T")
#: Words remembered per Python worker before the table starts anew (about 100 bytes each).
REMEMBERED_WORDS = 200_000


class WordNumbers(dict):
    """64-bit number of each word (bytes), computed once per worker."""

    def __missing__(self, word: bytes) -> int:
        if len(self) >= REMEMBERED_WORDS:
            self.clear()
        number = self[word] = xxhash.xxh3_64_intdigest(word)
        return number

    def of(self, words: list[bytes]) -> np.ndarray:
        return np.fromiter(map(self.__getitem__, words), np.uint64, len(words))


def hand_back_memory() -> None:
    """Return memory that this worker has freed but still holds to the system, for the other processes of the machine."""
    pa.default_memory_pool().release_unused()
    trim = getattr(ctypes.CDLL(None), "malloc_trim", None)  # only some C libraries have it
    if trim:
        trim(0)


#: What this Python worker remembers about words from task to task.
REMEMBERED: dict[str, object] = {}


def remembered(name: str, make: Callable[[], T]) -> T:
    """The table called ``name``, made by ``make`` if this worker doesn't hold it.

    Workers serve the tasks of many jobs. A task that needs another table drops the ones that
    earlier jobs left, so a worker never holds more than one.
    """
    if name not in REMEMBERED:
        REMEMBERED.clear()
        hand_back_memory()
        REMEMBERED[name] = make()
    return REMEMBERED[name]


def mixed(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit numbers so that every bit depends on every input bit."""
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    x = (x ^ (x >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return x ^ (x >> np.uint64(32))


def window_numbers(numbers: np.ndarray, width: int) -> np.ndarray:
    """One 64-bit number per run of ``width`` words; order within the run counts."""
    n = len(numbers) - width + 1
    out = np.zeros(max(n, 0), np.uint64)
    factor = 0x9E3779B97F4A7C15
    for k in range(width if n > 0 else 0):
        out += numbers[k:k + n] * np.uint64(factor)
        factor = factor * 0x9E3779B97F4A7C15 % 2 ** 64
    return mixed(out)


def indexes(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for each start, as many as its size says."""
    return np.arange(int(sizes.sum())) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def column_bytes(batch: pa.RecordBatch, name: str) -> list[bytes | None]:
    """A string column as UTF-8 bytes."""
    return batch.column(name).cast(pa.binary()).to_pylist()


def each_bytes(batch: pa.RecordBatch, name: str) -> Iterator[bytes | None]:
    """A string column as UTF-8 bytes, one value in memory at a time."""
    return (value.as_py() for value in batch.column(name).cast(pa.binary()))


def in_slices(batches: Iterator[pa.RecordBatch], rows: int = 1000) -> Iterator[pa.RecordBatch]:
    """The same rows in small batches, as each batch is held several times while it is worked on."""
    for batch in batches:
        for at in range(0, batch.num_rows, rows):
            yield batch.slice(at, rows)


def in_blocks(texts: list[bytes | None], block_bytes: int = 4 << 20) -> Iterator[range]:
    """Index ranges of neighbouring texts that hold about ``block_bytes`` together.

    Splitting a text into words takes many times its size, so this bounds memory by the
    block or by the longest text.
    """
    start = size = 0
    for i, text in enumerate(texts):
        size += len(text or b"")
        if size >= block_bytes:
            yield range(start, i + 1)
            start, size = i + 1, 0
    if start < len(texts):
        yield range(start, len(texts))
