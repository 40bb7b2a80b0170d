"""The levels of an n-gram trie as sorted, memory-mapped tables with monotone pointers.

A level holds the keys of its n-grams in order.  A key is the number of the n-gram's context
followed by the number of what comes after it, so the successors of a context lie side by side
and a search runs over them alone.  Keys are kept as Elias and Fano did: the lower bits of each in
an array, and for the upper bits one monotone pointer to where each value of them starts.

Spark writes a level as one file for each range of keys.  Workers map the files into memory and
read the parts that they touch, whatever the size of the level.
"""

from __future__ import annotations

import os
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sluice.llm.unit_tokens import local_path, shared_file
from sluice.workspace import fresh_dir, list_files

#: Keys in one file.
BLOCK_KEYS = 1 << 21
#: Numbers at the start of a file: first key, keys, bits of the lower part, pointers, and the bytes of a lower part and of each of two values.
_HEAD = 7


def pack_block(keys: np.ndarray, values: list[np.ndarray]) -> bytes:
    """One file: sorted distinct ``keys`` and one or two unsigned values for each."""
    first = int(keys[0])
    offsets = (keys - keys[0]).astype(np.uint64)
    low_bits = max(0, int(offsets[-1]) // len(keys)).bit_length()
    width = next(w for w in (1, 2, 4, 8) if low_bits <= 8 * w)
    low_bits = min(8 * width, low_bits + 3)  # about eight keys share a pointer
    high = (offsets >> np.uint64(low_bits)).astype(np.int64)
    pointers = np.searchsorted(high, np.arange(int(high[-1]) + 2)).astype("<u4")
    low = (offsets & np.uint64((1 << low_bits) - 1)).astype(f"<u{width}").tobytes()
    head = np.array([first, len(keys), low_bits, len(pointers), width, *([v.itemsize for v in values] + [0])[:2]], "<i8").tobytes()
    return b"".join([head, pointers.tobytes(), *(v.tobytes() for v in values), low])


def as_counts(amounts: np.ndarray) -> np.ndarray:
    """Counts in four bytes each, or in eight where a block holds one that needs them."""
    return amounts.astype("<u4" if amounts.max() < 1 << 32 else "<u8")


class Block:
    """One mapped file."""

    def __init__(self, path: str):
        data = np.memmap(path, np.uint8, "r")
        self.first, self.size, self._low_bits, n, width, *sizes = data[: 8 * _HEAD].view("<i8").tolist()
        at = 8 * _HEAD
        self._pointers = data[at : at + 4 * n].view("<u4")
        at += 4 * n
        self.values = []
        for size in filter(None, sizes):
            self.values.append(data[at : at + size * self.size].view(f"<u{size}"))
            at += size * self.size
        self._low = data[at : at + width * self.size].view(f"<u{width}")  # the writer's line end follows

    def find(self, keys: np.ndarray) -> np.ndarray:
        """Position of each key, or -1."""
        offsets = (keys - self.first).astype(np.uint64)
        high = (offsets >> np.uint64(self._low_bits)).astype(np.int64)
        out = np.full(len(keys), -1, np.int64)
        at = np.flatnonzero(high < len(self._pointers) - 1)
        low = (offsets[at] & np.uint64((1 << self._low_bits) - 1)).astype(self._low.dtype)
        begin, end = (self._pointers[high[at] + i].astype(np.int64) for i in (0, 1))
        while len(at):
            some = begin < end
            at, low, begin, end = at[some], low[some], begin[some], end[some]
            middle = (begin + end) >> 1
            there = self._low[middle]
            hit = there == low
            out[at[hit]] = middle[hit]
            less = there < low
            begin, end = np.where(less, middle + 1, begin), np.where(less, end, middle)
            left = ~hit
            at, low, begin, end = at[left], low[left], begin[left], end[left]
        return out


class Level:
    """A whole level: its blocks in order of their keys."""

    def __init__(self, paths: list[str]):
        self._blocks = sorted((Block(p) for p in paths if os.path.getsize(p) > 8 * _HEAD), key=lambda b: b.first)
        self._firsts = np.array([b.first for b in self._blocks], np.int64)
        self._starts = np.cumsum([0] + [b.size for b in self._blocks])

    def find(self, keys: np.ndarray, *columns: int) -> list[np.ndarray]:
        """The number of each key in the level, or -1, and its values in ``columns``, 0 where it is missing."""
        out = [np.full(len(keys), -1, np.int64), *(np.zeros(len(keys), np.int64) for _ in columns)]
        where = np.searchsorted(self._firsts, keys, "right") - 1
        for i, block in enumerate(self._blocks):
            at = np.flatnonzero(where == i)
            found = block.find(keys[at])
            known = found >= 0
            out[0][at[known]] = found[known] + self._starts[i]
            for c, column in enumerate(columns):
                out[c + 1][at[known]] = block.values[column][found[known]]
        return out

    def value(self, numbers: np.ndarray, column: int) -> np.ndarray:
        """A value of the keys with the given numbers."""
        out = np.zeros(len(numbers), np.int64)
        where = np.searchsorted(self._starts, numbers, "right") - 1
        for i, block in enumerate(self._blocks):
            at = np.flatnonzero(where == i)
            out[at] = block.values[column][numbers[at] - self._starts[i]]
        return out


def write_level(
    rows: DataFrame, size: int, values: Callable[[np.ndarray, np.ndarray], list[np.ndarray]], tag: str
) -> tuple[str, ...]:
    """Write ``rows(key, amount)``, ``size`` distinct keys, and send the level to all workers; returns its files' names there.

    ``values`` makes the columns to keep from the keys and amounts of a block.
    """

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        parts = [[b.column(i).to_numpy() for i in range(2)] for b in batches if b.num_rows]
        if parts:
            keys, amounts = (np.concatenate(x) for x in zip(*parts))
            yield pa.RecordBatch.from_arrays([pa.array([pack_block(keys, values(keys, amounts))], pa.binary())], ["block"])

    spark = rows.sparkSession
    path = fresh_dir(spark, tag)
    ordered = rows.repartitionByRange(-(-max(1, size) // BLOCK_KEYS), "key").sortWithinPartitions("key")
    ordered.mapInArrow(blocks, "block binary").select(F.col("block").cast("string")).write.text(path)
    return tuple(shared_file(spark, file) for file, _ in list_files(spark, path))


@lru_cache(maxsize=16)
def level(names: tuple[str, ...]) -> Level:
    """A level sent to this worker, mapped once."""
    return Level([local_path(n) for n in names])
