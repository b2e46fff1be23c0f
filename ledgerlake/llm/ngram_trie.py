"""A compact trie of word triples with quantised probabilities.

Each level is one strictly rising list of numbers.  An entry's number is the
place of its parent times the number of words, plus its own word: pointer and
word in one.  So all successors of a context lie together, and looking for a
word among them is a search in one rising list.

Rising lists are stored by Elias and Fano's method: the low bits of each number
as they are, the high bits as steps in unary, about two bits each.  A list is
cut into blocks, whose first numbers say which block may hold a number.

Levels are arrays in one run of bytes, which can be mapped from a file.
"""

from __future__ import annotations

import mmap
from collections.abc import Sequence

import numpy as np

_BLOCK = 1 << 14
#: Logarithms are stored in 65,536 steps from -16 to 16.
_STEPS, _LOWEST = 2048, -16


class RisingList:
    """Strictly rising numbers below 2**63 in Elias-Fano form."""

    def __init__(self, low: np.ndarray, high: np.ndarray, blocks: np.ndarray, size: int, shift: int):
        self.low, self.high, self.blocks, self.size, self.shift = low, high, blocks, size, shift

    @classmethod
    def pack(cls, numbers: np.ndarray) -> RisingList:
        numbers = numbers.astype(np.uint64)
        size = len(numbers)
        shift = max(0, (int(numbers[-1]) // size).bit_length() - 1) if size else 0
        low, high, blocks, at = [], [], [], 0
        for first in range(0, size, _BLOCK):
            part = numbers[first : first + _BLOCK]
            # steps are counted from the block's first number, so a block is read on its own
            steps = (part >> np.uint64(shift)) - (part[0] >> np.uint64(shift))
            bits = np.zeros(int(steps[-1]) + len(part), np.uint8)
            bits[steps.astype(np.int64) + np.arange(len(part))] = 1
            packed = np.packbits(bits)
            blocks.append((int(part[0]), at))
            at += len(packed)
            high.append(packed)
            planes = part[:, None] >> np.arange(shift, dtype=np.uint64) & np.uint64(1)
            low.append(np.packbits(planes.astype(np.uint8)))
        join = lambda parts: np.concatenate(parts) if parts else np.zeros(0, np.uint8)
        return cls(join(low), join(high), np.array([*blocks, (0, at)], np.int64), size, shift)

    def block(self, number: int) -> np.ndarray:
        """The numbers of one block."""
        first, count = number * _BLOCK, min(_BLOCK, self.size - number * _BLOCK)
        bits = np.unpackbits(self.high[self.blocks[number, 1] : self.blocks[number + 1, 1]])
        steps = np.flatnonzero(bits)[:count] - np.arange(count) + (int(self.blocks[number, 0]) >> self.shift)
        numbers = steps.astype(np.int64) << self.shift
        if self.shift:
            start = first * self.shift // 8  # blocks start at whole bytes, as their size is a multiple of eight
            planes = np.unpackbits(self.low[start : start + -(-count * self.shift // 8)], count=count * self.shift)
            wide = np.zeros((count, 64), np.uint8)
            wide[:, : self.shift] = planes.reshape(count, self.shift)
            numbers += np.packbits(wide, axis=1, bitorder="little").view("<i8")[:, 0]
        return numbers

    def find(self, numbers: np.ndarray) -> np.ndarray:
        """The place of each of ``numbers``, which are in rising order; -1 where it is missing."""
        places = np.full(len(numbers), -1, np.int64)
        bounds = np.searchsorted(numbers, self.blocks[:-1, 0])
        for number, (start, end) in enumerate(zip(bounds, [*bounds[1:], len(numbers)])):
            if start < end:
                held, asked = self.block(number), numbers[start:end]
                at = np.minimum(np.searchsorted(held, asked), len(held) - 1)
                places[start:end] = np.where(held[at] == asked, at + number * _BLOCK, -1)
        return places


def quantised(logs: np.ndarray, up: bool = False) -> np.ndarray:
    """Logarithms in 16 bits, rounded down, or up for those that are subtracted; so no sum of probabilities passes 1."""
    steps = (np.ceil if up else np.floor)((logs - _LOWEST) * _STEPS)
    return np.clip(steps, 0, 65535).astype(np.uint16)


def restored(codes: np.ndarray) -> np.ndarray:
    return codes / _STEPS + _LOWEST


class NgramTrie:
    """Levels of a trie, each a rising list of entries with columns of quantised logarithms.

    ``pack`` lays levels out in one run of bytes; ``NgramTrie(buffer)`` reads
    them in place, from memory or from a mapped file.
    """

    def __init__(self, buffer):
        counts = np.frombuffer(buffer, np.int64, 2)
        self.words, levels = int(counts[0]), int(counts[1])
        self.levels: list[tuple[RisingList, np.ndarray]] = []
        at = 16
        for _ in range(levels):
            size, shift, low, high, blocks, columns = np.frombuffer(buffer, np.int64, 6, at).tolist()
            at += 48
            parts = []
            for kind, length in ((np.int64, 2 * blocks), (np.uint8, low), (np.uint8, high), (np.uint16, size * columns)):
                parts.append(np.frombuffer(buffer, kind, length, at))
                at += -(-parts[-1].nbytes // 8) * 8
            entries = RisingList(parts[1], parts[2], parts[0].reshape(-1, 2), size, shift)
            self.levels.append((entries, parts[3].reshape(columns, size)))

    @staticmethod
    def pack(words: int, levels: Sequence[tuple[np.ndarray, Sequence[np.ndarray]]]) -> bytes:
        """Bytes of a trie over ``words`` words from each level's rising entries and quantised columns."""
        parts = [np.array([words, len(levels)], np.int64).tobytes()]
        for numbers, columns in levels:
            entries = RisingList.pack(numbers)
            head = [entries.size, entries.shift, len(entries.low), len(entries.high), len(entries.blocks), len(columns)]
            values = np.concatenate([np.asarray(c, np.uint16) for c in columns]) if columns else np.zeros(0, np.uint16)
            for part in (np.array(head, np.int64), entries.blocks, entries.low, entries.high, values):
                parts.append(part.tobytes() + bytes(-part.nbytes % 8))
        return b"".join(parts)

    @classmethod
    def open(cls, path: str) -> NgramTrie:
        """The trie in a file, mapped; only what searches touch is read."""
        with open(path, "rb") as file:
            return cls(mmap.mmap(file.fileno(), 0, access=mmap.ACCESS_READ))

    def successors(self, level: int, parents: np.ndarray, words: np.ndarray) -> np.ndarray:
        """Places on ``level`` of ``words`` below ``parents``, places on the level above; -1 if missing."""
        places = np.full(len(words), -1, np.int64)
        known = np.flatnonzero((parents >= 0) & (words >= 0))
        numbers = parents[known] * self.words + words[known]
        order = np.argsort(numbers, kind="stable")
        places[known[order]] = self.levels[level][0].find(numbers[order])
        return places

    def value(self, level: int, column: int, places: np.ndarray, missing: np.ndarray | float) -> np.ndarray:
        """A column's logarithms at ``places``; ``missing`` where a place is -1."""
        codes = self.levels[level][1][column]
        if not codes.size:
            return np.broadcast_to(np.asarray(missing, float), places.shape)
        return np.where(places >= 0, restored(codes[np.maximum(places, 0)]), missing)
