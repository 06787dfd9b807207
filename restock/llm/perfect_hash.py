"""A minimal perfect hash over pairs of 64-bit hashes, built and probed with numpy."""

from __future__ import annotations

import io

import numpy as np

from restock.llm.words import mix

_ROOM = 1.6   # slots per key on each level


def _slots(first: np.ndarray, second: np.ndarray, level: int, size: int) -> np.ndarray:
    seed = np.uint64(2 * level + 1)
    return (mix(first + mix(second * seed + seed)) % np.uint64(size)).astype(np.int64)


class PerfectHash:
    """Maps n distinct keys to 0..n-1 in about three bits a key.

    On each level the keys that have a slot to themselves set its bit; the
    others go on to the next level.  A key's number is the count of set bits
    before its own.  A key that was not given gets -1 or some key's number, so
    callers keep a fingerprint beside each number.
    """

    def __init__(self, sizes: list[int], words: np.ndarray):
        self.sizes, self.words = sizes, words
        self.before = np.concatenate([[0], np.cumsum(np.bitwise_count(words), dtype=np.int64)])

    @classmethod
    def build(cls, first: np.ndarray, second: np.ndarray) -> PerfectHash:
        sizes, levels = [], []
        while len(first):
            size = 64 * int(np.ceil(_ROOM * len(first) / 64))
            slot = _slots(first, second, len(sizes), size)
            alone = np.bincount(slot, minlength=size) == 1
            sizes.append(size)
            levels.append(np.packbits(alone, bitorder="little").view(np.uint64))
            first, second = first[~alone[slot]], second[~alone[slot]]
        return cls(sizes, np.concatenate(levels) if levels else np.zeros(0, np.uint64))

    def numbers(self, first: np.ndarray, second: np.ndarray) -> np.ndarray:
        found = np.full(len(first), -1, np.int64)
        left, base = np.arange(len(first)), 0
        for level, size in enumerate(self.sizes):
            slot = _slots(first[left], second[left], level, size) + base
            word, bit = slot >> 6, (slot & 63).astype(np.uint64)
            held = (self.words[word] >> bit) & np.uint64(1) == 1
            lower = self.words[word] & ((np.uint64(1) << bit) - np.uint64(1))
            found[left[held]] = (self.before[word] + np.bitwise_count(lower))[held]
            left, base = left[~held], base + size
        return found


def pack(**arrays: np.ndarray) -> bytes:
    """Named arrays as one binary cell."""
    out = io.BytesIO()
    np.savez(out, **arrays)
    return out.getvalue()


def unpack(cell: bytes) -> dict[str, np.ndarray]:
    with np.load(io.BytesIO(cell)) as held:
        return dict(held)
