"""Minimal perfect hashing, after Limasset et al., "Fast and scalable minimal perfect hashing for massive key sets"."""

from __future__ import annotations

import numpy as np

from tunemill.llm.hashing import mix_hash64

# Bits allocated per key at each level. With 2, a lookup probes 1.6 levels on average, at a total of 3.3 bits per key.
_BITS_PER_KEY = 2

_POPCOUNT_TABLE = np.array([byte.bit_count() for byte in range(256)])


class PerfectHash:
    """Maps n distinct 64-bit keys to unique slots from 0 to n - 1, without storing the keys.

    Each level hashes keys into a bit array. Keys with no collision set their bit, and colliding keys move on to the
    next level. A key's slot is the rank of its bit: the number of set bits before it.
    """

    def __init__(self, level_bits: list[int], bits: np.ndarray):
        self._level_bits = level_bits
        self._bits = bits
        self._ones_before = np.cumsum(_POPCOUNT_TABLE[bits]) - _POPCOUNT_TABLE[bits]

    @classmethod
    def build(cls, keys: np.ndarray) -> PerfectHash:
        """Build a minimal perfect hash function for ``keys``."""
        if len(np.unique(keys)) < len(keys):
            raise ValueError("The keys of a perfect hash must be distinct")
        levels = []
        while len(keys):
            size = (_BITS_PER_KEY * len(keys) // 8 + 1) * 8
            positions = _bit_positions(keys, len(levels), size)
            levels.append(np.bincount(positions, minlength=size) == 1)
            keys = keys[~levels[-1][positions]]
        bits = np.packbits(
            np.concatenate([np.zeros(0, bool), *levels]), bitorder="little"
        )
        return cls([len(level) for level in levels], bits)

    @classmethod
    def from_bytes(cls, data: bytes) -> PerfectHash:
        """Deserialize the output of :meth:`to_bytes`."""
        header = np.frombuffer(data, "<u8", 1 + int.from_bytes(data[:8], "little"))
        return cls(header[1:].tolist(), np.frombuffer(data[header.nbytes :], np.uint8))

    def to_bytes(self) -> bytes:
        """Serialize the level count and level sizes as little-endian uint64, followed by the bit arrays, LSB first."""
        return (
            np.array([len(self._level_bits), *self._level_bits], "<u8").tobytes()
            + self._bits.tobytes()
        )

    def slots(self, keys: np.ndarray) -> np.ndarray:
        """Look up each key's slot. An unknown key returns either -1 or another key's slot."""
        slots = np.full(len(keys), -1)
        pending = np.arange(len(keys))
        level_start = 0
        for level, size in enumerate(self._level_bits):
            byte, bit = np.divmod(
                level_start + _bit_positions(keys[pending], level, size), 8
            )
            found = self._bits[byte] >> bit & 1 == 1
            slots[pending[found]] = (
                self._ones_before[byte]
                + _POPCOUNT_TABLE[self._bits[byte] & (1 << bit) - 1]
            )[found]
            pending = pending[~found]
            level_start = level_start + size
            if not len(pending):
                break
        return slots


def _bit_positions(keys: np.ndarray, level: int, size: int) -> np.ndarray:
    return (mix_hash64(keys, seed=level + 1) % np.uint64(size)).astype(np.int64)
