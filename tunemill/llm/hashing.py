"""Vectorised hashing for NumPy arrays."""

from __future__ import annotations

import numpy as np

# The increment and multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def mix_hash64(values: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each 64-bit integer with SplitMix64. The mapping is one-to-one for a given ``seed``."""
    mixed = values.view(np.uint64) + np.uint64((seed + 1) * _GOLDEN_GAMMA % 2**64)
    mixed = (mixed ^ (mixed >> np.uint64(30))) * np.uint64(_MULTIPLIERS[0])
    mixed = (mixed ^ (mixed >> np.uint64(27))) * np.uint64(_MULTIPLIERS[1])
    return mixed ^ (mixed >> np.uint64(31))
