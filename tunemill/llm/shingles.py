"""Word shingling, min-max hash signatures, and exact Jaccard comparison of a bounded batch of shingle sets."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

from tunemill.llm.batches import dictionary_encode_words
from tunemill.llm.hashing import mix_hash64

# Shingles are permuted in chunks of this size so that the working set fits in the CPU cache.
_SHINGLES_PER_CHUNK = 1024


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Return the sorted, distinct 64-bit hashes of all ``width``-word shingles, ignoring ASCII case.

    A text with fewer than ``width`` words produces one shingle, and a text with no words produces none.
    """
    words = text.lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    return _deduplicate_sorted(_hash_shingles(hashes, width))


def shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Compute :func:`shingle_set` for each text, treating null as empty. Each distinct word is hashed only once."""
    text_ids, word_ids, vocab = dictionary_encode_words(pc.ascii_lower(texts))
    hashes = np.fromiter(
        map(xxh3_64_intdigest, vocab.to_numpy(zero_copy_only=False)), np.uint64
    )[word_ids]
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))
    shingles = _hash_shingles(hashes, width)
    return [
        _deduplicate_sorted(
            shingles[start : end - width + 1]
            if end - start >= width
            else _hash_shingles(hashes[start:end], width)
        )
        for start, end in pairwise(offsets.tolist())
    ]


def _hash_shingles(hashes: np.ndarray, width: int) -> np.ndarray:
    count = max(1, len(hashes) - width + 1)
    shingles = hashes[:count]
    for offset in range(1, min(width, len(hashes))):
        shingles = mix_hash64(shingles) + hashes[offset : offset + count]
    return shingles


def _deduplicate_sorted(shingles: np.ndarray) -> np.ndarray:
    shingles = np.sort(shingles)
    return np.concatenate([shingles[:1], shingles[1:][shingles[1:] != shingles[:-1]]])


class MinMaxHasher:
    """Computes signatures as described in Ji et al., "Min-Max Hash for Jaccard Similarity" (2013).

    Under a random permutation, two sets have the same minimum with probability equal to their Jaccard similarity.
    The same holds for the maximum. Using both halves the number of permutations and slightly reduces variance.
    """

    def __init__(self, length: int, seed: int = 0):
        if length % 2:
            raise ValueError("A signature has two values for each permutation")
        self._multipliers = mix_hash64(np.arange(length // 2), seed).astype(
            np.uint32
        ) | np.uint32(1)

    def signature(self, shingles: np.ndarray) -> np.ndarray:
        """Return the signature of a non-empty set: all minima, then all maxima, so no band uses a permutation twice."""
        values = mix_hash64(shingles).astype(np.uint32)
        minima = np.uint32(2**32 - 1)
        maxima = np.uint32(0)
        for start in range(0, len(values), _SHINGLES_PER_CHUNK):
            permuted = np.multiply.outer(
                self._multipliers, values[start : start + _SHINGLES_PER_CHUNK]
            )
            minima = np.minimum(minima, permuted.min(axis=1))
            maxima = np.maximum(maxima, permuted.max(axis=1))
        return np.concatenate([minima, maxima])


def band_hashes(signatures: np.ndarray, bands: int) -> np.ndarray:
    """Hash each signature (one per row) to an LSH bucket in each band. Buckets are not shared between bands."""
    buckets = np.arange(bands, dtype=np.uint64)
    for values in signatures.reshape(
        len(signatures), bands, signatures.shape[1] // bands
    ).transpose(2, 0, 1):
        buckets = mix_hash64(buckets) + values
    return buckets.view(np.int64)


def merge_similar(
    sets: Sequence[np.ndarray], group_ids: np.ndarray, percent: int
) -> np.ndarray:
    """Merge the groups of any two ``sets`` with Jaccard similarity of at least ``percent``, keeping the lowest id.

    The comparison is exact. Each set is first reduced to its symmetric difference with the shingles found in most
    sets, which preserves pairwise distances and makes near duplicates very small. Overlaps are then counted with an
    inverted index.
    """
    sizes = np.array([len(shingles) for shingles in sets])
    unique_shingles, doc_freqs = np.unique(np.concatenate(sets), return_counts=True)
    majority_shingles = unique_shingles[2 * doc_freqs > len(sets)]
    diffs = [
        np.setxor1d(shingles, majority_shingles, assume_unique=True)
        for shingles in sets
    ]
    diff_sizes = np.array([len(diff) for diff in diffs])

    index = np.concatenate(diffs)
    order = np.argsort(index)
    index = index[order]
    set_ids = np.repeat(np.arange(len(sets)), diff_sizes)[order]

    group_ids = group_ids.copy()
    for i, diff in enumerate(diffs):
        if (group_ids == group_ids[0]).all():
            break
        starts = np.searchsorted(index, diff, "left")
        ends = np.searchsorted(index, diff, "right")
        lengths = ends - starts
        postings = np.arange(lengths.sum()) + np.repeat(
            ends - np.cumsum(lengths), lengths
        )
        distances = (
            len(diff)
            + diff_sizes
            - 2 * np.bincount(set_ids[postings], minlength=len(sets))
        )
        overlaps = (sizes[i] + sizes - distances) // 2
        matched_groups = group_ids[
            (overlaps > 0) & (100 * overlaps >= percent * (overlaps + distances))
        ]
        if (matched_groups != group_ids[i]).any():
            group_ids[np.isin(group_ids, matched_groups)] = matched_groups.min()
    return group_ids
