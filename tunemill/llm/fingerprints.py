"""Order MinHash fingerprints, based on Marçais et al., "Locality-sensitive hashing for the edit distance".

Standard MinHash treats a text as a set, so it cannot detect reordered or repeated paragraphs. Order MinHash numbers
the occurrences of each k-mer, selects the smallest few under a permutation, and hashes them in their original text
order. All expressions run in the JVM and require no shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.llm.expressions import constant_array, count_below, let, or_empty

# Chinese and Japanese are written without spaces, so each of their characters counts as a word.
_WORD_PATTERN = r"[^\s⺀-鿿]+|[⺀-鿿]"

_HALF_BITS = 32


@dataclass(frozen=True)
class OrderMinHash:
    """Compute signatures of ``tuples`` hashes, each covering ``tuple_size`` k-mers of ``kmer_words`` words.

    Each k-mer occurrence is hashed once onto a hash ring. Permutation j starts at the j-th evenly spaced point on the
    ring, so its smallest k-mers are those that follow that point. This lets all permutations share a single sort.
    """

    kmer_words: int = 5
    tuple_size: int = 2
    tuples: int = 64
    seed: int = 0

    @property
    def steps(self) -> tuple[Callable[[Column], Column], ...]:
        """The transformations that, applied in order, convert an array of words to its signature."""
        return self._sorted_kmers, self._ring, self._tuple_hashes

    def likeness(self, left: Column | str, right: Column | str) -> Column:
        """Estimate similarity from 0 to 1: roughly the fraction of shared k-mers, reduced if their order differs.

        A tuple matches only if all its k-mers do, so this takes the ``tuple_size``-th root of the tuple match rate.
        """
        num_matches = F.size(
            F.filter(
                F.zip_with(left, right, lambda a, b: a == b), lambda is_match: is_match
            )
        )
        return F.pow(num_matches / self.tuples, 1 / self.tuple_size)

    def _sorted_kmers(self, words: Column) -> Column:
        """Return each k-mer's packed (hash, position), sorted so that repeats are adjacent and in text order."""
        starts = F.sequence(
            F.lit(1), F.greatest(F.size(words) - self.kmer_words + 1, F.lit(1))
        )
        seed, width = F.lit(self.seed), self.kmer_words
        return F.sort_array(
            F.transform(
                starts,
                lambda pos: _pack_pair(
                    F.xxhash64(seed, F.slice(words, pos, width)), pos
                ),
            )
        )

    def _ring(self, kmers: Column) -> Column:
        """Build the sorted hash ring, rehashing each repeat of a k-mer with its occurrence number."""

        def rehash_duplicate(kmer: Column, index: Column) -> Column:
            lower_bound = kmer.bitwiseAND(-(2**_HALF_BITS))
            rehashed = _pack_pair(
                F.xxhash64(lower_bound, index - count_below(kmers, lower_bound)),
                _low_bits(kmer),
            )
            return F.when(F.get(kmers, index - 1) >= lower_bound, rehashed).otherwise(
                kmer
            )

        return F.sort_array(F.transform(kmers, rehash_duplicate))

    def _tuple_hashes(self, ring: Column) -> Column:
        def hash_tuple(start: Column) -> Column:
            indices = F.sequence(
                start, start + F.least(F.size(ring), F.lit(self.tuple_size)) - 1
            )
            min_kmers = F.transform(indices, lambda index: ring[index % F.size(ring)])
            in_text_order = F.sort_array(
                F.transform(
                    min_kmers,
                    lambda kmer: _pack_pair(_low_bits(kmer), _high_bits(kmer)),
                )
            )
            return F.hash(F.transform(in_text_order, _low_bits))

        points = constant_array(
            [i * 2**64 // self.tuples - 2**63 for i in range(self.tuples)], "long"
        )
        return F.transform(
            points, lambda point: let(count_below(ring, point), hash_tuple)
        )


def with_fingerprints(
    documents: DataFrame, hasher: OrderMinHash = OrderMinHash()
) -> DataFrame:
    """Add or replace the ``signature`` column, computed from each document's full ``text``.

    A text shorter than a k-mer is treated as a single k-mer. Null, empty and blank texts share one signature.
    Differences in whitespace between words are ignored. Rows are processed independently, so duplicates get equal
    signatures and nulls in other columns are preserved. Empty input returns an empty DataFrame.
    """
    fingerprinted = documents.withColumn(
        "signature",
        F.regexp_extract_all(or_empty(documents["text"]), F.lit(_WORD_PATTERN), 0),
    )
    # Use separate projections so that each step is evaluated once and sorts unboxed arrays.
    for step in hasher.steps:
        fingerprinted = fingerprinted.withColumn("signature", step(F.col("signature")))
    return fingerprinted


def as_hex(signature: Column | str) -> Column:
    """Format a signature as a hex string with eight digits per tuple."""
    digits = F.transform(
        signature, lambda value: F.lpad(F.hex(_low_bits(value.cast("long"))), 8, "0")
    )
    return F.lower(F.array_join(digits, ""))


def _pack_pair(high: Column, low: Column) -> Column:
    """Pack two 32-bit values into one long, which sorts much faster than a struct."""
    return F.shiftleft(high, _HALF_BITS).bitwiseOR(low.cast("long"))


def _high_bits(pair: Column) -> Column:
    return F.shiftrightunsigned(pair, _HALF_BITS)


def _low_bits(pair: Column) -> Column:
    return pair.bitwiseAND(2**_HALF_BITS - 1)
