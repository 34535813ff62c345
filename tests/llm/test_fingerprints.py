"""Tests that fingerprints are sensitive to edits, word order and repetition, and require no Python UDFs."""

from random import Random

import pytest
from pyspark.sql import functions as F

from tests.llm.support import table, random_words
from tests.support import physical_plan
from tunemill.llm.fingerprints import OrderMinHash, as_hex, with_fingerprints

# Reference implementation, with one row per k-mer for each of four permutations.
REFERENCE_SIGNATURE_SQL = """
WITH kmers AS (
    SELECT id, place + 1 AS at, shiftleft(xxhash64(0, slice(words, place + 1, 2)), 32) AS kmer
    FROM (SELECT id, split(text, ' ') AS words FROM {texts}) LATERAL VIEW posexplode(words) AS place, word
    WHERE place < greatest(size(words) - 1, 1)
), numbered AS (
    SELECT id, at, if(earlier = 0, shiftright(kmer, 32), xxhash64(kmer, earlier)) & 4294967295 AS value
    FROM (SELECT *, row_number() OVER (PARTITION BY id, kmer ORDER BY at) - 1 AS earlier FROM kmers)
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY id, turn ORDER BY pmod(value - (turn + 2L) * 1073741824, 4294967296)) AS r
    FROM numbered LATERAL VIEW explode(array(0, 1, 2, 3)) AS turn
), tuples AS (
    SELECT id, turn, hash(sort_array(collect_list(struct(at, value))).value) AS hashed
    FROM ranked WHERE r <= 3 GROUP BY id, turn
)
SELECT id, sort_array(collect_list(struct(turn, hashed))).hashed FROM tuples GROUP BY id
"""


def compute_similarities(spark, pairs, hasher=OrderMinHash(tuples=256)):
    pairs_df = table(
        spark, "text string, other string", [map(" ".join, pair) for pair in pairs]
    )
    signatures_df = with_fingerprints(
        with_fingerprints(pairs_df, hasher).selectExpr(
            "signature AS one", "other AS text"
        ),
        hasher,
    )
    return [
        row[0]
        for row in signatures_df.select(hasher.likeness("one", "signature")).collect()
    ]


def test_signatures_match_reference_sql(spark):
    rng = Random(1)
    texts_df = table(
        spark,
        "id int, text string",
        [(n, " ".join(rng.choices("abc", k=n))) for n in range(1, 60)],
    )
    hasher = OrderMinHash(kmer_words=2, tuple_size=3, tuples=4)
    actual_df = with_fingerprints(texts_df, hasher).select("id", "signature")
    assert dict(actual_df.collect()) == dict(
        spark.sql(REFERENCE_SIGNATURE_SQL, texts=texts_df).collect()
    )


def test_similarity_decreases_with_fraction_replaced_at_end_of_long_text(spark):
    rng = Random(2)
    words = random_words(rng, 40_000)
    variants = [
        words[:prefix_len] + random_words(rng, len(words) - prefix_len)
        for prefix_len in (40_000, 36_000, 20_000, 0)
    ]
    similarities = compute_similarities(
        spark, [(words, variant) for variant in variants]
    )
    assert (
        similarities == pytest.approx([1, 0.9 / 1.1, 1 / 3, 0], abs=0.1)
        and similarities[0] == 1
    )


def test_order_and_repetition_affect_similarity_of_identical_kmer_sets(spark):
    words = list(dict.fromkeys(random_words(Random(3), 2000)))
    pairs = [
        (words, words[::-1]),
        (words, words[len(words) // 2 :] + words[: len(words) // 2]),
        (words, words * 3),
    ]
    assert compute_similarities(
        spark, pairs, OrderMinHash(kmer_words=1, tuples=256)
    ) == pytest.approx([0, 0.71, 1 / 3], abs=0.1)


def test_text_without_spaces_is_compared_by_character(spark):
    text = "".join(
        chr(0x4E00 + offset) for offset in Random(4).sample(range(9000), 500)
    )
    assert (
        0.8 < compute_similarities(spark, [([text], [text[:250] + text[260:]])])[0] < 1
    )


def test_fingerprints_edge_case_rows_without_python_udfs_or_shuffle(spark):
    rows = [(1, None), (2, ""), (3, " \n"), (None, "one")]
    rows += [(5, "one two"), (5, "one two"), (6, " one\n two"), (7, "two one")]
    docs_df = table(spark, "doc_id long, text string", rows, clashing="signature words")
    signatures_df = with_fingerprints(docs_df)
    fingerprints = [
        row[0] for row in signatures_df.select(as_hex("signature")).collect()
    ]
    assert [fingerprints.index(fingerprint) for fingerprint in fingerprints] == [
        0,
        0,
        0,
        3,
        4,
        4,
        4,
        7,
    ]
    assert {len(fingerprint) for fingerprint in fingerprints} == {
        512
    } and signatures_df.columns == docs_df.columns
    assert "Python" not in physical_plan(
        signatures_df
    ) and "Exchange" not in physical_plan(signatures_df)
    assert physical_plan(signatures_df).count("regexp_extract_all") == 1
    assert with_fingerprints(docs_df.filter(F.lit(False))).collect() == []
