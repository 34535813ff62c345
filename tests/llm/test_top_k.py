"""Histogram-based top-k selection exactly matches a full sort of the scores."""

from math import inf, nan
from random import Random

import pytest

from tests.llm.support import run_corpus_sql, table
from tests.support import assert_same_rows, physical_plan, sample_data_dir
from tunemill.llm.top_k import SCORE_LIMIT, nearest_embeddings, quantise, top_k
from tunemill.llm.top_k_sql import NEAREST_EMBEDDINGS

VECTOR_SCHEMA = "vec_id long, vector array<long>"


def brute_force_top_k(queries, candidates, k):
    def clipped_dot_product(left, right):
        return max(
            -SCORE_LIMIT, min(SCORE_LIMIT, sum(a * b for a, b in zip(left, right)))
        )

    results = []
    for query_id, query in sorted(queries):
        ranked = sorted(
            (-clipped_dot_product(query, vector), vec_id)
            for vec_id, vector in candidates
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -neg_score)
            for rank, (neg_score, vec_id) in enumerate(ranked[:k], start=1)
        ]
    return results


def search(spark, queries, candidates, **options):
    input_dfs = (
        table(spark, VECTOR_SCHEMA, rows, clashing="row floor score own")
        for rows in (queries, candidates)
    )
    return sorted(map(tuple, top_k(*input_dfs, **options).collect()))


@pytest.mark.parametrize("spread", [1, 3000])
def test_matches_brute_force_across_tiles_with_ties_and_skew(spark, spread):
    rng = Random(spread)
    hot_vector = [spread] * 6
    rows = [
        (
            n - 200,
            (
                hot_vector
                if n % 3 == 0
                else [rng.randint(-spread, spread) for _ in hot_vector]
            ),
        )
        for n in range(600)
    ]
    rows.append((1000, [0] * 6))
    assert search(spark, rows[::5], rows, k=7, block_rows=100) == brute_force_top_k(
        rows[::5], rows, 7
    )


def test_handles_ragged_large_and_duplicate_vectors(spark):
    rows = [(1, []), (2, [5]), (3, [-1, 2, 3] * 5000)]
    rows += [(4, [2**30 + 1, 1]), (5, [2**30 + 3]), (6, [2**62]), (7, [-(2**62)])]
    candidates = [*rows, (2, [5])]
    invalid_rows = [(None, [1]), (8, None), (9, [1, None])]
    actual = search(
        spark, [*rows, (2, [4]), *invalid_rows], candidates + invalid_rows, k=3
    )
    assert actual == brute_force_top_k(rows, candidates, 3)


def test_returns_all_candidates_when_fewer_than_k(spark):
    rows = [(1, [1]), (2, [-2]), (3, [3])]
    assert search(spark, rows[:1], rows) == [(1, 1, 3, 3), (1, 2, 2, -2)]


def test_empty_queries_or_candidates_return_no_rows(spark):
    assert search(spark, [], [(1, [1])]) == search(spark, [(1, [1])], []) == []


def test_quantise_floors_values_and_drops_null_or_non_finite_embeddings(spark):
    rows = [
        (1, [0.5, -0.0001]),
        (2, None),
        (3, [1.0, None]),
        (4, [nan]),
        (5, [inf]),
        (6, [-inf]),
        (7, []),
    ]
    assert dict(
        quantise(table(spark, "vec_id long, embedding array<float>", rows)).collect()
    ) == {1: [512, -1], 7: []}


def test_nearest_embeddings_match_reference_sql_on_sample_data(spark):
    data_dir = sample_data_dir("sf0.01")
    result_df = nearest_embeddings(spark, data_dir)
    assert_same_rows(
        result_df, run_corpus_sql(NEAREST_EMBEDDINGS, data_dir, "embeddings")
    )
    assert "Cartesian" not in physical_plan(
        result_df
    ) and "Broadcast" not in physical_plan(result_df)
