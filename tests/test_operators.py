"""Tests for core operators against brute-force results, including code paths specific to large or skewed inputs."""

import random
from collections import Counter
from itertools import combinations_with_replacement, pairwise

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.support import (
    assert_same_rows,
    in_order,
    physical_plan,
    collect_sorted_rows,
    settings,
)
from tunemill.graph.communities import louvain
from tunemill.graph.identity import connected_components
from tunemill.operators import overlap
from tunemill.operators.enrich import enrich
from tunemill.operators.joins import join_dimension, join_on
from tunemill.operators.profiling import WEIGHT, profile
from tunemill.operators.ranking import daily_top_with_many_ties, top_with_ties
from tunemill.sources.workspace import Workspace

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


@pytest.fixture
def workspace(spark):
    with Workspace(spark, "test") as ws:
        yield ws


@pytest.fixture
def skewed(spark):
    """Return a skewed fact table (a third of the keys are 0, a third null) and a dimension with duplicate keys."""
    facts = spark.range(9000).selectExpr(
        "id", "CASE id % 3 WHEN 0 THEN 0 WHEN 1 THEN id % 500 END AS key"
    )
    return facts, spark.range(500).selectExpr(
        "nullif(id % 400, 7) AS key", "id AS attribute"
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("how", ["left", "inner", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, skewed, how, null_safe):
    with settings(spark, NO_BROADCAST_CONF):
        salted = join_dimension(*skewed, ["key"], how, null_safe=null_safe)
        assert_same_rows(salted, join_on(*skewed, ["key"], how, null_safe=null_safe))


def test_salting_distributes_hot_keys_evenly(spark, skewed):
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined = join_dimension(*skewed, ["key"], null_safe=True)
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert (
        len(partition_sizes) == 8
        and max(partition_sizes) < 1.5 * sum(partition_sizes) / 8
    )


def test_salting_distributes_duplicate_fact_rows(spark, skewed):
    duplicates = spark.range(0, 6400, numPartitions=64).selectExpr("0L AS key")
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        joined = join_dimension(duplicates, skewed[1], ["key"])
        partition_sizes = [
            size for _, size in joined.groupBy(F.spark_partition_id()).count().collect()
        ]
    assert max(partition_sizes) < sum(partition_sizes) / 3


def test_salts_are_independent_of_row_order_within_partitions(spark, skewed):
    facts, dimension = skewed
    with settings(spark, {**NO_BROADCAST_CONF, "spark.sql.adaptive.enabled": "false"}):
        original, reordered = (
            join_dimension(df, dimension, ["key"]).withColumn(
                "partition", F.spark_partition_id()
            )
            for df in (facts, facts.sortWithinPartitions(F.desc("id")))
        )
        assert_same_rows(original, reordered)


def test_dimension_is_broadcast_only_within_threshold(spark, skewed):
    assert "BroadcastHashJoin" in physical_plan(join_dimension(*skewed, ["key"]))
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "1k"}):
        assert "Broadcast" not in physical_plan(join_dimension(*skewed, ["key"]))


def test_daily_ranking_with_many_ties_avoids_single_partition(spark):
    df = spark.range(0, 800, numPartitions=4).selectExpr(
        "id", "date(NULL) AS day", "if(id = 0, 2, 1) AS plays"
    )
    ranked = daily_top_with_many_ties(df, "day", "plays", 3)
    assert_same_rows(ranked, top_with_ties(df, ["day"], "plays", 3))
    assert [
        size for _, size in ranked.groupBy(F.spark_partition_id()).count().collect()
    ] == [200] * 4


def test_conflicting_undeclared_columns_get_suffixes(spark):
    plays = spark.sql(
        "SELECT 1L user_id, 't' track_id, 'web' device, 'stray' track_genre"
    )
    listeners = spark.sql("SELECT 1L user_id, 'import' origin")
    songs = spark.sql("SELECT 't' track_id, 'upload' origin, 'pop' track_genre")
    assert enrich(plays, listeners, songs).drop(
        "user_id", "track_id"
    ).first().asDict() == {
        "device": "web",
        "track_genre_x": "stray",
        "origin_x": "import",
        "origin_y": "upload",
        "track_genre": "pop",
    }


def test_weighted_profile_is_precise_for_large_ids(spark):
    base = 5_000_000_000_000
    df = spark.createDataFrame(
        [(base + 1, 3), (base + 10, 1), (base + 2, 3), (None, 2)],
        f"id long, {WEIGHT} long",
    )
    offsets = np.repeat([1, 10, 2], [3, 1, 3])
    mean = pytest.approx(base + offsets.mean(), abs=0.01)
    stddev = pytest.approx(offsets.std(ddof=1))
    assert collect_sorted_rows(profile({"t": [df]})) == [
        ("t", "id", 7, mean, stddev, str(base + 1), str(base + 10))
    ]


def test_cooccurrence_with_vocabulary_larger_than_block_size(spark, monkeypatch):
    monkeypatch.setattr(overlap, "ITEMS_PER_BLOCK", 6)
    rng = random.Random(3)
    baskets = [rng.sample("abcdefghijkZé🎵", rng.randrange(9)) for _ in range(200)]
    pair_counts = Counter(
        pair
        for basket in baskets
        for pair in combinations_with_replacement(sorted(basket), 2)
    )
    df = spark.createDataFrame([(basket,) for basket in baskets], "items array<string>")
    actual = overlap.cooccurrence(df, "items")
    assert collect_sorted_rows(actual) == in_order(
        (*pair, count) for pair, count in pair_counts.items()
    )


def unit_vectors(spark, count):
    """Return random unit vectors, a third of them identical, as a NumPy array and a DataFrame."""
    vectors = np.random.default_rng(5).normal(size=(count, 6))
    vectors[: count // 3] = vectors[0]
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(str(i), vector.tolist()) for i, vector in enumerate(vectors)]
    return vectors, spark.createDataFrame(rows, "id string, vector array<double>")


def test_connected_components_handles_chains_rings_and_stars(spark, workspace):
    nodes = list(range(400))
    random.Random(2).shuffle(nodes)
    chain = nodes[:200]
    ring = nodes[200:220]
    star = nodes[220:]
    edges = [
        *pairwise(chain),
        *pairwise([*ring, ring[0]]),
        *((star[0], leaf) for leaf in star),
    ]
    actual = connected_components(
        spark.createDataFrame(edges, "a long, b long"), workspace
    )
    assert collect_sorted_rows(actual) == in_order(
        (node, min(component))
        for component in (chain, ring, star)
        for node in sorted(component)[1:]
    )


def test_louvain_separates_loosely_connected_cliques(spark, workspace):
    cliques = [range(start, start + 5) for start in (0, 5, 10)]
    edges = [
        (a, b, 3) for clique in cliques for a in clique for b in clique if a != b
    ] + [(0, 5, 1), (5, 0, 1)]
    assignments = louvain(
        spark.createDataFrame(edges, "node long, neighbour long, weight long"),
        workspace,
    )
    communities = (
        assignments.groupBy("label").agg(F.sort_array(F.collect_list("node"))).collect()
    )
    assert sorted(members for _, members in communities) == [
        list(clique) for clique in cliques
    ]
