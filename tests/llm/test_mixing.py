"""Tests that source mixing meets each source's target and samples documents uniformly within a source."""

from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest

from tests.llm.support import table
from tests.support import collect_sorted_rows, sample_data_dir, settings
from tunemill.llm.mixing import (
    apply_mix,
    cyclic_weights,
    pivotal_round,
    plan_mix,
    source_mix,
)

DOCUMENT_SCHEMA = "doc_id long, source string, text string"
WEIGHT_SCHEMA = "source string, weight double"


def assert_on_target(plan_rows):
    rows_by_source = defaultdict(list)
    for row in plan_rows:
        assert row.taken == row.copies * row.size and 0 <= row.copies <= 3
        rows_by_source[row.source].append(row)
    for rows in rows_by_source.values():
        assert rows[0].source_size == sum(row.size for row in rows)
        assert (
            abs(sum(row.taken for row in rows) - rows[0].target)
            <= max(row.size for row in rows) / 2 + 1e-6
        )


def test_pivotal_rounding_preserves_total_and_expected_values():
    fractions = [0.2, 0.7, 0.5, 0.0, 0.9, 0.4]
    sizes = [1, 30, 7, 5, 7, 0]
    rng = np.random.default_rng(0)
    outcomes = np.array(
        [pivotal_round(fractions, sizes, rng)[0] for _ in range(20_000)]
    )
    assert outcomes @ sizes == pytest.approx(np.dot(fractions, sizes))
    assert (np.count_nonzero(outcomes % 1, axis=1) <= 1).all()
    assert outcomes.mean(axis=0) == pytest.approx(fractions, abs=0.015)


def test_excess_over_cap_is_fully_redistributed(spark):
    sizes = {"a": 10, "b": 100, "c": 290, "d": 600}
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(size, source, "w " * size) for source, size in sizes.items()],
    )
    plan_df = plan_mix(
        docs_df, table(spark, WEIGHT_SCHEMA, [(source, 1.0) for source in sizes])
    )
    assert {row.source: row.target for row in plan_df.collect()} == {
        "a": 30,
        "b": 300,
        "c": 335,
        "d": 335,
    }


def test_deep_reduction_tree_meets_targets_regardless_of_partitioning(spark):
    rng = Random(1)
    sources = ["hot"] * 5 + ["b", "c", None]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        [(n, rng.choice(sources), "w " * rng.randint(1, 60)) for n in range(400)],
    )
    weights_df = table(
        spark, WEIGHT_SCHEMA, [("hot", 1.0), ("b", 1.0), ("c", 0.2), (None, 1.5)]
    )
    plan_df = plan_mix(docs_df, weights_df, fan_in=7)
    assert_on_target(plan_df.collect())
    assert collect_sorted_rows(plan_df) == collect_sorted_rows(
        plan_mix(docs_df.repartition(5), weights_df, fan_in=7)
    )


def test_plans_and_applies_mix_for_edge_case_rows(spark):
    rows = [
        (1, "a", None),
        (2, "a", " \t\r\n"),
        (3, "a", "one\x0btwo\xa0two"),
        (4, "a", "twice"),
        (4, "a", "twice"),
        (None, "a", "no id"),
        (5, "wordless", ""),
        (6, "unweighted", "w " * 200_000),
    ]
    docs_df = table(
        spark, DOCUMENT_SCHEMA, rows, clashing="size row copies row_hash weight"
    )
    plan_df = plan_mix(
        docs_df,
        table(
            spark, WEIGHT_SCHEMA, [("a", 1.0), ("wordless", 1.0), ("unweighted", None)]
        ),
    )
    plan_rows = plan_df.collect()
    assert Counter((row.doc_id, row.size, row.copies) for row in plan_rows) == {
        (1, 0, 3): 1,
        (2, 0, 3): 1,
        (3, 2, 3): 1,
        (4, 1, 3): 2,
        (None, 2, 3): 1,
        (5, 0, 0): 1,
        (6, 200_000, 0): 1,
    }
    mixed_df = apply_mix(docs_df, plan_df)
    assert mixed_df.columns == docs_df.columns
    assert Counter(row.doc_id for row in mixed_df.collect()) == {
        1: 3,
        2: 3,
        3: 3,
        4: 6,
        None: 3,
    }


def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources = [
        *sorted(
            ["", "B", "a", "é", "\uffff", "😀", *(f"s{index}" for index in range(40))]
        ),
        None,
    ]
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        weights = dict(
            cyclic_weights(
                table(spark, "source string", [(source,) for source in sources * 2])
            ).collect()
        )
    assert weights == {source: index % 3 + 1 for index, source in enumerate(sources)}


def test_empty_input_returns_empty_mix(spark):
    docs_df = table(spark, DOCUMENT_SCHEMA, [])
    assert (
        apply_mix(docs_df, plan_mix(docs_df, cyclic_weights(docs_df))).collect() == []
    )


def test_sample_source_targets_are_met_and_sum_to_corpus_size(spark):
    plan_rows = source_mix(spark, sample_data_dir("sf0.01")).collect()
    assert_on_target(plan_rows)
    assert sum({row.source: row.target for row in plan_rows}.values()) == pytest.approx(
        sum(row.size for row in plan_rows)
    )
