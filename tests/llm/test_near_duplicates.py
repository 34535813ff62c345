"""Tests that near-duplicate groups match a brute-force pairwise comparison."""

import re
from collections import Counter
from dataclasses import replace
from itertools import combinations
from random import Random

import numpy as np
import pytest

from tests.llm.support import run_corpus_sql, table, random_words
from tests.support import assert_same_rows, sample_data_dir
from tunemill.llm.components import find_id_components
from tunemill.llm.near_duplicates import (
    STRICT_SIMILARITY,
    drop_near_duplicates,
    near_duplicate_groups,
    near_duplicates,
)
from tunemill.llm.near_duplicates_sql import NEAR_DUPLICATE_GROUPS
from tunemill.llm.shingles import MinMaxHasher, merge_similar, shingle_set
from tunemill.sources.workspace import Workspace

DOCUMENT_SCHEMA = "doc_id long, text string"


def reference_shingles(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    return (
        {tuple(words[start : start + 5]) for start in range(max(1, len(words) - 4))}
        if words
        else set()
    )


def brute_force_groups(texts):
    shingle_sets = [reference_shingles(text) for text in texts]
    groups = list(range(len(texts)))
    for i, j in combinations(range(len(texts)), 2):
        if shingle_sets[i] and 100 * len(shingle_sets[i] & shingle_sets[j]) >= 85 * len(
            shingle_sets[i] | shingle_sets[j]
        ):
            merged = {groups[i], groups[j]}
            groups = [min(merged) if group in merged else group for group in groups]
    return groups


def apply_random_edits(rng, words, num_edits):
    edited_words = list(words)
    for index in rng.sample(range(len(edited_words)), num_edits):
        edited_words[index] = random_words(rng, 1)[0]
    return edited_words


def make_near_duplicate_corpus():
    """Build near duplicates around the threshold, similar pairs of outliers, a chain of edits and a shared passage."""
    rng = Random(1)
    base = random_words(rng, 140)
    passage = random_words(rng, 80)
    texts = [apply_random_edits(rng, base, rng.randint(1, 3)) for _ in range(150)]
    texts += [apply_random_edits(rng, text, 1) for text in texts[:50]] + [texts[0]] * 40
    texts += [passage + random_words(rng, rng.randint(1, 25)) for _ in range(50)]
    texts.append(random_words(rng, 100))
    for _ in range(25):
        texts.append(apply_random_edits(rng, texts[-1], 1))
    rng.shuffle(texts)
    return [" ".join(text) for text in texts]


def test_min_and_max_hashes_give_unbiased_jaccard_estimates():
    left = np.arange(0, 3000, dtype=np.uint64)
    right = np.arange(1000, 4000, dtype=np.uint64)
    hasher = MinMaxHasher(8000)
    matches = (hasher.signature(left) == hasher.signature(right)).reshape(2, -1)
    assert matches.mean(axis=1) == pytest.approx([0.5, 0.5], abs=0.025)


def test_single_block_groups_match_brute_force():
    texts = make_near_duplicate_corpus()
    groups = merge_similar(
        [shingle_set(text.encode(), 5) for text in texts], np.arange(len(texts)), 85
    )
    assert groups.tolist() == brute_force_groups(texts)


def test_groups_match_brute_force_when_candidates_span_many_blocks(spark):
    texts = make_near_duplicate_corpus()
    groups_df = near_duplicate_groups(
        table(spark, DOCUMENT_SCHEMA, enumerate(texts)),
        replace(STRICT_SIMILARITY, block_shingles=6000),
    )
    assert [
        row.component_id for row in sorted(groups_df.collect())
    ] == brute_force_groups(texts)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    rng = Random(2)
    at_threshold = random_words(rng, 104)
    below_threshold = random_words(rng, 104)
    long_text = random_words(rng, 60_000)
    texts = [
        None,
        None,
        "",
        " \n",
        "Two words",
        "two\t\x0bWORDS ",
        "two\xa0words",
        "É",
        "é",
        "a " * 7,
        "a " * 5,
    ]
    texts += map(
        " ".join,
        [
            at_threshold,
            at_threshold[:89],
            below_threshold,
            below_threshold[:88],
            long_text,
            long_text[:52_000],
            long_text[:40_000],
        ],
    )
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        enumerate(texts),
        clashing="digest bucket first component_id kept",
    )
    expected = [
        (doc_id, len(reference_shingles(text)), group, doc_id == group)
        for doc_id, (text, group) in enumerate(zip(texts, brute_force_groups(texts)))
    ]
    assert (
        sorted(map(tuple, near_duplicate_groups(docs_df, STRICT_SIMILARITY).collect()))
        == expected
    )
    assert [doc_id for doc_id, _, _, is_kept in expected if not is_kept] == [
        5,
        10,
        12,
        16,
    ]


def test_deduplication_keeps_one_unchanged_row_per_group(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "c"),
        (3, "c"),
        (4, None),
        (5, None),
        (None, "a b"),
        (None, "a b"),
    ]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows, clashing="row repeat node")
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert Counter(row[:2] for row in deduped_df.collect()) == {
        (1, "a b"): 1,
        (4, None): 1,
        (5, None): 1,
        (None, "a b"): 2,
    }


def test_default_similarity_threshold_is_80_percent(spark):
    at_threshold = random_words(Random(4), 104)
    below_threshold = random_words(Random(5), 104)
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        enumerate(
            map(
                " ".join,
                [
                    at_threshold,
                    at_threshold[:84],
                    below_threshold,
                    below_threshold[:83],
                ],
            )
        ),
    )
    assert sorted(row.doc_id for row in drop_near_duplicates(docs_df).collect()) == [
        0,
        2,
        3,
    ]


def test_empty_input_returns_no_groups(spark):
    assert near_duplicate_groups(table(spark, DOCUMENT_SCHEMA, [])).collect() == []


def test_finds_connected_components_when_edges_span_many_tasks(spark):
    chain = Random(3).sample(range(60), 60)
    edges_df = table(
        spark, "a long, b long", [*zip(chain, chain[1:]), (100, 101), (7, 7)]
    )
    roots = dict(
        find_id_components(
            edges_df, Workspace(spark, "test"), links_per_task=10
        ).collect()
    )
    assert roots == {**dict.fromkeys(range(1, 60), 0), 101: 100}


def test_sample_corpus_groups_match_reference_sql(spark):
    data_dir = sample_data_dir("sf0.01")
    assert_same_rows(
        near_duplicates(spark, data_dir),
        run_corpus_sql(NEAR_DUPLICATE_GROUPS, data_dir, "documents"),
    )
