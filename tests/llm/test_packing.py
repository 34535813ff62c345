"""Tests that sequence packing places each chunk exactly once, respects capacity and computes valid lower bounds."""

import zlib
from collections import Counter, defaultdict
from itertools import permutations
from math import ceil
from random import Random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_token_ids, random_prose, table
from tests.support import sample_data_dir
from tunemill.llm.packing import (
    assemble_sequences,
    best_fit,
    document_pieces,
    lower_bound,
    pack,
    packing_plan,
)
from tunemill.llm.tables import read_corpus_table
from tunemill.llm.tokens import TextEncoder, ids_to_bytes


def validate_and_group_sequences(rows, capacity):
    """Group rows by sequence in offset order, asserting that they are contiguous from 0 and fit within capacity."""
    sequences = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.offset):
        assert row.offset == sum(
            previous.length for previous in sequences[row.sequence_id]
        )
        assert row.offset + row.length <= capacity
        sequences[row.sequence_id].append(row)
    return sequences


@settings(deadline=None, database=None)
@given(
    st.integers(1, 24).flatmap(
        lambda capacity: st.tuples(
            st.just(capacity), st.lists(st.integers(1, capacity), max_size=6)
        )
    )
)
def test_lower_bound_is_between_total_length_bound_and_optimum(case):
    capacity, lengths = case
    optimum = min(
        best_fit(list(order), capacity)[1].count(0)
        for order in set(permutations(lengths))
    )
    assert (
        ceil(sum(lengths) / capacity)
        <= lower_bound(np.array(lengths, int), capacity)
        <= optimum
    )


def test_lower_bound_is_tighter_than_total_length_bound():
    assert lower_bound(np.array([51] * 10), 100) == 10
    assert lower_bound(np.array([34] * 10), 100) == 5
    assert lower_bound(np.array([70] * 4 + [31] * 4), 100) == 6


def test_best_fit_selects_tightest_bin():
    assert best_fit([6, 8, 2, 4], 10) == ([0, 1, 1, 0], [0, 0, 8, 6])


def test_cross_partition_exchanges_reduce_sequence_count(spark):
    rng = Random(1)
    items_df = table(spark, "length long", [(rng.randint(5, 70),) for _ in range(1500)])
    baseline, exchanged = (
        pack(items_df, 100, items_per_partition=100, exchanges=count).collect()
        for count in (0, 4)
    )
    assert len(baseline) == len(exchanged) == 1500
    assert len(validate_and_group_sequences(exchanged, 100)) < len(
        validate_and_group_sequences(baseline, 100)
    )
    assert (
        min(row.bound_gap for row in baseline)
        == 0
        < max(row.bound_gap for row in baseline)
    )


def test_edge_case_documents_round_trip_through_packing(spark):
    long_text = random_prose(Random(2), 30_000)
    rows = [
        (1, None),
        (2, ""),
        (3, long_text),
        (4, "twice over"),
        (4, "twice over"),
        (None, "no id"),
        (5, "a " * 63),
    ]
    docs_df = table(
        spark, "doc_id long, text string", rows, clashing="ids piece length"
    )
    packed_df = pack(document_pieces(docs_df, TextEncoder(end_id=0), 64), 64)

    expected = [
        (doc_id, start // 64, start, ids_to_bytes(token_ids[start : start + 64]))
        for doc_id, token_ids in (
            (doc_id, reference_token_ids(text, 0)) for doc_id, text in rows
        )
        for start in range(0, len(token_ids), 64)
    ]
    chunks = packed_df.collect()
    assert Counter(
        (row.doc_id, row.piece, row.start, row.ids) for row in chunks
    ) == Counter(expected)
    expected_sequences = {
        key: b"".join(row.ids for row in group)
        for key, group in validate_and_group_sequences(chunks, 64).items()
    }
    assert {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    } == expected_sequences


def test_invalid_lengths_are_unassigned_and_extra_columns_pass_through(spark):
    items_df = table(
        spark,
        "length int",
        [(None,), (0,), (11,), (5,), (5,)],
        clashing="item row partition offset",
    )
    packed_df = pack(items_df, 10)
    assert packed_df.columns == [
        "length",
        "item",
        "row",
        "partition",
        "sequence_id",
        "offset",
        "bound_gap",
    ]
    actual = {(row.length, row.offset, row.item) for row in packed_df.collect()}
    assert actual == {
        (None, None, "junk"),
        (0, None, "junk"),
        (11, None, "junk"),
        (5, 0, "junk"),
        (5, 5, "junk"),
    }


def test_empty_input_returns_no_chunks(spark):
    assert (
        pack(
            document_pieces(
                table(spark, "doc_id long, text string", []), TextEncoder(end_id=0)
            )
        ).collect()
        == []
    )


def test_sample_corpus_packing_is_near_optimal(spark):
    data_dir = sample_data_dir("sf0.001")
    token_ids = {
        row.doc_id: reference_token_ids(row.text, 0)
        for row in read_corpus_table(spark, data_dir, "documents").collect()
    }
    chunks = packing_plan(spark, data_dir).collect()
    assert all(
        row.ids_crc32
        == zlib.crc32(ids_to_bytes(token_ids[row.doc_id][row.start : row.start + 2048]))
        for row in chunks
    )
    assert sum(row.length for row in chunks) == sum(map(len, token_ids.values()))
    assert len(validate_and_group_sequences(chunks, 2048)) <= 1.02 * ceil(
        sum(row.length for row in chunks) / 2048
    )
