"""Token IDs match the reference tokenizer and round-trip through the token store and its index."""

import zlib
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.support import reference_token_ids, random_prose, table, vocabulary_path
from tests.support import sample_data_dir
from tests.support import settings as spark_settings
from tunemill.llm.perfect_hash import PerfectHash
from tunemill.llm.tables import read_corpus_table
from tunemill.llm.token_files import TokenFiles
from tunemill.llm.token_store import TokenStore, stored_tokens
from tunemill.llm.tokens import DEFAULT_VOCABULARY, TextEncoder, ids_to_bytes

DOCUMENT_SCHEMA = "doc_id long, text string"

_EDGE_CASE_STRINGS = [
    " ",
    "\n",
    "\t",
    "\xa0",
    "\x1c",
    "\x85",
    "\u0301",
    "e",
    "ΟΔΟΣ",
    "İ",
    "'s",
    "'",
    "12",
    "<|endoftext|>",
    "😀",
]
_EDGE_CASE_STRINGS += [" ", "The", "ÉTÉ", "Þßÿ", "×", ".", ",", "?!", "&*"]


@pytest.fixture(scope="module", params=[DEFAULT_VOCABULARY, "byte_bpe_50k.json"])
def named_encoder(request):
    return request.param, TextEncoder(2, vocabulary_path(request.param))


@settings(deadline=None, database=None, max_examples=300)
@given(st.lists(st.sampled_from(_EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join))
def test_encoding_matches_reference_tokenizer(named_encoder, text):
    vocabulary_name, encoder = named_encoder
    assert encoder.encode(pa.array(["before", text])[1:]).to_pylist() == [
        ids_to_bytes(reference_token_ids(text, 2, vocabulary_name))
    ]


@pytest.mark.parametrize("count", [0, 1, 2, 9, 50_000])
def test_perfect_hash_is_minimal_and_compact(count):
    keys = np.arange(count) * 7919 - 2**62
    serialized = PerfectHash.build(keys).to_bytes()
    assert sorted(PerfectHash.from_bytes(serialized).slots(keys)) == list(range(count))
    assert len(serialized) <= 100 + count / 2


def test_perfect_hash_rejects_duplicate_keys():
    with pytest.raises(ValueError):
        PerfectHash.build(np.array([3, 3]))


def test_documents_round_trip_across_multiple_shards_and_index_parts(spark, tmp_path):
    rng = Random(1)
    texts = {
        doc_id * 3 - 90: random_prose(rng, rng.randint(1, 40)) for doc_id in range(120)
    }
    texts |= {
        1: None,
        2: "",
        4: random_prose(rng, 50_000),
        5: "same",
        7: "least",
        2**63 - 1: "z",
        -(2**63): "a",
    }
    rows = [*texts.items(), (5, "same"), (7, "more"), (None, "no key")]
    store = TokenStore(spark, str(tmp_path / "a store"))
    with spark_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(
            table(spark, DOCUMENT_SCHEMA, rows, clashing="shard part offset"),
            TextEncoder(2),
            keys_per_part=20,
        )

    token_ids = {
        doc_id: reference_token_ids(texts[doc_id], 2) for doc_id in sorted(texts)
    }
    offsets = dict(zip(token_ids, accumulate(map(len, token_ids.values()), initial=0)))
    actual = sorted(map(tuple, store.lookup(store.keys()).collect()))
    assert actual == [
        (doc_id, offsets[doc_id], ids_to_bytes(token_ids[doc_id]))
        for doc_id in token_ids
    ]

    shards = sorted((tmp_path / "a store").glob("tokens-*.bin"))
    assert len(shards) > 1
    assert np.concatenate(
        [np.fromfile(shard, "<u2") for shard in shards]
    ).tolist() == sum(token_ids.values(), [])

    token_files = TokenFiles(store.uri)
    assert all(
        token_files.get(doc_id).tolist() == token_ids[doc_id] for doc_id in token_ids
    )
    assert all(token_files.get(missing_id) is None for missing_id in range(1000, 1500))
    lookup_keys_df = table(spark, "doc_id long", [(5,), (5,), (1000,), (None,)])
    assert [row.doc_id for row in store.lookup(lookup_keys_df).collect()] == [5]


def test_token_ids_exceeding_16_bits_are_stored_as_32_bit(spark, tmp_path):
    TokenStore(spark, str(tmp_path / "wide")).write(
        table(spark, DOCUMENT_SCHEMA, [(1, "hello")]), TextEncoder(70_000)
    )
    assert TokenFiles(str(tmp_path / "wide")).get(1).tolist() == reference_token_ids(
        "hello", 70_000
    )


def test_empty_store_is_readable_and_cannot_be_overwritten(spark, tmp_path):
    store = TokenStore(spark, str(tmp_path / "empty"))
    store.write(table(spark, DOCUMENT_SCHEMA, []), TextEncoder(2))
    assert (
        store.lookup(store.keys()).collect() == []
        and TokenFiles(store.uri).get(1) is None
    )
    with pytest.raises(FileExistsError):
        store.write(table(spark, DOCUMENT_SCHEMA, []), TextEncoder(2))


def test_sample_corpus_round_trips_in_doc_id_order(spark):
    data_dir = sample_data_dir("sf0.001")
    documents = sorted(
        read_corpus_table(spark, data_dir, "documents")
        .select("doc_id", "text")
        .collect()
    )
    token_ids = [reference_token_ids(row.text, 2) for row in documents]
    expected = [
        (row.doc_id, offset, len(doc_tokens), zlib.crc32(ids_to_bytes(doc_tokens)))
        for row, doc_tokens, offset in zip(
            documents, token_ids, accumulate(map(len, token_ids), initial=0)
        )
    ]
    assert sorted(map(tuple, stored_tokens(spark, data_dir).collect())) == expected
