"""End-to-end tests that run each pipeline stage on the previous stage's output. All documents are synthetic."""

from collections import Counter
from random import Random

import pytest

import corpus_pipeline
from tests.llm.support import reference_token_ids, random_prose, table
from tunemill.sources.workspace import Workspace

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


def make_edge_case_corpus():
    """Build a corpus of clean documents (IDs 0-59), spam (100-119), and edge cases and duplicates (200 onwards)."""
    rng = Random(1)
    clean_texts = [random_prose(rng, rng.randint(150, 400)) for _ in range(59)] + [
        random_prose(rng, 20_000)
    ]
    rows = [
        (n, text, "en", rng.choice(["hot", "hot", "b", None]), len(text))
        for n, text in enumerate(clean_texts)
    ]
    rows += [
        (100 + n, "BUY!!! NOW$$$ " * (20 + n), "en", "hot", 999) for n in range(20)
    ]
    rows += [
        (200, clean_texts[0], "en", "b", 1),
        (201, clean_texts[1] + " More.", None, None, None),
        rows[2],
    ]
    return rows + [
        (202, None, None, None, None),
        (203, "", "en", "b", 0),
        (None, random_prose(rng, 99), "en", "b", 1),
    ]


@pytest.fixture(scope="module")
def outputs(spark, tmp_path_factory):
    """Run the stages in order and return the collected output of each."""
    data_dir = str(tmp_path_factory.mktemp("corpus"))
    labels = [*((n, 1) for n in range(0, 60, 2)), *((100 + n, 0) for n in range(10))]
    table(spark, LABEL_SCHEMA, labels).write.parquet(f"{data_dir}/labels.parquet")
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        make_edge_case_corpus(),
        clashing="row quality kept size copies length ids offset",
    )
    workspace = Workspace(spark, "test")
    stage_outputs = []
    input_columns = docs_df.columns
    for _, stage in corpus_pipeline.STAGES:
        assert docs_df.columns == input_columns
        docs_df = workspace.materialize(stage(spark, docs_df, data_dir))
        stage_outputs.append(docs_df.collect())
    return stage_outputs


def count_doc_ids(rows):
    return Counter(row.doc_id for row in rows)


def test_quality_filter_drops_only_spam_and_empty_documents(outputs):
    assert count_doc_ids(outputs[0]) == Counter([*range(60), 2, 200, 201, None])


def test_deduplication_keeps_one_document_per_group(outputs):
    assert count_doc_ids(outputs[1]) == Counter([*range(60), None])


def test_mixing_repeats_whole_rows_and_favours_highest_weighted_source(outputs):
    assert (
        set(outputs[2]) <= set(outputs[1])
        and max(count_doc_ids(outputs[2]).values()) <= 3
    )
    word_counts = Counter()
    for row in outputs[2]:
        word_counts[row.source] += len(row.text.split())
    assert word_counts[None] > word_counts["b"]


def test_packing_preserves_token_counts(outputs):
    expected_counts = Counter()
    packed_counts = Counter()
    sequence_lengths = Counter()
    for row in outputs[2]:
        expected_counts[row.doc_id] += len(reference_token_ids(row.text, 0))
    for chunk in outputs[3]:
        packed_counts[chunk.doc_id] += len(chunk.ids) // 4
        sequence_lengths[chunk.sequence_id] += chunk.length
    assert packed_counts == expected_counts and max(sequence_lengths.values()) <= 2048


def test_pipeline_handles_empty_input(spark, tmp_path):
    table(spark, DOCUMENT_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    table(spark, LABEL_SCHEMA, []).write.parquet(f"{tmp_path}/labels.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
