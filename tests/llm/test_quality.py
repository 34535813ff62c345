"""Tests for the quality classifier's held-out accuracy and for co-training between its text and metadata views."""

from random import Random

import numpy as np
import pytest

from tests.llm.support import random_prose, table, random_words
from tests.support import sample_data_dir
from tunemill.llm.fitting import bounded_sample, minimise
from tunemill.llm.quality import CoTrainingConfig, co_train
from tunemill.llm.tables import read_corpus_table

DOCUMENT_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
LABEL_SCHEMA = "doc_id long, quality int"


def random_spam(rng):
    """Generate synthetic spam text."""
    return " ".join(word.upper() + "$$$" for word in random_words(rng, 60))


def test_minimiser_converges_on_ill_conditioned_problem():
    scales = np.array([1.0, 50.0, 2000.0])
    optimum = np.array([3.0, -1.0, 0.5])
    solution = minimise(
        lambda x: (scales @ (x - optimum) ** 2, 2 * scales * (x - optimum)),
        3,
        tolerance=1e-12,
    )
    assert solution == pytest.approx(optimum, abs=1e-4)


def test_samples_are_bounded_and_deterministic(spark):
    sample_a, sample_b = (
        bounded_sample(spark.range(0, 5000, 1, num_partitions), 50).collect()
        for num_partitions in (1, 7)
    )
    assert sample_a == sample_b and len(sample_a) == 50


def test_held_out_labels_are_predicted_with_calibrated_probabilities(spark):
    docs_df, labels_df = (
        read_corpus_table(spark, sample_data_dir("sf0.01"), name)
        for name in ("documents", "labels")
    )
    _, scores_df = co_train(docs_df, labels_df.filter("doc_id % 2 = 0"))
    true_labels = dict(
        labels_df.filter("doc_id % 2 = 1").select("doc_id", "quality").collect()
    )
    scored_rows = scores_df.collect()
    held_out = [row for row in scored_rows if row.doc_id in true_labels]
    assert len(scored_rows) == docs_df.count()
    assert np.mean([row.kept == true_labels[row.doc_id] for row in held_out]) >= 0.98
    assert (
        np.mean([(row.quality - true_labels[row.doc_id]) ** 2 for row in held_out])
        < 0.02
    )


def test_text_view_pseudo_labels_train_metadata_view_on_unlabelled_sources(spark):
    rng = Random(1)
    sources = ["known spam", "known good"] * 30 + ["new spam", "new good"] * 100
    rows = [
        (n, random_prose(rng, 60) if n % 2 else random_spam(rng), "en", source, 1)
        for n, source in enumerate(sources)
    ]
    docs_df = table(spark, DOCUMENT_SCHEMA, rows)
    labels_df = table(spark, LABEL_SCHEMA, [(n, n % 2) for n in range(60)])

    def compute_score_gap(rounds):
        scores = {
            row.doc_id: row
            for row in co_train(docs_df, labels_df, CoTrainingConfig(rounds=rounds))[
                1
            ].collect()
        }
        return scores[101].metadata_quality - scores[100].metadata_quality

    assert compute_score_gap(rounds=0) == pytest.approx(0)
    assert compute_score_gap(rounds=1) > 0.8


def test_scores_edge_case_rows_and_keeps_accepted_rows_unchanged(spark):
    rng = Random(2)
    rows = [
        (
            n,
            random_prose(rng, 20 + 40 * n) if n % 2 else random_spam(rng),
            "en",
            "web",
            300,
        )
        for n in range(40)
    ]
    good_rows = [(100, random_prose(rng, 50), None, None, None)] * 2 + [
        (None, random_prose(rng, 50), "en", "web", -5)
    ]
    good_rows.append((101, random_prose(rng, 60_000), "en", "web", 10**12))
    bad_rows = [
        (102, None, "en", "web", 0),
        (103, " \n", "en", "web", 0),
        (104, random_spam(rng), None, None, None),
    ]
    labels = [(n, n % 2) for n in range(40)] + [
        (1, 1),
        (100, 0),
        (100, 1),
        (101, None),
        (104, 7),
        (None, 0),
        (102, 1),
    ]
    docs_df = table(
        spark,
        DOCUMENT_SCHEMA,
        rows + good_rows + bad_rows,
        clashing="label quality kept row text_signals",
    )
    model, scores_df = co_train(
        docs_df,
        table(spark, LABEL_SCHEMA, labels, clashing="label"),
        CoTrainingConfig(rounds=1),
    )
    filtered_df = model.keep(docs_df)
    assert (
        scores_df.count() == docs_df.count() and filtered_df.columns == docs_df.columns
    )
    assert sorted((row[:5] for row in filtered_df.collect()), key=repr) == sorted(
        rows[1::2] + good_rows, key=repr
    )


@pytest.mark.parametrize(
    "rows", [[], [(1, "some words", "en", "web", 10), (2, "", "en", "web", 0)]]
)
def test_keeps_all_non_empty_documents_when_a_label_class_is_missing(spark, rows):
    _, scores_df = co_train(
        table(spark, DOCUMENT_SCHEMA, rows), table(spark, LABEL_SCHEMA, [(1, 0)])
    )
    assert (
        sorted(row[:3] for row in scores_df.collect())
        == [(1, 0.5, True), (2, 0.0, False)][: len(rows)]
    )
