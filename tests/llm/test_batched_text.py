"""Tests that batched text processing gives the same results as processing each text individually."""

from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tunemill.llm import tokens
from tunemill.llm.quality_views import TEXT_SIGNALS, text_signals
from tunemill.llm.shingles import shingle_set, shingle_sets

EMPTY_CHARACTER_CLASSES = np.zeros((8, 256))

_TEXT_STRATEGY = st.lists(
    st.sampled_from(["a ", "A ", "b", "É", " ", "\n", "\x0b", "\x1c", "."]), max_size=30
).map("".join)


@settings(deadline=None, database=None)
@given(st.lists(st.none() | _TEXT_STRATEGY, min_size=1, max_size=5))
def test_batched_results_match_per_text_results(texts):
    batch = pa.array(texts, pa.string())
    for text, shingles, signals in zip(
        texts,
        shingle_sets(batch, 5),
        text_signals(batch, EMPTY_CHARACTER_CLASSES),
        strict=True,
    ):
        assert shingles.tolist() == shingle_set((text or "").encode(), 5).tolist()
        assert (
            signals.tolist()
            == text_signals(pa.array([text], pa.string()), EMPTY_CHARACTER_CLASSES)[
                0
            ].tolist()
        )


def test_repetition_signals_are_computed_per_text():
    signals = dict(
        zip(
            TEXT_SIGNALS,
            text_signals(
                pa.array(["b a", " a b  a b b\n", "b"]), EMPTY_CHARACTER_CLASSES
            )[1],
        )
    )
    expected = {
        "repeated_words": 0.3,
        "commonest_word": 0.2,
        "stutters": 0.1,
        "repeated_word_pairs": 0.1,
    }
    assert {name: signals[name] ** 2 for name in expected} == pytest.approx(expected)


def test_rare_words_do_not_evict_common_words_from_cache(monkeypatch):
    monkeypatch.setattr(tokens, "REMEMBERED_WORDS", 100)
    encoder = tokens.TextEncoder(0)
    encoder.encode(
        pa.array(["The", " ".join(map("".join, product("abcdefgh", repeat=3)))])
    )
    assert b"the" in encoder._ids and len(encoder._ids) <= 100
