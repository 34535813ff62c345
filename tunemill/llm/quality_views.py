"""Two independent feature views for the document quality classifier: text statistics and page metadata."""

from __future__ import annotations

import string
from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from tunemill.llm.batches import dictionary_encode_words, slice_batches, utf8_values
from tunemill.llm.expressions import constant_array

TEXT_SIGNALS = (
    "length",
    "word_length",
    "short_words",
    "long_words",
    "repeated_words",
    "commonest_word",
    "stutters",
    "repeated_word_pairs",
    "repeated_lines",
    "unfinished_lines",
    "line_breaks",
    "capitals",
    "digits",
    "pauses",
    "exclamations",
    "brackets",
    "separators",
    "symbols",
)

# Character classes counted by the last eight signals.
_CHARACTER_CLASSES = (
    "\n",
    string.ascii_uppercase,
    string.digits,
    ".,;:",
    "!?",
    "()[]{}<>",
    "|/\\_~\t",
    "#$%&*+=@^`",
)

# Pseudo-count for additive smoothing, so that very short texts do not produce extreme ratios.
_SMOOTHING = 5

METADATA_SLOTS = 4096


def text_signals(texts: pa.Array, char_classes: np.ndarray) -> np.ndarray:
    """Compute a row of ``TEXT_SIGNALS`` in [0, 1] for each full text. A text that is null or has no words gets zeros."""
    text_ids, word_ids, vocab = dictionary_encode_words(texts)
    word_lengths = pc.binary_length(vocab).to_numpy()[word_ids]
    vocab_size = max(1, len(vocab))
    offsets = np.searchsorted(text_ids, np.arange(len(texts) + 1))

    def count_per_text(mask: np.ndarray) -> np.ndarray:
        return np.diff(np.searchsorted(np.flatnonzero(mask), offsets))

    # Sorting by this composite key preserves each text's offsets and makes its identical words adjacent.
    keys = text_ids * vocab_size + word_ids
    sorted_keys = np.sort(keys)
    has_next = text_ids[1:] == text_ids[:-1]
    run_starts = np.flatnonzero(np.diff(sorted_keys, prepend=-1))
    max_word_freq = np.ones(len(texts), np.int64)
    np.maximum.at(
        max_word_freq, text_ids[run_starts], np.diff(run_starts, append=len(keys))
    )
    bigrams = np.sort((keys[:-1] * vocab_size + word_ids[1:])[has_next])
    repeated_bigrams = np.bincount(
        bigrams[1:][bigrams[1:] == bigrams[:-1]] // vocab_size**2, minlength=len(texts)
    )

    word_counts = np.diff(offsets)
    smoothed_counts = word_counts + _SMOOTHING
    signals = [
        np.log1p(word_counts) / 25,
        (np.diff(np.append(0, word_lengths.cumsum())[offsets]) + 5 * _SMOOTHING)
        / smoothed_counts
        / 20,
        (count_per_text(word_lengths <= 3) + 0.4 * _SMOOTHING) / smoothed_counts,
        count_per_text(word_lengths > 20) / smoothed_counts,
        count_per_text(sorted_keys[1:] == sorted_keys[:-1]) / smoothed_counts,
        (max_word_freq - 1) / smoothed_counts,
        count_per_text(keys[1:] == keys[:-1]) / smoothed_counts,
        repeated_bigrams / smoothed_counts,
        np.array([_layout_shares(text, char_classes) for text in utf8_values(texts)]),
    ]
    return (
        np.sqrt(np.minimum(np.column_stack(signals), 1.0)) * (word_counts > 0)[:, None]
    )


def _layout_shares(text: bytes, char_classes: np.ndarray) -> list[float]:
    """Return the fraction of bytes in duplicate lines, lines without terminal punctuation, and each character class."""
    lines = list(filter(None, map(bytes.strip, text.splitlines())))
    size = len(text) + 6 * _SMOOTHING
    return [
        (sum(map(len, lines)) - sum(map(len, set(lines)))) / size,
        sum(
            len(line) for line in lines if line[-1] < 128 and line[-1] not in b".!?\"')"
        )
        / (size + 200),
        *(
            char_classes
            @ np.bincount(np.frombuffer(text, np.uint8), minlength=256)
            / size
        ).tolist(),
    ]


class TextView:
    """Language-agnostic text statistics, with one weight per feature."""

    name = "text_signals"
    width = parameters = len(TEXT_SIGNALS)
    penalty = 0.02

    def features(self, documents: DataFrame) -> Column:
        """Build the text feature column for ``documents``."""
        char_classes = np.array(
            [
                [chr(code) in chars for code in range(256)]
                for chars in _CHARACTER_CLASSES
            ],
            float,
        )

        @F.arrow_udf("array<float>")
        def compute_signals(texts: pa.Array) -> pa.Array:
            batches = slice_batches([pa.record_batch({"text": texts})])
            rows = [
                row
                for batch in batches
                for row in text_signals(batch["text"], char_classes).astype(np.float32)
            ]
            return pa.array(rows, pa.list_(pa.float32()))

        return compute_signals(documents["text"].cast("string"))

    def column_scores(self, weights: np.ndarray) -> Column:
        """Build the Spark expression equivalent to :meth:`scores` on this view's feature column."""
        terms = F.zip_with(
            self.name,
            constant_array(weights.tolist(), "double"),
            lambda value, weight: value * weight,
        )
        return F.aggregate(terms, F.lit(0.0), lambda acc, term: acc + term)

    def scores(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the weighted sum of each example's features."""
        return features @ weights

    def gradient(self, features: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to the weights, given the gradient with respect to the scores."""
        return errors @ features


class MetadataView:
    """Feature-hashed page metadata, with one weight per hash slot. Numeric values are bucketed on a log scale."""

    name = "metadata_slots"
    parameters = METADATA_SLOTS
    penalty = 2.0

    def __init__(self, columns: Sequence[str]):
        self.columns = tuple(columns)
        self.width = len(self.columns)

    def features(self, documents: DataFrame) -> Column:
        """Build the metadata feature column for ``documents``. Null is treated as its own category."""

        def hash_feature(name: str) -> Column:
            value = documents[name]
            if isinstance(documents.schema[name].dataType, NumericType):
                value = F.signum(value) * F.rint(
                    F.log2(F.abs(value.cast("double")) + 1)
                )
            return F.pmod(F.xxhash64(F.lit(name), value), F.lit(METADATA_SLOTS)).cast(
                "int"
            )

        return F.array(*map(hash_feature, self.columns))

    def column_scores(self, weights: np.ndarray) -> Column:
        """Build the Spark expression equivalent to :meth:`scores` on this view's feature column."""
        weight_lookup = constant_array(weights.tolist(), "double")
        return F.aggregate(
            self.name, F.lit(0.0), lambda acc, slot: acc + weight_lookup[slot]
        )

    def scores(self, features: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Sum the weights of each example's hashed features."""
        return weights[features].sum(axis=1)

    def gradient(self, features: np.ndarray, errors: np.ndarray) -> np.ndarray:
        """Return the gradient with respect to the weights, given the gradient with respect to the scores."""
        return np.bincount(
            features.ravel(), np.repeat(errors, self.width), self.parameters
        )


View = TextView | MetadataView
