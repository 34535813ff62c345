"""Helpers for incrementally converting Arrow batches to Python values inside tasks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 2 << 20


def slice_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``SLICE_BYTES`` to limit the size of a task's intermediate data."""
    for batch in batches:
        rows_per_slice = max(1, batch.num_rows * SLICE_BYTES // max(1, batch.nbytes))
        for start in range(0, batch.num_rows, rows_per_slice):
            yield batch.slice(start, rows_per_slice)


def utf8_values(texts: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Yield each text as UTF-8 bytes (empty for null). Unlike ``str``, bytes split and case-fold by ASCII rules only."""
    return (text.as_py() or b"" for text in texts.cast(pa.large_binary()))


def dictionary_encode_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Return the row index and vocabulary index of each word, in order, along with the UTF-8 vocabulary.

    Words are split on ASCII whitespace. Null texts produce no words.
    """
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten().cast(pa.binary())
    is_word = pc.binary_length(tokens).to_numpy() > 0
    encoded = tokens.dictionary_encode()
    return (
        pc.list_parent_indices(token_lists).to_numpy()[is_word],
        encoded.indices.to_numpy()[is_word],
        encoded.dictionary,
    )
