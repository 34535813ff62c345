"""Text tokenization. In a DataFrame, token ids are a binary column of little-endian unsigned 32-bit integers."""

from __future__ import annotations

import os
import pickle
import re
import struct
from collections.abc import Iterator, Sequence

import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from tokenizers import Tokenizer

from tunemill.llm.batches import slice_batches, utf8_values

ID_BYTES = 4

DEFAULT_VOCABULARY = "word_bpe_49k.json"

# Size limits for each worker's word cache. They only affect performance.
REMEMBERED_WORDS = 500_000
MAX_CACHED_WORD_LENGTH = 48

# A plain word consists of Latin letters and optional trailing punctuation.
_PUNCTUATION = ".,;:!?#$%&*"
_PLAIN_WORD = re.compile(f"[A-Za-zÀ-ÖØ-öø-ÿ]+[{_PUNCTUATION}]*")
_LETTERS = "".join(filter(_PLAIN_WORD.fullmatch, map(chr, range(256))))
_BARE_WORD = re.compile("[a-zß-öø-ÿ]+")

_PROBE_TEXT = (
    " It's  a\tTest,\nof\r\n12 3\x0bSPACED\x0c(words) ! ? in to. Été?! Größe;: a#$%&* "
)


def ids_to_bytes(ids: Sequence[int]) -> bytes:
    """Pack ``ids`` as little-endian unsigned 32-bit integers."""
    return struct.pack(f"<{len(ids)}I", *ids)


class _WordIdCache(dict):
    """A lazily populated cache of token ids, keyed by word.

    Frequent words tend to be cached early, so the most recently added entries are evicted when the cache is full.
    """

    def __init__(self, tokenizer: Tokenizer):
        self.tokenizer = tokenizer
        self._model = tokenizer.model
        letters = _LETTERS if tokenizer.pre_tokenizer else ()
        self._spelling = {
            ord(letter): tokenizer.pre_tokenizer.pre_tokenize_str(letter)[0][0]
            for letter in letters
        }

    def of_text(self, text: bytes) -> bytes:
        """Encode arbitrary text with the tokenizer, bypassing the cache."""
        return ids_to_bytes(
            self.tokenizer.encode(
                text.decode(errors="replace"), add_special_tokens=False
            ).ids
        )

    def of_words(self, words: pa.Array) -> pa.Array:
        """Encode each word. A plain word's lowercased letters and trailing punctuation are looked up separately."""
        is_plain = pc.match_substring_regex(words, f"^{_PLAIN_WORD.pattern}$")
        plain_words = pc.if_else(is_plain, words, "")
        normalised = pc.if_else(
            is_plain, pc.utf8_lower(pc.ascii_rtrim(plain_words, _PUNCTUATION)), words
        )
        punctuation = pc.utf8_ltrim(plain_words, _LETTERS).dictionary_encode()
        return pc.binary_join_element_wise(
            self._of(normalised),
            self._of(punctuation.dictionary).take(punctuation.indices),
            b"",
        )

    def _of(self, words: pa.Array) -> pa.Array:
        keys = words.cast(pa.binary()).to_numpy(zero_copy_only=False).tolist()
        return pa.array(list(map(self.__getitem__, keys)), pa.binary())

    def __missing__(self, word: bytes) -> bytes:
        text = word.decode(errors="replace")
        if _BARE_WORD.fullmatch(text):
            # Words of only lowercase letters can skip normalisation and pre-tokenization, which dominate encoding time.
            ids = ids_to_bytes(
                [
                    token.id
                    for token in self._model.tokenize(text.translate(self._spelling))
                ]
            )
        else:
            ids = self.of_text(word)
        if len(word) <= MAX_CACHED_WORD_LENGTH:
            if len(self) >= REMEMBERED_WORDS:
                for _ in range(1 + REMEMBERED_WORDS // 4):
                    self.popitem()
            self[word] = ids
        return ids


class TextEncoder:
    """Encodes texts without truncation using a ``tokenizers`` vocabulary file, appending ``end_id`` to each.

    ``path`` defaults to ``DEFAULT_VOCABULARY`` under ``$TOKENIZER_DIR``. The file is loaded on the driver and shipped
    to the executors. If the tokenizer drops whitespace, lowercases and splits off punctuation, each distinct word is
    encoded only once, which is several times faster and produces the same ids.
    """

    def __init__(self, end_id: int, path: str | None = None):
        tokenizer = Tokenizer.from_file(
            path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        )
        tokenizer.no_truncation()
        tokenizer.no_padding()
        self.largest_id = max(end_id, *tokenizer.get_vocab().values())
        self._end = ids_to_bytes([end_id])
        self._ids = _WordIdCache(tokenizer)
        probe = _PROBE_TEXT.encode()
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        only_special_tokens = all(
            re.fullmatch(r"[<\[]\S+", token.content) for token in added_tokens
        )
        self._by_word = only_special_tokens and self._ids.of_text(probe) == b"".join(
            self._ids[w] for w in probe.split()
        )

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the packed token ids of each text, followed by the end id. Nulls are treated as empty strings."""
        if not self._by_word:
            return pa.array(
                [self._ids.of_text(text) + self._end for text in utf8_values(texts)],
                pa.binary(),
            )
        words = pc.ascii_split_whitespace(texts.fill_null(""))
        dict_encoded = words.flatten().dictionary_encode()
        ids = pa.ListArray.from_arrays(
            words.offsets,
            self._ids.of_words(dict_encoded.dictionary).take(dict_encoded.indices),
        )
        return pc.binary_join_element_wise(pc.binary_join(ids, b""), self._end, b"")

    def broadcast(self, spark: SparkSession) -> Broadcast:
        """Broadcast this encoder so workers reuse it across tasks, since it holds the entire vocabulary."""
        return spark.sparkContext.broadcast(_PickleByValue(self))


class _PickleByValue:
    """A wrapper that, unlike a plain broadcast, unpickles as ``value`` even where its class is not installed."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def encode_documents(documents: DataFrame, encoder: TextEncoder) -> DataFrame:
    """Tokenize each row's full ``text`` and return ``doc_id, ids``. Null or empty text produces just the end id."""
    broadcast_encoder = encoder.broadcast(documents.sparkSession)

    def encode_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "ids": broadcast_encoder.value.encode(batch["text"]),
                }
            )

    return documents.selectExpr("bigint(doc_id)", "string(text)").mapInArrow(
        encode_partition, "doc_id long, ids binary"
    )
