"""Token store file format and key-based lookup. Reading does not require Spark, so training jobs can use it directly.

==================== =================================================================================================
``tokens-N.bin``     Raw little-endian token ids (16-bit if the vocabulary fits), in ascending ``doc_id`` order.
``index-P.hash``     Minimal perfect hash of the keys in partition P (CRC-32 of the decimal key, mod partition count).
``index-P.slots``    One ``SLOT_DTYPE`` record per key in partition P, ordered by its perfect hash value.
``keys/``            The keys as Parquet, since a perfect hash cannot enumerate them.
``manifest.json``    Token id dtype, token count per shard and key count per index partition. Written last.
==================== =================================================================================================
"""

from __future__ import annotations

import json
import uuid
import zlib
from collections.abc import Iterator, Sequence
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyarrow import fs

from tunemill.llm.hashing import mix_hash64
from tunemill.llm.perfect_hash import PerfectHash

# The fingerprint is a bijective hash of the key, so lookups never return false positives.
SLOT_DTYPE = np.dtype(
    [("fingerprint", "<u8"), ("offset", "<i8"), ("shard", "<i4"), ("n_tokens", "<i4")]
)

_MANIFEST = "manifest.json"


@contextmanager
def shard_writer(uri: str, shard: int) -> Iterator[pa.NativeFile]:
    """Open an output stream that atomically writes one shard of the store at ``uri``."""
    with _atomic_write(uri, _shard_name(shard)) as stream:
        yield stream


def write_index_part(uri: str, partition_id: int, entries: pa.Table) -> None:
    """Write the hash and slot files of one index partition from its ``doc_id, shard, offset, n_tokens`` entries."""
    keys = entries["doc_id"].to_numpy()
    perfect_hash = PerfectHash.build(keys)
    slots = np.zeros(len(keys), SLOT_DTYPE)
    slot_indices = perfect_hash.slots(keys)
    slots["fingerprint"][slot_indices] = mix_hash64(keys)
    for field in ("offset", "shard", "n_tokens"):
        slots[field][slot_indices] = entries[field].to_numpy()
    for suffix, content in (
        ("hash", perfect_hash.to_bytes()),
        ("slots", slots.tobytes()),
    ):
        with _atomic_write(uri, _index_name(partition_id, suffix)) as stream:
            stream.write(content)


def write_manifest(
    uri: str, id_type: str, shard_token_counts: Sequence[int], key_counts: Sequence[int]
) -> None:
    """Write the manifest, which marks the store as complete."""
    with _atomic_write(uri, _MANIFEST) as stream:
        stream.write(
            json.dumps(
                {
                    "id_type": id_type,
                    "shard_tokens": shard_token_counts,
                    "part_keys": key_counts,
                }
            ).encode()
        )


class TokenFiles:
    """Reader for a complete token store at a local path or any URI supported by Arrow's file systems."""

    def __init__(self, uri: str):
        self._store, self._folder = fs.FileSystem.from_uri(uri)
        with self._open(_MANIFEST) as file:
            manifest = json.loads(file.read())
        self.id_type = np.dtype(manifest["id_type"])
        self.shard_starts = np.cumsum([0, *manifest["shard_tokens"]])
        self.part_keys = manifest["part_keys"]
        self._functions: dict[int, PerfectHash] = {}

    def get(self, doc_id: int) -> np.ndarray | None:
        """Return a document's token ids, or None. Takes two small reads once its partition's hash is cached."""
        _, slots = self.locate(
            zlib.crc32(str(doc_id).encode()) % len(self.part_keys),
            np.array([doc_id], np.int64),
        )
        if not len(slots):
            return None
        with self.open_shard(slots["shard"][0]) as shard:
            return self.read_ids(shard, slots["offset"][0], slots["n_tokens"][0])

    def locate(
        self, partition_id: int, keys: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Look up ``keys`` in one index partition and return the matched keys and their slots."""
        slot_indices = self._function(partition_id).slots(keys)
        keys = keys[slot_indices >= 0]
        slot_indices = slot_indices[slot_indices >= 0]
        if not len(keys):
            return keys, np.zeros(0, SLOT_DTYPE)
        start = int(slot_indices.min())
        count = int(slot_indices.max() - slot_indices.min() + 1)
        with self._open(_index_name(partition_id, "slots")) as file:
            slots = np.frombuffer(
                file.read_at(count * SLOT_DTYPE.itemsize, start * SLOT_DTYPE.itemsize),
                SLOT_DTYPE,
            )[slot_indices - start]
        is_match = slots["fingerprint"] == mix_hash64(keys)
        return keys[is_match], slots[is_match]

    def open_shard(self, shard: int) -> pa.NativeFile:
        """Open a shard file for use with :meth:`read_ids`."""
        return self._open(_shard_name(shard))

    def read_ids(self, shard: pa.NativeFile, offset: int, n_tokens: int) -> np.ndarray:
        """Read ``n_tokens`` token ids starting at token ``offset``. Raises if the shard is truncated."""
        itemsize = self.id_type.itemsize
        return np.frombuffer(
            shard.read_at(int(n_tokens) * itemsize, int(offset) * itemsize),
            self.id_type,
            int(n_tokens),
        )

    def _function(self, partition_id: int) -> PerfectHash:
        if not self.part_keys[partition_id]:
            return PerfectHash.build(np.zeros(0, np.int64))
        if partition_id not in self._functions:
            with self._open(_index_name(partition_id, "hash")) as file:
                self._functions[partition_id] = PerfectHash.from_bytes(file.read())
        return self._functions[partition_id]

    def _open(self, name: str) -> pa.NativeFile:
        return self._store.open_input_file(f"{self._folder}/{name}")


def _shard_name(shard: int) -> str:
    return f"tokens-{shard:06d}.bin"


def _index_name(partition_id: int, suffix: str) -> str:
    return f"index-{partition_id:06d}.{suffix}"


@contextmanager
def _atomic_write(uri: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it on success, so a failed or retried task cannot publish a partial file."""
    filesystem, directory = fs.FileSystem.from_uri(uri)
    temp_path = f"{directory}/_draft-{uuid.uuid4().hex}"
    with filesystem.open_output_stream(temp_path, compression=None) as stream:
        yield stream
    filesystem.move(temp_path, f"{directory}/{name}")
