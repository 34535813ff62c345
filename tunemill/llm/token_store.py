"""Write a corpus as raw token ids with a minimal perfect hash index, and read it back by key.

See :mod:`tunemill.llm.token_files` for the file format. Executors write and read the data; only one count per file is
collected to the driver.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from itertools import groupby
from math import ceil
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.batches import slice_batches
from tunemill.llm.tables import read_corpus_table
from tunemill.llm.token_files import (
    TokenFiles,
    shard_writer,
    write_index_part,
    write_manifest,
)
from tunemill.llm.tokens import ID_BYTES, TextEncoder
from tunemill.sources.filesystem import StoragePath, arrow_uri, literal_glob
from tunemill.sources.workspace import Workspace

END_OF_DOCUMENT = 2

# Approximate number of token ids a read task buffers per output batch. A single large document can exceed it.
_IDS_PER_CHUNK = 1 << 20

_INDEX_ENTRY_SCHEMA = "doc_id long, shard long, offset long, n_tokens long"


class TokenStore:
    """A token store in the directory ``path``, which must be accessible from all executors."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = StoragePath(spark, path).qualified()
        self.uri = arrow_uri(self.path)

    def write(
        self, documents: DataFrame, encoder: TextEncoder, keys_per_part: int = 250_000
    ) -> None:
        """Tokenize each ``text`` without truncation and write a new store in ascending ``doc_id`` order.

        Writes one shard per shuffle partition. Null or empty text is stored as just the end-of-document id. Rows are
        deduplicated by ``doc_id``, keeping the text that sorts first, and rows with a null ``doc_id`` are dropped.
        Other columns are ignored. Empty input produces an empty store. Raises ``FileExistsError`` if the path exists.
        """
        output_dir = StoragePath(self.spark, self.path)
        if output_dir.exists():
            raise FileExistsError(self.path)
        output_dir.make_folder()
        uri = self.uri
        id_type = "<u2" if encoder.largest_id < 2**16 else "<u4"

        def write_index(partition: pa.Table) -> pa.Table:
            write_index_part(uri, partition["part"][0].as_py(), partition)
            return pa.table({"part": partition["part"][:1], "keys": [len(partition)]})

        with Workspace(self.spark, "token-entries") as workspace:
            shard_entries = _write_shards(documents, encoder, uri, id_type)
            entries, metrics = workspace.materialize_measured(
                shard_entries, keys=F.count("*")
            )
            num_partitions = max(1, ceil(metrics["keys"] / keys_per_part))
            by_partition = entries.withColumn(
                "part", _partition_for_key(num_partitions)
            ).groupBy("part")
            key_counts = dict(
                by_partition.applyInArrow(write_index, "part long, keys long").collect()
            )
            token_counts = dict(entries.groupBy("shard").sum("n_tokens").collect())
            entries.select("doc_id").write.parquet(f"{self.path}/keys")
        num_shards = max(token_counts, default=-1) + 1
        write_manifest(
            uri,
            id_type,
            _to_dense_counts(token_counts, num_shards),
            _to_dense_counts(key_counts, num_partitions),
        )

    def keys(self) -> DataFrame:
        """Return the ``doc_id`` of every stored document."""
        return self.spark.read.schema("doc_id long").parquet(
            literal_glob(f"{self.path}/keys")
        )

    def lookup(self, keys: DataFrame) -> DataFrame:
        """Return ``doc_id, start, ids`` for each distinct ``doc_id`` in ``keys`` that exists in the store.

        ``start`` is the document's global token offset. Keys are shuffled by index partition and then by shard, and
        each shard is read in offset order, so the token ids themselves are never shuffled.
        """
        files = TokenFiles(self.uri)

        def lookup_entries(partition: pa.Table) -> pa.Table:
            matched_keys, slots = files.locate(
                partition["part"][0].as_py(), partition["doc_id"].to_numpy()
            )
            locations = {
                field: slots[field].astype(np.int64)
                for field in ("shard", "offset", "n_tokens")
            }
            return pa.table({"doc_id": matched_keys, **locations})

        lookup_keys = keys.selectExpr("bigint(doc_id)").dropna().distinct()
        by_partition = lookup_keys.withColumn(
            "part", _partition_for_key(len(files.part_keys))
        ).groupBy("part")
        entries = by_partition.applyInArrow(lookup_entries, _INDEX_ENTRY_SCHEMA)
        # Index entries are far smaller than the data they reference, so Spark must not coalesce partitions by size.
        by_shard = entries.repartitionById(
            max(1, len(files.shard_starts) - 1), F.col("shard").cast("int")
        )
        return by_shard.sortWithinPartitions("shard", "offset").mapInArrow(
            lambda batches: _read_entries(files, batches),
            "doc_id long, start long, ids binary",
        )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the documents to a token store, read them back by key, and return their offsets, lengths and checksums."""
    store = TokenStore(spark, Workspace(spark, "token-store").path("store"))
    store.write(
        read_corpus_table(spark, data_dir, "documents"), TextEncoder(END_OF_DOCUMENT)
    )
    n_tokens = (F.length("ids") / ID_BYTES).cast("long").alias("n_tokens")
    return store.lookup(store.keys()).select(
        "doc_id", "start", n_tokens, F.crc32("ids").alias("ids_crc32")
    )


def _partition_for_key(num_partitions: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_partitions


def _to_dense_counts(counts: Mapping[int, int], length: int) -> list[int]:
    return [counts.get(index, 0) for index in range(length)]


def _write_shards(
    documents: DataFrame, encoder: TextEncoder, uri: str, id_type: str
) -> DataFrame:
    """Return the index entries of ``documents``. Evaluating them writes the shards; task retries are idempotent."""
    broadcast_encoder = encoder.broadcast(documents.sparkSession)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard = TaskContext.get().partitionId()
        offset = 0
        previous_key = None
        with shard_writer(uri, shard) as stream:
            for batch in slice_batches(batches):
                keys = batch["doc_id"].to_numpy()
                deduplicated = batch.filter(
                    np.append(keys[0] != previous_key, keys[1:] != keys[:-1])
                )
                ids = broadcast_encoder.value.encode(deduplicated["text"]).to_pylist()
                stream.write(
                    np.frombuffer(b"".join(ids), "<u4").astype(id_type).tobytes()
                )
                offsets = np.cumsum(
                    [offset, *(len(encoded_doc) // ID_BYTES for encoded_doc in ids)]
                )
                locations = {
                    "shard": np.full(len(ids), shard),
                    "offset": offsets[:-1],
                    "n_tokens": np.diff(offsets),
                }
                yield pa.record_batch({"doc_id": deduplicated["doc_id"], **locations})
                offset, previous_key = offsets[-1], keys[-1]

    valid_docs = documents.selectExpr("bigint(doc_id)", "string(text)").filter(
        "doc_id IS NOT NULL"
    )
    return (
        valid_docs.repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
        .mapInArrow(write_partition, _INDEX_ENTRY_SCHEMA)
    )


def _read_entries(
    files: TokenFiles, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    entries = (entry for batch in batches for entry in batch.to_pylist())
    for shard_id, shard_entries in groupby(entries, itemgetter("shard")):
        with files.open_shard(shard_id) as shard:
            for _, chunk_entries in groupby(
                shard_entries, lambda entry: entry["offset"] // _IDS_PER_CHUNK
            ):
                yield pa.RecordBatch.from_pylist(
                    [
                        {
                            "doc_id": entry["doc_id"],
                            "start": int(files.shard_starts[shard_id])
                            + entry["offset"],
                            "ids": files.read_ids(
                                shard, entry["offset"], entry["n_tokens"]
                            )
                            .astype("<u4")
                            .tobytes(),
                        }
                        for entry in chunk_entries
                    ]
                )
