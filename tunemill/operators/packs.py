"""Joins and sums for narrow fact tables, where keys and per-row overhead would dominate the shuffle size.

Rows are hash-bucketed by key. Each task serialises its rows for a bucket as a compressed batch: sorted Parquet data
in a single binary ``pack`` value. Spark then groups the batches by bucket. Nested column types are not supported.
"""

from __future__ import annotations

import sys
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tunemill.functions.conditions import present
from tunemill.operators.joins import (
    HotKeys,
    fits_broadcast,
    join_dimension,
    salt_join_inputs,
    estimate_fanout_partitions,
)

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Bytes of fact rows that a task buffers before compressing or aggregating them.
GATHERED_BYTES = 128 * 2**20

# Joins use a much smaller buffer because duplicate dimension keys cause fan-out.
JOINED_BYTES = 2 * 2**20

# Cap the rows per batch, since each batch is decompressed in full regardless of its compression ratio.
MAX_PACK_ROWS = 65_536


def join_in_compressed_batches(
    facts: DataFrame, dimension: DataFrame, key: str
) -> DataFrame:
    """Inner join on ``key``, like :func:`join_dimension`. Spark must be able to estimate the size of both inputs.

    If a shuffle is needed, both sides are shuffled as compressed batches. Hot keys are salted over consecutive buckets.
    """
    if facts.columns == [key] or fits_broadcast(dimension):
        return join_dimension(facts, dimension, [key], "inner")
    schema = (
        facts.join(dimension, key)
        .select(*facts.columns, *dimension.drop(key).columns)
        .schema
    )
    keyed_facts = facts.filter(present(key))
    num_buckets = max(
        estimate_fanout_partitions(facts), estimate_fanout_partitions(dimension)
    )
    # Cap the salt count so that two replicas of a dimension row never share a bucket.
    num_salts = F.least(HotKeys(keyed_facts, [key]).salts([key]), F.lit(num_buckets))
    bucket = (F.pmod(F.xxhash64(key), num_buckets) + F.col("_salt")) % num_buckets
    compressed_facts, compressed_dimension = (
        _compress_buckets(
            df.select(bucket.alias("_bucket"), key, *df.drop(key, "_salt").columns)
        )
        for df in salt_join_inputs(
            keyed_facts, dimension.filter(present(key)), [key], num_salts
        )
    )

    def join_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        compressed = pa.Table.from_batches(batches)
        if dimension_batches := list(
            _decompress_batches(compressed.filter(~pc.field("is_fact")))
        ):
            for fact_chunk in _gathered(
                _decompress_batches(compressed.filter(pc.field("is_fact"))),
                JOINED_BYTES,
            ):
                joined = fact_chunk.join(
                    pa.Table.from_batches(dimension_batches),
                    key,
                    join_type="inner",
                    use_threads=False,
                )
                yield from joined.select(schema.names).combine_chunks().to_batches(
                    MAX_PACK_ROWS
                )

    tagged_inputs = compressed_facts.withColumn("is_fact", F.lit(True)).union(
        compressed_dimension.withColumn("is_fact", F.lit(False))
    )
    return tagged_inputs.groupBy("_bucket").applyInArrow(join_bucket, schema)


def sum_in_compressed_batches(
    facts: DataFrame, key: str, weight: str, buckets: int
) -> DataFrame:
    """Sum the bigint ``weight`` column, grouping by all other columns of ``facts``.

    Tasks pre-aggregate before compressing, so a hot ``key`` contributes only its distinct rows to the shuffle.
    """
    columns = facts.columns

    def sum_weights(table: pa.Table) -> pa.Table:
        group_cols = table.drop_columns(weight).column_names
        sums = table.group_by(group_cols, use_threads=False).aggregate(
            [(weight, "sum")]
        )
        return sums.rename_columns([*group_cols, weight])

    def aggregate_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        partial_sums = map(
            sum_weights,
            _gathered(
                (
                    batch
                    for compressed in batches
                    for batch in _decompress_batches(compressed)
                ),
                GATHERED_BYTES,
            ),
        )
        sums = reduce(
            lambda acc, x: sum_weights(pa.concat_tables([acc, x])), partial_sums
        )
        yield from sums.select(columns).to_batches(MAX_PACK_ROWS)

    bucket = F.pmod(F.xxhash64(key), buckets).alias("_bucket")
    compressed_facts = _compress_buckets(
        facts.select(bucket, key, *facts.drop(key, weight).columns, weight), sum_weights
    )
    return compressed_facts.groupBy("_bucket").applyInArrow(
        aggregate_bucket, facts.schema
    )


def _compress_buckets(
    bucketed: DataFrame, merged: Callable[[pa.Table], pa.Table] = lambda rows: rows
) -> DataFrame:
    """Compress rows whose first column is ``_bucket`` into ``pack`` values, optionally pre-aggregating with ``merged``."""

    def compress_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for table in map(merged, _gathered(batches, GATHERED_BYTES)):
            sort_indices = np.argsort(table["_bucket"].to_numpy(), kind="stable")
            bucket_ids = table["_bucket"].to_numpy()[sort_indices]
            values = table.drop_columns("_bucket").combine_chunks()
            offsets = np.union1d(
                np.flatnonzero(np.diff(bucket_ids)) + 1,
                np.arange(0, len(table), MAX_PACK_ROWS),
            )
            for start, end in pairwise([*offsets, len(table)]):
                payload = _serialise_to_parquet(values.take(sort_indices[start:end]))
                yield pa.record_batch(
                    [bucket_ids[start : start + 1], [payload]], ["_bucket", "pack"]
                )

    return bucketed.mapInArrow(compress_partition, "_bucket bigint, pack binary")


def _serialise_to_parquet(rows: pa.Table) -> bytes:
    sorted_rows = rows.sort_by([(name, "ascending") for name in rows.column_names])
    sink = pa.BufferOutputStream()
    pq.write_table(
        sorted_rows,
        sink,
        compression="zstd",
        use_dictionary=False,
        write_statistics=False,
    )
    return sink.getvalue().to_pybytes()


def _decompress_batches(
    compressed: pa.Table | pa.RecordBatch,
) -> Iterator[pa.RecordBatch]:
    for payload in compressed["pack"]:
        yield from pq.ParquetFile(payload.as_buffer()).read(
            use_threads=False
        ).to_batches()


def _gathered(
    batches: Iterable[pa.RecordBatch], target_bytes: int
) -> Iterator[pa.Table]:
    """Buffer ``batches`` into non-empty tables of roughly ``target_bytes`` each."""
    buffer, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
