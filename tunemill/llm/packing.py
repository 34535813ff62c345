"""Best-fit bin packing of documents into training sequences, with a provable bound on the optimality gap."""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import defaultdict
from functools import reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.llm.tables import read_corpus_table
from tunemill.llm.tokens import ID_BYTES, TextEncoder, encode_documents
from tunemill.sources.workspace import Workspace

SEQUENCE_LENGTH = 2048
END_OF_DOCUMENT = 0

# Number of rounding functions to try. Higher-order ones barely differ from the identity.
ROUNDING_FUNCTIONS = 20

_PLACEMENT_COLUMNS = ("sequence_id", "offset", "bound_gap")
_PACKED_SCHEMA = "item long, length long, sequence_id long, offset long, bound_gap long, movable boolean"


def document_pieces(
    documents: DataFrame, encoder: TextEncoder, capacity: int = SEQUENCE_LENGTH
) -> DataFrame:
    """Tokenize each row, split it if it exceeds ``capacity``, and return ``doc_id, piece, start, length, ids``.

    A null or empty text produces one piece containing the end-of-document id. Duplicate rows each produce their own
    pieces, and a null ``doc_id`` is passed through. Other columns are ignored.
    """
    piece_bytes = capacity * ID_BYTES
    starts = F.sequence(F.lit(1), F.length("ids"), F.lit(piece_bytes))
    pieces = F.posexplode(
        F.transform(starts, lambda pos: F.substring("ids", pos, piece_bytes))
    ).alias("piece", "ids")
    return (
        encode_documents(documents, encoder)
        .select("doc_id", pieces)
        .select(
            "doc_id",
            "piece",
            (F.col("piece").cast("long") * capacity).alias("start"),
            (F.length("ids") / ID_BYTES).cast("long").alias("length"),
            "ids",
        )
    )


def pack(
    items: DataFrame,
    capacity: int = SEQUENCE_LENGTH,
    *,
    items_per_partition: int = 100_000,
    exchanges: int = 4,
) -> DataFrame:
    """Assign each row of ``items`` a ``sequence_id`` and an ``offset`` so that no sequence exceeds ``capacity``.

    Rows are hash-partitioned, and each partition is packed with best-fit decreasing on ``length``. A partition whose
    sequence count equals :func:`lower_bound` is provably optimal and final. In the others, partially filled sequences
    are reshuffled and repacked until all partitions are optimal, a round saves no sequences, or ``exchanges``
    reshuffles have run. Sequences move as a unit and a new packing is accepted only if it is smaller, so a reshuffle
    never makes the result worse. ``bound_gap`` is the number of sequences by which the row's last partition exceeded
    its lower bound; 0 means that partition is optimal.

    Packing uses only the lengths; other columns are materialized and joined back once. Duplicate rows are placed
    independently, and ties on length are broken by read order. A length that is null or outside 1 to ``capacity``
    gets a null placement. Input columns with the same names as the three output columns are replaced. Empty input
    produces empty output.
    """
    workspace = Workspace(items.sparkSession, "packing")
    indexed = items.drop(*_PLACEMENT_COLUMNS).select(
        F.monotonically_increasing_id().alias("item"),
        F.col("length").cast("long"),
        F.struct("*").alias("row"),
    )
    is_valid = F.col("length").between(1, capacity)
    materialized, metrics = workspace.materialize_measured(
        indexed, rows=F.count_if(is_valid), sequences=F.count_if(is_valid)
    )
    pending = materialized.filter(is_valid).selectExpr(
        "item", "length", "item AS sequence_id", "0L AS offset"
    )

    finalized = []
    for iteration in range(exchanges + 1):
        num_partitions = max(1, ceil(metrics["rows"] / items_per_partition))
        sequences_before = metrics["sequences"]
        partitioned = pending.withColumn(
            "partition",
            F.pmod(F.xxhash64("sequence_id", F.lit(iteration)), F.lit(num_partitions)),
        )
        is_sequence_start = F.col("offset") == 0
        packed, metrics = workspace.materialize_measured(
            partitioned.groupBy("partition").applyInArrow(
                lambda rows: _repack(rows, capacity), _PACKED_SCHEMA
            ),
            rows=F.count_if("movable"),
            sequences=F.count_if(is_sequence_start & F.col("movable")),
            sequences_after=F.count_if(is_sequence_start),
        )
        finalized.append(packed.filter("NOT movable"))
        pending = packed.filter("movable")
        if (
            num_partitions == 1
            or not metrics["rows"]
            or metrics["sequences_after"] == sequences_before
        ):
            break

    placements = reduce(DataFrame.union, finalized, pending).select(
        "item", *_PLACEMENT_COLUMNS
    )
    return materialized.join(placements.hint("shuffle_hash"), "item", "left").select(
        "row.*", *_PLACEMENT_COLUMNS
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Build one row per sequence: concatenated ``ids``, plus ``doc_ids`` and ``offsets`` for attention masking."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed.filter("sequence_id IS NOT NULL")
        .groupBy("sequence_id")
        .agg(pieces)
        .select(
            "sequence_id",
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )


def checksummed_pieces(documents: DataFrame) -> DataFrame:
    """Run :func:`document_pieces` with the production vocabulary and add an ``ids_crc32`` checksum to each piece."""
    return document_pieces(documents, TextEncoder(END_OF_DOCUMENT)).withColumn(
        "ids_crc32", F.crc32("ids")
    )


def packing_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's placement in the 2,048-token sequences, with a checksum instead of its token ids."""
    return pack(
        checksummed_pieces(read_corpus_table(spark, data_dir, "documents")).drop("ids")
    )


def best_fit(lengths: list[int], capacity: int) -> tuple[list[int], list[int]]:
    """Place each item, in the given order, in the fullest bin with enough free space.

    Returns each item's bin id and offset within the bin. A bin's id is the index of its first item.
    """
    free_spaces: list[int] = []
    bins_by_free_space = defaultdict(list)
    bins, offsets = [], []
    for item_idx, length in enumerate(lengths):
        best_idx = bisect_left(free_spaces, length)
        if best_idx == len(free_spaces):
            free_space, bin_id = capacity, item_idx
        else:
            free_space = free_spaces[best_idx]
            bin_id = bins_by_free_space[free_space].pop()
            if not bins_by_free_space[free_space]:
                del free_spaces[best_idx]
        bins.append(bin_id)
        offsets.append(capacity - free_space)
        if not bins_by_free_space[free_space - length]:
            insort(free_spaces, free_space - length)
        bins_by_free_space[free_space - length].append(bin_id)
    return bins, offsets


def lower_bound(lengths: np.ndarray, capacity: int) -> int:
    """Return a lower bound on the number of bins needed to pack ``lengths``.

    A dual-feasible function rescales lengths so that any items that fit in a bin still fit, which makes the rescaled
    total a lower bound. This tries the identity and the rounding functions of Fekete and Schepers, "New classes of
    fast lower bounds for bin packing problems" (2001). Each is evaluated at every threshold t, where lengths below t
    are ignored and lengths above ``capacity`` - t count as a full bin.
    """
    counts = np.bincount(lengths, minlength=capacity + 1)
    sizes = np.arange(capacity + 1)
    thresholds = np.arange(1, (capacity + 1) // 2 + 1)
    num_large_items = len(lengths) - np.cumsum(counts)[capacity - thresholds]

    def compute_bound(rescaled: np.ndarray) -> int:
        prefix_sums = np.cumsum(counts * rescaled)
        medium_totals = prefix_sums[capacity - thresholds] - prefix_sums[thresholds - 1]
        return int(
            (
                num_large_items
                + (medium_totals + rescaled[capacity] - 1) // rescaled[capacity]
            ).max()
        )

    def round_sizes(k: int) -> np.ndarray:
        quotient, remainder = np.divmod((k + 1) * sizes, capacity)
        return np.where(remainder == 0, k * sizes, quotient * capacity)

    return max(
        compute_bound(sizes),
        *(compute_bound(round_sizes(k)) for k in range(1, ROUNDING_FUNCTIONS + 1)),
    )


def _repack(rows: pa.Table, capacity: int) -> pa.Table:
    """Repack one partition, keep the better of the old and new packings, and compute the gap to the lower bound."""
    rows = rows.sort_by([("length", "descending"), ("item", "ascending")])
    item, length, sequence_id, offset = (
        rows[name].to_numpy() for name in ("item", "length", "sequence_id", "offset")
    )
    new_bins, new_offsets = best_fit(length.tolist(), capacity)
    if new_offsets.count(0) < np.count_nonzero(offset == 0):
        sequence_id = item[new_bins]
        offset = np.array(new_offsets, np.int64)
    gap = np.count_nonzero(offset == 0) - lower_bound(length, capacity)
    in_full_sequence = np.isin(sequence_id, sequence_id[offset + length == capacity])
    return pa.table(
        {
            "item": item,
            "length": length,
            "sequence_id": sequence_id,
            "offset": offset,
            "bound_gap": np.full(len(item), gap, np.int64),
            "movable": ~in_full_sequence & (gap > 0),
        }
    )
