"""Near-duplicate detection: candidates come from banded min-max hashing (LSH) and are verified on full shingle sets.

No step enumerates all pairs in a bucket, and bucket sizes are not capped:

1. Documents with identical shingle sets are linked directly, and only the one with the lowest id continues.
2. Documents that share a bucket in any band are candidates, and connected candidates form a neighbourhood.
3. Each neighbourhood is split into blocks of bounded size (almost always just one). A task runs an exact comparison
   on a block plus the first document of each of its buckets, and returns a spanning forest. These bucket
   representatives connect the blocks of a very large near-duplicate group in linear work.
4. If a bucket in a split neighbourhood still spans several components, its blocks are compared pairwise. Pairs of
   blocks from the neighbourhood's largest component are skipped, since they are already connected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from tunemill.llm.batches import slice_batches, utf8_values
from tunemill.llm.components import find_id_components, with_root
from tunemill.llm.shingles import (
    MinMaxHasher,
    band_hashes,
    merge_similar,
    shingle_set,
    shingle_sets,
)
from tunemill.llm.tables import read_corpus_table
from tunemill.operators.joins import join_dimension
from tunemill.sources.workspace import Workspace

# Per-document overhead added to the shingle count when sizing blocks. Limits the number of short documents per block.
_DOCUMENT_WEIGHT = 256


@dataclass(frozen=True)
class Similarity:
    """Similarity threshold and LSH parameters for near-duplicate detection.

    Near duplicates have a Jaccard similarity of at least ``percent`` on ``shingle_words``-word shingles. A pair with
    similarity s shares no bucket with probability (1 - s ** ``rows``) ** ``bands``: by default, 2e-5 at exactly 80%
    and 2e-8 at 85%. ``block_shingles`` limits memory per task without dropping any candidates.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 46
    rows: int = 7
    block_shingles: int = 500_000
    seed: int = 0


# The false negative rate is 3e-6 for a pair exactly at the threshold.
STRICT_SIMILARITY = Similarity(percent=85, bands=40, rows=8)


def near_duplicate_groups(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return ``doc_id, n_shingles, component_id, kept`` for every row of ``documents``.

    ``component_id`` is the lowest id in a connected component of near duplicates, and that document is marked
    ``kept``. Shingles are computed over the full text and compared as 64-bit hashes.

    A text that is null or has no words has no shingles and matches nothing. Rows with the same ``doc_id`` are treated
    as one document, which can match on any of its texts. A row with a null ``doc_id`` is kept, with a null component.
    Other columns are ignored, and empty input produces empty output.
    """
    sketches, components = _find_duplicate_components(
        documents, similarity, Workspace(documents.sparkSession, "near-duplicates")
    )
    grouped = with_root(
        sketches.select("doc_id", "n_shingles"), components, "component_id"
    )
    return grouped.withColumn("kept", F.col("doc_id").eqNullSafe(F.col("component_id")))


def drop_near_duplicates(
    documents: DataFrame, similarity: Similarity = Similarity()
) -> DataFrame:
    """Return the rows :func:`near_duplicate_groups` keeps, unchanged. Duplicate ids keep the text that sorts first."""
    # Release the intermediate tables before shuffling the texts.
    with Workspace(documents.sparkSession, "near-duplicates") as temp_workspace:
        _, components = _find_duplicate_components(
            documents, similarity, temp_workspace
        )
        components = Workspace(documents.sparkSession, "copies").materialize(components)
    rows = documents.select(
        F.col("doc_id").cast("long"), F.struct("*").alias("row")
    ).filter("doc_id IS NOT NULL")
    duplicate_ids = components.select(F.col("node").alias("doc_id")).hint(
        "shuffle_hash"
    )
    row_number = F.row_number().over(
        Window.partitionBy("doc_id").orderBy(F.col("row.text").asc_nulls_last())
    )
    deduplicated = (
        rows.join(duplicate_ids, "doc_id", "anti")
        .withColumn("repeat", row_number)
        .filter("repeat = 1")
    )
    return deduplicated.select("row.*").union(documents.filter("doc_id IS NULL"))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group, using 85% Jaccard similarity on five-word shingles."""
    return near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), STRICT_SIMILARITY
    )


def _find_duplicate_components(
    documents: DataFrame, similarity: Similarity, workspace: Workspace
) -> tuple[DataFrame, DataFrame]:
    """Return a sketch for every row and the connected components of the verified matches."""
    texts = documents.selectExpr("bigint(doc_id)", "string(text)")
    sketches = workspace.materialize(_compute_sketches(texts, similarity))
    valid_sketches = sketches.dropna(subset=["doc_id", "digest"])
    distinct_sketches = workspace.materialize(
        _doc_range_per_key(
            valid_sketches, "digest", F.first("buckets").alias("buckets")
        )
    )
    exact_matches = _filter_shared_keys(
        valid_sketches.select("doc_id", "digest"), distinct_sketches, "digest"
    )
    doc_buckets = distinct_sketches.select(
        F.col("first").alias("doc_id"), F.explode("buckets").alias("bucket")
    )
    members = workspace.materialize(
        _filter_shared_keys(
            doc_buckets, _doc_range_per_key(doc_buckets, "bucket"), "bucket"
        )
    )

    neighbourhoods = find_id_components(members.select("doc_id", "first"), workspace)
    weights = sketches.join(members, "doc_id", "semi").groupBy("doc_id")
    weights = weights.agg(F.sum(F.col("n_shingles") + _DOCUMENT_WEIGHT).alias("weight"))
    candidates, metrics = workspace.materialize_measured(
        _assign_blocks(
            with_root(weights, neighbourhoods, "neighbourhood"),
            ["neighbourhood"],
            similarity,
            workspace,
        ),
        cut=F.count_if(F.col("blocks") > 1),
    )
    texts = workspace.materialize(
        texts.join(candidates.hint("shuffle_hash"), "doc_id", "semi").distinct()
    )

    block_docs = members.join(candidates, "doc_id").select(
        F.explode(F.array("doc_id", "first")).alias("doc_id"), "block"
    )
    assignments = block_docs.distinct().selectExpr(
        "doc_id", "block AS meeting", "doc_id AS component"
    )
    components = find_id_components(
        exact_matches.select("doc_id", "first").union(
            _verify_candidates(assignments, texts, similarity)
        ),
        workspace,
    )
    if metrics["cut"]:
        split_candidates = with_root(
            candidates.filter("blocks > 1").drop("block", "blocks"),
            components,
            "component",
        )
        assignments = _cross_block_comparisons(
            split_candidates, members, similarity, workspace
        )
        components = find_id_components(
            components.union(_verify_candidates(assignments, texts, similarity)),
            workspace,
        )
    return sketches, components


def _compute_sketches(texts: DataFrame, similarity: Similarity) -> DataFrame:
    """Compute each text's shingle count and, if its shingle set is non-empty, its ``digest`` and LSH ``buckets``."""
    width = similarity.shingle_words
    bands = similarity.bands
    signature_length = similarity.bands * similarity.rows
    hasher = MinMaxHasher(signature_length, similarity.seed)

    def sketch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches):
            sets = shingle_sets(batch["text"], width)
            sizes = np.array([len(shingles) for shingles in sets], np.int64)
            signatures = np.array(
                [hasher.signature(shingles) for shingles in sets if len(shingles)],
                np.uint32,
            )
            buckets = band_hashes(
                signatures.reshape(-1, signature_length), bands
            ).ravel()
            digests = [
                xxh3_128_digest(shingles) if len(shingles) else None
                for shingles in sets
            ]
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"],
                    "n_shingles": sizes,
                    "digest": pa.array(digests, pa.binary()),
                    "buckets": pa.ListArray.from_arrays(
                        np.append(0, np.cumsum(sizes > 0) * bands), buckets
                    ),
                }
            )

    return texts.mapInArrow(
        sketch, "doc_id long, n_shingles long, digest binary, buckets array<long>"
    )


def _doc_range_per_key(df: DataFrame, key: str, *aggregates: Column) -> DataFrame:
    """Return the minimum (``first``) and maximum (``last``) ``doc_id`` per ``key``, plus any extra ``aggregates``."""
    return df.groupBy(key).agg(
        F.min("doc_id").alias("first"), F.max("doc_id").alias("last"), *aggregates
    )


def _filter_shared_keys(df: DataFrame, doc_ranges: DataFrame, key: str) -> DataFrame:
    """Keep rows whose ``key`` is shared by multiple documents, and add the key's lowest ``doc_id`` as ``first``."""
    return join_dimension(
        df, doc_ranges.filter("first != last").select(key, "first"), [key], "inner"
    )


def _assign_blocks(
    candidates: DataFrame, keys: list[str], similarity: Similarity, workspace: Workspace
) -> DataFrame:
    """Hash-partition each ``keys`` group into as many ``blocks`` as its weight requires, and add the ``block`` id."""
    candidates = workspace.materialize(candidates)
    block_counts = candidates.groupBy(*keys).agg(
        F.ceil(F.sum("weight") / similarity.block_shingles).alias("blocks")
    )
    block_id = F.xxhash64(*keys, F.pmod(F.xxhash64("doc_id"), "blocks"))
    return join_dimension(candidates, block_counts, keys, "inner").withColumn(
        "block", block_id
    )


def _cross_block_comparisons(
    candidates: DataFrame,
    members: DataFrame,
    similarity: Similarity,
    workspace: Workspace,
) -> DataFrame:
    """Assign candidates to comparison groups covering every pair that shares a bucket but not yet a component."""
    members = workspace.materialize(members.drop("first").join(candidates, "doc_id"))
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") != F.max("component")).alias("mixed"))
        .filter("mixed")
    )
    members = workspace.materialize(
        join_dimension(members, mixed_buckets, ["bucket"], "semi")
    )

    unresolved = workspace.materialize(members.drop("bucket").distinct())
    largest_components = (
        unresolved.groupBy("neighbourhood", "component")
        .count()
        .groupBy("neighbourhood")
        .agg(F.max(F.struct("count", "component"))["component"].alias("largest"))
    )
    flagged = join_dimension(
        unresolved, largest_components, ["neighbourhood"]
    ).withColumn("stray", F.expr("component != largest"))
    doc_blocks = _assign_blocks(
        flagged, ["neighbourhood", "stray"], similarity, workspace
    )
    members = workspace.materialize(
        members.join(doc_blocks.select("doc_id", "stray", "block"), "doc_id")
    )

    # Documents outside the largest component (`stray`) are compared with every block in their buckets.
    # Documents inside it are compared only with `stray` blocks.
    target_blocks = members.selectExpr(
        "bucket", "stray AS side", "block AS host"
    ).distinct()
    probe_docs = members.withColumn(
        "side", F.explode(F.array_distinct(F.array(F.lit(True), ~F.col("stray"))))
    )
    block_pair_id = F.xxhash64(
        F.least("block", "host"), F.greatest("block", "host")
    ).alias("meeting")
    comparisons = join_dimension(probe_docs, target_blocks, ["bucket", "side"], "inner")
    return comparisons.select("doc_id", block_pair_id, "component").distinct()


def _verify_candidates(
    assignments: DataFrame, texts: DataFrame, similarity: Similarity
) -> DataFrame:
    """Compute exact similarity in each comparison group (``meeting``) and return edges between matching components."""
    width = similarity.shingle_words
    percent = similarity.percent

    def compare_group(group: pa.Table) -> pa.Table:
        old_ids = group["component"].to_numpy()
        new_ids = merge_similar(
            [shingle_set(text, width) for text in utf8_values(group["text"])],
            old_ids,
            percent,
        )
        return pa.table(
            {"node": old_ids[new_ids != old_ids], "root": new_ids[new_ids != old_ids]}
        )

    assigned_texts = texts.join(assignments.hint("shuffle_hash"), "doc_id")
    return assigned_texts.groupBy("meeting").applyInArrow(
        compare_group, "node long, root long"
    )
