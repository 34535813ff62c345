"""Exact top-k search by distributed histogram selection.

Queries are scored against candidates in tiles of bounded size, so the full score matrix is never shuffled. In each
pass, tiles emit only score histograms. The merged histogram identifies the bin containing each query's k-th score, and
the next pass subdivides that bin. A final pass keeps the scores at or above the k-th.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import partial, reduce
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemill.llm.tables import read_corpus_table
from tunemill.sources.workspace import Workspace

QUANTISATION_SCALE = 1024
QUERY_ID_INTERVAL = 100
NUM_NEIGHBOURS = 10

# Scores are exact up to this magnitude and are clamped beyond it to avoid overflow.
SCORE_LIMIT = 2**62 - 1

_BIN_BITS = 10
_QUERY_BATCH_SIZE = 256


def quantise(embeddings: DataFrame, scale: int = QUANTISATION_SCALE) -> DataFrame:
    """Return ``vec_id`` and the integer ``vector`` floor(scale * x) for each ``embedding`` with only finite values."""
    values = F.col("embedding").cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    return embeddings.filter(is_finite).select(
        "vec_id", F.transform(values, lambda x: F.floor(x * scale)).alias("vector")
    )


def top_k(
    queries: DataFrame,
    candidates: DataFrame,
    k: int = NUM_NEIGHBOURS,
    block_rows: int = 8192,
) -> DataFrame:
    """Return ``query_id, rank, vec_id, score`` for each query's top ``k`` candidates by inner product.

    Both inputs need a ``vec_id`` and an integer ``vector``. A query never matches its own id. Ties of any size are
    broken by ascending ``vec_id``, and a query with fewer than ``k`` candidates returns them all. Each tile holds
    about ``block_rows`` rows from each input.

    Rows with a null id, vector or component are dropped. Shorter vectors are zero-padded. Duplicate candidates are
    kept; queries are deduplicated by id, keeping the greatest vector. Other columns are ignored. The result is empty
    if either input is empty.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    workspace = Workspace(queries.sparkSession, "top-k")
    squared_norm = F.aggregate(
        F.col("vector").cast("array<double>"), F.lit(0.0), lambda acc, x: acc + x * x
    )
    metric_exprs = {
        "rows": F.count("*"),
        "squared_norm": F.coalesce(F.max(squared_norm), F.lit(0.0)),
    }
    indexed_candidates = _filter_valid_vectors(candidates).withColumn(
        "row", F.monotonically_increasing_id()
    )
    candidates, candidate_metrics = workspace.materialize_measured(
        indexed_candidates, **metric_exprs
    )
    unique_queries = (
        _filter_valid_vectors(queries)
        .groupBy(F.col("vec_id").alias("query_id"))
        .agg(F.max("vector").alias("vector"))
    )
    queries, query_metrics = workspace.materialize_measured(
        unique_queries, **metric_exprs
    )

    def map_tiles(
        queries: DataFrame, num_queries: int, tile_fn: Callable, schema: str
    ) -> DataFrame:
        query_blocks, candidate_blocks = (
            max(1, ceil(rows / block_rows))
            for rows in (num_queries, candidate_metrics["rows"])
        )
        left = _replicate_across_blocks(
            queries, "query_id", query_blocks, candidate_blocks
        ).withColumnsRenamed({"own": "down", "other": "across"})
        right = _replicate_across_blocks(
            candidates, "row", candidate_blocks, query_blocks
        ).withColumnsRenamed({"own": "across", "other": "down"})
        tiles = left.groupBy("down", "across").cogroup(
            right.drop("row").groupBy("down", "across")
        )
        return tiles.applyInArrow(
            lambda tile_queries, tile_candidates: tile_fn(
                tile_queries, tile_candidates
            ),
            schema,
        )

    # Upper bound on the absolute value of any score, by the Cauchy-Schwarz inequality.
    score_bound = min(
        SCORE_LIMIT,
        ceil(
            1.001
            * sqrt(query_metrics["squared_norm"] * candidate_metrics["squared_norm"])
        ),
    )
    pending = queries.withColumn("floor", F.lit(-score_bound).cast("long"))
    num_pending = query_metrics["rows"]
    converged = []
    shift = (2 * score_bound + 1).bit_length()
    while num_pending and shift:
        shift = max(0, shift - _BIN_BITS)
        compute_histograms = partial(_compute_score_histograms, k=k, shift=shift)
        bins = map_tiles(
            pending,
            num_pending,
            compute_histograms,
            "query_id long, bin long, hits long",
        )
        refined, metrics = workspace.materialize_measured(
            _refine_score_thresholds(pending, bins, k, shift),
            count=F.count_if("surplus"),
        )
        converged.append(refined.filter("NOT surplus").drop("surplus"))
        pending = refined.filter("surplus").drop("surplus")
        num_pending = metrics["count"]

    thresholds = reduce(DataFrame.unionByName, converged, pending)
    top_candidates = map_tiles(
        thresholds,
        query_metrics["rows"],
        partial(_select_top_candidates, k=k),
        "query_id long, vec_id long, score long",
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return top_candidates.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten nearest neighbours by inner product of each embedding whose id is divisible by 100."""
    vectors = quantise(read_corpus_table(spark, data_dir, "embeddings"))
    return top_k(vectors.filter(F.col("vec_id") % QUERY_ID_INTERVAL == 0), vectors)


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed = vectors.selectExpr("bigint(vec_id)", "CAST(vector AS array<long>)")
    return typed.filter("vec_id IS NOT NULL AND forall(vector, x -> x IS NOT NULL)")


def _replicate_across_blocks(
    df: DataFrame, key: str, num_blocks: int, num_replicas: int
) -> DataFrame:
    """Hash each row to a block (``own``) and replicate it once per block of the opposite input (``other``)."""
    block_id = F.pmod(F.xxhash64(key), F.lit(num_blocks)).cast("int")
    return df.withColumn("own", block_id).withColumn(
        "other", F.explode(F.sequence(F.lit(0), F.lit(num_replicas - 1)))
    )


def _refine_score_thresholds(
    queries: DataFrame, bins: DataFrame, k: int, shift: int
) -> DataFrame:
    """Raise each query's ``floor`` to the bin of its k-th score, and set ``surplus`` if over ``k`` scores meet it."""
    cumulative_hits = F.sum(F.sum("hits")).over(
        Window.partitionBy("query_id").orderBy(F.desc("bin"))
    )
    eligible_bins = (
        bins.groupBy("query_id", "bin")
        .agg(cumulative_hits.alias("reaching"))
        .filter(F.col("reaching") >= k)
    )
    kth_bins = eligible_bins.groupBy("query_id").agg(
        F.max("bin").alias("bin"), F.min("reaching").alias("reaching")
    )
    return (
        queries.join(kth_bins, "query_id", "left")
        .fillna(0, ["bin", "reaching"])
        .selectExpr(
            "query_id",
            "vector",
            f"floor + shiftleft(bin, {shift}) AS floor",
            f"reaching > {k} AS surplus",
        )
    )


def _compute_score_histograms(
    queries: pa.Table, candidates: pa.Table, k: int, shift: int
) -> pa.Table:
    """Count each query's scores in bins of width 2 ** ``shift`` from its threshold up. The last bin is open-ended.

    Bins below this tile's local k-th score cannot contain the global k-th score and are omitted.
    """
    num_bins = 2**_BIN_BITS + 1
    results = [np.zeros((3, 0), np.int64)]
    for query_ids, thresholds, scores, eligible in _iter_score_batches(
        queries, candidates
    ):
        flat_bins = (
            np.minimum((scores - thresholds) >> shift, num_bins - 1)
            + num_bins * np.arange(len(scores))[:, None]
        )
        hits = np.bincount(
            flat_bins[eligible], minlength=num_bins * len(scores)
        ).reshape(-1, num_bins)
        hits_above = hits.sum(axis=1, keepdims=True) - np.cumsum(hits, axis=1)
        rows, bins = np.nonzero((hits > 0) & (hits_above < k))
        results.append(np.stack([query_ids[rows], bins, hits[rows, bins]]))
    return pa.table(list(np.hstack(results)), names=["query_id", "bin", "hits"])


def _select_top_candidates(queries: pa.Table, candidates: pa.Table, k: int) -> pa.Table:
    """Return the candidates above each query's threshold, plus up to ``k`` tied at it, preferring smaller ids."""
    candidates = candidates.sort_by("vec_id")
    vec_ids = candidates["vec_id"].to_numpy()
    results = [np.zeros((3, 0), np.int64)]
    for query_ids, thresholds, scores, eligible in _iter_score_batches(
        queries, candidates
    ):
        tied = eligible & (scores == thresholds)
        rows, columns = np.nonzero(eligible & ~(tied & (np.cumsum(tied, axis=1) > k)))
        results.append(
            np.stack([query_ids[rows], vec_ids[columns], scores[rows, columns]])
        )
    return pa.table(list(np.hstack(results)), names=["query_id", "vec_id", "score"])


def _iter_score_batches(
    queries: pa.Table, candidates: pa.Table
) -> Iterator[tuple[np.ndarray, ...]]:
    """Yield ids, thresholds, scores and an eligibility mask (meets the threshold, not a self-match) per query batch."""
    dim = min(
        pc.max(pc.list_value_length(table["vector"])).as_py() or 0
        for table in (queries, candidates)
    )
    candidate_matrix = _pad_or_truncate(candidates["vector"], dim).T
    vec_ids = candidates["vec_id"].to_numpy()
    for start in range(0, len(queries), _QUERY_BATCH_SIZE):
        batch = queries.slice(start, _QUERY_BATCH_SIZE)
        query_ids = batch["query_id"].to_numpy()
        thresholds = batch["floor"].to_numpy()[:, None]
        scores = _inner_products(
            _pad_or_truncate(batch["vector"], dim), candidate_matrix
        )
        yield query_ids, thresholds, scores, (scores >= thresholds) & (
            query_ids[:, None] != vec_ids
        )


def _pad_or_truncate(vectors: pa.ChunkedArray, dim: int) -> np.ndarray:
    """Zero-pad or truncate vectors to ``dim`` components. Truncation is safe as the other operand is zero past it."""
    lengths = pc.list_value_length(vectors).to_numpy()
    values = pc.list_flatten(vectors).to_numpy()
    positions = np.arange(len(values)) - np.repeat(
        np.cumsum(lengths) - lengths, lengths
    )
    matrix = np.zeros((len(vectors), dim), np.int64)
    matrix[np.arange(dim) < lengths[:, None]] = values[positions < dim]
    return matrix


def _inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Compute clamped inner products, using doubles (much faster, and exact) when no partial sum can reach 2 ** 53."""
    as_doubles = left.astype(float), right.astype(float)
    approx = as_doubles[0] @ as_doubles[1]
    if (
        np.abs(as_doubles[0]).sum(axis=1).max(initial=0)
        * np.abs(as_doubles[1]).max(initial=0)
        < 2**53
    ):
        return approx.astype(np.int64)
    exact = np.clip(left @ right, -SCORE_LIMIT, SCORE_LIMIT)
    return np.where(
        np.abs(approx) < 1.5 * SCORE_LIMIT,
        exact,
        np.where(approx > 0, SCORE_LIMIT, -SCORE_LIMIT),
    )
