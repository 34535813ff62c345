"""Resample sources to target mixture weights, using dependent rounding to keep each source close to its target."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemill.llm.expressions import constant_array, or_empty
from tunemill.llm.tables import read_corpus_table
from tunemill.operators.joins import join_dimension, join_on
from tunemill.sources.workspace import Workspace

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

SOURCE_WEIGHTS = (1, 2, 3)


def plan_mix(
    documents: DataFrame,
    weights: DataFrame,
    *,
    budget: float = 1.0,
    max_repeats: int = 3,
    seed: int = 0,
    fan_in: int = 512,
) -> DataFrame:
    """Compute the number of ``copies`` of each document to include in the mix.

    ``weights`` has ``source`` and ``weight`` columns. ``budget`` times the corpus word count is allocated to sources
    by weight, capped at ``max_repeats`` times each source's word count. If a source's ``target`` is 1.4 times its
    ``source_size``, each document is included once, and a second time with probability 0.4. These fractions are
    rounded jointly by :func:`round_fractions`, so the words ``taken`` differ from the target by at most half of one
    document. The result is deterministic for a given input and ``seed``, regardless of row order or partitioning.

    Returns ``doc_id, size, source_size, target, taken, source, copies, row_hash`` for every input row. Null text counts
    as zero words, and a null source is treated as its own source. Sources with no positive weight or no words get zero
    copies. Multiple weights for a source are summed. Rows with the same ``doc_id`` (including null), source and text
    are rounded as one document and get the same number of copies. Other columns are ignored. Empty input returns an
    empty DataFrame.
    """
    workspace = Workspace(documents.sparkSession, "mixing")
    word_count = F.regexp_count(or_empty("text"), F.lit(WORD_PATTERN)).cast("long")
    doc_sizes = documents.select(
        "doc_id", "source", word_count.alias("size"), _row_hash().alias("row_hash")
    )
    unique_docs = workspace.materialize(
        doc_sizes.groupBy(doc_sizes.columns).agg(F.count("*").alias("rows"))
    )

    source_sizes = unique_docs.groupBy("source").agg(
        F.expr("sum(size * rows) AS source_size"), F.count("*").alias("contenders")
    )
    source_weights = (
        weights.filter("weight > 0")
        .groupBy("source")
        .agg(F.sum("weight").cast("double").alias("weight"))
    )
    sources = workspace.materialize(
        join_on(source_sizes, source_weights, ["source"], null_safe=True).fillna(
            0, "weight"
        )
    )
    targets = sources.withColumn(
        "target", _capped_share(sources, budget, max_repeats)
    ).drop("weight")

    rate = F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0))
    expected_copies = join_dimension(
        unique_docs, targets, ["source"], "inner", null_safe=True
    ).withColumns(
        {
            "whole": F.floor(rate),
            "fraction": rate - F.floor(rate),
            "mass": F.col("size") * F.col("rows"),
        }
    )
    copies = F.col("whole") + F.col("fraction").cast("long")
    return (
        round_fractions(expected_copies, workspace, seed, fan_in)
        .withColumn("repeat", F.explode(F.sequence(F.lit(1), "rows")))
        .withColumns({"copies": copies.cast("int"), "taken": copies * F.col("size")})
        .select(
            "doc_id",
            "size",
            "source_size",
            "target",
            "taken",
            "source",
            "copies",
            "row_hash",
        )
    )


def apply_mix(documents: DataFrame, plan: DataFrame) -> DataFrame:
    """Replicate each row of ``documents``, unchanged, by its number of ``copies`` from :func:`plan_mix`."""
    keyed_docs = documents.select(
        "doc_id", _row_hash().alias("row_hash"), F.struct("*").alias("row")
    )
    copy_counts = (
        plan.filter("copies > 0").select("doc_id", "row_hash", "copies").distinct()
    )
    matched = join_on(
        keyed_docs,
        copy_counts.hint("shuffle_hash"),
        ["doc_id", "row_hash"],
        "inner",
        null_safe=True,
    )
    return matched.select("row", F.explode(F.sequence(F.lit(1), "copies"))).select(
        "row.*"
    )


def cyclic_weights(
    documents: DataFrame, cycle: Sequence[float] = SOURCE_WEIGHTS
) -> DataFrame:
    """Assign weights from ``cycle`` round-robin to any number of sources, in code point order with nulls last."""
    order = F.col("source").asc_nulls_last()
    partitioned = (
        documents.select("source")
        .distinct()
        .repartitionByRange(order)
        .withColumn("range", F.spark_partition_id())
    )
    sources = Workspace(documents.sparkSession, "sources").materialize(partitioned)
    counts = dict(sources.groupBy("range").count().collect())
    partition_offsets = accumulate(
        (counts.get(index, 0) for index in range(max(counts, default=0))), initial=0
    )
    local_index = F.row_number().over(Window.partitionBy("range").orderBy(order)) - 1
    global_index = (
        constant_array(list(partition_offsets), "long")[F.col("range")] + local_index
    )
    return sources.select(
        "source",
        constant_array(cycle, "double")[global_index % len(cycle)].alias("weight"),
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the number of words sampled from each document, with source weights cycling through 1, 2, 3."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return plan_mix(documents, cyclic_weights(documents)).drop("row_hash")


def round_fractions(
    df: DataFrame, workspace: Workspace, seed: int, fan_in: int
) -> DataFrame:
    """Round each ``fraction`` to 0 or 1 while preserving each source's sum of ``fraction * mass``.

    Implements the pivotal method of Deville and Tillé (1998) as a tree reduction. A source's remaining rows, counted
    in ``contenders``, are hashed into nodes of about ``fan_in`` rows. :func:`pivotal_round` rounds all but one row per
    node, and those residuals form the next level. Each source's final residual is rounded to the nearest integer.
    """
    if fan_in < 2:
        raise ValueError("A node must be able to pair two documents")

    def round_node(node: pa.Table) -> pa.Table:
        # Sort largest first so the residual can only move to smaller documents, keeping the final rounding error small.
        node = node.sort_by(
            [("mass", "descending"), ("draw", "ascending"), ("doc_id", "ascending")]
        )
        rng = np.random.default_rng(abs(node["draw"][0].as_py()))
        fractions, residual_idx = pivotal_round(
            node["fraction"].to_pylist(), node["mass"].to_pylist(), rng
        )
        result = node.drop_columns(["fraction", "draw", "node"]).append_column(
            "fraction", pa.array(fractions)
        )
        return result.append_column(
            "residual", pa.array(np.arange(len(node)) == residual_idx)
        )

    schema = (
        df.drop("fraction")
        .select("*", F.lit(0.0).alias("fraction"), F.lit(True).alias("residual"))
        .schema
    )
    rounded_if_root = F.when(F.col("contenders") == 1, F.round("fraction")).otherwise(
        F.col("fraction")
    )
    is_pending = F.col("residual") & (F.col("contenders") > 1)
    levels = []
    for level in count():
        nodes = df.withColumns(
            {
                "draw": F.xxhash64("row_hash", F.lit(seed), F.lit(level)),
                "contenders": F.ceil(df.contenders / fan_in),
            }
        ).withColumn("node", F.pmod("draw", "contenders"))
        rounded, metrics = workspace.materialize_measured(
            nodes.groupBy("source", "node")
            .applyInArrow(round_node, schema)
            .withColumn("fraction", rounded_if_root),
            residuals=F.count_if(is_pending),
        )
        levels.append(rounded.filter(~is_pending).drop("residual"))
        if not metrics["residuals"]:
            return reduce(DataFrame.union, levels)
        df = rounded.filter(is_pending).drop("residual")


def pivotal_round(
    fractions: list[float], masses: list[int], rng: np.random.Generator
) -> tuple[list[float], int | None]:
    """Round all but one of ``fractions``, preserving each expected value and the sum of ``fraction * mass``.

    Each step pairs the current residual with the next fraction and randomly transfers mass between them until one
    reaches 0 or 1. The other becomes the new residual. Returns the new fractions and the index of the final residual.
    """
    rounded = [0.0] * len(fractions)
    residual_idx = None
    residual_mass = 0.0
    for idx, (fraction, mass, draw) in enumerate(
        zip(fractions, masses, rng.random(len(masses)).tolist())
    ):
        if not mass or not fraction:
            rounded[idx] = float(draw < fraction)
        elif residual_idx is None:
            residual_idx, residual_mass = idx, fraction * mass
        else:
            total = residual_mass + fraction * mass
            lower = max(0.0, total - mass)
            upper = min(masses[residual_idx], total)
            receiver, donor = (
                (residual_idx, idx)
                if draw * (upper - lower) < residual_mass - lower
                else (idx, residual_idx)
            )
            if total >= masses[receiver]:
                rounded[receiver] = 1.0
                residual_idx = donor
                residual_mass = total - masses[receiver]
            else:
                residual_idx, residual_mass = receiver, total
    if residual_idx is not None:
        rounded[residual_idx] = min(1.0, residual_mass / masses[residual_idx])
    return rounded, residual_idx


def _row_hash() -> Column:
    return F.xxhash64("doc_id", "source", F.isnull("source"), "text")


def _capped_share(sources: DataFrame, budget: float, max_repeats: int) -> Column:
    """Allocate the word budget by source weight, redistributing any excess until no source exceeds its cap."""
    cap = (F.col("source_size") * max_repeats).cast("double")
    words_per_weight = 0.0
    while True:
        is_capped = F.col("weight") * words_per_weight > cap
        total_words, capped_words, uncapped_weight = sources.agg(
            F.sum("source_size"),
            F.sum(F.when(is_capped, cap).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        new_words_per_weight = (
            (budget * total_words - capped_words) / uncapped_weight
            if uncapped_weight
            else 0.0
        )
        if new_words_per_weight <= words_per_weight:
            return F.least(F.col("weight") * words_per_weight, cap)
        words_per_weight = new_words_per_weight
