"""Approximate the most frequent values of a column in a single pass with bounded memory."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Number of sketches after each level of tree aggregation. With a million input splits, no task merges more than 250.
SKETCHES_PER_LEVEL = (4096, 64)


def frequent_values(
    rows: DataFrame, k: int, sketch_size: int = 10_000, /, **columns: Column
) -> DataFrame:
    """Return the ``total`` row count and the approximate top ``k`` (``item``, ``count``) for each of ``columns``.

    The result has one row, or no rows if the input is empty.

    Each input split builds a sketch of ``sketch_size`` values, which overcounts by at most 3.5 / ``sketch_size`` of
    the total. Sketches are merged by tree aggregation because a single task could not fetch them all for a large table.
    """
    first_level, *remaining_levels = SKETCHES_PER_LEVEL
    sketch_exprs = (
        F.expr(f"approx_top_k_accumulate({name}, {sketch_size}) AS {name}")
        for name in columns
    )
    merge_exprs = [
        F.expr(f"approx_top_k_combine({name}, {sketch_size}) AS {name}")
        for name in columns
    ]
    merge_exprs.append(F.sum("total").alias("total"))

    values = rows.select(
        F.spark_partition_id().alias("group"),
        *(value.alias(name) for name, value in columns.items()),
    )
    sketches = values.groupBy((F.col("group") % first_level).alias("group")).agg(
        *sketch_exprs, F.count("*").alias("total")
    )
    for num_groups in remaining_levels:
        sketches = sketches.groupBy((F.col("group") % num_groups).alias("group")).agg(
            *merge_exprs
        )
    top_k_exprs = (f"approx_top_k_estimate({name}, {k}) AS {name}" for name in columns)
    # Group by a constant so that empty input yields no rows; a global aggregate would have no sketch to merge.
    return (
        sketches.groupBy(F.lit(True))
        .agg(*merge_exprs)
        .selectExpr("total", *top_k_exprs)
    )
