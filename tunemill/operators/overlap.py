"""Exact co-occurrence counts of items that share baskets."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Maximum distinct items per block of baskets, which bounds the size of the matrices.
ITEMS_PER_BLOCK = 1024


def cooccurrence(baskets: DataFrame, items_col: str) -> DataFrame:
    """Count the ``baskets`` that contain both ``item_a`` and ``item_b``, for ``item_a <= item_b``.

    ``items_col`` is an array column of distinct strings from a small vocabulary. Instead of exploding baskets
    into pairs, each task computes ``X.T @ X`` on its basket-by-item matrix and emits only the partial counts.
    """
    max_block_items = ITEMS_PER_BLOCK

    def count_pairs(batches):
        import numpy as np
        import pyarrow as pa
        import pyarrow.compute as pc

        for batch in batches:
            blocks = [batch.column(0)]
            while blocks:
                block = blocks.pop()
                items = block.flatten()
                vocabulary = pc.unique(items).sort()
                if len(vocabulary) > max_block_items and len(block) > 1:
                    blocks += [block[: len(block) // 2], block[len(block) // 2 :]]
                    continue
                matrix = np.zeros((len(block), len(vocabulary)))
                basket_indices = np.repeat(
                    np.arange(len(block)), block.value_lengths().to_numpy()
                )
                matrix[basket_indices, pc.index_in(items, vocabulary).to_numpy()] = 1
                pair_counts = np.triu(matrix.T @ matrix).astype(np.int64)
                a, b = pair_counts.nonzero()
                yield pa.record_batch(
                    {
                        "item_a": vocabulary.take(a),
                        "item_b": vocabulary.take(b),
                        "baskets": pair_counts[a, b],
                    }
                )

    partial_counts = baskets.select(items_col).mapInArrow(
        count_pairs, "item_a string, item_b string, baskets bigint"
    )
    return partial_counts.groupBy("item_a", "item_b").agg(
        F.sum("baskets").alias("baskets")
    )
