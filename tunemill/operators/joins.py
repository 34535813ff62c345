"""Skew-aware joins that keep partitions balanced when one key accounts for a large share of the rows."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import cached_property
from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tunemill.operators.frequent import frequent_values

# Any key outside the top 256 accounts for under 0.4% of the rows and is joined without salting.
MAX_HOT_KEYS = 256

# Salted slices are this many times smaller than a partition, so a few hashing to the same one do not cause skew.
SLICES_PER_PARTITION = 32

# Target on-disk input size for a task that keeps several copies of each row in a hash table.
SMALL_TASK_BYTES = 8 * 2**20


class HotKeys:
    """Detect keys in ``rows`` that are frequent enough to skew a shuffle partition.

    Detection runs lazily and covers all ``key_sets`` in a single pass using fixed-size sketches.
    Reuse one instance across joins that read the same rows.
    """

    def __init__(self, rows: DataFrame, *key_sets: Sequence[str]):
        self._rows = rows
        self._key_sets = [tuple(keys) for keys in key_sets]

    def salts(self, keys: Sequence[str]) -> Column:
        """Return the number of salt values for each row's ``keys``, which is 1 unless the key is hot."""
        return lookup_factor_by_hash(
            keys, self._slices[self._key_sets.index(tuple(keys))]
        )

    @cached_property
    def _slices(self) -> list[dict[int, int]]:
        hashes = {
            f"keys_{index}": F.xxhash64(*keys)
            for index, keys in enumerate(self._key_sets)
        }
        key_stats = frequent_values(self._rows, MAX_HOT_KEYS, **hashes).collect()
        total_rows, *top_keys = (
            key_stats[0] if key_stats else (0, *([] for _ in hashes))
        )
        rows_per_partition = total_rows / get_shuffle_partitions(self._rows)
        return [
            {
                key: ceil(count / rows_per_partition * SLICES_PER_PARTITION)
                for key, count in items
                if count > rows_per_partition / 4
            }
            for items in top_keys
        ]


def lookup_factor_by_hash(keys: Sequence[str], factors: Mapping[int, int]) -> Column:
    """Look up the ``xxhash64`` of each row's ``keys`` in the small ``factors`` mapping, defaulting to 1."""
    if not factors:
        return F.lit(1)
    key_hash = F.xxhash64(*keys)
    factor_map = F.map_from_arrays(F.lit(list(factors)), F.lit(list(factors.values())))
    return F.when(
        key_hash.isin(*factors), factor_map.cast("map<bigint, int>")[key_hash]
    ).otherwise(1)


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate for ``rows``, in bytes."""
    return int(rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def estimate_fanout_partitions(source: DataFrame) -> int:
    """Estimate the partition count for a fan-out step, scaled to the on-disk size of its ``source`` table."""
    return max(
        source.sparkSession.sparkContext.defaultParallelism,
        ceil(estimate_size_bytes(source) / SMALL_TASK_BYTES),
    )


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether Spark's size estimate of ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        rows.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return estimate_size_bytes(rows) <= threshold


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
) -> DataFrame:
    """Join on the shared column names in ``keys``, keeping only the left side's key columns.

    With ``null_safe``, null keys match each other. ``condition`` is an additional join predicate.
    """
    right_aliases = {key: f"_right_{key}" for key in keys}
    predicates = [
        F.col(a).eqNullSafe(F.col(b)) if null_safe else F.col(a) == F.col(b)
        for a, b in right_aliases.items()
    ]
    if condition is not None:
        predicates.append(condition)
    return left.join(right.withColumnsRenamed(right_aliases), predicates, how).drop(
        *right_aliases.values()
    )


def join_dimension(
    facts: DataFrame,
    dimension: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    *,
    null_safe: bool = False,
    condition: Column | None = None,
    weight: str | None = None,
    hot: HotKeys | None = None,
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join facts to a dimension with :func:`join_on`, handling key skew. ``how`` is left, inner, semi or anti.

    A dimension within the session's broadcast threshold is broadcast to avoid shuffling the facts.
    Otherwise each hot key is salted in proportion to its row count, and only the dimension rows for hot
    keys are replicated. The salt is a hash of the fact row and its input partition ID, so even identical
    rows are distributed, and a retried task assigns the same salts regardless of row order.

    ``weight`` names an additive count column to pre-aggregate, grouping by all other columns. This adds a shuffle,
    so it only helps when most rows are combined, which is not the case for plays that include the listener ID.
    Pass ``hot`` to detect hot keys from another DataFrame when ``facts`` is expensive to compute.
    Spark estimates a join's size as the product of its inputs, so if the dimension is itself a join,
    pass a table with the same row count and a similar row width as ``sized_like``.
    """
    options = {"null_safe": null_safe, "condition": condition}
    if fits_broadcast(dimension if sized_like is None else sized_like):
        return join_on(facts, F.broadcast(dimension), keys, how, **options)

    num_salts = (hot or HotKeys(facts, keys)).salts(keys)
    if weight:
        facts = facts.groupBy(facts.drop(weight).columns).agg(
            F.sum(weight).alias(weight)
        )
    return join_on(
        *salt_join_inputs(facts, dimension, keys, num_salts),
        [*keys, "_salt"],
        how,
        **options,
    ).drop("_salt")


def salt_join_inputs(
    facts: DataFrame, dimension: DataFrame, keys: Sequence[str], num_salts: Column
) -> tuple[DataFrame, DataFrame]:
    """Assign each fact a ``_salt`` in ``[0, num_salts)`` and replicate each dimension row for every salt of its key."""
    if facts.select(*keys).dtypes != dimension.select(*keys).dtypes:
        raise TypeError(
            f"Both sides must give {keys} the same types, or equal keys would be salted differently"
        )
    salted_facts = facts.withColumn(
        "_salt", F.pmod(F.xxhash64("*", F.spark_partition_id()), num_salts).cast("int")
    )
    replicated_dimension = dimension.withColumn(
        "_salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts, replicated_dimension
