"""Frequent itemset mining over the genres that listeners play regularly."""

from __future__ import annotations

from fractions import Fraction
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.operators.enrich import listener_genre_plays
from tunemill.operators.joins import get_shuffle_partitions
from tunemill.sources.tables import read_tables
from tunemill.sources.workspace import Workspace

REGULAR_PLAYS = 3
MIN_SUPPORT = Fraction(2, 100)
MIN_LISTENERS = 5


def frequent_genre_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent sets, of any size, among the genres each listener played at least ``REGULAR_PLAYS`` times.

    Uses FP-growth to avoid enumerating the subsets of each listener's genres.
    """
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    regular_genres = listener_genre_plays(plays, songs).filter(
        F.col("plays") >= REGULAR_PLAYS
    )
    baskets, metrics = Workspace(spark, "genre-sets").materialize_measured(
        regular_genres.groupBy("user_id").agg(
            F.collect_list("track_genre").alias("items")
        ),
        baskets=F.count("*"),
    )
    basket_count = max(metrics["baskets"], 1)
    min_count = max(ceil(MIN_SUPPORT * basket_count), MIN_LISTENERS)
    # Subtract 0.5 so that floating-point error cannot change the effective count threshold.
    fp_growth = FPGrowth(
        minSupport=min((min_count - 0.5) / basket_count, 1.0),
        numPartitions=get_shuffle_partitions(baskets),
    )
    itemsets = fp_growth.fit(
        baskets.filter(F.lit(min_count <= basket_count))
    ).freqItemsets
    return itemsets.select(
        F.sort_array("items").alias("genres"),
        F.size("items").alias("set_size"),
        F.col("freq").alias("listener_count"),
        (F.col("freq") / basket_count).alias("support"),
    )
