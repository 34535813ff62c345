"""Approximate aggregations using fixed-size sketches, for when exact results require too large a shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.conditions import present
from tunemill.functions.times import month_start, utc_day, week_start
from tunemill.operators.enrich import (
    select_with_play_count,
    plays_by_genre,
    song_weights,
)
from tunemill.operators.frequent import frequent_values
from tunemill.operators.joins import join_dimension
from tunemill.sources.keyed_table import KeyedTable
from tunemill.sources.tables import read_table, read_tables
from tunemill.sources.workspace import Workspace

# 2^13 HyperLogLog registers: at most 8 KB per sketch and a standard error of 1.2%.
SKETCH_LOG_REGISTERS = 13

LISTENER_SKETCH = {
    "listen_date": "date",
    "track_genre": "string",
    "listen_count": "bigint",
    "listeners": "binary",
}

LISTENING_TIME_QUANTILES = {"p50_ms": 0.5, "p90_ms": 0.9, "p99_ms": 0.99}
QUANTILE_ACCURACY = 2000

# The frequent-items sketch overcounts a track by at most 0.035% of all plays. A 0.15% threshold
# therefore includes every track with at least 0.2% of the plays and none with less than 0.1%.
HEAVY_TRACK_SHARE = 0.0015
HEAVY_TRACK_COUNTERS = 10_000


def daily_listener_sketches(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Compute the exact ``listen_count`` and a mergeable ``listeners`` sketch per listening day and genre."""
    timestamped_plays = plays.filter(present("listen_time"))
    genre_plays = plays_by_genre(
        timestamped_plays, songs, "user_id", utc_day("listen_time").alias("listen_date")
    )
    return genre_plays.groupBy("listen_date", "track_genre").agg(
        F.sum("plays").alias("listen_count"),
        F.hll_sketch_agg("user_id", SKETCH_LOG_REGISTERS).alias("listeners"),
    )


def reach_by_period(sketches: DataFrame) -> DataFrame:
    """Estimate weekly, monthly and all-time unique listeners per genre by merging daily sketches."""
    period_starts = {
        "week": week_start("listen_date"),
        "month": month_start("listen_date"),
        "all": F.lit(None).cast("date"),
    }
    period_structs = (
        F.struct(F.lit(name).alias("period"), start.alias("period_start"))
        for name, start in period_starts.items()
    )
    return (
        sketches.select("track_genre", "listeners", F.inline(F.array(*period_structs)))
        .groupBy("period", "period_start", "track_genre")
        .agg(
            F.count("*").cast("int").alias("active_days"),
            F.hll_sketch_estimate(F.hll_union_agg("listeners")).alias(
                "approx_listeners"
            ),
        )
    )


def approx_unique_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate unique listeners per listening day and genre."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    sketches = daily_listener_sketches(plays, songs)
    return sketches.withColumn(
        "approx_listeners", F.hll_sketch_estimate("listeners")
    ).drop("listeners")


def listener_sketch_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert daily listener sketches, then estimate reach per genre from them without rescanning plays."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    path = Workspace(spark, "listener-sketches").path("sketches")
    sketch_table = KeyedTable(
        spark,
        path,
        LISTENER_SKETCH,
        ["listen_date", "track_genre"],
        month=month_start("listen_date"),
    )
    sketch_table.upsert(
        daily_listener_sketches(plays.filter(present("user_id")), songs)
    )
    return reach_by_period(sketch_table.read())


def approx_listening_time_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median and upper quantiles of listening time per listener in each genre."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    durations = song_weights(
        songs.filter(present("track_genre", "duration_ms")), "track_genre"
    )
    facts = select_with_play_count(
        plays.filter(present("user_id")), "user_id", "track_id"
    )
    listener_totals = (
        join_dimension(facts, durations, ["track_id"], "inner")
        .groupBy("track_genre", "user_id")
        .agg(F.sum(F.col("plays") * F.col("duration_ms")).alias("total_ms"))
    )
    quantiles = F.percentile_approx(
        "total_ms", list(LISTENING_TIME_QUANTILES.values()), QUANTILE_ACCURACY
    )
    return listener_totals.groupBy("track_genre").agg(
        F.count("*").alias("listener_count"),
        *(
            quantiles[index].alias(name)
            for index, name in enumerate(LISTENING_TIME_QUANTILES)
        ),
    )


def approx_heavy_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy-hitter tracks by share of all plays, in one pass with memory independent of catalogue size."""
    plays = read_table(spark, data_dir, "plays").filter(present("track_id"))
    max_candidates = int(2 / HEAVY_TRACK_SHARE)
    return (
        frequent_values(
            plays, max_candidates, HEAVY_TRACK_COUNTERS, tracks=F.col("track_id")
        )
        .select(
            F.inline("tracks").alias("track_id", "approx_plays"),
            F.col("total").alias("total_plays"),
        )
        .filter(F.col("approx_plays") >= HEAVY_TRACK_SHARE * F.col("total_plays"))
    )
