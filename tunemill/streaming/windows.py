"""Windowed streaming aggregations. Late plays update their windows with no limit on lateness."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill.functions.conditions import select_non_null
from tunemill.functions.measures import at_least_one
from tunemill.functions.times import (
    DAY,
    HOUR,
    month_start,
    time_bucket_index,
    time_bucket_start,
    utc_day,
    utc_hour,
)
from tunemill.operators.enrich import song_weights
from tunemill.operators.joins import estimate_fanout_partitions
from tunemill.operators.ranking import top_k_per_group
from tunemill.sources.batch_log import PartitionedLog, RunningTotals
from tunemill.sources.keyed_table import KeyedTable
from tunemill.sources.tables import read_table
from tunemill.streaming.base import Dimension, StreamJob, current
from tunemill.streaming.replay import replay

TRENDING_SLIDE = timedelta(hours=6)
TRENDING_TOP_K = 10

_HOURLY_SUMS_SCHEMA = {"listen_count": "bigint", "total_listening_time": "bigint"}

_SLIDES_PER_WINDOW = DAY // TRENDING_SLIDE
_SLIDES_PER_WEEK = 7 * _SLIDES_PER_WINDOW


class HourlyGenreCounts(StreamJob):
    """Publishes listen counts and listening time per hour and genre.

    Each batch is pre-aggregated by hour and track so that popular tracks do not skew the join with songs.
    """

    def __init__(self, spark: SparkSession, inbox: str, output: str, songs: Dimension):
        super().__init__(spark, inbox, output)
        self._songs = songs
        key_schema = {"window_start": "timestamp", "track_genre": "string"}
        week = time_bucket_index("window_start", 7 * DAY)
        self._totals = RunningTotals(
            spark,
            f"{output}/hourly_totals",
            key_schema | _HOURLY_SUMS_SCHEMA,
            _aggregate_hourly,
            week=week,
        )
        output_schema = {**key_schema, "window_end": "timestamp", **_HOURLY_SUMS_SCHEMA}
        self._counts = _window_table(
            spark, f"{output}/hourly_genre_counts", output_schema, "track_genre"
        )

    def source(self) -> DataFrame:
        plays = select_non_null(super().source(), "track_id", "listen_time")
        return plays.select("track_id", utc_hour("listen_time").alias("window_start"))

    def process(self, batch: DataFrame, batch_id: int) -> None:
        track_counts = batch.groupBy("window_start", "track_id").count()
        joined = track_counts.join(
            song_weights(current(self._songs), "track_genre"), "track_id", "left"
        )
        measures = (
            F.col("count") * at_least_one("entries"),
            F.col("count") * F.col("duration_ms"),
        )
        batch_totals = _aggregate_hourly(
            joined.withColumns(dict(zip(_HOURLY_SUMS_SCHEMA, measures)))
        )
        weeks = self._totals.add(batch_totals, batch_id)["partitions"]
        self._counts.upsert(
            self._totals.totals(weeks).withColumn(
                "window_end", F.col("window_start") + F.lit(HOUR)
            )
        )

    def read(self) -> DataFrame:
        return self._counts.read()


class TrendingTracks(StreamJob):
    """Publishes the top tracks of every 24-hour window, sliding by six hours.

    Counts are stored per six-hour slide rather than per window. Each batch re-ranks only the windows containing
    one of its slides and reads only the weekly partitions they overlap. Counts are repartitioned by track into
    bounded-size partitions before being exploded per window, so only top-k candidates are shuffled afterwards.
    """

    def __init__(self, spark: SparkSession, inbox: str, output: str):
        super().__init__(spark, inbox, output)
        counts_schema = {"slide": "bigint", "track_id": "string", "plays": "bigint"}
        week = F.floor(F.col("slide") / _SLIDES_PER_WEEK)
        self._counts = PartitionedLog(
            spark, f"{output}/slide_counts", counts_schema, week=week
        )
        output_schema = {
            "window_start": "timestamp",
            "position": "int",
            "window_end": "timestamp",
            "track_id": "string",
            "listen_count": "bigint",
        }
        self._lists = _window_table(
            spark, f"{output}/trending_tracks", output_schema, "position"
        )

    def source(self) -> DataFrame:
        plays = select_non_null(super().source(), "track_id", "listen_time")
        return plays.select(
            "track_id", time_bucket_index("listen_time", TRENDING_SLIDE).alias("slide")
        )

    def process(self, batch: DataFrame, batch_id: int) -> None:
        slide = F.col("slide")
        first_slide = F.col("first_slide")
        counts = batch.groupBy(slide, "track_id").agg(F.count("*").alias("plays"))
        slides = self._counts.write(counts, batch_id, slides=F.collect_set(slide))[
            "slides"
        ]

        offsets = range(_SLIDES_PER_WINDOW)
        affected_windows = {
            slide_index - offset for slide_index in slides for offset in offsets
        }
        weeks = {
            (window + offset) // _SLIDES_PER_WEEK
            for window in affected_windows
            for offset in offsets
        }
        stored_counts = self._counts.read_part(weeks, range(batch_id + 1))
        totals = (
            stored_counts.repartition(
                estimate_fanout_partitions(stored_counts), "track_id"
            )
            .withColumn(
                "first_slide", F.explode(F.sequence(slide - offsets[-1], slide))
            )
            .filter(first_slide.isin(affected_windows))
            .groupBy(first_slide, "track_id")
            .agg(F.sum("plays").alias("listen_count"))
        )
        top_tracks = top_k_per_group(
            totals,
            ["first_slide"],
            [F.desc("listen_count"), "track_id"],
            TRENDING_TOP_K,
        )
        bounds = {
            "window_start": first_slide,
            "window_end": first_slide + _SLIDES_PER_WINDOW,
        }
        self._lists.upsert(
            top_tracks.withColumns(
                {
                    name: time_bucket_start(index, TRENDING_SLIDE)
                    for name, index in bounds.items()
                }
            )
        )

    def read(self) -> DataFrame:
        return self._lists.read()


def stream_hourly_genre_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays through :class:`HourlyGenreCounts` and return the final totals for each window."""
    job_factory = partial(HourlyGenreCounts, songs=read_table(spark, data_dir, "songs"))
    return replay(job_factory, {"plays": read_table(spark, data_dir, "plays")})


def stream_trending_tracks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the plays through :class:`TrendingTracks` and return the final ranking for each window."""
    return replay(TrendingTracks, {"plays": read_table(spark, data_dir, "plays")})


def _aggregate_hourly(rows: DataFrame) -> DataFrame:
    return rows.groupBy("window_start", "track_genre").agg(
        *(F.sum(name).alias(name) for name in _HOURLY_SUMS_SCHEMA)
    )


def _window_table(
    spark: SparkSession, path: str, schema: dict[str, str], key: str
) -> KeyedTable:
    return KeyedTable(
        spark,
        path,
        schema,
        ["window_start", key],
        month=month_start(utc_day("window_start")),
    )
