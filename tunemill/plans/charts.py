"""Play reports: weekly charts, genre trends, skip rates and track transitions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemill.functions.conditions import select_non_null, present, sum_if
from tunemill.functions.times import utc_day, utc_week_start
from tunemill.operators.enrich import select_with_play_count, plays_by_genre
from tunemill.operators.joins import HotKeys, join_dimension
from tunemill.operators.ranking import (
    top_k_per_group,
    rank_distinct_values,
    top_with_ties,
)
from tunemill.operators.sequences import track_transitions, with_neighbours
from tunemill.sources.tables import read_table, read_tables
from tunemill.sources.workspace import Workspace

DAYS_PER_WEEK = 7

# A play counts as a skip if it ends before both this threshold and the end of the track.
SKIP_MS = 30_000


def weekly_top_artists(
    spark: SparkSession, data_dir: str, places: int = 10
) -> DataFrame:
    """Return the most played artists per week, crediting every artist listed on a track.

    Artists are ranked from per-track counts, so the expensive distinct listener count only runs
    over the top artists' plays.
    """
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    weekly_plays = _weekly_plays(plays)
    credits = _artist_credits(songs)
    totals = (
        _weekly_track_counts(weekly_plays)
        .join(credits, "track_id")
        .groupBy("week_start", "artist")
        .agg(
            F.sum("listen_count").alias("listen_count"),
            F.count("*").alias("track_count"),
        )
    )
    top_artists = top_with_ties(totals, ["week_start"], "listen_count", places)
    top_artist_tracks = Workspace(spark, "top-artists").materialize(
        credits.join(top_artists, "artist")
    )
    return (
        join_dimension(
            weekly_plays,
            top_artist_tracks,
            ["week_start", "track_id"],
            "inner",
            weight="plays",
        )
        .groupBy(top_artists.columns)
        .agg(F.count_distinct("user_id").alias("unique_listeners"))
        .select(
            "week_start",
            "artist",
            "listen_count",
            "unique_listeners",
            "track_count",
            "rank",
        )
    )


def weekly_track_chart(
    spark: SparkSession, data_dir: str, places: int = 40
) -> DataFrame:
    """Build the weekly track chart with the previous week's rank, best rank to date and weeks on the chart.

    The previous rank may fall outside the chart. To avoid sorting a whole week in one task, it is looked
    up among that week's distinct play counts, of which there are at most about sqrt(2n) for n plays.
    """
    workspace = Workspace(spark, "track-chart")
    counts = workspace.materialize(
        _weekly_track_counts(_weekly_plays(read_table(spark, data_dir, "plays")))
    )
    track_window = Window.partitionBy("track_id").orderBy("week_start")
    stats = {
        "weeks_on_chart": F.row_number().over(track_window),
        "best_rank": F.min("rank").over(track_window),
    }
    chart = workspace.materialize(
        top_with_ties(counts, ["week_start"], "listen_count", places).withColumns(stats)
    )

    last_week = counts.select(
        F.date_add("week_start", DAYS_PER_WEEK).alias("week_start"),
        "track_id",
        F.col("listen_count").alias("previous_count"),
    )
    ranks = rank_distinct_values(
        last_week, "week_start", "previous_count"
    ).withColumnRenamed("rank", "previous_rank")
    previous_counts = join_dimension(
        last_week, chart, ["week_start", "track_id"], "semi"
    )
    previous_ranks = previous_counts.join(ranks, ["week_start", "previous_count"])
    return chart.join(previous_ranks, ["week_start", "track_id"], "left").select(
        "week_start",
        "track_id",
        "listen_count",
        "rank",
        "previous_rank",
        "weeks_on_chart",
        "best_rank",
    )


def genre_trends(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each genre's daily share of plays with its share over the previous seven days."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    age = F.col("age")
    # Explode each daily count over its own day and the next seven, whose lookback windows include it.
    rolling_counts = (
        daily_genre_plays(plays, songs)
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(DAYS_PER_WEEK))))
        .groupBy(F.date_add("listen_date", age).alias("listen_date"), "track_genre")
        .agg(
            sum_if(age == 0, "plays").alias("listen_count"),
            sum_if(age > 0, "plays").alias("prior_count"),
            sum_if(age == DAYS_PER_WEEK, "plays").alias("week_ago"),
        )
    )
    day_window = Window.partitionBy("listen_date")
    share = F.try_divide("listen_count", F.sum("listen_count").over(day_window))
    prior_share = F.try_divide("prior_count", F.sum("prior_count").over(day_window))
    return rolling_counts.select(
        "listen_date",
        "track_genre",
        "listen_count",
        share.alias("share"),
        prior_share.alias("prior_share"),
        F.try_divide(share, prior_share).alias("lift"),
        (F.col("listen_count") - F.col("week_ago")).alias("week_change"),
    ).filter(F.col("listen_count") > 0)


def next_track_transitions(
    spark: SparkSession, data_dir: str, successors: int = 3
) -> DataFrame:
    """Return each track's most frequent next tracks and their transition probabilities.

    A rollup adds a total row per track that sorts before its successors, so a single top-k keeps both.
    This avoids shuffling all successors of a popular track to one task.
    """
    counts = (
        track_transitions(read_table(spark, data_dir, "plays"))
        .groupingSets(
            [["track_id"], ["track_id", "next_track_id"]], "track_id", "next_track_id"
        )
        .agg(F.sum("transitions").alias("transitions"))
    )
    order = [F.desc("transitions"), F.asc_nulls_first("next_track_id")]
    total = F.max("transitions").over(Window.partitionBy("track_id"))
    return (
        top_k_per_group(counts, ["track_id"], order, successors + 1)
        .select(
            "track_id",
            (F.col("position") - 1).alias("position"),
            "next_track_id",
            "transitions",
            (F.col("transitions") / total).alias("probability"),
        )
        .filter(F.col("position") > 0)
    )


def track_skip_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each track's skip rate and fraction played. The KPIs, by contrast, count every play in full.

    A play lasts until the listener's next play or the end of the track. Plays are deduplicated, and each track uses
    its maximum duration. Tracks without a positive duration are excluded, but still end the preceding play.
    """
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    distinct_plays = select_non_null(
        plays, "user_id", "track_id", "listen_time"
    ).distinct()
    sequenced_plays = with_neighbours(
        distinct_plays, "user_id", "listen_time", ["track_id"]
    )
    gap_ms = F.expr(
        "(unix_micros(following.listen_time) - unix_micros(listen_time)) div 1000"
    ).alias("gap_ms")
    durations = (
        songs.filter("duration_ms > 0")
        .groupBy("track_id")
        .agg(F.max("duration_ms").alias("duration_ms"))
    )
    gaps = sequenced_plays.select("track_id", gap_ms)
    return (
        join_dimension(
            gaps, durations, ["track_id"], "inner", hot=HotKeys(plays, ["track_id"])
        )
        .groupBy("track_id", "duration_ms")
        .agg(
            F.count("*").alias("play_count"),
            F.count_if(F.col("gap_ms") < F.least("duration_ms", F.lit(SKIP_MS))).alias(
                "skipped_plays"
            ),
            F.sum(F.least("gap_ms", "duration_ms")).alias("heard_ms"),
        )
        .withColumn("skip_rate", F.expr("skipped_plays / play_count"))
        .withColumn("heard_share", F.expr("heard_ms / play_count / duration_ms"))
    )


def daily_genre_plays(plays: DataFrame, songs: DataFrame) -> DataFrame:
    """Count ``plays`` per ``listen_date`` and ``track_genre``. A play counts once for each genre of its track."""
    valid_plays = plays.filter(present("listen_time"))
    genre_plays = plays_by_genre(
        valid_plays, songs, utc_day("listen_time").alias("listen_date")
    )
    return genre_plays.groupBy("listen_date", "track_genre").agg(
        F.sum("plays").alias("plays")
    )


def _weekly_plays(plays: DataFrame) -> DataFrame:
    valid_plays = plays.filter(present("track_id", "listen_time"))
    return select_with_play_count(
        valid_plays,
        utc_week_start("listen_time").alias("week_start"),
        "track_id",
        "user_id",
    )


def _weekly_track_counts(weekly_plays: DataFrame) -> DataFrame:
    return weekly_plays.groupBy("week_start", "track_id").agg(
        F.sum("plays").alias("listen_count")
    )


def _artist_credits(songs: DataFrame) -> DataFrame:
    track_artists = songs.select(
        "track_id", F.explode(F.split("artists", ";")).alias("artist")
    )
    return (
        track_artists.withColumn("artist", F.trim("artist"))
        .filter(F.col("artist") != "")
        .distinct()
    )
