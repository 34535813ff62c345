"""Audience reports: activity, retention, engagement, genre overlap and profile history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.conditions import present
from tunemill.functions.times import utc_day, utc_week_start, week_start
from tunemill.operators.enrich import plays_by_genre
from tunemill.operators.joins import HotKeys, join_dimension
from tunemill.operators.overlap import cooccurrence
from tunemill.operators.versions import build_profile_history, with_profile_as_of
from tunemill.sources.tables import read_table, read_tables
from tunemill.sources.workspace import Workspace

ACTIVE_SPANS_DAYS = (1, 7, 28)


def rolling_active_listeners(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact daily, 7-day and 28-day active listeners, new listeners and stickiness.

    Each active day is carried forward only until the listener's next one, so a listener counts once per rolling
    window. Rows are pre-aggregated by day and gap length before being exploded over the following days.
    """
    max_span = max(ACTIVE_SPANS_DAYS)
    user_window = Window.partitionBy("user_id").orderBy("day")
    activity = _active_days(read_table(spark, data_dir, "plays")).select(
        "day",
        F.least(
            F.datediff(F.lead("day").over(user_window), "day"), F.lit(max_span)
        ).alias("gap"),
        F.lag("day").over(user_window).isNull().alias("is_first"),
    )
    counts = activity.groupBy("day", "gap").agg(
        F.count("*").alias("listeners"), F.count_if("is_first").alias("newcomers")
    )
    age = F.col("age")
    daily = (
        counts.withColumn("age", F.explode(F.sequence(F.lit(0), F.col("gap") - 1)))
        .groupBy(F.date_add("day", age).alias("listen_date"))
        .agg(
            *(
                F.sum(F.when(age < span, F.col("listeners"))).alias(f"active_{span}d")
                for span in ACTIVE_SPANS_DAYS
            ),
            F.sum(F.when(age == 0, F.col("newcomers"))).alias("new_listeners"),
        )
    )
    stickiness = F.col("active_1d") / F.col(f"active_{max_span}d")
    return daily.filter(F.col("active_1d") > 0).withColumn("stickiness", stickiness)


def signup_cohort_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each weekly sign-up cohort that is active in its first and each later week."""
    plays, listeners = read_tables(spark, data_dir, "plays", "listeners")
    members = (
        listeners.filter(present("user_id", "created_at"))
        .groupBy("user_id")
        .agg(week_start(F.min("created_at")).alias("cohort_week"))
    )
    cohort_sizes = members.groupBy("cohort_week").agg(F.count("*").alias("cohort_size"))
    active_weeks = plays.select(
        "user_id", utc_week_start("listen_time").alias("week")
    ).distinct()
    active_counts = (
        active_weeks.join(members, "user_id")
        .filter(F.col("week") >= F.col("cohort_week"))
        .groupBy(
            "cohort_week",
            (F.datediff("week", "cohort_week") / 7).cast("int").alias("week_no"),
        )
        .agg(F.count("*").alias("active_listeners"))
    )
    retention = (F.col("active_listeners") / F.col("cohort_size")).alias("retention")
    cohorts = active_counts.join(cohort_sizes, "cohort_week")
    return cohorts.select(
        "cohort_week", "week_no", "cohort_size", "active_listeners", retention
    )


def listener_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listener's play totals, distinct tracks, active days, longest daily streak and top genre."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    joined = _tastes(plays, songs).join(_streaks(plays), "user_id", "left")
    return joined.fillna(0, ["listening_ms", "active_days", "longest_streak"]).select(
        "user_id",
        "play_count",
        "distinct_tracks",
        "listening_ms",
        "active_days",
        "longest_streak",
        "top_genre",
    )


def genre_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the shared listener count and Jaccard index for each pair of genres."""
    plays, songs = read_tables(spark, data_dir, "plays", "songs")
    genre_plays = plays_by_genre(plays.filter(present("user_id")), songs, "user_id")
    baskets = (
        genre_plays.select("user_id", "track_genre")
        .distinct()
        .groupBy("user_id")
        .agg(F.collect_list("track_genre").alias("genres"))
    )
    audience_size = F.max(F.when(F.col("item_a") == F.col("item_b"), F.col("baskets")))
    pairs = cooccurrence(baskets, "genres").select(
        F.col("item_a").alias("genre_a"),
        F.col("item_b").alias("genre_b"),
        audience_size.over(Window.partitionBy("item_a")).alias("listeners_a"),
        audience_size.over(Window.partitionBy("item_b")).alias("listeners_b"),
        F.col("baskets").alias("shared_listeners"),
    )
    n_union = F.col("listeners_a") + F.col("listeners_b") - F.col("shared_listeners")
    return pairs.filter(F.col("genre_a") != F.col("genre_b")).withColumn(
        "jaccard", F.col("shared_listeners") / n_union
    )


def listener_profile_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a history of profile versions with validity periods (SCD Type 2) from profile updates."""
    return build_profile_history(read_table(spark, data_dir, "listeners"))


def plays_with_profile_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return exactly one row per play, with the listener's profile as of its ``listen_time``."""
    plays = read_table(spark, data_dir, "plays").select(*schemas.PLAY_SCHEMA)
    return with_profile_as_of(
        plays, read_table(spark, data_dir, "listeners"), Workspace(spark, "as-of")
    )


def _active_days(plays: DataFrame) -> DataFrame:
    """Return one row per listener and day, which bounds per-listener window partitions by the number of days."""
    valid_plays = plays.filter(present("user_id", "listen_time"))
    return valid_plays.select("user_id", utc_day("listen_time").alias("day")).distinct()


def _streaks(plays: DataFrame) -> DataFrame:
    streak_id = F.unix_date("day") - F.row_number().over(
        Window.partitionBy("user_id").orderBy("day")
    )
    streak_lengths = (
        _active_days(plays)
        .withColumn("streak", streak_id)
        .groupBy("user_id", "streak")
        .count()
    )
    return streak_lengths.groupBy("user_id").agg(
        F.sum("count").cast("int").alias("active_days"),
        F.max("count").cast("int").alias("longest_streak"),
    )


def _tastes(plays: DataFrame, songs: DataFrame) -> DataFrame:
    play_counts = (
        plays.filter(present("user_id"))
        .groupBy("user_id", "track_id")
        .agg(F.count("*").alias("plays"))
    )
    tracks = songs.groupBy("track_id").agg(
        F.max("duration_ms").alias("duration_ms"),
        F.sort_array(F.collect_set("track_genre")).alias("genres"),
    )
    genre_plays = join_dimension(
        play_counts, tracks, ["track_id"], hot=HotKeys(plays, ["track_id"])
    ).select("*", F.posexplode_outer("genres").alias("place", "genre"))
    # A track counts under each of its genres. To avoid double counting, listener totals use only the first.
    is_first = F.coalesce("place", F.lit(0)) == 0
    totals = {
        "play_count": F.col("plays"),
        "distinct_tracks": present("track_id").cast("bigint"),
        "listening_ms": F.col("plays") * F.col("duration_ms"),
    }
    genre_totals = genre_plays.groupBy("user_id", "genre").agg(
        F.sum("plays").alias("plays"),
        *(F.sum(F.when(is_first, value)).alias(name) for name, value in totals.items()),
    )
    top_genre = F.min(F.when(present("genre"), F.struct(-F.col("plays"), "genre")))
    return genre_totals.groupBy("user_id").agg(
        *(F.sum(name).alias(name) for name in totals),
        top_genre["genre"].alias("top_genre"),
    )
