"""Genre KPI tables and their underlying rankings.

These follow the production join semantics: joins are null-safe, duplicate dimension keys fan out
plays, and plays with an unmatched listener or track are grouped under a null day or genre.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.conditions import present
from tunemill.functions.measures import at_least_one, seconds_per_listener
from tunemill.functions.times import month_start, utc_day, week_start
from tunemill.operators import kpis
from tunemill.operators.enrich import (
    select_with_play_count,
    enrich,
    listener_weights,
    song_weights,
)
from tunemill.operators.joins import (
    HotKeys,
    join_dimension,
    join_on,
    estimate_fanout_partitions,
)
from tunemill.operators.kpis import LISTEN_DAY, LISTEN_HOUR, SIGNUP_DAY, Period
from tunemill.operators.ranking import top_with_ties
from tunemill.operators.versions import get_latest_records
from tunemill.sources.tables import LISTENING_TABLES, read_listening_tables, read_table

AGE_BAND_YEARS = 10
PLAUSIBLE_AGES = (1, 119)


def enrich_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every play with listener and song attributes."""
    return enrich(*read_listening_tables(spark, data_dir))


def daily_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six production KPIs per genre and listener sign-up day."""
    return _compute_period_kpis(SIGNUP_DAY, spark, data_dir)


def daily_genre_kpis_by_listen_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs per genre and UTC listening day."""
    return _compute_period_kpis(LISTEN_DAY, spark, data_dir)


def hourly_genre_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the six KPIs per genre and UTC listening hour."""
    return _compute_period_kpis(LISTEN_HOUR, spark, data_dir)


def daily_genre_kpis_deduplicated(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the production KPIs from deduplicated plays joined to the latest listener and song records."""
    plays, listeners, songs = (
        read_table(spark, data_dir, name) for name in LISTENING_TABLES
    )
    enriched_plays = enrich(
        plays.select(*schemas.PLAY_SCHEMA).distinct(),
        get_latest_records(listeners, "user_id", schemas.LISTENER_SCHEMA).select(
            *schemas.LISTENER_SCHEMA
        ),
        get_latest_records(songs, "track_id", schemas.SONG_SCHEMA).select(
            *schemas.SONG_SCHEMA
        ),
        hot=HotKeys(plays, ["user_id"], ["track_id"]),
    )
    return kpis.genre_kpis(
        kpis.preaggregate_rows(enriched_plays, SIGNUP_DAY), SIGNUP_DAY
    )


def daily_genre_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the four numeric KPIs per sign-up day and genre, without the rankings."""
    return kpis.genre_measures(
        _preaggregate_by_period(SIGNUP_DAY, spark, data_dir), SIGNUP_DAY
    )


def song_play_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count listens per sign-up day, genre and song name. Tracks with the same name are counted together."""
    return kpis.listen_counts(
        _preaggregate_by_period(SIGNUP_DAY, spark, data_dir),
        "created_date",
        "track_genre",
        "track_name",
    )


def top_songs_per_genre(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three most played song names per sign-up day and genre, including ties."""
    return kpis.top_songs(
        _preaggregate_by_period(SIGNUP_DAY, spark, data_dir), SIGNUP_DAY
    )


def top_genres_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the five most played genres per sign-up day, including ties."""
    counts = kpis.listen_counts(
        _preaggregate_by_period(SIGNUP_DAY, spark, data_dir),
        "created_date",
        "track_genre",
    )
    return top_with_ties(counts, ["created_date"], "listen_count", kpis.TOP_GENRES)


def genre_kpi_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly, monthly and all-time measures, per genre and across all genres.

    Unique listener counts are exact, so they cannot be summed from daily rows. Per-listener totals have at most one
    row per week, month and genre, even for the busiest account, and are repartitioned by listener into bounded
    partitions. Rows are expanded to the six groupings and aggregated within each partition, so only partial counts
    are shuffled.
    """
    plays, listeners, songs = read_listening_tables(spark, data_dir)
    day = utc_day("listen_time")
    timestamped_plays = plays.filter(present("listen_time"))
    facts = select_with_play_count(
        timestamped_plays,
        "user_id",
        "track_id",
        week_start(day).alias("week"),
        month_start(day).alias("month"),
    )
    listener_totals = _listener_totals(
        facts,
        listener_weights(listeners),
        song_weights(songs, "track_genre"),
        "week",
        "month",
        "track_genre",
    )
    period_starts = {"week": "week", "month": "month", "all": "date(NULL)"}
    period_structs = ", ".join(
        f"struct('{name}' AS period, {start} AS period_start)"
        for name, start in period_starts.items()
    )
    return (
        listener_totals.repartition(estimate_fanout_partitions(plays), "user_id")
        .selectExpr("*", f"inline(array({period_structs}))")
        .withColumn("all_genres", F.explode(F.lit([False, True])))
        .withColumn("track_genre", F.when(~F.col("all_genres"), F.col("track_genre")))
        .groupBy("period", "period_start", "all_genres", "track_genre")
        .agg(
            F.sum("listens").alias("listen_count"),
            F.count_distinct("user_id").alias("unique_listeners"),
            F.sum("listening_ms").alias("total_listening_time"),
        )
        .select("*", seconds_per_listener())
    )


def audience_kpi_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute measures and the share of explicit songs for every combination of country, age band and genre.

    ``level`` is the grouping ID, which distinguishes subtotals from null values: it adds 4 if country is rolled up,
    2 for age band and 1 for genre. Implausible ages get a null band.
    """
    plays, listeners, songs = read_listening_tables(spark, data_dir)
    age = F.col("user_age")
    age_band = F.when(age.between(*PLAUSIBLE_AGES), age - age % AGE_BAND_YEARS).alias(
        "age_band"
    )
    listener_totals = _listener_totals(
        select_with_play_count(plays, "user_id", "track_id"),
        listener_weights(listeners, "user_country", age_band),
        song_weights(songs, "track_genre", "explicit"),
        "track_genre",
        "explicit",
    )
    rated_rows = F.when(present("explicit"), F.col("joined_rows"))
    explicit_rows = F.col("explicit").cast("int") * F.col("joined_rows")
    cube = listener_totals.cube("user_country", "age_band", "track_genre").agg(
        F.sum("listens").alias("listen_count"),
        F.count_distinct("user_id").alias("unique_listeners"),
        F.sum("listening_ms").alias("total_listening_time"),
        F.try_divide(F.sum(explicit_rows), F.sum(rated_rows)).alias("explicit_share"),
        F.grouping_id().cast("int").alias("level"),
    )
    return cube.select("level", *cube.drop("level").columns)


def _compute_period_kpis(
    period: Period, spark: SparkSession, data_dir: str
) -> DataFrame:
    return kpis.genre_kpis(_preaggregate_by_period(period, spark, data_dir), period)


def _preaggregate_by_period(
    period: Period, spark: SparkSession, data_dir: str
) -> DataFrame:
    return kpis.preaggregate_tables(*read_listening_tables(spark, data_dir), period)


def _listener_totals(
    facts: DataFrame, listener_dim: DataFrame, song_dim: DataFrame, *grain: str
) -> DataFrame:
    """Sum the production join's ``joined_rows``, ``listens`` and ``listening_ms`` per listener and ``grain``."""
    with_songs = join_dimension(facts, song_dim, ["track_id"], null_safe=True)
    joined_rows = F.col("plays") * at_least_one("entries")
    measures = {
        "joined_rows": joined_rows,
        "listens": F.when(present("track_id"), joined_rows).otherwise(0),
        "listening_ms": F.col("plays") * F.col("duration_ms"),
    }
    totals = with_songs.groupBy("user_id", *grain).agg(
        *(F.sum(value).alias(name) for name, value in measures.items())
    )
    with_profiles = join_on(totals, listener_dim, ["user_id"], null_safe=True)
    return with_profiles.withColumns(
        {name: F.col(name) * at_least_one("profiles") for name in measures}
    )
