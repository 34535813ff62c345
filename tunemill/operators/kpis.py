"""Genre KPIs: listen count, unique listeners, total and average listening time, top songs and top genres.

KPIs are computed from partial aggregates (``tallies``) with a period column, ``track_genre``, ``track_name``,
``user_id``, ``listens`` and ``listening_ms``. Each row contributes to a song's measures, records an active listener,
or both. Unlike the final distinct counts and rankings, partial aggregates from separate loads can simply be unioned.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.conditions import present
from tunemill.functions.measures import at_least_one, seconds_per_listener
from tunemill.functions.times import utc_day, utc_hour
from tunemill.operators.enrich import (
    select_with_play_count,
    enrich,
    enrich_with_join_keys,
    estimate_join_fanout,
    listener_weights,
    song_weights,
)
from tunemill.operators.joins import HotKeys, join_dimension, join_on
from tunemill.operators.ranking import (
    concat_ranked_names,
    collect_ranked_names,
    top_with_ties,
)

TOP_SONGS = 3
TOP_GENRES = 5

# Enriched play columns required by the KPIs, in addition to the period's source column.
PREAGGREGATE_COLUMNS = (
    "user_id",
    "track_id",
    "track_genre",
    "track_name",
    "duration_ms",
)

# The direct join is faster, so it is used unless the fan-out from heavily duplicated keys exceeds this factor.
MAX_INFLATION = 2

_LISTENER_SLICES = 64

_TOTALS = ("listen_count", "unique_listeners", "total_listening_time")


@dataclass(frozen=True)
class Period:
    """The time grain of a KPI table: its column ``name``, derived from the input column ``source``."""

    name: str
    source: str
    derive: Callable[[str], Column]

    def column(self) -> Column:
        """Return the expression that derives the period from the source column."""
        return self.derive(self.source).alias(self.name)

    def taken_from(self, schema: schemas.Columns) -> list[Column]:
        """Return the period column in a list if ``schema`` contains its source, otherwise an empty list."""
        return [self.column()] if self.source in schema else []


SIGNUP_DAY = Period("created_date", "created_at", F.col)
LISTEN_DAY = Period("listen_date", "listen_time", utc_day)
LISTEN_HOUR = Period("listen_hour", "listen_time", utc_hour)


def preaggregate_rows(
    enriched_plays: DataFrame, period: Period, weight: Column | None = None
) -> DataFrame:
    """Convert enriched plays to partial aggregates. Each row counts as ``weight`` plays (default 1)."""
    weight = F.lit(1).cast("bigint") if weight is None else weight
    return enriched_plays.select(
        period.column(),
        "track_genre",
        "track_name",
        "user_id",
        F.when(present("track_id"), weight).otherwise(0).alias("listens"),
        (F.col("duration_ms") * weight).alias("listening_ms"),
    )


def preaggregate_tables(
    plays: DataFrame,
    listeners: DataFrame,
    songs: DataFrame,
    period: Period,
    *,
    matched_only: bool = False,
) -> DataFrame:
    """Build partial aggregates from the source tables using the production join semantics.

    With ``matched_only``, null keys never match and only matched songs and listeners are counted. If
    duplicate keys would cause excessive fan-out, the full join is skipped: songs and listeners are
    aggregated separately, and duplicates are applied as weights instead of producing extra rows.
    """
    if estimate_join_fanout(plays, listeners, songs) > MAX_INFLATION:
        inputs = (
            plays,
            listeners,
            songs,
            period,
            matched_only,
            HotKeys(plays, ["user_id"], ["track_id"]),
        )
        return _preaggregate_songs(*inputs).unionByName(
            _preaggregate_listeners(*inputs), allowMissingColumns=True
        )
    required_cols = {*PREAGGREGATE_COLUMNS, period.source}
    pruned_tables = (
        table.select([name for name in table.columns if name in required_cols])
        for table in (plays, listeners, songs)
    )
    return preaggregate_rows(
        (
            enrich_with_join_keys(*pruned_tables)
            if matched_only
            else enrich(*pruned_tables)
        ),
        period,
    )


def compact_tallies(tallies: DataFrame, period: Period) -> DataFrame:
    """Compact partial aggregates in a single pass to one row per song and one per listener in each period and genre."""
    group_cols = [period.name, "track_genre"]
    is_song = F.grouping("user_id") == 1
    return (
        tallies.groupingSets(
            [[*group_cols, "track_name"], [*group_cols, "user_id"]],
            *group_cols,
            "track_name",
            "user_id",
        )
        .agg(
            *(
                F.when(is_song, F.sum(measure)).alias(measure)
                for measure in ("listens", "listening_ms")
            )
        )
        .filter(present("listens") | present("user_id"))
    )


def listen_counts(tallies: DataFrame, *group_cols: str) -> DataFrame:
    """Compute ``listen_count`` grouped by ``group_cols``, including groups with null keys."""
    return (
        tallies.filter(present("listens"))
        .groupBy(*group_cols)
        .agg(F.sum("listens").alias("listen_count"))
    )


def genre_measures(
    tallies: DataFrame, period: Period, *, guard_zero: bool = True
) -> DataFrame:
    """Compute the four numeric KPIs per period and genre, including groups with null keys."""
    totals = tallies.groupBy(period.name, "track_genre").agg(
        *_totals(listeners=F.count_distinct("user_id"))
    )
    return totals.select("*", seconds_per_listener(guard_zero))


def top_songs(tallies: DataFrame, period: Period) -> DataFrame:
    """Return the most played song names per period and genre, with their ``listen_count`` and ``rank``."""
    group_cols = [period.name, "track_genre"]
    return top_with_ties(
        listen_counts(tallies, *group_cols, "track_name"),
        group_cols,
        "listen_count",
        TOP_SONGS,
    )


def genre_kpis(
    tallies: DataFrame,
    period: Period,
    *,
    guard_zero: bool = True,
    separator: str = ", ",
    song_list: str = "top_3",
) -> DataFrame:
    """Compute all six KPIs per period and genre in a single pass over the partial aggregates.

    The top song and top genre lists include ties. Null names are ranked but omitted from the lists.
    Both lists are null when the period is null, and the song list is null when the genre is null.
    """
    group_cols = [period.name, "track_genre"]
    # Compute song, listener and group total rows without branching the plan. Only top-ranked songs are shuffled
    # again. Listener rows all tie, so they pass the rank filter; they are salted to spread out large groups.
    is_song = F.col("is_song")
    is_listener = F.grouping("user_id") == 0
    aggregated = (
        tallies.groupingSets(
            [[*group_cols, "track_name"], [*group_cols, "user_id"], group_cols],
            *group_cols,
            "track_name",
            "user_id",
        )
        .agg(
            (F.grouping("track_name") == 0).alias("is_song"),
            F.when(~is_listener, F.sum("listens")).alias("listens"),
            F.when(
                ~is_listener & (F.grouping("track_name") == 1), F.sum("listening_ms")
            ).alias("listening_ms"),
        )
        .filter(present("listens") | present("user_id"))
        .withColumn(
            "slice",
            F.when(present("user_id"), F.pmod(F.xxhash64("user_id"), _LISTENER_SLICES)),
        )
    )
    top_song_names = concat_ranked_names(
        collect_ranked_names("track_name", TOP_SONGS), separator
    )
    kpis = (
        top_with_ties(
            aggregated, [*group_cols, "is_song", "slice"], "listens", TOP_SONGS
        )
        .withColumn("listens", F.when(~is_song, F.col("listens")))
        .groupBy(group_cols)
        .agg(*_totals(listeners=F.count("slice")), top_song_names.alias(song_list))
        .withColumn(song_list, F.when(present(*group_cols), F.col(song_list)))
        .select(*group_cols, *_TOTALS, seconds_per_listener(guard_zero), song_list)
    )

    period_window = Window.partitionBy(period.name)
    top_genre_names = concat_ranked_names(
        collect_ranked_names("track_genre", TOP_GENRES).over(period_window), separator
    )
    ranked = kpis.withColumn(
        "rank", F.rank().over(period_window.orderBy(F.desc("listen_count")))
    )
    return ranked.select(
        *kpis.columns,
        F.when(present(period.name), top_genre_names).alias("top_5_genres"),
    )


def _totals(listeners: Column) -> list[Column]:
    return [
        total.alias(name)
        for name, total in zip(
            _TOTALS, (F.sum("listens"), listeners, F.sum("listening_ms"))
        )
    ]


def _preaggregate_songs(
    plays: DataFrame,
    listeners: DataFrame,
    songs: DataFrame,
    period: Period,
    matched_only: bool,
    hot_keys: HotKeys,
) -> DataFrame:
    """Compute song measures, aggregating plays per period and track before joining the song names."""
    with_profiles = join_dimension(
        select_with_play_count(
            plays, "user_id", "track_id", *period.taken_from(schemas.PLAY_SCHEMA)
        ),
        listener_weights(listeners, *period.taken_from(schemas.PROFILE_SCHEMA)),
        ["user_id"],
        null_safe=not matched_only,
        weight="plays",
        hot=hot_keys,
    )
    plays_per_track = with_profiles.groupBy(period.name, "track_id").agg(
        F.sum(F.col("plays") * at_least_one("profiles")).alias("plays")
    )
    weighted_songs = song_weights(songs, "track_genre", "track_name")
    is_counted = present("entries" if matched_only else "track_id")
    return join_on(
        plays_per_track, weighted_songs, ["track_id"], null_safe=not matched_only
    ).select(
        period.name,
        "track_genre",
        "track_name",
        F.when(is_counted, F.col("plays") * at_least_one("entries"))
        .otherwise(0)
        .alias("listens"),
        (F.col("plays") * F.col("duration_ms")).alias("listening_ms"),
    )


def _preaggregate_listeners(
    plays: DataFrame,
    listeners: DataFrame,
    songs: DataFrame,
    period: Period,
    matched_only: bool,
    hot_keys: HotKeys,
) -> DataFrame:
    """Return the distinct listeners for each period and genre."""
    with_genres = join_dimension(
        select_with_play_count(
            plays.filter(present("user_id")),
            "user_id",
            "track_id",
            *period.taken_from(schemas.PLAY_SCHEMA),
        ),
        songs.select("track_id", "track_genre").distinct(),
        ["track_id"],
        null_safe=not matched_only,
        weight="plays",
        hot=hot_keys,
    )
    genre_listeners = with_genres.drop("track_id", "plays").distinct()
    profiles = listeners.select(
        "user_id", *period.taken_from(schemas.PROFILE_SCHEMA)
    ).distinct()
    return genre_listeners.join(
        profiles, "user_id", "inner" if matched_only else "left"
    )
