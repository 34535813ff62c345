"""What :mod:`tunemill.plans.kpis` returns, as plain DuckDB SQL."""

from tunemill import schemas
from tunemill.sources.tables_sql import UTC_TABLES

PROFILE_COLUMNS = "l.user_name, l.user_age, l.user_country, l.created_at"
SONG_ATTRIBUTES = "s.artists, s.album_name, s.track_name, s.popularity, s.duration_ms, s.explicit, s.track_genre"

PRODUCTION_JOIN = f"""
enriched AS (
    SELECT p.user_id, p.track_id, p.listen_time, {PROFILE_COLUMNS}, s.id, {SONG_ATTRIBUTES}
    FROM play p LEFT JOIN listener l ON p.user_id IS NOT DISTINCT FROM l.user_id
                LEFT JOIN song s ON p.track_id IS NOT DISTINCT FROM s.track_id)"""

COUNTS = """count(track_id) AS listen_count, count(DISTINCT user_id) AS unique_listeners,
            sum(duration_ms)::bigint AS total_listening_time"""
GUARDED_AVERAGE = "total_listening_time / greatest(unique_listeners, 1) / 1000 AS avg_listening_time_per_user"

_WITH = f"WITH {UTC_TABLES}, {PRODUCTION_JOIN}"


def build_genre_kpis_sql(
    table: str,
    period: str,
    period_alias: str,
    average: str = GUARDED_AVERAGE,
    separator: str = ", ",
    top_songs_alias: str = "top_3",
) -> str:
    """Build a query for the six KPIs of ``table``, grouped by genre and ``period`` (aliased as ``period_alias``)."""
    return f"""
    WITH dated AS (SELECT {period} AS span, * FROM {table}),
    base AS (SELECT span, track_genre, {COUNTS}, {average} FROM dated GROUP BY span, track_genre),
    song_list AS (
        SELECT span, track_genre,
               coalesce(string_agg(track_name, '{separator}' ORDER BY place, track_name), '') AS names
        FROM (SELECT span, track_genre, track_name,
                     rank() OVER (PARTITION BY span, track_genre ORDER BY count(track_id) DESC) AS place
              FROM dated GROUP BY span, track_genre, track_name)
        WHERE place <= 3 GROUP BY span, track_genre),
    genre_list AS (
        SELECT span, coalesce(string_agg(track_genre, '{separator}' ORDER BY place, track_genre), '') AS names
        FROM (SELECT *, rank() OVER (PARTITION BY span ORDER BY listen_count DESC) AS place FROM base)
        WHERE place <= 5 GROUP BY span)
    SELECT b.span AS {period_alias}, b.* EXCLUDE (span), s.names AS {top_songs_alias}, g.names AS top_5_genres
    FROM base b LEFT JOIN song_list s ON b.span = s.span AND b.track_genre = s.track_genre
                LEFT JOIN genre_list g ON b.span = g.span"""


def _build_latest_records_sql(table: str, key: str, columns: schemas.Columns) -> str:
    order_by = ", ".join(f"{name} DESC NULLS LAST" for name in ("landed_at", *columns))
    return f"FROM {table} QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY {order_by}) = 1"


ENRICHED_PLAYS = f"{_WITH} FROM enriched"

DAILY_GENRE_KPIS = (
    f"{_WITH} FROM ({build_genre_kpis_sql('enriched', 'created_at', 'created_date')})"
)

DAILY_GENRE_KPIS_BY_LISTEN_DAY = f"{_WITH} FROM ({build_genre_kpis_sql('enriched', 'listen_time::date', 'listen_date')})"

_LISTEN_HOUR = "date_trunc('hour', listen_time)"
HOURLY_GENRE_KPIS = (
    f"{_WITH} FROM ({build_genre_kpis_sql('enriched', _LISTEN_HOUR, 'listen_hour')})"
)

DEDUPLICATED_KPIS = f"""
WITH play AS (SELECT DISTINCT user_id, track_id, listen_time FROM plays),
listener AS ({_build_latest_records_sql("listeners", "user_id", schemas.LISTENER_SCHEMA)}),
song AS ({_build_latest_records_sql("songs", "track_id", schemas.SONG_SCHEMA)}), {PRODUCTION_JOIN}
FROM ({build_genre_kpis_sql("enriched", "created_at", "created_date")})"""

DAILY_GENRE_MEASURES = f"""{_WITH}
SELECT created_at AS created_date, track_genre, {COUNTS}, {GUARDED_AVERAGE} FROM enriched GROUP BY 1, 2"""

SONG_PLAY_COUNTS = f"""{_WITH}
SELECT created_at AS created_date, track_genre, track_name, count(track_id) AS listen_count
FROM enriched GROUP BY ALL"""

TOP_SONGS_PER_GENRE = f"""
SELECT *, rank() OVER (PARTITION BY created_date, track_genre ORDER BY listen_count DESC)::int AS rank
FROM ({SONG_PLAY_COUNTS}) QUALIFY rank <= 3"""

TOP_GENRES_PER_DAY = f"""
SELECT created_date, track_genre, listen_count,
       rank() OVER (PARTITION BY created_date ORDER BY listen_count DESC)::int AS rank
FROM ({DAILY_GENRE_MEASURES}) QUALIFY rank <= 5"""

GENRE_KPI_ROLLUP = f"""{_WITH},
timed AS (FROM enriched WHERE listen_time IS NOT NULL),
spans AS (
    SELECT 'week' AS period, date_trunc('week', listen_time)::date AS period_start, * FROM timed
    UNION ALL SELECT 'month', date_trunc('month', listen_time)::date, * FROM timed
    UNION ALL SELECT 'all', NULL, * FROM timed)
SELECT period, period_start, grouping(track_genre) = 1 AS all_genres, track_genre, {COUNTS}, {GUARDED_AVERAGE}
FROM spans GROUP BY period, period_start, ROLLUP (track_genre)"""

AUDIENCE_KPI_CUBE = f"""{_WITH}
SELECT grouping(user_country, age_band, track_genre)::int AS level, user_country, age_band, track_genre, {COUNTS},
       avg(explicit::int) AS explicit_share
FROM (SELECT *, CASE WHEN user_age BETWEEN 1 AND 119 THEN user_age // 10 * 10 END AS age_band FROM enriched)
GROUP BY CUBE (user_country, age_band, track_genre) HAVING count(*) > 0"""
