"""What :mod:`tunemill.plans.exploration` returns, as plain DuckDB SQL."""

from tunemill.plans.kpis_sql import (
    PROFILE_COLUMNS,
    SONG_ATTRIBUTES,
    build_genre_kpis_sql,
)
from tunemill.sources.tables_sql import UTC_TABLES, build_parse_sql

_PLAY_COLUMNS = "p.user_id AS user_id_1, p.track_id AS track_id_1, p.listen_time"
_AVERAGE = "total_listening_time / nullif(unique_listeners, 0) / 1000 AS avg_listening_time_per_user"

WITH_BOTH_JOINS = f"""WITH {UTC_TABLES},
play_driven AS (
    SELECT {_PLAY_COLUMNS}, l.user_id, {PROFILE_COLUMNS}, s.id, s.track_id, {SONG_ATTRIBUTES}
    FROM play p LEFT JOIN listener l ON p.user_id = l.user_id LEFT JOIN song s ON p.track_id = s.track_id),
song_driven AS (
    SELECT s.id, s.track_id, {SONG_ATTRIBUTES}, l.user_id, {PROFILE_COLUMNS}, {_PLAY_COLUMNS}
    FROM song s LEFT JOIN listener l ON s.id = l.user_id LEFT JOIN play p ON s.id = p.user_id)"""

EARLIEST_PLAYS = f"""WITH {UTC_TABLES}
SELECT row_number() OVER (ORDER BY listen_time NULLS LAST, user_id NULLS LAST, track_id NULLS LAST)::int AS position,
       user_id, track_id, listen_time
FROM play QUALIFY position <= 10"""

PARSED_STAGED_TIMES = f"""
SELECT batch_file, user_id, track_id, created_at, listen_time,
       {build_parse_sql("created_at", "timestamp")} AS created_ts, created_ts::date AS created_date,
       {build_parse_sql("listen_time", "timestamp")} AS listen_ts, listen_ts::date AS listen_date
FROM staged_plays"""

PLAY_DRIVEN_JOIN = f"{WITH_BOTH_JOINS} FROM play_driven"

SONG_DRIVEN_JOIN = f"{WITH_BOTH_JOINS} FROM song_driven"

SONGS_WITH_LISTENERS = f"""
SELECT s.id, s.track_id, {SONG_ATTRIBUTES}, l.user_id, {PROFILE_COLUMNS}
FROM songs s LEFT JOIN listeners l ON s.id = l.user_id"""

MATCHED_KPIS = f"""{WITH_BOTH_JOINS}
FROM ({build_genre_kpis_sql("play_driven", "created_at", "created_date", _AVERAGE, "| ", "top_3_songs")})"""

SONG_DRIVEN_KPIS = f"""{WITH_BOTH_JOINS}
FROM ({build_genre_kpis_sql("song_driven", "created_at", "created_date", _AVERAGE, ", ", "top_3_songs")})"""

FIRST_MATCHED_MEASURES = f"""
SELECT row_number() OVER (ORDER BY created_date NULLS FIRST, track_genre NULLS FIRST)::int AS position,
       * EXCLUDE (top_3_songs, top_5_genres)
FROM ({MATCHED_KPIS}) QUALIFY position <= 20"""

AVG_MILLIS_PER_USER = f"""{WITH_BOTH_JOINS}
SELECT track_genre, created_at AS date, sum(duration_ms)::bigint AS total_listening_time,
       count(DISTINCT user_id_1) AS unique_listeners,
       total_listening_time / nullif(unique_listeners, 0) AS avg_listening_time_per_user
FROM song_driven WHERE track_genre IS NOT NULL AND created_at IS NOT NULL GROUP BY 1, 2"""

TOP_SONGS_BY_DISTINCT_TRACKS = f"""{WITH_BOTH_JOINS}
SELECT *, rank() OVER (PARTITION BY date ORDER BY listen_count DESC)::int AS rank
FROM (SELECT listen_time::date AS date, track_name, track_genre, count(DISTINCT track_id) AS listen_count
      FROM song_driven GROUP BY ALL)
QUALIFY rank <= 3"""

TOP_GENRES_BY_DISTINCT_TRACKS = f"""{WITH_BOTH_JOINS}
SELECT *, rank() OVER (PARTITION BY date ORDER BY listen_count DESC)::int AS rank
FROM (SELECT listen_time::date AS date, track_genre, count(DISTINCT track_id) AS listen_count
      FROM song_driven GROUP BY ALL)
QUALIFY rank <= 5"""
