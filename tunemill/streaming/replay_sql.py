"""DuckDB reference queries that compute, in one batch, the streaming jobs' expected output after a full replay."""

from tunemill.jobs.kpi_job_sql import SERVING_ROWS, build_upsert_sql
from tunemill.plans.kpis_sql import DAILY_GENRE_MEASURES
from tunemill.sources.tables_sql import UTC_TABLES

DISTINCT_PLAYS = f"""WITH {UTC_TABLES}
SELECT user_id, track_id, listen_time, min(landed_at) AS first_landed_at FROM play GROUP BY ALL"""

SERVED_AFTER_ALL_PLAYS = build_upsert_sql(SERVING_ROWS)

REPAIRED_MEASURES = (
    f"SELECT * EXCLUDE (avg_listening_time_per_user) FROM ({DAILY_GENRE_MEASURES})"
)

HOURLY_GENRE_COUNTS = f"""WITH {UTC_TABLES}
SELECT date_trunc('hour', listen_time) AS window_start, track_genre, window_start + INTERVAL 1 HOUR AS window_end,
       count(*) AS listen_count, sum(duration_ms)::bigint AS total_listening_time
FROM play LEFT JOIN song USING (track_id) WHERE listen_time IS NOT NULL AND track_id IS NOT NULL GROUP BY 1, 2"""

TRENDING_TRACKS = f"""WITH {UTC_TABLES},
windowed AS (
    SELECT time_bucket(INTERVAL 6 HOUR, listen_time) - to_hours(unnest([0, 6, 12, 18])) AS window_start, track_id
    FROM play WHERE listen_time IS NOT NULL AND track_id IS NOT NULL)
SELECT window_start, row_number() OVER (PARTITION BY window_start ORDER BY count(*) DESC, track_id)::int AS position,
       window_start + INTERVAL 24 HOUR AS window_end, track_id, count(*) AS listen_count
FROM windowed GROUP BY window_start, track_id QUALIFY position <= 10"""

LISTENER_STATE = f"""WITH {UTC_TABLES}
SELECT user_id, count(*) AS play_count, min(listen_time) AS first_listen, max(listen_time) AS last_listen,
       max(track_id) FILTER (listen_time = latest) AS last_track_id
FROM (SELECT *, max(listen_time) OVER (PARTITION BY user_id) AS latest FROM play)
WHERE user_id IS NOT NULL GROUP BY 1"""

LISTENING_SESSIONS = f"""WITH {UTC_TABLES},
marked AS (
    SELECT *, listen_time > lag(listen_time) OVER (PARTITION BY user_id ORDER BY listen_time)
                            + INTERVAL 30 MINUTE AS opens
    FROM play WHERE user_id IS NOT NULL AND listen_time IS NOT NULL)
SELECT user_id, min(listen_time) AS session_start, max(listen_time) AS session_end, count(*) AS play_count,
       count(DISTINCT track_id) AS distinct_tracks
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY listen_time) AS session_no FROM marked)
GROUP BY user_id, session_no"""
