"""What :mod:`tunemill.plans.audience` returns, as plain DuckDB SQL."""

from tunemill.sources.tables_sql import UTC_TABLES

WITH_GENRE_PLAYS = f"""WITH {UTC_TABLES},
genre_play AS (
    FROM play JOIN (SELECT DISTINCT track_id, track_genre FROM song WHERE track_genre IS NOT NULL) USING (track_id))"""

_WITH_PROFILE_UPDATES = f"""WITH {UTC_TABLES},
delivery AS (
    FROM listener WHERE user_id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY user_id, landed_at ORDER BY user_name DESC NULLS LAST,
        user_age DESC NULLS LAST, user_country DESC NULLS LAST, created_at DESC NULLS LAST) = 1)"""

ROLLING_ACTIVE_LISTENERS = f"""WITH {UTC_TABLES},
visit AS (
    SELECT DISTINCT user_id, listen_time::date AS played,
                    min(listen_time::date) OVER (PARTITION BY user_id) AS first_day
    FROM play WHERE user_id IS NOT NULL AND listen_time IS NOT NULL)
SELECT listen_date, count(DISTINCT user_id) FILTER (played = listen_date) AS active_1d,
       count(DISTINCT user_id) FILTER (played > listen_date - 7) AS active_7d, count(DISTINCT user_id) AS active_28d,
       count(DISTINCT user_id) FILTER (first_day = listen_date) AS new_listeners, active_1d / active_28d AS stickiness
FROM (SELECT DISTINCT played AS listen_date FROM visit) JOIN visit ON played BETWEEN listen_date - 27 AND listen_date
GROUP BY 1"""

SIGNUP_COHORT_RETENTION = f"""WITH {UTC_TABLES},
member AS (
    SELECT *, count(*) OVER (PARTITION BY cohort_week) AS cohort_size
    FROM (SELECT user_id, date_trunc('week', min(created_at))::date AS cohort_week
          FROM listener WHERE user_id IS NOT NULL AND created_at IS NOT NULL GROUP BY 1))
SELECT cohort_week, ((listen_time::date - cohort_week) // 7)::int AS week_no, cohort_size,
       count(DISTINCT user_id) AS active_listeners, active_listeners / cohort_size AS retention
FROM play JOIN member USING (user_id) WHERE listen_time >= cohort_week GROUP BY 1, 2, 3"""

LISTENER_ENGAGEMENT = f"""{WITH_GENRE_PLAYS},
volume AS (
    SELECT user_id, count(*) AS play_count, count(DISTINCT track_id) AS distinct_tracks,
           coalesce(sum(longest), 0)::bigint AS listening_ms, count(DISTINCT listen_time::date)::int AS active_days
    FROM play LEFT JOIN (SELECT track_id, max(duration_ms) AS longest FROM song GROUP BY 1) USING (track_id)
    WHERE user_id IS NOT NULL GROUP BY 1),
streak AS (
    SELECT user_id, count(*) AS days
    FROM (SELECT user_id, played - row_number() OVER (PARTITION BY user_id ORDER BY played)::int AS anchor
          FROM (SELECT DISTINCT user_id, listen_time::date AS played FROM play WHERE listen_time IS NOT NULL))
    GROUP BY user_id, anchor),
favourite AS (
    SELECT user_id, track_genre AS top_genre FROM genre_play GROUP BY 1, 2
    QUALIFY row_number() OVER (PARTITION BY user_id ORDER BY count(*) DESC, track_genre) = 1)
SELECT volume.*,
       (SELECT coalesce(max(days), 0)::int FROM streak WHERE streak.user_id = volume.user_id) AS longest_streak,
       top_genre
FROM volume LEFT JOIN favourite USING (user_id)"""

GENRE_AUDIENCE_OVERLAP = f"""{WITH_GENRE_PLAYS},
audience AS (
    SELECT *, count(*) OVER (PARTITION BY track_genre) AS size
    FROM (SELECT DISTINCT user_id, track_genre FROM genre_play WHERE user_id IS NOT NULL))
SELECT a.track_genre AS genre_a, b.track_genre AS genre_b, a.size AS listeners_a, b.size AS listeners_b,
       count(*) AS shared_listeners, count(*) / (a.size + b.size - count(*)) AS jaccard
FROM audience a JOIN audience b ON a.user_id = b.user_id AND a.track_genre < b.track_genre GROUP BY 1, 2, 3, 4"""

LISTENER_PROFILE_HISTORY = f"""{_WITH_PROFILE_UPDATES},
described AS (
    SELECT *, to_json(struct_pack(user_name, user_age, user_country, created_at))::varchar AS profile FROM delivery),
changed AS (
    FROM described QUALIFY profile IS DISTINCT FROM lag(profile) OVER (PARTITION BY user_id ORDER BY landed_at))
SELECT user_id, row_number() OVER in_order::int AS version, user_name, user_age, user_country, created_at,
       landed_at AS valid_from, lead(landed_at) OVER in_order AS valid_to, valid_to IS NULL AS is_current
FROM changed WINDOW in_order AS (PARTITION BY user_id ORDER BY landed_at)"""

PLAYS_WITH_PROFILE_AS_OF = f"""{_WITH_PROFILE_UPDATES}
SELECT p.user_id, track_id, listen_time, user_name, user_age, user_country, created_at, d.landed_at AS profile_landed_at
FROM (SELECT *, row_number() OVER () AS play_no FROM play) p
LEFT JOIN delivery d ON p.user_id = d.user_id AND d.landed_at <= p.listen_time
QUALIFY row_number() OVER (PARTITION BY play_no ORDER BY d.landed_at DESC) = 1"""
