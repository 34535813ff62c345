"""What :mod:`tunemill.plans.charts` returns, as plain DuckDB SQL."""

from tunemill.plans.audience_sql import WITH_GENRE_PLAYS
from tunemill.sources.tables_sql import UTC_TABLES

TRANSITIONS = """
transition AS (
    SELECT track_id, next_track_id, count(*) AS transitions
    FROM (SELECT *, lead(track_id) OVER in_order AS next_track_id, lead(listen_time) OVER in_order AS next_time
          FROM (SELECT DISTINCT user_id, track_id, listen_time FROM play
                WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL)
          WINDOW in_order AS (PARTITION BY user_id ORDER BY listen_time, track_id))
    WHERE next_track_id <> track_id AND next_time <= listen_time + INTERVAL 30 MINUTE GROUP BY ALL)"""

WEEKLY_TOP_ARTISTS = f"""WITH {UTC_TABLES},
credit AS (SELECT DISTINCT track_id, trim(unnest(string_split(artists, ';')), ' ') AS artist FROM song)
SELECT *, rank() OVER (PARTITION BY week_start ORDER BY listen_count DESC)::int AS rank
FROM (SELECT date_trunc('week', listen_time)::date AS week_start, artist, count(*) AS listen_count,
             count(DISTINCT user_id) AS unique_listeners, count(DISTINCT track_id) AS track_count
      FROM play JOIN credit USING (track_id) WHERE artist <> '' AND listen_time IS NOT NULL GROUP BY ALL)
QUALIFY rank <= 10"""

WEEKLY_TRACK_CHART = f"""WITH {UTC_TABLES},
ranked AS (
    SELECT *, rank() OVER (PARTITION BY week_start ORDER BY listen_count DESC)::int AS rank
    FROM (SELECT date_trunc('week', listen_time)::date AS week_start, track_id, count(*) AS listen_count
          FROM play WHERE track_id IS NOT NULL AND listen_time IS NOT NULL GROUP BY ALL))
SELECT now.*, earlier.rank AS previous_rank, count(*) OVER so_far::int AS weeks_on_chart,
       min(now.rank) OVER so_far AS best_rank
FROM ranked now LEFT JOIN ranked earlier ON now.track_id = earlier.track_id AND earlier.week_start = now.week_start - 7
WHERE now.rank <= 40 WINDOW so_far AS (PARTITION BY now.track_id ORDER BY now.week_start)"""

DAILY_GENRE_PLAYS = f"""{WITH_GENRE_PLAYS}
SELECT listen_time::date AS listen_date, track_genre, count(*) AS listen_count
FROM genre_play WHERE listen_time IS NOT NULL GROUP BY ALL"""

GENRE_TRENDS = f"""
WITH daily AS ({DAILY_GENRE_PLAYS}),
compared AS (
    SELECT now.listen_date, now.track_genre, now.listen_count,
           coalesce(sum(past.listen_count) FILTER (past.track_genre = now.track_genre), 0) / sum(past.listen_count)
               AS prior_share,
           sum(past.listen_count) FILTER (past.track_genre = now.track_genre AND past.listen_date = now.listen_date - 7)
               AS week_ago
    FROM daily now LEFT JOIN daily past ON past.listen_date BETWEEN now.listen_date - 7 AND now.listen_date - 1
    GROUP BY 1, 2, 3)
SELECT listen_date, track_genre, listen_count,
       listen_count / sum(listen_count) OVER (PARTITION BY listen_date) AS share,
       prior_share, share / nullif(prior_share, 0) AS lift,
       (listen_count - coalesce(week_ago, 0))::bigint AS week_change
FROM compared"""

NEXT_TRACK_TRANSITIONS = f"""WITH {UTC_TABLES}, {TRANSITIONS}
SELECT track_id, row_number() OVER (PARTITION BY track_id ORDER BY transitions DESC, next_track_id)::int AS position,
       next_track_id, transitions, transitions / sum(transitions) OVER (PARTITION BY track_id) AS probability
FROM transition QUALIFY position <= 3"""

TRACK_SKIP_RATES = f"""WITH {UTC_TABLES},
timed AS (
    SELECT track_id, (lead(epoch_us(listen_time)) OVER in_order - epoch_us(listen_time)) // 1000 AS gap
    FROM (SELECT DISTINCT user_id, track_id, listen_time FROM play
          WHERE user_id IS NOT NULL AND track_id IS NOT NULL AND listen_time IS NOT NULL)
    WINDOW in_order AS (PARTITION BY user_id ORDER BY listen_time, track_id)),
heard AS (
    SELECT track_id, duration_ms, least(coalesce(gap, duration_ms), duration_ms) AS ms
    FROM timed JOIN (SELECT track_id, max(duration_ms) AS duration_ms FROM song GROUP BY 1) USING (track_id)
    WHERE duration_ms > 0)
SELECT track_id, duration_ms, count(*) AS play_count,
       count(*) FILTER (ms < 30000 AND ms < duration_ms) AS skipped_plays,
       sum(ms)::bigint AS heard_ms, skipped_plays / play_count AS skip_rate,
       heard_ms / play_count / duration_ms AS heard_share
FROM heard GROUP BY 1, 2"""
