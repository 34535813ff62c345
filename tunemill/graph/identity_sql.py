"""DuckDB reference SQL for :mod:`tunemill.graph.identity`."""

from string import ascii_lowercase, ascii_uppercase

SONG_IDENTITY_GROUPS = f"""
WITH RECURSIVE named AS (
    SELECT track_id, nullif(translate(trim(track_name, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS title,
           nullif(translate(trim(artists, ' '), '{ascii_uppercase}', '{ascii_lowercase}'), '') AS credit
    FROM songs WHERE track_id IS NOT NULL),
link AS (SELECT DISTINCT a.track_id AS near, b.track_id AS far FROM named a JOIN named b USING (title, credit)),
reach AS (
    SELECT track_id, track_id AS reached FROM named
    UNION SELECT track_id, far FROM reach JOIN link ON reached = near),
track AS (
    SELECT track_id, min(reached) AS song_key,
           (SELECT count(*) FROM plays WHERE plays.track_id = reach.track_id) AS track_plays
    FROM reach GROUP BY 1)
SELECT track_id, song_key, count(*) OVER same_song AS group_size, track_plays,
       sum(track_plays) OVER same_song::bigint AS group_plays
FROM track WINDOW same_song AS (PARTITION BY song_key)"""
