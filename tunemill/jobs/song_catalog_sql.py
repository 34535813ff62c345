"""DuckDB SQL equivalent of the catalog built by :mod:`tunemill.jobs.song_catalog`."""

CURRENT_SONGS = """
SELECT track_id, id, artists, album_name, track_name, popularity, duration_ms, explicit, track_genre,
       landed_at AT TIME ZONE 'UTC' AS landed_at, count(*) OVER (PARTITION BY track_id) AS deliveries
FROM songs WHERE track_id IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY track_id ORDER BY songs.landed_at DESC, id DESC NULLS LAST,
    artists DESC NULLS LAST, album_name DESC NULLS LAST, track_name DESC NULLS LAST, popularity DESC NULLS LAST,
    duration_ms DESC NULLS LAST, explicit DESC NULLS LAST, track_genre DESC NULLS LAST) = 1"""
