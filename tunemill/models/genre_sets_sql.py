"""DuckDB SQL reference implementation of :mod:`tunemill.models.genre_sets`."""

from tunemill.plans.audience_sql import WITH_GENRE_PLAYS

FREQUENT_GENRE_SETS = f"""
WITH RECURSIVE regular AS (
    {WITH_GENRE_PLAYS}
    SELECT user_id, track_genre FROM genre_play WHERE user_id IS NOT NULL GROUP BY ALL HAVING count(*) >= 3),
basket AS (SELECT *, count(DISTINCT user_id) OVER () AS baskets FROM regular),
holder AS (
    SELECT DISTINCT []::varchar[] AS genres, user_id, baskets FROM basket
    UNION ALL
    FROM (SELECT list_append(genres, track_genre) AS grown, user_id, baskets
          FROM holder JOIN regular USING (user_id) WHERE len(genres) = 0 OR track_genre > genres[-1])
    QUALIFY count(*) OVER (PARTITION BY grown) * 50 >= greatest(baskets, 250))
SELECT genres, len(genres)::int AS set_size, count(*) AS listener_count, count(*) / baskets AS support
FROM holder WHERE len(genres) > 0 GROUP BY genres, baskets"""
