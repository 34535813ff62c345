"""DuckDB SQL equivalents of the queries in :mod:`tunemill.jobs.kpi_job`."""

from tunemill.plans.kpis_sql import DAILY_GENRE_KPIS, build_genre_kpis_sql
from tunemill.sources.tables_sql import build_parse_sql


def served(kpis_sql: str) -> str:
    """Build a query that converts the results of ``kpis_sql`` to serving items."""
    return f"""
    SELECT created_date::varchar AS date, track_genre, listen_count, unique_listeners, total_listening_time,
           ((sign(total_listening_time) * ((abs(total_listening_time)::hugeint * 2000 + divisor) // (2 * divisor)))
               ::decimal(30, 0) * 0.000001)::decimal(20, 6) AS avg_listening_time_per_user,
           top_3 AS top_3_songs, top_5_genres
    FROM (SELECT *, greatest(unique_listeners, 1) AS divisor FROM ({kpis_sql}))
    WHERE created_date IS NOT NULL AND track_genre IS NOT NULL"""


def build_upsert_sql(source_sql: str, target_sql: str = "FROM kpi_store") -> str:
    """Build a query for the result of upserting ``source_sql`` into the serving table ``target_sql``."""
    return f"""
    SELECT * EXCLUDE (age) FROM (SELECT 0 AS age, * FROM ({source_sql}) UNION ALL SELECT 1, * FROM ({target_sql}))
    QUALIFY row_number() OVER (PARTITION BY date, track_genre ORDER BY age) = 1"""


SERVING_ROWS = served(DAILY_GENRE_KPIS)

SERVED_AFTER_STAGED_KPIS = build_upsert_sql(
    served(
        build_genre_kpis_sql(
            "staged_plays", build_parse_sql("created_at", "date"), "created_date"
        )
    )
)

KPI_UPSERT_CHANGES = f"""
SELECT date, track_genre,
       CASE WHEN date IS NULL OR track_genre IS NULL THEN 'rejected' WHEN stored.date IS NULL THEN 'inserted'
            WHEN fresh.date IS NULL THEN 'kept' ELSE 'replaced' END AS action,
       stored.listen_count AS old_listen_count, fresh.listen_count AS new_listen_count,
       CASE action WHEN 'kept' THEN stored.listen_count WHEN 'rejected' THEN NULL ELSE fresh.listen_count END
           AS served_listen_count
FROM kpi_store stored FULL JOIN (SELECT created_date::varchar AS date, * FROM ({DAILY_GENRE_KPIS})) fresh
USING (date, track_genre)"""
