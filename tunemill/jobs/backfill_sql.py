"""DuckDB reference SQL for the table written by :mod:`tunemill.jobs.backfill`."""

from tunemill.plans.kpis_sql import DAILY_GENRE_KPIS_BY_LISTEN_DAY
from tunemill.sources.tables_sql import UTC_TABLES

BACKFILLED_KPIS = f"""WITH {UTC_TABLES},
touched AS (SELECT listen_time::date FROM play WHERE landed_at >= '2025-03-17' AND listen_time IS NOT NULL)
SELECT *, listen_date IN (FROM touched) AS refreshed
FROM ({DAILY_GENRE_KPIS_BY_LISTEN_DAY}) WHERE listen_date IS NOT NULL AND track_genre IS NOT NULL"""
