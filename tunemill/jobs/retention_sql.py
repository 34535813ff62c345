"""DuckDB SQL equivalents of the queries in :mod:`tunemill.jobs.retention`."""

BATCHES_AFTER_ARCHIVING = """
SELECT location, batch_file, count(*) AS row_count, count(DISTINCT user_id) AS unique_listeners,
       sum(duration_ms)::bigint AS total_duration_ms
FROM (SELECT 'archive' AS location, * FROM staged_plays
      UNION ALL SELECT 'archive', * FROM archived_plays WHERE batch_file NOT IN (SELECT batch_file FROM staged_plays)
      UNION ALL SELECT 'staging', * FROM staged_plays WHERE NOT starts_with(batch_file, 'processed_data_'))
GROUP BY ALL"""

PURGE_DECISIONS = """
SELECT *, CASE WHEN staged_rows = 0 THEN 'archive_only'
               WHEN NOT starts_with(batch_file, 'processed_data_') THEN 'kept_other'
               WHEN staged_rows = archived_rows THEN 'purged' ELSE 'kept_unreconciled' END AS action,
       CASE WHEN action = 'purged' THEN 0 ELSE staged_rows END AS remaining_rows
FROM (SELECT batch_file, count(*) FILTER (staged) AS staged_rows, count(*) FILTER (NOT staged) AS archived_rows
      FROM (SELECT batch_file, true AS staged FROM staged_plays UNION ALL SELECT batch_file, false FROM archived_plays)
      GROUP BY 1)"""
