"""DuckDB reference SQL for the spans written by :mod:`tunemill.jobs.compaction`."""

from tunemill import schemas

_ROW = ", ".join(schemas.ENRICHED_PLAY_SCHEMA)

ARCHIVE_SPANS = f"""
WITH counted AS (
    SELECT {_ROW}, batch_file, count(*) AS copies, dense_rank() OVER (ORDER BY batch_file) AS batch_no
    FROM archived_plays GROUP BY {_ROW}, batch_file),
marked AS (
    SELECT *, NOT coalesce(lag(batch_no) OVER own = batch_no - 1 AND lag(copies) OVER own = copies, false) AS opens
    FROM counted WINDOW own AS (PARTITION BY {_ROW} ORDER BY batch_no))
SELECT min(batch_file) AS first_batch, max(batch_file) AS last_batch, copies, {_ROW}
FROM (SELECT *, count(*) FILTER (opens) OVER (PARTITION BY {_ROW} ORDER BY batch_no) AS span FROM marked)
GROUP BY {_ROW}, copies, span"""
