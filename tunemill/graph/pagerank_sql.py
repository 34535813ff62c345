"""DuckDB reference SQL for :mod:`tunemill.graph.pagerank`."""

from tunemill.plans.charts_sql import TRANSITIONS
from tunemill.sources.tables_sql import UTC_TABLES

_ITERATIONS = ", ".join(
    f"""
scores_{i + 1} AS MATERIALIZED (
    SELECT node.*, 0.15 / n + 0.85 * (coalesce(received, 0)
           + (SELECT coalesce(sum(score), 0) FROM scores_{i} WHERE out_transitions = 0) / n) AS score
    FROM node LEFT JOIN (SELECT next_track_id, sum(score * transitions / out_transitions) AS received
                         FROM transition JOIN scores_{i} USING (track_id) GROUP BY 1) ON track_id = next_track_id)"""
    for i in range(20)
)

TRACK_PAGERANK = f"""WITH {UTC_TABLES}, {TRANSITIONS},
node AS (
    SELECT track_id, sum(arriving)::bigint AS in_transitions, sum(leaving)::bigint AS out_transitions,
           count(*) OVER () AS n
    FROM (SELECT track_id, 0 AS arriving, transitions AS leaving FROM transition
          UNION ALL SELECT next_track_id, transitions, 0 FROM transition) GROUP BY 1),
scores_0 AS (SELECT *, 1 / n AS score FROM node), {_ITERATIONS}
SELECT * EXCLUDE (n) FROM scores_20"""
