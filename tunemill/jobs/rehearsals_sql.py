"""DuckDB SQL equivalents of the serving tables produced by the daily ETL dry runs."""

from itertools import accumulate

from tunemill import schemas
from tunemill.jobs.ingest_sql import with_joined_feeds
from tunemill.jobs.kpi_job_sql import served, build_upsert_sql
from tunemill.plans.kpis_sql import build_genre_kpis_sql


def _run_items_sql(file_filter: str = "true") -> str:
    has_required_cols = (
        f"list_has_all(flatten(list(header)), {list(schemas.REQUIRED_COLUMNS)})"
    )
    kpis_sql = build_genre_kpis_sql("batch", "created_at", "created_date")
    return served(
        f"{with_joined_feeds(file_filter)} FROM ({kpis_sql}) WHERE (SELECT {has_required_cols} FROM landed_file WHERE {file_filter})"
    )


SERVED_AFTER_RUN = build_upsert_sql(_run_items_sql())

SERVED_AFTER_OVERLAPPING_RUNS = (
    f"SELECT unnest(['v1', 'v2']) AS job, * FROM ({SERVED_AFTER_RUN})"
)

_RUNS = [
    _run_items_sql(file_filter)
    for file_filter in ("landed_at < '2025-03-17'", "landed_at < '2025-03-31'", "true")
]

SERVED_AFTER_EACH_RUN = " UNION ALL ".join(
    f"SELECT {run_no} AS run_no, * FROM ({snapshot_sql})"
    for run_no, snapshot_sql in enumerate(
        accumulate(_RUNS, lambda acc, items_sql: build_upsert_sql(items_sql, acc)),
        start=1,
    )
)
