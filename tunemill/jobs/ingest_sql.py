"""DuckDB reference SQL for the batch staged by :mod:`tunemill.jobs.ingest`."""

from tunemill import schemas
from tunemill.plans.kpis_sql import PRODUCTION_JOIN
from tunemill.sources.tables_sql import (
    LANDED_RECORDS,
    build_landed_field_sql,
    build_parse_sql,
)


def typed_fields(columns: schemas.Columns) -> str:
    """Build a SELECT list that parses a ``landed_record`` into typed ``columns``."""
    return ", ".join(
        f"{build_parse_sql(build_landed_field_sql(name), data_type)} AS {name}"
        for name, data_type in columns.items()
    )


def with_joined_feeds(file_filter: str = "true") -> str:
    """Build a WITH clause that defines the ``batch`` CTE from the files matching ``file_filter``."""
    return f"""WITH {LANDED_RECORDS},
    play AS (SELECT {typed_fields(schemas.PLAY_SCHEMA)} FROM landed_record WHERE feed = 'streams' AND {file_filter}),
    listener AS (SELECT {typed_fields(schemas.LISTENER_SCHEMA)} FROM landed_record WHERE feed = 'users' AND {file_filter}),
    song AS (SELECT {typed_fields(schemas.SONG_SCHEMA)} FROM landed_record WHERE feed = 'songs' AND {file_filter}),
    {PRODUCTION_JOIN},
    batch AS (FROM enriched WHERE (SELECT count(DISTINCT feed) FROM landed_file WHERE {file_filter}) = 3)"""


STAGED_BATCH_QUERY = (
    f"{with_joined_feeds()} SELECT '20250413000000' AS batch_id, * FROM batch"
)
