"""Feed and table schemas, as ordered mappings from column name to Spark SQL type."""

from __future__ import annotations

from collections.abc import Mapping

Columns = Mapping[str, str]

PLAY_SCHEMA = {"user_id": "bigint", "track_id": "string", "listen_time": "timestamp"}

PROFILE_SCHEMA = {
    "user_name": "string",
    "user_age": "int",
    "user_country": "string",
    "created_at": "date",
}

LISTENER_SCHEMA = {"user_id": "bigint", **PROFILE_SCHEMA}

SONG_SCHEMA = {
    "id": "bigint",
    "track_id": "string",
    "artists": "string",
    "album_name": "string",
    "track_name": "string",
    "popularity": "int",
    "duration_ms": "bigint",
    "explicit": "boolean",
    "track_genre": "string",
}

INGESTION_METADATA_SCHEMA = {"source_file": "string", "landed_at": "timestamp"}

ENRICHED_PLAY_SCHEMA = {**PLAY_SCHEMA, **LISTENER_SCHEMA, **SONG_SCHEMA}

BATCHED_PLAY_SCHEMA = {
    "batch_file": "string",
    **ENRICHED_PLAY_SCHEMA,
    "listen_time": "string",
    "created_at": "string",
}

SERVED_KPI_SCHEMA = {
    "date": "string",
    "track_genre": "string",
    "listen_count": "bigint",
    "unique_listeners": "bigint",
    "total_listening_time": "bigint",
    "avg_listening_time_per_user": "decimal(20,6)",
    "top_3_songs": "string",
    "top_5_genres": "string",
}

TABLE_SCHEMAS = {
    "plays": {**PLAY_SCHEMA, **INGESTION_METADATA_SCHEMA},
    "listeners": {**LISTENER_SCHEMA, **INGESTION_METADATA_SCHEMA},
    "songs": {**SONG_SCHEMA, **INGESTION_METADATA_SCHEMA},
    "landing_files": {
        "file_path": "string",
        "landed_at": "timestamp",
        "content": "string",
    },
    "staged_plays": BATCHED_PLAY_SCHEMA,
    "archived_plays": BATCHED_PLAY_SCHEMA,
    "kpi_store": SERVED_KPI_SCHEMA,
    "crew_payloads": {
        "payload_id": "bigint",
        "fetched_at": "timestamp",
        "http_status": "int",
        "body": "string",
    },
}

# Schemas of the landing area feeds, keyed by folder name.
FEED_SCHEMAS = {"streams": PLAY_SCHEMA, "users": LISTENER_SCHEMA, "songs": SONG_SCHEMA}

# Columns a staged batch must have before KPIs are computed, in the order they are reported.
REQUIRED_COLUMNS = (
    "user_id",
    "track_id",
    "listen_time",
    "track_genre",
    "created_at",
    "duration_ms",
    "track_name",
    "user_name",
    "artists",
    "popularity",
    "user_age",
    "user_country",
    "album_name",
    "explicit",
)


def quoted(name: str) -> str:
    """Quote ``name`` as a SQL identifier, escaping any backticks."""
    return "`" + name.replace("`", "``") + "`"


def to_ddl(columns: Columns) -> str:
    """Convert ``columns`` to a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
