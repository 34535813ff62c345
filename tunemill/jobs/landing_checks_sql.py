"""DuckDB SQL equivalents of the queries in :mod:`tunemill.jobs.landing_checks`."""

from tunemill import schemas
from tunemill.jobs.ingest_sql import typed_fields
from tunemill.sources.tables_sql import (
    LANDED_RECORDS,
    build_landed_field_sql,
    build_parse_sql,
)

LANDING_MANIFEST = """
SELECT file_path, nullif(regexp_extract(file_path, '^ingestion_folder/(streams|users|songs)/', 1), '') AS feed,
       strlen(content) AS size_bytes, feed IS NOT NULL AND ends_with(file_path, '.csv') AS is_input,
       count(*) OVER () AS files_found
FROM landing_files WHERE starts_with(file_path, 'ingestion_folder/') AND NOT ends_with(file_path, '/')"""

INFERRED_COLUMN_TYPES = rf"""WITH {LANDED_RECORDS},
named AS (
    SELECT file_path, generate_subscripts(header, 1)::int AS position, unnest(header) AS column_name FROM landed_file),
cell AS (SELECT file_path, generate_subscripts(fields, 1) AS position, unnest(fields) AS value FROM landed_record)
SELECT file_path, named.position, column_name,
       CASE WHEN count(value) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(value, '-?\d+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(value, '-?\d+(\.\d+)?')) THEN 'double'
            WHEN bool_and(lower(value) IN ('true', 'false')) THEN 'boolean'
            WHEN count({build_parse_sql("value", "timestamp")}) < count(value) THEN 'string'
            WHEN max(length(value)) = 10 THEN 'date' ELSE 'timestamp' END AS inferred_type,
       count(value) AS value_count
FROM named LEFT JOIN cell USING (file_path, position) GROUP BY 1, 2, 3"""

PLAYS_BY_POSITION = f"""WITH {LANDED_RECORDS}
SELECT file_path, fields[1] AS user_id, fields[2] AS track_id, fields[3] AS listen_time,
       header[1:3] = ['user_id', 'track_id', 'listen_time'] AS header_matches
FROM landed_record WHERE feed = 'streams'"""

PLAYS_BY_NAME = f"""WITH {LANDED_RECORDS}
SELECT file_path, {typed_fields(schemas.PLAY_SCHEMA)} FROM landed_record WHERE feed = 'streams'"""

HEADER_CHECKS = f"""WITH {LANDED_RECORDS},
expected AS (
    SELECT *, CASE feed
        WHEN 'streams' THEN ['user_id', 'track_id', 'listen_time']
        WHEN 'users' THEN ['user_id', 'created_at', 'user_name', 'user_age', 'user_country']
        ELSE ['track_id', 'track_genre', 'duration_ms', 'track_name', 'artists', 'popularity', 'album_name', 'explicit']
        END AS required
    FROM landed_file)
SELECT file_path, feed,
       coalesce(array_to_string(list_filter(required, lambda n: NOT list_contains(header, n)), ', '), '')
           AS missing_columns,
       coalesce(array_to_string(list_filter(header, lambda n: NOT list_contains(required, n)), ', '), '')
           AS extra_columns,
       missing_columns = '' AS is_valid
FROM expected"""

_STRIPPED = {
    name: f"nullif(trim({build_landed_field_sql(name)}, ' '), '')"
    for name in schemas.PLAY_SCHEMA
}

CLEANED_PLAYS = f"""WITH {LANDED_RECORDS}
SELECT *, CASE WHEN user_id IS NULL THEN 'bad_user_id' WHEN track_id IS NULL THEN 'bad_track_id'
               WHEN listen_time IS NULL THEN 'bad_listen_time' ELSE 'clean' END AS status
FROM (SELECT {", ".join(f"{build_parse_sql(_STRIPPED[name], dtype)} AS {name}" for name, dtype in schemas.PLAY_SCHEMA.items())},
             count(*) AS copies
      FROM landed_record WHERE feed = 'streams' GROUP BY 1, 2, 3)"""
