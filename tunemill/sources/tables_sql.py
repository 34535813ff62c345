"""DuckDB SQL fragments that present the tables to the plain-SQL definitions of the queries.

Each ``*_sql`` module states what the queries beside it return, in the most direct SQL and without any
regard for scale. The tests compare the two.
"""

# The base tables with their times as zone-less UTC.
UTC_TABLES = """
play AS (SELECT * REPLACE (listen_time AT TIME ZONE 'UTC' AS listen_time, landed_at AT TIME ZONE 'UTC' AS landed_at)
         FROM plays),
listener AS (SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at) FROM listeners),
song AS (SELECT * REPLACE (landed_at AT TIME ZONE 'UTC' AS landed_at) FROM songs)"""

# The input files of the landing snapshot, split into headers and records of text fields.
LANDED_RECORDS = r"""
input_file AS (
    SELECT file_path, landed_at AT TIME ZONE 'UTC' AS landed_at, split_part(file_path, '/', 2) AS feed,
           list_filter(regexp_extract_all(ltrim(content, chr(65279)), '(?:"[^"]*"|[^"\r\n])+'),
                       lambda record: trim(record) <> '') AS records
    FROM landing_files WHERE regexp_full_match(file_path, '(?s)ingestion_folder/(streams|users|songs)/.*\.csv')),
split_record AS (
    SELECT file_path, record_no,
           list_transform(regexp_extract_all(record || ',', '((?:"[^"]*"|[^",])*),', 1),
                          lambda f: CASE WHEN f LIKE '"%' THEN replace(f[2:-2], '""', '"') ELSE f END) AS fields
    FROM (SELECT file_path, unnest(records) AS record, generate_subscripts(records, 1) AS record_no FROM input_file)),
landed_file AS (
    SELECT file_path, landed_at, feed, coalesce(fields, []) AS header
    FROM input_file LEFT JOIN (FROM split_record WHERE record_no = 1) USING (file_path)),
landed_record AS (
    SELECT landed_file.*, list_transform(fields, lambda f: nullif(f, '')) AS fields
    FROM landed_file JOIN split_record USING (file_path) WHERE record_no > 1)"""

_TIME_PATTERN = r"\d{4}-\d\d-\d\d([ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d)?"


def build_parse_sql(text: str, data_type: str) -> str:
    """An expression that converts landed ``text`` to ``data_type``, or to null if it does not fit."""
    if data_type in ("int", "bigint"):
        return rf"CASE WHEN regexp_full_match({text}, '-?\d+(\.0)?') THEN try_cast({text} AS {data_type}) END"
    if data_type in ("date", "timestamp"):
        fits = (
            f"regexp_full_match({text}, '{_TIME_PATTERN}') AND {text} NOT LIKE '0000%'"
        )
        return f"CASE WHEN {fits} THEN try_cast({text} AS timestamp)::{data_type} END"
    if data_type == "boolean":
        return f"CASE lower({text}) WHEN 'true' THEN true WHEN 'false' THEN false END"
    return text


def build_landed_field_sql(name: str) -> str:
    """An expression for the field of a ``landed_record`` that its header calls ``name``."""
    return f"fields[list_position(header, '{name}')]"
