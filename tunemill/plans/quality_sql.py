"""What :mod:`tunemill.plans.quality` returns, as plain DuckDB SQL."""

from tunemill import schemas
from tunemill.plans.exploration_sql import WITH_BOTH_JOINS
from tunemill.sources.tables_sql import UTC_TABLES, build_parse_sql


def _build_profiling_sql(table_schemas: dict[str, schemas.Columns]) -> str:
    return " UNION ALL ".join(
        f"""SELECT '{table}' AS table_name, '{name}' AS column_name, count({name}) AS non_null_count,
                   avg({numeric_expr}) AS mean, stddev_samp({numeric_expr}) AS stddev,
                   min({name})::varchar AS min_value, max({name})::varchar AS max_value FROM {table}"""
        for table, columns in table_schemas.items()
        for name, data_type in columns.items()
        if (
            numeric_expr := {"int": name, "bigint": name, "string": "NULL::double"}.get(
                data_type
            )
        )
    )


_JOINED_COLUMNS = {
    "user_id_1": "bigint",
    "track_id_1": "string",
    **schemas.ENRICHED_PLAY_SCHEMA,
}

INPUT_PROFILES = _build_profiling_sql(
    {
        "plays": schemas.PLAY_SCHEMA,
        "listeners": schemas.LISTENER_SCHEMA,
        "songs": schemas.SONG_SCHEMA,
    }
)

JOIN_PROFILES = f"{WITH_BOTH_JOINS} {_build_profiling_sql(dict.fromkeys(['play_driven', 'song_driven'], _JOINED_COLUMNS))}"

JOIN_COVERAGE = f"""WITH {UTC_TABLES},
matched AS (
    SELECT *, (SELECT count(*) FROM listener l WHERE l.user_id IS NOT DISTINCT FROM p.user_id) AS profiles,
              (SELECT count(*) FROM song s WHERE s.track_id IS NOT DISTINCT FROM p.track_id) AS entries
    FROM play p)
SELECT listen_time::date AS listen_date, count(*) AS play_count,
       count(*) - count(user_id) AS null_user_plays, count(*) - count(track_id) AS null_track_plays,
       count(user_id) FILTER (profiles = 0) AS unknown_user_plays,
       count(track_id) FILTER (entries = 0) AS unknown_track_plays,
       count(*) FILTER (profiles > 1 OR entries > 1) AS multiplied_plays,
       sum(greatest(profiles, 1) * greatest(entries, 1))::bigint AS enriched_rows
FROM matched GROUP BY 1"""

LATE_ARRIVALS = f"""WITH {UTC_TABLES},
lagged AS (
    SELECT *, epoch(date_trunc('second', landed_at) - date_trunc('second', listen_time))::bigint AS lag FROM play)
SELECT landed_at::date AS landed_date, count(DISTINCT source_file) AS file_count, count(*) AS play_count,
       count(DISTINCT listen_time::date) AS days_touched,
       count(*) FILTER (listen_time::date < landed_at::date) AS late_plays,
       count(*) FILTER (listen_time > landed_at) AS future_plays,
       list(lag ORDER BY lag NULLS LAST)[(count(lag) + 1) // 2] AS median_lag_s,
       list(lag ORDER BY lag NULLS LAST)[(95 * count(lag) + 99) // 100] AS p95_lag_s,
       max(lag) AS max_lag_s
FROM lagged GROUP BY 1"""

RESENT_PLAY_FILES = f"""WITH {UTC_TABLES},
delivered AS (
    SELECT source_file, min(landed_at) AS landed_at, count(*) AS play_count,
           list_sort(list(to_json(struct_pack(user_id, track_id, listen_time))::varchar)) AS content
    FROM play GROUP BY 1)
SELECT source_file, landed_at, play_count,
       first_value(source_file) OVER (PARTITION BY content ORDER BY landed_at, source_file) AS original_file
FROM delivered QUALIFY original_file <> source_file"""

KPI_VIOLATIONS = f"""
FROM (SELECT date, track_genre, unnest(rules) AS rule FROM (SELECT date, track_genre, [
    CASE WHEN length(date) <> 10 OR {build_parse_sql("date", "date")} IS NULL THEN 'bad_date' END,
    CASE WHEN (listen_count >= 0 AND unique_listeners >= 0 AND total_listening_time >= 0
               AND avg_listening_time_per_user >= 0) IS NOT TRUE THEN 'bad_measure' END,
    CASE WHEN unique_listeners > listen_count THEN 'listeners_exceed_listens' END,
    CASE WHEN unique_listeners IS NOT NULL
          AND abs(avg_listening_time_per_user - total_listening_time / greatest(unique_listeners, 1) / 1000) > 0.001
         THEN 'wrong_average' END,
    CASE WHEN coalesce(top_3_songs, '') = '' OR coalesce(top_5_genres, '') = '' THEN 'empty_list' END,
    CASE WHEN count(DISTINCT top_5_genres) OVER (PARTITION BY date) > 1 THEN 'genre_list_differs' END] AS rules
    FROM kpi_store))
WHERE rule IS NOT NULL"""

ARCHIVE_BATCH_CHANGES = f"""
WITH copies AS (
    SELECT batch_file, to_json(struct_pack({", ".join(schemas.ENRICHED_PLAY_SCHEMA)}))::varchar AS content, count(*) AS n
    FROM archived_plays WHERE starts_with(batch_file, 'processed_data_') GROUP BY ALL),
runs AS (
    SELECT batch_file, lag(batch_file) OVER by_name AS previous_batch, sum(n)::bigint AS row_count,
           lag(sum(n), 1, 0) OVER by_name::bigint AS previous_count
    FROM copies GROUP BY 1 WINDOW by_name AS (ORDER BY batch_file)),
compared AS (
    SELECT *, (SELECT coalesce(sum(least(a.n, b.n)), 0)::bigint FROM copies a JOIN copies b USING (content)
               WHERE a.batch_file = runs.batch_file AND b.batch_file = runs.previous_batch) AS unchanged_rows
    FROM runs)
SELECT batch_file, previous_batch, row_count, unchanged_rows, row_count - unchanged_rows AS added_rows,
       previous_count - unchanged_rows AS removed_rows
FROM compared"""
