"""Pre-run checks on landed files: file listing, schema inference and quarantine of invalid data."""

from __future__ import annotations

import logging
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.parsing import matches, parse_as, parse_boolean, parse_date
from tunemill.sources.csv_files import CsvFiles, join_file_metadata
from tunemill.sources.landing import (
    LandingArea,
    read_declared_columns,
    restored_landing_area,
)
from tunemill.sources.workspace import Workspace

log = logging.getLogger(__name__)

# Required header columns for each feed, in reporting order.
REQUIRED_HEADERS = {
    feed: [name for name in schemas.REQUIRED_COLUMNS if name in columns]
    for feed, columns in schemas.FEED_SCHEMAS.items()
}

# Bit flag for each candidate type, ordered from most to least specific.
_TYPE_BITS = {"integer": 1, "double": 2, "boolean": 4, "date": 8, "timestamp": 16}


def infer_column_types(files: CsvFiles) -> DataFrame:
    """Infer the most specific type compatible with all values in each column of each file.

    Each value is mapped to a bitmask of compatible types, and the masks are combined map-side with bitwise AND.
    """
    values_df = (
        files.by_position()
        .select("file_uri", F.posexplode("fields").alias("place", "value"))
        .dropna()
    )
    stats_df = values_df.groupBy("file_uri", "place").agg(
        F.bit_and(_compatible_type_mask(F.col("value"))).alias("fits"),
        F.count("*").alias("values"),
    )
    inferred_type = F.when(F.col("values").isNull(), "empty")
    for type_name, bit in _TYPE_BITS.items():
        inferred_type = inferred_type.when(F.col("fits").bitwiseAND(bit) > 0, type_name)
    columns_df = files.headers.select(
        "file_uri", F.posexplode("header").alias("place", "column_name")
    )
    return columns_df.join(stats_df, ["file_uri", "place"], "left").select(
        "file_uri",
        (F.col("place") + 1).alias("position"),
        "column_name",
        inferred_type.otherwise("string").alias("inferred_type"),
        F.coalesce("values", F.lit(0)).alias("value_count"),
    )


def quarantine_invalid_files(
    landing: LandingArea, quarantine_path: str, workspace: Workspace
) -> DataFrame:
    """Copy input files missing a required header column to ``quarantine_path`` and return a report on all inputs."""
    headers_df = reduce(
        DataFrame.union,
        (files.headers for files in landing.inspect(workspace).values()),
    )
    inputs_df = landing.manifest(workspace, *schemas.FEED_SCHEMAS).filter("is_input")
    inputs_df = inputs_df.join(
        headers_df.select(landing.file_path(), "header"), "file_path", "left"
    )
    header = F.coalesce("header", F.array().cast("array<string>"))
    required = F.coalesce(
        *(
            F.when(F.col("feed") == feed, F.lit(names))
            for feed, names in REQUIRED_HEADERS.items()
        )
    )
    missing = F.array_except(required, header)
    extra = F.filter(header, lambda name: ~F.array_contains(required, name))
    report_df = workspace.materialize(
        inputs_df.select(
            "file_path",
            "feed",
            F.array_join(missing, ", ").alias("missing_columns"),
            F.array_join(extra, ", ").alias("extra_columns"),
            (F.size(missing) == 0).alias("is_valid"),
        )
    )
    landing.copy_files(report_df.filter(~F.col("is_valid")), quarantine_path)
    return report_df


def files_with_unclosed_quotes(landing: LandingArea, workspace: Workspace) -> DataFrame:
    """Return the ``file_path`` of each input file with an unclosed quote. Its trailing lines are read individually."""
    feed_dfs = (
        files.with_unclosed_quote() for files in landing.inspect(workspace).values()
    )
    return reduce(DataFrame.union, feed_dfs).select(landing.file_path())


def clean_plays(
    landing: LandingArea, output_path: str, quarantine_path: str, workspace: Workspace
) -> DataFrame:
    """Write deduplicated valid plays to the new directory ``output_path`` and invalid records to ``quarantine_path``.

    Returns each distinct cleaned play with its occurrence count (``copies``) and ``status``.
    """
    raw_df = landing.inspect(workspace, "streams")["streams"].by_name(
        {name: f"raw_{name}" for name in schemas.PLAY_SCHEMA}
    )
    cleaned_df = raw_df.withColumns(
        {
            name: parse_as(F.nullif(F.trim(f"raw_{name}"), F.lit("")), dtype)
            for name, dtype in schemas.PLAY_SCHEMA.items()
        }
    )
    reject_reason = F.coalesce(
        *(F.when(F.col(name).isNull(), f"bad_{name}") for name in schemas.PLAY_SCHEMA)
    )
    # Keep the file path and raw values for invalid records only, so files are parsed once and valid rows stay narrow.
    raw_record = F.when(
        reject_reason.isNotNull(),
        F.struct(landing.file_path(), *raw_df.drop("file_uri").columns),
    )
    records_df = workspace.materialize(
        cleaned_df.select(
            *schemas.PLAY_SCHEMA,
            F.coalesce(reject_reason, F.lit("clean")).alias("status"),
            raw_record.alias("evidence"),
        )
    )
    is_clean = F.col("status") == "clean"
    records_df.filter(~is_clean).select(
        "evidence.*", F.col("status").alias("reason")
    ).write.parquet(quarantine_path)
    plays_df = workspace.materialize(
        records_df.groupBy(*schemas.PLAY_SCHEMA, "status").agg(
            F.count("*").alias("copies")
        )
    )
    plays_df.filter(is_clean).select(*schemas.PLAY_SCHEMA).write.parquet(output_path)
    return plays_df.select(*schemas.PLAY_SCHEMA, "copies", "status")


def landing_manifest(spark: SparkSession, data_dir: str) -> DataFrame:
    """List and count the files in the landing snapshot, flagging those a run would read."""
    workspace = Workspace(spark, "manifest")
    manifest_df, metrics = workspace.materialize_measured(
        restored_landing_area(workspace, data_dir).manifest(workspace),
        files=F.count("*"),
    )
    log.info("%d files have landed", metrics["files"])
    return manifest_df.withColumn("files_found", F.lit(metrics["files"]).cast("bigint"))


def csv_schema_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer each input file's column types from all of its values to expose schema drift between files."""
    workspace = Workspace(spark, "inference")
    landing = restored_landing_area(workspace, data_dir)
    types_df = reduce(
        DataFrame.union, map(infer_column_types, landing.inspect(workspace).values())
    )
    return types_df.select(landing.file_path(), *types_df.drop("file_uri").columns)


def union_by_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all play files by column position, flagging rows from files with a mismatched header."""
    workspace = Workspace(spark, "union")
    landing = restored_landing_area(workspace, data_dir)
    files = landing.inspect(workspace, "streams")["streams"]
    expected_cols = list(schemas.PLAY_SCHEMA)
    mismatched_df = files.headers.filter(
        F.slice("header", 1, len(expected_cols)) != F.lit(expected_cols)
    )
    return join_file_metadata(
        files.by_position(len(expected_cols)),
        mismatched_df,
        F.lit(True).alias("misfit"),
    ).select(
        landing.file_path(),
        *(
            F.col("fields")[index].alias(name)
            for index, name in enumerate(expected_cols)
        ),
        F.col("misfit").isNull().alias("header_matches"),
    )


def union_by_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union all play files by column name and parse them to the declared types, as a run does."""
    workspace = Workspace(spark, "union")
    landing = restored_landing_area(workspace, data_dir)
    plays_df = read_declared_columns(
        landing.inspect(workspace, "streams")["streams"], schemas.PLAY_SCHEMA
    )
    return plays_df.select(landing.file_path(), *schemas.PLAY_SCHEMA)


def validate_landed_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each file in the landing snapshot for its feed's required columns, and quarantine those that fail."""
    workspace = Workspace(spark, "headers")
    return quarantine_invalid_files(
        restored_landing_area(workspace, data_dir),
        workspace.path("quarantine"),
        workspace,
    )


def clean_landed_plays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normalize and deduplicate the snapshot's plays, quarantining records with an invalid user, track or timestamp."""
    workspace = Workspace(spark, "cleaning")
    landing = restored_landing_area(workspace, data_dir)
    return clean_plays(
        landing, workspace.path("clean_plays"), workspace.path("quarantine"), workspace
    )


def _compatible_type_mask(value: Column) -> Column:
    bits = _TYPE_BITS
    is_date_only = F.octet_length(value) == len("yyyy-MM-dd")
    return (
        F.when(matches(value, "-?[0-9]+"), bits["integer"] | bits["double"])
        .when(matches(value, r"-?[0-9]+\.[0-9]+"), bits["double"])
        .when(parse_boolean(value).isNotNull(), bits["boolean"])
        .when(
            parse_date(value).isNotNull(),
            F.when(is_date_only, bits["date"]).otherwise(0) + bits["timestamp"],
        )
        .otherwise(0)
    )
