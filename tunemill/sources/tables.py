"""The service's Parquet tables, stored as ``<data_dir>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tunemill import schemas

LISTENING_TABLES = ("plays", "listeners", "songs")


def table_path(data_dir: str, name: str) -> str:
    """Return the path of the table ``name``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, avoiding a schema inference job over the file footers."""
    return spark.read.schema(schemas.to_ddl(schemas.TABLE_SCHEMAS[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    """Read several tables and drop their ingestion metadata columns."""
    return [
        read_table(spark, data_dir, name).drop(*schemas.INGESTION_METADATA_SCHEMA)
        for name in names
    ]


def read_listening_tables(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    """Read ``plays``, ``listeners`` and ``songs``."""
    return read_tables(spark, data_dir, *LISTENING_TABLES)
