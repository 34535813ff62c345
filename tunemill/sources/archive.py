"""Permanent archive of all staged batches."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.parsing import format_as_strings
from tunemill.sources.filesystem import (
    StoragePath,
    literal_glob,
    overwrite_written_partitions,
    read_parquet_if_present,
)


class Archive:
    """A Parquet table partitioned by ``batch_file``. Staged values are kept as strings to avoid data loss."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def store(self, df: DataFrame) -> None:
        """Overwrite the partition of each batch in ``df``, leaving other batches unchanged."""
        overwrite_written_partitions(format_as_strings(df), self.path, "batch_file")

    def columns(self) -> list[str]:
        """Return the declared columns followed by extra columns from any batch. Only file footers are read."""
        stored_columns = []
        if StoragePath(self.spark, self.path).visible_children():
            stored_columns = (
                self.spark.read.parquet(literal_glob(self.path), mergeSchema=True)
                .drop("batch_file")
                .columns
            )
        return list(dict.fromkeys([*schemas.ENRICHED_PLAY_SCHEMA, *stored_columns]))

    def read(
        self, columns: Iterable[str] = tuple(schemas.ENRICHED_PLAY_SCHEMA)
    ) -> DataFrame:
        """Read ``columns`` and ``batch_file`` from all batches. Columns missing from a batch are null."""
        schema = dict.fromkeys([*columns, "batch_file"], "string")
        # Spark reads an empty partition value back as null.
        return read_parquet_if_present(self.spark, schema, self.path).fillna(
            "", ["batch_file"]
        )

    def row_counts(self, batch_names: Iterable[str] | None = None) -> DataFrame:
        """Count ``rows`` for each batch in ``batch_names`` (all by default). Only file footers are read."""
        df = self.read(["user_id"])
        if batch_names is not None:
            df = df.filter(F.col("batch_file").isin(list(batch_names)))
        return df.groupBy("batch_file").agg(F.count("*").alias("rows"))
