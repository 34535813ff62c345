"""Archive compaction. Every run archives the full history, so most rows are duplicated across batches."""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.functions.parsing import parse_columns
from tunemill.sources.archive import Archive
from tunemill.sources.filesystem import StoragePath, literal_glob
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace

# Duplicates are restored in chunks of this size to avoid building a huge array for a very common row.
_COPIES_PER_CHUNK = 10_000


class CompactArchive:
    """Run-length encoded archive that stores each distinct row once per span.

    A span is a run of consecutive batches, ordered by name, that contain the same number of copies of the row.
    Spans are stored as Parquet in ``<path>/spans``, with the archived columns in the ``row`` struct. The manifest
    ``<path>/batches.json`` lists the batches, and is written only after verifying that all can be fully restored.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._spans = f"{path}/spans"
        self._batches = StoragePath(spark, f"{path}/batches.json")

    def build(self, archive: Archive) -> None:
        """Compact ``archive`` into this new directory and verify that no data was lost. The source is not modified."""
        batch_names = sorted(name for name, _ in archive.row_counts().collect())
        copy_counts = (
            _read_with_batch_number(archive, batch_names)
            .groupBy("row", "batch")
            .agg(F.count("*").alias("copies"))
        )
        # Gaps and islands: batch - row_number is constant within a span. A window partition has one entry per batch.
        span_id = F.col("batch") - F.row_number().over(
            Window.partitionBy("row", "copies").orderBy("batch")
        )
        first, last = (
            F.element_at(_string_array_literal(batch_names), agg_fn("batch"))
            for agg_fn in (F.min, F.max)
        )
        spans = copy_counts.withColumn("span", span_id).groupBy("row", "copies", "span")
        spans.agg(first.alias("first_batch"), last.alias("last_batch")).drop(
            "span"
        ).write.parquet(self._spans)

        if not self._differences(archive, batch_names).isEmpty():
            raise RuntimeError(
                f"{self._spans} does not restore {archive.path}; was that changed meanwhile?"
            )
        self._batches.write_text(json.dumps(batch_names))

    def batches(self) -> list[str]:
        """Return the batch names in sorted order."""
        return json.loads(self._batches.read_text() or "[]")

    def spans(self) -> DataFrame:
        """Return ``first_batch``, ``last_batch``, ``copies`` and the archived columns for every span."""
        return self._read().select("first_batch", "last_batch", "copies", "row.*")

    def restore(self, name: str) -> DataFrame:
        """Reconstruct the rows of one batch, including duplicates, without reading the source archive."""
        if name not in self.batches():
            raise KeyError(f"No batch is called {name}")
        spans = self._read().filter(
            F.lit(name).between(F.col("first_batch"), F.col("last_batch"))
        )
        chunks = spans.withColumn(
            "start", F.explode(F.sequence(F.lit(1), "copies", F.lit(_COPIES_PER_CHUNK)))
        )
        chunk_end = F.least("copies", F.col("start") + _COPIES_PER_CHUNK - 1)
        return chunks.select("row", F.explode(F.sequence("start", chunk_end))).select(
            "row.*"
        )

    def matches(self, archive: Archive) -> bool:
        """Return whether the restored batches exactly match those in ``archive``."""
        return self._differences(archive, self.batches()).isEmpty()

    def _differences(self, archive: Archive, batch_names: list[str]) -> DataFrame:
        """Return rows whose counts differ between the archive and the spans, checking all batches in one shuffle."""
        first = _batch_number("first_batch", batch_names)
        last = _batch_number("last_batch", batch_names)
        restored = self._read().select(
            "row", F.explode(F.sequence(first, last)).alias("batch"), "copies"
        )
        archived = _read_with_batch_number(archive, batch_names).withColumn(
            "copies", F.lit(-1)
        )
        combined = restored.unionByName(archived, allowMissingColumns=True)
        return (
            combined.groupBy("row", "batch")
            .agg(F.sum("copies").alias("surplus"))
            .filter("surplus != 0")
        )

    def _read(self) -> DataFrame:
        return self.spark.read.parquet(literal_glob(self._spans))


def compact_archive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact the archive snapshot, verify that every batch can be restored, and return the spans."""
    workspace = Workspace(spark, "compaction")
    archive = Archive(spark, workspace.path("archive"))
    compacted = CompactArchive(spark, workspace.path("compact"))
    archive.store(read_table(spark, data_dir, "archived_plays"))
    compacted.build(archive)
    return parse_columns(compacted.spans(), schemas.BATCHED_PLAY_SCHEMA)


def _string_array_literal(values: list[str]) -> Column:
    return F.lit(values).cast("array<string>")


def _batch_number(column: str, batch_names: list[str]) -> Column:
    """Return the 1-based position of a batch in ``batch_names``, or 0 if it is not found."""
    return F.array_position(_string_array_literal(batch_names), F.col(column)).cast(
        "int"
    )


def _read_with_batch_number(archive: Archive, batch_names: list[str]) -> DataFrame:
    columns = archive.columns()
    row = F.struct(*map(schemas.quoted, columns)).alias("row")
    return archive.read(columns).select(
        row, _batch_number("batch_file", batch_names).alias("batch")
    )
