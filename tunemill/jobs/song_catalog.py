"""Song catalog with one current row per track, which prevents fan-out when joined to plays."""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tunemill import schemas
from tunemill.operators.versions import get_latest_records
from tunemill.sources.batch_log import BatchLog, RunningTotals, hash_bucket
from tunemill.sources.tables import read_table
from tunemill.sources.workspace import Workspace

FIRST_LOAD_END = datetime(2025, 2, 1, tzinfo=timezone.utc)

DELIVERED_SONG = {"track_id": "string", **schemas.SONG_SCHEMA, "landed_at": "timestamp"}


class SongCatalog:
    """Stores current songs in ``<path>/songs`` and records without a track ID in ``<path>/rejects``.

    Each load appends only its latest record per track. Loads are merged on read and compacted periodically.
    """

    def __init__(self, spark: SparkSession, path: str, buckets: int = 8):
        schema = {**DELIVERED_SONG, "deliveries": "bigint"}
        bucket = hash_bucket("track_id", buckets)
        self._songs = RunningTotals(
            spark, f"{path}/songs", schema, _latest_per_track, bucket=bucket
        )
        self._rejects = BatchLog(spark, f"{path}/rejects", DELIVERED_SONG)

    def merge(self, updates_df: DataFrame, load_no: int) -> None:
        """Upsert one load by track ID. ``load_no`` must increase with each load; replaying the latest is idempotent."""
        has_id = F.col("track_id").isNotNull()
        self._rejects.write(updates_df.filter(~has_id), load_no)
        self._songs.add(
            _latest_per_track(
                updates_df.filter(has_id).withColumn("deliveries", F.lit(1))
            ),
            load_no,
        )

    def read(self) -> DataFrame:
        """Return the current row for each track, with the number of records received in ``deliveries``."""
        return self._songs.totals().select(*DELIVERED_SONG, "deliveries")

    def rejects(self) -> DataFrame:
        """Return the records rejected for a missing track ID."""
        return self._rejects.read()


def merge_song_catalog(
    spark: SparkSession, data_dir: str, first_load_end: datetime = FIRST_LOAD_END
) -> DataFrame:
    """Load the songs that landed before ``first_load_end``, upsert the rest, and return the catalog."""
    songs_df = read_table(spark, data_dir, "songs")
    catalog = SongCatalog(spark, Workspace(spark, "song-catalog").path("catalog"))
    catalog.merge(songs_df.filter(F.col("landed_at") < first_load_end), load_no=1)
    catalog.merge(songs_df.filter(F.col("landed_at") >= first_load_end), load_no=2)
    return catalog.read()


def _latest_per_track(rows: DataFrame) -> DataFrame:
    return get_latest_records(
        rows, "track_id", schemas.SONG_SCHEMA, F.sum("deliveries").alias("deliveries")
    )
